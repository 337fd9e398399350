"""Read and write deduplicated WARC 1.1 archives, which store each repeated payload once.

Only headers are shuffled by payload digest, both to identify duplicate pages and to resolve revisit
records to their responses. Each task streams to its own temporary file, with one gzip member per
record, and renames the file once it is complete.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iowarden.llm.joins import broadcast_if_small, skew_aware_join
from iowarden.llm.tasks import BATCH_BYTES, split_batches_by_size
from iowarden.llm.words import to_utf8_bytes
from iowarden.session import ensure_parallelism
from iowarden.sources import storage
from iowarden.sources.sinks import materialize

# Below this payload size, a revisit record saves no space.
MIN_DEDUP_BYTES = 100
GZIP_LEVEL = 1
RECORDS_PER_BATCH = 256
# Standard WARC profile for revisits whose payload digest matches an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS_SCHEMA = """
    record_id string, record_type string, page_id bigint, url string,
    payload_digest string, payload_bytes bigint, payload binary
"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return file and n_records.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the smallest
    id (nulls last) is written as a response and the others as revisits. Null html becomes an empty
    payload, a null or empty url becomes ``urn:page:<id>``, and characters that are invalid in a
    header are percent-encoded. Duplicate rows produce duplicate records, and empty input produces
    no files. ``output_dir`` must be new or empty.
    """
    spark = pages.sparkSession
    if storage.list_entry_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    records = (
        ensure_parallelism(
            pages.select(F.col("page_id").cast("bigint"), "url", to_utf8_bytes("html"))
        )
        .toDF("page_id", "url", "payload")
        .withColumn("payload_bytes", F.length("payload"))
        .withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn(
            "record_id", F.md5(F.to_json(F.struct("page_id", "url", "payload_digest")))
        )
    )
    dedup_candidates = records.drop("payload").where(
        F.col("payload_bytes") >= min_dedup_bytes
    )
    headers = materialize(dedup_candidates, "headers")
    originals = _first_per_digest(headers, F.lit(True), "record_id", "url")
    revisits = materialize(
        skew_aware_join(headers, originals, "payload_digest", count="n_records")
        .where(F.col("record_id") != F.col("first_record_id"))
        .withColumn("payload", F.lit(b"")),
        "revisits",
    )
    responses = records.join(
        broadcast_if_small(revisits.select("record_id")), "record_id", "anti"
    )

    parent, _, dir_name = output_dir.rstrip("/").rpartition("/")
    storage.get_arrow_filesystem(spark, parent or ".").create_dir(dir_name)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_warc_file, storage.get_arrow_filesystem(spark, output_dir), date
    )
    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    return materialize(
        all_records.mapInArrow(write_partition, "file string, n_records bigint"),
        "archives",
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the ``*.warc.gz`` files in ``input_dir``.

    Revisits have a null payload and ``payload_bytes`` until ``resolve_revisits`` is applied. The
    job fails if a record is truncated or its payload does not match its declared SHA-256 digest.
    """
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.warc.gz")
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    filesystem = storage.get_arrow_filesystem(spark, input_dir)
    read_partition = partial(
        _read_warc_files, filesystem, to_arrow_schema(schema), with_payloads
    )
    return files.select("_metadata.file_name").mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the first response with the same digest.

    Adds a ``refers_to`` column with that response's page_id, which is null for responses. Both
    ``refers_to`` and the payload are null for a revisit with no matching response in ``records``.
    """
    records = materialize(records, "records")
    is_response = F.col("record_type") == "response"
    originals = _first_per_digest(records, is_response, "record_id")
    payloads = records.where(is_response).select(
        "record_id", "payload_bytes", "payload"
    )
    originals = materialize(
        payloads.withColumnRenamed("record_id", "first_record_id")
        .join(broadcast_if_small(originals), "first_record_id")
        .dropDuplicates(["payload_digest"]),
        "originals",
    )
    revisits = records.where(~is_response).drop("payload_bytes", "payload")
    resolved = skew_aware_join(
        revisits, originals, "payload_digest", "left", count="n_records"
    ).select(*records.columns, F.col("first_page_id").alias("refers_to"))
    return records.where(is_response).unionByName(resolved, allowMissingColumns=True)


def merge_archives(
    spark: SparkSession, input_dirs: Sequence[str], output: str
) -> DataFrame:
    """Merge the archives of several crawls, deduplicating payloads across all of them.

    A revisit can resolve to a response in any of ``input_dirs``. All records get new headers and
    refer only to records in ``output``. Returns the result of ``write_archives``. A revisit with no
    matching response raises an error, since it could only be written as an empty page.
    """
    records = reduce(
        DataFrame.union, (read_archives(spark, input_dir) for input_dir in input_dirs)
    )
    pages = resolve_revisits(records)
    if orphan := pages.where(F.isnull("payload_bytes")).select("record_id").first():
        raise ValueError(
            f"no archive holds the response that {orphan.record_id} revisits"
        )
    return write_archives(pages.withColumnRenamed("payload", "html"), output)


def _first_per_digest(
    headers: DataFrame, is_eligible: Column, *columns: str
) -> DataFrame:
    """Return ``n_records`` and the eligible record with the lowest page_id per duplicate digest."""
    first = F.min(
        F.when(is_eligible, F.struct(F.isnull("page_id"), "page_id", *columns))
    )
    fields = (
        F.col("first")[name].alias(f"first_{name}") for name in ("page_id", *columns)
    )
    return materialize(
        headers.groupBy("payload_digest")
        .agg(first.alias("first"), F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
        .select("payload_digest", "n_records", *fields),
        "firsts",
    )


def _write_warc_file(
    filesystem: FileSystem, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches_by_size(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task_context = TaskContext.get()
    file_name = f"pages-{task_context.partitionId():05}.warc.gz"
    temp_name = f"_{file_name}.{task_context.taskAttemptId()}"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    n_records = 0
    with filesystem.open_output_stream(
        temp_name, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(
            _compress_record(
                warcinfo_headers,
                b"software: iowarden\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for page in chain([first_page], pages):
            file.write(_serialize_page_record(page, date))
            n_records += 1
    filesystem.move(temp_name, file_name)
    yield pa.record_batch({"file": [file_name], "n_records": [n_records]})


def _serialize_page_record(page: Mapping, date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_uri(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["first_record_id"]:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_uri(page["first_record_id"]),
            "WARC-Refers-To-Target-URI": _target_uri(
                page["first_url"], page["first_page_id"]
            ),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _compress_record(
        warc_headers, _format_headers("HTTP/1.1 200 OK", http_headers) + page["payload"]
    )


def _record_uri(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _target_uri(url: str | None, page_id: int | None) -> str:
    return (
        quote(url, punctuation)
        if url
        else f"urn:page:{'' if page_id is None else page_id}"
    )


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_bytes = _format_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), GZIP_LEVEL, mtime=0
    )


def _read_warc_files(
    filesystem: FileSystem,
    schema: pa.Schema,
    with_payloads: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file_name in (name for batch in batches for name in batch[0].to_pylist()):
        with filesystem.open_input_stream(
            file_name, compression=None
        ) as file, gzip.open(file) as stream:
            records = (
                _parse_record(headers, block, with_payloads)
                for headers, block in _iter_warc_records(stream, file_name)
                if headers["warc-type"] in ("response", "revisit")
            )
            for chunk in _batch_records(records):
                yield pa.RecordBatch.from_pylist(chunk, schema)


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    """Group records into batches that exceed ``BATCH_BYTES`` by at most one payload."""
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record.get("payload") or b"")
        if len(batch) == RECORDS_PER_BATCH or n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _iter_warc_records(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{file_name} holds something that is not a WARC record")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"a record of {file_name} is cut off")
        yield headers, block


def _parse_record(headers: Mapping[str, str], block: bytes, with_payload: bool) -> dict:
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    record = {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "payload_digest": digest or None,
    }
    if record["record_type"] == "revisit":
        return record
    payload = block.partition(b"\r\n\r\n")[2]
    is_hex_sha256 = algorithm == "sha256" and len(digest) == 64
    if is_hex_sha256 and hashlib.sha256(payload).hexdigest() != digest.lower():
        raise ValueError(
            f"the payload of {record['record_id']} does not have its stated digest"
        )
    return record | {
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
