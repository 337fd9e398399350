"""Read recording files inside Spark tasks, each with its own schema.

Spark's Parquet source requires one schema for all files, fails the job on a corrupt file and cannot
read files stored in a table. This module represents each file as a row instead. The ``file`` column
holds either the file's bytes or, when a filesystem is given, its path. A large file may be split
across several rows using ``piece`` and ``n_pieces``, with each split covering a subset of the row
groups. All other columns are passed through to the result.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iowarden.functions.arrow_casts import to_int64, to_text
from iowarden.schema import SOURCE_HEADERS, NAME_COLUMNS, build_schema_ddl
from iowarden.sources.retries import RetryingFile, StorageUnavailable

PARQUET_MAGIC = b"PAR1"
ROWS_PER_BATCH = 32_768
OUTCOME_SCHEMA = "n_bytes bigint, n_rows bigint, reason string, error string"

_SPLIT_COLUMNS = ("file", "piece", "n_pieces")
_KNOWN_HEADERS = frozenset().union(*SOURCE_HEADERS.values())
_FILE_ERRORS = (OSError, ValueError, pa.ArrowNotImplementedError)


def decode_files(
    files_df: DataFrame, filesystem: FileSystem | None = None
) -> DataFrame:
    """Read each file once, returning its requests plus one outcome row (see ``is_outcome_row``).

    Requests have canonical column names and types. Missing columns are null, unknown columns are
    not read, and header aliases are used as a fallback where the canonical column is null. A task
    holds one batch of rows in memory at a time, regardless of file size.

    An outcome row has ``n_bytes`` and ``n_rows``. For an unreadable file it also has an ``error``
    and a ``reason``: 'missing', 'inaccessible', 'no_bytes', 'not_parquet', 'truncated' or 'corrupt'.
    Any requests emitted from that file before the failure must be discarded. Transient errors are
    retried; if they persist, the task fails instead of marking the file as unreadable.
    """
    schema = _result_schema(
        files_df, f"{build_schema_ddl(SOURCE_HEADERS)}, {OUTCOME_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    outcome_types = to_arrow_schema(StructType.fromDDL(OUTCOME_SCHEMA)).types

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(_SPLIT_COLUMNS)
            outcomes = passthrough.to_pylist() or [{} for _ in range(len(batch))]
            for index, split in enumerate(_iter_splits(batch)):
                for rows in _read_split(filesystem, *split, outcome=outcomes[index]):
                    passthrough_cols = [
                        pa.repeat(column[index], len(rows))
                        for column in passthrough.columns
                    ]
                    null_cols = [pa.nulls(len(rows), dtype) for dtype in outcome_types]
                    yield pa.record_batch(
                        [*passthrough_cols, *_to_canonical_columns(rows), *null_cols],
                        arrow_schema,
                    )
            yield pa.RecordBatch.from_pylist(outcomes, arrow_schema)

    return _with_default_split(files_df).mapInArrow(
        lambda batches: _coalesce_small_batches(decode_batches(batches)), schema
    )


def is_outcome_row() -> Column:
    """Return a predicate that distinguishes outcome rows from requests in ``decode_files`` output."""
    return F.isnotnull("n_rows")


def read_footers(files_df: DataFrame) -> DataFrame:
    """Read ``headers``, ``types`` and ``n_rows`` from the footers of files given as bytes.

    Files without a readable footer are dropped. The footer is extracted on the JVM, so data pages
    are never transferred to Python.
    """

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_type = pa.list_(pa.string())
        for batch in batches:
            parsed = [_parse_footer(tail) for tail in batch["file"].to_pylist()]
            footers = [footer for footer in parsed if footer]
            yield (
                batch.drop_columns(["file"])
                .filter(pa.array([footer is not None for footer in parsed], pa.bool_()))
                .append_column(
                    "headers",
                    pa.array([footer["headers"] for footer in footers], list_type),
                )
                .append_column(
                    "types",
                    pa.array([footer["types"] for footer in footers], list_type),
                )
                .append_column(
                    "n_rows",
                    pa.array([footer["n_rows"] for footer in footers], pa.int64()),
                )
            )

    # A Parquet file ends with the footer, its 4-byte little-endian length, and the magic bytes.
    length_bytes = F.concat(
        *(F.substring("file", position, 1) for position in (-5, -6, -7, -8))
    )
    footer_length = F.conv(F.hex(length_bytes), 16, 10).try_cast("bigint")
    tail_length = F.least(footer_length + 8, F.length("file")).cast("int")
    tails_df = files_df.withColumn(
        "file", F.substring("file", -tail_length, tail_length)
    )
    footer_ddl = "headers array<string>, types array<string>, n_rows bigint"
    return tails_df.mapInArrow(parse_footers, _result_schema(files_df, footer_ddl))


def _with_default_split(files_df: DataFrame) -> DataFrame:
    if "piece" in files_df.columns:
        return files_df
    return files_df.withColumns({"piece": F.lit(0), "n_pieces": F.lit(1)})


def _result_schema(files_df: DataFrame, extra_ddl: str) -> StructType:
    passthrough_fields = [
        field for field in files_df.schema if field.name not in _SPLIT_COLUMNS
    ]
    return StructType([*passthrough_fields, *StructType.fromDDL(extra_ddl)])


def _iter_splits(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in _SPLIT_COLUMNS))


def _read_split(
    filesystem: FileSystem | None,
    file: bytes | str | None,
    split_index: int,
    n_splits: int,
    outcome: dict,
) -> Iterator[pa.RecordBatch]:
    """Yield a file split's record batches up to the first error, updating ``outcome`` in place."""
    retrying_file = None if filesystem is None else RetryingFile(filesystem, file)
    outcome.update(n_bytes=0, n_rows=0)
    with (
        pa.PythonFile(retrying_file, "r")
        if retrying_file
        else pa.BufferReader(file or b"")
    ) as stream:
        try:
            outcome["n_bytes"] = stream.size()
            for batch in _iter_record_batches(stream, split_index, n_splits):
                batch.validate()
                outcome["n_rows"] += len(batch)
                yield batch
        except _FILE_ERRORS as error:
            match retrying_file and retrying_file.failure:
                case StorageUnavailable() as failure:
                    raise failure from error
                case FileNotFoundError():
                    reason = "missing"
                case OSError():
                    reason = "inaccessible"
                case _:
                    reason = _classify_corruption(stream)
            outcome.update(reason=reason, error=repr(error))


def _iter_record_batches(
    stream: pa.NativeFile, split_index: int, n_splits: int
) -> Iterator[pa.RecordBatch]:
    parquet_file = pq.ParquetFile(
        stream, pre_buffer=False, page_checksum_verification=True
    )
    known_columns = [
        name
        for name in dict.fromkeys(parquet_file.schema_arrow.names)
        if name in _KNOWN_HEADERS
    ]
    for row_group in range(split_index, parquet_file.num_row_groups, n_splits):
        yield from parquet_file.iter_batches(
            ROWS_PER_BATCH, [row_group], known_columns, use_threads=False
        )


def _classify_corruption(stream: pa.NativeFile) -> str:
    size = stream.size()
    if size == 0:
        return "no_bytes"
    if stream.read_at(len(PARQUET_MAGIC), 0) != PARQUET_MAGIC:
        return "not_parquet"
    return (
        "corrupt"
        if stream.read_at(len(PARQUET_MAGIC), size - len(PARQUET_MAGIC))
        == PARQUET_MAGIC
        else "truncated"
    )


def _to_canonical_columns(batch: pa.RecordBatch) -> Iterator[pa.Array]:
    arrays_by_header = dict(zip(batch.schema.names, batch.columns))
    for column, headers in SOURCE_HEADERS.items():
        cast_fn = to_text if column in NAME_COLUMNS else to_int64
        candidates = [
            arrays_by_header[header] for header in headers if header in arrays_by_header
        ]
        yield reduce(
            pc.coalesce, map(cast_fn, candidates or [pa.nulls(len(batch), pa.int64())])
        )


def _coalesce_small_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the fixed cost of sending each batch to the JVM."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _parse_footer(tail: bytes | None) -> dict | None:
    try:
        footer = pq.read_metadata(pa.BufferReader(tail or b""))
        columns = list(footer.schema)
        return {
            "headers": [column.path for column in columns],
            "types": [column.physical_type for column in columns],
            "n_rows": footer.num_rows,
        }
    except _FILE_ERRORS:
        return None
