"""Tests for decoding uploaded Parquet files, checked against a sequential reference reader."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from iowarden.queries import ingest, streams
from iowarden.queries.ingest_sql import MANIFEST_SQL
from iowarden.schema import SOURCE_HEADERS
from iowarden.sources.parquet_files import ROWS_PER_BATCH, decode_files, is_outcome_row
from tests.odd_tables import MIXED_TYPES_FILE
from tests.support import (
    MAX,
    assert_same_rows,
    get_latest_uploads,
    parquet_bytes,
    reference_decode_file,
    read_rows,
    collect_rows,
    run_sql,
)


def selected_uploads(data_dir: str) -> list[dict]:
    """Return the latest upload, if any, of each approved recording, with its batch number."""
    latest_uploads = get_latest_uploads(read_rows(data_dir, "recording_files"))
    return [
        latest_uploads[entry["recording_id"]] | {"batch_no": entry["batch_no"]}
        for entry in run_sql(data_dir, MANIFEST_SQL)
        if entry["recording_id"] in latest_uploads
    ]


def ingested_file_rows(data_dir: str) -> list[dict]:
    return [
        {"batch_no": file["batch_no"], "recording_id": file["recording_id"], **row}
        for file in selected_uploads(data_dir)
        for row in reference_decode_file(file["file_bytes"]) or []
    ]


def current_file_rows(uploads: list[dict]) -> list[dict]:
    readable = [
        file
        for file in uploads
        if reference_decode_file(file["file_bytes"]) is not None
    ]
    return [
        {"upload_id": file["upload_id"], "recording_id": file["recording_id"], **row}
        for file in get_latest_uploads(readable).values()
        for row in reference_decode_file(file["file_bytes"])
    ]


def iter_parquet_footers(data_dir: str):
    for file in read_rows(data_dir, "recording_files"):
        try:
            yield file, pq.read_metadata(pa.BufferReader(file["file_bytes"] or b""))
        except (OSError, pa.ArrowInvalid):
            continue


def test_decode_normalizes_headers_and_types(spark):
    files_df = spark.createDataFrame(
        [(7, MIXED_TYPES_FILE)], "recording_id bigint, file binary"
    )
    columns = decode_files(files_df).where(~is_outcome_row()).toArrow().to_pydict()
    assert list(columns) == [
        "recording_id",
        *SOURCE_HEADERS,
        "n_bytes",
        "n_rows",
        "reason",
        "error",
    ]
    assert columns["recording_id"] == [7, 7, 7]
    assert columns["label"] == [1, 0, None]
    assert columns["offset_bytes"] == [12, None, MAX]
    assert columns["size_bytes"] == [1, None, None]
    assert columns["rar"] == [1, 8, None]
    assert columns["path_name"] == ["a", "c", None]
    assert columns["raw"] == columns["process_name"] == [None] * 3


def test_decode_preserves_all_rows_across_batches(spark):
    timestamps = range(2 * ROWS_PER_BATCH + 5)
    files_df = spark.createDataFrame(
        [(parquet_bytes({"Timestamp": timestamps}),)], "file binary"
    )
    assert decode_files(files_df).toArrow()["ts"].to_pylist() == [*timestamps, None]


def test_decode_returns_null_rows_when_all_columns_are_unknown(spark):
    files_df = spark.createDataFrame(
        [(parquet_bytes({"Other": [1, 2]}),)], "file binary"
    )
    assert decode_files(files_df).select("ts", "n_rows").collect() == [
        (None, None)
    ] * 2 + [(None, 2)]


def test_ingest_reads_latest_upload_per_recording(spark, data_dir):
    assert_same_rows(
        ingest.ingest_uploads(spark, data_dir), ingested_file_rows(data_dir)
    )


def test_upsert_keeps_latest_readable_upload_per_recording(spark, data_dir):
    expected = current_file_rows(read_rows(data_dir, "recording_files"))
    assert_same_rows(streams.stream_upload_upsert(spark, data_dir), expected)


def test_quarantine_reports_failure_reason(spark, data_dir):
    def classify_failure(content: bytes) -> dict:
        checks = {
            "no_bytes": not content,
            "not_parquet": not content.startswith(b"PAR1"),
            "truncated": not content.endswith(b"PAR1"),
            "corrupt": True,
        }
        return {"n_bytes": len(content), "reason": next(filter(checks.get, checks))}

    expected = [
        {key: file[key] for key in ("recording_id", "upload_id", "batch_no")}
        | classify_failure(file["file_bytes"] or b"")
        for file in selected_uploads(data_dir)
        if reference_decode_file(file["file_bytes"]) is None
    ]
    quarantined = collect_rows(ingest.quarantined_files(spark, data_dir))
    assert all(row.pop("error") for row in quarantined)
    assert_same_rows(quarantined, expected)


def test_schema_census_reports_counts_per_schema(spark, data_dir):
    files_by_schema = defaultdict(list)
    for file, footer in iter_parquet_footers(data_dir):
        schema = "|".join(
            f"{column.name}:{column.physical_type}" for column in footer.schema
        )
        files_by_schema[schema].append((file["recording_id"], footer.num_rows))
    expected = [
        {
            "layout": schema,
            "n_files": len(files),
            "n_recordings": len(dict(files)),
            "n_rows": sum(n_rows for _, n_rows in files),
        }
        for schema, files in files_by_schema.items()
    ]
    assert_same_rows(ingest.file_schema_census(spark, data_dir), expected)


def test_schema_conflicts_report_unknown_missing_and_duplicate_headers(spark, data_dir):
    expected = []
    for file, footer in iter_parquet_footers(data_dir):
        file_headers = set(footer.schema.names)
        problems = dict.fromkeys(
            file_headers.difference(*SOURCE_HEADERS.values()), "unknown"
        )
        for aliases in SOURCE_HEADERS.values():
            if (n_found := len(file_headers.intersection(aliases))) != 1:
                problems[aliases[0]] = "doubled" if n_found else "missing"
        ids = {key: file[key] for key in ("upload_id", "recording_id")}
        expected += [
            ids | {"header": header, "problem": p} for header, p in problems.items()
        ]
    assert_same_rows(ingest.file_schema_conflicts(spark, data_dir), expected)
