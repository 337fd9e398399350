"""Test data builders, assertion helpers and pure Python reference implementations."""

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from iowarden.schema import (
    SOURCE_HEADERS,
    LAPSE_COLUMNS,
    NAME_COLUMNS,
    OVERLAP_COLUMNS,
    REQUEST_COLUMNS,
)

MAX, MIN = 2**63 - 1, -(2**63)
NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_NODE_TYPE = pa.struct(
    dict.fromkeys(["node_no", "left_child", "right_child", "feature_index"], pa.int32())
    | {
        "threshold": "double",
        "gain": "double",
        "row_count": "int64",
        "node_value": "double",
    }
)
ARROW_SCHEMAS = {
    "recordings": {
        "recording_id": "int64",
        "class_folder": "string",
        "metadata": "string",
        "arrived_at": _TIMESTAMP_TYPE,
    },
    "trace_v1": {
        name: "string" if name in NAME_COLUMNS else "int64" for name in REQUEST_COLUMNS
    },
    "trace_v2": {
        "recording_id": "int64",
        "ts": "int64",
        "op_code": "int32",
        "io_offset": "string",
        "io_size": "double",
        **dict.fromkeys(OVERLAP_COLUMNS, "int32"),
        **dict.fromkeys(LAPSE_COLUMNS, "double"),
        "process_id": "int64",
        "process_name": "string",
        "io_path": "string",
        "label": "bool",
    },
    "recording_files": {
        "upload_id": "int64",
        "recording_id": "int64",
        "uploaded_at": _TIMESTAMP_TYPE,
        "file_bytes": "binary",
    },
    "score_log": {
        "run_name": "string",
        "recording_id": "int64",
        "scored_at": _TIMESTAMP_TYPE,
        "label": "int64",
        "score": "double",
        "prediction": "double",
    },
    "saved_models": {
        "model_id": "int64",
        "model_name": "string",
        "kind": "string",
        "feature_names": pa.list_(pa.string()),
        "coefficients": pa.list_(pa.float64()),
        "intercept": "double",
        "saved_at": _TIMESTAMP_TYPE,
    },
    "model_trees": {
        "tree_id": "int64",
        "model_id": "int64",
        "tree_no": "int32",
        "weight": "double",
        "nodes": pa.list_(_NODE_TYPE),
    },
}


def make_request(**changes) -> dict:
    """Build a valid ``trace_v1`` row, overriding the defaults with ``changes``."""
    defaults = {
        "recording_id": 1,
        "ts": 1_000,
        "op_code": 1,
        "size_bytes": 512,
        "process_id": 4,
    }
    name_defaults = {"process_name": "editor.exe", "path_name": "C:\\notes.txt"}
    return dict.fromkeys(REQUEST_COLUMNS, 0) | defaults | name_defaults | changes


def recording(recording_id: int, **changes) -> dict:
    """Build an approved ``recordings`` row, overriding the defaults with ``changes``."""
    defaults = {"class_folder": "Benign", "metadata": '{"Victim Data": "Set 1"}'}
    return {"recording_id": recording_id, **defaults, "arrived_at": NOON} | changes


def make_upload(upload_id: int, recording_id: int, content: bytes | None) -> dict:
    return {
        "upload_id": upload_id,
        "recording_id": recording_id,
        "uploaded_at": NOON,
        "file_bytes": content,
    }


def parquet_bytes(columns: Mapping | pa.Table, **options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, **options)
    return sink.getvalue().to_pybytes()


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ARROW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows):
        assert got.keys() == wanted.keys(), f"{list(got)} instead of {list(wanted)}"
        assert all(
            _is_close(got[name], wanted[name]) for name in got
        ), f"{got} instead of {wanted}"


def _sort_key(row: Mapping) -> list:
    """Sort by non-float values first, so rounding errors cannot reorder rows that differ in them."""
    values = [row[name] for name in sorted(row)]
    exact_keys = [
        (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in values
    ]
    return [*exact_keys, *(value for value in values if isinstance(value, float))]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def plain_bigint(value) -> int | None:
    if isinstance(value, str):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value.strip(" ")):
            return None
        value = int(value.partition(".")[0])
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        return None
    return int(value) if MIN <= int(value) <= MAX else None


def reference_parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_decode_file(content: bytes | None) -> list[dict] | None:
    """Decode a Parquet file into rows with the canonical schema, or return None if unreadable."""
    try:
        rows = pq.ParquetFile(pa.BufferReader(content or b"")).read().to_pylist()
    except (OSError, pa.ArrowInvalid):
        return None

    def coalesce_column(row: dict, column: str):
        values = [row.get(header) for header in SOURCE_HEADERS[column]]
        converted = values if column in NAME_COLUMNS else map(plain_bigint, values)
        return next((value for value in converted if value is not None), None)

    return [
        {column: coalesce_column(row, column) for column in SOURCE_HEADERS}
        for row in rows
    ]


def get_latest_uploads(uploads: Iterable[Mapping]) -> dict[int, Mapping]:
    return {
        row["recording_id"]: row
        for row in sorted(uploads, key=lambda row: row["upload_id"])
    }


def reference_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs (ties count half)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return np.mean(
        [np.mean((score > negatives) + (score == negatives) / 2) for score in positives]
    )
