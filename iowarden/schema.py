"""Column names, file headers, feature lists and declared table schemas."""

from collections.abc import Iterable

# Disk request column -> source headers written by the recorders, canonical spelling first.
SOURCE_HEADERS = {
    "ts": ("Timestamp",),
    "op_code": ("OpCode",),
    "offset_bytes": ("Offset (Bytes)", "Offset"),
    "size_bytes": ("Size (Bytes)", "Size"),
    "war": ("WaR", "WAR"),
    "rar": ("RaR", "RAR"),
    "raw": ("RaW", "RAW"),
    "waw": ("WaW", "WAW"),
    "war_lapse": ("WaR Lapse", "WAR Lapse"),
    "rar_lapse": ("RaR Lapse", "RAR Lapse"),
    "raw_lapse": ("RaW Lapse", "RAW Lapse"),
    "waw_lapse": ("WaW Lapse", "WAW Lapse"),
    "process_id": ("Process ID",),
    "process_name": ("Process Name",),
    "path_name": ("Path Name", "Path"),
    "label": ("Label",),
}

# Column in the second recorder's table (``trace_v2``) -> canonical column.
TRACE_V2_RENAMES = {
    "io_offset": "offset_bytes",
    "io_size": "size_bytes",
    "io_path": "path_name",
}

# Write-after-read, read-after-read, read-after-write and write-after-write overlap in bytes,
# and the microseconds elapsed since each of those earlier accesses.
OVERLAP_COLUMNS = ("war", "rar", "raw", "waw")
LAPSE_COLUMNS = ("war_lapse", "rar_lapse", "raw_lapse", "waw_lapse")

REQUEST_COLUMNS = ("recording_id", *SOURCE_HEADERS)
# The only string columns. Both leak the label, so they are never used as features.
NAME_COLUMNS = ("process_name", "path_name")
NUMERIC_COLUMNS = tuple(name for name in REQUEST_COLUMNS if name not in NAME_COLUMNS)
# Columns retained on a scored row so that it can be traced back to its source request.
SCORED_COLUMNS = (
    "recording_id",
    "ts",
    "offset_bytes",
    "size_bytes",
    "process_id",
    "label",
)

# Model inputs, in feature vector order.
FEATURES = (
    "ts",
    "is_write",
    "is_read",
    "offset_bytes",
    "log_offset",
    "size_bytes",
    "log_size",
    *OVERLAP_COLUMNS,
    *LAPSE_COLUMNS,
    "write_read_ratio",
    "total_overlap",
    "total_lapse",
    "process_id",
)
# Timestamp and process ID identify a recording rather than describe behaviour.
REDUCED_FEATURES = tuple(name for name in FEATURES if name not in ("ts", "process_id"))
FEATURE_SETS = {"full19": FEATURES, "reduced17": REDUCED_FEATURES}
FRACTIONAL_FEATURES = ("log_offset", "log_size", "write_read_ratio")
TRAINING_COLUMNS = (*FEATURES, "label")


def column_type(name: str) -> str:
    """Return the SQL type of a canonical request column or feature."""
    if name in NAME_COLUMNS:
        return "string"
    return "double" if name in FRACTIONAL_FEATURES else "bigint"


def build_schema_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string for the given canonical request columns or features."""
    return ", ".join(f"{name} {column_type(name)}" for name in names)


REQUEST_SCHEMA = build_schema_ddl(REQUEST_COLUMNS)
TRAINING_SCHEMA = build_schema_ddl(TRAINING_COLUMNS)

TABLE_SCHEMAS = {
    "recordings": "recording_id bigint, class_folder string, metadata string, arrived_at timestamp",
    "trace_v1": REQUEST_SCHEMA,
    "trace_v2": (
        "recording_id bigint, ts bigint, op_code int, io_offset string, io_size double, "
        "war int, rar int, raw int, waw int, "
        "war_lapse double, rar_lapse double, raw_lapse double, waw_lapse double, "
        "process_id bigint, process_name string, io_path string, label boolean"
    ),
    "recording_files": (
        "upload_id bigint, recording_id bigint, uploaded_at timestamp, file_bytes binary"
    ),
    "score_log": (
        "run_name string, recording_id bigint, scored_at timestamp, label bigint, "
        "score double, prediction double"
    ),
    "saved_models": (
        "model_id bigint, model_name string, kind string, feature_names array<string>, "
        "coefficients array<double>, intercept double, saved_at timestamp"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, tree_no int, weight double, "
        "nodes array<struct<node_no: int, left_child: int, right_child: int, feature_index: int, "
        "threshold: double, gain: double, row_count: bigint, node_value: double>>"
    ),
}
