"""Small edge-case tables. All data, including malformed text and corrupt files, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from iowarden.schema import (
    FEATURES,
    SOURCE_HEADERS,
    LAPSE_COLUMNS,
    NUMERIC_COLUMNS,
    OVERLAP_COLUMNS,
)
from tests.support import (
    MAX,
    MIN,
    NOON,
    parquet_bytes,
    recording,
    make_request,
    make_upload,
)

NAN, INF = float("nan"), float("inf")
_random = random.Random(7)

METADATA = [
    '{"Victim Data": "Set 2"}',
    ' {\n "Rig": [1, {"a": null}],\n "Victim Data": "Set\\u00201"\n}\n',
    '{"Victim\\u0020Data": "Set 1"}',
    '{"Victim Data": "Set 3", "Victim Data": "Set 1"}',
    '{"Victim Data": "Set 1", "Victim Data": null}',
    '{"Victim Data": "Set 1 "}',
    '{"Victim Data": "Set 10"}',
    '{"Victim Data": ""}',
    '{"Victim Data": 1}',
    '{"Victim Data": ["Set 1"]}',
    '{"victim data": "Set 1"}',
    '{"Run": {"Victim Data": "Set 1"}}',
    '{"Victim Data": "Set 1"} and more',
    '{"Victim Data": "Set 1"',
    '[{"Victim Data": "Set 1"}]',
    "{'Victim Data': 'Set 1'}",
    "null",
    "",
    None,
]
RECORDINGS = [
    *(recording(index + 1, metadata=text) for index, text in enumerate(METADATA)),
    *(
        recording(index, class_folder="Ransomware")
        for index in (-5, 0, MAX, MAX - 1, MIN)
    ),
    *(recording(index) for index in range(950, 1_060)),
    recording(30, class_folder="benign"),
    recording(31, class_folder="Benign "),
    recording(32, class_folder="Unsorted", metadata=None),
]

TRACE_V1 = [
    *(
        make_request(**{name: None})
        for name in NUMERIC_COLUMNS
        if name != "recording_id"
    ),
    *(make_request(op_code=code, ts=code, label=1) for code in (0, 1, 2, 3)),
    *[make_request(recording_id=MAX, label=1, war=512, ts=3_600_000_000)] * 4,
    make_request(ts=None, label=None, size_bytes=-1),
    make_request(ts=-1, process_name=None, path_name=None),
    make_request(ts=-3_600_000_000, process_name="", path_name=" C:\\Notes.txt "),
    make_request(recording_id=2, size_bytes=0, war=7),
    make_request(recording_id=2, size_bytes=0, war=None),
    make_request(recording_id=-5, size_bytes=-1),
    make_request(recording_id=-5, offset_bytes=-2, label=-1),
    make_request(recording_id=4, offset_bytes=MAX, process_name="Éditeur.exe"),
    make_request(recording_id=4, war_lapse=MAX),
    make_request(recording_id=4, war_lapse=MAX, rar_lapse=1),
    make_request(recording_id=4, war_lapse=MAX, rar_lapse=5, raw_lapse=-9, label=1),
    make_request(recording_id=7, war=MIN, rar=-1),
    make_request(recording_id=7, label=-1),
    make_request(recording_id=7, label=2**40),
    make_request(recording_id=1_059, size_bytes=4_096, label=1),
    make_request(recording_id=77_777),
]

OFFSET_TEXTS = [
    *("12", " 12 ", "+12", "-12", "12.9", "12.0", "-0.5", "007", "0" * 40 + "5"),
    *(str(MAX), f"{MAX}.9", str(MAX + 1), str(MIN), str(MIN - 1), "9" * 400),
    *(
        "",
        " ",
        "12.",
        ".5",
        "1e3",
        "0x1F",
        "1,5",
        "12 B",
        "+-1",
        "NaN",
        "\t12",
        "12\n",
        "١٢",
        None,
    ),
]
DOUBLES = [
    0.0,
    -0.5,
    1.9,
    -1.9,
    2.0**53,
    2.0**63,
    -(2.0**63),
    1e30,
    NAN,
    INF,
    -INF,
    None,
]
_TRACE_V2_BASE_ROW = {
    "recording_id": 3,
    "ts": 5,
    "op_code": 2,
    "io_offset": "0",
    "io_size": 1.0,
}
_TRACE_V2_BASE_ROW |= dict.fromkeys((*OVERLAP_COLUMNS, *LAPSE_COLUMNS), 0) | {
    "process_id": 8,
    "label": False,
}
TRACE_V2 = [
    *(_TRACE_V2_BASE_ROW | {"io_offset": text} for text in OFFSET_TEXTS),
    *(
        _TRACE_V2_BASE_ROW | {"recording_id": 0, "io_size": value, "label": True}
        for value in DOUBLES
    ),
    *(
        _TRACE_V2_BASE_ROW | {"recording_id": 1, "waw_lapse": value, "io_path": "D:\\x"}
        for value in DOUBLES
    ),
    _TRACE_V2_BASE_ROW | {"label": None},
    _TRACE_V2_BASE_ROW | {"recording_id": 30},
]

CANONICAL_FILE = parquet_bytes(
    {
        headers[0]: [make_request()[column]] * 3
        for column, headers in SOURCE_HEADERS.items()
    }
)
MIXED_TYPES_FILE = parquet_bytes(
    {
        "Label": [True, False, None],
        "Offset": [" 12.9 ", "0x1F", str(MAX)],
        "Size": [1.9, NAN, 2.0**63],
        "WAR": pa.array([1, 2, None], pa.int8()),
        "RaR": [1, None, None],
        "RAR": [7, 8, None],
        "raw": [1, 1, 1],
        "Path Name": ["a", None, None],
        "Path": ["b", "c", None],
        "Queue Depth": [1, 2, 3],
    }
)
ZERO_ROW_FILE = parquet_bytes({"Timestamp": pa.array([], pa.int64())})
_LONG_FILE = parquet_bytes({"Timestamp": range(6_000)}, row_group_size=1_000)
# The footer and first row groups are intact, but a later row group is overwritten.
PARTIALLY_CORRUPT_FILE = _LONG_FILE[:15_000] + b"\xff" * 8_000 + _LONG_FILE[23_000:]
RECORDING_FILES = [
    make_upload(1, 1, CANONICAL_FILE),
    make_upload(2, 2, MIXED_TYPES_FILE),
    make_upload(3, 3, CANONICAL_FILE),
    make_upload(4, 3, ZERO_ROW_FILE),
    make_upload(6, 4, CANONICAL_FILE[:-20]),
    make_upload(5, 4, MIXED_TYPES_FILE),
    make_upload(7, 950, None),
    make_upload(8, 950, CANONICAL_FILE),
    make_upload(9, 951, None),
    make_upload(10, 952, b""),
    make_upload(11, 953, b"Timestamp,OpCode\n1,2\n"),
    make_upload(12, 954, b"PAR1"),
    make_upload(13, 955, b"PAR1 nonsense \xff\xff\xff\xffPAR1"),
    make_upload(14, MAX, PARTIALLY_CORRUPT_FILE),
    make_upload(15, -5, MIXED_TYPES_FILE),
    make_upload(16, 30, CANONICAL_FILE),
    make_upload(17, 88_888, b"PA"),
]


def _score(run_name: str, label, score, prediction=0.0, **overrides) -> dict:
    row = {"run_name": run_name, "recording_id": 1, "scored_at": NOON}
    return row | {"label": label, "score": score, "prediction": prediction} | overrides


SCORE_LOG = [
    *(
        _score(
            "ties",
            _random.randint(0, 1),
            _random.randint(-300, 300) / 7,
            float(_random.randint(0, 1)),
            recording_id=_random.choice([None, 1, 2, 6, 8, 9, 14, 30, 55_555]),
            scored_at=NOON + timedelta(hours=_random.randint(-300, 300)),
        )
        for _ in range(3_000)
    ),
    *(_score("zeros", label, zero) for label in (0, 1, 1) for zero in (0.0, -0.0)),
    *(
        _score("extremes", i % 2, score)
        for i, score in enumerate([1e308, -1e308, 5e-324, NAN, INF, -INF])
    ),
    _score("benign only", 0, 0.3, scored_at=datetime(1969, 12, 31, 23, 59, tzinfo=UTC)),
    _score("Benign only", 1, 0.3, 1.0, scored_at=None),
    _score("", 0, 0.9, 1.0),
    _score("", 1, 0.1),
    *(
        _score("invalid", *values)
        for values in [(None, 1.0), (-1, 1.0), (1, None), (1, 1.0, 0.5)]
    ),
]


def _make_model_row(
    model_id: int, kind: str, features, coefficients=None, intercept=None
) -> dict:
    return {
        "model_id": model_id,
        "model_name": kind,
        "kind": kind,
        "feature_names": list(features),
        "coefficients": coefficients,
        "intercept": intercept,
        "saved_at": NOON,
    }


def _make_tree_row(model_id: int, tree_no: int, weight: float, *nodes) -> dict:
    """Build a ``model_trees`` row.

    Each node is a leaf value or a (feature index, threshold, left child, right child, gain) tuple.
    """

    def make_node(node_no: int, spec) -> dict:
        split = spec if isinstance(spec, tuple) else (-1, None, -1, -1, None)
        field_names = (
            "feature_index",
            "threshold",
            "left_child",
            "right_child",
            "gain",
        )
        value = 0.0 if isinstance(spec, tuple) else spec
        return {
            "node_no": node_no,
            **dict(zip(field_names, split)),
            "row_count": 8,
            "node_value": value,
        }

    ids = {"tree_id": 10 * model_id + tree_no, "model_id": model_id, "tree_no": tree_no}
    return ids | {
        "weight": weight,
        "nodes": [make_node(*indexed_node) for indexed_node in enumerate(nodes)],
    }


SAVED_MODELS = [
    _make_model_row(1, "gbt", FEATURES),
    _make_model_row(2, "gbt", ["war", "size_bytes", "ts"]),
    _make_model_row(3, "forest", ["size_bytes", "is_write"]),
    _make_model_row(4, "tree", ["ts"]),
    _make_model_row(5, "logistic", ["log_size", "is_read"], [0.5, -2.0], -3.0),
    _make_model_row(6, "svm", ["is_write"], [1.0], -1.0),
]
MODEL_TREES = [
    _make_tree_row(2, 1, 0.5, (2, 2.0, 1, 2, 0.5), 1.5, -0.25),
    # In this tree, child nodes precede their parents and right children precede left children.
    _make_tree_row(
        2, 0, 1.0, (1, 512.0, 4, 3, 0.25), 0.75, -0.5, 2.0, (0, 0.0, 2, 1, 0.125)
    ),
    _make_tree_row(1, 0, 1.0, 0.0),
    _make_tree_row(3, 0, 1.0, (0, 511.5, 1, 2, 0.25), 0.0, 0.75),
    _make_tree_row(3, 1, 1.0, (1, 0.5, 1, 2, 0.0), 0.5, 0.25),
    _make_tree_row(4, 0, 1.0, 0.5),
]

TABLES = {
    "recordings": RECORDINGS,
    "trace_v1": TRACE_V1,
    "trace_v2": TRACE_V2,
    "recording_files": RECORDING_FILES,
    "score_log": SCORE_LOG,
    "saved_models": SAVED_MODELS,
    "model_trees": MODEL_TREES,
}
