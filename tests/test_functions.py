"""Property-based tests comparing column expressions with pure Python reference implementations."""

import json
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import floor_div, percentage, try_sum_four
from iowarden.functions.arrow_casts import to_int64, to_text
from iowarden.functions.casts import to_bigint
from iowarden.functions.metadata import is_json_object, extract_victim_data
from tests.odd_tables import DOUBLES, METADATA, OFFSET_TEXTS
from tests.support import MAX, MIN, plain_bigint, reference_parse_json_object

# Each example is one Spark job over many values, so shrinking a failure would take minutes.
spark_property_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
bigints = st.sampled_from([MIN, MIN + 1, -1, 0, 1, MAX - 1, MAX]) | st.integers(
    MIN, MAX
)


def large_lists(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=60, max_size=120)


def evaluate(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return [row[0] for row in df.select(expression).collect()]


def assert_both_casts_equal(spark, values: pa.Array, expected: list) -> None:
    source_type = spark.createDataFrame(pa.table({"v": values})).schema["v"].dataType
    assert evaluate(spark, to_bigint(F.col("v"), source_type), v=values) == expected
    assert to_int64(values).to_pylist() == expected


@spark_property_settings
@given(texts=large_lists(st.text("0123456789+-. e", max_size=24)))
@example(texts=OFFSET_TEXTS)
def test_string_cast_accepts_only_plain_decimals(spark, texts):
    assert_both_casts_equal(
        spark, pa.array(texts, pa.string()), list(map(plain_bigint, texts))
    )


@spark_property_settings
@given(doubles=large_lists(st.floats()))
@example(doubles=DOUBLES)
def test_double_cast_truncates_toward_zero_or_returns_null(spark, doubles):
    assert_both_casts_equal(spark, pa.array(doubles), list(map(plain_bigint, doubles)))


@pytest.mark.parametrize(
    "values, expected",
    [
        (pa.array([True, False, None]), [1, 0, None]),
        (pa.array([-128, None], pa.int8()), [-128, None]),
        (pa.array([-1.5], pa.float32()), [-1]),
        (pa.array([Decimal("-7.9"), Decimal(MAX + 1)]), [-7, None]),
        (
            pa.array(map(Decimal, ["0", "1e-8", "-12.5"]), pa.decimal128(38, 10)),
            [0, 0, -12],
        ),
        (pa.array(map(Decimal, ["-0.9", "1e-38"]), pa.decimal128(38, 38)), [0, 0]),
        (pa.array([Decimal(f"{MIN}.9"), Decimal(f"{MAX}.9"), None]), [MIN, MAX, None]),
        (pa.array([datetime(1970, 1, 1, 0, 0, 2, 5, UTC)]), [2_000_005]),
        (pa.array([datetime(1970, 1, 1, 0, 0, 2, 5)]), [2_000_005]),
        (pa.array([[1]]), [None]),
    ],
)
def test_spark_and_arrow_casts_match_for_other_types(spark, values, expected):
    assert_both_casts_equal(spark, values, expected)


def test_arrow_casts_handle_file_specific_types():
    assert to_int64(pa.array([MAX, MAX + 1], pa.uint64())).to_pylist() == [MAX, None]
    assert to_int64(pa.array(["4", "x", "4"]).dictionary_encode()).to_pylist() == [
        4,
        None,
        4,
    ]
    assert to_int64(pa.array([b"12", b"\xff"])).to_pylist() == [12, None]
    assert to_int64(pa.nulls(1)).to_pylist() == [None]
    assert to_text(pa.array([12, None])).to_pylist() == ["12", None]


@spark_property_settings
@given(rows=large_lists(st.tuples(bigints, bigints, bigints, bigints)))
@example(
    rows=[
        (MAX,) * 4,
        (MIN,) * 4,
        (MAX, MAX, MIN, 1),
        (MAX, MAX, MIN, 2),
        (MIN, -1, 1, 0),
    ]
)
def test_sum_is_null_only_when_total_overflows(spark, rows):
    columns = dict(zip("abcd", zip(*rows)))
    expected = [plain_bigint(sum(row)) for row in rows]
    assert evaluate(spark, try_sum_four("abcd"), **columns) == expected


@spark_property_settings
@given(values=large_lists(bigints), divisor=st.sampled_from([1, 50, 3_600_000_000]))
def test_floor_division_is_exact(spark, values, divisor):
    expected = [value // divisor for value in values]
    assert evaluate(spark, floor_div(F.col("v"), divisor), v=values) == expected


def test_percentages_round_half_up(spark):
    numerators = [1, 201, 1, 2, 0, 10**13]
    denominators = [800, 20_000, 3, 3, 5, 3 * 10**13]
    unrounded = (
        Decimal(100 * numerator) / denominator
        for numerator, denominator in zip(numerators, denominators)
    )
    expected = [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_UP)) for value in unrounded
    ]
    assert (
        evaluate(
            spark, percentage(F.col("p"), F.col("w")), p=numerators, w=denominators
        )
        == expected
    )


@st.composite
def damaged_json(draw) -> str:
    """Generate synthetic metadata JSON, usually corrupted by a random insertion or deletion."""
    keys = st.sampled_from(["Victim Data", "seal", "x"])
    scalars = st.none() | st.integers() | st.sampled_from(["Set 1", "", 'é"\\\n😀'])
    values = (
        scalars
        | st.lists(scalars, max_size=2)
        | st.dictionaries(keys, scalars, max_size=2)
    )
    pairs = draw(st.lists(st.tuples(keys, values), max_size=3))
    text = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}"
    position = draw(st.integers(0, len(text)))
    inserted = draw(st.sampled_from(["", "", " ", ",", "]", "}", "{}", '"', "'", "\t"]))
    return text[:position] + inserted + text[position + draw(st.integers(0, 1)) :]


# Synthetic inputs that lenient parsers accept, or that resemble the library's internal JSON wrapper.
MALFORMED_JSON = [
    '{"Victim Data": "Set 1",}',
    '{"Victim Data": "Set 1"}]',
    '{"Victim Data": "Set 1"}}',
    '{"Victim Data": "Set 1"}{}',
    '{"Victim Data": "Set 1"},{"seal": "0"}]',
    '{"Victim Data": "Set 1", "x": NaN}',
    '{"Victim Data": "Set 1", "x": 01}',
    '{"Victim Data": "Set 1", "x": "\t"}',
    '{"Victim Data": "Set 1", "seal": tru}',
    '{"Victim Data": "Set 1", "seal": "\\x"}',
    '{"Victim Data": "Set 1", "seal": [\']}',
    '{"Victim Data": [\'], "Victim Data": "Set 1"}',
    '{"Victim Data": "Set 1"} // note',
    '\ufeff{"Victim Data": "Set 1"}',
    '{"Victim Data": {"x": 1, "x": 2}}',
    '{"Victim Data": "Set 1", "Victim Data": {"x": 1, "x": 2}}',
    '{"Victim Data": "Set 1", "Victim Data": [{"x": 1, "x": 2}]}',
    '{"Victim Data": {"x": 1, "x": 2}, "Victim Data": "Set 1"}',
    '{"Victim Data": [{"x": 1, "x": 2}, 3], "Victim Data": "Set 1"}',
    '{"Victim Data": {"y": {"x": 1, "x": 2}, "Victim Data": "Set 2"}, "Victim Data": "Set 1"}',
    '{"x": 1, "x": 2, "Victim Data": "Set 1", "y": 1e999}',
]


@spark_property_settings
@given(texts=large_lists(damaged_json()))
@example(texts=METADATA + MALFORMED_JSON)
def test_metadata_parsing_matches_strict_python_parser(spark, texts):
    objects = [reference_parse_json_object(text) for text in texts]
    values = [(parsed or {}).get("Victim Data") for parsed in objects]
    # Spark replaces an unpaired surrogate with a question mark.
    expected = [
        v.encode(errors="replace").decode() if isinstance(v, str) else None
        for v in values
    ]
    is_object = evaluate(spark, is_json_object(F.col("t")), t=texts)
    assert list(zip(texts, is_object)) == [
        (t, o is not None) for t, o in zip(texts, objects)
    ]
    assert evaluate(spark, extract_victim_data(F.col("t")), t=texts) == expected
