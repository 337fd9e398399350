"""Arrow equivalents of ``casts``, for files whose schema is only known inside a task."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc

from iowarden.functions.casts import BIGINT_BOUND, DECIMAL_PATTERN


def to_int64(values: pa.Array) -> pa.Array:
    """Cast ``values`` to int64, returning null for values that cannot be converted."""
    dtype = values.type
    if pa.types.is_dictionary(dtype):
        return to_int64(values.dictionary).take(values.indices)
    if pa.types.is_decimal(dtype):
        truncated = values.cast(pa.decimal256(76, 0), safe=False)
        return _null_out_of_range(truncated, Decimal(BIGINT_BOUND)).cast(pa.int64())
    if pa.types.is_signed_integer(dtype) or pa.types.is_boolean(dtype):
        return values if dtype == pa.int64() else values.cast(pa.int64())
    if pa.types.is_floating(dtype):
        return _null_out_of_range(
            pc.trunc(values.cast(pa.float64())), float(BIGINT_BOUND)
        ).cast(pa.int64())
    if pa.types.is_timestamp(dtype):
        return values.cast(pa.timestamp("us", dtype.tz), safe=False).cast(pa.int64())
    return _parse_integer_part(to_text(values))


def to_text(values: pa.Array) -> pa.Array:
    """Cast ``values`` to strings, returning all nulls if the type does not support the cast."""
    try:
        return values.cast(pa.string(), safe=False)
    except pa.ArrowNotImplementedError:
        return pa.nulls(len(values), pa.string())


def _parse_integer_part(text: pa.Array) -> pa.Array:
    numeric_text = pc.if_else(
        pc.match_substring_regex(text, DECIMAL_PATTERN), text, None
    )
    integer_part = pc.replace_substring_regex(numeric_text, DECIMAL_PATTERN, r"\1")
    # Prefilter as doubles to avoid decimal overflow, then check the exact int64 bounds as decimals.
    bounded = pc.if_else(
        pc.less(pc.abs(integer_part.cast(pa.float64())), 1e20), integer_part, None
    )
    return _null_out_of_range(
        bounded.cast(pa.decimal128(38, 0)), Decimal(BIGINT_BOUND)
    ).cast(pa.int64())


def _null_out_of_range(values: pa.Array, bound: float | Decimal) -> pa.Array:
    in_range = pc.and_(pc.greater_equal(values, -bound), pc.less(values, bound))
    return pc.if_else(in_range, values, None)
