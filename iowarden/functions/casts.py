"""Safe casts from any source column type to bigint.

Fractions are truncated toward zero, booleans become 1 or 0, timestamps become epoch microseconds,
and strings must be plain decimal numbers. Everything else, including NaN and out-of-range values,
becomes null. The casts never raise, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Matches a decimal number with optional surrounding spaces; group 1 is the integer part.
DECIMAL_PATTERN = r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"
NONZERO_FRACTION_PATTERN = r"\.0*[1-9]"
# 64-bit integers lie in [-BIGINT_BOUND, BIGINT_BOUND).
BIGINT_BOUND = 2**63

_FLOAT_TYPES = (FloatType, DoubleType)


def to_bigint(value: Column, source_type: DataType) -> Column:
    """Cast ``value`` from ``source_type`` to bigint, returning null if it cannot be converted."""
    if isinstance(source_type, IntegralType | BooleanType):
        return value.cast("bigint")
    if isinstance(source_type, _FLOAT_TYPES):
        # Spark's built-in range check accepts 2**63. NaN compares greater than every number.
        in_range = (value >= float(-BIGINT_BOUND)) & (value < float(BIGINT_BOUND))
        return F.when(in_range, value).cast("bigint")
    if isinstance(source_type, DecimalType):
        return value.try_cast("bigint")
    if isinstance(source_type, StringType):
        integer_part = F.get(F.regexp_extract_all(value, F.lit(DECIMAL_PATTERN), 1), 0)
        return integer_part.try_cast("bigint")
    if isinstance(source_type, TimestampType):
        return F.unix_micros(value)
    if isinstance(source_type, TimestampNTZType):
        seconds = (value - F.expr("timestamp_ntz'1970-01-01'")).cast("decimal(20, 6)")
        return (seconds * 1_000_000).cast("bigint")
    return F.lit(None).cast("bigint")


def has_fraction(value: Column, source_type: DataType) -> Column:
    """Return whether ``to_bigint`` truncates a non-zero fraction from a value that it accepts."""
    if isinstance(source_type, (*_FLOAT_TYPES, DecimalType)):
        return value != to_bigint(value, source_type)
    if isinstance(source_type, StringType):
        return value.rlike(NONZERO_FRACTION_PATTERN)
    return F.lit(False)
