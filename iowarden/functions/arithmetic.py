"""Overflow-safe arithmetic that is exact over the full 64-bit range and never raises."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_sum_four(col_names: Sequence[str]) -> Column:
    """Sum four bigint columns, returning null if any is null or the exact sum overflows 64 bits.

    Chaining ``try_add`` would also reject sums where only an intermediate result overflows.
    Instead, the quotients and remainders of division by four are summed separately, which cannot
    overflow.
    """
    quotient, remainder = _sum_divmod_sql(col_names)
    return F.when(
        sum_four_fits_bigint(col_names), F.expr(f"({quotient} << 2) | {remainder}")
    )


def sum_four_fits_bigint(col_names: Sequence[str]) -> Column:
    """Return whether the exact sum of four bigint columns fits in 64 bits; null if any is null."""
    quotient, _ = _sum_divmod_sql(col_names)
    return F.expr(f"({quotient} >> 61) in (-1, 0)")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return ``floor(dividend / divisor)`` for a positive divisor, without floating-point error."""
    truncated = F.call_function("div", dividend, F.lit(divisor))
    return truncated - (dividend % divisor < 0).cast("bigint")


def percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for integer counts, rounded half up to two decimals."""
    return floor_div(count * 20_000 + total, total * 2) / 100


def divide_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return ``dividend / divisor``, or 0 where ``divisor`` is 0."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


def _sum_divmod_sql(col_names: Sequence[str]) -> tuple[str, str]:
    """Build SQL expressions for the quotient and remainder of the columns' sum divided by four."""
    remainders = " + ".join(f"({name} & 3)" for name in col_names)
    quotients = " + ".join(f"(({term}) >> 2)" for term in (*col_names, remainders))
    return f"({quotients})", f"(({remainders}) & 3)"
