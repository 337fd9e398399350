"""Exact distributed running sums using range partitioning.

A window over a whole group sorts that group in one task. This module instead splits the ordered
values into ranges of roughly equal size. Windows run within each range, and only the per-range
totals are sorted across the group. The range boundaries affect load balance, never the result.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED
from iowarden.session import count_splits, get_shuffle_parallelism

MIN_RANGES = 1_024
RANGES_PER_TASK = 4
# As in Spark's RangePartitioner, boundaries are chosen by sampling a few values per range.
SAMPLES_PER_RANGE = 20
# The sample fraction is derived from a low estimate of the input row count, and is capped.
ESTIMATED_ROWS_PER_SPLIT = 500_000
MAX_SAMPLE_FRACTION = 0.01


def find_range_boundaries(
    df: DataFrame, column: str, derive: Callable[[DataFrame], DataFrame] | None = None
) -> list[float]:
    """Return sorted boundaries that split the finite values of ``column`` into equal-sized ranges.

    If the column is expensive to compute, pass a ``derive`` function that computes it from ``df``;
    it is then applied only to the sampled rows. The sample size does not grow with the input.
    """
    n_ranges = max(
        MIN_RANGES, RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    )
    sample_size = SAMPLES_PER_RANGE * n_ranges
    estimated_rows = ESTIMATED_ROWS_PER_SPLIT * max(1, count_splits(df))
    sample_df = df.sample(min(MAX_SAMPLE_FRACTION, sample_size / estimated_rows), SEED)
    values_df = (derive(sample_df) if derive else sample_df).select(
        F.col(column).cast("double")
    )
    samples = (
        values_df.orderBy(F.rand(SEED + 1)).limit(sample_size).toArrow()[0].to_numpy()
    )
    sorted_values = np.unique(samples[np.isfinite(samples)] + 0.0)
    return sorted_values[:: len(sorted_values) // n_ranges + 1].tolist()


def with_range_no(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``range_no``, a bucket index that is non-decreasing in ``column`` and equal for ties."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
    # Adding 0.0 normalises -0.0 to 0.0, which Bucketizer treats as distinct. Making range_no
    # non-nullable stops joins on it from pushing a second bucket lookup down to the scan.
    return (
        bucketizer.transform(df.withColumn("_value", F.col(column) + 0.0))
        .withColumn("range_no", F.coalesce(F.col("_bucket").cast("int"), F.lit(0)))
        .drop("_value", "_bucket")
    )


def with_running_sums(
    df: DataFrame,
    value_columns: Sequence[str],
    *,
    groups: Sequence[str],
    sections: Sequence[str],
    order: Column,
) -> DataFrame:
    """Add an inclusive ``running_<column>`` and a ``total_<column>`` per group and value column.

    Within a group, rows are ordered by the ``sections`` columns and then by ``order``. Each section
    must be small enough for a single task. Group and section keys must not be null.
    """
    partition_keys = [*groups, *sections]
    group_window = Window.partitionBy(*groups)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    across_sections = group_window.orderBy(*sections).rowsBetween(*running_frame)
    within_section = (
        Window.partitionBy(*partition_keys).orderBy(order).rowsBetween(*running_frame)
    )

    section_sums_df = df.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    offsets_df = section_sums_df.select(
        *partition_keys,
        *(
            (F.sum(c).over(across_sections) - F.col(c)).alias(f"_before_{c}")
            for c in value_columns
        ),
        *(F.sum(c).over(group_window).alias(f"total_{c}") for c in value_columns),
    )
    return (
        df.withColumns(
            {f"_within_{c}": F.sum(c).over(within_section) for c in value_columns}
        )
        .join(offsets_df, partition_keys)
        .select(
            *df.columns,
            *(
                F.expr(f"_before_{c} + _within_{c}").alias(f"running_{c}")
                for c in value_columns
            ),
            *(f"total_{c}" for c in value_columns),
        )
    )


def exact_percentile(df: DataFrame, column: str, percent: int) -> float | None:
    """Return the smallest value with at least ``percent`` percent of rows at or below it, or None."""
    counts_df = with_range_no(
        df.groupBy(column).count(), column, find_range_boundaries(df, column)
    )
    cumulative_df = with_running_sums(
        counts_df, ["count"], groups=[], sections=["range_no"], order=F.asc(column)
    )
    reaches_percentile = 100 * F.col("running_count") >= percent * F.col("total_count")
    return cumulative_df.where(reaches_percentile).agg(F.min(column)).first()[0]
