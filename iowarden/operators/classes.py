"""Class distributions, plus the weights and sampling rates that correct class imbalance."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import percentage


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count and percentage per label, with the overall total, sorted by label."""
    counts = df.groupBy("label").agg(F.count("*").alias("n_rows"))
    with_total = counts.withColumn("total_rows", counts.agg(F.sum("n_rows")).scalar())
    pct = percentage(F.col("n_rows"), F.col("total_rows")).alias("pct")
    return with_total.select("label", "n_rows", pct, "total_rows").orderBy("label")


def class_counts(df: DataFrame) -> dict[int, int]:
    """Count the rows with labels 0 and 1, omitting any label that has no rows."""
    counts = df.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
    return {label: count for label, count in enumerate(counts) if count}


def balancing_rates(counts: Mapping[int, int]) -> dict[int, float]:
    """Return the sampling rates that downsample each class to the size of the minority class."""
    return {label: min(counts.values()) / count for label, count in counts.items()}


def class_weight(counts: Mapping[int, int]) -> Column:
    """Return row weights that give each class equal total weight and sum to the row count."""
    total = sum(counts.values())
    return map_label_values(
        {label: total / (len(counts) * count) for label, count in counts.items()}
    )


def map_label_values(value_by_label: Mapping[int, float]) -> Column:
    """Map each row's label to its value in ``value_by_label``, or to null if it has none."""
    result = F.lit(None).cast("double")
    for label, value in value_by_label.items():
        result = F.when(F.col("label") == label, float(value)).otherwise(result)
    return result
