"""Feature profiling statistics and label leakage detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.operators.curves import pairwise_auc, count_by_score
from iowarden.operators.features import feature_array, has_binary_label
from iowarden.operators.ordering import find_range_boundaries
from iowarden.schema import FEATURES

DEFAULT_PERCENTILES = (1, 25, 50, 75, 99)
# A KLL sketch of this size takes 100 kB and has a rank error within 0.07% for 99% of quantiles.
SKETCH_SIZE = 4_096
# Per-task sketches are first merged into this many groups so that no task receives all of them.
MERGE_GROUPS = 512
IDENTIFIER_COLUMNS = ("process_name", "path_name", "process_id", "recording_id")


def summarize_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute row count, zero count, min, max, mean and sample stddev per label and feature."""
    summary_df = (
        _unpivot_features(df, features)
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value") == 0).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            _sample_stddev("value").alias("stddev_value"),
        )
    )
    return _with_feature_names(summary_df, features)


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute approximate quantiles per label and feature using mergeable KLL sketches."""
    sketches = (
        F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE) for c in features
    )
    merged_sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles_df = (
        df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("label", "merge_group")
        .agg(F.count("*").alias("n_rows"), F.array(*sketches).alias("sketches"))
        .select("label", "n_rows", F.posexplode("sketches").alias("feature", "sketch"))
        .groupBy("label", "feature")
        .agg(F.sum("n_rows").alias("n_rows"), merged_sketch.alias("sketch"))
        .withColumn("quantiles", F.kll_sketch_get_quantile_double("sketch", ranks))
        .select("*", F.posexplode("quantiles").alias("position", "quantile_value"))
        .withColumn("percent", F.get(F.lit(list(percentiles)), "position"))
        .select("label", "feature", "percent", "n_rows", "quantile_value")
    )
    return _with_feature_names(quantiles_df, features)


def feature_aucs(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature, using its value as the score."""

    def unpivot_to_scores(wide_df: DataFrame) -> DataFrame:
        return _unpivot_features(wide_df, features).withColumnRenamed("value", "score")

    counts_df = count_by_score(unpivot_to_scores(df), ["feature"])
    auc_df = pairwise_auc(
        counts_df,
        ["feature"],
        find_range_boundaries(df, "score", derive=unpivot_to_scores),
    )
    return _with_feature_names(auc_df, features)


def standardize_features(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> Column:
    """Return an array column of features standardized by their mean and stddev in ``train``.

    Features with zero variance in ``train`` are set to 0.
    """
    long_df = _unpivot_features(train, features)
    stats = (
        long_df.groupBy("feature")
        .agg(F.avg("value"), _sample_stddev("value"))
        .collect()
    )
    scaled_cols = [F.lit(0.0)] * len(features)
    for index, mean, stddev in stats:
        if stddev:
            scaled_cols[index] = (F.col(features[index]) - mean) / stddev
    return F.array(*scaled_cols)


def label_leakage(
    requests_df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Measure each column's leakage as the accuracy of predicting the majority label per value."""
    string_values = F.array(*(F.col(name).cast("string") for name in columns))
    label_counts_df = (
        requests_df.where(has_binary_label())
        .select("label", F.posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
    )
    n_rows = F.col("positives") + F.col("negatives")
    is_pure = F.least("positives", "negatives") == 0
    majority_class_count = F.greatest(F.sum("positives"), F.sum("negatives"))
    return label_counts_df.groupBy(
        F.get(F.lit(list(columns)), "position").alias("column_name")
    ).agg(
        F.count("*").alias("n_values"),
        F.count_if(is_pure).alias("n_pure_values"),
        F.sum(F.when(is_pure, n_rows).otherwise(0)).alias("n_pure_rows"),
        (F.sum(F.greatest("positives", "negatives")) / F.sum(n_rows)).alias(
            "lookup_accuracy"
        ),
        (majority_class_count / F.sum(n_rows)).alias("baseline_accuracy"),
    )


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to long format with ``feature`` as an index, which groups faster than a string."""
    return df.select(
        "label", F.posexplode(feature_array(features)).alias("feature", "value")
    )


def _with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", F.get(F.lit(list(features)), "feature"))


def _sample_stddev(column: str) -> Column:
    """Return the sample stddev, forced to 0 for a constant column to remove merge rounding error."""
    return F.stddev_samp(column) * (F.min(column) != F.max(column)).cast("double")
