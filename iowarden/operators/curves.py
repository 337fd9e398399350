"""ROC and precision-recall curves, AUC metrics, and alarm thresholds.

The functions take a DataFrame with a binary ``label`` and a finite ``score``, plus the grouping
columns. Rows are first aggregated per distinct score, so heavily tied scores do not cause skew.
Ranking is then partitioned by score range, so a large group is never sorted in a single task.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iowarden.operators.ordering import (
    find_range_boundaries,
    with_range_no,
    with_running_sums,
)
from iowarden.session import get_shuffle_parallelism
from iowarden.sources.sinks import materialize

# False alarms allowed per thousand benign requests.
FALSE_ALARM_BUDGETS = (1, 10, 50)
N_BINS = 1_000

_COUNT_COLUMNS = ("n_positive", "n_negative")


def count_by_score(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``n_positive`` and ``n_negative`` per group and distinct score."""
    return scored_df.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    )


def curve_points(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ROC and precision-recall points, with each distinct score as an inclusive threshold."""
    tp = F.col("running_n_positive")
    fp = F.col("running_n_negative")
    return _cumulative_score_counts(scored_df, groups).select(
        *groups,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "total_n_positive").alias("recall"),
        F.try_divide(fp, "total_n_negative").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def exact_auc(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact ``auc_roc`` and ``auc_pr`` per group; null if a required class is missing."""
    return auc_from_counts(
        count_by_score(scored_df, groups),
        groups,
        find_range_boundaries(scored_df, "score"),
    )


def auc_from_counts(
    counts_df: DataFrame, groups: Sequence[str], boundaries: Sequence[float]
) -> DataFrame:
    """Compute ``exact_auc`` from ``count_by_score`` output, summing any extra counts per group."""
    return _trapezoidal_auc(
        _add_cumulative_counts(counts_df, groups, boundaries),
        groups,
        _sum_count_columns(counts_df, groups),
    )


def binned_auc(
    scored_df: DataFrame, groups: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Approximate ``exact_auc``, shuffling only about ``n_bins`` counts per task and group.

    Bin edges are per-class quantiles, so the minority class gets the same resolution as the
    majority class. A score equal to an edge gets its own bin, which keeps heavy ties exact.
    """
    n_quantiles = max(1, n_bins // 4)
    probabilities = F.lit(np.linspace(1 / n_quantiles, 1, n_quantiles))
    quantiles = [
        F.percentile_approx(
            F.when(F.col("label") == label, F.col("score")), probabilities, 2 * n_bins
        )
        for label in (0, 1)
    ]
    bin_edges = F.sort_array(
        F.array_distinct(F.flatten(F.array_compact(F.array(*quantiles))))
    )
    grouped = scored_df.coalesce(
        get_shuffle_parallelism(scored_df.sparkSession)
    ).groupBy(*groups)
    edges_df = materialize(grouped.agg(bin_edges.alias("borders")), "score-borders")

    # Binary search for the number of bin edges below each score, unrolled into one step per bit.
    joined_df = scored_df.join(edges_df, list(groups)).withColumn("below", F.lit(0))
    for bit in reversed(range((2 * n_quantiles).bit_length())):
        step_expr = (
            f"if(get(borders, below + {2**bit - 1}) < score, below + {2**bit}, below)"
        )
        joined_df = joined_df.withColumn("below", F.expr(step_expr))
    binned_df = joined_df.withColumn(
        "score", F.expr("2 * below + int(get(borders, below) <=> score)")
    )

    counts_df = count_by_score(binned_df, groups)
    score_desc_window = Window.partitionBy(*groups).orderBy(F.desc("score"))
    cumulative_df = counts_df.withColumns(
        {f"running_{c}": F.sum(c).over(score_desc_window) for c in _COUNT_COLUMNS}
    )
    return _trapezoidal_auc(
        cumulative_df, groups, _sum_count_columns(counts_df, groups)
    )


def thresholds_for_budgets(
    scored_df: DataFrame,
    groups: Sequence[str],
    budgets: Sequence[int] = FALSE_ALARM_BUDGETS,
) -> DataFrame:
    """Return, per group, the lowest threshold within each false alarm budget (per mille)."""

    def select_operating_point(budget: int) -> Column:
        within_budget = (
            F.col("running_n_negative") * 1000 <= F.col("total_n_negative") * budget
        )
        tp, fp = (
            F.max(F.when(within_budget, F.col(f"running_{c}")).otherwise(0))
            for c in _COUNT_COLUMNS
        )
        return F.struct(
            F.lit(budget).alias("budget_per_mille"),
            F.min(F.when(within_budget, F.col("score"))).alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            F.try_divide(tp, F.max("total_n_positive")).alias("recall"),
        )

    points = F.array(*map(select_operating_point, budgets)).alias("points")
    return (
        _cumulative_score_counts(scored_df, groups)
        .groupBy(*groups)
        .agg(points)
        .select(*groups, F.inline("points"))
    )


def pairwise_auc(
    counts_df: DataFrame, groups: Sequence[str], boundaries: Sequence[float]
) -> DataFrame:
    """Compute ``auc_roc`` as the fraction of concordant positive-negative pairs; ties count half.

    ``counts_df`` has the schema of ``count_by_score`` and may have extra count columns; all counts
    are summed per group. Pairs within a score range are counted locally, and pairs across ranges
    from the range totals. This avoids a join, scans ``counts_df`` once, and allows null group keys.
    """
    sum_exprs = _sum_count_columns(counts_df, groups)
    positives = F.col("n_positive").cast("double")
    negatives = F.col("n_negative")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    within_range = (
        Window.partitionBy(*groups, "range_no")
        .orderBy("score")
        .rowsBetween(*running_frame)
    )
    across_ranges = (
        Window.partitionBy(*groups).orderBy("range_no").rowsBetween(*running_frame)
    )
    concordant_within = positives * (
        F.sum(negatives).over(within_range) - negatives / 2
    )
    concordant_across = positives * (F.sum(negatives).over(across_ranges) - negatives)
    n_pairs = F.sum(positives) * F.sum(negatives)
    return (
        with_range_no(counts_df, "score", boundaries)
        .withColumn("wins", concordant_within)
        .groupBy(*groups, "range_no")
        .agg(*sum_exprs, F.sum("wins").alias("wins"))
        .withColumn("wins", F.col("wins") + concordant_across)
        .groupBy(*groups)
        .agg(*sum_exprs, F.try_divide(F.sum("wins"), n_pairs).alias("auc_roc"))
    )


def _sum_count_columns(counts_df: DataFrame, groups: Sequence[str]) -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*groups, "score")
    ]


def _cumulative_score_counts(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return _add_cumulative_counts(
        count_by_score(scored_df, groups),
        groups,
        find_range_boundaries(scored_df, "score"),
    )


def _add_cumulative_counts(
    counts_df: DataFrame, groups: Sequence[str], boundaries: Sequence[float]
) -> DataFrame:
    """Add running sums of the class counts in descending score order."""
    bucketed_df = with_range_no(counts_df, "score", boundaries)
    descending_df = bucketed_df.withColumn("range_no", -F.col("range_no"))
    return with_running_sums(
        descending_df,
        _COUNT_COLUMNS,
        groups=groups,
        sections=["range_no"],
        order=F.desc("score"),
    )


def _trapezoidal_auc(
    cumulative_df: DataFrame, groups: Sequence[str], sum_exprs: Sequence[Column]
) -> DataFrame:
    # The previous curve point is derived from each row's own counts, so no lag window is needed.
    positives, negatives = (F.col(name).cast("double") for name in _COUNT_COLUMNS)
    tp, fp = (F.col(f"running_{name}") for name in _COUNT_COLUMNS)
    precision = tp / (tp + fp)
    prev_precision = F.try_divide(tp - positives, tp + fp - positives - negatives)
    roc_area = F.sum(negatives * (tp - positives / 2))
    pr_area = F.sum(positives * (precision + F.coalesce(prev_precision, precision)) / 2)
    return cumulative_df.groupBy(*groups).agg(
        (F.sum("n_positive") + F.sum("n_negative")).alias("n_rows"),
        *sum_exprs,
        F.try_divide(roc_area, F.sum(positives) * F.sum(negatives)).alias("auc_roc"),
        F.try_divide(pr_area, F.sum(positives)).alias("auc_pr"),
    )
