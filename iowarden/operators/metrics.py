"""Classification metrics, all derived from confusion counts computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import divide_or_zero
from iowarden.functions.metadata import extract_victim_data
from iowarden.operators.curves import auc_from_counts, pairwise_auc
from iowarden.operators.features import has_binary_label
from iowarden.operators.ordering import find_range_boundaries
from iowarden.operators.salting import join_salted

# Confusion cell -> (label, prediction), with ransomware as the positive class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_METRICS = ("precision", "recall", "f1")


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep the rows that have a binary label, a binary prediction and a finite score."""
    # NaN sorts above infinity, so the comparison excludes it too.
    is_finite = F.abs("score") < float("inf")
    return scored_df.where(
        has_binary_label() & F.col("prediction").isin(0, 1) & is_finite
    )


def confusion_counts(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return scored_df.groupBy(*groups).agg(
        *(
            F.count_if(is_in_confusion_cell(cell)).alias(cell)
            for cell in CONFUSION_CELLS
        )
    )


def is_in_confusion_cell(cell: str) -> Column:
    """Check whether a scored row falls in the given confusion matrix cell."""
    label, prediction = CONFUSION_CELLS[cell]
    return F.expr(f"label = {label} and prediction = {prediction}")


def accuracy() -> Column:
    """Compute accuracy from a row of confusion counts; null if all counts are 0."""
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp)")


def to_confusion_matrix(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Reshape confusion counts to one row per actual class and one column per predicted class."""
    stack_expr = (
        "stack(2, 0L, tn, fp, 1L, fn, tp) as (actual_label, predicted_0, predicted_1)"
    )
    return counts_df.select(*groups, F.expr(stack_expr))


def classification_report(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return support, precision, recall and F1 per class and as a support-weighted average."""
    class_structs = [
        F.struct(
            F.lit(name).alias("class_name"), *(v.alias(k) for k, v in metrics.items())
        )
        for name, metrics in _class_metric_columns().items()
    ]
    return counts_df.select(
        *groups, F.inline(F.array(*class_structs)), accuracy().alias("accuracy")
    )


def evaluate(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return one row per group with ROC and PR AUC, confusion counts, accuracy and class metrics.

    The class metrics are named ``<precision|recall|f1>_<benign|ransomware|weighted>``.
    """
    metric_columns = {
        f"{metric}_{name}": metrics[metric]
        for name, metrics in _class_metric_columns().items()
        for metric in CLASS_METRICS
    }
    score_counts_df = _with_label_counts(
        confusion_counts(scored_df, [*groups, "score"])
    )
    auc_df = auc_from_counts(
        score_counts_df, groups, find_range_boundaries(scored_df, "score")
    )
    return auc_df.withColumns({"accuracy": accuracy(), **metric_columns})


def with_auc_rank(evaluations_df: DataFrame, name_column: str) -> DataFrame:
    """Rank models or runs by descending ``auc_roc``, breaking ties by ``name_column``."""
    rank_window = Window.orderBy(F.desc_nulls_last("auc_roc"), name_column)
    return evaluations_df.withColumn("place", F.row_number().over(rank_window))


def recording_outcomes(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the confusion counts and overall detection ``outcome`` of each recording."""
    outcome = (
        F.when(F.col("tp") > 0, "detected")
        .when(F.col("fn") > 0, "missed")
        .when(F.col("fp") > 0, "false_alarm")
        .otherwise("quiet")
    )
    with_recording_df = scored_df.where(F.isnotnull("recording_id"))
    return confusion_counts(with_recording_df, [*groups, "recording_id"]).withColumn(
        "outcome", outcome
    )


def quality_by_victim_set(
    scored_df: DataFrame, recordings_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return confusion counts and ``auc_roc`` per group and victim dataset (null if unknown).

    Only the recording ID and dataset name are joined. The join is salted to handle skew from very
    large recordings.
    """
    victim_sets_df = recordings_df.select(
        "recording_id", extract_victim_data(F.col("metadata")).alias("victim_data")
    )
    group_keys = [*groups, "victim_data"]
    joined_df = join_salted(scored_df, victim_sets_df, ["recording_id"], "left")
    score_counts_df = confusion_counts(joined_df, [*group_keys, "score"])
    return aggregate_counts_and_auc(
        score_counts_df, group_keys, find_range_boundaries(scored_df, "score")
    )


def aggregate_counts_and_auc(
    score_counts_df: DataFrame, groups: Sequence[str], boundaries: Sequence[float]
) -> DataFrame:
    """Roll up per-score confusion counts to the group level and add ``auc_roc``."""
    totals_df = pairwise_auc(_with_label_counts(score_counts_df), groups, boundaries)
    return totals_df.select(*groups, *CONFUSION_CELLS, "auc_roc")


def _with_label_counts(counts_df: DataFrame) -> DataFrame:
    # Follow CONFUSION_CELLS order so Spark sees the same aggregation with or without column pruning.
    return counts_df.withColumns(
        {"n_negative": F.expr("tn + fp"), "n_positive": F.expr("fn + tp")}
    )


def _class_metric_columns() -> dict[str, dict[str, Column]]:
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)

    def build_class_metrics(
        true_pos: Column, false_neg: Column, false_pos: Column
    ) -> dict[str, Column]:
        support = true_pos + false_neg
        n_predicted = true_pos + false_pos
        return {
            "support": support,
            "precision": divide_or_zero(true_pos, n_predicted),
            "recall": divide_or_zero(true_pos, support),
            "f1": divide_or_zero(2 * true_pos, support + n_predicted),
        }

    benign = build_class_metrics(tn, fp, fn)
    ransomware = build_class_metrics(tp, fn, fp)
    weighted = {"support": benign["support"] + ransomware["support"]}
    for metric in CLASS_METRICS:
        weighted_sum = (
            benign[metric] * benign["support"]
            + ransomware[metric] * ransomware["support"]
        )
        weighted[metric] = divide_or_zero(weighted_sum, weighted["support"])
    return {"benign": benign, "ransomware": ransomware, "weighted": weighted}
