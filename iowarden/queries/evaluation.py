"""Evaluation metrics for previous runs, computed from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from iowarden.operators import curves, metrics
from iowarden.queries.inputs import read_valid_scores
from iowarden.sources.tables import read_table

RUN_KEYS = ("run_name",)


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC for each run."""
    return curves.exact_auc(read_valid_scores(spark, data_dir), RUN_KEYS).drop(
        "n_negative"
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUCs using about 1,000 bins, avoiding a full sort of the scores."""
    return curves.binned_auc(read_valid_scores(spark, data_dir), RUN_KEYS).drop(
        "n_positive", "n_negative"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's ROC and precision-recall curves."""
    return curves.curve_points(read_valid_scores(spark, data_dir), RUN_KEYS)


def alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's highest-recall thresholds at false positive rates up to 0.1%, 1% and 5%."""
    return curves.thresholds_for_budgets(read_valid_scores(spark, data_dir), RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 2x2 confusion matrix of actual versus predicted classes."""
    return metrics.to_confusion_matrix(
        metrics.confusion_counts(read_valid_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its per-class and weighted precision, recall and F1."""
    return metrics.classification_report(
        metrics.confusion_counts(read_valid_scores(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs by ROC AUC."""
    ranked_df = metrics.with_auc_rank(
        metrics.evaluate(read_valid_scores(spark, data_dir), RUN_KEYS), "run_name"
    )
    return ranked_df.select(
        "run_name", "place", "auc_roc", "auc_pr", "f1_benign", "accuracy"
    )


def recording_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recording per run as detected, missed, false alarm or quiet."""
    return metrics.recording_outcomes(read_valid_scores(spark, data_dir), RUN_KEYS)


def metrics_by_victim_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics per victim dataset, including those excluded from ingestion."""
    recordings_df = read_table(spark, data_dir, "recordings")
    return metrics.quality_by_victim_set(
        read_valid_scores(spark, data_dir), recordings_df, RUN_KEYS
    )
