"""Queries that inspect and apply previously trained models."""

from pyspark.sql import DataFrame, SparkSession

from iowarden.operators import alarms, inspection, scoring
from iowarden.operators.features import filter_trainable_rows
from iowarden.plans.detection import detect
from iowarden.queries.inputs import (
    read_feature_rows,
    read_scorable_rows,
    read_usable_rows,
)
from iowarden.schema import SCORED_COLUMNS
from iowarden.sources.models import LINEAR_KINDS, SavedModels
from iowarden.sources.storage import make_temp_path
from iowarden.sources.tables import table_path


def inspect_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature importances of each tree-based model."""
    return inspection.feature_importances(SavedModels.at(spark, data_dir))


def tree_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every saved tree with its size, depth and decision rules."""
    return inspection.describe_trees(SavedModels.at(spark, data_dir))


def score_saved_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable requests with each saved GBT model."""
    return _scores(
        read_usable_rows(spark, data_dir),
        SavedModels.at(spark, data_dir).of_kind("gbt"),
    )


def score_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable requests with each saved random forest and decision tree."""
    saved = SavedModels.at(spark, data_dir).of_kind("forest", "tree")
    return _scores(read_usable_rows(spark, data_dir), saved).drop("margin")


def score_saved_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable requests with each saved logistic regression and linear SVM model."""
    saved = SavedModels.at(spark, data_dir).of_kind(*LINEAR_KINDS)
    return _scores(filter_trainable_rows(read_feature_rows(spark, data_dir)), saved)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the labelled requests without retraining."""
    return scoring.evaluate_models(
        read_usable_rows(spark, data_dir), SavedModels.at(spark, data_dir)
    )


def gbt_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GBT model's loss and error count per round, to show where overfitting starts."""
    return scoring.boosting_curve(
        read_usable_rows(spark, data_dir), SavedModels.at(spark, data_dir)
    )


def raw_to_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarms raised by the latest GBT model on each recording's latest upload."""
    uploads_path = table_path(data_dir, "recording_files")
    output_path = make_temp_path(spark, "detection")
    return detect(spark, uploads_path, data_dir, output_path).drop("reason", "error")


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time elapsed and data written before the first alarm, per model and attack."""
    return alarms.compute_detection_delays(
        read_usable_rows(spark, data_dir), SavedModels.at(spark, data_dir)
    )


def explain_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the latest GBT model's alarms, per recording."""
    return alarms.explain(
        read_scorable_rows(spark, data_dir), SavedModels.at(spark, data_dir)
    )


def _scores(rows: DataFrame, saved: SavedModels) -> DataFrame:
    scored_df = scoring.score_with_models(rows, saved).withColumnRenamed(
        "score", "margin"
    )
    return scored_df.select(
        "model_id", *SCORED_COLUMNS, "margin", "probability", "prediction"
    )
