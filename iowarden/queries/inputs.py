"""Input DataFrames shared by several queries, read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from iowarden.operators.features import (
    derive_features,
    has_all_features,
    is_complete,
    build_training_rows,
    filter_trainable_rows,
)
from iowarden.operators.metrics import filter_valid_scores
from iowarden.plans.features import build_training_table
from iowarden.schema import NUMERIC_COLUMNS
from iowarden.session import ensure_parallelism
from iowarden.sources.storage import make_temp_path
from iowarden.sources.tables import read_table, table_path


def read_complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric columns of the canonical requests, dropping rows where any is null."""
    return (
        read_table(spark, data_dir, "trace_v1")
        .where(is_complete())
        .select(*NUMERIC_COLUMNS)
    )


def read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table rows, including ``recording_id``."""
    return build_training_rows(read_table(spark, data_dir, "trace_v1"))


def materialize_training_table(
    spark: SparkSession, data_dir: str, *, keep_recording_id: bool = True
) -> str:
    """Write the training table to a temporary directory and return its path."""
    input_path = table_path(data_dir, "trace_v1")
    output_path = make_temp_path(spark, "training-table")
    build_training_table(
        spark, input_path, output_path, keep_recording_id=keep_recording_id
    )
    return output_path


def read_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainable feature rows, repartitioned if needed for expensive per-row work."""
    return filter_trainable_rows(
        build_training_rows(ensure_parallelism(read_table(spark, data_dir, "trace_v1")))
    )


def read_scorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_usable_rows``, but without filtering on the label."""
    requests_df = ensure_parallelism(read_table(spark, data_dir, "trace_v1"))
    return derive_features(requests_df).where(has_all_features())


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log rows that are valid for evaluation."""
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))
