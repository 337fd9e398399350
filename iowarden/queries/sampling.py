"""Queries for class balance, sampling, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators import classes
from iowarden.operators.features import has_binary_label
from iowarden.operators.sampling import with_fold, with_side
from iowarden.plans.features import (
    downsample,
    compare_sample_balance,
    write_balanced_sample,
)
from iowarden.queries.inputs import (
    read_complete_requests,
    read_feature_rows,
    materialize_training_table,
)
from iowarden.schema import SCORED_COLUMNS
from iowarden.sources.storage import make_temp_path

SAMPLE_FRACTION = 0.05
SAMPLE_FILES = 4


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training table rows per label, with percentages and the total."""
    return classes.class_balance(read_complete_requests(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled request with a weight that balances the two classes."""
    labelled_df = read_complete_requests(spark, data_dir).where(has_binary_label())
    weight_col = classes.class_weight(classes.class_counts(labelled_df))
    return labelled_df.select(*SCORED_COLUMNS, weight_col.alias("class_weight"))


def downsample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 5% sample of the training table, stratified by class."""
    training_path = materialize_training_table(spark, data_dir, keep_recording_id=False)
    return downsample(
        spark, training_path, make_temp_path(spark, "sample"), SAMPLE_FRACTION
    )


def sample_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 5% sample as 4 files and compare its class balance with the training table's."""
    training_path = materialize_training_table(spark, data_dir, keep_recording_id=False)
    sample_path = make_temp_path(spark, "sample")
    downsample(spark, training_path, sample_path, SAMPLE_FRACTION, n_files=SAMPLE_FILES)
    return compare_sample_balance(spark, training_path, sample_path)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an approximately class-balanced sample and return its sampling rates and counts."""
    features_df = read_feature_rows(spark, data_dir).drop("recording_id")
    return write_balanced_sample(features_df, make_temp_path(spark, "balanced-sample"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete request to train or test using a reproducible 80/20 split."""
    return with_side(read_complete_requests(spark, data_dir))


def recording_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by recording and return each recording's assignment and row counts."""
    requests_df = read_complete_requests(spark, data_dir)
    recordings_df = requests_df.groupBy("recording_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    return with_side(recordings_df, "recording").select(
        "recording_id", "side", "n_rows", "n_positive"
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete request to one of three cross-validation folds."""
    return with_fold(read_complete_requests(spark, data_dir))
