"""Queries for building the training table and profiling its features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators import profile
from iowarden.operators.features import feature_array, filter_trainable_rows
from iowarden.operators.sampling import with_side
from iowarden.plans.features import build_training_table, quarantine_unusable
from iowarden.plans.workflow import recordings_to_features
from iowarden.queries.inputs import read_feature_rows, read_usable_rows
from iowarden.schema import REDUCED_FEATURES
from iowarden.sources.recordings import TraceTables
from iowarden.sources.storage import make_temp_path
from iowarden.sources.tables import read_table, table_path


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: 19 features and a label per complete request."""
    output_path = make_temp_path(spark, "training-table")
    return build_training_table(spark, table_path(data_dir, "trace_v1"), output_path)


def raw_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the approved recordings and return the training table built from them."""
    output_path = make_temp_path(spark, "workflow")
    return recordings_to_features(spark, TraceTables.at(spark, data_dir), output_path)


def unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the requests that no model can use and return them with the rejection reason."""
    output_path = make_temp_path(spark, "unusable-rows")
    return quarantine_unusable(spark, table_path(data_dir, "trace_v1"), output_path)


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble dense vectors of the full and reduced feature sets for each trainable request."""
    return filter_trainable_rows(read_feature_rows(spark, data_dir)).select(
        "recording_id",
        "label",
        feature_array().alias("features"),
        feature_array(REDUCED_FEATURES).alias("reduced_features"),
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable request's features, raw and standardised with train set statistics."""
    split_df = with_side(filter_trainable_rows(read_feature_rows(spark, data_dir)))
    scaled_col = profile.standardize_features(
        train=split_df.where(F.col("side") == "train")
    )
    features_col = feature_array().alias("features")
    return split_df.select(
        "recording_id", "label", "side", features_col, scaled_col.alias("scaled")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, standard deviation and zero count per feature and class."""
    return profile.summarize_features(read_usable_rows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail percentiles per feature and class."""
    return profile.feature_quantiles(read_usable_rows(spark, data_dir))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC, as a baseline and a check for label leakage."""
    return profile.feature_aucs(read_usable_rows(spark, data_dir))


def identifier_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage from name and ID columns, which is why name columns are dropped."""
    return profile.label_leakage(read_table(spark, data_dir, "trace_v1"))
