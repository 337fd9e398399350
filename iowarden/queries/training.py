"""Queries that train classifiers with their selected hyperparameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators import inspection, learners
from iowarden.operators.classes import class_counts, class_weight
from iowarden.operators.metrics import CONFUSION_CELLS, with_auc_rank
from iowarden.plans import diagnostics
from iowarden.plans.retraining import retrain
from iowarden.plans.training import ExperimentConfig, read_test_scores, train
from iowarden.plans.workflow import recordings_to_models
from iowarden.queries.inputs import read_feature_rows, materialize_training_table
from iowarden.schema import REDUCED_FEATURES, SCORED_COLUMNS
from iowarden.sources.models import SavedModels
from iowarden.sources.recordings import TraceTables
from iowarden.sources.stage_tables import read_training_table
from iowarden.sources.storage import make_temp_path


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees; return the usable requests, with scores on the test rows."""
    return _train_and_list_results(spark, data_dir, learners.GBT)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train elastic-net logistic regression; return the requests as ``train_gbt`` does."""
    return _train_and_list_results(spark, data_dir, learners.LOGISTIC)


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear support vector machine; return the requests, with margins as scores."""
    return _train_and_list_results(spark, data_dir, learners.SVM)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single decision tree; return the requests as ``train_gbt`` does."""
    return _train_and_list_results(spark, data_dir, learners.TREE)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest; return the requests as ``train_gbt`` does."""
    return _train_and_list_results(spark, data_dir, learners.FOREST)


def train_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-weighted forest to improve recall; training rows include their weight."""
    return _train_and_list_results(spark, data_dir, learners.WEIGHTED_FOREST)


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five classifiers on the same split and rank them by test AUC."""
    training_path = materialize_training_table(spark, data_dir)
    output_path = make_temp_path(spark, "models")
    reports_df = train(
        spark, training_path, output_path, learners=learners.DEFAULT_LEARNERS
    )
    metric_cols = (
        "n_rows",
        "n_test",
        "auc_roc",
        "auc_pr",
        "accuracy",
        "f1_benign",
        *CONFUSION_CELLS,
    )
    return with_auc_rank(reports_df, "model_name").select(
        "model_name", "place", *metric_cols
    )


def raw_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow; return row counts per stage and the GBT model's metrics."""
    output_path = make_temp_path(spark, "workflow")
    report_df = recordings_to_models(
        spark, TraceTables.at(spark, data_dir), output_path
    )
    count_cols = (
        "n_recordings",
        "n_ingested",
        "n_complete",
        F.col("n_rows").alias("n_usable"),
    )
    return report_df.select(*count_cols, "n_test", *CONFUSION_CELLS, "auc_roc")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the most recent requests with both the latest saved GBT model and a retrained one."""
    training_path = materialize_training_table(spark, data_dir)
    output_path = make_temp_path(spark, "retrained")
    return retrain(spark, training_path, data_dir, output_path)


def logistic_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all usable rows; report coefficients, final loss and convergence."""
    return diagnostics.report_linear_convergence(read_feature_rows(spark, data_dir))


def compare_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GBT test AUC for both feature sets on row-level and recording-level splits."""
    return diagnostics.run_leakage_comparison(read_feature_rows(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the usable requests with a GBT model before and after a save/load round trip."""
    model_path = make_temp_path(spark, "model")
    scored_df = diagnostics.compare_with_reloaded(
        read_feature_rows(spark, data_dir), model_path
    )
    return scored_df.select(
        *SCORED_COLUMNS, "score_before", "score_after", "prediction"
    )


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GBT without timestamp and process ID; return the saved model's feature importances."""
    saved = _fit_and_load(spark, data_dir, learners.GBT)
    return inspection.feature_importances(saved).drop("model_id")


def trained_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree without timestamp and process ID; return the saved size and rules."""
    return inspection.describe_trees(
        _fit_and_load(spark, data_dir, learners.TREE)
    ).drop("model_id")


def _train_and_list_results(
    spark: SparkSession, data_dir: str, learner: learners.Learner
) -> DataFrame:
    training_path = materialize_training_table(spark, data_dir)
    output_path = make_temp_path(spark, "models")
    train(spark, training_path, output_path, learners=[learner])

    train_df, _ = ExperimentConfig().split(read_training_table(spark, training_path))
    train_results_df = train_df.select(*SCORED_COLUMNS, F.lit("train").alias("side"))
    if learner.balanced:
        train_results_df = train_results_df.withColumn(
            "class_weight", class_weight(class_counts(train_df))
        )
    test_results_df = (
        read_test_scores(spark, output_path)
        .drop("run_name")
        .withColumn("side", F.lit("test"))
    )
    return train_results_df.unionByName(test_results_df, allowMissingColumns=True)


def _fit_and_load(
    spark: SparkSession, data_dir: str, learner: learners.Learner
) -> SavedModels:
    model_path = make_temp_path(spark, "model")
    if diagnostics.fit_on_all_rows(
        read_feature_rows(spark, data_dir), model_path, learner, REDUCED_FEATURES
    ):
        return SavedModels.at(spark, model_path)
    return SavedModels.empty(spark)
