"""Training jobs: fit models with fixed hyperparameters, or run a grid search first.

Both jobs hold out a test set and write the following to the output directory for each learner::

    <Name>/               the model, as an MLlib pipeline that includes its feature names
    test_scores/<Name>/   the score and prediction for each test row
    reports/<Name>/       one row: parameters, convergence or size, test metrics, search results
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED
from iowarden.operators.features import filter_trainable_rows
from iowarden.operators.learners import GBT, Learner
from iowarden.operators.metrics import CONFUSION_CELLS, evaluate, filter_valid_scores
from iowarden.operators.sampling import N_FOLDS, TEST_FRACTION, with_fold, with_side
from iowarden.operators.training import (
    TrainingSet,
    describe_fit,
    get_fitted_params,
    sort_for_scoring,
    training_set,
    with_scores,
)
from iowarden.operators.tuning import Trial, best_trial, cross_validate
from iowarden.plans.features import write_sample
from iowarden.schema import FEATURES, SCORED_COLUMNS, build_schema_ddl
from iowarden.session import map_concurrently, ensure_parallelism
from iowarden.sources import storage
from iowarden.sources.models import save_pipeline
from iowarden.sources.sinks import save_table, write_table
from iowarden.sources.stage_tables import read_training_table
from iowarden.sources.tables import create_report_df

log = logging.getLogger(__name__)

TEST_SCORES_SCHEMA = (
    f"run_name string, {build_schema_ddl(SCORED_COLUMNS)}, score double, prediction int"
)
REPORT_SCHEMA = """
    model_name string, model_path string, params map<string, string>, features array<string>,
    n_rows bigint, n_test bigint,
    auc_roc double, auc_pr double, accuracy double,
    precision_benign double, recall_benign double, f1_benign double,
    precision_ransomware double, recall_ransomware double, f1_ransomware double,
    precision_weighted double, recall_weighted double, f1_weighted double,
    tn bigint, fp bigint, fn bigint, tp bigint,
    n_trees int, total_nodes bigint, depth int,
    iterations int, converged boolean, final_loss double, last_improvement double,
    n_searched bigint, cv_auc double, best_params array<double>,
    trials array<struct<setting_no: int, setting: map<string, double>, fold_aucs: array<double>,
                        mean_auc: double, is_best: boolean>>
"""


@dataclass(frozen=True)
class ExperimentConfig:
    """Feature set, train/test split and cross-validation settings for an experiment."""

    features: Sequence[str] = FEATURES
    split_by: str = "row"
    test_fraction: float = TEST_FRACTION
    n_folds: int = N_FOLDS
    seed: int = SEED

    def with_side(self, df: DataFrame) -> DataFrame:
        """Filter to trainable rows and add a ``side`` column with the train/test assignment."""
        return with_side(
            filter_trainable_rows(df), self.split_by, self.test_fraction, self.seed
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a training table into train and test DataFrames."""
        split_df = self.with_side(df)
        is_test = F.col("side") == "test"
        return split_df.where(~is_test).drop("side"), split_df.where(is_test).drop(
            "side"
        )


def train(
    spark: SparkSession, table_path: str, output: str, **options: Any
) -> DataFrame:
    """Run ``train_models`` on the training table at ``table_path``."""
    storage.validate_no_path_overlap(spark, table_path, output)
    return train_models(read_training_table(spark, table_path), output, **options)


def tune(
    spark: SparkSession, table_path: str, output: str, **options: Any
) -> DataFrame:
    """Run ``tune_models`` on the training table at ``table_path``."""
    storage.validate_no_path_overlap(spark, table_path, output)
    return tune_models(read_training_table(spark, table_path), output, **options)


def train_models(
    df: DataFrame,
    output: str,
    learners: Sequence[Learner] = (GBT,),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Fit, evaluate and save each learner on the same split of ``df``, and return the reports."""
    train_df, test_df = experiment.split(df)
    with training_set(
        train_df, experiment.features, for_trees=_has_tree_learners(learners)
    ) as train_set:
        return _fit_learners(
            train_set, test_df, output, [(learner, {}) for learner in learners]
        )


def tune_models(
    df: DataFrame,
    output: str,
    learners: Sequence[Learner] = (GBT,),
    experiment: ExperimentConfig = ExperimentConfig(),
    sample_fraction: float | None = None,
) -> DataFrame:
    """Run a cross-validated grid search per learner, then refit with the best hyperparameters.

    With ``sample_fraction``, the search runs on a stratified sample of the training set, which is
    saved to ``search_sample``. The final fit always uses the full training set.
    """
    train_df, test_df = experiment.split(df)
    search_df = train_df
    if sample_fraction is not None:
        sample_path = storage.join(output, "search_sample")
        search_df = write_sample(
            train_df, sample_path, sample_fraction, experiment.seed
        )
    cv_df = with_fold(
        search_df, experiment.split_by, experiment.n_folds, experiment.seed
    )

    for_trees = _has_tree_learners(learners)
    with training_set(
        cv_df, experiment.features, ["fold"], for_trees=for_trees
    ) as train_set:
        trials_per_learner = cross_validate(train_set, learners, experiment.n_folds)
        tuned_learners = [
            (
                learner.with_params(**best_trial(trials).setting),
                _summarize_search(trials, train_set.n_rows),
            )
            for learner, trials in zip(learners, trials_per_learner)
        ]
        if sample_fraction is None:
            return _fit_learners(train_set, test_df, output, tuned_learners)
    with training_set(train_df, experiment.features, for_trees=for_trees) as train_set:
        return _fit_learners(train_set, test_df, output, tuned_learners)


def read_test_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the test scores of all models in ``output``, with the model name as ``run_name``."""
    reader = spark.read.schema(TEST_SCORES_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(storage.join(output, "test_scores"))


def _has_tree_learners(learners: Sequence[Learner]) -> bool:
    return not all(learner.is_linear for learner in learners)


def _fit_learners(
    train_set: TrainingSet,
    test_df: DataFrame,
    output: str,
    learners_with_summaries: Sequence[tuple[Learner, Mapping[str, Any]]],
) -> DataFrame:
    spark = test_df.sparkSession
    partitioned_test_df = ensure_parallelism(test_df)
    concurrency = train_set.concurrency(len(learners_with_summaries))

    def fit_and_report(entry: tuple[Learner, Mapping[str, Any]]) -> dict[str, Any]:
        learner, search_summary = entry
        report = (
            _fit_learner(train_set, partitioned_test_df, output, learner)
            | search_summary
        )
        report_path = storage.join(output, "reports", learner.folder_name)
        save_table(create_report_df(spark, [report], REPORT_SCHEMA), report_path)
        log.info(
            "%s: test AUC %s, report in %s",
            learner.name,
            report.get("auc_roc"),
            report_path,
        )
        if report.get("converged") is False:
            log.warning(
                "%s did not converge in %d iterations",
                learner.name,
                report["iterations"],
            )
        return report

    reports = map_concurrently(
        spark, fit_and_report, learners_with_summaries, concurrency
    )
    return create_report_df(spark, reports, REPORT_SCHEMA)


def _fit_learner(
    train_set: TrainingSet, test_df: DataFrame, output: str, learner: Learner
) -> dict[str, Any]:
    report = {
        "model_name": learner.name,
        "features": train_set.assembler.getInputCols(),
    }
    model = train_set.fit(learner)
    if model is None:
        log.warning("There are no usable train rows, so %s is not fitted", learner.name)
    else:
        model_path = storage.join(output, learner.folder_name)
        save_pipeline(test_df.sparkSession, model, model_path)
        report |= describe_fit(model) | {
            "model_path": model_path,
            "params": get_fitted_params(model),
        }

    if train_set.is_large and learner.is_ensemble:
        test_df = sort_for_scoring(test_df, train_set.features)
    passthrough_columns = [name for name in SCORED_COLUMNS if name in test_df.columns]
    run_name = F.lit(learner.name).alias("run_name")
    scored_df = with_scores(test_df, model, in_batches=True)
    test_scores_df = scored_df.select(
        run_name, *passthrough_columns, "score", "prediction"
    )
    test_scores_df = write_table(
        test_scores_df, storage.join(output, "test_scores", learner.folder_name)
    )
    metrics = evaluate(filter_valid_scores(test_scores_df), ["run_name"]).first()
    report |= metrics.asDict() if metrics else dict.fromkeys(CONFUSION_CELLS, 0)
    n_test = test_scores_df.count()
    return report | {"n_rows": train_set.n_rows + n_test, "n_test": n_test}


def _summarize_search(trials: Sequence[Trial], n_rows: int) -> dict[str, Any]:
    best = best_trial(trials)
    return {
        "n_searched": n_rows,
        "cv_auc": best.mean_auc,
        "best_params": list(best.setting.values()),
        "trials": [
            vars(t) | {"mean_auc": t.mean_auc, "is_best": t is best} for t in trials
        ],
    }
