"""Diagnostic training runs that check model behaviour rather than produce a production model."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.operators.curves import pairwise_auc, count_by_score
from iowarden.operators.features import filter_trainable_rows
from iowarden.operators.learners import GBT, LOGISTIC, Learner
from iowarden.operators.ordering import find_range_boundaries
from iowarden.operators.sampling import SPLIT_UNITS, with_side
from iowarden.operators.scoring import score_with_models
from iowarden.operators.training import (
    batch_scorer,
    describe_fit,
    sort_for_scoring,
    training_set,
    with_scores,
)
from iowarden.plans.training import ExperimentConfig
from iowarden.schema import FEATURE_SETS, FEATURES
from iowarden.session import map_concurrently
from iowarden.sources.models import SavedModels, save_pipeline, unscaled_coefficients
from iowarden.sources.sinks import materialize
from iowarden.sources.tables import create_report_df


def fit_on_all_rows(
    table: DataFrame,
    path: str,
    learner: Learner = GBT,
    features: Sequence[str] = FEATURES,
) -> PipelineModel | None:
    """Fit and save a model on all trainable rows, with no holdout; return None if there are none."""
    with training_set(filter_trainable_rows(table), features) as data:
        model = data.fit(learner)
    if model is not None:
        save_pipeline(table.sparkSession, model, path)
    return model


def compare_with_reloaded(
    table: DataFrame, path: str, learner: Learner = GBT
) -> DataFrame:
    """Score the trainable rows with a fitted model and with the same model reloaded from ``path``.

    The reloaded model receives the columns in reverse order, to verify that it resolves features
    by name. On a large table both use batch scoring, the reloaded model with the trees read from
    ``path``.
    """
    fitted_model = fit_on_all_rows(table, path, learner)
    rows = (
        sort_for_scoring(filter_trainable_rows(table))
        if learner.is_ensemble
        else filter_trainable_rows(table)
    )
    scored = with_scores(rows, fitted_model, in_batches=True).withColumnRenamed(
        "score", "score_before"
    )
    reordered = scored.select(*reversed(scored.drop("prediction").columns))
    if batch_scorer(fitted_model):
        saved_models = SavedModels.at(table.sparkSession, path).as_tables()
        score = F.col("probability")
        result_columns = score.alias("score_after"), (score > 0.5).cast("int").alias(
            "prediction"
        )
        return score_with_models(reordered, saved_models).select(
            *reordered.columns, *result_columns
        )
    reloaded_model = PipelineModel.load(path) if fitted_model else None
    return with_scores(reordered, reloaded_model).withColumnRenamed(
        "score", "score_after"
    )


def report_linear_convergence(
    table: DataFrame, learner: Learner = LOGISTIC
) -> DataFrame:
    """Fit a linear model on all trainable rows and return its coefficients and loss as one row."""
    data = training_set(filter_trainable_rows(table), for_trees=False)
    report = {"n_rows": data.n_rows}
    if len(data.counts) == 2:
        model = data.fit(learner)
        report |= describe_fit(model) | unscaled_coefficients(model)
    schema = (
        "n_rows bigint, final_loss double, coefficients array<double>, intercept double, "
        "iterations int, converged boolean, last_improvement double"
    )
    return create_report_df(table.sparkSession, [report], schema)


def run_leakage_comparison(table: DataFrame, learner: Learner = GBT) -> DataFrame:
    """Compare test AUC with and without time and process id, splitting by row and by recording.

    A drop in AUC on the stricter variants indicates leakage: the model was identifying recordings.
    """
    spark = table.sparkSession
    rows = filter_trainable_rows(table)
    splits = {
        unit: ExperimentConfig(split_by=unit).split(table) for unit in SPLIT_UNITS
    }
    train_sets = {
        unit: training_set(train_rows) for unit, (train_rows, _) in splits.items()
    }
    variants = list(
        product(
            (unit for unit in train_sets if len(train_sets[unit].counts) == 2),
            FEATURE_SETS,
        )
    )

    def fit_variant(variant: tuple[str, str]) -> PipelineModel:
        unit, feature_set = variant
        return train_sets[unit].with_features(FEATURE_SETS[feature_set]).fit(learner)

    concurrency = min(
        train_set.concurrency(len(variants)) for train_set in train_sets.values()
    )
    try:
        models = dict(
            zip(variants, map_concurrently(spark, fit_variant, variants, concurrency))
        )
    finally:
        for train_set in train_sets.values():
            train_set.release()
    report_rows = []
    for unit, split_stats in _compute_split_stats(rows).items():
        aucs = _compute_aucs(
            splits[unit][1], {name: models.get((unit, name)) for name in FEATURE_SETS}
        )
        report_rows += [
            {
                "feature_set": name,
                "split_by": unit,
                "auc_roc": aucs.get(name),
                **split_stats,
            }
            for name in FEATURE_SETS
        ]
    schema = (
        "feature_set string, split_by string, n_rows bigint, n_test bigint, "
        "shared_recordings bigint, auc_roc double"
    )
    return create_report_df(spark, report_rows, schema)


def _compute_split_stats(rows: DataFrame) -> dict[str, dict[str, int]]:
    """Count rows, test rows and recordings shared by train and test, per split unit, in one scan."""
    for unit in SPLIT_UNITS:
        rows = with_side(rows, unit).withColumnRenamed("side", unit)
    test_count_aggs = (
        F.count_if(F.col(unit) == "test").alias(unit) for unit in SPLIT_UNITS
    )
    per_recording = rows.groupBy("recording_id").agg(
        F.count("*").alias("n_rows"), *test_count_aggs
    )
    split_stat_aggs = (
        F.struct(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.zeroifnull(F.sum(unit)).alias("n_test"),
            F.count_if(F.col(unit).between(1, F.col("n_rows") - 1)).alias(
                "shared_recordings"
            ),
        ).alias(unit)
        for unit in SPLIT_UNITS
    )
    return per_recording.agg(*split_stat_aggs).first().asDict(recursive=True)


def _compute_aucs(
    rows: DataFrame, models: Mapping[str, PipelineModel | None]
) -> dict[str, float | None]:
    """Compute the ROC AUC of every model that is not None, in one scan."""
    for name, model in models.items():
        scored = with_scores(rows, model, in_batches=True)
        rows = scored.withColumnRenamed("score", name).drop("prediction")
    scores = rows.unpivot("label", list(models), "model", "score").where(
        F.isnotnull("score")
    )
    counts = materialize(count_by_score(scores, ["model"]), "test-scores")
    aucs = pairwise_auc(counts, ["model"], find_range_boundaries(counts, "score"))
    return dict(aucs.select("model", "auc_roc").collect())
