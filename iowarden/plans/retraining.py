"""Retraining job: train a challenger GBT model and promote it only if it beats the champion.

::

    <output>/GBT/            the challenger model, saved whether or not it is promoted
    <output>/test_scores/    the most recent requests, with both models' probabilities
    <output>/reports/        both models' metrics on those requests
    <output>/current/        a single row identifying the active model
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from iowarden.operators.features import filter_trainable_rows
from iowarden.operators.learners import GBT, Learner
from iowarden.operators.metrics import evaluate
from iowarden.operators.ordering import exact_percentile
from iowarden.operators.scoring import score_with_models
from iowarden.operators.training import training_set, with_scores
from iowarden.schema import REDUCED_FEATURES, SCORED_COLUMNS
from iowarden.session import ensure_parallelism
from iowarden.sources import storage
from iowarden.sources.models import SavedModels, save_pipeline
from iowarden.sources.sinks import save_table, write_table
from iowarden.sources.stage_tables import read_training_table
from iowarden.sources.tables import create_report_df

TRAIN_PERCENT = 80
CURRENT_MODEL_SCHEMA = (
    "promoted boolean, location string, model_id bigint, model_name string, "
    "cutoff_ts bigint, old_auc double, new_auc double"
)


def retrain(
    spark: SparkSession,
    table_path: str,
    models_path: str,
    output: str,
    learner: Learner = GBT,
) -> DataFrame:
    """Train on the earliest 80% of a training table and return the rest, scored by both models.

    The champion is the latest GBT model at ``models_path``, which is never modified. Timestamp and
    process ID are excluded from the features because the test rows fall after the training time
    range. If there is no champion, no model is trained.
    """
    storage.validate_no_path_overlap(spark, [table_path, models_path], output)
    champion_models = SavedModels.at(spark, models_path).of_kind("gbt").newest()
    champion = champion_models.models.first()
    df = filter_trainable_rows(read_training_table(spark, table_path)).where(
        F.lit(champion is not None)
    )
    cutoff_ts = exact_percentile(df, "ts", TRAIN_PERCENT)
    with training_set(
        df.where(F.col("ts") <= cutoff_ts), REDUCED_FEATURES
    ) as train_set:
        model = train_set.fit(learner)
    model_path = storage.join(output, learner.folder_name)
    if model is not None:
        save_pipeline(spark, model, model_path)

    test_df = ensure_parallelism(df.where(F.col("ts") > cutoff_ts))
    champion_aliases = {"probability": "old_score", "prediction": "old_prediction"}
    challenger_aliases = {"score": "new_score", "prediction": "new_prediction"}
    scored_df = (
        score_with_models(test_df, champion_models)
        .drop("score")
        .withColumnsRenamed(champion_aliases)
    )
    scored_df = with_scores(scored_df, model, in_batches=True).withColumnsRenamed(
        challenger_aliases
    )
    passthrough_columns = [name for name in SCORED_COLUMNS if name in df.columns]
    scored_df = scored_df.select(
        *passthrough_columns, *champion_aliases.values(), *challenger_aliases.values()
    )
    scored_df = write_table(scored_df, storage.join(output, "test_scores"))
    aucs = _write_auc_report(scored_df, storage.join(output, "reports"))
    current_model = (
        _select_current_model(aucs, model_path, models_path, champion)
        | aucs
        | {"cutoff_ts": cutoff_ts}
    )
    current_model_df = create_report_df(
        spark, [current_model] if champion else [], CURRENT_MODEL_SCHEMA
    )
    save_table(current_model_df, storage.join(output, "current"))
    return scored_df.select(
        *passthrough_columns,
        "old_score",
        "new_score",
        *(F.lit(auc).cast("double").alias(name) for name, auc in aucs.items()),
        F.lit(current_model["promoted"]).alias("promoted"),
    )


def _write_auc_report(scored_df: DataFrame, path: str) -> dict[str, float | None]:
    unpivot_expr = (
        "stack(2, 'old', old_score, old_prediction, 'new', new_score, new_prediction)"
    )
    unpivoted_df = scored_df.selectExpr(
        "label", f"{unpivot_expr} as (model, score, prediction)"
    )
    reports_df = write_table(evaluate(unpivoted_df, ["model"]), path)
    aucs = dict(reports_df.select("model", "auc_roc").collect())
    return {f"{model}_auc": aucs.get(model) for model in ("old", "new")}


def _select_current_model(
    aucs: dict, challenger_path: str, champion_path: str, champion: Row | None
) -> dict:
    if aucs["new_auc"] is not None and aucs["new_auc"] > aucs["old_auc"]:
        model_name = challenger_path.rpartition("/")[2]
        return {
            "promoted": True,
            "location": challenger_path,
            "model_id": 1,
            "model_name": model_name,
        }
    return {"promoted": False, "location": champion_path} | (
        champion.asDict() if champion else {}
    )
