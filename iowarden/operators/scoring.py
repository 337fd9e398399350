"""Batch scoring with saved models, applying many models per pass without a shuffle.

MLlib pipelines are scored natively in the JVM. For models stored only as tables, linear models
become Spark expressions and trees are traversed over Arrow batches, because thousands of nodes as
nested CASE expressions would exceed the JVM's compilation limits.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import sigmoid
from iowarden.functions.tree_walk import iter_feature_batches
from iowarden.operators.metrics import (
    CONFUSION_CELLS,
    accuracy,
    confusion_counts,
    aggregate_counts_and_auc,
)
from iowarden.operators.ordering import find_range_boundaries
from iowarden.operators.training import build_assembler
from iowarden.schema import FEATURES
from iowarden.sources.models import AVERAGED_KINDS, LINEAR_KINDS, SavedModels
from iowarden.sources.task_trees import ModelBatch, plan_model_batches

_MODELS_TYPE = """array<struct<
    model_id: bigint, kind: string, slot: int, coefficients: array<double>, intercept: double
>>"""


def score_with_models(rows: DataFrame, saved: SavedModels) -> DataFrame:
    """Score ``rows``, returning one row per model and input row. Features must not be null.

    Adds ``model_id``, ``score``, ``probability`` and ``prediction``. The score is the mean leaf
    value for forests and single trees, and the margin otherwise. The probability is null for SVMs.
    """
    return _make_scorer(saved)(rows)


def evaluate_models(rows: DataFrame, saved: SavedModels) -> DataFrame:
    """Compute confusion counts, accuracy and exact ``auc_roc`` per model on valid ``rows``."""
    scorer = _make_scorer(saved)
    counts_df = confusion_counts(scorer(rows), ["model_id", "score"])
    metrics_df = aggregate_counts_and_auc(
        counts_df, ["model_id"], find_range_boundaries(rows, "score", derive=scorer)
    )
    return (
        saved.models.select("model_id")
        .join(metrics_df, "model_id", "left")
        .fillna(0, list(CONFUSION_CELLS))
        .select("model_id", *CONFUSION_CELLS, accuracy().alias("accuracy"), "auc_roc")
    )


def boosting_curve(rows: DataFrame, saved: SavedModels) -> DataFrame:
    """Compute error count and mean log loss per GBT model and iteration on valid ``rows``.

    Each task pre-aggregates its rows, so per-row, per-tree margins are never materialized.
    """
    partial_sums = (
        _boosting_loss_sums(rows, model_batch)
        for model_batch in plan_model_batches(saved.of_kind("gbt"))
    )
    return (
        reduce(DataFrame.unionByName, partial_sums)
        .groupBy("model_id", F.col("n_trees").cast("int").alias("n_trees"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_errors").alias("n_errors"),
            (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
        )
    )


def _make_scorer(saved: SavedModels) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``score_with_models`` function that ships trees to the executors once."""
    scorers = [
        (
            partial(_apply_pipelines, model_batch.models, saved.pipelines)
            if saved.pipelines and model_batch.models
            else _make_table_scorer(model_batch)
        )
        for model_batch in plan_model_batches(saved)
    ]
    kind, score = F.col("model.kind"), F.col("score")
    is_averaged = kind.isin(*AVERAGED_KINDS)
    probability = (
        F.when(is_averaged, score)
        .when(kind == "gbt", sigmoid(2 * score))
        .when(kind == "logistic", sigmoid(score))
        .alias("probability")
    )
    prediction = (
        (score > F.when(is_averaged, 0.5).otherwise(0.0))
        .cast("int")
        .alias("prediction")
    )
    output_cols = ("model.model_id", score, probability, prediction)
    return lambda rows: reduce(
        DataFrame.unionByName,
        (scorer(rows).select(*rows.columns, *output_cols) for scorer in scorers),
    )


def _apply_pipelines(
    models: Sequence[Row], pipelines: Mapping[int, PipelineModel], rows: DataFrame
) -> DataFrame:
    """Apply each pipeline and explode to one row per ``model`` and input row, with its ``score``."""
    result_cols = []
    for model in models:
        stages = pipelines[model.model_id].stages
        if not isinstance(stages[0], VectorAssembler):
            stages = [build_assembler(model.feature_names), *stages]
        score_vector = F.col(
            "probability" if model.kind in AVERAGED_KINDS else "rawPrediction"
        )
        result_struct = F.struct(
            F.lit(model.model_id).cast("bigint").alias("model_id"),
            F.lit(model.kind).alias("kind"),
            vector_to_array(score_vector)[1].alias("score"),
        )
        result_cols.append(f"model_{model.model_id}")
        rows = (
            PipelineModel(stages)
            .transform(rows)
            .select(*rows.columns, result_struct.alias(result_cols[-1]))
        )
    exploded_df = rows.withColumn("model", F.explode(F.array(*result_cols)))
    return exploded_df.withColumn("score", F.col("model.score"))


def _make_table_scorer(model_batch: ModelBatch) -> Callable[[DataFrame], DataFrame]:
    """Build a scoring function for models stored as tables.

    Each score is the sum of a tree term and a linear term, one of which is 0. Rows are exploded
    with each model's coefficients, so a single expression scores all models.
    """
    models = model_batch.models
    linear_models = [model for model in models if model.kind in LINEAR_KINDS]
    input_cols = [
        name
        for name in FEATURES
        if any(name in model.feature_names for model in linear_models)
    ]
    model_structs = F.array(
        *(_model_struct(slot, model, input_cols) for slot, model in enumerate(models))
    )
    tree_terms = F.lit([0.0] * len(models)).cast("array<double>")
    if len(linear_models) < len(models):
        tree_terms = _tree_scores(model_batch)

    linear_terms = [
        f"{name} * get(model.coefficients, {index})"
        for index, name in enumerate(input_cols)
    ]
    score = F.expr(
        " + ".join(["get(tree_parts, model.slot)", *linear_terms, "model.intercept"])
    )
    return lambda rows: (
        rows.withColumn("tree_parts", tree_terms)
        .withColumn("model", F.explode(model_structs.cast(_MODELS_TYPE)))
        .withColumn("score", score)
    )


def _model_struct(slot: int, model: Row, input_cols: Sequence[str]) -> Column:
    is_linear = model.kind in LINEAR_KINDS
    coef_by_feature = (
        dict(zip(model.feature_names, model.coefficients)) if is_linear else {}
    )
    coefficients = [coef_by_feature.get(name, 0.0) for name in input_cols]
    fields = (
        model.model_id,
        model.kind,
        slot,
        coefficients,
        model.intercept if is_linear else 0.0,
    )
    return F.struct(*map(F.lit, fields))


def _tree_scores(model_batch: ModelBatch) -> Column:
    """Return an array column with one score per model in the batch, or 0 if it has no trees."""
    models = model_batch.models
    load_trees = model_batch.share_trees()
    slot_by_id = {model.model_id: slot for slot, model in enumerate(models)}
    is_averaged = np.array([model.kind in AVERAGED_KINDS for model in models])

    @F.arrow_udf("array<double>")
    def walk_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        trees = load_trees()
        for batch in iter_feature_batches(batches):
            sums = np.zeros((len(slot_by_id), batch.n_rows))
            n_trees = np.zeros(len(slot_by_id))
            for model_id, _, tree in trees:
                sums[slot_by_id[model_id]] += tree.outputs(batch)
                n_trees[slot_by_id[model_id]] += 1
            scores = sums.T / np.where(is_averaged, n_trees, 1.0)
            yield pa.ListArray.from_arrays(
                np.arange(batch.n_rows + 1) * len(slot_by_id), scores.ravel()
            )

    return walk_trees(*FEATURES)


def _boosting_loss_sums(rows: DataFrame, model_batch: ModelBatch) -> DataFrame:
    """Compute row count, error count and total loss per Arrow batch, GBT model and iteration."""
    load_trees = model_batch.share_trees()

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = load_trees()
        for batch in iter_feature_batches(
            record_batch.columns for record_batch in batches
        ):
            is_attack = batch.columns[-1] == 1
            loss_factor = np.where(is_attack, -2.0, 2.0)
            margin, partial_sums = 0.0, []
            for model_id, tree_index, tree in trees:
                margin = tree.outputs(batch) + (margin if tree_index else 0.0)
                partial_sums.append(
                    {
                        "model_id": model_id,
                        "n_trees": tree_index + 1,
                        "n_rows": batch.n_rows,
                        "n_errors": int(np.count_nonzero((margin > 0) != is_attack)),
                        "loss": float(_softplus(loss_factor * margin).sum()),
                    }
                )
            if partial_sums:
                yield pa.RecordBatch.from_pylist(partial_sums)

    schema = (
        "model_id bigint, n_trees bigint, n_rows bigint, n_errors bigint, loss double"
    )
    return rows.select(*FEATURES, "label").mapInArrow(sum_losses, schema)


def _softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``ln(1 + exp(x))`` without overflow; unlike ``np.logaddexp``, this is vectorized."""
    return np.maximum(values, 0.0) + np.log1p(np.exp(-np.abs(values)))
