"""Tests for batch scoring of tree models trained on large tables, run on small data."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from iowarden.operators.learners import TREE, WEIGHTED_FOREST
from iowarden.operators.training import with_scores
from iowarden.plans.diagnostics import compare_with_reloaded, fit_on_all_rows
from iowarden.plans.retraining import retrain
from iowarden.plans.training import ExperimentConfig, read_test_scores, train_models
from iowarden.schema import FEATURES
from iowarden.sources.models import SavedModels
from iowarden.sources.tables import table_path
from tests.test_large_fits import SMALL_GBT, force_large_fit_path

SMALL_FOREST = WEIGHTED_FOREST.with_params(numTrees=3, maxDepth=4)


@pytest.fixture(scope="module")
def table(spark):
    rng, n = np.random.default_rng(11), 2_000
    columns = {name: rng.integers(50, size=n) for name in FEATURES} | {
        "ts": np.arange(n)
    }
    columns["label"] = (
        columns["war"] + columns["size_bytes"] + rng.integers(50, size=n) > 80
    )
    df = spark.createDataFrame(np.stack(list(columns.values()), axis=1), list(columns))
    return df.coalesce(2).checkpoint()


def forbid_mllib_transform(monkeypatch, learner) -> None:
    force_large_fit_path(monkeypatch, learner)
    monkeypatch.setattr(
        PipelineModel, "_transform", Mock(side_effect=AssertionError("row by row"))
    )


def assert_scores_match_mllib(actual_df, rows, model_path: str) -> None:
    expected_df = with_scores(rows, PipelineModel.load(model_path)).select(
        *actual_df.columns
    )
    assert expected_df.count()
    np.testing.assert_allclose(
        sorted(actual_df.collect()), sorted(expected_df.collect()), 0, 1e-12
    )


@pytest.mark.parametrize(
    "learner", [SMALL_GBT, SMALL_FOREST, TREE], ids=lambda learner: learner.name
)
def test_holdout_scores_match_saved_model(spark, table, monkeypatch, tmp_path, learner):
    with monkeypatch.context() as patch:
        forbid_mllib_transform(patch, learner)
        report = train_models(table, str(tmp_path), [learner]).first()
    actual_df = read_test_scores(spark, str(tmp_path)).select(
        "ts", "score", "prediction"
    )
    assert_scores_match_mllib(
        actual_df, ExperimentConfig().split(table)[1], report.model_path
    )


@pytest.mark.parametrize(
    "learner", [SMALL_GBT, SMALL_FOREST], ids=lambda learner: learner.name
)
def test_original_and_reloaded_model_scores_match_mllib(
    table, monkeypatch, tmp_path, learner
):
    with monkeypatch.context() as patch:
        forbid_mllib_transform(patch, learner)
        scored_df = compare_with_reloaded(table, str(tmp_path), learner).checkpoint()
    for score_col in ("score_before", "score_after"):
        actual_df = scored_df.select(
            "ts", scored_df[score_col].alias("score"), "prediction"
        )
        assert_scores_match_mllib(actual_df, table, str(tmp_path))


def test_retrained_model_scores_on_latest_rows_match_mllib(
    spark, table, monkeypatch, tmp_path
):
    rows_dir, old_model_dir, models_dir, output_dir = (
        str(tmp_path / name) for name in ("rows", "old", "models", "new")
    )
    table.write.parquet(rows_dir)
    with monkeypatch.context() as patch:
        forbid_mllib_transform(patch, SMALL_GBT)
        fit_on_all_rows(table, old_model_dir, SMALL_GBT.with_params(maxIter=1))
        saved_models = SavedModels.at(spark, old_model_dir)
        saved_models.models.write.parquet(table_path(models_dir, "saved_models"))
        saved_models.trees.write.parquet(table_path(models_dir, "model_trees"))
        actual_df = retrain(
            spark, rows_dir, models_dir, output_dir, SMALL_GBT
        ).selectExpr("ts", "new_score score")
    assert_scores_match_mllib(actual_df, table.where("ts >= 1600"), f"{output_dir}/GBT")
