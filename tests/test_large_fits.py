"""Tests that force block-based training for large tables on small data and compare it with MLlib."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from iowarden.functions.histograms import poisson_bootstrap
from iowarden.operators import binning, training
from iowarden.operators.learners import FOREST, GBT, TREE, WEIGHTED_FOREST
from iowarden.operators.training import get_fitted_params, training_set, with_scores
from tests.support import reference_auc

FEATURE_NAMES = ("wide", "skewed", "few", "sparse", "constant", "noise")
SMALL_GBT = GBT.with_params(maxIter=4, maxDepth=3)


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(5), 12_000
    continuous = rng.normal(size=n)
    skewed = rng.lognormal(size=n)
    discrete = rng.integers(4, size=n)
    sparse = rng.random(n) * (rng.random(n) < 0.3)
    label = (
        continuous + np.log(skewed) * (discrete > 1) + 2 * sparse + rng.normal(size=n)
        > 1.2
    )
    values = np.stack(
        [continuous, skewed, discrete, sparse, np.ones(n), rng.random(n), label], axis=1
    )
    return (
        spark.createDataFrame(values, [*FEATURE_NAMES, "label"])
        .coalesce(2)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def data(rows):
    return training_set(rows, FEATURE_NAMES)


def force_large_fit_path(monkeypatch, learner) -> None:
    monkeypatch.setattr(training, "MIN_BLOCKED_ROWS", 1)
    monkeypatch.setattr(binning, "MIN_ROWS_PER_TASK", 6_000)
    monkeypatch.setattr(
        learner.estimator, "_fit", Mock(side_effect=AssertionError("row by row"))
    )


def collect_scores(rows, model) -> np.ndarray:
    return with_scores(rows, model).toArrow()["score"].to_numpy()


def assert_same_model(rows, model, expected) -> None:
    np.testing.assert_allclose(
        collect_scores(rows, model), collect_scores(rows, expected), atol=1e-9
    )
    importances = (
        pipeline.stages[-1].featureImportances.toArray()
        for pipeline in (model, expected)
    )
    np.testing.assert_allclose(*importances, atol=1e-9)
    assert get_fitted_params(model) == get_fitted_params(expected)


def test_block_gbt_matches_mllib(rows, data, monkeypatch, tmp_path):
    expected = data.fit(SMALL_GBT)
    force_large_fit_path(monkeypatch, GBT)
    monkeypatch.setattr("iowarden.operators.trees.ROUNDS_PER_LINEAGE", 2)
    data.fit(SMALL_GBT).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_model(rows, model, expected)
    assert model.stages[-1].totalNumNodes == expected.stages[-1].totalNumNodes


@pytest.mark.parametrize(("depth", "balanced"), [(8, False), (3, True)])
def test_block_decision_tree_matches_mllib(rows, data, monkeypatch, depth, balanced):
    learner = replace(TREE.with_params(maxDepth=depth), balanced=balanced)
    expected = data.fit(learner)
    force_large_fit_path(monkeypatch, TREE)
    monkeypatch.setattr("iowarden.operators.trees.MAX_COLLECTED_CELLS", 10_000)
    model = data.fit(learner)
    assert_same_model(rows, model, expected)
    assert model.stages[-1].numNodes == expected.stages[-1].numNodes


def test_truncated_forest_matches_standalone_fit_regardless_of_partitioning(
    rows, data, monkeypatch
):
    force_large_fit_path(monkeypatch, FOREST)
    small_forest, large_forest = (
        FOREST.with_params(numTrees=n, maxDepth=n) for n in (2, 3)
    )
    truncated_model = next(data.fit_together([small_forest, large_forest]))
    monkeypatch.setattr(binning, "MIN_ROWS_PER_TASK", 12_000)
    monkeypatch.setattr(binning, "ROWS_PER_BLOCK", 1_000)
    monkeypatch.setattr("iowarden.operators.trees.CELLS_PER_PASS", 1)
    assert_same_model(rows, truncated_model, replace(data).fit(small_forest))
    assert not data.can_fit_together(
        [small_forest.with_params(numTrees=1), large_forest]
    )
    assert not data.can_fit_together(
        [small_forest.with_params(impurity="entropy"), large_forest]
    )


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    keys = np.random.default_rng(1).integers(2**32, size=200_000, dtype=np.uint32)
    counts = np.zeros((2, len(keys)))
    for tree_counts, salt in zip(counts, keys | 1):
        sampled_rows, sample_counts = poisson_bootstrap(keys, salt)
        tree_counts[sampled_rows] = sample_counts
    assert (counts.mean(), (counts == 0).mean()) == pytest.approx(
        (1, np.exp(-1)), abs=0.01
    )
    np.testing.assert_allclose(np.cov(counts), np.eye(2), atol=0.02)


def test_block_weighted_forest_matches_mllib_quality(rows, data, monkeypatch):
    learner = WEIGHTED_FOREST.with_params(numTrees=20, maxDepth=7)
    labels = rows.toArrow()["label"].to_numpy()
    expected = collect_scores(rows, data.fit(learner))
    force_large_fit_path(monkeypatch, FOREST)
    scores = collect_scores(rows, data.fit(learner))
    assert reference_auc(labels, scores) == pytest.approx(
        reference_auc(labels, expected), abs=0.005
    )
    assert scores.mean() == pytest.approx(expected.mean(), abs=0.01)
    assert np.abs(scores - expected).mean() < 0.04


@pytest.mark.parametrize(
    "learner", [SMALL_GBT, WEIGHTED_FOREST], ids=lambda learner: learner.name
)
def test_block_training_handles_single_class(rows, data, monkeypatch, learner):
    force_large_fit_path(monkeypatch, learner)
    assert (
        collect_scores(rows, data.where(data.vectors.label == 1).fit(learner)) > 0.5
    ).all()


def test_large_table_columnar_cache_matches_small_table_row_order(
    rows, data, monkeypatch
):
    force_large_fit_path(monkeypatch, TREE)
    select_exprs = [*FEATURE_NAMES, "label", "monotonically_increasing_id()"]
    expected = data.vectors.selectExpr(*select_exprs).collect()
    with training_set(rows.repartition(3), FEATURE_NAMES) as large_data:
        assert large_data.cached.storageLevel.useMemory
        assert large_data.vectors.selectExpr(*select_exprs).collect() == expected
    assert not large_data.cached.storageLevel.useMemory
    assert large_data.vectors.selectExpr(*select_exprs).collect() == expected
