"""Tests for hyperparameter search on large tables, run on small data. A fold's candidates share scans."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from iowarden.operators import tree_models, trees
from iowarden.operators.learners import FOREST, GBT, LOGISTIC, SVM
from iowarden.operators.matrices import to_feature_matrix
from iowarden.operators.training import training_set
from tests.test_large_fits import force_large_fit_path, collect_scores

FEATURE_NAMES = ("wide", "few", "sparse")


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(7), 3_000
    continuous = rng.normal(size=n)
    discrete = rng.integers(4, size=n)
    sparse = rng.random(n) * (rng.random(n) < 0.3)
    label = continuous + 0.5 * discrete + 3 * sparse + rng.normal(size=n) > 1.5
    values = np.stack(
        [continuous, discrete, sparse, label, rng.integers(2, size=n)], axis=1
    )
    df = spark.createDataFrame(values, [*FEATURE_NAMES, "label", "fold"])
    return df.withColumn("fold", df.fold.cast("int")).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def data(rows):
    return training_set(rows, FEATURE_NAMES, ["fold"])


def test_search_scorer_matches_fitted_forests(rows, data, monkeypatch):
    force_large_fit_path(monkeypatch, FOREST)
    learners = [
        replace(FOREST, balanced=True).with_params(numTrees=n, maxDepth=n)
        for n in (2, 5)
    ]
    expected = [collect_scores(rows, model) for model in data.fit_together(learners)]
    scores = data.fit_scorer(learners)(to_feature_matrix(rows.toArrow(), FEATURE_NAMES))
    np.testing.assert_allclose(scores, expected, rtol=0, atol=1e-12)


def test_search_skips_impurity_pass_for_boosted_trees(data, monkeypatch):
    ensembles = []

    def boost_spy(*args):
        ensembles.extend(trees.boost(*args))
        return ensembles

    force_large_fit_path(monkeypatch, GBT)
    monkeypatch.setattr(tree_models, "boost", boost_spy)
    data.fit_scorer([GBT.with_params(maxIter=2, maxDepth=2)])
    assert [tree.squares is None for tree in ensembles[0]] == [True, True]


def test_larger_ensemble_reuses_scores_of_smaller_ensemble(rows, data, monkeypatch):
    force_large_fit_path(monkeypatch, GBT)
    learners = [
        GBT.with_params(maxDepth=1, maxIter=n, stepSize=s)
        for n in (2, 3)
        for s in (0.1, 1)
    ]
    features = to_feature_matrix(rows.toArrow(), FEATURE_NAMES)
    traversal_spy = Mock(side_effect=tree_models.nodes_at)
    expected = data.fit_scorer(learners[::-1])(features)[::-1]
    scorer = data.fit_scorer(learners)
    monkeypatch.setattr(tree_models, "nodes_at", traversal_spy)
    np.testing.assert_array_equal(scorer(features), expected)
    assert traversal_spy.call_count == 2 * 3
