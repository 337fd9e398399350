"""Tests for the Newton solver that fits linear models on large tables, run on small data."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from iowarden.operators import linear_models, training
from iowarden.operators.learners import LOGISTIC, SVM
from iowarden.operators.training import describe_fit, get_fitted_params, training_set
from tests.test_large_fits import force_large_fit_path, collect_scores

FEATURE_NAMES = ("time", "skewed", "sparse", "twin", "constant", "noise")


@pytest.fixture(scope="module")
def values():
    rng, n = np.random.default_rng(3), 3_000
    time = rng.normal(size=n)
    skewed = rng.lognormal(size=n)
    sparse = rng.random(n) * (rng.random(n) < 0.3)
    label = time + np.log(skewed) + 3 * sparse + rng.normal(size=n) > 1
    columns = [
        1.7e15 + 1e6 * time,
        skewed,
        sparse,
        sparse,
        np.full(n, 0.5),
        rng.random(n),
        label,
    ]
    return np.stack(columns, axis=1)


@pytest.fixture(scope="module")
def rows(spark, values):
    return (
        spark.createDataFrame(values, [*FEATURE_NAMES, "label"])
        .coalesce(1)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def data(rows):
    return training_set(rows, FEATURE_NAMES)


@pytest.mark.parametrize("learner", [LOGISTIC, SVM], ids=lambda learner: learner.name)
def test_newton_solver_reaches_mllib_optimum_in_few_passes(
    rows, data, monkeypatch, tmp_path, learner
):
    expected = data.fit(learner)
    force_large_fit_path(monkeypatch, learner)
    pass_spy = Mock(side_effect=linear_models._total)
    monkeypatch.setattr(linear_models, "_total", pass_spy)
    model = data.fit(learner)
    report = describe_fit(model)
    mllib_loss = describe_fit(expected)["final_loss"]
    assert report["converged"] and report["iterations"] < pass_spy.call_count <= 30
    assert mllib_loss - 1e-4 < report["final_loss"] < mllib_loss + 1e-6
    assert get_fitted_params(model) == get_fitted_params(expected)

    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    np.testing.assert_allclose(
        collect_scores(rows, loaded), collect_scores(rows, expected), 0.01, 0.01
    )
    zero_masks = (
        pipeline.stages[-1].coefficients.toArray() == 0
        for pipeline in (loaded, expected)
    )
    np.testing.assert_array_equal(*zero_masks)


def test_unconverged_fit_reports_exact_hinge_loss(values, rows, data, monkeypatch):
    force_large_fit_path(monkeypatch, SVM)
    model = data.fit(SVM.with_params(maxIter=2))
    weights = model.stages[-1].coefficients.toArray() * values[:, :-1].std(
        axis=0, ddof=1
    )
    hinge_loss = np.maximum(
        1 - (2 * values[:, -1] - 1) * collect_scores(rows, model), 0
    ).mean()
    report = describe_fit(model)
    assert (report["iterations"], report["converged"]) == (2, False)
    assert report["final_loss"] == pytest.approx(
        hinge_loss + 0.1 * weights @ weights / 2
    )


def test_unsupported_linear_fits_fall_back_to_mllib(data, monkeypatch):
    monkeypatch.setattr(training, "MIN_BLOCKED_ROWS", 1)
    assert data.can_fit_together([LOGISTIC])
    assert not data.where(data.vectors.label == 0).can_fit_together([LOGISTIC])
    for params in ({"regParam": 0}, {"fitIntercept": False}, {"family": "multinomial"}):
        assert not data.can_fit_together([LOGISTIC.with_params(**params)])
    for option in ("balanced", "scaled"):
        assert not data.can_fit_together([replace(SVM, **{option: True})])


def test_mllib_fallback_supports_large_table_storage(rows, data, monkeypatch):
    learner = replace(LOGISTIC, scaled=True)
    expected = collect_scores(rows, data.fit(learner))
    monkeypatch.setattr(training, "MIN_BLOCKED_ROWS", 1)
    np.testing.assert_allclose(
        collect_scores(rows, training_set(rows, FEATURE_NAMES).fit(learner)), expected
    )


@pytest.mark.parametrize("learner", [LOGISTIC, SVM], ids=lambda learner: learner.name)
def test_skipping_shuffle_gives_same_linear_model(
    spark, rows, data, monkeypatch, learner
):
    force_large_fit_path(monkeypatch, learner)
    repartitioned_df = rows.repartition(
        spark.sparkContext.defaultParallelism
    ).checkpoint()
    unshuffled = training_set(repartitioned_df, FEATURE_NAMES, for_trees=False)
    assert (
        unshuffled.vectors.select(*repartitioned_df.columns).collect()
        == repartitioned_df.collect()
    )
    actual, expected = (
        collect_scores(rows, dataset.fit(learner)) for dataset in (unshuffled, data)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_warm_start_from_sample_reaches_same_optimum_in_fewer_passes(
    rows, data, monkeypatch
):
    force_large_fit_path(monkeypatch, SVM)
    pass_spy = Mock(side_effect=linear_models._total)
    monkeypatch.setattr(linear_models, "_total", pass_spy)
    expected = data.fit(SVM)
    baseline_passes = pass_spy.call_count
    pass_spy.reset_mock()
    monkeypatch.setattr(linear_models, "PILOT_ROWS", 750)
    model = data.fit(SVM)
    report = describe_fit(model)
    assert report["converged"] and pass_spy.call_count < baseline_passes
    assert report["final_loss"] == pytest.approx(
        describe_fit(expected)["final_loss"], rel=1e-6
    )
    np.testing.assert_allclose(
        collect_scores(rows, model), collect_scores(rows, expected), atol=1e-3
    )
