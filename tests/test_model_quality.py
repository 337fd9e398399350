"""Tests for the training and search queries with full hyperparameters, evaluated on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from iowarden.queries import training
from iowarden.queries.features_sql import (
    FEATURE_VECTORS_SQL,
    INGESTED_TRAINING_TABLE_SQL,
)
from iowarden.queries.ingest_sql import INGESTED_REQUESTS_SQL, MANIFEST_SQL
from iowarden.queries.inputs_sql import USABLE_ROWS_SQL
from iowarden.schema import SCORED_COLUMNS
from tests.support import assert_same_rows, run_sql

pytestmark = pytest.mark.slow

MIN_AUC_BY_MODEL = {
    "Logistic Regression": 0.76,
    "Linear SVM": 0.79,
    "Decision Tree": 0.85,
    "Random Forest": 0.90,
    "GBT": 0.91,
}
SINGLE_FITS = {
    training.train_logistic: "Logistic Regression",
    training.train_linear_svm: "Linear SVM",
    training.train_decision_tree: "Decision Tree",
    training.train_random_forest: "Random Forest",
    training.train_weighted_forest: "Random Forest",
    training.train_gbt: "GBT",
}
BOOSTING_GRID = {
    "max_iter": [30, 30, 30, 50, 50, 50],
    "step_size": [0.05, 0.1, 0.5] * 2,
}


@pytest.fixture(scope="module")
def usable_requests(tiny_dir) -> list[dict]:
    return run_sql(
        tiny_dir, f"SELECT {', '.join(SCORED_COLUMNS)} FROM ({USABLE_ROWS_SQL})"
    )


def assert_test_split_fraction(n_test: int, n_rows: int) -> None:
    assert abs(n_test - 0.2 * n_rows) <= 3 * n_rows**0.5


def assert_rows_match_requests(pdf: pd.DataFrame, requests: list[dict]) -> None:
    assert_same_rows(pdf[list(SCORED_COLUMNS)].to_dict("records"), requests)


@pytest.mark.parametrize(
    "query",
    [training.train_gbt, training.model_roundtrip, training.trained_feature_importance],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_empty_input_reports_zero_counts_and_null_metrics(spark, empty_dir):
    assert training.logistic_convergence(spark, empty_dir).collect() == [
        (0, *[None] * 6)
    ]
    assert training.raw_to_model(spark, empty_dir).collect() == [(*[0] * 9, None)]
    variants = training.compare_leakage(spark, empty_dir).collect()
    assert [row[2:] for row in variants] == [(0, 0, 0, None)] * 4
