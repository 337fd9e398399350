"""Tests for feature scaling and approximate quantiles, checked against NumPy."""

import numpy as np

from iowarden.queries import features
from iowarden.queries.features_sql import FEATURE_VECTORS_SQL
from iowarden.schema import FEATURES
from tests.support import assert_same_rows, collect_rows, run_sql


def test_scaler_is_fitted_on_train_split_only(spark, data_dir):
    scaled_df = features.scaled_features(spark, data_dir)
    vectors = run_sql(
        data_dir, f"SELECT * EXCLUDE (reduced_features) FROM ({FEATURE_VECTORS_SQL})"
    )
    assert_same_rows(scaled_df.drop("side", "scaled"), vectors)

    rows = collect_rows(scaled_df)
    if rows:
        values = np.array([row["features"] for row in rows])
        train = values[[row["side"] == "train" for row in rows]]
        assert abs(len(train) - 0.8 * len(rows)) <= 3 * len(rows) ** 0.5
        stddev = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0, ddof=1), np.inf)
        expected = (values - train.mean(axis=0)) / stddev
        np.testing.assert_allclose(
            [row["scaled"] for row in rows], expected, rtol=1e-8, atol=1e-8
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    vectors = run_sql(data_dir, FEATURE_VECTORS_SQL)
    features_by_label = {
        label: np.array([row["features"] for row in vectors if row["label"] == label])
        for label in {row["label"] for row in vectors}
    }
    quantiles = features.approx_feature_quantiles(spark, data_dir).collect()
    assert (
        len({row[:3] for row in quantiles})
        == len(quantiles)
        == len(features_by_label) * 19 * 5
    )
    for label, feature, percent, n_rows, quantile in quantiles:
        values = features_by_label[label][:, FEATURES.index(feature)]
        is_equal = np.isclose(values, quantile, rtol=1e-15, atol=0)
        assert n_rows == len(values) and is_equal.any()
        assert ((values < quantile) & ~is_equal).sum() <= (
            percent / 100 + 0.002
        ) * n_rows + 1
        assert ((values < quantile) | is_equal).sum() >= (
            percent / 100 - 0.002
        ) * n_rows - 1
