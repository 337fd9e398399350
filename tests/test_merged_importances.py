"""Tests that feature importances weight each split by its node's row count before merging."""

from unittest.mock import Mock

import numpy as np

from iowarden.functions.blocks import Block
from iowarden.operators import tree_models
from iowarden.operators.training import training_set
from tests.test_large_fits import SMALL_GBT, assert_same_model, force_large_fit_path


def test_model_fit_on_merged_rows_saves_full_dataset_node_stats(
    spark, monkeypatch, tmp_path
):
    def save_and_read_nodes(model, name: str) -> list:
        model.stages[-1].save(str(tmp_path / name))
        nodes_df = spark.read.parquet(str(tmp_path / name / "data")).select(
            "treeID", "nodeData.*"
        )
        return sorted(
            nodes_df.select("treeID", "id", "rawCount", "impurity", "gain").collect()
        )

    rng = np.random.default_rng(6)
    x1, x2 = rng.integers(12, size=(2, 4_000))
    values = np.stack([x1, x2, x1 + 2 * x2 + rng.normal(0, 6, 4_000) > 18], axis=1)
    df = (
        spark.createDataFrame(values, ["one", "other", "label"])
        .coalesce(2)
        .checkpoint()
    )
    data = training_set(df, ["one", "other"])
    expected = data.fit(SMALL_GBT)
    force_large_fit_path(monkeypatch, SMALL_GBT)
    monkeypatch.setattr(
        tree_models, "boost", boost_spy := Mock(wraps=tree_models.boost)
    )
    model = data.fit(SMALL_GBT)
    blocks = boost_spy.call_args.args[0].blocks.collect()
    assert sum(len(Block(*fields).labels) for fields in blocks) <= 12 * 12 * 2
    assert_same_model(df, model, expected)
    np.testing.assert_allclose(
        save_and_read_nodes(model, "merged"),
        save_and_read_nodes(expected, "all"),
        0,
        1e-9,
    )
