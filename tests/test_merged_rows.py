"""Tests that merging rows with identical bins and label into one weighted row preserves the models."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext

from iowarden.functions import merging
from iowarden.functions.blocks import Block
from iowarden.functions.histograms import with_constants
from iowarden.operators import binning, trees

FEATURE_NAMES = ("wide", "few")
N_ROWS, N_BINS = 6_000, 32


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    continuous = rng.normal(size=N_ROWS)
    discrete = rng.integers(4, size=N_ROWS)
    label = continuous + 0.5 * discrete + rng.normal(size=N_ROWS) > 1.5
    values = np.stack([continuous, discrete, label], axis=1)
    return (
        spark.createDataFrame(values, [*FEATURE_NAMES, "label"])
        .coalesce(3)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def binned(rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(binning, "MIN_ROWS_PER_TASK", N_ROWS // 2)
        return binning.bin_rows(rows, FEATURE_NAMES, N_ROWS, N_BINS, 1, np.ones(2))


def expand_merged_rows(data: binning.BinnedRows) -> binning.BinnedRows:
    def expand_block(fields: tuple) -> tuple:
        columns, source, first, labels, keys, counts = fields
        unit_counts = np.ones(len(keys), np.uint8)
        return (
            columns.repeat(counts, axis=1),
            source,
            first,
            labels.repeat(counts),
            keys,
            unit_counts,
        )

    return replace(data, blocks=data.blocks.map(expand_block))


def assert_same_trees(actual, expected) -> None:
    for actual_tree, expected_tree in zip(actual, expected, strict=True):
        np.testing.assert_array_equal(actual_tree.splits, expected_tree.splits)
        np.testing.assert_array_equal(actual_tree.sums, expected_tree.sums)


def test_rows_with_identical_bins_are_merged_across_partitions(binned):
    blocks = [Block(*fields) for fields in binned.blocks.collect()]
    assert sum(len(block.labels) for block in blocks) <= N_BINS * 4 * 2
    assert sum(int(block.counts.sum()) for block in blocks) == N_ROWS


def test_forest_bootstrap_is_identical_for_merged_and_expanded_rows(binned):
    weights = np.array([0.7, 1.7])
    forests = (
        trees.grow_forest(data, 3, 3, 1, weights)
        for data in (binned, expand_merged_rows(binned))
    )
    assert_same_trees(*forests)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_merging_preserves_bins_label_and_key_of_every_row(monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(merging, "_MIXER", np.uint64(0))
    values = (np.random.default_rng(4).random((5, N_ROWS)) < 0.1).astype(np.uint8)
    records = merging.pack_records(values[:-1], values[-1], np.arange(N_ROWS))
    keys = []
    for block in map(
        with_constants,
        map(Block._make, merging.deduplicate_into_blocks(10, records, 4)),
    ):
        distinct = np.vstack([block.columns[block.source], block.labels])
        np.testing.assert_array_equal(
            distinct.repeat(block.counts, axis=1), values[:, block.extra]
        )
        keys += block.extra.tolist()
    assert sorted(keys) == list(range(N_ROWS))


def test_skewed_duplicates_are_distributed_evenly_across_groups():
    records = merging.pack_records(
        np.ones((3, N_ROWS)), np.ones(N_ROWS), np.arange(N_ROWS)
    )
    assert [len(group) for _, group in merging.partition_records(records, 4)] == [
        N_ROWS // 4
    ] * 4


def test_boosting_uses_single_task_wave_when_merged_rows_fit(rows, binned, monkeypatch):
    [expected] = trees.boost(expand_merged_rows(binned), 3, 2, [0.5])
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(binning, "MIN_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(binning, "MAX_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(binning, "ROWS_PER_GROUP", 400)
    monkeypatch.setattr(
        trees, "_histograms", histograms_spy := Mock(side_effect=trees._histograms)
    )
    three_wave_data = binning.bin_rows(
        rows, FEATURE_NAMES, N_ROWS, N_BINS, 1, np.ones(2)
    )
    assert three_wave_data.blocks.getNumPartitions() == 6
    assert_same_trees(trees.boost(three_wave_data, 3, 2, [0.5])[0], expected)
    assert {
        call.args[1].getNumPartitions() for call in histograms_spy.call_args_list
    } == {2}
