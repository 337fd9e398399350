"""Tests that block compaction is lossless and block histograms match those of the original rows."""

import numpy as np
import pytest

from iowarden.functions import blocks as compact
from iowarden.functions import histograms
from iowarden.functions.blocks import Block, split_into_blocks, build_block
from iowarden.operators.binning import assign_bins

N_ROWS, N_BINS = 6_000, 8


@pytest.fixture
def bins():
    rng = np.random.default_rng(2)
    dense, other_dense = rng.integers(N_BINS, size=(2, N_ROWS))
    sparse = rng.integers(1, N_BINS, size=(4, N_ROWS)) * (rng.random((4, N_ROWS)) < 0.1)
    return np.array([np.full(N_ROWS, 3), dense, *sparse, dense, other_dense], np.uint8)


@pytest.fixture
def blocks(bins, monkeypatch):
    monkeypatch.setattr(compact, "MIN_ROWS_PER_PATTERN", 200)
    return [
        Block(*fields)
        for fields in split_into_blocks(1_500, bins, bins[-1] % 2, np.arange(N_ROWS))
    ]


def test_blocks_preserve_all_rows_in_under_half_the_size(bins, blocks):
    assert sorted(np.concatenate([block.extra for block in blocks])) == list(
        range(N_ROWS)
    )
    assert sum(block.columns.size for block in blocks) < bins.size / 2
    for block in map(histograms.with_constants, blocks):
        np.testing.assert_array_equal(block.columns[block.source], bins[:, block.extra])
        np.testing.assert_array_equal(block.labels, bins[-1, block.extra] % 2)


@pytest.mark.parametrize("level", [0, 2, 9])
def test_block_histograms_match_row_level_histograms(bins, blocks, level):
    rng = np.random.default_rng(level)
    row_indices = np.arange(N_ROWS)
    split_bins = rng.choice(
        [*range(N_BINS - 1), histograms.NO_SPLIT_BIN], 1 << level
    ).astype(np.uint8)
    splits = histograms.Splits(rng.integers(len(bins), size=1 << level), split_bins)
    nodes = np.ones(N_ROWS, int)
    for _ in range(level):
        nodes = 2 * nodes + (
            bins[splits.feature[nodes], row_indices] > split_bins[nodes]
        )
    expected = np.zeros((len(bins), 2 << level, N_BINS), complex)
    for histogram, column in zip(expected, bins):
        np.add.at(histogram, (nodes, column), 1 + 1j * row_indices)

    target_nodes = np.unique(nodes)[::2]
    sums = np.zeros((len(bins), len(target_nodes), N_BINS), complex)
    for block in blocks:
        rows, slots = histograms.find_rows_in_nodes(
            histograms.nodes_at(block, splits, level), target_nodes, level
        )
        histograms.accumulate_histograms(
            sums,
            block,
            rows,
            slots,
            histograms.compute_histogram_weights(block.extra[rows]),
        )
    np.testing.assert_array_equal(sums, expected[:, target_nodes])


def test_accumulates_histograms_for_block_of_identical_rows():
    block = build_block(np.array([[1] * 5, [0] * 5], np.uint8))
    sums = np.zeros((2, 1, 2), complex)
    histograms.accumulate_histograms(
        sums, block, np.arange(5), np.zeros(5, int), np.ones(5, complex)
    )
    assert sums.tolist() == [[[0, 5]], [[5, 0]]]


@pytest.mark.parametrize("n_bins", [N_BINS, 250])
def test_forest_accumulates_bootstrap_counts_by_label_and_bin(bins, blocks, n_bins):
    rng = np.random.default_rng(4)
    labels = bins[-1] % 2
    candidate_features = rng.integers(len(bins), size=(3, 5))
    slots, bootstrap_counts = rng.integers(6, size=(2, N_ROWS))
    expected, counts = np.zeros((2, 3, 6, 2, n_bins), np.int32)
    for row in np.flatnonzero(slots < 5):
        expected[
            range(3),
            slots[row],
            labels[row],
            bins[candidate_features[:, slots[row]], row],
        ] += bootstrap_counts[row]
    for block in blocks:
        label_bins = histograms.encode_label_bins(block, n_bins)
        rows = np.arange(len(block.extra))
        histograms.accumulate_class_counts(
            counts,
            label_bins,
            rows,
            slots[block.extra],
            bootstrap_counts[block.extra],
            candidate_features,
        )
    np.testing.assert_array_equal(counts[:, :-1], expected[:, :-1])


def test_assign_bins_includes_upper_bound_and_avoids_searchsorted(monkeypatch):
    thresholds = [np.array([]), np.array([0.0]), np.arange(127.0)]
    values = np.tile([-np.inf, -1, -0.0, 0.5, 1, 126, 126.5, np.inf], (3, 1))
    expected = [np.searchsorted(*args).tolist() for args in zip(thresholds, values)]
    monkeypatch.setattr(np, "searchsorted", None)
    assert assign_bins(values, thresholds).tolist() == expected
