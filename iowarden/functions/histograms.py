"""Histogram aggregation of a block of binned rows by tree node, feature and bin.

Block values are bin indices stored as bytes. Nodes use heap numbering: the root is 1, and the
children of node n are 2n and 2n + 1. A row goes right if its bin exceeds the node's threshold
(``cut``), so below a leaf it always goes left. Histograms use complex numbers to accumulate both
the row count (real part) and the target sum (imaginary part) in a single pass.
"""

import math
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from iowarden.functions.blocks import Block
from iowarden.functions.merging import segment_sums

NO_SPLIT_BIN = 255
# Near the root, a vectorized column comparison per node is faster than a lookup per row.
MAX_COMPARISON_LEVELS = 7
MAX_COMPARISON_NODES = 14

_RANDOM_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_THRESHOLDS = np.round(_POISSON_CDF * 2**_RANDOM_BITS)
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(2**_RANDOM_BITS), "right"
).astype(np.uint8)


class Splits(NamedTuple):
    """The split feature and threshold (the highest bin that goes left) of each node in a tree."""

    feature: np.ndarray
    cut: np.ndarray


def nodes_at(
    block: Block, splits: Splits, level: int, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the node that each row reaches at ``level``, optionally for the given ``rows`` only."""
    n_rows, (split_columns, thresholds) = block.columns.shape[1], _resolve_block_splits(
        block, splits
    )
    nodes, frontier, depth = np.ones(n_rows, np.uint8), [1], 0
    while (
        depth < min(level, MAX_COMPARISON_LEVELS)
        and len(frontier) <= MAX_COMPARISON_NODES
    ):
        goes_right = np.zeros(n_rows, bool)
        split_nodes = [node for node in frontier if thresholds[node] != NO_SPLIT_BIN]
        for node in split_nodes:
            goes_right |= (nodes == node) & (
                block.columns[split_columns[node]] >= thresholds[node]
            )
        nodes += nodes + goes_right.view(np.uint8)
        frontier = [2 * node for node in frontier if thresholds[node]] + [
            2 * node + 1 for node in split_nodes
        ]
        depth += 1
    nodes = (nodes if rows is None else nodes.take(rows)).astype(np.intp)
    if level > depth:
        rows = np.arange(n_rows) if rows is None else rows
        column_offsets = split_columns * n_rows
        for _ in range(depth, level):
            indices = column_offsets.take(nodes, mode="clip")
            indices += rows
            goes_right = block.columns.take(indices, mode="clip") >= thresholds.take(
                nodes, mode="clip"
            )
            nodes += nodes
            nodes += goes_right
    return nodes


def get_node_slots(
    nodes: np.ndarray, active_nodes: np.ndarray, level: int
) -> np.ndarray:
    """Map each node to its index (slot) in ``active_nodes``, or ``len(active_nodes)`` if absent."""
    slot_by_node = np.full(
        2 << level, len(active_nodes), np.min_scalar_type(len(active_nodes))
    )
    slot_by_node[active_nodes] = np.arange(len(active_nodes))
    return slot_by_node.take(nodes)


def find_rows_in_nodes(
    nodes: np.ndarray, active_nodes: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``nodes`` entries that are in ``active_nodes``, and their slots."""
    slots = get_node_slots(nodes, active_nodes, level)
    rows = np.flatnonzero(slots < len(active_nodes))
    return rows, slots.take(rows).astype(np.intp)


def accumulate_histograms(
    sums: np.ndarray,
    block: Block,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Accumulate ``weights`` into ``sums[feature, slot, bin]`` in place.

    Columns are processed in pairs, using a joint histogram, when rows outnumber its cells.
    """
    _, n_slots, n_bins = sums.shape
    columns_per_pass = 2 if n_slots * n_bins**2 < len(rows) else 1
    slot_offsets = slots * n_bins**columns_per_pass
    histograms = []
    for columns in batched(block.columns, columns_per_pass):
        codes = columns[0].take(rows)
        if len(columns) == 2:
            codes = columns[1].take(rows).astype(np.uint16) * n_bins + codes
        joint = np.zeros((n_slots, n_bins ** (columns_per_pass - 1), n_bins), complex)
        np.add.at(joint.reshape(-1), slot_offsets + codes, weights)
        histograms += [joint.sum(axis=1 + i) for i in range(len(columns))]
    for feature in np.flatnonzero(block.source >= 0):
        sums[feature] += histograms[block.source[feature]]
    constant_features = np.flatnonzero(block.source < 0)
    sums[constant_features, :, block.first[constant_features]] += histograms[0].sum(
        axis=1
    )


def accumulate_class_counts(
    counts: np.ndarray,
    block: Block,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Accumulate into ``counts[candidate, slot, label, bin]`` for features ``candidates[:, slot]``.

    ``counts`` has one more slot than ``candidates``, which collects rows outside the active nodes.
    ``block`` must come from ``encode_label_bins``.
    """
    n_bins = counts.shape[3]
    slots = slots.astype(np.intp)
    weights = weights.astype(counts.dtype)
    slot_offsets = slots * (2 * n_bins)
    column_offsets = np.pad(
        block.source.take(candidates) * len(block.labels), ((0, 0), (0, 1))
    )
    for histograms, offsets in zip(counts, column_offsets):
        indices = offsets.take(slots, mode="clip")
        indices += rows
        np.add(slot_offsets, block.columns.take(indices, mode="clip"), out=indices)
        np.add.at(histograms.reshape(-1), indices, weights)


def encode_label_bins(block: Block, n_bins: int) -> Block:
    """Encode each (label, bin) pair as one integer, computed once for all trees in a forest."""
    expanded = with_constants(block)
    labels = block.labels.astype(np.min_scalar_type(2 * n_bins))
    return expanded._replace(columns=expanded.columns + labels * n_bins)


def with_constants(block: Block) -> Block:
    """Return the block with a materialized column for each distinct constant value."""
    source = block.source.copy()
    is_constant = block.source < 0
    values, indices = np.unique(block.first[is_constant], return_inverse=True)
    source[is_constant] = len(block.columns) + indices
    constant_columns = np.broadcast_to(
        values[:, None], (len(values), len(block.labels))
    )
    return block._replace(
        columns=np.vstack([block.columns, constant_columns]), source=source
    )


def compute_histogram_weights(
    targets: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Return each row's complex histogram weight, given that it represents ``counts`` rows."""
    weights = np.empty(len(targets), complex)
    weights.real, weights.imag = counts, counts * targets
    return weights


def poisson_bootstrap(
    keys: np.ndarray, salt: np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's sampled row indices and their Poisson(1) weights; ``salt`` must be odd."""
    hashes = _hash_keys(keys, salt)
    rows = np.flatnonzero(hashes >= int(_POISSON_THRESHOLDS[0]))
    return rows, _POISSON_LOOKUP.take(hashes.take(rows))


def precompute_bootstrap_samples(block: Block, salts: Sequence[np.uint32]) -> Block:
    """Prepare a deduplicated block for ``get_bootstrap_sample``.

    Unmerged rows come first and keep their keys. For each merged row, the bootstrap weights of its
    original rows are summed per tree here, once for all levels.
    """
    is_merged = block.counts > 1
    order = is_merged.argsort(kind="stable")
    is_merged_key = is_merged.repeat(block.counts)
    keys = block.extra[is_merged_key]
    weights = (_POISSON_LOOKUP.take(_hash_keys(keys, salt)) for salt in salts)
    return block._replace(
        columns=block.columns.take(order, axis=1),
        labels=block.labels.take(order),
        extra=(
            block.extra[~is_merged_key],
            segment_sums(weights, block.counts[is_merged]),
        ),
        counts=block.counts.take(order),
    )


def get_bootstrap_sample(
    block: Block, tree_index: int, salt: np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's bootstrap rows and weights from a ``precompute_bootstrap_samples`` block."""
    keys, merged_weights = block.extra
    rows, weights = poisson_bootstrap(keys, salt)
    merged_rows = np.arange(len(keys), len(block.labels))
    return np.concatenate([rows, merged_rows]), np.concatenate(
        [weights, merged_weights[tree_index]]
    )


def pack_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress sparse counts into a bitmask and an array of the non-zero values."""
    flat_counts = counts.reshape(-1)
    nonzero_mask = flat_counts != 0
    values = flat_counts.take(np.flatnonzero(nonzero_mask))
    return np.packbits(nonzero_mask), values.astype(
        np.min_scalar_type(int(values.max(initial=0)))
    )


def add_packed_counts(
    counts: np.ndarray, packed: tuple[np.ndarray, np.ndarray]
) -> None:
    """Add the result of ``pack_counts`` to ``counts`` in place."""
    bitmask, values = packed
    counts.reshape(-1)[np.flatnonzero(np.unpackbits(bitmask).view(bool))] += values


def _hash_keys(keys: np.ndarray, salt: np.uint32) -> np.ndarray:
    return (keys * salt) >> (32 - _RANDOM_BITS)


def _resolve_block_splits(
    block: Block, splits: Splits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's column and lowest bin that goes right; constants route all rows one way."""
    split_columns = block.source.take(splits.feature)
    thresholds = np.minimum(splits.cut, NO_SPLIT_BIN - 1) + 1
    constant_thresholds = np.where(
        block.first.take(splits.feature) > splits.cut, 0, NO_SPLIT_BIN
    )
    return np.maximum(split_columns, 0), np.where(
        split_columns < 0, constant_thresholds, thresholds
    ).astype(np.uint8)
