"""Vectorized decision tree traversal for batches of rows.

The rows at each node are stored as a bitmap, so a whole tree level is split with two bitwise
operations. Comparisons shared by several nodes are evaluated once per batch and cached.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

MAX_CACHED_COMPARISONS = 8_192
# A single Spark Arrow batch is too small to amortize the NumPy call overhead at each tree level.
ARROW_BATCHES_PER_TRAVERSAL = 4


class FeatureBatch:
    """A batch of equal-length, non-null numeric feature columns."""

    def __init__(self, columns: Sequence[pa.Array]):
        values = [column.to_numpy().astype(np.float64) for column in columns]

        def rows_above(column: int, threshold: float) -> np.ndarray:
            return np.packbits(values[column] > threshold)

        self.columns, self.n_rows = values, len(values[0])
        self.all_rows = np.packbits(np.ones((1, self.n_rows), bool), axis=1)
        self.rows_above = lru_cache(MAX_CACHED_COMPARISONS)(rows_above)


def iter_feature_batches(
    batches: Iterable[Sequence[pa.Array]],
) -> Iterator[FeatureBatch]:
    """Combine Arrow batches, each a sequence of columns, into feature batches in row order."""
    for group in batched(batches, ARROW_BATCHES_PER_TRAVERSAL):
        yield FeatureBatch([pa.concat_arrays(chunks) for chunks in zip(*group)])


class Tree:
    """A tree built from saved ``nodes``; ``positions`` maps features to ``FeatureBatch`` columns."""

    def __init__(
        self, nodes: pa.StructArray, positions: Sequence[int], weight: float = 1.0
    ):
        left, right, feature_index, threshold, value = (
            nodes.field(name).to_numpy(zero_copy_only=False)
            for name in (
                "left_child",
                "right_child",
                "feature_index",
                "threshold",
                "node_value",
            )
        )
        # For each level: a mask of its split nodes, and the (column, threshold) of each split.
        self._levels = []
        self._level_outputs = [weight * value[:1]]
        level, leaves = np.zeros(1, np.intp), []
        while (is_split := left[level] >= 0).any():
            parents = level[is_split]
            columns = np.take(positions, feature_index[parents])
            self._levels.append(
                (is_split, list(zip(columns.tolist(), threshold[parents].tolist())))
            )
            leaves.append(level[~is_split])
            level = np.concatenate([left[parents], right[parents]])
            self._level_outputs.append(weight * value[level])
        self.root_output = weight * value[0]
        self.leaf_outputs = weight * value[np.concatenate([*leaves, level])]

        # For each bit of the leaf index, most significant first, the leaves that have it set.
        leaf_indices = np.arange(len(self.leaf_outputs))
        bits = reversed(range((len(leaf_indices) - 1).bit_length()))
        self._leaves_with_bit = [
            np.flatnonzero(leaf_indices >> bit & 1) for bit in bits
        ]

    def outputs(self, batch: FeatureBatch) -> np.ndarray:
        """Return each row's leaf value multiplied by the tree weight."""
        return self.leaf_outputs.take(self.leaf_numbers(batch), mode="clip")

    def leaf_numbers(self, batch: FeatureBatch) -> np.ndarray:
        """Return the index of each row's leaf in ``leaf_outputs``."""
        level_masks = batch.all_rows
        leaf_masks_by_level = []
        for is_split, comparisons in self._levels:
            leaf_masks_by_level.append(level_masks[~is_split])
            parent_masks = level_masks[is_split]
            right_masks = parent_masks & [
                batch.rows_above(*split) for split in comparisons
            ]
            level_masks = np.concatenate([parent_masks ^ right_masks, right_masks])
        leaf_masks = np.concatenate([*leaf_masks_by_level, level_masks])

        leaf_indices = np.zeros(batch.n_rows, np.min_scalar_type(len(leaf_masks)))
        for leaves in self._leaves_with_bit:
            bit = np.unpackbits(
                np.bitwise_or.reduce(leaf_masks[leaves]), count=batch.n_rows
            )
            leaf_indices += leaf_indices + bit
        return leaf_indices

    def credits(self, n_columns: int) -> np.ndarray:
        """Return each column's contribution to the output along the path to each leaf."""
        level_contribs = np.zeros((1, n_columns))
        leaf_contribs = []
        steps = zip(self._levels, pairwise(self._level_outputs))
        for (is_split, comparisons), (outputs, child_outputs) in steps:
            leaf_contribs.append(level_contribs[~is_split])
            level_contribs = np.tile(level_contribs[is_split], (2, 1))
            columns = [column for column, _ in comparisons] * 2
            level_contribs[
                np.arange(len(child_outputs)), columns
            ] += child_outputs - np.tile(outputs[is_split], 2)
        return np.concatenate([*leaf_contribs, level_contribs])
