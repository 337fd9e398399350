"""Compressed blocks of training rows that store only their non-constant columns.

Most requests do not overlap any other, so most of their features are 0. Rows are grouped by
sparsity pattern, that is, by which features equal their mode. Those features are constant within a
block, so they need no cache memory or per-row computation. Neither do duplicate columns.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Minimum frequency of a feature's mode, in a sample of about ``_PROBE_SAMPLE_ROWS`` rows, for the
# feature to be used in grouping. Only affects performance.
MIN_MODE_FRACTION = 0.4
# Patterns with fewer rows do not justify the per-block overhead and are combined into shared blocks.
MIN_ROWS_PER_PATTERN = 20_000

_PROBE_SAMPLE_ROWS = 1_000
_PATTERN_BITS = 16


class Block(NamedTuple):
    """A losslessly compressed batch of rows, cached as a plain tuple to avoid pickling the class.

    Attributes:
        columns: the distinct non-constant columns, shaped (column, row); always at least one.
        source: each feature's index in ``columns``, or -1 if the feature is constant.
        first: the first row's features, which supply the values of the constant features.
        extra: additional per-row state used during training.
        counts: the number of input rows that each row represents, if duplicates were merged.
    """

    columns: np.ndarray
    source: np.ndarray
    first: np.ndarray
    labels: np.ndarray | None = None
    extra: np.ndarray | tuple | None = None
    counts: np.ndarray | None = None


def build_block(values: np.ndarray, *row_arrays: np.ndarray) -> Block:
    """Build one block from ``values``, shaped (feature, row), preserving row order."""
    index_by_bytes: dict[bytes, int] = {}
    source = np.full(len(values), -1)
    feature_by_column = {}
    for feature in np.flatnonzero((values != values[:, :1]).any(axis=1)):
        source[feature] = index_by_bytes.setdefault(
            values[feature].tobytes(), len(index_by_bytes)
        )
        feature_by_column.setdefault(source[feature], feature)
    columns = values.take(list(feature_by_column.values()) or [0], axis=0)
    return Block(columns, source, values[:, 0].copy(), *row_arrays)


def split_into_blocks(
    max_rows: int, values: np.ndarray, *row_arrays: np.ndarray
) -> Iterator[tuple]:
    """Split ``values`` and its labels and extras into blocks, grouped by sparsity pattern."""
    for group in _group_rows_by_pattern(values):
        for rows in np.array_split(group, math.ceil(len(group) / max_rows)):
            yield tuple(
                build_block(
                    *(array.take(rows, axis=-1) for array in (values, *row_arrays))
                )
            )


def _group_rows_by_pattern(values: np.ndarray) -> list[np.ndarray]:
    n_rows, column_modes = values.shape[1], []
    for column in values:
        distinct, counts = np.unique(
            column[:: n_rows // _PROBE_SAMPLE_ROWS + 1], return_counts=True
        )
        if counts.max() >= MIN_MODE_FRACTION * counts.sum():
            column_modes.append((column, distinct[counts.argmax()]))
    patterns = np.zeros(n_rows, np.uint16)
    for column, mode in column_modes[:_PATTERN_BITS]:
        patterns += patterns + (column != mode)
    sizes = np.bincount(patterns)
    groups = np.split(patterns.argsort(kind="stable"), sizes[sizes > 0].cumsum()[:-1])
    frequent = [group for group in groups if len(group) >= MIN_ROWS_PER_PATTERN]
    rare = [group for group in groups if len(group) < MIN_ROWS_PER_PATTERN]
    return [*frequent, np.concatenate(rare)] if rare else frequent
