"""Deduplicate training rows that have identical feature bins and the same label.

Such rows reach the same node in every tree, so one row weighted by their count gives the same sums.
Rows are shuffled as packed records of 32-bit words: the bins and label as bytes, then the row key.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

from iowarden.functions.blocks import Block, split_into_blocks

_BUCKETS_PER_GROUP = 64
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def words_per_record(n_features: int) -> int:
    """Return the length of a packed record in 32-bit words."""
    return math.ceil((n_features + 1) / 4) + 1


def pack_records(bins: np.ndarray, labels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Pack ``bins`` (n_features, n_rows), labels and keys into records (n_rows, n_words)."""
    records = np.zeros((len(labels), words_per_record(len(bins))), np.uint32)
    as_bytes = records.view(np.uint8)
    as_bytes[:, : len(bins)], as_bytes[:, len(bins)], records[:, -1] = (
        bins.T,
        labels,
        keys,
    )
    return records


def partition_records(
    records: np.ndarray, n_groups: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition records into groups. Duplicates share a group unless they would skew it."""
    buckets = ((_hash_records(records) >> 32) % (n_groups * _BUCKETS_PER_GROUP)).astype(
        np.intp
    )
    is_skewed = np.bincount(buckets) > len(records) / (4 * n_groups)
    groups = np.where(is_skewed.take(buckets), records[:, -1], buckets) % n_groups
    order = groups.astype(np.min_scalar_type(n_groups)).argsort(kind="stable")
    for group, row_indices in enumerate(
        np.split(order, np.bincount(groups).cumsum()[:-1])
    ):
        if len(row_indices):
            yield group, records.take(row_indices, axis=0)


def deduplicate_into_blocks(
    max_rows: int, records: np.ndarray, n_features: int
) -> Iterator[tuple]:
    """Yield blocks of distinct rows. ``extra`` holds all original keys, grouped by distinct row.

    The hash is only a sort key; rows are merged only if their bins and label match byte for byte.
    """
    records = records.take(_hash_records(records).argsort(), axis=0)
    starts = np.flatnonzero(
        np.append(True, (records[1:, :-1] != records[:-1, :-1]).any(axis=1))
    )
    counts = np.diff(starts, append=len(records))
    keys = records[:, -1].copy()
    values = records.take(starts, axis=0).view(np.uint8)[:, : n_features + 1].T.copy()
    for block in map(
        Block._make,
        split_into_blocks(max_rows, values[:-1], values[-1], starts, counts),
    ):
        offsets = (block.extra - _segment_starts(block.counts)).repeat(block.counts)
        block_keys = keys.take(offsets + np.arange(len(offsets)))
        yield tuple(
            block._replace(extra=block_keys, counts=_downcast_counts(block.counts))
        )


def segment_sums(values: Iterable[np.ndarray], lengths: np.ndarray) -> list[np.ndarray]:
    """Sum each array in ``values`` over consecutive segments of the given ``lengths``."""
    starts = _segment_starts(lengths)
    return [
        _downcast_counts(np.add.reduceat(array, starts, dtype=np.uint32))
        for array in values
    ]


def _segment_starts(lengths: np.ndarray) -> np.ndarray:
    return lengths.cumsum(dtype=np.intp) - lengths


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _hash_records(records: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for word in records.T[:-1]:
        hashes ^= hashes >> 32
        hashes += word
        hashes *= _MIXER
    return hashes
