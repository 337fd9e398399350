"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

A set's *point* is its element count per hash bucket. The intersection size of two sets is at most
the sum of the element-wise minimum of their points. The same upper bound holds for all sets in two
bounding boxes, using the boxes' upper corners in place of the points.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

MIN_GROUPS = 256
# With many more elements per bucket, all sets of the same size would have nearly the same point.
ELEMENTS_PER_GROUP = 8
FANOUT = 8
# Number of bounding box pairs expanded at once, which bounds memory use during a search.
BOXES_PER_BATCH = 256

# A NumPy array or a Spark column.
Numbers = TypeVar("Numbers")
IndexPairs = tuple[np.ndarray, np.ndarray]


class _TreeLevel(NamedTuple):
    """The bounding boxes of one tree level: upper corners and min/max set sizes."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def point_of(hashes: np.ndarray) -> bytes:
    """Encode the count vector of a set of 64-bit hashes: an item size byte, then the counts."""
    n_buckets = max(MIN_GROUPS, 1 << (len(hashes) // ELEMENTS_PER_GROUP).bit_length())
    counts = _downcast_counts(
        np.bincount((hashes % n_buckets).astype(np.intp), minlength=n_buckets)
    )
    return bytes([counts.itemsize]) + counts.tobytes()


def stack_points(points: Sequence[bytes]) -> np.ndarray:
    """Decode points into a matrix, merging buckets of longer vectors to match the shortest."""
    vectors = [np.frombuffer(point, f"u{point[0]}", offset=1) for point in points]
    n_buckets = min(map(len, vectors))
    return _downcast_counts(
        np.stack([vector.reshape(-1, n_buckets).sum(axis=0) for vector in vectors])
    )


def meets_jaccard_threshold(
    overlap: Numbers, summed_sizes: Numbers, percent: int
) -> Numbers:
    """Check whether the intersection of two sets is at least ``percent`` of their union."""
    return 100 * overlap >= percent * (summed_sizes - overlap)


def find_candidate_pairs(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int
) -> Iterator[IndexPairs]:
    """Yield batches of (left, right) index pairs that the overlap bound does not prune.

    ``left`` and ``right`` are row indices into ``points`` and must be either disjoint or equal.
    Each pair is yielded at most once.
    """
    if not len(left) or not len(right):
        return
    is_self_join = np.array_equal(left, right)
    sizes = points.sum(axis=1, dtype=np.int64)
    left, right = (
        rows[np.lexsort((*points[rows, :3].T, sizes[rows]))] for rows in (left, right)
    )
    levels = [
        tuple(
            _TreeLevel(points[rows], sizes[rows], sizes[rows]) for rows in (left, right)
        )
    ]
    while max(len(side.corners) for side in levels[-1]) > FANOUT:
        levels.append(tuple(_build_parent_level(side) for side in levels[-1]))
    root = np.zeros(1, np.intp)
    for a, b in _traverse_box_pairs(levels, root, root, is_self_join, percent):
        yield left[a], right[b]


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _build_parent_level(level: _TreeLevel) -> _TreeLevel:
    starts = np.arange(0, len(level.corners), FANOUT)
    return _TreeLevel(
        np.maximum.reduceat(level.corners, starts),
        np.minimum.reduceat(level.smallest, starts),
        np.maximum.reduceat(level.largest, starts),
    )


def _traverse_box_pairs(
    levels: list[tuple[_TreeLevel, _TreeLevel]],
    a: np.ndarray,
    b: np.ndarray,
    is_self_join: bool,
    percent: int,
) -> Iterator[IndexPairs]:
    """Recursively expand and prune box pairs ``(a, b)``, whose children are in ``levels[-1]``."""
    *lower_levels, (left, right) = levels
    child_a, child_b = np.divmod(np.arange(FANOUT**2), FANOUT)
    a = (FANOUT * a[:, None] + child_a).ravel()
    b = (FANOUT * b[:, None] + child_b).ravel()
    keep = (a < len(left.corners)) & (b < len(right.corners))
    if is_self_join:
        keep &= a <= b if lower_levels else a < b
    a, b = a[keep], b[keep]
    min_size_sum = left.smallest[a] + right.smallest[b]
    keep = meets_jaccard_threshold(
        np.minimum(left.largest[a], right.largest[b]), min_size_sum, percent
    )
    a = a[keep]
    b = b[keep]
    min_size_sum = min_size_sum[keep]
    max_overlap = np.minimum(left.corners[a], right.corners[b]).sum(
        axis=1, dtype=np.int64
    )
    keep = meets_jaccard_threshold(max_overlap, min_size_sum, percent)
    a, b = a[keep], b[keep]
    if lower_levels:
        for start in range(0, len(a), BOXES_PER_BATCH):
            chunk = slice(start, start + BOXES_PER_BATCH)
            yield from _traverse_box_pairs(
                lower_levels, a[chunk], b[chunk], is_self_join, percent
            )
    elif len(a):
        yield a, b
