"""Train decision trees, random forests and boosted trees on binned rows, one Spark job per level.

The algorithm is the same as MLlib's. However, MLlib caches several objects per row, plus extra
bytes per row and tree for a forest, so a large table spills to disk and is deserialised again at
every level. Here a row takes at most one byte per feature, and rows with the same bins and label
are merged. A tree's bootstrap sample is stored only for merged rows and recomputed for the others.
All sums are exact, so the trees do not depend on how the rows are partitioned or merged.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel

from iowarden.functions.blocks import Block
from iowarden.functions.histograms import (
    NO_SPLIT_BIN,
    Splits,
    add_packed_counts,
    accumulate_histograms,
    compute_histogram_weights,
    encode_label_bins,
    accumulate_class_counts,
    nodes_at,
    pack_counts,
    find_rows_in_nodes,
    get_bootstrap_sample,
    get_node_slots,
    precompute_bootstrap_samples,
)
from iowarden.operators.binning import BinnedRows

# Limits the histogram cells that one task holds in memory while training a forest.
CELLS_PER_PASS = 8_000_000
# Above this many cells across all tasks, histograms are reduced on the executors first.
MAX_COLLECTED_CELLS = 4_000_000
# Recompute margins from scratch after this many rounds to bound the lineage of the cached blocks.
ROUNDS_PER_LINEAGE = 10


@dataclass
class Tree:
    """A decision tree with per-node row sums, indexed as in ``functions.histograms``.

    ``squares`` holds the sums of squared targets. ``sum_squares`` sets it, for boosted trees only.
    """

    splits: Splits
    gains: np.ndarray
    sums: np.ndarray
    weight: float = 1.0
    squares: np.ndarray | None = None

    @classmethod
    def sapling(cls, max_depth: int) -> "Tree":
        size = 2 << max_depth
        splits = Splits(np.zeros(size, np.int32), np.full(size, NO_SPLIT_BIN, np.uint8))
        return cls(splits, np.zeros(size), np.zeros(size, complex))

    def above(self, level: int) -> Splits:
        return Splits(*(values[: 1 << level] for values in self.splits))

    def cut_at(self, depth: int) -> "Tree":
        """Return the tree truncated to ``depth``."""
        split_bins = self.splits.cut.copy()
        split_bins[1 << depth :] = NO_SPLIT_BIN
        return replace(self, splits=Splits(self.splits.feature, split_bins))

    def divide(
        self, nodes: np.ndarray, best_splits: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Split ``nodes`` using the result of ``_find_best_splits``.

        Only nodes with a positive gain are split. Return their indices within ``nodes``.
        """
        feature, split_bin, gain, left, total = best_splits
        self.sums[nodes] = total
        split_idx = np.flatnonzero(gain > 0)
        parents = nodes[split_idx]
        self.splits.feature[parents], self.splits.cut[parents] = (
            feature[split_idx],
            split_bin[split_idx],
        )
        self.gains[parents] = gain[split_idx]
        self.sums[2 * parents], self.sums[2 * parents + 1] = (
            left[split_idx],
            (total - left)[split_idx],
        )
        return split_idx

    def steps(self) -> np.ndarray:
        """Return each node's margin contribution; nodes below a leaf inherit the leaf's value."""
        contributions = self.weight * (self.sums.imag / np.maximum(self.sums.real, 1))
        for node in np.flatnonzero(self.sums.real == 0):
            contributions[node] = contributions[node // 2]
        return contributions


def weighted_class_counts(
    sums: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted row counts for label 0 and label 1."""
    return class_weights[0] * (sums.real - sums.imag), class_weights[1] * sums.imag


def gini(benign: np.ndarray, ransomware: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity from weighted class counts."""
    total = benign + ransomware
    return 1 - (benign / total) ** 2 - (ransomware / total) ** 2


def grow_tree(data: BinnedRows, max_depth: int, class_weights: np.ndarray) -> Tree:
    """Train a classification tree on all rows and features."""
    gain = partial(_gini_gain, class_weights)
    return _grow_trees(data, data.blocks, max_depth, [_get_labels], gain)[0]


def grow_forest(
    data: BinnedRows, n_trees: int, max_depth: int, seed: int, class_weights: np.ndarray
) -> list[Tree]:
    """Train trees on bootstrap samples, considering sqrt(n_features) features at each node."""
    rngs = [
        np.random.default_rng([seed % 2**64, tree_id]) for tree_id in range(n_trees)
    ]
    salts = [np.uint32(rng.integers(2**32) | 1) for rng in rngs]
    blocks = data.blocks.map(
        lambda fields: tuple(precompute_bootstrap_samples(Block(*fields), salts))
    )
    sampled = replace(data, blocks=blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
    try:
        return _grow_bootstrap_trees(
            sampled, rngs, salts, max_depth, partial(_gini_gain, class_weights)
        )
    finally:
        blocks.unpersist()


def _grow_bootstrap_trees(
    data: BinnedRows,
    rngs: Sequence[np.random.Generator],
    salts: Sequence[np.uint32],
    max_depth: int,
    gain: Callable,
) -> list[Tree]:
    n_features = len(data.thresholds)
    n_trees = len(rngs)
    features_per_node = math.ceil(math.sqrt(n_features)) if n_trees > 1 else n_features
    trees = [Tree.sapling(max_depth) for _ in rngs]
    frontier = {tree_id: np.array([1]) for tree_id in range(n_trees)}
    for level in range(max_depth):
        requests = {}
        for tree_id, nodes in frontier.items():
            feature_subsets = (
                rngs[tree_id]
                .random((n_features, len(nodes)))
                .argsort(axis=0)[:features_per_node]
            )
            feature_subsets = feature_subsets.astype(np.min_scalar_type(n_features))
            requests[tree_id] = (
                salts[tree_id],
                trees[tree_id].above(level),
                nodes,
                feature_subsets,
            )
        n_cells = features_per_node * data.n_bins * sum(map(len, frontier.values()))
        trees_per_pass = math.ceil(len(requests) / math.ceil(n_cells / CELLS_PER_PASS))
        for batch in batched(requests.items(), trees_per_pass):
            for tree_id, best_splits in _find_forest_splits(
                data.blocks, dict(batch), level, data.n_bins, gain
            ):
                nodes = frontier.pop(tree_id)
                parents = nodes[trees[tree_id].divide(nodes, best_splits)]
                children = np.stack([2 * parents, 2 * parents + 1], axis=1).ravel()
                sums = trees[tree_id].sums[children]
                if len(
                    impure_nodes := children[(sums.imag > 0) & (sums.imag < sums.real)]
                ):
                    frontier[tree_id] = impure_nodes
        if not frontier:
            break
    return trees


def boost(
    data: BinnedRows, n_rounds: int, max_depth: int, step_sizes: Sequence[float]
) -> list[list[Tree]]:
    """Train gradient-boosted regression trees with logistic loss, one model per step size.

    The first tree fits the labels and later trees fit the gradient. All models are trained in the
    same passes over the rows.
    """
    data = data.in_fewest_waves()
    [first_tree] = _grow_trees(
        data, data.blocks, max_depth, [_get_signed_labels], _variance_gain
    )
    models = [[first_tree] for _ in step_sizes]
    blocks = data.blocks
    cached_rdds = []
    target_fns = [
        partial(_block_gradients, _quantization_step(data), i)
        for i in range(len(models))
    ]
    try:
        for round_idx in range(1, n_rounds):
            is_fresh = round_idx % ROUNDS_PER_LINEAGE == 1
            source, start = (data.blocks, 0) if is_fresh else (blocks, -1)
            traversal_tables = [
                _build_traversal_tables(trees[start:], max_depth) for trees in models
            ]
            blocks = source.map(
                partial(_update_margins, traversal_tables, max_depth, is_fresh)
            )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            new_trees = _grow_trees(data, blocks, max_depth, target_fns, _variance_gain)
            for trees, tree, step_size in zip(models, new_trees, step_sizes):
                trees.append(replace(tree, weight=step_size))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return models


def _quantization_step(data: BinnedRows) -> float:
    """Return a step whose multiples can be summed in any order without rounding error."""
    return 2.0 ** ((4 * data.n_rows).bit_length() - 53)


def _grow_trees(
    data: BinnedRows,
    blocks: RDD,
    max_depth: int,
    target_fns: Sequence[Callable],
    gain: Callable,
) -> list[Tree]:
    """Train one tree per target function.

    Only the smaller child of each split is aggregated. Its sibling's histogram is derived by
    subtraction from the parent's.
    """
    trees = [Tree.sapling(max_depth) for _ in target_fns]
    root = np.array([1])
    requests = {
        tree_id: (target_fns[tree_id], tree.above(0), root)
        for tree_id, tree in enumerate(trees)
    }
    frontier = {
        tree_id: (root, sums)
        for tree_id, sums in _histograms(data, blocks, requests, 0)
    }
    for level in range(1, max_depth + 1):
        requests, parent_sums = {}, {}
        for tree_id, (nodes, sums) in frontier.items():
            tree = trees[tree_id]
            split_idx = tree.divide(nodes, _find_best_splits(sums, gain))
            if level < max_depth and len(split_idx):
                left = 2 * nodes[split_idx]
                smaller_children = left + (
                    tree.sums[left + 1].real < tree.sums[left].real
                )
                requests[tree_id] = (
                    target_fns[tree_id],
                    tree.above(level),
                    smaller_children,
                )
                parent_sums[tree_id] = sums[:, split_idx]
        if not requests:
            break
        frontier = {}
        for tree_id, child_sums in _histograms(data, blocks, requests, level):
            smaller_children = requests[tree_id][-1]
            sums = np.concatenate(
                [child_sums, parent_sums[tree_id] - child_sums], axis=1
            )
            frontier[tree_id] = (
                np.concatenate([smaller_children, smaller_children ^ 1]),
                sums,
            )
    return trees


def _histograms(
    data: BinnedRows, blocks: RDD, requests: dict[int, tuple], level: int
) -> Iterable[tuple[int, np.ndarray]]:
    *offsets, n_slots = np.cumsum(
        [len(nodes) for *_, nodes in requests.values()]
    ).tolist()
    shape = (len(data.thresholds), n_slots, data.n_bins)

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        sums = np.zeros(shape, complex)
        sums_per_tree = np.split(sums, offsets, axis=1)
        for block in map(Block._make, partition):
            for tree_sums, (target_fn, splits, nodes) in zip(
                sums_per_tree, requests.values()
            ):
                rows, slots = find_rows_in_nodes(
                    nodes_at(block, splits, level), nodes, level
                )
                weights = compute_histogram_weights(
                    target_fn(block, rows), block.counts.take(rows)
                )
                accumulate_histograms(tree_sums, block, rows, slots, weights)
        yield sums

    partial_sums = blocks.mapPartitions(aggregate_partition)
    is_large = math.prod(shape) * data.blocks.getNumPartitions() > MAX_COLLECTED_CELLS
    sums = partial_sums.treeReduce(np.add) if is_large else sum(partial_sums.collect())
    return zip(requests, np.split(sums, offsets, axis=1))


def _find_forest_splits(
    blocks: RDD, requests: dict[int, tuple], level: int, n_bins: int, gain: Callable
) -> list[tuple[int, tuple]]:
    """Find each tree's best splits on the executors.

    Histograms are shuffled by tree, so only the selected splits are collected to the driver.
    """

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        counts = {
            tree_id: np.zeros(
                (len(feature_subsets), len(nodes) + 1, 2, n_bins), np.int32
            )
            for tree_id, (*_, nodes, feature_subsets) in requests.items()
        }
        for block in map(Block._make, partition):
            label_bins = encode_label_bins(block, n_bins)
            for tree_id, (salt, splits, nodes, feature_subsets) in requests.items():
                rows, sample_counts = get_bootstrap_sample(block, tree_id, salt)
                slots = get_node_slots(
                    nodes_at(block, splits, level, rows), nodes, level
                )
                accumulate_class_counts(
                    counts[tree_id],
                    label_bins,
                    rows,
                    slots,
                    sample_counts,
                    feature_subsets,
                )
        for tree_id in requests:
            yield tree_id, pack_counts(counts.pop(tree_id)[:, :-1])

    def select_splits(entry: tuple[int, Iterable[tuple]]) -> tuple[int, tuple]:
        tree_id, partial_counts = entry
        feature_subsets = requests[tree_id][-1]
        counts = np.zeros((*feature_subsets.shape, 2, n_bins))
        for packed in partial_counts:
            add_packed_counts(counts, packed)
        candidate, *rest = _find_best_splits(
            counts[:, :, 0] + (1 + 1j) * counts[:, :, 1], gain
        )
        return tree_id, (feature_subsets[candidate, np.arange(len(candidate))], *rest)

    n_tasks = min(len(requests), blocks.getNumPartitions())
    return (
        blocks.mapPartitions(aggregate_partition)
        .groupByKey(n_tasks, int)
        .map(select_splits)
        .collect()
    )


def _find_best_splits(sums: np.ndarray, gain_fn: Callable) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate feature, split bin, gain, left sums and total sums.

    Ties are resolved in favour of the first split.
    """
    cumulative = sums.transpose(1, 0, 2).cumsum(axis=2)
    left = cumulative[:, :, :-1]
    total = cumulative[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = gain_fn(left, total - left, total)
    gains = np.where((left.real > 0) & (left.real < total.real), gains, -1.0)
    slots = np.arange(len(gains))
    candidate, split_bin = np.divmod(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2]
    )
    return (
        candidate,
        split_bin,
        gains[slots, candidate, split_bin],
        left[slots, candidate, split_bin],
        total[:, 0, 0],
    )


def _gini_gain(
    class_weights: np.ndarray, left: np.ndarray, right: np.ndarray, whole: np.ndarray
) -> np.ndarray:
    parent_counts = weighted_class_counts(whole, class_weights)
    gain = gini(*parent_counts)
    for child_counts in (
        weighted_class_counts(left, class_weights),
        weighted_class_counts(right, class_weights),
    ):
        gain = gain - np.add(*child_counts) / np.add(*parent_counts) * gini(
            *child_counts
        )
    return gain


def _variance_gain(
    left: np.ndarray, right: np.ndarray, whole: np.ndarray
) -> np.ndarray:
    mean_diff = left.imag / left.real - right.imag / right.real
    return left.real * right.real / whole.real**2 * mean_diff**2


def _get_labels(block: Block, rows: np.ndarray) -> np.ndarray:
    return block.labels.take(rows)


def _get_signed_labels(block: Block, rows: np.ndarray) -> np.ndarray:
    return 2.0 * block.labels.take(rows) - 1


def _block_gradients(
    grain: float, model: int, block: Block, rows: np.ndarray
) -> np.ndarray:
    return _quantized_gradients(
        grain, _get_signed_labels(block, rows), block.extra[model].take(rows)
    )


def _quantized_gradients(
    grain: float, signed_labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (
            np.rint(
                4 / grain * signed_labels / (1 + np.exp(2 * signed_labels * margins))
            )
            * grain
        )


def _build_traversal_tables(trees: Sequence[Tree], depth: int) -> list[tuple]:
    return [(tree.above(depth), tree.steps()) for tree in trees]


def _update_margins(
    walks: list[list[tuple]], depth: int, is_fresh: bool, fields: tuple
) -> tuple:
    """Return the block with each model's margins in ``extra``, replacing its keys or old margins."""
    block = Block(*fields)
    margins = (
        np.zeros((len(walks), len(block.labels))) if is_fresh else block.extra.copy()
    )
    for model_margins, traversal_tables in zip(margins, walks):
        for splits, contributions in traversal_tables:
            model_margins += contributions.take(nodes_at(block, splits, depth))
    return tuple(block._replace(extra=margins))


def sum_squares(data: BinnedRows, trees: list[Tree], depth: int) -> None:
    """Set ``squares`` on each tree of a boosted model. Splitting and scoring do not need it."""
    blocks = data.blocks
    traversal_tables = _build_traversal_tables(trees, depth)
    quant_step = _quantization_step(data)

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        squares = np.zeros((len(traversal_tables), 2 << depth))
        for block in map(Block._make, partition):
            signed_labels = 2.0 * block.labels - 1
            margins = np.zeros(len(block.labels))
            for tree_id, (splits, contributions) in enumerate(traversal_tables):
                nodes = nodes_at(block, splits, depth)
                targets = (
                    _quantized_gradients(quant_step, signed_labels, margins)
                    if tree_id
                    else signed_labels
                )
                np.add.at(squares[tree_id], nodes, block.counts * targets**2)
                margins += contributions.take(nodes)
        yield squares

    for tree, squares in zip(
        trees, blocks.mapPartitions(aggregate_partition).treeReduce(np.add)
    ):
        for node in reversed(range(1, 1 << depth)):
            squares[node] = squares[2 * node] + squares[2 * node + 1]
        tree.squares = squares
