"""Test bitmap-based tree traversal against a row-by-row reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from iowarden.functions.tree_walk import Tree, iter_feature_batches

POSITIONS = [2, 0, 1]


def build_tree(n_splits: int, choose_split) -> list[dict]:
    """Build a decision tree in which each node's value equals its index."""
    rng = random.Random(n_splits)
    leaf_template = {
        "left_child": -1,
        "right_child": -1,
        "feature_index": -1,
        "threshold": None,
    }
    nodes = [leaf_template | {"node_value": 0.0}]
    leaves = [0]
    for split_no in range(n_splits):
        children = rng.sample([len(nodes), len(nodes) + 1], 2)
        parent, threshold = choose_split(rng, leaves, split_no)
        nodes[parent] |= dict(
            zip(leaf_template, (*children, rng.randrange(3), float(threshold)))
        )
        nodes += [
            leaf_template | {"node_value": float(child)} for child in sorted(children)
        ]
        leaves += children
    return nodes


def bushy(draws: random.Random, leaves: list[int], _split_no: int) -> tuple[int, int]:
    return leaves.pop(draws.randrange(len(leaves))), draws.randrange(300)


def chain(_draws: random.Random, leaves: list[int], split_no: int) -> tuple[int, int]:
    return leaves.pop(), split_no


def reference_predict(nodes: list[dict], row: np.ndarray) -> float:
    node = nodes[0]
    while node["left_child"] >= 0:
        goes_left = row[POSITIONS[node["feature_index"]]] <= node["threshold"]
        node = nodes[node["left_child" if goes_left else "right_child"]]
    return node["node_value"]


@pytest.mark.parametrize("n_rows", [0, 1, 1_003])
@pytest.mark.parametrize(
    "n_splits, shape",
    [(0, bushy), (1, bushy), (255, bushy), (256, bushy), (290, chain)],
)
def test_tree_outputs_match_reference_predictions(n_splits, shape, n_rows):
    nodes = build_tree(n_splits, shape)
    rows = np.random.default_rng(1).integers(0, 600, (n_rows, 3))
    tree = Tree(pa.array(nodes), POSITIONS, weight=0.5)
    batches = iter_feature_batches(
        [*map(pa.array, chunk.T)] for chunk in np.array_split(rows, 6)
    )
    outputs = np.concatenate([tree.outputs(batch) for batch in batches])
    assert outputs.tolist() == [0.5 * reference_predict(nodes, row) for row in rows]
