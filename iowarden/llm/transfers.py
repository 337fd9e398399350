"""Shard rebalancing: assign blocks to meet target shard sizes while minimizing bytes moved."""

import heapq
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import ceil, inf
from typing import NamedTuple

Edge = tuple[Hashable, Hashable]


class Block(NamedTuple):
    """A contiguous range of rows in a source shard that is moved as a unit."""

    old_shard: int
    block_no: int
    n_rows: int
    n_bytes: int


def min_cost_flow(
    network: Mapping[Edge, tuple[int, int]], source: Hashable, sink: Hashable
) -> dict[Edge, int]:
    """Compute the min-cost max flow over (capacity, cost) edges using successive shortest paths."""
    residual, costs = {}, defaultdict(dict)
    for (start, end), (capacity, cost) in network.items():
        residual[start, end], residual[end, start] = capacity, 0
        costs[start][end], costs[end][start] = cost, -cost
    while True:
        distance = {source: 0}
        previous = {}
        queue = deque([source])
        while queue:
            start = queue.popleft()
            for end, cost in costs[start].items():
                if residual[start, end] and distance[start] + cost < distance.get(
                    end, inf
                ):
                    distance[end], previous[end] = distance[start] + cost, start
                    queue.append(end)
        if sink not in previous:
            return {(start, end): residual[end, start] for start, end in network}
        path = [sink]
        while path[-1] != source:
            path.append(previous[path[-1]])
        bottleneck = min(residual[start, end] for end, start in pairwise(path))
        for end, start in pairwise(path):
            residual[start, end] -= bottleneck
            residual[end, start] += bottleneck


def assign_blocks(
    blocks: Sequence[Block], capacities: Sequence[float], tolerance: float
) -> dict[Block, int]:
    """Map each block to its new shard, distributing bytes in proportion to ``capacities``.

    A min-cost flow determines how many bytes each shard retains and receives. Each shard retains
    its largest blocks that fit; the remaining blocks are assigned, largest first, to the shard with
    the largest deficit. A shard within ``tolerance`` of its proportional size is left unchanged.
    """
    size_cap = _largest_shard_size(blocks, capacities)
    capped_sizes = {block: min(block.n_bytes, size_cap) for block in blocks}
    shard_sizes = defaultdict(int)
    for block, capped_size in capped_sizes.items():
        shard_sizes[block.old_shard] += capped_size
    target_sizes = _compute_target_sizes(dict(shard_sizes), capacities, tolerance)
    network = {}
    for shard, size in shard_sizes.items():
        network["source", ("old", shard)] = size, 0
        network[("old", shard), "transit"] = size, 1
    for shard, target in enumerate(target_sizes):
        network[("old", shard), ("new", shard)] = target, 0
        network["transit", ("new", shard)] = target, 0
        network[("new", shard), "sink"] = target, 0
    flow = min_cost_flow(network, "source", "sink")

    retain_budget = {
        shard: flow[("old", shard), ("new", shard)]
        for shard in range(len(target_sizes))
    }
    assignments, blocks_to_move = {}, []
    for block in sorted(blocks, key=lambda block: (-block.n_bytes, block)):
        if capped_sizes[block] <= retain_budget.get(block.old_shard, 0):
            retain_budget[block.old_shard] -= capped_sizes[block]
            assignments[block] = block.old_shard
        else:
            blocks_to_move.append(block)
    balance_heap = sorted(
        (-flow["transit", ("new", shard)] - unused, shard)
        for shard, unused in retain_budget.items()
        if capacities[shard]
    )
    for block in blocks_to_move:
        balance, assignments[block] = balance_heap[0]
        heapq.heapreplace(
            balance_heap, (balance + capped_sizes[block], assignments[block])
        )
    return assignments


def _largest_shard_size(blocks: Sequence[Block], capacities: Sequence[float]) -> int:
    """Return the largest shard's target size, with oversized blocks capped at that same size."""
    max_fraction = Fraction(max(capacities)) / sum(map(Fraction, capacities))
    remaining_bytes = sum(block.n_bytes for block in blocks)
    for n_oversized, size in enumerate(
        sorted((block.n_bytes for block in blocks), reverse=True)
    ):
        if size <= (
            size_cap := max_fraction
            * remaining_bytes
            / (1 - n_oversized * max_fraction)
        ):
            return ceil(size_cap)
        remaining_bytes -= size
    return 1


def _compute_target_sizes(
    shard_sizes: Mapping[int, int], capacities: Sequence[float], tolerance: float
) -> list[int]:
    total = sum(shard_sizes.values())
    ideal_sizes = _split_proportionally(total, capacities)
    balanced_sizes = {
        shard: shard_sizes.get(shard, 0)
        for shard, ideal_size in enumerate(ideal_sizes)
        if abs(shard_sizes.get(shard, 0) - ideal_size) <= tolerance * ideal_size
    }
    weights = [
        0 if shard in balanced_sizes else capacity
        for shard, capacity in enumerate(capacities)
    ]
    allocations = _split_proportionally(
        total - sum(balanced_sizes.values()), weights if any(weights) else capacities
    )
    return [
        balanced_sizes.get(shard, 0) + allocation
        for shard, allocation in enumerate(allocations)
    ]


def _split_proportionally(total: int, weights: Sequence[float]) -> list[int]:
    bounds = list(accumulate(map(Fraction, weights), initial=0))
    return [
        end * total // bounds[-1] - start * total // bounds[-1]
        for start, end in pairwise(bounds)
    ]
