"""Connected components: task-local union-find and a distributed algorithm over an edge table."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.llm.joins import fits_broadcast, skew_aware_join
from iowarden.sources.sinks import materialize

# Number of Arrow batches a task processes at once (one million edges at the default batch size).
BATCHES_PER_CHUNK = 100


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest; ``roots`` maps each node to the smallest in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by ``edges`` with its ``component``, a representative node id.

    In each round, tasks run union-find on their local edges, and every node is relabeled to the
    lowest-ranked root that any task found for it. This repeats until no edges remain. Ranks are
    randomized per round, so even long chains shrink by a constant factor. A node's edges do not
    have to be in the same partition.
    """
    edges = _materialize_edges(edges.toDF("a", "b"))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.select(
        F.col("node").alias("member"), F.col("node").alias("component")
    )
    for round_no in count():
        if edges.isEmpty():
            return materialize(labels.toDF("node", "component"), "components")
        roots = edges.mapInArrow(
            partial(_find_local_roots, round_no), "node long, root long, rank long"
        )
        label_map = roots.groupBy("node").agg(
            F.min_by("root", "rank").alias("new_name")
        )
        label_map = materialize(label_map, "renamed")
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        )
        labels = _relabel_nodes(labels, "component", label_map)
        if not fits_broadcast(label_map):
            labels = materialize(labels, "components")


def _find_local_roots(
    round_no: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Wrapping multiplication by an odd number is a permutation of the 64-bit integers.
    multiplier = np.random.default_rng(round_no).integers(2**63) | 1
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in "ab" for batch in chunk]
        )
        ranks, first_indices, local_ids = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(ranks))
        union_edges(roots, *local_ids.reshape(2, -1))
        local_roots = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )
        yield local_roots.filter(nodes != nodes[roots])


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        df.withColumnRenamed(column, "node"), label_map, "node", "left"
    )
    return joined.withColumn(column, F.coalesce("new_name", "node")).select(*df.columns)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.where(F.col("a") != F.col("b")).distinct(), "edges")
