"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A single tree over all documents would be neither distributed nor selective, so prefix filtering
first groups the corpus into overlapping *cells*. Two similar sets must share one of their rarest
shingles, and all sets with such a shingle are assigned to a cell keyed by one of those sets.
Identical sets are deduplicated beforehand.

Within a cell, a ``count_tree`` over the members' count vectors generates candidate pairs. Texts are
shuffled for verification only if they belong to a candidate pair. Large cells are split into parts,
and a pair of parts forms a *tile*, processed by one task. Tasks return a spanning forest rather
than the individual pairs.

Members of a large cell are first compared only with a few sampled *anchors*, which connects a
near-duplicate cluster of any size in linear time. After that, only members outside the cell's
largest component need to be compared with all the others.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.draws import hash_uniform
from iowarden.llm.components import connected_components, union_edges
from iowarden.llm.count_tree import (
    meets_jaccard_threshold,
    point_of,
    find_candidate_pairs,
    stack_points,
)
from iowarden.llm.joins import (
    broadcast_if_small,
    document_key,
    filter_documents,
    skew_aware_join,
)
from iowarden.llm.shingles import (
    FIRST_FREQUENT_RANK,
    FrequencySketch,
    Shingles,
    build_frequency_sketch,
)
from iowarden.llm.tasks import limit_arrow_batch_size, split_batches_by_size
from iowarden.llm.words import to_utf8_bytes
from iowarden.session import get_shuffle_parallelism, ensure_parallelism
from iowarden.sources.sinks import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD_PERCENT = 80
# Approximate limits per cell part: on members and, when texts are attached, on shingles.
PART_MEMBERS = 1_024
SHINGLES_PER_PART = 1 << 18
# For parallelism, a cell is split into up to this many parts, even if they are that much smaller.
FINE_PARTS = 16
N_ANCHORS = 64

_SHINGLE_SETS_SCHEMA = """
    document struct<doc_id bigint, text_hash bigint>,
    digest binary, n_shingles bigint, point binary, prefix array<bigint>
"""
_TILE_COLUMNS = ("cell", "low_part", "high_part")
_BITSET_WORDS_PER_BATCH = 1 << 20


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``document`` key, n_shingles, and its cluster's ``first`` and ``n_rows``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``percent``,
    and clusters are the connected components. Shingles are compared by 64-bit hash. ``first`` is
    the key of the row with the smallest doc_id in the cluster, nulls last. ``count_links`` adds
    each row's exact ``n_links``, at a cost quadratic in the number of distinct texts in a cluster.

    Null and empty texts have no shingles and no links. Other duplicate rows link to each other.
    Texts are never truncated, and an empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    limit_arrow_batch_size(documents.sparkSession)
    texts = ensure_parallelism(documents.select(document_key(), to_utf8_bytes()))
    signature_fn = partial(
        _compute_signatures,
        shingle_words,
        percent,
        build_frequency_sketch(texts, shingle_words),
    )
    signatures = texts.mapInArrow(signature_fn, _SHINGLE_SETS_SCHEMA)
    sets = materialize(
        signatures.withColumn("node", F.monotonically_increasing_id()), "sets"
    )
    with_original = _deduplicate_sets(sets)
    members = _build_candidate_cells(
        with_original.where(F.col("node") == F.col("original")), percent
    )
    rows = materialize(with_original.drop("digest", "point", "prefix"), "rows")

    find_edges = partial(
        _find_similarity_edges, texts, sets, rows, shingle_words, percent
    )
    if not count_links:
        return _assign_components(rows, _find_components(members, find_edges)).drop(
            "original", "n_copies"
        )
    edges = find_edges(members.withColumn("is_open", F.lit(True)))
    link_counts = materialize(
        edges.groupBy("node").sum("n_links").toDF("original", "n_links"), "counts"
    )
    labeled = _assign_components(
        rows, connected_components(edges.select("node", "root"))
    )
    return (
        skew_aware_join(labeled, link_counts, "original", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
        .drop("original", "n_copies")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep one full row per ``cluster_near_duplicates`` cluster, choosing the smallest doc_id."""
    clustered = cluster_near_duplicates(documents, shingle_words, percent).where(
        F.col("n_rows") > 1
    )
    is_first = F.col("document") == F.col("first")
    keep_flags = materialize(
        clustered.groupBy("document", is_first.alias("stays")).count(), "verdicts"
    )
    is_duplicate_key = F.col("count") > 1
    retained = filter_documents(
        documents, keep_flags.where(~F.col("stays") | is_duplicate_key), "anti"
    )
    duplicate_keys = keep_flags.where(F.col("stays") & is_duplicate_key)
    if duplicate_keys.isEmpty():
        return retained
    exact_duplicates = filter_documents(
        documents, materialize(duplicate_keys, "repeated"), "semi"
    )
    return retained.unionByName(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Add the canonical node (``original``) and row count (``n_copies``) of each row's set."""
    duplicate_sets = materialize(
        sets.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("original"), F.count("*").alias("n_copies"))
        .where(F.col("n_copies") > 1),
        "repeated-sets",
    )
    defaults = {
        "original": F.coalesce("original", "node"),
        "n_copies": F.nvl("n_copies", F.lit(1)),
    }
    return skew_aware_join(
        sets, duplicate_sets, "digest", "left", count="n_copies"
    ).withColumns(defaults)


def _build_candidate_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to cells by prefix shingle and return the materialized (``cell``, ``node``) pairs.

    Rare shingles are grouped with a window function. A frequent shingle can be arbitrarily skewed,
    so its smallest set is found by partial aggregation and joined back. A positional filter then
    excludes sets with too few remaining shingles to match even that smallest set, such as pages
    that only share a template.
    """
    size = F.col("n_shingles")
    prefixes = sets.select(
        "node", size, F.posexplode("prefix").alias("position", "shingle")
    )
    is_rare = F.col("shingle").between(0, FIRST_FREQUENT_RANK - 1)
    shingle_window = Window.partitionBy("shingle")
    rare = prefixes.where(is_rare).select(
        F.min("node").over(shingle_window).alias("cell"),
        "node",
        F.count("*").over(shingle_window).alias("n_sets"),
    )
    frequent = prefixes.where(~is_rare)
    smallest_sets = frequent.groupBy("shingle").agg(
        F.min(F.struct(size, "position", "node")).alias("smallest"),
        F.count("*").alias("n_sets"),
    )
    frequent = (
        skew_aware_join(
            frequent,
            materialize(smallest_sets, "frequent-shingles"),
            "shingle",
            count="n_sets",
        )
        .where(
            meets_jaccard_threshold(
                size - F.col("position"), size + F.col("smallest.n_shingles"), percent
            )
        )
        .select(F.col("smallest.node").alias("cell"), "node", "n_sets")
    )
    members = rare.unionByName(frequent).where(F.col("n_sets") > 1)
    return materialize(members.select("cell", "node").distinct(), "cells")


def _find_components(
    members: DataFrame, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the connected components of linked nodes, skipping pairs that cannot change them."""
    large_cells = materialize(
        members.groupBy("cell").count().where(F.col("count") > N_ANCHORS), "large"
    )
    is_sampled = hash_uniform(["node"], "anchors") * F.zeroifnull("count") < N_ANCHORS
    is_anchor = is_sampled | (F.col("node") == F.col("cell"))
    flagged = skew_aware_join(
        members, large_cells, "cell", "left", count="count"
    ).withColumn("is_open", is_anchor)
    flagged = materialize(flagged.drop("count"), "anchors")
    components = connected_components(find_edges(flagged).select("node", "root"))

    non_anchors = materialize(
        flagged.where(~F.col("is_open"))
        .join(components, "node", "left")
        .select("cell", "node", F.coalesce("component", "node").alias("component")),
        "others",
    )
    unresolved_cells = materialize(
        non_anchors.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("component", "count").alias("main"),
            F.count("*").alias("n_components"),
        )
        .where(F.col("n_components") > 1),
        "divided",
    )
    if unresolved_cells.isEmpty():
        return components
    is_outside_main = (F.col("component") != F.col("main")).alias("is_open")
    remaining = materialize(
        skew_aware_join(non_anchors, unresolved_cells, "cell").select(
            "cell", "node", is_outside_main
        ),
        "rest",
    )
    return connected_components(
        components.union(find_edges(remaining).select("node", "root"))
    )


def _find_similarity_edges(
    texts: DataFrame,
    sets: DataFrame,
    rows: DataFrame,
    shingle_words: int,
    percent: int,
    members: DataFrame,
) -> DataFrame:
    """Self-join each cell's ``members``, comparing pairs where at least one has ``is_open`` set.

    Returns one row per tile and linked ``node``, with its union-find ``root`` and its ``n_links``.
    A pair that occurs in several cells is counted only in the one with the smallest id.
    """
    points = members.join(sets.select("node", "point"), "node")
    candidates = materialize(
        _cut_into_tiles(points, members, F.lit(1 / PART_MEMBERS))
        .mapInArrow(
            partial(_find_candidates, percent),
            "cell bigint, node bigint, is_open boolean",
        )
        .groupBy("node")
        .agg(F.collect_set(F.struct("cell", "is_open")).alias("cells"))
        .join(rows, "node"),
        "suspects",
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("document")), "document", "semi"
    )
    with_text = (
        candidates.join(candidate_texts.dropDuplicates(["document"]), "document")
        .select("node", "n_copies", "text", "cells", F.inline("cells"))
        .withColumn(
            "earlier_cells", F.filter("cells.cell", lambda cell: cell < F.col("cell"))
        )
        .drop("cells")
    )
    load = F.greatest(F.col("n_shingles") / SHINGLES_PER_PART, F.lit(1 / PART_MEMBERS))
    # Cap the load so even very long texts share a part; more parts would only add replication.
    load = F.least(load, F.lit(0.25))
    tiles = _cut_into_tiles(
        with_text, candidates.select("n_shingles", F.inline("cells")), load
    )
    verify_fn = partial(_verify_candidates, shingle_words, percent)
    return materialize(
        tiles.mapInArrow(verify_fn, "node bigint, root bigint, n_links bigint"), "links"
    )


def _cut_into_tiles(rows: DataFrame, members: DataFrame, load: Column) -> DataFrame:
    """Repartition ``rows`` by tile. ``load`` is the fraction of a part that each member takes up.

    Members with and without ``is_open`` go to separate parts, and every tile has an open part.
    """

    def count_parts(condition: Column) -> Column:
        by_count = F.ceil(FINE_PARTS * F.count_if(condition) / PART_MEMBERS)
        by_load = F.ceil(F.sum(F.when(condition, load)))
        return F.greatest(by_load, F.least(by_count, F.lit(FINE_PARTS)))

    is_open = F.col("is_open")
    n_open = F.col("n_open")
    n_other = F.col("n_other")
    part_counts = members.groupBy("cell").agg(
        count_parts(is_open), count_parts(~is_open)
    )
    split_cells = part_counts.toDF("cell", "n_open", "n_other").where(
        (n_open != 1) | (n_other > 0)
    )
    node_hash = F.xxhash64("node")
    part = F.when(is_open, F.pmod(node_hash, n_open)).otherwise(
        n_open + F.pmod(node_hash, n_other)
    )
    n_partners = n_open + F.when(is_open, n_other).otherwise(0)
    # Assign each cell's tiles to tasks round-robin.
    n_tasks = get_shuffle_parallelism(rows.sparkSession)
    tile_index = F.hash("cell") + F.col("high_part") * n_open + F.col("low_part")
    return (
        skew_aware_join(rows, materialize(split_cells, "cut-cells"), "cell", "left")
        .fillna({"n_open": 1, "n_other": 0})
        .where(n_open > 0)
        .withColumn("part", part)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("low_part", F.least("part", "partner"))
        .withColumn("high_part", F.greatest("part", "partner"))
        .withColumn("task", F.pmod(tile_index, F.lit(n_tasks)).cast("int"))
        .drop("n_open", "n_other", "partner")
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(*_TILE_COLUMNS, "node")
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labeled = skew_aware_join(
        rows, components.withColumnRenamed("node", "original"), "original", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "original"))
    labeled = materialize(labeled.drop("node"), "labelled")
    nulls_last = F.struct(F.col("document.doc_id").isNull(), "document")
    representatives = materialize(
        labeled.groupBy("component")
        .agg(F.min(nulls_last)["document"].alias("first"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1),
        "firsts",
    )
    defaults = {
        "first": F.coalesce("first", "document"),
        "n_rows": F.coalesce("n_rows", F.lit(1)),
    }
    joined = skew_aware_join(
        labeled, representatives, "component", "left", count="n_rows"
    )
    return joined.withColumns(defaults).drop("component")


def _compute_signatures(
    shingle_words: int,
    percent: int,
    rarity: FrequencySketch,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        shingles = Shingles(batch["text"], shingle_words)
        sets = shingles.sets()
        # Prefix filter: any similar set must contain at least one shingle from this prefix.
        prefixes = [
            ranks[: len(hashes) - math.ceil(len(hashes) * percent / 100) + 1].view(
                np.int64
            )
            for hashes, ranks in zip(sets, shingles.ranks(rarity))
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
                "n_shingles": [len(hashes) for hashes in sets],
                "point": [point_of(hashes) for hashes in sets],
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


def _iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Yield each tile's members and the indices of those in its low part and its high part."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, low, high), tile_rows in groupby(rows, itemgetter(*_TILE_COLUMNS)):
        members = list(tile_rows)
        parts = np.array([member["part"] for member in members])
        yield members, np.flatnonzero(parts == low), np.flatnonzero(parts == high)


def _find_candidates(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, left, right in _iter_tiles(split_batches_by_size(batches, "point")):
        points = stack_points([member["point"] for member in members])
        is_candidate = np.zeros(len(members), bool)
        for a, b in find_candidate_pairs(points, left, right, percent):
            is_candidate[a] = is_candidate[b] = True
        if candidates := [members[i] for i in np.flatnonzero(is_candidate)]:
            columns = ("cell", "node", "is_open")
            yield pa.record_batch(
                {name: [row[name] for row in candidates] for name in columns}
            )


def _verify_candidates(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, left, right in _iter_tiles(split_batches_by_size(batches)):
        nodes, n_copies = (
            np.array([row[name] for row in members]) for name in ("node", "n_copies")
        )
        sets = Shingles(
            pa.array([member["text"] for member in members]), shingle_words
        ).sets()
        sizes = np.array([len(hashes) for hashes in sets])
        points = stack_points([point_of(hashes) for hashes in sets])
        shingle_bitsets = _to_bitsets(sets)
        cell_bitsets = _to_bitsets(
            [np.array(member["earlier_cells"], np.int64) for member in members]
        )
        roots = np.arange(len(members))
        n_links = np.zeros(len(members), np.int64)
        for a, b in find_candidate_pairs(points, left, right, percent):
            is_new_pair = _intersection_sizes(cell_bitsets, a, b) == 0
            a, b = a[is_new_pair], b[is_new_pair]
            is_similar = meets_jaccard_threshold(
                _intersection_sizes(shingle_bitsets, a, b), sizes[a] + sizes[b], percent
            )
            a, b = a[is_similar], b[is_similar]
            np.add.at(n_links, a, n_copies[b])
            np.add.at(n_links, b, n_copies[a])
            union_edges(roots, a, b)
        if (has_links := n_links > 0).any():
            yield pa.record_batch(
                {
                    "node": nodes[has_links],
                    "root": nodes[roots[has_links]],
                    "n_links": n_links[has_links],
                }
            )


def _to_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset, with one bit per element that occurs in more than one set."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[element_ids]
    words, bits = np.divmod(np.cumsum(is_shared)[element_ids[shared_mask]], 64)
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        set_ids[shared_mask] * bitsets.shape[1] + words,
        1 << bits.astype(np.uint64),
    )
    return bitsets


def _intersection_sizes(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    overlaps = np.zeros(len(a), np.int64)
    chunk_size = _BITSET_WORDS_PER_BATCH // rows.shape[1] + 1
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        overlaps[chunk] = np.bitwise_count(rows[a[chunk]] & rows[b[chunk]]).sum(axis=1)
    return overlaps
