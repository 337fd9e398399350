"""Approximate nearest neighbour search with randomly rotated one-bit codes (Gao and Long, 2024).

Each vector is assigned to the inverted list of its nearest centroid. Its residual is randomly
rotated and quantized to one sign bit per coordinate, plus two scalars: its norm and its alignment
with the code. These give an unbiased estimate of the distance to a query and an error bound. Exact
distances are computed only for vectors whose lower bound could place them in the top k.

A query first searches its home list (that of its nearest centroid). The k-th distance found there
becomes the search radius (``reach``) for the other lists, and lists outside it are pruned.

The lists are concatenated and split into equal-sized *parts*, which handles skewed list sizes, and
a query is sent once to each part it needs. A part and a bounded block of its queries form a
*tile*. A task holds the query block in memory while streaming the part's codes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.arithmetic import floor_div
from iowarden.functions.draws import SEED, hash_uniform
from iowarden.llm.joins import skew_aware_join
from iowarden.llm.tasks import distinct
from iowarden.session import get_shuffle_parallelism, ensure_parallelism
from iowarden.sources.sinks import materialize
from iowarden.sources.tables import create_report_df

# Maximum number of values sampled to fit the centroids: 65,536 vectors of 64 dimensions.
MAX_SAMPLE_VALUES = 1 << 22
MAX_LISTS = 4_096
KMEANS_ITERATIONS = 8
MIN_CODE_BITS = 256
# Error bound of a distance estimate, in standard deviations.
CONFIDENCE_Z_SCORE = 2.5
# Vectors per part. Parts shrink toward the minimum when that increases parallelism.
PART_VECTORS = 1 << 20
MIN_VECTORS_PER_PART = 4_096
# Approximate number of values per query block: 131,072 queries of 64 dimensions.
BLOCK_VALUES = 1 << 23
ROWS_PER_BATCH = 512

_CODE_COLUMNS = "list_no bigint, bits binary, radius double, alignment double"
_ROUTE_COLUMNS = "home bigint, parts array<bigint>"
# Sentinel list number that sorts queries before codes within a tile.
_QUERY_SORT_KEY = -1


class Quantizer(NamedTuple):
    """Centroids and the random rotation from vector space to code space."""

    centroids: np.ndarray
    rotation: np.ndarray


class IvfIndex(NamedTuple):
    """Inverted file index: materialized codes and vectors of all valid rows, and list sizes."""

    quantizer: Quantizer
    codes: DataFrame
    list_sizes: dict[int, int]


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, nonzero vector."""
    # Floats are upcast to double only inside tasks, which halves storage and shuffle size.
    embedding_type = (
        "array<float>"
        if ("embedding", "array<float>") in rows.dtypes
        else "array<double>"
    )
    vectors = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_not_zero = F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & is_finite & is_not_zero)


def build_index(
    rows: DataFrame, sample_values: int = MAX_SAMPLE_VALUES, seed: int = SEED
) -> IvfIndex:
    """Index all valid vectors, fitting centroids on a sample of ``sample_values`` values.

    Shorter vectors are zero-padded to the longest length. Duplicate rows are all indexed.
    """
    vectors = filter_valid_vectors(
        ensure_parallelism(rows.select("vec_id", "embedding"))
    )
    n_rows, n_dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_dimensions = n_dimensions or 1
    sample_size = max(1, sample_values // n_dimensions)
    sample_key = hash_uniform(["vec_id"], "centroids", seed)
    sampled = (
        vectors.where(sample_key * n_rows < 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    sample = _to_padded_matrix(sampled["embedding"].combine_chunks(), n_dimensions)
    n_lists = min(MAX_LISTS, math.isqrt(n_rows) // 2 + 1)
    n_bits = max(MIN_CODE_BITS, 8 * math.ceil(n_dimensions / 8))
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, n_dimensions))
    )
    quantizer = Quantizer(_fit_centroids(sample, n_lists), rotation.T)
    codes = vectors.mapInArrow(
        partial(_quantize_vectors, quantizer), _extend_schema(vectors, _CODE_COLUMNS)
    )
    codes = materialize(codes, "codes")
    return IvfIndex(quantizer, codes, dict(codes.groupBy("list_no").count().collect()))


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = CONFIDENCE_Z_SCORE,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has query_id, rank (1-based), vec_id and score (Euclidean distance). Rows with the
    query's own id are excluded, and ties are broken by the smaller vec_id. Queries are filtered by
    ``filter_valid_vectors`` and deduplicated by id; none may have more dimensions than the index.
    A query with fewer than ``k`` candidates returns them all, so an empty index returns no rows.
    """
    unique_queries = (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    unique_queries = materialize(unique_queries, "queries")
    scan = partial(_scan_lists, index, k, confidence)
    home_neighbours = scan(
        unique_queries.withColumn("reach", F.lit(math.inf)), own_list=True
    )
    home_neighbours = materialize(_nearest(home_neighbours, k), "neighbours")
    search_radii = (
        home_neighbours.where(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "reach")
    )
    bounded_queries = unique_queries.join(search_radii, "vec_id", "left").fillna(
        {"reach": math.inf}
    )
    return _nearest(
        home_neighbours.drop("rank").unionByName(scan(bounded_queries, own_list=False)),
        k,
    )


def estimate_distances(
    quantizer: Quantizer, codes: pa.RecordBatch | pa.Table, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate squared distances from the queries to the codes of one list.

    Return the estimates and their standard deviations, each with one row per query.
    """
    n_bits = quantizer.rotation.shape[1]
    packed = np.frombuffer(b"".join(codes["bits"].to_pylist()), np.uint8)
    signs = 2.0 * np.unpackbits(packed).reshape(-1, n_bits) - 1
    radius = codes["radius"].to_numpy()
    alignment = codes["alignment"].to_numpy()
    scale = 2 * radius / alignment
    error_scale = scale * np.sqrt(np.maximum(1 - alignment**2, 0) / (n_bits - 1))
    residuals = queries - quantizer.centroids[codes["list_no"][0].as_py()]
    norms = np.linalg.norm(residuals, axis=1, keepdims=True)
    dot_products = np.linalg.multi_dot(
        [residuals, quantizer.rotation, signs.T]
    ) / math.sqrt(n_bits)
    return norms**2 + radius**2 - scale * dot_products, norms * error_scale


def _extend_schema(rows: DataFrame, extra_columns: str) -> str:
    return ", ".join([*map(" ".join, rows.dtypes), extra_columns])


def _nearest(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _scan_lists(
    index: IvfIndex, k: int, confidence: float, queries: DataFrame, own_list: bool
) -> DataFrame:
    """Find up to ``k`` neighbours within ``reach`` per part of a query's home or other lists."""
    codes, list_part_pairs = _partition_codes(index)
    route = partial(_route_queries, index.quantizer, own_list, list_part_pairs)
    routed = materialize(
        queries.mapInArrow(route, _extend_schema(queries, _ROUTE_COLUMNS)), "probes"
    )
    probes = routed.withColumn("part", F.explode("parts")).drop("parts")
    tiles = _deal_tiles(codes, probes, BLOCK_VALUES / len(index.quantizer.rotation))
    scan = partial(_search_tiles, index.quantizer, k, confidence, own_list)
    return tiles.mapInArrow(scan, "query_id bigint, vec_id bigint, score double")


def _partition_codes(index: IvfIndex) -> tuple[DataFrame, np.ndarray]:
    """Return the codes with a ``part`` column, and all overlapping (list, part) pairs."""
    spark = index.codes.sparkSession
    vectors_per_task = math.ceil(
        sum(index.list_sizes.values()) / get_shuffle_parallelism(spark)
    )
    part_size = min(PART_VECTORS, max(MIN_VECTORS_PER_PART, vectors_per_task))
    list_ranges, list_part_pairs, start = [], [], 0
    for list_no, size in sorted(index.list_sizes.items()):
        list_ranges.append({"list_no": list_no, "start": start, "size": size})
        parts = range(start // part_size, (start + size - 1) // part_size + 1)
        list_part_pairs += [(list_no, part) for part in parts]
        start += size
    # Safe to broadcast: at most MAX_LISTS rows.
    ranges_df = F.broadcast(
        create_report_df(
            spark, list_ranges, "list_no bigint, start bigint, size bigint"
        )
    )
    # Salting with the stored row index spreads duplicate rows and is deterministic on task retry.
    codes = index.codes.withColumn("draw", F.xxhash64("vec_id", "_metadata.row_index"))
    part = floor_div(F.col("start") + F.pmod("draw", "size"), part_size).alias("part")
    partitioned_codes = codes.join(ranges_df, "list_no").select(
        *index.codes.columns, part
    )
    return partitioned_codes, np.array(list_part_pairs, np.int64).reshape(-1, 2)


def _deal_tiles(codes: DataFrame, probes: DataFrame, block_queries: float) -> DataFrame:
    """Repartition whole tiles to tasks, sorting each tile's queries first, then codes by list."""
    block_counts = probes.groupBy("part").agg(
        F.ceil(F.count("*") / block_queries).alias("n_blocks")
    )
    block_counts = materialize(block_counts, "blocks")
    query_keys = {
        "block": F.pmod(F.xxhash64("vec_id"), "n_blocks"),
        "list_no": F.lit(_QUERY_SORT_KEY),
    }
    keyed_queries = skew_aware_join(probes, block_counts, "part").withColumns(
        query_keys
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    n_tasks = get_shuffle_parallelism(codes.sparkSession)
    return (
        skew_aware_join(codes, block_counts, "part")
        .withColumn("block", all_blocks)
        .unionByName(keyed_queries, allowMissingColumns=True)
        .withColumn("task", ((F.col("part") + F.col("block")) % n_tasks).cast("int"))
        .drop("n_blocks")
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("part", "block", "list_no", "vec_id")
    )


class _QueryBlock:
    """A block of queries and the running top ``k`` neighbours of each."""

    def __init__(self, quantizer: Quantizer, k: int, query_table: pa.Table):
        self._quantizer, self._k = quantizer, k
        self._ids = query_table["vec_id"].to_numpy()
        self._homes = query_table["home"].to_numpy()
        self._queries = _to_padded_matrix(
            query_table["embedding"].combine_chunks(), len(quantizer.rotation)
        )
        self._reach = query_table["reach"].to_numpy().copy()
        # Unfilled slots have a NaN score, which sorts last.
        self._scores = np.full((len(query_table), k), np.nan)
        self._nearest = np.zeros((len(query_table), k), np.int64)

    def visitors(self, list_no: int, own_list: bool) -> np.ndarray:
        """Return the indices of the queries that should probe this list.

        With ``own_list``, these are the queries whose home list it is. Otherwise, they are the
        remaining queries whose search radius may overlap it.
        """
        if own_list:
            return np.flatnonzero(self._homes == list_no)
        centroids = self._quantizer.centroids
        within_radius = _lists_within_radius(
            self._queries, self._reach, centroids, self._homes, [list_no]
        )
        return np.flatnonzero(within_radius[:, 0] & (self._homes != list_no))

    def meet(self, rows: np.ndarray, codes: pa.RecordBatch, confidence: float) -> None:
        """Update the top k of the queries at ``rows`` with ``codes`` from one list.

        Exact distances are computed only for candidates that the error bounds do not prune.
        """
        ids = codes["vec_id"].to_numpy()
        estimate, std_dev = estimate_distances(
            self._quantizer, codes, self._queries[rows]
        )
        # The last term allows for floating-point error when the estimate is otherwise exact.
        error_bound = confidence * std_dev + 1e-9 * np.abs(estimate)
        is_not_self = ids != self._ids[rows, None]
        threshold = self._reach[rows] ** 2
        if len(ids) >= self._k and np.isinf(threshold).any():
            upper_bound = np.where(is_not_self, estimate + error_bound, math.inf)
            threshold = np.minimum(
                threshold, np.partition(upper_bound, self._k - 1)[:, self._k - 1]
            )
        query_idx, candidate_idx = np.nonzero(
            is_not_self & (estimate - error_bound <= threshold[:, None])
        )
        vectors = _to_padded_matrix(codes["embedding"], self._queries.shape[1])
        query_idx = rows[query_idx]
        distances = np.zeros(len(candidate_idx))
        for chunk in _chunk_slices(len(candidate_idx)):
            differences = (
                vectors[candidate_idx[chunk]] - self._queries[query_idx[chunk]]
            )
            distances[chunk] = np.sqrt(np.square(differences).sum(axis=1))
        within_radius = distances <= self._reach[query_idx]
        self._keep_nearest(
            query_idx[within_radius],
            ids[candidate_idx[within_radius]],
            distances[within_radius],
        )

    def found(self) -> pa.RecordBatch:
        """Return one row per (query, neighbour) pair in the current top k."""
        columns = {
            "query_id": self._ids.repeat(self._k),
            "vec_id": self._nearest.ravel(),
            "score": self._scores.ravel(),
        }
        return pa.record_batch(columns).filter(~np.isnan(columns["score"]))

    def _keep_nearest(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_rows = distinct(rows)
        rows = np.append(rows, updated_rows.repeat(self._k))
        ids = np.append(ids, self._nearest[updated_rows])
        scores = np.append(scores, self._scores[updated_rows])
        order = np.lexsort((ids, scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self._k)
        ]
        self._nearest[updated_rows], self._scores[updated_rows] = (
            ids[top_k],
            scores[top_k],
        )
        self._reach[updated_rows] = np.fmin(
            self._reach[updated_rows], self._scores[updated_rows, -1]
        )


def _search_tiles(
    quantizer: Quantizer,
    k: int,
    confidence: float,
    own_list: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, tile_batches in groupby(
        _split_by_tile_and_list(batches),
        lambda batch: (batch["part"][0], batch["block"][0]),
    ):
        list_groups = groupby(tile_batches, lambda batch: batch["list_no"][0].as_py())
        first_key, query_batches = next(list_groups)
        if first_key != _QUERY_SORT_KEY:
            continue
        block = _QueryBlock(quantizer, k, pa.Table.from_batches(query_batches))
        for list_no, code_batches in list_groups:
            query_idx = block.visitors(list_no, own_list)
            for codes in code_batches:
                for chunk in _chunk_slices(len(query_idx)):
                    block.meet(query_idx[chunk], codes, confidence)
        yield block.found()


def _split_by_tile_and_list(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at tile and list boundaries, into at most ``ROWS_PER_BATCH`` rows each."""
    for batch in batches:
        keys = np.stack(
            [batch[name].to_numpy() for name in ("part", "block", "list_no")]
        )
        is_boundary = np.diff(keys, prepend=0).any(axis=0)
        is_boundary[::ROWS_PER_BATCH] = True
        for start, end in pairwise([*np.flatnonzero(is_boundary), len(batch)]):
            yield batch.slice(start, end - start)


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_BATCH)
        for start in range(0, n_rows, ROWS_PER_BATCH)
    )


def _to_padded_matrix(embeddings: pa.Array, n_dimensions: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    if lengths.max(initial=0) > n_dimensions:
        raise ValueError(
            f"the index holds vectors of at most {n_dimensions} components"
        )
    matrix = np.zeros((len(lengths), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(vectors).sum(axis=1)[:, None] + np.square(centroids).sum(
        axis=1
    )
    return np.maximum(squared_norms - 2 * vectors @ centroids.T, 0)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // ROWS_PER_BATCH + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run k-means (Lloyd's algorithm) on a randomly ordered sample, dropping empty clusters."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:n_lists]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroids(sample, centroids)
        sizes = np.bincount(assignments)
        sums = np.stack(
            [np.bincount(assignments, component) for component in sample.T], axis=1
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _iter_vector_batches(
    quantizer: Quantizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(start, ROWS_PER_BATCH)
            yield chunk, _to_padded_matrix(chunk["embedding"], len(quantizer.rotation))


def _quantize_vectors(
    quantizer: Quantizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, vectors in _iter_vector_batches(quantizer, batches):
        assignments = _nearest_centroids(vectors, quantizer.centroids)
        residuals = (vectors - quantizer.centroids[assignments]) @ quantizer.rotation
        radius = np.linalg.norm(residuals, axis=1)
        code_projection = np.abs(residuals).sum(axis=1) / math.sqrt(residuals.shape[1])
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "list_no": assignments,
                "bits": [code.tobytes() for code in np.packbits(residuals > 0, axis=1)],
                "radius": radius,
                "alignment": np.divide(
                    code_projection, radius, np.ones(len(batch)), where=radius > 0
                ),
            }
        )


def _lists_within_radius(
    queries: np.ndarray,
    reach: np.ndarray,
    centroids: np.ndarray,
    home_lists: np.ndarray,
    candidate_lists: list[int] | slice = slice(None),
) -> np.ndarray:
    """Return a (query, list) mask of the lists that may hold a vector within radius ``reach``.

    Any other list lies beyond the hyperplane bisecting its centroid and the query's home centroid,
    so the distance to that hyperplane is a lower bound.
    """
    candidate_centroids = centroids[candidate_lists]
    plane_dist = np.zeros((len(queries), len(candidate_centroids)))
    for chunk in _chunk_slices(len(queries)):
        home_centroids = centroids[home_lists[chunk]]
        centroid_dist = np.sqrt(_squared_distances(home_centroids, candidate_centroids))
        home_sq_dist = np.square(queries[chunk] - home_centroids).sum(
            axis=1, keepdims=True
        )
        sq_dist_diff = (
            _squared_distances(queries[chunk], candidate_centroids) - home_sq_dist
        )
        np.divide(
            sq_dist_diff, 2 * centroid_dist, plane_dist[chunk], where=centroid_dist > 0
        )
    return plane_dist <= reach[:, None] * (1 + 1e-9)


def _route_queries(
    quantizer: Quantizer,
    own_list: bool,
    pieces: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each query's ``home`` list and the ``parts`` to probe.

    The parts cover the home list with ``own_list``, and otherwise the other lists within the
    search radius. ``pieces`` holds the (list, part) pairs from ``_partition_codes``.
    """
    centroids, (lists, parts) = quantizer.centroids, pieces.T
    for batch, queries in _iter_vector_batches(quantizer, batches):
        home_lists = _nearest_centroids(queries, centroids)
        probe_mask = home_lists[:, None] == np.arange(len(centroids))
        if not own_list:
            probe_mask = ~probe_mask & _lists_within_radius(
                queries, batch["reach"].to_numpy(), centroids, home_lists
            )
        probe_parts = pa.array(
            [distinct(parts[row[lists]]) for row in probe_mask], pa.list_(pa.int64())
        )
        yield batch.append_column("home", pa.array(home_lists)).append_column(
            "parts", probe_parts
        )
