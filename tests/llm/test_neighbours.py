"""Test approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from iowarden.llm import neighbours
from iowarden.llm.queries import nearest_neighbours
from tests.llm.support import write_and_read_table, write_corpus
from tests.support import assert_same_rows, read_rows, collect_rows


def make_embedding_rows(vectors) -> list[dict]:
    return [
        {"vec_id": i, "embedding": list(vector)} for i, vector in enumerate(vectors)
    ]


def reference_neighbours(rows: list[dict]) -> list[dict]:
    valid_rows = [
        row
        for row in rows
        if row["vec_id"] is not None and any(row["embedding"] or [])
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    dim = max((len(row["embedding"]) for row in valid_rows), default=0)
    ids = np.array([row["vec_id"] for row in valid_rows])
    vectors = np.array(
        [row["embedding"] + [0] * (dim - len(row["embedding"])) for row in valid_rows]
    )
    nearest = []
    for query_id, query in dict(zip(ids, vectors)).items():
        if query_id % 100 == 0:
            distances = np.linalg.norm(vectors - query, axis=1)
            candidates = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id]
            nearest += [
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": ids[i],
                    "score": distances[i],
                }
                for rank, i in enumerate(candidates[:10], 1)
            ]
    return nearest


@pytest.mark.parametrize(
    "spread", [None, 0.0, 5.0], ids=["supplied", "shapeless", "clustered"]
)
def test_recall_and_exact_scores(spark, small_dir, tmp_path, spread):
    data_dir = small_dir
    if spread is not None:
        rng = np.random.default_rng(1)
        centres = spread * rng.normal(size=(30, 48))[rng.integers(30, size=4_000)]
        vectors = centres + rng.normal(size=(4_000, 48)) * rng.uniform(
            0.8, 1.2, (4_000, 1)
        )
        data_dir = write_corpus(tmp_path, embeddings=make_embedding_rows(vectors))
    actual, expected = (
        {(row["query_id"], row["vec_id"]): row["score"] for row in rows}
        for rows in (
            collect_rows(nearest_neighbours(spark, data_dir)),
            reference_neighbours(read_rows(data_dir, "embeddings")),
        )
    )
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12) for pair in hits
    )


def test_breaks_ties_when_inverted_list_spans_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 4)
    rows = make_embedding_rows(
        [1.0, 2.0] if i % 3 else [float(i), 0.5] for i in range(600)
    )
    actual = nearest_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert_same_rows(actual, reference_neighbours(rows))


def test_query_is_replicated_per_partition_not_per_inverted_list(
    spark, tmp_path, monkeypatch
):
    def spy_deal_tiles(*args):
        tile_dfs.append(original_deal_tiles(*args))
        return tile_dfs[-1]

    original_deal_tiles = neighbours._deal_tiles
    tile_dfs = []
    monkeypatch.setattr(neighbours, "_deal_tiles", spy_deal_tiles)
    monkeypatch.setattr(neighbours, "PART_VECTORS", 1_000)
    vectors = np.random.default_rng(3).normal(size=(6_000, 32))
    vectors[1::3] = vectors[1]
    nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=make_embedding_rows(vectors))
    )
    rows = tile_dfs[-1].select("part", "list_no", "vec_id").toPandas()
    queries = rows[rows.list_no < 0]
    codes = rows[rows.list_no >= 0]
    assert codes.list_no.nunique() > 20 and queries.groupby("vec_id").size().max() <= 6
    assert codes.vec_id.is_unique and codes.groupby("part").size().max() < 1_100
    assert ("embedding", "array<float>") in tile_dfs[-1].dtypes


def test_preserves_double_precision_of_queries(spark, tmp_path):
    index = neighbours.build_index(
        write_and_read_table(
            spark, tmp_path, make_embedding_rows([[1.0], [2.0]]), "embeddings"
        )
    )
    queries = spark.createDataFrame(
        [(7, [1 + 2**-40])], "vec_id bigint, embedding array<double>"
    )
    assert neighbours.search(index, queries, k=1).collect() == [(7, 1, 0, 2**-40)]


def test_handles_edge_case_vectors_few_candidates_and_empty_input(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    pairs = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [2.0**120, 0.0, 1.0]),
    ]
    pairs += [
        (-100, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *zip(range(100, 700, 100), invalid_vectors),
    ]
    rows = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in pairs]
    actual = nearest_neighbours(spark, write_corpus(tmp_path / "odd", embeddings=rows))
    assert_same_rows(actual, reference_neighbours(rows))
    assert nearest_neighbours(spark, write_corpus(tmp_path / "empty")).isEmpty()


def test_distance_estimates_are_unbiased_with_calibrated_stddev(spark, tmp_path):
    rng = np.random.default_rng(2)
    embeddings = write_and_read_table(
        spark, tmp_path, make_embedding_rows(rng.normal(size=(400, 200))), "embeddings"
    )
    index = neighbours.build_index(embeddings, sample_values=20_000)
    assert index.codes.count() == 400
    largest_list_no = (
        index.codes.groupBy("list_no").count().orderBy("count").tail(1)[0].list_no
    )
    codes = index.codes.where(f"list_no = {largest_list_no}").toArrow()
    vectors = np.array(codes["embedding"].to_pylist())
    queries = rng.normal(size=(300, 200))
    estimates = zip(*neighbours.estimate_distances(index.quantizer, codes, queries))
    z_scores = [
        (estimate - np.square(vectors - query).sum(axis=1)) / stddev
        for query, (estimate, stddev) in zip(queries, estimates, strict=True)
    ]
    assert np.mean(z_scores) == pytest.approx(0, abs=0.1)
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)
