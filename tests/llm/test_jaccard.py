"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations, product

import numpy as np
import pytest

from iowarden.llm import jaccard, joins
from iowarden.llm.components import connected_components
from iowarden.llm.count_tree import point_of, find_candidate_pairs, stack_points
from iowarden.llm.queries import similar_documents
from iowarden.session import session_settings
from tests.llm.support import (
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    write_and_read_table,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows, collect_rows
from tests.test_lost_tasks import inject_task_failures

SLIDING_WINDOW_WORDS = generate_text(2, 500).split()
DOCUMENTS = make_edge_case_documents(
    generate_text(1, 150), n_repeats=500
) + make_documents(
    [
        *(
            replace_random_words(generate_text(1, 150), seed, seed % 5)
            for seed in range(80)
        ),
        *(
            " ".join(SLIDING_WINDOW_WORDS[start : start + 100])
            for start in range(0, 400, 6)
        ),
        *(
            f"{generate_text(3, 40)} {generate_text(seed, seed % 13)}"
            for seed in range(100, 140)
        ),
        # Sharing 17 of 20 shingles is exactly at the similarity threshold; 16 is below it.
        *(
            generate_text(4, 23),
            generate_text(4, 20),
            generate_text(5, 23),
            generate_text(5, 19),
        ),
        *("one", "ONE\n", "one two", "one two three", "two one", "one one one one one"),
        *(
            generate_text(6, 80_000),
            replace_random_words(generate_text(6, 80_000), 1, 500),
        ),
    ]
)


def reference_links(
    documents: list[dict], shingle_size: int, threshold_pct: int
) -> list[dict]:
    shingle_sets = []
    for row in documents:
        tokens = words(row["text"])
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {" ".join(tokens[start : start + shingle_size]) for start in starts}
        )
    components = [{i} for i in range(len(shingle_sets))]
    n_links = [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingle_sets[i]),
            "component_id": min(
                {documents[j]["doc_id"] for j in components[i]} - {None}, default=None
            ),
            "n_links": n_links[i],
        }
        for i, row in enumerate(documents)
    ]


def reference_components(documents: list[dict]) -> list[dict]:
    links = reference_links(documents, 4, 85)
    return [
        {name: value for name, value in row.items() if name != "n_links"}
        for row in links
    ]


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(jaccard, "PART_MEMBERS", 40)
    monkeypatch.setattr(jaccard, "N_ANCHORS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2_000)


def test_matches_reference_on_sample_edge_case_and_empty_data(
    spark, small_dir, tmp_path
):
    edge_case_dir = write_corpus(tmp_path / "odd", documents=DOCUMENTS)
    empty_dir = write_corpus(tmp_path / "no")
    for data_dir in (small_dir, edge_case_dir, empty_dir):
        expected = reference_components(read_rows(data_dir, "documents"))
        assert_same_rows(similar_documents(spark, data_dir), expected)


def test_large_input_code_paths_match_reference(spark, tmp_path, as_if_large):
    clusters_df = similar_documents(spark, write_corpus(tmp_path, documents=DOCUMENTS))
    assert_same_rows(clusters_df, reference_components(DOCUMENTS))


def test_counts_each_link_once(spark, tmp_path, as_if_large):
    clusters_df = jaccard.cluster_near_duplicates(
        write_and_read_table(spark, tmp_path, DOCUMENTS), 3, 70, count_links=True
    )
    columns = (
        "document.doc_id",
        "n_shingles",
        "first.doc_id as component_id",
        "n_links",
    )
    assert_same_rows(
        clusters_df.selectExpr(*columns), reference_links(DOCUMENTS, 3, 70)
    )


@pytest.mark.parametrize(
    "n_own_words, extra, n_components",
    [(2, [], 1), (15, [], 10_000), (15, [generate_text(-1, 80)], 1)],
    ids=["all similar", "none similar", "all similar to one"],
)
def test_avoids_all_pairs_comparison_for_templated_pages(
    spark, tmp_path, monkeypatch, n_own_words, extra, n_components
):
    def spy_cut_into_tiles(*args):
        tiles_df = original_cut_into_tiles(*args)
        tile_sizes.extend(
            n for *_, n in tiles_df.groupBy(*jaccard._TILE_COLUMNS).count().collect()
        )
        return tiles_df

    original_cut_into_tiles = jaccard._cut_into_tiles
    tile_sizes = [0]
    monkeypatch.setattr(jaccard, "_cut_into_tiles", spy_cut_into_tiles)
    pages = [
        f"{generate_text(-1, 80)} page{n} {generate_text(n, n_own_words)}"
        for n in range(2, 10_002)
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        write_and_read_table(spark, tmp_path, make_documents(pages + extra))
    )
    assert clusters_df.select("first").distinct().count() == n_components
    assert sum(tile_sizes) < 3 * len(pages) and max(tile_sizes) < 1_000


def test_keeps_one_row_per_cluster_despite_task_failures(spark, tmp_path):
    documents_df = inject_task_failures(
        write_and_read_table(spark, tmp_path, DOCUMENTS)
    )
    links = reference_links(DOCUMENTS, 5, 80)
    seen_ids = set()
    expected = []
    for row, link in zip(read_rows(str(tmp_path), "documents"), links):
        if not link["n_links"]:
            expected.append(row)
        elif link["component_id"] == row["doc_id"] not in seen_ids:
            seen_ids.add(row["doc_id"])
            expected.append(row)
    assert_same_rows(collect_rows(jaccard.drop_near_duplicates(documents_df)), expected)


@pytest.mark.parametrize("split", [None, 70])
def test_candidate_pairs_match_similarity_upper_bound(split):
    rng = np.random.default_rng(1)
    pools = rng.integers(0, 2**63, (5, 400)).astype(np.uint64)
    hash_sets = [
        pools[i % 5][rng.random(400) < rng.uniform(0.6, 1)] for i in range(200)
    ]
    points = stack_points([point_of(hashes) for hashes in hash_sets])
    indices = np.arange(200)
    left, right = (
        (indices, indices) if split is None else (indices[:split], indices[split:])
    )
    expected = [
        (a, b)
        for a, b in product(left, right)
        if a < b
        and 5 * np.minimum(*points[[a, b]]).sum()
        >= 4 * np.maximum(*points[[a, b]]).sum()
    ]
    pairs = [
        pair
        for batch in find_candidate_pairs(points, left, right, 80)
        for pair in zip(*batch)
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected != []


def test_count_vectors_distinguish_large_sets_and_downsize_to_match_small_sets():
    hashes = np.random.default_rng(2).integers(0, 2**63, 200_000).astype(np.uint64)
    first, second, subset = map(
        point_of, (hashes[:100_000], hashes[100_000:], hashes[:300])
    )
    assert stack_points([first, second]).min(axis=0).sum() < 80_000
    assert stack_points([first, subset]).sum(axis=1).tolist() == [100_000, 300]
    assert stack_points([first, point_of(hashes[:60_000])]).min(axis=0).sum() == 60_000


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(100, 300)]
        + [(70, 70)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels_pdf = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).toPandas()
    components = sorted(
        sorted(nodes) for _, nodes in labels_pdf.groupby("component").node
    )
    assert components == [list(range(61)), [*range(100, 300), 999]]
