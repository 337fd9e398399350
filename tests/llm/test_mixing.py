"""Test source mixing: per-source token targets, token blocks and index permutations."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from iowarden.llm import joins, mixing
from iowarden.llm.queries import source_mix
from iowarden.session import session_settings
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    write_and_read_table,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows, collect_rows

SOURCES = {"B": 300, "a": 40, "é": 2, "😀": 30, "￿": 25, None: 20}
# Each token encodes its document ID and its position in that document.
DOCUMENTS = [
    make_document(
        doc_id,
        " ".join(f"{doc_id}/{position}" for position in range(doc_id % 23)),
        source,
    )
    for doc_id, source in enumerate(
        source for source, n in SOURCES.items() for _ in range(n)
    )
]


def size_of(row: dict) -> int:
    return len(words(row["text"]))


def reference_targets(documents: list[dict]) -> tuple[Counter, dict]:
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += size_of(row)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                s: 3.0 * sizes[s] for s in shares if shares[s] > 3 * sizes[s]
            }
        ):
            return sizes, shares | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    return write_and_read_table(spark, tmp_path_factory.mktemp("mix"), DOCUMENTS)


def build_small_mix(documents, **options) -> mixing.TrainingMix:
    sizes = mixing.compute_document_sizes(documents)
    weights = options.pop("weights", None) or mixing.assign_round_robin_weights(sizes)
    return mixing.mix_sources(
        sizes, weights, block_tokens=8, blocks_per_shard=50, **options
    )


def test_every_source_meets_its_token_target(spark, small_dir, tmp_path):
    edge_case_rows = [
        *DOCUMENTS,
        *make_edge_case_documents(generate_text(1, 50), 2_000),
        make_document(-9, "", "wordless"),
    ]
    edge_case_dir = write_corpus(tmp_path / "odd", documents=edge_case_rows)
    empty_dir = write_corpus(tmp_path / "none")
    for data_dir in (small_dir, edge_case_dir, empty_dir):
        rows = read_rows(data_dir, "documents")
        sizes, targets = reference_targets(rows)
        sources = {(row["doc_id"], size_of(row)): row["source"] for row in rows}
        mixed = collect_rows(source_mix(spark, data_dir))
        sampled_tokens = Counter()
        for row in mixed:
            assert 0 <= row["taken"] <= 3 * row["size"]
            sampled_tokens[sources[row["doc_id"], row["size"]]] += row.pop("taken")
        assert sampled_tokens == pytest.approx(targets, abs=0.501)
        source_stats = {
            s: {"source_size": sizes[s], "target": target}
            for s, target in targets.items()
        }
        expected = [
            {"doc_id": r["doc_id"], "size": size_of(r)} | source_stats[r["source"]]
            for r in rows
        ]
        assert_same_rows(mixed, expected)


def test_block_contents_match_sampled_token_counts(documents):
    mix = build_small_mix(documents)
    blocks = (
        mixing.build_token_blocks(mix, documents).orderBy("shard", "slot").collect()
    )
    assert [row[:2] for row in blocks] == [
        divmod(position, 50) for position in range(len(blocks))
    ]
    assert sum(len(row.tokens) != 8 for row in blocks) <= 3 * len(SOURCES)

    token_counts = Counter(token for row in blocks for token in row.tokens)
    counts_by_source = defaultdict(set)
    sampled_tokens = dict(mix.documents.select("document.doc_id", "taken").collect())
    for row in DOCUMENTS:
        counts = [token_counts[token] for token in row["text"].split()]
        assert sum(counts) == sampled_tokens[row["doc_id"]]
        counts_by_source[row["source"]].update(counts)
    assert all(max(counts) - min(counts) <= 1 for counts in counts_by_source.values())

    blocks_per_source = Counter(row.source for row in blocks)
    for (_, source), n in Counter(
        (row.shard, row.source) for row in blocks[:500]
    ).items():
        assert abs(n - 50 * blocks_per_source[source] / len(blocks)) < 14


def test_mix_depends_on_seed_but_not_on_partitioning(spark, documents, monkeypatch):
    def build_spans(df, **options):
        return build_small_mix(df, **options).spans.withColumn(
            "document", F.col("document.doc_id")
        )

    expected = build_spans(documents)
    assert not build_spans(documents, seed=1).subtract(expected).isEmpty()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert_same_rows(build_spans(documents.repartition(7)), collect_rows(expected))


def test_resamples_whole_documents_with_custom_weights(spark, documents):
    weights = spark.createDataFrame(
        [("B", 3.0), (None, 1.0), ("a", None)], ["source", "weight"]
    )
    mixed = mixing.resample_documents(
        build_small_mix(documents, weights=weights, budget=0.4), documents
    )
    assert mixed.columns == documents.columns
    sizes, _ = reference_targets(collect_rows(mixed))
    total = sum(map(size_of, DOCUMENTS))
    assert sizes == pytest.approx({"B": 0.3 * total, None: 0.1 * total}, rel=0.2)


@pytest.mark.parametrize("size", [1, 2, 1_009])
def test_permutation_is_bijective_and_well_shuffled(spark, size):
    permuted_df = spark.range(size).select(
        mixing.permute_index(F.col("id"), F.lit(size), F.lit(7))
    )
    permutation = [row[0] for row in permuted_df.collect()]
    assert sorted(permutation) == list(range(size))
    assert size < 3 or len(set(np.diff(permutation) % size)) > size / 2
