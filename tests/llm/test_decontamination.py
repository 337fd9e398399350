"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
from collections import defaultdict

import pytest

from iowarden.llm import decontamination, joins
from iowarden.llm.queries import benchmark_contamination
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    reference_tokenize,
    generate_text,
    write_and_read_table,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows

PASSAGE = generate_text(1, 30)
ITEMS = [
    {"item_id": item_id, "text": text}
    for item_id, text in [
        (10, PASSAGE),
        (10, PASSAGE),
        (9, f"{generate_text(2, 4)} {PASSAGE}"),
        (3, "Lonely"),
        (4, "three short Words"),
        (5, "la " * 20),
        (6, None),
        (7, "?!"),
        (None, generate_text(3, 13)),
        (8, generate_text(4, 40, n_spellings=2)),
    ]
]
DOCUMENTS = make_edge_case_documents(PASSAGE, n_repeats=3_000) + make_documents(
    [
        f"{generate_text(5, 20)} {PASSAGE.upper().replace(' ', ', ')} {generate_text(6, 20)}",
        " ".join(PASSAGE.split()[:12]),
        " ".join(PASSAGE.split()[17:]),
        " ".join(reversed(PASSAGE.split())),
        f"lonely {generate_text(7, 19)}",
        f"{generate_text(7, 20)} LONELY",
        "three short words three short",
        "la " * 12,
        "la " * 14,
        generate_text(3, 13),
        generate_text(8, 3_000, n_spellings=2),
    ]
)


def reference_contamination(documents: list[dict], items: list[dict]) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        item_words = reference_tokenize(item["text"])
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram[tuple(item_words[start : start + 13])].add(
                item["item_id"]
            )
    report = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for row in documents:
        doc_words = reference_tokenize(row["text"])
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        report.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(doc_words),
                "n_hit": len(hit_positions),
                "n_items": len(matched_ids),
                "items_sha256": hashlib.sha256(
                    ",".join(sorted(matched_ids)).encode()
                ).hexdigest(),
                "contaminated": bool(hit_positions)
                and 20 * len(hit_positions) >= len(doc_words),
            }
        )
    return report


def test_matches_reference_on_sample_corpus(spark, small_dir):
    expected = reference_contamination(
        *(read_rows(small_dir, t) for t in ("documents", "benchmark"))
    )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_contamination(spark, small_dir), expected)


@pytest.mark.parametrize(
    "documents, items",
    [(DOCUMENTS, ITEMS), (DOCUMENTS, []), ([], ITEMS)],
    ids=["odd", "no items", "no documents"],
)
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, documents, items):
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=items)
    expected = reference_contamination(documents, items)
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)


def test_handles_benchmark_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "SHINGLES_PER_PASS", 30)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS, benchmark=ITEMS)
    expected = reference_contamination(DOCUMENTS, ITEMS)
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)


def test_finds_spans_with_custom_window_size(spark, tmp_path):
    documents_df = write_and_read_table(
        spark, tmp_path / "a", make_documents(["x a b c d y b c d"])
    )
    items_df = write_and_read_table(
        spark, tmp_path / "b", [{"item_id": 1, "text": "a b c d"}], "benchmark"
    )
    spans_df = decontamination.find_overlap(
        documents_df, items_df, window_words=3, shingle_words=2
    ).spans
    assert sorted(spans_df.select("start", "end").collect()) == [(1, 4), (2, 5), (6, 9)]
