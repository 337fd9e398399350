"""Test license notice matching against a brute-force edit distance search over all word spans."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iowarden.llm.licenses import (
    LICENSE_NAMES,
    NOTICES,
    LicenseNotice,
    NoticeMatcher,
    find_notices,
)
from iowarden.llm.queries import license_notices
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    reference_tokenize,
    write_and_read_table,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def plain_base(row: dict) -> dict:
    tokens = reference_tokenize(row["text"])
    matches = [
        (start, label)
        for label, phrase, _ in LICENSE_NAMES
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(tokens),
        "n_base": len(matches),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    text=st.text("abc ", max_size=20),
    phrase=st.sampled_from(["ab ca", "abcab", "a a a", "cab bc a"]),
    max_edits=st.integers(0, 3),
)
def test_seeded_search_matches_brute_force(text, phrase, max_edits):
    tokens = text.split()
    candidate_spans = combinations(range(len(tokens) + 1), 2)
    expected, matched_positions = [], set()
    for edits, a, b in sorted(
        (edit_distance(" ".join(tokens[a:b]), phrase), a, b) for a, b in candidate_spans
    ):
        if edits == 0 or (
            edits <= max_edits and matched_positions.isdisjoint(range(a, b))
        ):
            expected.append((a, b - a, edits))
            matched_positions.update(range(a, b))
    matches = NoticeMatcher([LicenseNotice("x", phrase, max_edits)]).search(
        text.encode()
    )["notices"]
    spans = [
        (m["word"], len(text[m["start"] : m["end"]].split()), m["edits"])
        for m in matches
    ]
    assert spans == sorted(expected)


def test_span_offsets_refer_to_original_text():
    text = "Größe 😀: the  APACHE\n-- Licence. (Al rights, reserved!) Do not submit licenses."
    matches = NoticeMatcher(NOTICES).search(text.encode())["notices"]
    assert [(m["label"], m["edits"], text[m["start"] : m["end"]]) for m in matches] == [
        ("apache", 1, "APACHE\n-- Licence"),
        ("proprietary", 1, "Al rights, reserved"),
    ]


def test_exact_matches_on_sample_and_edge_case_rows(spark, small_dir, tmp_path):
    text = "MIT license,mit-License mit licenses; the GNU General\nPublic License. apache licenseé"
    for data_dir in (
        small_dir,
        write_corpus(tmp_path, documents=make_edge_case_documents(text, 2_000)),
    ):
        actual = license_notices(spark, data_dir).drop("labels", "score", "spans")
        assert_same_rows(actual, map(plain_base, read_rows(data_dir, "documents")))


def test_labels_and_scores(spark, tmp_path):
    texts = [None, "MIT licence", "Lesser General Public License, CC BY-NC"]
    actual = license_notices(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    assert actual.orderBy("doc_id").select(
        "base_labels", "labels", "score"
    ).collect() == [
        ("", "", 0.0),
        ("", "mit", pytest.approx(10 / 11)),
        ("gpl", "cc-by-nc,gpl,lgpl", 1.0),
    ]


def test_handles_empty_inputs_and_rejects_short_notices(spark, tmp_path):
    assert license_notices(spark, write_corpus(tmp_path / "empty")).isEmpty()
    documents = write_and_read_table(spark, tmp_path, make_documents(["MIT license"]))
    assert find_notices(documents, []).collect() == [(0, 2, [])]
    with pytest.raises(ValueError, match="too short"):
        find_notices(documents, [LicenseNotice("x", "cc", 2)])
