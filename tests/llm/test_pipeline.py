"""Test the corpus pipeline stages individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from iowarden.llm.queries import read_corpus_table
from iowarden.sources.sinks import materialize
from tests.llm.support import (
    make_document,
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_sharding import check_and_get_shard_sizes
from tests.llm.test_toxicity import IS_TOXIC, LABELS, TEXTS
from tests.support import collect_rows

ORIGINAL = generate_text(1_001, 300)
PASSAGE = generate_text(1_002, 20)
EDGE_CASE_DOCUMENTS = make_edge_case_documents(generate_text(1_003, 100), 1_000)
DOCUMENTS = [
    *(make_document(n, text, "ab"[n % 2]) for n, text in enumerate(TEXTS)),
    *make_documents(
        [
            ORIGINAL,
            ORIGINAL,
            replace_random_words(ORIGINAL, 1, 3),
            replace_random_words(ORIGINAL, 2, 60),
        ],
        300,
    ),
    *make_documents(
        [
            f"{generate_text(1_004, 200)} {PASSAGE}",
            f"{generate_text(1_005, 900)} {PASSAGE}",
        ],
        304,
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {"labels": LABELS, "benchmark": [{"item_id": 1, "text": PASSAGE}]}
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=DOCUMENTS, **tables
    )


def test_each_stage_outputs_expected_documents(spark, data_dir):
    docs, id_counts = read_corpus_table(spark, data_dir), {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert name == "sharding" or tuple(docs.columns) == DOCUMENT_COLUMNS
        id_counts[name] = Counter(row.doc_id for row in docs.collect())

    assert id_counts["toxicity"] == Counter(
        n for n in range(306) if n >= 300 or not IS_TOXIC[n]
    )
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == {301: 1, 302: 1}
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == {304: 1}
    assert id_counts["mixing"].keys() <= id_counts["decontamination"].keys()
    assert id_counts["mixing"][305] == max(id_counts["mixing"].values()) == 3
    assert id_counts["sharding"] == id_counts["mixing"]
    source_counts = Counter(row.source for row in docs.collect())
    assert source_counts["b"] / source_counts["a"] == pytest.approx(2, rel=0.1)

    pipeline_rows = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert Counter(row["doc_id"] for row in pipeline_rows) == id_counts["sharding"]
    assert len(check_and_get_shard_sizes(pipeline_rows)) == 40


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, tmp_path, name, stage
):
    edge_case_df = read_corpus_table(
        spark, write_corpus(tmp_path / "odd", documents=EDGE_CASE_DOCUMENTS)
    )
    input_counts = Counter(row["doc_id"] for row in EDGE_CASE_DOCUMENTS)
    output_counts = Counter(
        row.doc_id for row in stage(spark, edge_case_df, data_dir).collect()
    )
    if name == "near_duplicates":
        assert output_counts == input_counts - Counter([-5, None, 2**63 - 1])
    elif name == "mixing":
        # The small null source is upsampled 3x; the other source is slightly downsampled.
        assert [
            output_counts[doc_id] for doc_id in (-1, -2, -3, None, 2**63 - 1)
        ] == [0, 0, 0, 3, 1]
    else:
        assert output_counts == input_counts
    empty_df = read_corpus_table(spark, write_corpus(tmp_path / "empty"))
    assert stage(spark, empty_df, data_dir).isEmpty()
