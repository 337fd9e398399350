"""Test the toxicity classifier chain, including its accuracy on held-out documents.

The synthetic texts use placeholders instead of real abusive words.
"""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from iowarden.llm import sparse_logistic, toxicity
from iowarden.llm.queries import LABELLED_CATEGORIES, read_corpus_table, toxic_documents
from iowarden.llm.sparse_logistic import (
    SelectedFeatures,
    SparseExamples,
    select_features,
    fit_logistic,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    write_and_read_table,
    write_corpus,
)

IS_TOXIC = [n % 5 == 0 for n in range(300)]
TEXTS = [
    f"{generate_text(n, 30)} {'insult threat' * is_toxic}"
    for n, is_toxic in enumerate(IS_TOXIC)
]
LABELS = [
    {"doc_id": n, "quality": n % 2, "toxic": int(is_toxic)}
    for n, is_toxic in enumerate(IS_TOXIC)
]


def test_accuracy_on_held_out_labels(spark, small_dir):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    chain = toxicity.fit_chain(
        documents, labels.where("doc_id % 5 > 0"), LABELLED_CATEGORIES
    )
    held_out = documents.join(labels.where("doc_id % 5 = 0"), "doc_id")
    scored = toxicity.with_probabilities(held_out, chain).toPandas()
    assert (scored.p_toxic[scored.toxic == 1] > 0.5).mean() > 0.85
    assert (scored.p_toxic[scored.toxic == 0] > 0.5).mean() < 0.01
    assert ((scored.p_quality > 0.5) == scored.quality).mean() > scored.quality.mean()


def test_recall_holds_when_a_third_of_training_rows_are_duplicates(spark, small_dir):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    labelled = documents.join(labels, "doc_id").select(
        "doc_id", "text", *LABELLED_CATEGORIES
    )
    train_df = labelled.where("doc_id % 5 > 0")
    held_out = labelled.where("doc_id % 5 = 0")
    template_df = (
        train_df.where("toxic = 0 AND length(text) > 2000").orderBy("doc_id").limit(1)
    )
    duplicate_ids = spark.range(train_df.count() // 2).select(
        (-1 - F.col("id")).alias("doc_id")
    )
    augmented_df = train_df.unionByName(
        duplicate_ids.crossJoin(template_df.drop("doc_id"))
    )
    chain = toxicity.fit_chain(augmented_df, augmented_df, LABELLED_CATEGORIES)
    scored = toxicity.with_probabilities(held_out, chain).toPandas()
    assert (scored.p_toxic[scored.toxic == 1] > 0.5).mean() > 0.85
    assert (scored.p_toxic[scored.toxic == 0] > 0.5).mean() < 0.01


def test_selects_rare_predictive_feature_alongside_common_features(spark):
    common_features = list(range(5_000))
    rare_feature = 9_999
    rows = (
        [([0], common_features)] * 40 + [([1], [rare_feature])] * 10 + [([1], [])] * 10
    )
    examples = spark.createDataFrame(rows, "targets array<int>, features array<int>")
    (selected,) = select_features(examples, 1)
    assert np.array_equal(selected.features, [*common_features, rare_feature])


def test_training_sample_deduplicates_identical_texts(spark, tmp_path):
    documents = write_and_read_table(
        spark, tmp_path / "a", make_documents(["copy"] * 281 + TEXTS[281:])
    )
    labels = write_and_read_table(spark, tmp_path / "b", LABELS, "labels")
    sample = toxicity.sample_training_data(
        documents, labels, LABELLED_CATEGORIES, max_examples=20
    ).collect()
    assert sorted(row.text.decode() for row in sample) == sorted(["copy", *TEXTS[281:]])
    assert [row.labels for row in sample if row.text == b"copy"] == [[1, 1]]


def test_handles_edge_case_rows_and_labels(spark, tmp_path):
    edge_case_labels = [
        *LABELS,
        LABELS[1],
        {"doc_id": None, "toxic": 1},
        {"doc_id": -1},
        {"doc_id": 999},
    ]
    long_documents = make_documents(
        [generate_text(1, 200_000), f"{generate_text(1, 200_000)} INSULT, threat!"], 300
    )
    rows = (
        make_documents(TEXTS)
        + make_edge_case_documents("threat, insult", 50_000)
        + long_documents
    )
    scored = toxic_documents(
        spark, write_corpus(tmp_path, documents=rows, labels=edge_case_labels)
    )
    expected = [(row["doc_id"], "threat" in (row["text"] or "")) for row in rows]
    actual = [tuple(row) for row in scored.select("doc_id", "toxic").collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_flags_nothing_when_labels_or_documents_are_empty(spark, tmp_path):
    scored = toxic_documents(
        spark, write_corpus(tmp_path / "a", documents=make_documents(TEXTS))
    )
    assert scored.groupBy("toxic").count().collect() == [(False, 300)]
    assert toxic_documents(spark, write_corpus(tmp_path / "b", labels=LABELS)).isEmpty()


def test_training_sample_respects_row_and_byte_limits(spark, tmp_path):
    documents = write_and_read_table(
        spark, tmp_path / "a", make_documents(f"{n:010}" for n in range(300)) * 2
    )
    labels = write_and_read_table(spark, tmp_path / "b", LABELS, "labels")
    assert toxicity.sample_training_data(documents, labels, ["toxic"]).count() == 300
    assert (
        toxicity.sample_training_data(
            documents, labels, ["toxic"], max_examples=20
        ).count()
        == 20
    )
    assert (
        toxicity.sample_training_data(
            documents, labels, ["toxic"], max_bytes=95
        ).count()
        == 9
    )


def test_chaining_improves_accuracy_for_sparsely_labelled_category(spark, tmp_path):
    rng = random.Random(1)
    is_rude = [rng.random() < 0.4 for _ in range(4_000)]
    texts = [
        f"{generate_text(n, 9)} {'r' if rude else 'k'}{n % 61}"
        for n, rude in enumerate(is_rude)
    ]
    rows = [
        (n, int(rude), int(rude) if n < 61 else None)
        for n, rude in enumerate(is_rude[:3_500])
    ]
    labels = spark.createDataFrame(rows, "doc_id bigint, rude int, toxic int")
    documents = write_and_read_table(spark, tmp_path, make_documents(texts))

    def compute_accuracy(*categories: str) -> float:
        chain = toxicity.fit_chain(documents, labels, categories)
        non_toxic_ids = {
            row.doc_id for row in toxicity.drop_toxic(documents, chain).collect()
        }
        return np.mean(
            [(n in non_toxic_ids) != is_rude[n] for n in range(3_500, 4_000)]
        )

    assert compute_accuracy("toxic") < 0.7 and compute_accuracy("rude", "toxic") > 0.98


def test_downstream_classifier_trains_on_out_of_fold_predictions(
    spark, tmp_path, monkeypatch
):
    def spy_fit_logistic(examples, targets, selected):
        fits.append((examples, targets, fit_logistic(examples, targets, selected)))
        return fits[-1][-1]

    fits = []
    monkeypatch.setattr(toxicity, "fit_logistic", spy_fit_logistic)
    documents = write_and_read_table(spark, tmp_path / "a", make_documents(TEXTS))
    labels = write_and_read_table(spark, tmp_path / "b", LABELS, "labels")
    toxicity.fit_chain(documents, labels, ["toxic", "quality"])
    (examples, _, full_model), *folds, (downstream_examples, _, _) = fits
    assert full_model.predict(examples).mean() == pytest.approx(0.2, abs=0.01)
    assert (sum(np.isnan(targets) for _, targets, _ in folds) == 1).all()
    for _, targets, model in folds:
        is_held_out = np.isnan(targets)
        assert downstream_examples.inputs[is_held_out, -1] == pytest.approx(
            model.predict(examples)[is_held_out]
        )


def test_training_features_are_packed_and_predictions_match_text_scoring(
    spark, tmp_path, monkeypatch
):
    def spy_fit_logistic(examples, targets, selected):
        fits.append((examples, fit_logistic(examples, targets, selected)))
        return fits[-1][-1]

    fits = []
    monkeypatch.setattr(toxicity, "fit_logistic", spy_fit_logistic)
    documents = write_and_read_table(spark, tmp_path / "a", make_documents(TEXTS))
    labels = write_and_read_table(spark, tmp_path / "b", LABELS, "labels")
    chain = toxicity.fit_chain(documents, labels, ["toxic"])
    [(examples, model)] = fits
    assert examples.features.itemsize == 1
    scored = toxicity.with_probabilities(documents, chain).toPandas()
    assert sorted(scored.p_toxic) == pytest.approx(sorted(model.predict(examples)))


def test_fit_excludes_held_out_examples_without_copying_features(monkeypatch):
    monkeypatch.setattr(sparse_logistic, "N_STEPS", 1)
    n = 60_000
    features = np.arange(100, dtype=np.int32)
    examples = SparseExamples(
        np.tile(features, n), np.full(n, len(features)), np.ones((n, 1))
    )
    targets = np.where(np.arange(n) % 10 == 0, np.nan, np.arange(n) % 2)
    tracemalloc.start()
    try:
        fit_logistic(
            examples, targets, SelectedFeatures(features, np.ones(len(features)))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 0.75 * examples.features.nbytes
