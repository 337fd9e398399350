"""Test unigram scores and the log-bilinear model against reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from iowarden.llm import language_model, log_bilinear
from iowarden.llm.log_bilinear import Weights
from iowarden.llm.queries import language_model_scores
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    write_and_read_table,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows, collect_rows
from tests.test_lost_tasks import inject_task_failures

DOCUMENTS = make_edge_case_documents(generate_text(1, 100), 2_000) + make_documents(
    generate_text(n, n, 300) for n in range(60)
)


def reference_scores(documents: list[dict]) -> list[dict]:
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    tokenized = [(row["doc_id"], [*words(row["text"]), None]) for row in documents]
    counts = Counter(
        token for i, tokens in tokenized if not is_held_out(i) for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens in tokenized
    ]


def random_weights(n_units: int) -> Weights:
    size = len(Weights.initial(n_units, 0).flat)
    return Weights.of(
        np.random.default_rng(1).normal(0, 0.3, size).astype(np.float32), n_units
    )


def test_neural_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    scored = language_model_scores(spark, small_dir).toPandas()
    expected = reference_scores(read_rows(small_dir, "documents"))
    assert_same_rows(scored.drop(columns="score").to_dict("records"), expected)
    held_out = scored[scored.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1
    assert (scored.score < 0).all()


@pytest.mark.parametrize(
    "documents",
    [DOCUMENTS, [], make_documents(["only held out"], 48)],
    ids=["odd", "empty", "nothing to learn from"],
)
def test_unigram_scores_are_exact_for_rare_tokens(
    spark, tmp_path, monkeypatch, documents
):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_TOKENS", 1_000)
    monkeypatch.setattr(language_model, "MAX_PENDING_COUNTS", 1)
    scored = collect_rows(
        language_model_scores(spark, write_corpus(tmp_path, documents=documents))
    )
    assert all(-math.inf < row.pop("score") <= 0 for row in scored)
    assert_same_rows(scored, reference_scores(documents))


def test_learns_word_order_regardless_of_partitioning_and_task_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(language_model, "TOKENS_PER_TRAINER", 30_000)
    train_df = write_and_read_table(
        spark, tmp_path / "a", make_documents("a b c d e " * 200 for _ in range(200))
    )
    eval_df = write_and_read_table(
        spark, tmp_path / "b", make_documents(["a b c d e " * 5, "e d c b a " * 5])
    )

    def compute_score_gains(documents) -> list[float]:
        vocabulary = language_model.build_vocabulary(documents)
        model = language_model.train(
            language_model.encode(documents, vocabulary), vocabulary
        )
        scored = language_model.score(language_model.encode(eval_df, vocabulary), model)
        return [
            row.score - row.base_score for row in scored.orderBy("doc_id").collect()
        ]

    forward_gain, reversed_gain = compute_score_gains(train_df)
    assert forward_gain > 5 and reversed_gain < -5
    assert compute_score_gains(
        inject_task_failures(train_df.repartition(5))
    ) == pytest.approx([forward_gain, reversed_gain])


def test_probabilities_sum_to_one_for_every_history():
    n_units = 4_094
    weights = random_weights(n_units)
    units = np.arange(n_units)
    unigram = np.random.default_rng(2).dirichlet(np.ones(n_units))
    encoded = np.array([7, n_units - 1, 3, 9])
    lengths = np.array([3, 1])
    histories = log_bilinear.build_histories(encoded, lengths, n_units)
    start, rarest = n_units, n_units - 1
    assert histories.tolist() == [[start, 7, rarest, start], [start, start, 7, start]]
    for history in histories.T:
        repeated = np.repeat(history[:, None], n_units, axis=1)
        band = history[0] // log_bilinear.CONTEXTS_PER_BAND
        normalizers = log_bilinear.Normalizers(weights, unigram, band)
        log_ratios = log_bilinear.unnormalized_scores(
            weights, repeated, units
        ) - normalizers.logs(repeated)
        assert unigram @ np.exp(log_ratios) == pytest.approx(1, abs=1e-4)


def test_every_unit_has_a_distinct_context_embedding():
    n_units = language_model.N_UNITS
    units = np.append(np.arange(n_units), 0).astype(np.uint16)
    previous_units, _ = log_bilinear.build_histories(
        units, np.array([len(units)]), n_units
    )
    assert (
        len(np.unique(Weights.initial(n_units, 0).contexts[previous_units], axis=0))
        == n_units + 1
    )


def test_scores_match_full_softmax(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_LANE", 100)
    documents = write_and_read_table(
        spark, tmp_path, make_documents(generate_text(n, 10 * n) for n in range(32))
    )
    vocabulary = language_model.build_vocabulary(documents, 2_560)
    encoded = language_model.encode(documents, vocabulary)
    weights = random_weights(2_560)
    scored = language_model.score(
        encoded, language_model.LanguageModel(vocabulary, weights)
    )
    gains = {row.doc_id: row.score - row.base_score for row in scored.collect()}
    for row in encoded.collect():
        units = np.frombuffer(row.units, np.uint16)
        padded = np.append([2_560] * 2, units)
        ratios = np.exp(
            weights.predict(np.stack([padded[1:-1], padded[:-2]])) @ weights.targets.T
        )
        target_ratios = ratios[np.arange(len(units)), units] / (
            ratios @ vocabulary.unigram
        )
        assert gains[row.doc_id] == pytest.approx(
            np.log10(target_ratios).sum(), abs=1e-3
        )


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = random_weights(6)
    histories, units, noise = (
        rng.integers(6, size=shape) for shape in ((2, 8), 8, (2, 3))
    )

    def nce_loss(flat_weights: np.ndarray) -> float:
        perturbed = Weights.of(flat_weights, 6)
        logits = perturbed.predict(histories) @ perturbed.targets.T - np.log(3)
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 4, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[np.arange(8), units]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    gradient = log_bilinear.nce_gradient(weights, histories, units, noise)
    for step in rng.normal(0, 1e-3, (5, len(gradient))):
        central_difference = (
            nce_loss(weights.flat + step) - nce_loss(weights.flat - step)
        ) / 2
        assert gradient @ step == pytest.approx(central_difference, rel=0.01)
