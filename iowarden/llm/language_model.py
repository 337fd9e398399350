"""Score texts with a unigram and a log-bilinear language model, both trained on the corpus.

A text is tokenized into lowercased words plus an end token, each identified by a 64-bit hash. Token
counts are exact. The most frequent tokens get their own unit (vocabulary ID) in the neural model.
The rest share one unit and split its probability in proportion to their smoothed counts, so the
probabilities of all known tokens plus one unknown token sum to 1.

Training runs for one epoch. Texts are hash-partitioned across trainers of bounded size, whose
weight updates are averaged over a few rounds. The result does not depend on the file layout.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED
from iowarden.llm import log_bilinear
from iowarden.llm.log_bilinear import CONTEXTS_PER_BAND, Normalizers, Weights
from iowarden.llm.tasks import (
    SLICES_SCHEMA,
    sum_slices,
    vector_to_slices,
    split_batches_by_size,
)
from iowarden.llm.words import SPACED_WORD_PATTERN, split_words, to_utf8_bytes
from iowarden.session import get_shuffle_parallelism, ensure_parallelism
from iowarden.sources.sinks import materialize

SMOOTHING = 0.1
N_UNITS = 16_384
# Tokens with a relative frequency of at least 1/N are broadcast, so there are at most N of them.
MAX_FREQUENT_TOKENS = 1 << 22
TOKENS_PER_TRAINER = 2_000_000
N_ROUNDS = 4
# A task flushes its buffered token counts once it holds this many.
MAX_PENDING_COUNTS = 2_000_000
# Bands of frequent contexts are salted into lanes of about this many tokens for normalization.
TOKENS_PER_LANE = 16_000_000

_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
_ENCODED_SCHEMA = """
    doc_id bigint, n_tokens bigint, units binary,
    frequent_logs double, other_tokens array<bigint>
"""
_BANDS_SCHEMA = "band bigint, lane bigint, rows binary, counts binary, histories binary"


class FrequentTokens(NamedTuple):
    """Lookup table of frequent tokens with their counts and units, sorted by ascending hash."""

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray


class Vocabulary(NamedTuple):
    """Token statistics of the training corpus."""

    # Columns: token, count. Materialized; its size grows with the corpus.
    counts: DataFrame
    n_tokens: int
    # Sum of the smoothed counts of all known tokens plus one unknown token.
    mass: float
    frequent: FrequentTokens
    # Unigram probability of each unit; the last unit is the shared one.
    unigram: np.ndarray


class LanguageModel(NamedTuple):
    """A vocabulary and the log-bilinear weights trained with it."""

    vocabulary: Vocabulary
    weights: Weights


def build_vocabulary(documents: DataFrame, n_units: int = N_UNITS) -> Vocabulary:
    """Count tokens over the full texts. Duplicate rows all count, and null is treated as empty.

    The top ``n_units - 1`` tokens by frequency get their own unit; ties go to the smaller hash.
    """
    if not 0 < n_units < 1 << 16:
        raise ValueError("units must be numbered by 16 bits")
    partial_counts = ensure_parallelism(documents.select(to_utf8_bytes())).mapInArrow(
        _count_batch_tokens, "token bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("count")), "vocabulary"
    )
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    top_tokens = (
        counts.where(F.col("count") >= n_tokens / MAX_FREQUENT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    top_counts = top_tokens["count"].to_numpy()
    count_order = np.argsort(-top_counts, kind="stable")
    mass = n_tokens + SMOOTHING * (n_distinct + 1)
    unit_counts = top_counts[count_order[: n_units - 1]] + SMOOTHING
    units = np.minimum(np.argsort(count_order), len(unit_counts)).astype(np.uint16)
    frequent = FrequentTokens(top_tokens["token"].to_numpy(), top_counts, units)
    return Vocabulary(
        counts,
        n_tokens,
        mass,
        frequent,
        np.append(unit_counts, mass - unit_counts.sum()) / mass,
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each row's ``doc_id`` and encoded tokens as input for ``train`` and ``score``."""
    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("bigint"), to_utf8_bytes())
    )
    encode_batches = partial(
        _encode_documents, vocabulary.frequent, len(vocabulary.unigram) - 1
    )
    encoded = texts.mapInArrow(encode_batches, _ENCODED_SCHEMA)
    return materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded"
    )


def train(
    encoded: DataFrame, vocabulary: Vocabulary, seed: int = SEED
) -> LanguageModel:
    """Train on the texts used to build ``vocabulary``. Empty input yields the unigram model.

    Rows with the same ID and tokens are deduplicated so that they cannot overload one trainer.
    """
    unigram = vocabulary.unigram
    weights = Weights.initial(len(unigram), seed)
    trainers_per_round = max(
        1, math.ceil(vocabulary.n_tokens / TOKENS_PER_TRAINER / N_ROUNDS)
    )
    hashed = encoded.select(
        F.xxhash64(F.lit(seed), "doc_id", "units").alias("draw"), "units"
    )
    bucket = F.pmod("draw", F.lit(trainers_per_round * N_ROUNDS))
    n_tasks = min(trainers_per_round, get_shuffle_parallelism(encoded.sparkSession))
    for round_no in range(N_ROUNDS):
        deltas = (
            hashed.where(bucket % N_ROUNDS == round_no)
            .withColumn("trainer", (bucket / N_ROUNDS).cast("int"))
            .repartitionById(n_tasks, "trainer")
            .sortWithinPartitions("trainer", "draw")
            .mapInArrow(partial(_train_partition, weights.flat, unigram), SLICES_SCHEMA)
        )
        updated = (
            weights.flat + sum_slices(deltas, len(weights.flat)) / trainers_per_round
        )
        weights = Weights.of(updated, len(unigram))
    return LanguageModel(vocabulary, weights)


def score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's doc_id, n_tokens, n_known and log10 probability under both models.

    ``base_score`` comes from the unigram model and ``score`` from the neural model. Null and empty
    texts consist of just the end token. Null and duplicate IDs are passed through, and empty input
    returns no rows.
    """
    vocabulary = model.vocabulary
    rare_tokens = encoded.select("row", F.explode("other_tokens").alias("token"))
    log_count = F.log10(F.col("count") + SMOOTHING)
    # These tokens were all rare in training. Skew join handling splits any that are hot keys now.
    rare_token_stats = (
        rare_tokens.join(vocabulary.counts, "token")
        .groupBy("row")
        .agg(F.count("*").alias("n_found"), F.sum(log_count).alias("logs"))
    )
    n_frequent = F.col("n_tokens") - F.size("other_tokens")
    texts = encoded.select(
        "row",
        "doc_id",
        "n_tokens",
        "frequent_logs",
        n_frequent.alias("n_frequent"),
        "units",
    )
    add_gain = partial(_add_log_likelihood_gain, model.weights)
    n_known = F.col("n_frequent") + F.zeroifnull("n_found")
    unknown_log_counts = (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_count_sum = F.col("frequent_logs") + F.zeroifnull("logs") + unknown_log_counts
    base_score = log_count_sum - F.col("n_tokens") * math.log10(vocabulary.mass)
    return (
        texts.mapInArrow(
            add_gain, texts.drop("units").withColumn("gain", F.lit(0.0)).schema
        )
        .join(rare_token_stats, "row", "left")
        .join(_compute_log_normalizers(encoded, model), "row")
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            F.least(base_score + F.col("gain") - F.col("normalizer"), F.lit(0.0)).alias(
                "score"
            ),
        )
    )


def _compute_log_normalizers(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's log10 ``normalizer``, summed over its histories.

    A lookup table for all context pairs would not fit in task memory, so histories are partitioned
    into bands (ID ranges) by their last context, and a task holds one band of the table at a time.
    """
    unigram = model.vocabulary.unigram
    band_probs = np.bincount(
        np.arange(len(unigram) + 1) // CONTEXTS_PER_BAND, np.append(unigram, 0)
    )
    n_lanes = 1 + (band_probs * model.vocabulary.n_tokens // TOKENS_PER_LANE).astype(
        int
    )
    return (
        encoded.select("row", "units")
        .mapInArrow(
            partial(_group_histories_by_band, len(unigram), n_lanes.tolist()),
            _BANDS_SCHEMA,
        )
        .repartition(get_shuffle_parallelism(encoded.sparkSession), "band", "lane")
        .sortWithinPartitions("band")
        .mapInArrow(
            partial(_compute_band_normalizers, model.weights, unigram),
            "row bigint, logs double",
        )
        .groupBy("row")
        .agg((F.sum("logs") / math.log(10)).alias("normalizer"))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode texts into distinct token hashes, per-token codes and per-text offsets."""
    words = split_words(texts, SPACED_WORD_PATTERN)
    codes = np.insert(words.codes, words.offsets[1:], len(words.spellings))
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.append(words.hashes(), _END_TOKEN_HASH).view(np.int64), codes, offsets


def _count_batch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    pending = []
    for batch in split_batches_by_size(batches):
        tokens, codes, _ = _tokenize(batch["text"])
        pending.append(pa.table({"token": tokens, "n": np.bincount(codes)}))
        if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _encode_documents(
    frequent: FrequentTokens, shared_unit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        tokens, codes, offsets = _tokenize(batch["text"])
        indices = np.searchsorted(frequent.tokens, tokens)
        is_frequent = indices < len(frequent.tokens)
        is_frequent[is_frequent] = (
            frequent.tokens[indices[is_frequent]] == tokens[is_frequent]
        )
        units, log_counts = np.full(len(tokens), shared_unit, np.uint16), np.zeros(
            len(tokens)
        )
        units[is_frequent] = frequent.units[indices[is_frequent]]
        log_counts[is_frequent] = np.log10(
            frequent.counts[indices[is_frequent]] + SMOOTHING
        )
        rare_indices = np.flatnonzero(~is_frequent[codes])
        rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "units": [
                    text.tobytes() for text in np.split(units[codes], offsets[1:-1])
                ],
                "frequent_logs": np.add.reduceat(log_counts[codes], offsets[:-1]),
                "other_tokens": pa.ListArray.from_arrays(
                    rare_offsets, tokens[codes[rare_indices]]
                ),
            }
        )


def _unpack_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint16), np.array(
        [len(text) // 2 for text in texts]
    )


def _train_partition(
    start: np.ndarray, unigram: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a partition's trainers, each initialized from ``start``, and sum their weight deltas."""
    rows = (
        row
        for batch in split_batches_by_size(batches, "units")
        for row in batch.to_pylist()
    )
    deltas = np.zeros(len(start))
    for _, trainer_rows in groupby(rows, itemgetter("trainer")):
        texts = {row["draw"]: row["units"] for row in trainer_rows}
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` much slower.
        weights = Weights.of(start.astype(np.float32), len(unigram))
        log_bilinear.train_epoch(
            weights, unigram, *_unpack_units(list(texts.values())), seed=abs(min(texts))
        )
        deltas += weights.flat - start
    yield vector_to_slices(deltas)


def _group_histories_by_band(
    n_units: int, n_lanes: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's ``histories`` by band, with row IDs run-length encoded by ``counts``."""
    for batch in split_batches_by_size(batches, "units"):
        units, lengths = _unpack_units(batch["units"].to_pylist())
        histories = log_bilinear.build_histories(units, lengths, n_units)
        bands = histories[0] // CONTEXTS_PER_BAND
        row_ids = batch["row"].to_numpy().repeat(lengths)
        indices_by_band = np.split(
            np.argsort(bands, kind="stable"), np.cumsum(np.bincount(bands))
        )
        records = []
        for indices in filter(len, indices_by_band):
            band = int(bands[indices[0]])
            rows, counts = np.unique(row_ids[indices], return_counts=True)
            records.append(
                {
                    "band": band,
                    "lane": xxhash.xxh3_64_intdigest(rows[0].tobytes()) % n_lanes[band],
                    "rows": rows.tobytes(),
                    "counts": counts.astype(np.int32).tobytes(),
                    "histories": histories[:, indices].T.tobytes(),
                }
            )
        yield pa.RecordBatch.from_pylist(records)


def _compute_band_normalizers(
    weights: Weights, unigram: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_normalizers = lru_cache(1)(partial(Normalizers, weights, unigram))
    for batch in split_batches_by_size(batches, "histories"):
        for band, records in groupby(batch.to_pylist(), itemgetter("band")):
            columns = zip(*map(itemgetter("rows", "counts", "histories"), records))
            rows, counts, histories = map(b"".join, columns)
            log_normalizers = get_normalizers(band).logs(
                np.frombuffer(histories, np.uint16).reshape(-1, 2).T
            )
            counts = np.frombuffer(counts, np.int32)
            row_sums = np.add.reduceat(
                log_normalizers, np.cumsum(counts) - counts, dtype=np.float64
            )
            yield pa.record_batch(
                {"row": np.frombuffer(rows, np.int64), "logs": row_sums}
            )


def _add_log_likelihood_gain(
    weights: Weights, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``units`` with their unnormalized log10 likelihood gain over the unigram model."""
    for batch in split_batches_by_size(batches, "units"):
        units, lengths = _unpack_units(batch["units"].to_pylist())
        histories = log_bilinear.build_histories(units, lengths, len(weights.targets))
        log_ratios = np.zeros(len(units))
        for start in range(0, len(units), log_bilinear.BATCH_TOKENS):
            chunk = slice(start, start + log_bilinear.BATCH_TOKENS)
            log_ratios[chunk] = log_bilinear.unnormalized_scores(
                weights, histories[:, chunk], units[chunk]
            )
        gains = np.add.reduceat(log_ratios, np.cumsum(lengths) - lengths) / math.log(10)
        yield batch.drop_columns("units").append_column("gain", pa.array(gains))
