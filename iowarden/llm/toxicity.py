"""Toxicity scoring with a chain of linear classifiers.

Each classifier in the chain is a logistic regression model for one category. Its features are a
text's hashed words and word stems, the text length, and the probabilities predicted by earlier
classifiers. Training uses out-of-fold probabilities, so each classifier relies on them only as far
as they generalize to unseen texts. The chain is fitted on a bounded sample of labelled documents
and applied in a single map pass.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED, hash_uniform
from iowarden.llm.sparse_logistic import (
    SparseExamples,
    Logistic,
    select_features,
    fit_logistic,
)
from iowarden.llm.tasks import (
    distinct,
    limit_arrow_batch_size,
    allocate_scratch_array,
    split_batches_by_size,
)
from iowarden.llm.words import PLAIN_WORD_PATTERN, split_words, to_utf8_bytes
from iowarden.session import ensure_parallelism
from iowarden.sources.sinks import materialize

# Size limits for the training sample.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 64 << 20
N_FOLDS = 3
FEATURE_BITS = 22
# Hash each whole word and its byte prefixes, so that inflected forms share features.
STEM_BYTES = (None, 4, 5, 6)
# Scales the log length to roughly the same range as the probability features.
LOG_LENGTH_UNIT = 4
THRESHOLD = 0.5

_FEATURES_SCHEMA = "targets array<int>, fold bigint, length double, features array<int>"
_PACKED_SCHEMA = "targets array<int>, fold bigint, length double, codes binary"
_EXAMPLES_PER_BATCH = 512


class ClassifierChain(NamedTuple):
    """Categories in prediction order, with one model per category."""

    categories: tuple[str, ...]
    links: tuple[Logistic, ...]

    def predict(self, examples: SparseExamples) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        for model in self.links:
            examples = examples.with_input(model.predict(examples))
        return examples.inputs[:, -len(self.links) :]


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = SEED,
) -> ClassifierChain:
    """Fit a classifier for each 0/1 ``categories`` column of ``labels``, joined on doc_id.

    Documents are sampled by a hash of their id, up to ``max_examples`` untruncated texts and
    ``max_bytes`` in total. Identical texts are deduplicated, keeping the smallest labelled id. A
    null label excludes a text from that classifier only, and conflicting labels resolve to 1. Rows
    with a null id are ignored. A category with no positive examples (for instance, when the input
    tables are empty) is never predicted.
    """
    limit_arrow_batch_size(documents.sparkSession)
    # No classifier consumes the last category's probabilities, so it needs no out-of-fold models.
    model_specs = [
        (category_idx, holdout_fold)
        for category_idx in range(len(categories))
        for holdout_fold in (
            None,
            *range(N_FOLDS if category_idx < len(categories) - 1 else 0),
        )
    ]
    fold = F.col("fold")
    targets = (
        F.when(~fold.eqNullSafe(holdout_fold), F.col("labels")[category_idx])
        for category_idx, holdout_fold in model_specs
    )
    sample = sample_training_data(
        documents, labels, categories, max_examples, max_bytes, seed
    )
    sample = sample.select("text", fold, F.array(*targets).alias("targets"))
    featurized = materialize(
        sample.mapInArrow(_featurize, _FEATURES_SCHEMA), "examples"
    )
    selections = select_features(featurized, len(model_specs))
    vocabulary = distinct(
        np.concatenate([selection.features for selection in selections])
    )
    examples, target_matrix, folds = _collect_examples(
        featurized, vocabulary, len(model_specs)
    )

    classifiers = []
    out_of_fold = np.zeros(len(folds))
    for (_, holdout_fold), selection, model_targets in zip(
        model_specs, selections, target_matrix.T
    ):
        indexed_selection = selection._replace(
            features=np.searchsorted(vocabulary, selection.features)
        )
        model = fit_logistic(examples, model_targets, indexed_selection)
        if holdout_fold is None:
            classifiers.append(model._replace(features=vocabulary[model.features]))
        else:
            out_of_fold[folds == holdout_fold] = model.predict(examples)[
                folds == holdout_fold
            ]
        if holdout_fold == N_FOLDS - 1:
            examples = examples.with_input(out_of_fold)
    return ClassifierChain(tuple(categories), tuple(classifiers))


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = SEED,
) -> DataFrame:
    """Return the training sample for ``fit_chain``: UTF-8 texts with ``labels`` and ``fold``."""
    label_array = F.array(*(F.col(name).cast("int") for name in categories)).alias(
        "labels"
    )
    max_labels = F.array(
        *(F.max(F.col("labels")[i]) for i in range(len(categories)))
    ).alias("labels")
    sample_order = hash_uniform(["doc_id"], "toxicity", seed)
    join_keys = ["doc_id", "text_hash"]
    texts = documents.select("doc_id", to_utf8_bytes()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    # Deduplicate before sampling so that duplicates do not displace other texts from the sample.
    sampled_labels = materialize(
        texts.select(*join_keys, F.length("text").alias("n_bytes"))
        .join(
            labels.select("doc_id", label_array).groupBy("doc_id").agg(max_labels),
            "doc_id",
        )
        .groupBy("text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            max_labels,
        )
        .where(F.col("n_bytes") <= max_bytes)
        .orderBy(sample_order, *join_keys)
        .limit(max_examples)
        .withColumn(
            "so_far", F.sum("n_bytes").over(Window.orderBy(sample_order, *join_keys))
        )
        .where(F.col("so_far") <= max_bytes),
        "drawn",
    )
    sample = materialize(
        texts.join(F.broadcast(sampled_labels), join_keys), "labelled"
    ).dropDuplicates(join_keys)
    return sample.select(
        "text", "labels", F.pmod("text_hash", F.lit(N_FOLDS)).alias("fold")
    )


def with_probabilities(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score the full ``text`` and add or replace a ``p_<category>`` column for each category.

    Null and empty texts are both scored as a text with no words. Identical texts get identical
    scores regardless of their ids.
    """
    output_cols = [f"p_{category}" for category in chain.categories]
    scored = _score_rows(documents.drop(*output_cols), chain)
    return scored.select(
        "row.*", *(F.col("p")[i].alias(name) for i, name in enumerate(output_cols))
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose ``category`` probability exceeds ``threshold``, preserving all columns."""
    probability = F.col("p")[chain.categories.index(category)]
    return _score_rows(documents, chain).where(probability <= threshold).select("row.*")


def extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseExamples:
    """Extract hashed features from UTF-8 encoded texts, optionally filtered by ``feature_mask``."""
    words = split_words(texts, PLAIN_WORD_PATTERN)
    rows = words.text_numbers() << FEATURE_BITS
    packed_pairs = []
    for n_bytes in STEM_BYTES:
        features = (words.hashes(n_bytes) >> 64 - FEATURE_BITS).astype(np.int64)
        keep = (
            slice(None) if feature_mask is None else feature_mask[features][words.codes]
        )
        packed_pairs.append(rows[keep] | features[words.codes[keep]])
    rows, features = np.divmod(
        distinct(np.concatenate(packed_pairs)), 1 << FEATURE_BITS
    )
    counts = np.bincount(rows, minlength=len(texts))
    lengths = np.log1p(np.diff(words.offsets)) / LOG_LENGTH_UNIT
    return SparseExamples(features.astype(np.int32), counts, lengths[:, None])


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        yield _examples_to_arrow(batch, extract_features(batch["text"]))


def _collect_examples(
    featurized: DataFrame, vocabulary: np.ndarray, n_models: int
) -> tuple[SparseExamples, np.ndarray, np.ndarray]:
    """Collect examples, targets and folds, with features encoded as ``vocabulary`` indices.

    Packed rows are fetched one partition at a time, so the driver holds only a single compact copy
    of the sample.
    """
    code_dtype = np.min_scalar_type(len(vocabulary))
    packed = featurized.mapInArrow(
        partial(_pack_examples, vocabulary, code_dtype), _PACKED_SCHEMA
    )
    [max_codes] = featurized.agg(F.zeroifnull(F.sum(F.size("features")))).first()
    codes = allocate_scratch_array(max_codes, code_dtype)
    offset = 0
    metadata_buffer = bytearray()
    for targets, fold, length, packed_codes in packed.toLocalIterator():
        count = len(packed_codes) // code_dtype.itemsize
        codes[offset : offset + count] = np.frombuffer(packed_codes, code_dtype)
        offset += count
        metadata_buffer += np.array([count, length, fold, *targets], float).tobytes()
    metadata = np.frombuffer(metadata_buffer).reshape(-1, 3 + n_models)
    examples = SparseExamples(
        codes[:offset], metadata[:, 0].astype(np.int64), metadata[:, 1:2]
    )
    return examples, metadata[:, 3:], metadata[:, 2]


def _pack_examples(
    vocabulary: np.ndarray, code: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode features as packed ``vocabulary`` indices, dropping out-of-vocabulary features."""
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
            chunk = batch.slice(start, _EXAMPLES_PER_BATCH)
            rows, vocab_indices = _examples_from_arrow(chunk).find(vocabulary)
            parts = np.split(
                vocab_indices.astype(code),
                np.searchsorted(rows, np.arange(1, len(chunk))),
            )
            codes = pa.array([part.tobytes() for part in parts], pa.binary())
            yield chunk.drop_columns("features").append_column("codes", codes)


def _examples_to_arrow(
    batch: pa.RecordBatch, examples: SparseExamples
) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum(examples.counts)]).astype(np.int32)
    return (
        batch.select(["targets", "fold"])
        .append_column("length", pa.array(examples.inputs[:, 0]))
        .append_column("features", pa.ListArray.from_arrays(offsets, examples.features))
    )


def _examples_from_arrow(columns: pa.RecordBatch) -> SparseExamples:
    features = columns["features"]
    lengths = columns["length"].to_numpy()[:, None]
    return SparseExamples(
        features.flatten().to_numpy(), features.value_lengths().to_numpy(), lengths
    )


def _score_rows(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its probability array ``p``."""

    @F.arrow_udf("array<double>")
    def predict_probabilities(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_mask = np.zeros(1 << FEATURE_BITS, bool)
        feature_mask[np.concatenate([model.features for model in chain.links])] = True
        for batch in split_batches_by_size(
            pa.record_batch({"text": texts}) for texts in columns
        ):
            probabilities = chain.predict(extract_features(batch["text"], feature_mask))
            yield pa.array(probabilities.tolist(), pa.list_(pa.float64()))

    limit_arrow_batch_size(documents.sparkSession)
    rows = ensure_parallelism(documents)
    return rows.select(
        F.struct("*").alias("row"), predict_probabilities(to_utf8_bytes()).alias("p")
    )
