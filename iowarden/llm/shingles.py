"""Word shingle sets as 64-bit hashes, and a global shingle ordering from rare to frequent."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from iowarden.llm.tasks import (
    SLICES_SCHEMA,
    sum_slices,
    distinct,
    vector_to_slices,
    split_batches_by_size,
)
from iowarden.llm.words import SPACED_WORD_PATTERN, split_words

# Words and shingles are counted in a fixed number of hash buckets, regardless of corpus size.
WORD_HASH_BUCKETS = 1 << 18
SHINGLE_HASH_BUCKETS = 1 << 21
# Shingles ranked below this occur at most slightly more often than a typical bucket's total count.
FIRST_FREQUENT_RANK = 1 << 60

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FrequencySketch(NamedTuple):
    """Word and shingle frequencies per hash bucket, quantized to small log-scale grades."""

    word_grades: np.ndarray
    shingle_grades: np.ndarray


class Shingles:
    """Hashed shingles of UTF-8 texts. A text with fewer than ``width`` words is one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(texts, SPACED_WORD_PATTERN)
        word_counts = np.diff(words.offsets)
        starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        self._ranges = [
            slice(start, start + count) for start, count in zip(starts, shingle_counts)
        ]
        self.words = words.hashes()[words.codes]
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(self.words, np.repeat(words.offsets[1:], width - 1), 0)
        self._columns = [padded[i : len(padded) - width + 1 + i] for i in range(width)]
        self.hashes = np.zeros(len(self._columns[0]), np.uint64)
        for column in self._columns:
            self.hashes += column
            self.hashes *= _HASH_MULTIPLIER
            self.hashes ^= self.hashes >> 32

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        return [distinct(self.hashes[text_range]) for text_range in self._ranges]

    def ranks(self, sketch: FrequencySketch) -> list[np.ndarray]:
        """Return each text's sorted shingle ranks. A shingle has the same rank in every text.

        Shingles known to be frequent sort last. The rest are ordered by their words' frequency.
        """
        word_grades = sum(
            sketch.word_grades[_hash_to_buckets(column, WORD_HASH_BUCKETS)]
            for column in self._columns
        )
        shingle_grades = sketch.shingle_grades[
            _hash_to_buckets(self.hashes, SHINGLE_HASH_BUCKETS)
        ].astype(np.uint64)
        word_grade_bits = np.minimum(word_grades, 255).astype(np.uint64) << 52
        ranks = (
            shingle_grades * FIRST_FREQUENT_RANK | word_grade_bits | self.hashes >> 12
        )
        return [distinct(ranks[text_range]) for text_range in self._ranges]


def build_frequency_sketch(texts: DataFrame, width: int) -> FrequencySketch:
    """Build a frequency sketch of the words and shingles in the UTF-8 binary column ``text``."""
    slices = texts.select("text").mapInArrow(
        partial(_count_frequencies, width), SLICES_SCHEMA
    )
    word_counts, shingle_counts = np.split(
        sum_slices(slices, WORD_HASH_BUCKETS + SHINGLE_HASH_BUCKETS),
        [WORD_HASH_BUCKETS],
    )
    # Most buckets hold only singleton shingles; a frequent shingle puts its bucket above that baseline.
    median_count = np.median(shingle_counts)
    excess = np.maximum(
        shingle_counts - median_count - 5 * np.sqrt(median_count + 1), 0
    )
    shingle_grades = np.minimum(np.ceil(np.log2(1 + excess) / 2), 15)
    return FrequencySketch(
        np.log2(1 + word_counts).astype(np.uint16), shingle_grades.astype(np.uint8)
    )


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_buckets - 1)


def _count_frequencies(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(WORD_HASH_BUCKETS + SHINGLE_HASH_BUCKETS, np.int64)
    for batch in split_batches_by_size(batches):
        shingles = Shingles(batch["text"], width)
        np.add.at(counts, _hash_to_buckets(shingles.words, WORD_HASH_BUCKETS), 1)
        np.add.at(
            counts[WORD_HASH_BUCKETS:],
            _hash_to_buckets(shingles.hashes, SHINGLE_HASH_BUCKETS),
            1,
        )
    yield vector_to_slices(counts)
