"""Detect benchmark passages in documents with a prefix-filtered set join, in pure Spark SQL.

A *window* is a sequence of consecutive words from a benchmark item, treated as a set of shingles.
A text that contains the window contains all of its shingles, so the prefix filter only needs to
join on the rarest one. Length and position filters prune occurrences where the window cannot fit,
and the remaining candidates are verified word for word.

Full texts are never shuffled. The corpus is scanned once per ``SHINGLES_PER_PASS`` benchmark
shingles, keeping only the occurrences of those shingles and their surrounding words.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.llm.joins import document_key, filter_documents, skew_aware_join
from iowarden.llm.words import PLAIN_WORD_PATTERN, extract_lowercase_words
from iowarden.sources.sinks import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATION_THRESHOLD_PERCENT = 5
# Limits the broadcast size: the number of 64-bit shingle hashes broadcast per corpus scan.
SHINGLES_PER_PASS = 2_000_000

# Sentinel shingle before each document's first word, so the same scan also lists all documents.
_DOCUMENT_START = 0


class BenchmarkOverlap(NamedTuple):
    """Benchmark matches found in the documents; ``document`` is the ``document_key``."""

    # document, n_words: one row per input row
    documents: DataFrame
    # document, item_id, start, end: one row per window occurrence, with 0-based word offsets
    spans: DataFrame


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> BenchmarkOverlap:
    """Find every occurrence of a ``benchmark`` (item_id, text) window in the full document texts.

    An item shorter than a window counts as one window. Null and empty texts have no words or
    windows, and empty inputs produce no spans. Ties in shingle frequency are broken by hash.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words), "windows")
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingles = (
        windows.withColumn("width", width)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
        )
        .withColumn("shingle", _hash_shingle_at(F.col("offset"), shingle_words))
    )
    reach = max(window_words - shingle_words, 0)
    occurrences = _find_shingle_occurrences(documents, shingles, reach)
    matches = occurrences.where(F.col("position") >= 0)
    prefixes = materialize(_select_rarest_shingles(shingles, matches), "prefixes")

    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    candidate_words = F.slice(
        "context", F.greatest(start - F.col("context_start"), F.lit(0)) + 1, "length"
    )
    spans = (
        skew_aware_join(matches, prefixes, "shingle")
        .where((start >= 0) & (end <= F.col("n_words")))
        .where(F.array_join(candidate_words, " ") == F.col("passage"))
        .select("document", "item_id", start.alias("start"), end.alias("end"))
    )
    return BenchmarkOverlap(
        occurrences.where(F.col("position") < 0).select("document", "n_words"), spans
    )


def measure_contamination(
    overlap: BenchmarkOverlap, percent: int = CONTAMINATION_THRESHOLD_PERCENT
) -> DataFrame:
    """Return document, n_words, n_hit, item_ids (sorted as strings) and contaminated per input row.

    ``n_hit`` counts the words covered by any span. A document is contaminated if it has hits and
    they make up at least ``percent`` of its words. Duplicate rows get identical results, and a null
    doc_id is treated like any other id. Benchmark rows that share an item_id count as one item; an
    item with a null id contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    hits = overlap.spans.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (
        overlap.documents.join(hits, "document", "left")
        .select(
            "document",
            n_words.cast("bigint"),
            F.zeroifnull(_count_covered_words(F.col("spans")))
            .cast("bigint")
            .alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn("contaminated", (n_hit > 0) & (100 * n_hit >= percent * n_words))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, keeping all columns."""
    report = measure_contamination(find_overlap(documents, benchmark))
    contaminated = materialize(
        report.where("contaminated").select("document"), "contaminated"
    )
    return filter_documents(documents, contaminated, "anti")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", extract_lowercase_words(PLAIN_WORD_PATTERN).alias("words")
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.where(F.size("words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "first", window_words).alias("words"))
        .distinct()
    )


def _hash_shingle_at(position: Column, max_width: int) -> Column:
    """Hash ``width`` words starting at ``position``. Collisions only add extra candidates."""
    offsets = range(max_width)
    return F.xxhash64(
        *(F.when(F.col("width") > i, F.get("words", position + i)) for i in offsets)
    )


def _find_shingle_occurrences(
    documents: DataFrame, shingles: DataFrame, reach: int
) -> DataFrame:
    """Find benchmark shingles in the documents, with ``reach`` words of context on each side.

    The result also has one ``_DOCUMENT_START`` sentinel row per document, at position -1.
    """
    n_shingles, widths = shingles.agg(
        F.count_distinct("shingle"), F.collect_set("width")
    ).first()
    widths = sorted(widths) or [1]
    position = F.col("position")
    width = F.col("width")
    context_start = F.greatest(position - reach, F.lit(0))
    # Pass the key through a generator so it is computed once per text, not once per position.
    keyed_widths = F.array(
        *(F.struct("document", F.lit(n).alias("width")) for n in widths)
    )
    last_position = F.greatest(F.size("words") - width, F.lit(-1))
    shingle = F.when(position >= 0, _hash_shingle_at(position, widths[-1]))
    corpus_shingles = (
        documents.select(
            document_key(), extract_lowercase_words(PLAIN_WORD_PATTERN).alias("words")
        )
        .select(F.inline(keyed_widths), "words")
        .withColumn("position", F.explode(F.sequence(F.lit(-1), last_position)))
        .select(
            "document",
            F.size("words").alias("n_words"),
            "position",
            shingle.when(width == widths[0], _DOCUMENT_START).alias("shingle"),
            context_start.alias("context_start"),
            F.when(
                position >= 0, F.slice("words", context_start + 1, 2 * reach + width)
            ).alias("context"),
        )
    )
    sentinel = documents.sparkSession.range(
        _DOCUMENT_START, _DOCUMENT_START + 1, numPartitions=1
    )
    lookup_keys = shingles.select("shingle").union(sentinel).distinct()
    n_passes = max(1, math.ceil(n_shingles / SHINGLES_PER_PASS))
    shards = (
        lookup_keys.where(F.pmod("shingle", F.lit(n_passes)) == n)
        for n in range(n_passes)
    )
    passes = (
        corpus_shingles.join(F.broadcast(shard), "shingle", "semi") for shard in shards
    )
    return reduce(
        DataFrame.unionByName, (materialize(matches, "places") for matches in passes)
    )


def _select_rarest_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest shingle in the corpus, dropping windows where it never occurs."""
    sort_key = F.struct(F.zeroifnull("count").alias("frequency"), "shingle", "offset")
    return (
        shingles.join(matches.groupBy("shingle").count(), "shingle", "left")
        .groupBy("item_id", "words")
        .agg(F.min(sort_key).alias("rarest"))
        .where(F.col("rarest.frequency") > 0)
        .select(
            "rarest.shingle",
            "rarest.offset",
            "item_id",
            F.size("words").alias("length"),
            F.array_join("words", " ").alias("passage"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        n_added = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["size"] + n_added).alias("size"), end.alias("end"))

    initial = F.struct(F.lit(0).alias("size"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial, merge_span)["size"]
