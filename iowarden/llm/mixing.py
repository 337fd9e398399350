"""Mix sources to target weights in token blocks, using only Spark SQL.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
Every output shard samples how many of its slots go to each source. A source's slots are numbered
across all shards, and each number is mapped through a permutation of the source's blocks that
changes every epoch. Blocks are then joined to slots on the block index.

The multinomial samples are conditioned on the per-source totals, which amounts to sampling without
replacement from a pool with one ticket per required block. Independent samples would miss the
targets of small sources and exceed the epoch limit. Only sizes and offsets are shuffled until the
tokens themselves are requested, and the result does not depend on the input partitioning.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED, hash_uniform
from iowarden.llm.joins import document_key, skew_aware_join
from iowarden.llm.words import SPACED_WORD_PATTERN, text_or_empty
from iowarden.operators.ordering import with_running_sums
from iowarden.session import get_shuffle_parallelism
from iowarden.sources.sinks import materialize

BLOCK_TOKENS = 1_024
BLOCKS_PER_SHARD = 4_096
MAX_EPOCHS = 3
SECTIONS_PER_TASK = 4
TICKETS_PER_BUNDLE = 256
PERMUTATION_ROUNDS = 40


class TrainingMix(NamedTuple):
    """A training mix, expressed as token spans. The ``document`` column is the ``document_key``."""

    # One row per input row: document, source, size, source_size, target, taken
    documents: DataFrame
    # One row per span of a block: shard, slot, offset, document, source, epoch, first_token, n_tokens
    spans: DataFrame


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``document``, ``source`` and ``size`` in tokens (0 for null text)."""
    rows = documents.select("doc_id", "text", F.col("source").cast("string"))
    size = F.size(_tokenize()).cast("bigint").alias("size")
    return materialize(rows.select(document_key(), "source", size), "sizes")


def assign_round_robin_weights(sizes: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sizes.select("source").distinct().withColumn("weight", rank % max_weight + 1)


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = SEED,
) -> TrainingMix:
    """Mix the documents from ``compute_document_sizes`` according to ``weights`` (source, weight).

    The mix contains ``budget`` times the corpus token count. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Every
    source contributes its target, rounded to whole tokens, so the last block of an epoch or of a
    source may be partial.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Rows without tokens are never sampled. Duplicate rows and rows with null IDs count as separate
    documents, and empty input returns an empty mix.
    """
    sources = materialize(
        _compute_source_targets(sizes, weights, budget, max_epochs, block_tokens),
        "sources",
    )
    packed = materialize(_add_token_offsets(sizes, sources, seed), "packed")
    slots = _assign_slots(sources, blocks_per_shard, seed)
    assigned_blocks = _assign_blocks_to_slots(
        skew_aware_join(slots, sources, "source_no"), block_tokens, seed
    )

    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_indices = F.sequence(
        _int_div(start, block_tokens), _int_div(end - 1, block_tokens)
    )
    document_blocks = packed.where(F.col("size") > 0).withColumn(
        "block", F.explode(block_indices)
    )
    block_start = F.col("block") * block_tokens
    span_start = F.greatest(start, block_start)
    spans = document_blocks.join(assigned_blocks, ["source_no", "block"]).select(
        *(
            "source_no",
            "start",
            "shard",
            "slot",
            (span_start - block_start).alias("offset"),
        ),
        *("document", "source", "epoch", (span_start - start).alias("first_token")),
        (F.least(end, block_start + F.col("length")) - span_start).alias("n_tokens"),
    )
    spans = spans.where(F.col("n_tokens") > 0)
    token_totals = spans.groupBy("source_no", "start").agg(
        F.sum("n_tokens").alias("taken")
    )
    # An empty document has the same start offset, and thus the same join key, as the next one.
    n_sampled = F.zeroifnull(F.when(F.col("size") > 0, F.col("taken"))).alias("taken")
    per_document = packed.join(token_totals, ["source_no", "start"], "left").select(
        "document", "source", "size", "source_size", "target", n_sampled
    )
    return TrainingMix(per_document, spans.drop("source_no", "start"))


def build_token_blocks(mix: TrainingMix, documents: DataFrame) -> DataFrame:
    """Return one row per block of the mix, with its shard, slot, source and ``tokens``."""
    span_struct = F.struct(
        "shard", "slot", "source", "offset", "first_token", "n_tokens"
    )
    # Salt the spans to avoid both joining a text per span and collecting all copies' spans in one row.
    salt = F.pmod(F.xxhash64("shard", "slot"), F.col("n_copies"))
    texts = documents.groupBy(document_key()).agg(
        F.first("text").alias("text"), F.count("*").alias("n_copies")
    )
    grouped_spans = (
        mix.spans.join(texts.drop("text"), "document")
        .groupBy("document", salt)
        .agg(F.collect_list(span_struct).alias("spans"))
    )

    def slice_tokens(span: Column) -> Column:
        start = (span["first_token"] + 1).cast("int")
        length = span["n_tokens"].cast("int")
        return span.withField("tokens", F.slice("tokens", start, length))

    sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return (
        grouped_spans.join(texts, "document")
        .select("spans", F.explode(F.array(_tokenize())).alias("tokens"))
        .select(F.inline(F.transform("spans", slice_tokens)))
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(sorted_spans["tokens"]).alias("tokens"))
    )


def resample_documents(
    mix: TrainingMix, documents: DataFrame, seed: int = SEED
) -> DataFrame:
    """Repeat each row of ``documents`` as many times as the mix samples it.

    Fractional counts are rounded stochastically, so texts stay whole and the sources meet their
    targets in expectation.
    """
    jittered_count = F.avg(F.try_divide("taken", "size")) + hash_uniform(
        ["key"], "copies", seed
    )
    copy_counts = (
        mix.documents.withColumn("key", F.struct("document", "source"))
        .groupBy("key")
        .agg(F.floor(jittered_count).cast("int").alias("n_copies"))
        .where(F.col("n_copies") > 0)
    )
    join_key = F.struct(document_key(), F.col("source").cast("string").alias("source"))
    return (
        documents.select(join_key.alias("key"), F.struct("*").alias("row"))
        .join(copy_counts, "key")
        .select(F.inline(F.array_repeat("row", "n_copies")))
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which supports any domain size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _tokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(SPACED_WORD_PATTERN), 0)


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_tokens: int,
) -> DataFrame:
    """Return each source's token target and ticket range. Windows span just one row per source."""
    size = F.col("source_size")
    weight = F.col("weight")
    target_tokens = F.col("wanted")
    limit = max_epochs * size
    limit_window = Window.orderBy(F.try_divide(limit, weight), "source_key")
    preceding_window = limit_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = limit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Water-filling: sources reach their limits in window order. Each row computes the tokens per
    # unit of weight assuming all preceding sources are capped; the true level is the maximum.
    capped_tokens = F.zeroifnull(
        F.sum(F.when(weight > 0, limit)).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    tokens_per_weight = F.try_divide(
        budget * F.sum(size).over(full_window) - capped_tokens, remaining_weight
    )

    def count_blocks(n_tokens: Column) -> Column:
        return _int_div(n_tokens + block_tokens - 1, block_tokens)

    epoch_size = F.greatest(size, F.lit(1))
    n_tickets = _int_div(target_tokens, epoch_size) * count_blocks(size) + count_blocks(
        target_tokens % epoch_size
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return (
        sizes.groupBy(_null_safe_source_key())
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("level", tokens_per_weight)
        .withColumn(
            "target",
            F.least(limit, weight * F.zeroifnull(F.max("level").over(full_window))),
        )
        .withColumn("wanted", F.round("target").cast("bigint"))
        .withColumns({"n_blocks": count_blocks(size), "n_tickets": n_tickets})
        .withColumn(
            "first_ticket", F.zeroifnull(F.sum("n_tickets").over(preceding_window))
        )
        .withColumn("all_tickets", F.sum("n_tickets").over(full_window))
        .withColumn("source_no", F.row_number().over(limit_window))
        .withColumn("source_name", F.col("source_key.source"))
    )


def _add_token_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each document's token offset within its source, using a partitioned running sum."""
    n_sections = SECTIONS_PER_TASK * get_shuffle_parallelism(sizes.sparkSession)
    rows = (
        skew_aware_join(
            sizes.withColumn("source_key", _null_safe_source_key()),
            sources,
            "source_key",
        )
        .select(*sizes.columns, "source_no", "source_size", "target")
        .withColumn("draw", hash_uniform(["document"], "packing", seed))
        .withColumn("section", F.floor(F.col("draw") * n_sections))
    )
    sort_key = F.struct("draw", "document")
    running_sizes = with_running_sums(
        rows, ["size"], groups=["source_no"], sections=["section"], order=sort_key
    )
    start = (F.col("running_size") - F.col("size")).alias("start")
    return running_sizes.select(
        *sizes.columns, "source_no", "source_size", "target", start
    )


def _assign_slots(sources: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Assign a source to each (shard, slot); ``turn`` is the slot's index within that source."""
    start = F.col("first_ticket")
    end = F.col("first_ticket") + F.col("n_tickets")
    range_start = F.col("bundle")
    ticket_ranges = (
        sources.where(F.col("n_tickets") > 0)
        .withColumn(
            "bundle", F.explode(F.sequence(start, end - 1, F.lit(TICKETS_PER_BUNDLE)))
        )
        .repartition(get_shuffle_parallelism(sources.sparkSession), "bundle")
    )
    tickets = F.sequence(
        range_start, F.least(range_start + TICKETS_PER_BUNDLE, end) - 1
    )
    position = F.col("place")
    slots = materialize(
        ticket_ranges.withColumn("ticket", F.explode(tickets))
        .withColumn(
            "place", permute_index(F.col("ticket"), F.col("all_tickets"), F.lit(seed))
        )
        .select(
            "source_no",
            _int_div(position, blocks_per_shard).alias("shard"),
            (position % blocks_per_shard).alias("slot"),
            F.lit(1).alias("count"),
        ),
        "slots",
    )
    numbered_slots = with_running_sums(
        slots, ["count"], groups=["source_no"], sections=["shard"], order=F.col("slot")
    )
    return numbered_slots.select(
        "source_no", "shard", "slot", (F.col("running_count") - 1).alias("turn")
    )


def _assign_blocks_to_slots(
    slots: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Assign each slot a block and the ``length`` to read. Partial blocks come last in an epoch."""
    index = F.col("index")
    n_full_blocks = F.col("n_full")
    consumed_tokens = F.col("epoch") * F.col("source_size") + index * block_tokens
    block = F.when(
        index < n_full_blocks, permute_index(index, n_full_blocks, F.col("key"))
    ).otherwise(index)
    return (
        slots.withColumn("epoch", _int_div(F.col("turn"), F.col("n_blocks")))
        .withColumn("index", F.col("turn") % F.col("n_blocks"))
        .withColumn("n_full", _int_div(F.col("source_size"), block_tokens))
        .withColumn("key", F.xxhash64(F.lit(seed), "source_name", "epoch"))
        .select(
            *("source_no", "shard", "slot", "epoch", block.alias("block")),
            F.least(F.col("wanted") - consumed_tokens, F.lit(block_tokens)).alias(
                "length"
            ),
        )
    )
