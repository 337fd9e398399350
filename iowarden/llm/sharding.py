"""Reshard a stored table to new capacities while moving as few bytes as possible.

The old shards are the table's ``shard=<n>`` partitions or, without those, its files in descending
size order. Old shards beyond the new shard count are drained. Each old shard is split into blocks
of consecutive rows, which are assigned to new shards by minimum-cost flow. The plan has
``blocks_per_shard`` entries per new shard, regardless of table size. A row's shard and slot are
derived from its position in its file, so rows are never shuffled.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iowarden.llm.joins import skew_aware_join
from iowarden.llm.transfers import Block, assign_blocks
from iowarden.llm.words import text_or_empty
from iowarden.sources import storage
from iowarden.sources.sinks import materialize, write_table
from iowarden.sources.tables import create_report_df

# Bytes per row in addition to its text: an id and a length.
ROW_OVERHEAD_BYTES = 16
BLOCKS_PER_SHARD = 1_024
TOLERANCE = 0.001

_PLAN_SCHEMA = (
    "old_shard int, block_no bigint, shard int, first_slot bigint, rewritten boolean"
)


class ReshardResult(NamedTuple):
    """A resharded table and a summary of the data moved."""

    # Input columns plus size, shard and slot, read from both rewritten and unchanged files.
    rows: DataFrame
    # Bytes moved, keyed by (old shard, new shard).
    transfers: dict[tuple[int, int], int]
    # Old shards with no outgoing blocks. Their files stay in place and precede incoming rows.
    intact: set[int]


def reshard(
    documents: DataFrame,
    output: str,
    capacities: Sequence[float],
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    tolerance: float = TOLERANCE,
) -> ReshardResult:
    """Reshard so that shard i's byte size is proportional to ``capacities[i]``, within one block.

    Rows of old shards that lose a block are written to ``output/shard=<n>``; ``output`` must be
    empty or absent. Input files are never modified, and an input that is not a plain Parquet table
    is materialized first. Slots are 0-based and contiguous within each shard.

    A null or empty text counts as ``ROW_OVERHEAD_BYTES``, and texts are never split. Ids are
    ignored, so null ids and duplicate rows get no special handling. Columns named size, shard or
    slot are replaced; all others are preserved. An empty table returns no rows.
    """
    spark = documents.sparkSession
    if not any(capacities) or min(capacities) < 0:
        raise ValueError("capacities must not be negative, nor all zero")
    if storage.list_entry_names(spark, output):
        raise FileExistsError(f"{output} is not empty")
    rows, sizes = _add_file_positions(documents) or _add_file_positions(
        materialize(documents, "unsharded")
    )
    files = materialize(_assign_files_to_shards(sizes, len(capacities)), "files")
    rows_per_block = _rows_per_block(files, len(capacities), blocks_per_shard)

    def add_block_columns(df: DataFrame) -> DataFrame:
        position = F.col("first_row") + F.col("row_no")
        block_length = F.lit(rows_per_block)[F.col("old_shard")]
        return skew_aware_join(df, files, "file", count="n_rows").withColumns(
            {
                "block_no": F.call_function("div", position, block_length),
                "offset": position % block_length,
            }
        )

    block_stats = (
        add_block_columns(sizes)
        .groupBy("old_shard", "block_no")
        .agg(F.count("*"), F.sum("size"))
    )
    assignments = assign_blocks(
        [Block(*row) for row in block_stats.collect()], capacities, tolerance
    )
    transfers = Counter()
    for block, shard in assignments.items():
        if shard != block.old_shard:
            transfers[block.old_shard, shard] += block.n_bytes
    intact_shards = {block.old_shard for block in assignments} - {
        old_shard for old_shard, _ in transfers
    }

    plan = F.broadcast(
        create_report_df(
            spark, _build_shard_plan(assignments, intact_shards), _PLAN_SCHEMA
        )
    )
    assigned_rows = add_block_columns(rows).join(plan, ["old_shard", "block_no"])
    columns = (
        "row.*",
        "size",
        "shard",
        (F.col("first_slot") + F.col("offset")).alias("slot"),
    )
    result = write_table(
        assigned_rows.where("rewritten").select(*columns), output, ["shard"]
    )
    if intact_shards:
        result = result.unionByName(
            assigned_rows.where(~F.col("rewritten")).select(*columns)
        )
    return ReshardResult(result, dict(transfers), intact_shards)


def _add_file_positions(documents: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Return the rows with file, row_no and size, and a materialized table of just those columns.

    Return None unless the input consists of complete Parquet files.
    """
    base_df = documents.drop("size", "shard", "slot")
    size = F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    try:
        metadata = base_df.metadataColumn("_metadata")
        rows = base_df.select(
            F.struct("*").alias("row"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row_no"),
            size.alias("size"),
        )
    except AnalysisException:
        return None
    sizes = materialize(rows.drop("row"), "sizes")
    n_rows = F.count("*")
    is_complete = (F.count_distinct("row_no") == n_rows) & (
        F.max("row_no") + 1 == n_rows
    )
    partial_files = (
        sizes.groupBy("file")
        .agg(is_complete.alias("is_whole"))
        .where(~F.col("is_whole"))
    )
    return (rows, sizes) if partial_files.isEmpty() else None


def _assign_files_to_shards(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return each file's old shard and row offset in it, treating all drained shards as one."""
    shard_from_path = F.regexp_extract("file", r"/shard=(\d+)/[^/]+$", 1).try_cast(
        "int"
    )
    size_rank = F.row_number().over(Window.orderBy(F.desc("n_bytes"), "file")) - 1
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("old_shard").orderBy("file")
    )
    return (
        sizes.groupBy("file")
        .agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
        .withColumn(
            "old_shard",
            F.least(F.coalesce(shard_from_path, size_rank), F.lit(n_shards)),
        )
        .withColumn("first_row", cumulative_rows - F.col("n_rows"))
    )


def _rows_per_block(
    files: DataFrame, n_shards: int, blocks_per_shard: int
) -> list[int]:
    totals = files.groupBy("old_shard").agg(F.sum("n_rows"), F.sum("n_bytes")).collect()
    block_bytes = sum(n_bytes for _, _, n_bytes in totals) / (
        n_shards * blocks_per_shard
    )
    block_lengths = {
        shard: math.ceil(n_rows * block_bytes / n_bytes)
        for shard, n_rows, n_bytes in totals
    }
    return [block_lengths.get(shard, 1) for shard in range(n_shards + 1)]


def _build_shard_plan(
    assignments: Mapping[Block, int], intact_shards: set[int]
) -> list[dict]:
    """Build the plan rows. Unmoved blocks come first, so intact shards keep their slots."""
    plan, next_slot = [], Counter()
    for block in sorted(
        assignments, key=lambda block: (assignments[block] != block.old_shard, block)
    ):
        shard = assignments[block]
        destination = {"shard": shard, "first_slot": next_slot[shard]}
        plan.append(
            block._asdict()
            | destination
            | {"rewritten": block.old_shard not in intact_shards}
        )
        next_slot[shard] += block.n_rows
    return plan
