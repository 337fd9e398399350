"""Test resharding: min-cost flow, shard balance, slot assignment and output files."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iowarden.llm import joins
from iowarden.llm.queries import balanced_shards
from iowarden.llm.sharding import reshard
from iowarden.llm.transfers import Block, assign_blocks, min_cost_flow
from tests.llm.support import (
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    write_and_read_table,
    write_corpus,
)
from tests.support import assert_same_rows, get_parquet_mtimes, read_rows, collect_rows

fast_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)


def check_and_get_shard_sizes(rows: list[dict]) -> Counter:
    """Assert that each shard's slots are contiguous from 0 and return shard sizes in bytes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@fast_settings
@given(costs=st.lists(st.integers(0, 9), min_size=16, max_size=16))
def test_min_cost_flow_finds_optimal_matching(costs):
    network = {(i, 4 + j): (1, costs[4 * i + j]) for i in range(4) for j in range(4)}
    network |= {
        edge: (1, 0) for i in range(4) for edge in (("source", i), (4 + i, "sink"))
    }
    flow = min_cost_flow(network, "source", "sink")
    matching_costs = (
        sum(costs[4 * i + j] for i, j in enumerate(p)) for p in permutations(range(4))
    )
    assert sum(flow["source", i] for i in range(4)) == 4
    assert sum(amount * network[edge][1] for edge, amount in flow.items()) == min(
        matching_costs
    )


@fast_settings
@given(
    sizes=st.lists(st.integers(0, 9), min_size=1, max_size=6),
    capacities=st.lists(st.integers(0, 3), min_size=1, max_size=6).filter(any),
)
def test_moves_only_surplus_blocks(sizes, capacities):
    total_capacity = sum(capacities)
    blocks = [
        Block(old_shard, n, 1, 1)
        for old_shard, size in enumerate(sizes)
        for n in range(size * total_capacity)
    ]
    assignments = assign_blocks(blocks, capacities, tolerance=0)
    targets = Counter(
        {shard: capacity * sum(sizes) for shard, capacity in enumerate(capacities)}
    )
    assert Counter(assignments.values()) == targets
    surplus = sum(
        max(size * total_capacity - targets[old_shard], 0)
        for old_shard, size in enumerate(sizes)
    )
    assert (
        sum(block.old_shard != shard for block, shard in assignments.items()) == surplus
    )


def test_shards_sample_edge_case_and_empty_inputs(spark, small_dir, tmp_path):
    edge_case_rows = (
        make_edge_case_documents(generate_text(1, 100), 2_000)
        + [make_document(7, "the same row")] * 500
    )
    edge_case_dir = write_corpus(tmp_path / "odd", documents=edge_case_rows)
    empty_dir = write_corpus(tmp_path / "none")
    for data_dir in (small_dir, edge_case_dir, empty_dir):
        sharded = balanced_shards(spark, data_dir)
        expected = [
            {
                "doc_id": row["doc_id"],
                "size": len(text) + 16,
                "text_crc32": zlib.crc32(text),
            }
            for row in read_rows(data_dir, "documents")
            for text in [(row["text"] or "").encode()]
        ]
        assert_same_rows(sharded.select("doc_id", "size", "text_crc32"), expected)
        sizes = check_and_get_shard_sizes(collect_rows(sharded))
        assert sorted(sizes) == list(range(40 if expected else 0))
        assert data_dir != small_dir or max(sizes.values()) < 1.01 * min(sizes.values())


def test_only_shards_that_lose_rows_are_rewritten(spark, tmp_path):
    input_path = str(tmp_path / "old")
    output_path = tmp_path / "new"
    shard_expr = "if(id < 600, 0, if(id < 850, 1, 2)) as shard"
    df = spark.range(1_000).selectExpr("id as doc_id", "'four' as text", shard_expr)
    df.write.partitionBy("shard").parquet(input_path)
    original_mtimes = get_parquet_mtimes(Path(input_path))

    result = reshard(
        spark.read.parquet(input_path),
        str(output_path),
        [1, 1, 1, 1],
        blocks_per_shard=25,
    )
    assert (result.transfers, result.intact) == ({(0, 2): 2_000, (0, 3): 5_000}, {1, 2})
    assert check_and_get_shard_sizes(collect_rows(result.rows)) == dict.fromkeys(
        range(4), 5_000
    )
    assert sorted(row.doc_id for row in result.rows.collect()) == list(range(1_000))
    assert sorted(
        row.doc_id for row in spark.read.parquet(str(output_path)).collect()
    ) == list(range(600))
    assert get_parquet_mtimes(Path(input_path)) == original_mtimes

    noop_result = reshard(
        spark.read.parquet(input_path), str(tmp_path / "same"), [60.02, 25, 15]
    )
    assert not noop_result.transfers and not get_parquet_mtimes(tmp_path / "same")
    with pytest.raises(FileExistsError):
        reshard(spark.read.parquet(input_path), input_path, [1])


@pytest.mark.parametrize(
    "derive", [lambda df: df.where("doc_id % 3 > 0"), lambda df: df.distinct()]
)
def test_reshards_filtered_or_deduplicated_input(spark, tmp_path, monkeypatch, derive):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    documents = write_and_read_table(
        spark, tmp_path, make_documents(generate_text(n, n % 50) for n in range(900))
    )
    documents = derive(documents.withColumnRenamed("key", "row.text"))
    sharded = reshard(documents, str(tmp_path / "new"), [3, 0, 1]).rows
    sharding_columns = ("size", "shard", "slot")
    assert_same_rows(
        sharded.drop(*sharding_columns), collect_rows(documents.drop(*sharding_columns))
    )
    sizes = check_and_get_shard_sizes(collect_rows(sharded))
    assert sizes == pytest.approx(
        {0: 0.75 * sizes.total(), 2: 0.25 * sizes.total()}, rel=0.01
    )
