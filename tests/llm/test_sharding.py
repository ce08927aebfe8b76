"""Tests for sharding, compared with a sequential best-fit-decreasing reference implementation."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from farehouse.llm import avl, queries
from farehouse.llm.bins import BinPlan
from farehouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    read_document_rows,
    with_conflicting_columns,
)


def pack_bins_sequentially(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def check_and_get_shard_sizes(rows):
    """Assert that slots are contiguous and identical texts share a shard, then return each shard's size in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
        shards_by_text[row["text"] or ""].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return [sizes[shard] for shard in range(len(sizes))]


@settings(deadline=None)
@given(st.lists(st.integers(1, 25), max_size=80), st.integers(1, 40))
def test_histogram_bin_plan_matches_sequential_packing(sizes, capacity):
    plan = BinPlan(capacity).add_best_fit_decreasing(Counter(sizes))
    bins = [[] for _ in range(plan.bins)]
    for run in plan.runs:
        for item in range(run.items):
            bins[run.first_bin + item // run.per_bin].append(run.size)
    assert bins == pack_bins_sequentially(sizes, capacity)


def test_bin_plan_size_is_independent_of_item_count():
    plan = BinPlan(1000).add_best_fit_decreasing(
        {700: 10**12, 300: 10**12, 7: 142 * 10**9}
    )
    assert (plan.bins, len(plan.runs)) == (10**12 + 10**9, 3)


def test_avl_tree_stays_balanced():
    tree = None
    for item in range(2000):
        tree = avl.insert(tree, item)
    for item in range(500, 1900):
        popped, tree = avl.pop_ceiling(tree, 499.5)
        assert popped == item
    assert tree.height <= 1.45 * math.log2(600)


def test_query_produces_16_balanced_shards(spark, small_dir):
    texts = dict(read_document_rows(small_dir))
    actual = queries.balanced_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert to_multiset(
        actual, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_multiset(expected)
    sizes = check_and_get_shard_sizes(
        row.asDict() | {"text": texts[row.doc_id]} for row in actual
    )
    assert len(sizes) == 16
    assert max(sizes) <= 1.01 * sum(sizes) / 16


def test_sharding_by_capacity_matches_reference_regardless_of_partitioning(
    spark, strained_spark
):
    rows = [(doc_id, "x" * (doc_id * 37 % 300)) for doc_id in range(400)]
    single_partition_rows, multi_partition_rows = (
        assign_shards(
            make_documents_df(session, rows, num_partitions), capacity=1000
        ).collect()
        for session, num_partitions in ((spark, 1), (strained_spark, 5))
    )
    group_sizes = [
        count * (len(text) + 1)
        for text, count in Counter(text for _, text in rows).items()
    ]
    assert check_and_get_shard_sizes(single_partition_rows) == list(
        map(sum, pack_bins_sequentially(group_sizes, 1000))
    )
    assert to_multiset(single_partition_rows) == to_multiset(multi_partition_rows)


def test_oversized_groups_get_dedicated_shards_and_remaining_shards_are_balanced(
    strained_spark,
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "hot " * 50)] * 500,
        *((i, f"{i:0{i % 90}}") for i in range(100, 900)),
    ]
    actual = assign_shards(
        with_conflicting_columns(make_documents_df(strained_spark, rows), "slot"),
        shards=8,
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(rows)
    assert_conflicting_columns_preserved(actual)
    sizes = check_and_get_shard_sizes(actual)
    assert sizes[:3] == [268_890, 100_500, 70_001]
    assert len(sizes) == 8
    assert max(sizes[3:]) <= 1.01 * min(sizes[3:])


def test_shards_with_custom_group_key_are_written_in_slot_order(
    strained_spark, tmp_path
):
    df = make_documents_df(strained_spark, [(doc_id, "a") for doc_id in range(60)])
    write_shards(
        assign_shards(df, shards=2, group=expr("nullif(doc_id % 4, 0)")),
        str(tmp_path / "out"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for path in files for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row["slot"] for row in written_rows] == list(range(30))
        assert len({row["doc_id"] % 4 for row in written_rows}) == 2


def test_empty_input_returns_no_rows_and_invalid_limits_raise(spark):
    assert assign_shards(make_documents_df(spark, []), shards=16).collect() == []
    for limits in ({}, {"shards": 2, "capacity": 5}, {"shards": 0}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(make_documents_df(spark, []), **limits)
