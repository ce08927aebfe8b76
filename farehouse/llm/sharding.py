"""Sharding by best-fit-decreasing bin packing, which keeps each group of rows in one shard."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
)

from farehouse.llm.bins import BinPlan, assign_bins, compute_size_histogram
from farehouse.llm.frames import add_group_row_number, store, encode_utf8

_SIGNIFICANT_BITS = 11
_CAPACITY_STEPS = 4096


def text_size() -> Column:
    """Return a document's size in a shard: its text length in bytes, plus one for a separator."""
    return length(encode_utf8()).cast("long") + 1


def text_group_key() -> Column:
    """Return the SHA-256 of the text as a grouping key. Null and empty texts share a key."""
    return unhex(sha2(encode_utf8(), 256))


def assign_shards(
    documents: DataFrame,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Pass either ``capacity``, to pack rows into few shards of at most that size, or ``shards``, to use
    the smallest capacity that fits that many shards, giving nearly equal sizes. Rows with the same
    ``group`` (by default, identical texts) get consecutive slots in one shard, ordered by id. A group
    larger than the capacity gets its own shard. With very few groups, the last shards stay empty.

    A null group is treated like any other, a null ``size`` counts as zero, and a group's size is at least 1.
    Duplicate rows each get a slot. The result is independent of the input partitioning.

    Only a histogram of group sizes is collected to the driver. Sizes above 2,048 are rounded up by
    less than 0.1%, which bounds the histogram at 56,000 entries regardless of the number of groups.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a number of shards or their capacity, and make it positive."
        )
    rows = store(
        documents.select(
            struct((text_group_key() if group is None else group).alias("value")).alias(
                "group"
            ),
            (text_size() if size is None else size).cast("long").alias("size"),
            "doc_id",
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("row"),
        )
    )
    groups = store(
        rows.groupBy("group").agg(
            _round_up_size(greatest(F.sum("size"), lit(1))).alias("size")
        )
    )
    histogram = compute_size_histogram(groups)
    plan = (
        BinPlan(capacity).add_best_fit_decreasing(histogram)
        if capacity
        else _find_min_capacity_plan(histogram, shards)
    )
    assignments = store(
        assign_bins(groups, plan, ["group"]).select(
            "group", col("bin").cast("int").alias("shard")
        )
    )
    numbered_rows = add_group_row_number(
        rows.join(assignments, "group"), "shard", ["group", "doc_id", "serial"], "slot"
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered_rows.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard. ``path`` must not exist.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - _SIGNIFICANT_BITS, lit(0))
    return size + pmod(-size, F.pow(lit(2), dropped_bits).cast("long"))


def _find_min_capacity_plan(histogram: Mapping[int, int], shards: int) -> BinPlan:
    """Find a plan with at most ``shards`` bins by exponential search from the ideal capacity, then binary search."""
    lower_bound = _ideal_capacity(histogram, shards) - 1
    step = tolerance = max(1, lower_bound // _CAPACITY_STEPS)
    while (
        best := BinPlan(lower_bound + step).add_best_fit_decreasing(histogram)
    ).bins > shards:
        lower_bound, step = best.capacity, 2 * step
    while best.capacity - lower_bound > tolerance:
        candidate = BinPlan((lower_bound + best.capacity) // 2).add_best_fit_decreasing(
            histogram
        )
        if candidate.bins > shards:
            lower_bound = candidate.capacity
        else:
            best = candidate
    return best


def _ideal_capacity(histogram: Mapping[int, int], shards: int) -> int:
    """Return the mean size of the remaining shards once every group above that mean has its own shard."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return max(1, -(-total // shards))
