"""Distributed running totals that avoid moving an entire group or table into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from farehouse.runtime import materialize_and_measure


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each named expression in ``measures``.

    Rows are evenly range-partitioned, so a large group can span several partitions. Each partition
    computes local running totals, then adds the group's total from earlier partitions as an offset.
    ``order_by`` must be unique within a group, and the measures must not be null.
    """
    partitioned_df, metrics = materialize_and_measure(
        df.withColumns(dict(measures))
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id()),
        last_range=F.max("_range"),
    )
    window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(name).over(window) for name in measures}
    )
    if not metrics["last_range"]:
        return local_totals_df.drop("_range")

    join_key = struct("_range", *group_by).alias("_place")
    prior_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *group_by)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            join_key,
            struct(
                *(F.sum(name).over(prior_window).alias(name) for name in measures)
            ).alias("_carried"),
        )
        .filter(col("_carried")[next(iter(measures))].isNotNull())
    )
    # Safe to broadcast: only one group can continue into a partition, so each has at most one offset row.
    return (
        local_totals_df.select("*", join_key)
        .join(broadcast(offsets_df), "_place", "left")
        .withColumns(
            {name: col(name) + zeroifnull(col("_carried")[name]) for name in measures}
        )
        .drop("_range", "_place", "_carried")
    )
