"""Exact percentiles without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, signum, sqrt

from farehouse.runtime import broadcast_if_small


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    group_by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles of ``value_col`` per group.

    For each ``percent`` p, returns the value at rank ceiling(p * n / 100); p = 0 gives the minimum.
    The result also includes the group's ``record_count`` n, and ``extra_aggs`` evaluated over the
    rows with exactly that value. The value and grouping columns must not be null.

    The first pass builds a histogram and finds the bucket (``band``) containing each target rank.
    The second counts rows per distinct value in only those buckets. Bucketing by integer square root
    bounds both the number and width of buckets by the column's data type, regardless of group size.
    """
    bucketed_df = df.withColumn(
        "band", (signum(value_col) * floor(sqrt(F.abs(value_col)))).cast("int")
    )
    bucket_window = Window.partitionBy(*group_by).orderBy("band")
    target_buckets_df = (
        bucketed_df.groupBy(*group_by, "band")
        .count()
        .withColumns(
            {
                "below": F.sum("count").over(bucket_window) - col("count"),
                "record_count": F.sum("count").over(Window.partitionBy(*group_by)),
            }
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn(
            "place", expr("greatest((percent * record_count + 99) div 100, 1) - below")
        )
        .filter(col("place").between(1, col("count")))
        .drop("count", "below")
    )
    value_window = Window.partitionBy(*group_by, "percent").orderBy(value_col)
    return (
        bucketed_df.join(broadcast_if_small(target_buckets_df), [*group_by, "band"])
        .groupBy(*group_by, "percent", "record_count", "place", value_col)
        .agg(count("*").alias("count"), *extra_aggs)
        .withColumn("reached", F.sum("count").over(value_window))
        .filter(
            (col("reached") >= col("place"))
            & (col("reached") - col("count") < col("place"))
        )
        .drop("place", "count", "reached")
    )
