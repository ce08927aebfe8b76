"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, struct

from farehouse.runtime import broadcast_if_small, materialize

SALTS = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    salts: int = SALTS,
) -> DataFrame:
    """Perform a many-to-many inner join, salting each join key across ``salts`` tasks.

    Adaptive query execution (AQE) detects skew by input size, so it misses a key with few rows but
    high fan-out and may coalesce its partitions. Both sides should be pre-aggregated.
    """
    join_keys = [*on, "_salt"]
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = left.withColumn("_salt", pmod(F.hash(salt_by), lit(salts))).repartition(
        partitions, *join_keys
    )
    replicated_df = right.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return salted_df.join(replicated_df, join_keys).drop("_salt")


def with_group_totals(
    rows: DataFrame, group_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Add group aggregates to each row, using a join instead of a window to support groups of any size.

    Null keys form their own group.
    """
    keyed_df = materialize(rows).withColumn("_group", struct(*group_by))
    return keyed_df.join(
        broadcast_if_small(keyed_df.groupBy("_group").agg(*totals)), "_group"
    ).drop("_group")
