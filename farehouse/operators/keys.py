"""Primary key validation and upserts for tables that don't enforce key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from farehouse.runtime import materialize_and_measure


class KeyConflictError(ValueError):
    """Raised when a load violates the primary key. ``conflicts`` lists every offending key."""

    def __init__(self, conflicts: DataFrame, count: int):
        super().__init__(
            f"{count} keys are null, repeated or already stored; nothing was appended."
        )
        self.conflicts = conflicts


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with new keys inserted and matching rows replaced. Other rows are unchanged."""
    return target_df.join(updates_df, list(keys), "left_anti").unionByName(updates_df)


def filter_to_key_range(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return existing rows whose key is between the minimum and maximum incoming key.

    Ids and dated file names increase with each load, so predicate pushdown on Parquet statistics
    skips nearly all historical data before a join.
    """
    min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
    return existing_df.filter(col(key).between(min_key, max_key))


def check_primary_key(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per incoming key that is null, duplicated or already in ``existing_df``.

    Keys are aggregated before the join, so a key with millions of rows is joined as one row.
    """
    key_counts_df = incoming_df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    is_null = greatest(lit(False), *map(isnull, keys))
    return (
        key_counts_df.join(
            existing_df.select(*keys, lit(True).alias("found")), list(keys), "left"
        )
        .select(
            *keys,
            "row_count",
            is_null.alias("is_null_key"),
            (~is_null & (col("row_count") > 1)).alias("is_repeated"),
            col("found").isNotNull().alias("is_stored"),
        )
        .filter(col("is_null_key") | col("is_repeated") | col("is_stored"))
    )


def require_no_key_conflicts(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``KeyConflictError`` if appending ``incoming_df`` to ``existing_df`` would violate the primary key."""
    conflicts, metrics = materialize_and_measure(
        check_primary_key(incoming_df, existing_df, keys), keys=F.count("*")
    )
    if metrics["keys"]:
        raise KeyConflictError(conflicts, metrics["keys"])
