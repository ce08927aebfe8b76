"""Detect duplicate facts that a rerun loaded under new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, xxhash64

from farehouse.runtime import broadcast_if_small, materialize
from farehouse.schemas import FACT_CONTENT


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return facts duplicated from an earlier batch, with the original's ``kept_id`` and ``kept_batch_id``.

    The batch with the lowest fact id is the original. Identical facts within it are separate bookings and are kept.

    Most facts are unique and are filtered out by shuffling only 8-byte hashes. The remaining candidates are
    compared by value, using an aggregate instead of a window to scale to any number of duplicates.
    """
    hashed_df = facts.withColumn("content_hash", xxhash64(*FACT_CONTENT))
    duplicate_hashes_df = (
        hashed_df.groupBy("content_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates_df = materialize(
        hashed_df.join(
            broadcast_if_small(duplicate_hashes_df), "content_hash", "left_semi"
        )
    )
    dedup_keys = ["content_hash", *FACT_CONTENT]
    originals_df = candidates_df.groupBy(*dedup_keys).agg(
        F.min("flight_price_id").alias("kept_id"),
        min_by("batch_id", "flight_price_id").alias("kept_batch_id"),
    )
    return (
        candidates_df.join(broadcast_if_small(originals_df), dedup_keys)
        .filter(~col("batch_id").eqNullSafe(col("kept_batch_id")))
        .select("flight_price_id", "batch_id", "kept_id", "kept_batch_id")
    )
