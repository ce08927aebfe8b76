"""Approximate aggregations using sketches whose size is bounded regardless of input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from farehouse.functions.money import from_cents, to_cents
from farehouse.schemas import BYTES, LONG, ROUTE, ROUTE_CLASS, TEXT, Field, TableSpec

SERVICE_SKETCHES = TableSpec(
    "service_sketches",
    (
        Field("airline", TEXT),
        Field("batch_id", TEXT),
        Field("record_count", LONG),
        Field("services", BYTES),
    ),
    key=("airline", "batch_id"),
)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Merge per-task sketches into this many buckets first, so that no single task has to merge them all.
_MERGE_BUCKETS = 256


def estimate_fare_percentiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate fare percentiles per airline and class.

    Each estimate is an observed fare whose rank is within ``rank_error`` of the requested percentile.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        to_cents("total_fare_bdt"), quantiles, math.ceil(1 / rank_error)
    )
    return (
        facts.groupBy("airline", "class")
        .agg(count("*").alias("record_count"), estimates.alias("estimates"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "percentile_no", "cents"
            ),
        )
        .select(
            "airline",
            "class",
            "percentile_no",
            "record_count",
            from_cents("cents").alias("fare"),
        )
    )


def build_service_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of booked services (airline, route and date) for each airline and batch."""
    service_hash = xxhash64("airline", *ROUTE, "departure_date")
    return facts.groupBy(*SERVICE_SKETCHES.key).agg(
        count("*").alias("record_count"),
        hll_sketch_agg(service_hash, _REGISTER_BITS).alias("services"),
    )


def estimate_distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per airline from the output of ``build_service_sketches``.

    The grand total row has a null airline. Merging sketches does not double-count services, so a new
    batch only requires appending its own sketches.
    """
    agg_exprs = [
        zeroifnull(F.sum("record_count")).alias("record_count"),
        count_distinct(struct("batch_id")).alias("batch_count"),
        hll_sketch_estimate(hll_union_agg("services")).alias("services_estimate"),
    ]
    return (
        sketches.groupBy("airline")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def find_frequent_markets(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find combinations of airline, route and class with at least ``min_share`` of all bookings.

    Frequent-items sketches are built in a single pass, and only the sketches are shuffled. The error in
    each share is below ``min_share / 4``, so the threshold is set to ``0.75 * min_share``. False positives
    are possible, but none has a share below ``min_share / 2``.
    """
    markets = facts.select("airline", *ROUTE_CLASS)
    max_items_tracked = math.ceil(24 / min_share)
    return (
        markets.select(
            to_json(struct("*")).alias("market"),
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            expr(
                f"approx_top_k(market, {max_items_tracked}, {max_items_tracked})"
            ).alias("frequent")
        )
        .select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("bookings_estimate"))
        .filter(
            col("bookings_estimate")
            >= 0.75 * min_share * facts.agg(count("*")).scalar()
        )
        .select(from_json("item", markets.schema).alias("market"), "bookings_estimate")
        .select("market.*", "bookings_estimate")
    )
