"""Find the cheapest two-leg connections without a pairwise join of arrivals and departures.

Joining arrivals to departures at a hub is quadratic in the input size. Instead, time is bucketed into
blocks as long as the layover window. Each window then spans the *tail* (suffix) of one block and the
*head* (prefix) of the next, and the cheapest departure in either segment is a running minimum from the
block boundary. Each arrival therefore needs two lookups per onward destination, and a window partition
holds at most one route's departures in one block.

``depth`` is the offset from the block boundary. For an arrival, it is how far the layover window
extends into the segment; for a departure, it is the offset of the departure time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
)

from farehouse.functions.dates import wall_clock_to_micros
from farehouse.functions.fares import record_fare
from farehouse.operators.joins import salted_join
from farehouse.runtime import materialize
from farehouse.schemas import MONEY_TOTAL

_JOIN_KEYS = ["via", "class", "block"]


def find_cheapest_connections(
    valid_records: DataFrame,
    min_layover: timedelta = timedelta(hours=1),
    max_layover: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find the cheapest two-leg connection per origin, final destination, class and first-leg departure date.

    Both layover bounds are inclusive. Ties are broken by lowest first-leg ID, then lowest second-leg ID.
    """
    if max_layover <= min_layover:
        raise ValueError("max_layover must be longer than min_layover.")
    microsecond = timedelta(microseconds=1)
    block_micros = (max_layover - min_layover) // microsecond

    flights = materialize(
        valid_records.groupBy(
            "source", "destination", "class", "departure_date_time", "arrival_date_time"
        ).agg(F.min(struct(record_fare().alias("price"), "id")).alias("ticket"))
    )
    arrivals = _bucket_first_legs(flights, min_layover // microsecond, block_micros)
    departures = _bucket_second_legs(flights, block_micros)
    onward_destinations = departures.select(*_JOIN_KEYS, "final_destination").distinct()
    lookups = salted_join(
        arrivals, onward_destinations, _JOIN_KEYS, salt_by="first"
    ).filter("origin != final_destination")

    # Sort departures before lookups at the same depth so that both layover bounds are inclusive.
    running_min_window = (
        Window.partitionBy(*_JOIN_KEYS, "is_head", "final_destination")
        .orderBy("depth", isnull("second"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    connection = struct(
        (col("first.price") + col("second.price")).alias("price"),
        col("first.id").alias("first_id"),
        col("second.id").alias("second_id"),
        "via",
    )
    trip_keys = ["origin", "final_destination", "class", "travel_date"]
    return (
        lookups.unionByName(departures, allowMissingColumns=True)
        .withColumn("second", F.min("second").over(running_min_window))
        .filter(isnotnull("first") & isnotnull("second"))
        .groupBy(*trip_keys)
        .agg(F.min(connection).alias("best"))
        .select(
            *trip_keys,
            "best.first_id",
            "best.second_id",
            "best.via",
            col("best.price").cast(MONEY_TOTAL).alias("price_bdt"),
        )
    )


def _bucket_first_legs(
    flights: DataFrame, min_layover_micros: int, block_micros: int
) -> DataFrame:
    """Assign each first leg to the tail and head segments of its layover window, pruning dominated legs.

    A leg is dominated in a segment if a cheaper leg with the same origin and date has equal or greater depth.
    """
    window_start = wall_clock_to_micros(col("arrival_date_time")) + min_layover_micros
    pruning_window = (
        Window.partitionBy(*_JOIN_KEYS, "is_head", "origin", "travel_date")
        .orderBy(desc("depth"), "first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flights.select(
            col("source").alias("origin"),
            col("destination").alias("via"),
            "class",
            col("departure_date_time").cast("date").alias("travel_date"),
            col("ticket").alias("first"),
            _explode_block_segments(
                window_start, block_micros, head_is_next_block=True
            ),
        )
        .withColumn("is_best", col("first") == F.min("first").over(pruning_window))
        .filter("is_best")
        .drop("is_best")
    )


def _bucket_second_legs(flights: DataFrame, block_micros: int) -> DataFrame:
    """Assign each second leg to both the head and tail segments of its departure block."""
    return flights.select(
        col("source").alias("via"),
        col("destination").alias("final_destination"),
        "class",
        col("ticket").alias("second"),
        _explode_block_segments(
            wall_clock_to_micros(col("departure_date_time")),
            block_micros,
            head_is_next_block=False,
        ),
    )


def _explode_block_segments(
    time_micros: Column, block_micros: int, head_is_next_block: bool
) -> Column:
    offset = pmod(time_micros, lit(block_micros))

    def build_segment(is_head: bool, block_start: Column, depth: Column) -> Column:
        return struct(
            lit(is_head).alias("is_head"),
            block_start.alias("block"),
            depth.alias("depth"),
        )

    block_start = time_micros - offset
    head_block_start = block_start + block_micros if head_is_next_block else block_start
    return inline(
        array(
            build_segment(False, block_start, block_micros - offset),
            build_segment(True, head_block_start, offset),
        )
    )
