"""Aggregations for the four KPI tables.

Each KPI is derived from *totals*: ``bookings`` and ``fare_sum`` per key. Totals are additive, so the
same code works for a fact table scan, stored aggregates from earlier loads and streaming state.
Spark partially aggregates them before the shuffle, so a skewed airline or route adds no cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, grouping, lit, when

from farehouse.functions.fares import route_name
from farehouse.functions.money import mean_money
from farehouse.schemas import AIRLINE, MONEY, ROUTE, SEASON, TEXT, TableSpec

TOP_ROUTE_COUNT = 20
GRAINS = {"airline": AIRLINE, "season": SEASON, "route": ROUTE}

_GRAIN_COLUMNS = [column for keys in GRAINS.values() for column in keys]


def aggregate_fare_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``bookings`` and ``fare_sum`` per key. Each fact row counts as one booking."""
    return facts.groupBy(*keys).agg(*_total_aggregates())


def totals_by_grain(facts: DataFrame) -> DataFrame:
    """Aggregate totals per airline, per season and per route in one scan, labelled by ``grain``."""
    grain = coalesce(
        *(when(grouping(keys[0]) == 0, name) for name, keys in GRAINS.items())
    )
    return facts.groupingSets(list(GRAINS.values()), *_GRAIN_COLUMNS).agg(
        grain.alias("grain"), *_total_aggregates()
    )


def apply_totals_delta(
    totals: DataFrame, added_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Incrementally update a ``totals_by_grain`` result with added and removed facts."""
    negated_df = totals_by_grain(removed_df).withColumns(
        {name: -col(name) for name in ("bookings", "fare_sum")}
    )
    combined_df = totals.unionByName(totals_by_grain(added_df)).unionByName(negated_df)
    return _sum_totals(combined_df, "grain", *_GRAIN_COLUMNS).filter("bookings != 0")


def combine_totals(totals: DataFrame, grain: str) -> DataFrame:
    """Sum the totals for one grain across multiple ``totals_by_grain`` results."""
    return _sum_totals(totals.filter(col("grain") == grain), *GRAINS[grain])


def _sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("bookings").alias("bookings"), F.sum("fare_sum").alias("fare_sum")
    )


def _total_aggregates() -> list[Column]:
    return [count("*").alias("bookings"), F.sum("total_fare_bdt").alias("fare_sum")]


def mean_fare(name: str = "avg_total_fare_bdt") -> Column:
    """Return the mean fare, computed from ``fare_sum`` and ``bookings``."""
    return mean_money("fare_sum", "bookings").alias(name)


def airline_fares(airline_totals: DataFrame) -> DataFrame:
    """Return the mean fare and record count per airline."""
    return airline_totals.select(
        *AIRLINE, mean_fare(), col("bookings").alias("record_count")
    )


def airline_bookings(airline_totals: DataFrame) -> DataFrame:
    """Return the booking count per airline, used to measure market share."""
    return airline_totals.select(*AIRLINE, col("bookings").alias("booking_count"))


def season_fares(season_totals: DataFrame) -> DataFrame:
    """Return the mean fare and record count per season and peak flag."""
    return season_totals.select(
        *SEASON, mean_fare(), col("bookings").alias("record_count")
    )


def route_stats(route_totals: DataFrame) -> DataFrame:
    """Return the route name, booking count and mean fare per directed route."""
    return route_totals.select(
        *ROUTE,
        route_name(*ROUTE).alias("route_name"),
        col("bookings").alias("booking_count"),
        mean_fare(),
    )


def top_routes(route_totals: DataFrame, limit: int = TOP_ROUTE_COUNT) -> DataFrame:
    """Return the ``limit`` most booked routes, breaking ties by source, then destination, ascending."""
    return route_stats(route_totals).orderBy(desc("booking_count"), *ROUTE).limit(limit)


def compute_kpis(
    totals: DataFrame, top_route_count: int = TOP_ROUTE_COUNT
) -> dict[str, DataFrame]:
    """Compute the four KPIs from one or more ``totals_by_grain`` results, keyed by table name."""
    airline_totals = combine_totals(totals, "airline")
    return {
        "airline_fares": airline_fares(airline_totals),
        "airline_bookings": airline_bookings(airline_totals),
        "season_fares": season_fares(combine_totals(totals, "season")),
        "top_routes": top_routes(combine_totals(totals, "route"), top_route_count),
    }


def to_common_schema(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Project rows of the KPI table ``spec`` to a schema shared by all four KPIs, with two string key columns."""
    keys = [*(col(name).cast(TEXT) for name in spec.key), lit("")]
    count_col = "record_count" if "record_count" in spec.columns else "booking_count"
    fare_col = (
        col("avg_total_fare_bdt")
        if "avg_total_fare_bdt" in spec.columns
        else lit(None).cast(MONEY)
    )
    return df.select(
        lit(spec.name).alias("kpi"),
        keys[0].alias("key_1"),
        keys[1].alias("key_2"),
        col(count_col).alias("row_count"),
        fare_col.alias("avg_total_fare_bdt"),
        *extra_cols,
    )
