"""A precomputed cube that lets dashboards avoid scanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from farehouse.functions.money import mean_money
from farehouse.operators.kpis import aggregate_fare_totals
from farehouse.schemas import (
    INT,
    LONG,
    MONEY,
    MONEY_TOTAL,
    ROUTE,
    TEXT,
    Field,
    TableSpec,
)
from farehouse.sources.warehouse import Warehouse

FARE_CUBE = TableSpec(
    "fare_cube",
    (
        Field("airline", TEXT),
        Field("class", TEXT),
        Field("seasonality", TEXT),
        Field("departure_year", INT),
        Field("booking_count", LONG),
        Field("revenue_bdt", MONEY_TOTAL),
        Field("avg_total_fare_bdt", MONEY),
        Field("route_count", LONG),
    ),
    key=("airline", "class", "seasonality", "departure_year"),
)


def build_fare_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of fare metrics by airline, class, season and year. A null dimension means all values.

    Facts are pre-aggregated by route, so the cube expands aggregates, not raw rows, into its 16 grouping sets.
    """
    return (
        aggregate_fare_totals(facts, *FARE_CUBE.key, *ROUTE)
        .cube(*FARE_CUBE.key)
        .agg(
            F.sum("bookings").alias("booking_count"),
            F.sum("fare_sum").cast(MONEY_TOTAL).alias("revenue_bdt"),
            mean_money(F.sum("fare_sum"), F.sum("bookings")).alias(
                "avg_total_fare_bdt"
            ),
            count_distinct(*ROUTE).alias("route_count"),
        )
    )


def publish_fare_cube(warehouse: Warehouse) -> DataFrame:
    """Rebuild the cube from the current facts, overwrite the warehouse table and return the stored result."""
    table = warehouse.table(FARE_CUBE)
    table.overwrite(build_fare_cube(warehouse.facts.read()))
    return table.read()
