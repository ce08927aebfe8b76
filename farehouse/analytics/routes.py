"""Route performance analytics: competition, revenue, directional imbalance, growth and weekly demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_add,
    when,
)

from farehouse.functions.dates import week_start
from farehouse.functions.fares import route_name
from farehouse.functions.money import mean_money, ratio
from farehouse.operators.kpis import aggregate_fare_totals, mean_fare
from farehouse.operators.periods import with_previous_period
from farehouse.operators.running import running_totals
from farehouse.runtime import materialize
from farehouse.schemas import ROUTE


def compute_route_concentration(facts: DataFrame) -> DataFrame:
    """Return each route's leading airline and Herfindahl index (the sum of squared airline market shares)."""
    total_bookings = F.sum("count")
    return (
        facts.groupBy(*ROUTE, "airline")
        .count()
        .groupBy(*ROUTE)
        .agg(
            total_bookings.alias("booking_count"),
            count("*").alias("airline_count"),
            min_by("airline", struct(-col("count"), "airline")).alias("leader"),
            (F.max("count") / total_bookings).alias("leader_share"),
            (F.sum(F.pow("count", 2)) / F.pow(total_bookings, 2)).alias(
                "concentration"
            ),
        )
    )


def rank_routes_by_revenue(facts: DataFrame) -> DataFrame:
    """Rank all routes by pre-tax revenue and compute the cumulative revenue share at each rank."""
    routes = materialize(
        facts.groupBy(*ROUTE).agg(
            route_name(*ROUTE).alias("route_name"),
            count("*").alias("booking_count"),
            mean_money(F.sum("total_fare_bdt"), count("*")).alias("avg_total_fare_bdt"),
            F.sum("base_fare_bdt").alias("revenue_bdt"),
        )
    )
    measures = {"revenue_rank": lit(1), "revenue_so_far": col("revenue_bdt")}
    return running_totals(routes, measures, [desc("revenue_bdt"), *ROUTE]).select(
        *routes.columns,
        col("revenue_rank").cast("int"),
        ratio("revenue_so_far", routes.agg(F.sum("revenue_bdt")).scalar()).alias(
            "cumulative_share"
        ),
    )


def compute_direction_imbalance(facts: DataFrame) -> DataFrame:
    """Compare bookings and fares by direction for each airport pair. Outbound departs from the lower IATA code."""
    is_outbound = col("source_iata") < col("destination_iata")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    outbound_bookings = sum_if("bookings", is_outbound)
    return_bookings = sum_if("bookings", ~is_outbound)
    return (
        aggregate_fare_totals(facts.filter("source_iata != destination_iata"), *ROUTE)
        .groupBy(least(*ROUTE).alias("airport_a"), greatest(*ROUTE).alias("airport_b"))
        .agg(
            outbound_bookings.alias("outbound_bookings"),
            return_bookings.alias("return_bookings"),
            mean_money(sum_if("fare_sum", is_outbound), outbound_bookings).alias(
                "outbound_avg_fare"
            ),
            mean_money(sum_if("fare_sum", ~is_outbound), return_bookings).alias(
                "return_avg_fare"
            ),
            (
                (outbound_bookings - return_bookings)
                / (outbound_bookings + return_bookings)
            ).alias("imbalance"),
        )
    )


def compute_yearly_growth(facts: DataFrame) -> DataFrame:
    """Compute year-over-year growth and classify each route as new, continued or discontinued.

    A year is reported only if both it and the previous year appear in the table.
    """
    yearly_totals = materialize(aggregate_fare_totals(facts, *ROUTE, "departure_year"))
    next_year = try_add("departure_year", lit(1))
    comparable_years = (
        yearly_totals.select("departure_year")
        .distinct()
        .intersect(yearly_totals.select(next_year).distinct())
    )
    status = when(col("previous_bookings") == 0, "new").when(
        col("bookings") == 0, "discontinued"
    )
    return (
        with_previous_period(yearly_totals, ROUTE, "departure_year", next_year)
        .join(comparable_years, "departure_year", "left_semi")
        .select(
            *ROUTE,
            "departure_year",
            "bookings",
            "previous_bookings",
            mean_fare("avg_fare"),
            mean_money("previous_fare_sum", "previous_bookings").alias(
                "previous_avg_fare"
            ),
            ratio("bookings", "previous_bookings").alias("booking_ratio"),
            status.otherwise("continued").alias("status"),
        )
    )


def compute_weekly_demand(facts: DataFrame) -> DataFrame:
    """Compute weekly bookings and four-week trailing metrics per route, zero-filling gaps between booked weeks."""
    route_window = Window.partitionBy(*ROUTE).orderBy("week_start")
    trailing_window = route_window.rowsBetween(-3, 0)
    fill_end_week = coalesce(
        date_sub(lead("week_start").over(route_window), 7), "week_start"
    )
    day_offsets = sequence(lit(0), date_diff(fill_end_week, "week_start"), lit(7))

    def zero_fill(col_name: str) -> Column:
        return when(col("days_later") == 0, col(col_name)).otherwise(0).alias(col_name)

    trailing_bookings = F.sum("bookings").over(trailing_window)
    return (
        aggregate_fare_totals(
            facts, *ROUTE, week_start("departure_date").alias("week_start")
        )
        .withColumn("covered", day_offsets)
        .withColumn("days_later", explode("covered"))
        .select(
            *ROUTE,
            date_add("week_start", "days_later").alias("week_start"),
            zero_fill("bookings"),
            zero_fill("fare_sum"),
        )
        .select(
            *ROUTE,
            "week_start",
            "bookings",
            trailing_bookings.alias("bookings_4w"),
            mean_money(
                F.sum("fare_sum").over(trailing_window), trailing_bookings
            ).alias("avg_fare_4w"),
        )
    )
