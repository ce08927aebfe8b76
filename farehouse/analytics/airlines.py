"""Airline analytics: price comparisons, market share, KPI history and fleet requirements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lead,
    lit,
    min_by,
    posexplode,
    rank,
    sequence,
    struct,
    trunc,
    when,
)

from farehouse.functions.dates import utc_date
from farehouse.functions.money import mean_money, ratio
from farehouse.operators.joins import salted_join
from farehouse.operators.kpis import aggregate_fare_totals, mean_fare
from farehouse.operators.periods import with_previous_period
from farehouse.operators.running import running_totals
from farehouse.runtime import materialize
from farehouse.schemas import ROUTE_CLASS


def compute_price_index(facts: DataFrame, budget_threshold: float = 0.85) -> DataFrame:
    """Compute the ratio of each airline's fares to competitor fares for the same routes, classes and seasons."""
    market_keys = [*ROUTE_CLASS, "seasonality"]

    def sum_over_competitors(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy(*market_keys)) - col(col_name)

    has_benchmark = isnotnull("benchmark")
    return (
        aggregate_fare_totals(facts, *market_keys, "airline")
        .withColumn(
            "benchmark",
            ratio(sum_over_competitors("fare_sum"), sum_over_competitors("bookings")),
        )
        .groupBy("airline")
        .agg(
            F.sum("bookings").alias("record_count"),
            F.sum(when(has_benchmark, col("bookings")).otherwise(0)).alias(
                "compared_rows"
            ),
            ratio(
                F.sum(when(has_benchmark, col("fare_sum"))),
                F.sum(col("bookings") * col("benchmark")),
            ).alias("price_index"),
        )
        .withColumn(
            "is_budget", coalesce(col("price_index") < budget_threshold, lit(False))
        )
    )


def compare_airline_fares(facts: DataFrame) -> DataFrame:
    """Count the markets (route and class) each airline pair shares, and those where each airline is cheaper.

    Bookings are aggregated to one row per airline and market before the self-join. Salting spreads skewed
    markets across tasks, and partial aggregation avoids shuffling the joined rows.
    """
    market_fares = aggregate_fare_totals(facts, *ROUTE_CLASS, "airline").select(
        *ROUTE_CLASS, "airline", "bookings", mean_fare("price")
    )
    fares_a, fares_b = (
        market_fares.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("airline", "bookings", "price")}
        )
        for side in "ab"
    )
    return (
        salted_join(fares_a, fares_b, ROUTE_CLASS, salt_by="airline_a")
        .filter("airline_a < airline_b")
        .groupBy("airline_a", "airline_b")
        .agg(
            count("*").alias("shared_markets"),
            count_if(col("price_a") < col("price_b")).alias("a_cheaper"),
            count_if(col("price_b") < col("price_a")).alias("b_cheaper"),
            count_if(col("price_a") == col("price_b")).alias("equal_price"),
            F.sum("bookings_a").alias("a_bookings"),
            F.sum("bookings_b").alias("b_bookings"),
        )
    )


def compute_monthly_market_share(facts: DataFrame) -> DataFrame:
    """Compute booking and revenue share, rank and prior-month booking share per airline and departure month."""
    monthly_totals = aggregate_fare_totals(
        facts, "airline", trunc("departure_date", "month").alias("month_start")
    )
    month_window = Window.partitionBy("month_start")

    def compute_share(col_name: str) -> Column:
        return ratio(col_name, F.sum(col_name).over(month_window))

    return (
        with_previous_period(
            monthly_totals, ["airline"], "month_start", add_months("month_start", 1)
        )
        .select(
            "airline",
            "month_start",
            col("bookings").alias("booking_count"),
            compute_share("bookings").alias("booking_share"),
            compute_share("fare_sum").alias("revenue_share"),
            rank().over(month_window.orderBy(desc("bookings"))).alias("share_rank"),
            compute_share("previous_bookings").alias("previous_share"),
        )
        .filter(col("booking_count") > 0)
    )


def compute_fare_kpi_history(facts: DataFrame) -> DataFrame:
    """Reconstruct the airline fare KPI as of the end of each UTC day on which data was loaded.

    Load days are numbered, and each airline's cumulative totals are forward-filled until its next load.
    """
    timestamped_facts = facts.filter(isnotnull("ingestion_timestamp"))
    daily_totals = materialize(
        aggregate_fare_totals(
            timestamped_facts,
            "airline",
            utc_date("ingestion_timestamp").alias("load_day"),
        )
    )
    load_days = running_totals(
        daily_totals.select("load_day").distinct(), {"day_no": lit(1)}, ["load_day"]
    )
    airline_window = Window.partitionBy("airline").orderBy("day_no")
    fill_end_day = coalesce(
        lead("day_no").over(airline_window) - 1, lit(load_days.count())
    )
    return (
        daily_totals.join(load_days, "load_day")
        .select(
            "airline",
            "bookings",
            F.sum("bookings").over(airline_window).alias("record_count"),
            F.sum("fare_sum").over(airline_window).alias("fares_so_far"),
            sequence("day_no", fill_end_day).alias("shown_on"),
        )
        .select("*", posexplode("shown_on").alias("days_since", "day_no"))
        .join(load_days, "day_no")
        .select(
            "airline",
            "load_day",
            when(col("days_since") == 0, col("bookings"))
            .otherwise(0)
            .alias("new_records"),
            "record_count",
            mean_money("fares_so_far", "record_count").alias("avg_total_fare_bdt"),
        )
    )


def compute_peak_concurrent_flights(valid_records: DataFrame) -> DataFrame:
    """Compute each airline's peak number of concurrent flights and when that peak first occurs.

    Departures and arrivals are netted per timestamp, so a simultaneous arrival and departure do not overlap.
    """
    time_cols = ["departure_date_time", "arrival_date_time"]
    event_counts = (
        valid_records.select("airline", "source", "destination", *time_cols)
        .distinct()
        .select("airline", posexplode(array(*time_cols)).alias("arrivals", "moment"))
        .groupBy("airline", "moment")
        .agg(
            F.sum(1 - col("arrivals")).alias("departures"),
            F.sum("arrivals").alias("arrivals"),
        )
    )
    return (
        running_totals(
            event_counts,
            {"airborne": col("departures") - col("arrivals")},
            ["moment"],
            ["airline"],
        )
        .groupBy("airline")
        .agg(
            F.sum("departures").alias("flight_count"),
            F.max("airborne").alias("peak_flights"),
            min_by("moment", struct(-col("airborne"), "moment")).alias("peak_at"),
        )
    )
