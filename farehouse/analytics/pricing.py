"""Route pricing analytics: seasonality, booking lead time, fare distributions and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from farehouse.functions.fares import booking_window, record_fare
from farehouse.functions.money import mean_money, ratio
from farehouse.operators.kpis import aggregate_fare_totals, mean_fare
from farehouse.operators.quantiles import exact_percentiles
from farehouse.runtime import broadcast_if_small
from farehouse.schemas import MONEY_TOTAL, ROUTE_CLASS

_FARE_COLUMN = "total_fare_bdt"
_BENCHMARK_PERCENTILES = {
    "min_fare": 0,
    "p25_fare": 25,
    "median_fare": 50,
    "p75_fare": 75,
    "p90_fare": 90,
    "max_fare": 100,
}


def compute_peak_premium(facts: DataFrame) -> DataFrame:
    """Compare peak and off-peak mean fares for each route and class that has both."""
    is_peak = col("is_peak_season")
    return (
        facts.groupBy(*ROUTE_CLASS)
        .agg(
            count_if(is_peak).alias("peak_bookings"),
            count_if(~is_peak).alias("offpeak_bookings"),
            F.sum(when(is_peak, col(_FARE_COLUMN))).alias("peak_sum"),
            F.sum(when(~is_peak, col(_FARE_COLUMN))).alias("offpeak_sum"),
        )
        .filter("peak_bookings > 0 AND offpeak_bookings > 0")
        .select(
            *ROUTE_CLASS,
            "peak_bookings",
            "offpeak_bookings",
            mean_money("peak_sum", "peak_bookings").alias("peak_avg_fare"),
            mean_money("offpeak_sum", "offpeak_bookings").alias("offpeak_avg_fare"),
            ratio(
                ratio("peak_sum", "peak_bookings"),
                ratio("offpeak_sum", "offpeak_bookings"),
            ).alias("peak_ratio"),
        )
    )


def find_cheapest_booking_windows(facts: DataFrame, min_bookings: int = 5) -> DataFrame:
    """Find the booking window with the lowest mean fare per route, class and peak flag.

    Only windows with at least ``min_bookings`` bookings qualify. Ties go to the window closest to departure.
    """
    market_keys = [*ROUTE_CLASS, "is_peak_season"]
    has_min_bookings = col("bookings") >= min_bookings
    candidate = when(
        has_min_bookings, struct(mean_fare("fare"), "window_start_days", "bookings")
    )
    return (
        aggregate_fare_totals(
            facts,
            *market_keys,
            booking_window(col("days_before_departure")).alias("window_start_days"),
        )
        .groupBy(*market_keys)
        .agg(
            F.min(candidate).alias("best"),
            mean_money(F.sum("fare_sum"), F.sum("bookings")).alias("overall_avg_fare"),
            count_if(has_min_bookings).alias("qualifying_windows"),
        )
        .filter(col("qualifying_windows") > 0)
        .select(
            *market_keys,
            "best.window_start_days",
            col("best.bookings").alias("window_bookings"),
            col("best.fare").alias("window_avg_fare"),
            "overall_avg_fare",
            "qualifying_windows",
        )
    )


def compute_fare_benchmarks(facts: DataFrame) -> DataFrame:
    """Compute the exact fare range, quartiles, 90th percentile and lowest-fare airline per route and class."""

    def get_value_at_percentile(percentile: int, col_name: str) -> Column:
        return F.max(when(col("percent") == percentile, col(col_name)))

    return (
        exact_percentiles(
            facts,
            _FARE_COLUMN,
            list(_BENCHMARK_PERCENTILES.values()),
            ROUTE_CLASS,
            [F.min("airline").alias("airline")],
        )
        .groupBy(*ROUTE_CLASS, "record_count")
        .agg(
            *(
                get_value_at_percentile(percentile, _FARE_COLUMN).alias(name)
                for name, percentile in _BENCHMARK_PERCENTILES.items()
            ),
            get_value_at_percentile(0, "airline").alias("lowest_fare_airline"),
        )
    )


def find_fare_outliers(
    facts: DataFrame, factor: int = 3, min_bookings: int = 10
) -> DataFrame:
    """Find fares above ``median * factor`` or below ``median / factor`` for their route and class."""
    fare = col(_FARE_COLUMN)
    median = col("median_fare")
    medians = (
        exact_percentiles(facts, _FARE_COLUMN, [50], ROUTE_CLASS)
        .filter(col("record_count") >= min_bookings)
        .select(*ROUTE_CLASS, fare.alias("median_fare"))
    )
    direction = when(fare > factor * median, "high").when(factor * fare < median, "low")
    return (
        facts.join(broadcast_if_small(medians), list(ROUTE_CLASS))
        .select(
            "flight_price_id", *ROUTE_CLASS, fare, median, direction.alias("direction")
        )
        .filter(isnotnull("direction"))
    )


def aggregate_fares_by_stops_and_channel(valid_records: DataFrame) -> DataFrame:
    """Compute mean fare, fare per flight hour and tax share by class, stopovers and sales channel."""
    fare_sum = F.sum(record_fare())
    return valid_records.groupBy("class", "stopovers", "booking_source").agg(
        count("*").alias("record_count"),
        mean_money(fare_sum, count("*"), MONEY_TOTAL).alias("avg_fare"),
        ratio(fare_sum, F.sum("duration_hrs")).alias("fare_per_hour"),
        ratio(F.sum("tax_surcharge_bdt"), fare_sum).alias("tax_share"),
    )
