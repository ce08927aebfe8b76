"""Recommendations for revenue managers and network planners."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    isnotnull,
    last_day,
    lit,
    percentile,
    struct,
    when,
)

from farehouse.functions.fares import booking_window
from farehouse.functions.money import mean_money, ratio
from farehouse.operators.enrich import FACT_COLUMN_MAPPING
from farehouse.operators.joins import salted_join, with_group_totals
from farehouse.operators.running import running_totals
from farehouse.runtime import materialize
from farehouse.schemas import MONEY_TOTAL, ROUTE, ROUTE_CLASS

_SERVICE_KEY = ["airline", *ROUTE]


def recommend_prices(facts: DataFrame, min_bookings: int = 10) -> DataFrame:
    """Recommend the revenue-maximizing fare for each route, class, season and booking window.

    A customer who paid a fare would also have paid less, so bookings at or above a price are a lower
    bound on demand at that price. The recommendation is the observed fare that maximizes revenue at
    that bound, with ties going to the lower fare. ``revenue_floor`` excludes customers a lower fare would
    have attracted, so it never exceeds ``actual_revenue`` and does not predict a loss. Recommendations
    based on fewer than ``min_bookings`` are flagged as unreliable. For an even number of bookings,
    ``median_fare`` is the lower of the two middle fares.
    """
    group_cols = [*ROUTE_CLASS, "seasonality", "window_start_days"]
    price = col("price")
    demand = col("demand")
    bookings = col("count")
    bookings_by_price = (
        facts.filter(col("total_fare_bdt") > 0)
        .withColumn("window_start_days", booking_window(col("days_before_departure")))
        .groupBy(*group_cols, col("total_fare_bdt").alias("price"))
        .count()
        .transform(with_group_totals, group_cols, F.sum(bookings).alias("record_count"))
    )
    return (
        running_totals(
            bookings_by_price, {"demand": bookings}, [price.desc()], group_cols
        )
        .groupBy(*group_cols, "record_count")
        .agg(
            F.max(when(2 * demand > col("record_count"), price)).alias("median_fare"),
            F.sum(price * bookings).cast(MONEY_TOTAL).alias("actual_revenue"),
            F.max(
                struct(
                    (price * demand).cast(MONEY_TOTAL).alias("revenue"), demand, price
                )
            ).alias("best"),
        )
        .select(
            *group_cols,
            "record_count",
            "median_fare",
            "actual_revenue",
            col("best.price").alias("recommended_fare"),
            col("best.demand").alias("bookings_floor"),
            col("best.revenue").alias("revenue_floor"),
            (col("record_count") >= min_bookings).alias("is_reliable"),
        )
    )


def recommend_network_changes(
    facts: DataFrame,
    upcoming: DataFrame,
    as_of: date | None = None,
    period_days: int = 365,
    min_bookings: int = 5,
) -> DataFrame:
    """Recommend routes for each airline to ``add``, ``drop`` or ``increase`` in frequency, with supporting metrics.

    Departures in the ``period_days`` up to ``as_of`` are *recent* and are compared with the previous
    period. Other departures only establish which routes an airline has flown. ``as_of`` defaults to the
    end of the last month with at least half a typical month's bookings, making it robust to outlier dates.
    ``upcoming`` holds valid staged records, which represent the flights currently on sale.

    - ``increase``: the route has at least ``min_bookings``, is growing, and has more bookings per
      upcoming flight than the airline's average.
    - ``drop``: the route had at least ``min_bookings``, has declined by half or more, is now below the
      airline's route average, and has fewer than ``min_bookings`` on upcoming flights.
    - ``add``: the airline has never flown the route but serves both airports, and an equal split with
      the existing carriers would reach both ``min_bookings`` and the airline's route average.

    ``revenue_at_stake_bdt`` is the airline's recent revenue on the route or, for ``add``, its equal
    share of the route's recent revenue.
    """
    history = _aggregate_recent_and_previous(
        facts, as_of or _end_of_last_busy_month(facts), period_days
    )
    services = materialize(
        history.join(
            _aggregate_upcoming_bookings(upcoming), _SERVICE_KEY, "full"
        ).fillna(0)
    )
    airline_averages = services.groupBy("airline").agg(
        ratio(F.sum("recent_bookings"), count_if(col("recent_bookings") > 0)).alias(
            "usual_bookings"
        ),
        ratio(F.sum("upcoming_bookings"), F.sum("upcoming_flights")).alias(
            "usual_load"
        ),
    )
    changes = _recommend_service_changes(services, airline_averages, min_bookings)
    additions = _recommend_new_routes(services, airline_averages, min_bookings)
    return changes.unionByName(additions, allowMissingColumns=True)


def _recommend_service_changes(
    services: DataFrame, airline_averages: DataFrame, min_bookings: int
) -> DataFrame:
    recent = col("recent_bookings")
    previous = col("previous_bookings")
    bookings_per_flight = ratio("upcoming_bookings", "upcoming_flights")
    should_increase = (
        (recent >= min_bookings)
        & (recent > previous)
        & (bookings_per_flight > col("usual_load"))
    )
    should_drop = (
        (previous >= min_bookings)
        & (2 * recent <= previous)
        & coalesce(recent < col("usual_bookings"), lit(True))
        & (col("upcoming_bookings") < min_bookings)
    )
    recommendations = services.join(airline_averages, "airline").select(
        *_SERVICE_KEY,
        when(should_increase, "increase").when(should_drop, "drop").alias("action"),
        recent,
        previous,
        bookings_per_flight.alias("bookings_per_flight"),
        col("recent_revenue").cast(MONEY_TOTAL).alias("revenue_at_stake_bdt"),
    )
    return recommendations.filter(isnotnull("action"))


def _recommend_new_routes(
    services: DataFrame, airline_averages: DataFrame, min_bookings: int
) -> DataFrame:
    active_services = services.filter(col("recent_bookings") > 0)
    carriers_after_entry = count("*") + 1
    candidate_routes = (
        active_services.filter("source_iata != destination_iata")
        .groupBy(*ROUTE)
        .agg(
            (F.sum("recent_bookings") / carriers_after_entry).alias(
                "expected_bookings"
            ),
            mean_money(
                F.sum("recent_revenue"), carriers_after_entry, MONEY_TOTAL
            ).alias("revenue_at_stake_bdt"),
        )
        .filter(col("expected_bookings") >= min_bookings)
    )
    served_airports = active_services.select(
        "airline", explode(array(*ROUTE))
    ).distinct()
    return (
        salted_join(
            candidate_routes,
            served_airports.toDF("airline", "source_iata"),
            ["source_iata"],
            salt_by="destination_iata",
        )
        .join(
            served_airports.toDF("airline", "destination_iata"),
            ["airline", "destination_iata"],
            "left_semi",
        )
        .join(services, _SERVICE_KEY, "left_anti")
        .join(airline_averages, "airline")
        .filter("expected_bookings >= usual_bookings")
        .select(
            *_SERVICE_KEY,
            lit("add").alias("action"),
            "revenue_at_stake_bdt",
            "expected_bookings",
        )
    )


def _end_of_last_busy_month(facts: DataFrame) -> date | None:
    """Return the end of the last month with at least half the booking-weighted median of monthly bookings."""
    monthly_counts = materialize(
        facts.groupBy(last_day("departure_date").alias("month_end")).count()
    )
    (weighted_median,) = monthly_counts.agg(
        percentile("count", 0.5, col("count"))
    ).first()
    return (
        monthly_counts.filter(2 * col("count") >= weighted_median)
        .agg(F.max("month_end"))
        .first()[0]
    )


def _aggregate_recent_and_previous(
    facts: DataFrame, as_of: date | None, period_days: int
) -> DataFrame:
    days_ago = date_diff(lit(as_of).cast("date"), "departure_date")
    is_recent = days_ago.between(0, period_days - 1)
    return facts.groupBy(*_SERVICE_KEY).agg(
        count_if(is_recent).alias("recent_bookings"),
        count_if(days_ago.between(period_days, 2 * period_days - 1)).alias(
            "previous_bookings"
        ),
        F.sum(when(is_recent, col("total_fare_bdt"))).alias("recent_revenue"),
    )


def _aggregate_upcoming_bookings(upcoming: DataFrame) -> DataFrame:
    return (
        upcoming.withColumnsRenamed(FACT_COLUMN_MAPPING)
        .groupBy("airline", *ROUTE)
        .agg(
            count("*").alias("upcoming_bookings"),
            count_distinct("departure_date_time").alias("upcoming_flights"),
        )
    )
