"""Capacity analytics: bookings and revenue compared with seat capacity and operating cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, trunc, when

from farehouse.functions.money import ratio
from farehouse.schemas import MONEY_TOTAL, ROUTE


def compute_monthly_profitability(facts: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute margin, load factor, empty seats and bookings over capacity per airline, route and month.

    Revenue excludes tax, and flights missing a cost or a positive seat count are ignored. Seats and bookings
    are compared at daily grain. The two tables are unioned and aggregated to avoid a join.
    """
    group_keys = ["airline", *ROUTE]
    measure_cols = ["bookings", "revenue_bdt", "seats", "cost_bdt"]
    bookings, revenue, seats, cost = map(col, measure_cols)
    booking_rows = facts.selectExpr(
        *group_keys, "departure_date", "1", "base_fare_bdt", "0", "0"
    )
    capacity_rows = capacity.filter(
        "seats > 0 AND operating_cost_bdt IS NOT NULL"
    ).selectExpr(*group_keys, "departure_date", "0", "0", "seats", "operating_cost_bdt")
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    return (
        booking_rows.union(capacity_rows)
        .toDF(*group_keys, "day", *measure_cols)
        .groupBy(*group_keys, "day")
        .agg(*sum_exprs)
        .groupBy(*group_keys, trunc("day", "month").alias("month_start"))
        .agg(*sum_exprs, F.sum(least(seats, bookings)).alias("seated"))
        .withColumns(
            {
                "revenue_bdt": revenue.cast(MONEY_TOTAL),
                "cost_bdt": cost.cast(MONEY_TOTAL),
            }
        )
        .withColumns(
            {
                "margin_bdt": when(seats > 0, revenue - cost).cast(MONEY_TOTAL),
                "load_factor": ratio(bookings, seats),
                "empty_seats": seats - col("seated"),
                "uncovered_bookings": bookings - col("seated"),
            }
        )
        .drop("seated")
    )
