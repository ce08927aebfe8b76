"""Fare prediction and fare trends by booking lead time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    regr_intercept,
    regr_slope,
)

from farehouse.functions.money import ratio
from farehouse.models.price_model import PriceModel
from farehouse.operators.kpis import aggregate_fare_totals
from farehouse.runtime import broadcast_if_small, materialize
from farehouse.schemas import ROUTE_CLASS

_FARE_COLUMN = "total_fare_bdt"


def backtest_fares(facts: DataFrame, first_test_day: date) -> DataFrame:
    """Train on departures before ``first_test_day`` and predict fares for departures from that day on.

    ``baseline_fare`` is the mean training fare for the row's class and serves as the model's benchmark.
    """
    train_df = facts.filter(col("departure_date") < first_test_day)
    model = PriceModel.fit(train_df, _FARE_COLUMN, ["airline", "class", "seasonality"])

    class_totals = materialize(aggregate_fare_totals(train_df, "class"))
    overall_mean = class_totals.agg(
        ratio(F.sum("fare_sum"), F.sum("bookings"))
    ).first()[0]
    class_means = class_totals.select(
        "class", ratio("fare_sum", "bookings").alias("class_mean")
    )
    baseline = coalesce("class_mean", lit(overall_mean))
    return (
        model.with_log_price(facts.filter(col("departure_date") >= first_test_day))
        .join(broadcast_if_small(class_means), "class", "left")
        .select(
            "flight_price_id",
            col(_FARE_COLUMN).alias("actual_fare"),
            baseline.alias("baseline_fare"),
            coalesce(exp("log_price"), baseline, lit(0.0)).alias("predicted_fare"),
        )
    )


def fit_lead_price_slopes(facts: DataFrame, min_bookings: int = 20) -> DataFrame:
    """Fit a least-squares regression of ln(fare) on lead time in days, per route and class.

    ``same_day_fare`` is the fitted fare at departure; a ``daily_factor`` below 1 means booking early is cheaper.
    """
    log_fare = ln(_FARE_COLUMN)
    lead_days = col("days_before_departure")
    return (
        facts.filter(col(_FARE_COLUMN) > 0)
        .groupBy(*ROUTE_CLASS)
        .agg(
            count("*").alias("record_count"),
            exp(regr_intercept(log_fare, lead_days)).alias("same_day_fare"),
            exp(regr_slope(log_fare, lead_days)).alias("daily_factor"),
            (F.min(lead_days) < F.max(lead_days)).alias("leads_differ"),
        )
        .filter(col("leads_differ") & (col("record_count") >= min_bookings))
        .drop("leads_differ")
    )
