"""Price elasticity of demand, estimated from booked and declined offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, ln, regr_sxx, regr_sxy, sqrt, when

from farehouse.functions.fares import booking_window
from farehouse.schemas import ROUTE_CLASS

# A market's fares are treated as constant if the sum of squared log-fare deviations is below this threshold.
_MIN_SPREAD = 1e-9


def estimate_price_elasticity(
    facts: DataFrame, declined_offers: DataFrame, min_offers: int = 100
) -> DataFrame:
    """Estimate the percent change in bookings for a 1% fare increase, per route and class.

    Offers are compared only within the same season and booking window, since both affect fares
    independently. Revenue rises with the fare when ``elasticity`` is above -1 and falls when it is
    below. ``advice`` is ``raise`` or ``lower`` if the estimate is more than two standard errors from -1,
    and ``hold`` otherwise or with fewer than ``min_offers``. Elasticity is null for markets with a single
    outcome or a single fare. Declined offers are deduplicated, and incomplete ones are dropped.
    """
    offer_cols = [
        *ROUTE_CLASS,
        "seasonality",
        "days_before_departure",
        "total_fare_bdt",
    ]
    valid_declined = (
        declined_offers.select("offer_id", *offer_cols)
        .dropna()
        .distinct()
        .select(*offer_cols, lit(0))
    )
    log_fare = ln("total_fare_bdt")
    booked = col("booked")
    group_stats = (
        facts.select(*offer_cols, lit(1).alias("booked"))
        .union(valid_declined)
        .filter("total_fare_bdt > 0")
        .groupBy(
            *ROUTE_CLASS, "seasonality", booking_window(col("days_before_departure"))
        )
        .agg(
            count("*").alias("offers"),
            F.sum(booked).alias("bookings"),
            regr_sxy(booked, log_fare).alias("covariation"),
            regr_sxx(booked, log_fare).alias("spread"),
        )
    )
    offers = F.sum("offers")
    bookings = F.sum("bookings")
    conversion_rate = bookings / offers
    sum_of_squares = when(
        (F.sum("spread") > _MIN_SPREAD) & bookings.between(1, offers - 1),
        F.sum("spread"),
    )
    z_score = when(
        col("offers") >= min_offers, (col("elasticity") + 1) / col("standard_error")
    )
    return (
        group_stats.groupBy(*ROUTE_CLASS)
        .agg(
            offers.alias("offers"),
            bookings.alias("bookings"),
            (F.sum("covariation") / (sum_of_squares * conversion_rate)).alias(
                "elasticity"
            ),
            sqrt((1 - conversion_rate) / (sum_of_squares * conversion_rate)).alias(
                "standard_error"
            ),
        )
        .withColumn(
            "advice",
            when(z_score > 2, "raise").when(z_score < -2, "lower").otherwise("hold"),
        )
    )
