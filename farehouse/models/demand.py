"""Weekly booking forecasts per route."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    floor,
    get,
    least,
    lit,
    median,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from farehouse.runtime import materialize
from farehouse.schemas import ROUTE

WEEKS_PER_YEAR = 52

# Cauchy scale: a week gets half weight when it deviates from the route's weekly median by this many medians.
OUTLIER_SCALE = 3


def forecast_demand(
    facts: DataFrame, start: date, weeks: int = 12, half_life_weeks: float = 20.0
) -> DataFrame:
    """Forecast each route's bookings for ``weeks`` weeks from ``start``, using only earlier departures.

    The forecast is the route's level (an exponentially weighted mean of weekly bookings since launch)
    times the week's seasonal index. Most routes are too sparse to estimate seasonality, so the index is
    computed from raw network-wide counts. Forecasts scale linearly: multiplying every week's bookings
    by ten multiplies the forecast by ten.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    history = facts.filter(col("departure_date") < start)
    weekly_counts = materialize(
        history.groupBy(*ROUTE, (-_week_number(start)).alias("age")).count()
    )
    history_weeks, seasonal_indexes = _compute_seasonal_indexes(
        weekly_counts, weeks, decay
    )

    # A route may have launched before its first booking, so extend its age by a few average booking gaps.
    weeks_open = least(
        F.max("age") + 3 * (F.max("age") / count("*") - 1), lit(history_weeks)
    )
    return (
        weekly_counts.withColumn(
            "median", median("count").over(Window.partitionBy(*ROUTE))
        )
        .groupBy(*ROUTE)
        .agg(_robust_level(decay, weeks_open).alias("level"))
        .select("*", posexplode(lit(seasonal_indexes)).alias("week", "seasonal_index"))
        .select(
            *ROUTE,
            date_add(lit(start), 7 * col("week")).alias("week_start"),
            (col("level") * col("seasonal_index")).alias("forecast_bookings"),
        )
    )


def _robust_level(decay: float, span: Column) -> Column:
    """Build the route level aggregate: the recency-weighted share of weeks with bookings times their robust mean.

    The mean covers all such weeks and applies Cauchy weights around the median, so a one-off charter or
    duplicate load is not mistaken for sustained demand.
    """
    deviation = (col("count") / col("median") - 1) / OUTLIER_SCALE
    weight = F.pow(lit(decay), col("age")) / (1 + deviation * deviation)
    robust_mean = try_divide(F.sum(weight * col("count")), F.sum(weight))
    return _weekly_mean(lit(1), decay, weeks_ago=0, span=span) * zeroifnull(robust_mean)


def _weekly_mean(value: Column, decay: float, weeks_ago: int, span: Column) -> Column:
    """Aggregate ``value`` as an exponentially weighted mean over the ``span`` weeks that ended ``weeks_ago``."""
    weight = when(col("age") > weeks_ago, F.pow(lit(decay), col("age") - weeks_ago - 1))
    return try_divide(F.sum(weight * value) * (1 - decay), 1 - F.pow(lit(decay), span))


def _compute_seasonal_indexes(
    weekly_counts: DataFrame, weeks: int, decay: float
) -> tuple[int, list[float]]:
    """Return the history length in weeks and a seasonal index for each forecast week.

    An index is the network's bookings in the same week of the prior year divided by its prior-year level.
    If most weeks behind that level had no bookings, seasonality cannot be separated from growth and all
    indexes are 1.
    """
    prior_year_filters = [
        col("age") == WEEKS_PER_YEAR - week % WEEKS_PER_YEAR for week in range(weeks)
    ]
    span = F.max("age") - WEEKS_PER_YEAR
    history_weeks, active_week_share, level, *prior_year_bookings = weekly_counts.agg(
        F.max("age"),
        *(
            _weekly_mean(value, decay, WEEKS_PER_YEAR, span)
            for value in (lit(1), col("count"))
        ),
        *(
            F.sum(when(week_filter, col("count")).otherwise(0))
            for week_filter in prior_year_filters
        ),
    ).first()
    if (active_week_share or 0) < 0.5:
        return history_weeks or 1, [1.0] * weeks
    return history_weeks, [bookings / level for bookings in prior_year_bookings]


def backtest_demand(facts: DataFrame, start: date, weeks: int = 12) -> DataFrame:
    """Compare the forecast with actual bookings and a naive baseline that repeats the week before ``start``."""
    in_backtest_window = col("departure_date").between(
        start - timedelta(weeks=1), start + timedelta(weeks=weeks, days=-1)
    )
    week = _week_number(start)
    actuals = (
        facts.filter(in_backtest_window)
        .groupBy(*ROUTE)
        .agg(
            count_if(week == -1).alias("naive"),
            array(*(count_if(week == offset) for offset in range(weeks))).alias(
                "actual"
            ),
        )
    )
    return (
        forecast_demand(facts, start, weeks)
        .join(actuals, list(ROUTE), "left")
        .select(
            *ROUTE,
            "week_start",
            zeroifnull(get("actual", _week_number(start, "week_start"))).alias(
                "actual_bookings"
            ),
            zeroifnull("naive").alias("naive_bookings"),
            "forecast_bookings",
        )
    )


def _week_number(start: date, date_col: str = "departure_date") -> Column:
    """Return the week offset from ``start``: 0 for the first seven days, -1 for the previous seven, and so on."""
    return floor(date_diff(date_col, lit(start)) / 7).cast("int")
