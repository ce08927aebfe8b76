"""Named queries that run the models and recommendations on a dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import advice, cabins, demand, elasticity, fares, segments
from farehouse.operators.rules import get_valid_records
from farehouse.sources.datasets import read_table


def fare_prediction(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on earlier departures and return the actual, baseline and predicted fare for each later one."""
    return fares.backtest_fares(
        read_table(spark, data_dir, "fare_facts"), first_test_day
    )


def booking_lead_price_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fare change per day of lead time for each route and class."""
    return fares.fit_lead_price_slopes(read_table(spark, data_dir, "fare_facts"))


def route_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 10, 6)
) -> DataFrame:
    """Forecast twelve weeks per route and return each week's actual, naive and forecast bookings."""
    return demand.backtest_demand(read_table(spark, data_dir, "fare_facts"), start)


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five segments by fare, lead time and peak-season share."""
    return segments.segment_routes(read_table(spark, data_dir, "fare_facts"))


def suggest_cabin_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged row's cabin class to help correct missing or suspect values."""
    return cabins.suggest_classes(
        read_table(spark, data_dir, "fare_facts"),
        read_table(spark, data_dir, "fare_staging"),
    )


def dynamic_price_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the revenue-maximizing fare for each route, class, season and booking window."""
    return advice.recommend_prices(read_table(spark, data_dir, "fare_facts"))


def price_elasticity_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per route and class from booked and declined offers, and recommend fare changes."""
    return elasticity.estimate_price_elasticity(
        read_table(spark, data_dir, "fare_facts"),
        read_table(spark, data_dir, "fare_declined_offers"),
    )


def route_network_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend routes for each airline to add, drop or fly more often."""
    upcoming = get_valid_records(read_table(spark, data_dir, "fare_staging"))
    return advice.recommend_network_changes(
        read_table(spark, data_dir, "fare_facts"), upcoming
    )
