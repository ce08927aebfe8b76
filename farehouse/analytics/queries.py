"""Named queries that compute KPIs and reports over a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import (
    airlines,
    capacity,
    connections,
    dashboard,
    network,
    pricing,
    routes,
    sketches,
)
from farehouse.operators import kpis
from farehouse.operators.rules import get_valid_records
from farehouse.plans.trial import trial_warehouse
from farehouse.schemas import AIRLINE, ROUTE, SEASON
from farehouse.sources.datasets import read_table


def kpi_avg_fare_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total fare and record count per airline."""
    return kpis.airline_fares(
        kpis.aggregate_fare_totals(read_table(spark, data_dir, "fare_facts"), *AIRLINE)
    )


def kpi_seasonal_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total fare and record count per season and peak flag."""
    return kpis.season_fares(
        kpis.aggregate_fare_totals(read_table(spark, data_dir, "fare_facts"), *SEASON)
    )


def kpi_booking_count_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per airline."""
    return kpis.airline_bookings(
        kpis.aggregate_fare_totals(read_table(spark, data_dir, "fare_facts"), *AIRLINE)
    )


def kpi_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, booking count and mean fare for every directed route."""
    return kpis.route_stats(
        kpis.aggregate_fare_totals(read_table(spark, data_dir, "fare_facts"), *ROUTE)
    )


def kpi_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 directed routes by booking count, with their labels and mean fares."""
    return kpis.top_routes(
        kpis.aggregate_fare_totals(read_table(spark, data_dir, "fare_facts"), *ROUTE)
    )


def kpi_history_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the airline fare KPI as of the end of each load day."""
    return airlines.compute_fare_kpi_history(read_table(spark, data_dir, "fare_facts"))


def dashboard_fare_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of bookings, revenue and mean fare by airline, class, season and year."""
    return dashboard.publish_fare_cube(trial_warehouse(spark, data_dir, "facts"))


def airline_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's price index against competitors in the same markets, and flag budget carriers."""
    return airlines.compute_price_index(read_table(spark, data_dir, "fare_facts"))


def airline_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares in the shared markets of each pair of competing airlines."""
    return airlines.compare_airline_fares(read_table(spark, data_dir, "fare_facts"))


def airline_market_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's share of bookings and revenue by departure month."""
    return airlines.compute_monthly_market_share(
        read_table(spark, data_dir, "fare_facts")
    )


def airline_peak_flights_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent flights per airline as a proxy for required fleet size."""
    return airlines.compute_peak_concurrent_flights(
        get_valid_records(read_table(spark, data_dir, "fare_staging"))
    )


def peak_premium_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak-season fare premium per route and class."""
    return pricing.compute_peak_premium(read_table(spark, data_dir, "fare_facts"))


def best_time_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest booking window per route and class, for peak and off-peak seasons."""
    return pricing.find_cheapest_booking_windows(
        read_table(spark, data_dir, "fare_facts")
    )


def route_fare_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact fare range and percentiles per route and class."""
    return pricing.compute_fare_benchmarks(read_table(spark, data_dir, "fare_facts"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors that passed validation: fares far from their route and class median."""
    return pricing.find_fare_outliers(read_table(spark, data_dir, "fare_facts"))


def fare_by_stops_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by class, stopovers and sales channel (the last two are only available in staging)."""
    return pricing.aggregate_fares_by_stops_and_channel(
        get_valid_records(read_table(spark, data_dir, "fare_staging"))
    )


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market concentration and leading airline for each route."""
    return routes.compute_route_concentration(read_table(spark, data_dir, "fare_facts"))


def route_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by revenue, with cumulative share for Pareto analysis."""
    return routes.rank_routes_by_revenue(read_table(spark, data_dir, "fare_facts"))


def route_direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outbound and return bookings and fares for each airport pair."""
    return routes.compute_direction_imbalance(read_table(spark, data_dir, "fare_facts"))


def route_growth_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per route, including new and discontinued routes."""
    return routes.compute_yearly_growth(read_table(spark, data_dir, "fare_facts"))


def route_weekly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled weekly bookings per route, with four-week trailing bookings and mean fare."""
    return routes.compute_weekly_demand(read_table(spark, data_dir, "fare_facts"))


def route_profitability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margin, empty seats and bookings over capacity per airline and route."""
    return capacity.compute_monthly_profitability(
        read_table(spark, data_dir, "fare_facts"),
        read_table(spark, data_dir, "flight_capacity"),
    )


def new_route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs with no direct route but with traffic via a third airport."""
    return network.find_route_candidates(read_table(spark, data_dir, "fare_facts"))


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest two-leg connection for each origin, destination, class and day."""
    return connections.find_cheapest_connections(
        get_valid_records(read_table(spark, data_dir, "fare_staging"))
    )


def cheapest_network_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest path and the minimum number of legs between each pair of airports in economy."""
    return network.find_cheapest_itineraries(read_table(spark, data_dir, "fare_facts"))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's importance as a hub using PageRank."""
    return network.compute_airport_pagerank(read_table(spark, data_dir, "fare_facts"))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return network.find_airline_components(read_table(spark, data_dir, "fare_facts"))


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, 90th and 99th percentile fares per airline and class in a single pass."""
    return sketches.estimate_fare_percentiles(read_table(spark, data_dir, "fare_facts"))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route-days per airline from stored per-batch sketches."""
    table = trial_warehouse(spark, data_dir).table(sketches.SERVICE_SKETCHES)
    table.append(
        sketches.build_service_sketches(read_table(spark, data_dir, "fare_facts"))
    )
    return sketches.estimate_distinct_services(table.read())


def approx_frequent_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most booked combinations of airline, route and class, with estimated counts."""
    return sketches.find_frequent_markets(read_table(spark, data_dir, "fare_facts"))
