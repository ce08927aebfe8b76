"""Graph analytics on booked routes: hubs, connected components, cheapest paths and candidate routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, min_by, struct

from farehouse.functions.money import from_cents, to_cents
from farehouse.operators.graphs import (
    all_pairs_shortest_paths,
    connected_components,
    pagerank,
)
from farehouse.operators.joins import salted_join, with_group_totals
from farehouse.operators.kpis import aggregate_fare_totals, mean_fare
from farehouse.runtime import materialize
from farehouse.schemas import MONEY_TOTAL, ROUTE

_EDGE_COLUMN_MAPPING = {"source_iata": "source", "destination_iata": "target"}


def find_route_candidates(facts: DataFrame) -> DataFrame:
    """Find airport pairs with no direct route but with bookings on both legs via a third airport.

    Connection strength is the smaller of the two legs' booking counts. Bookings are aggregated by route before
    the self-join. Salting spreads each hub's connections across tasks, where they are partially aggregated.
    """
    routes = materialize(
        facts.filter("source_iata != destination_iata").groupBy(*ROUTE).count()
    )
    inbound = routes.toDF("source_iata", "via", "inbound")
    onward = routes.toDF("via", "destination_iata", "onward")
    strength = least("inbound", "onward")
    return (
        salted_join(inbound, onward, ["via"], salt_by="source_iata")
        .filter("source_iata != destination_iata")
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("via_count"),
            F.sum(strength).alias("total_strength"),
            min_by("via", struct(-strength, "via")).alias("best_via"),
        )
        .join(routes, list(ROUTE), "left_anti")
    )


def find_cheapest_itineraries(facts: DataFrame, cabin: str = "Economy") -> DataFrame:
    """Find the cheapest path between each pair of airports, weighting routes by their mean fare in ``cabin``."""
    routes = aggregate_fare_totals(facts.filter(col("class") == cabin), *ROUTE)
    legs = routes.select(*ROUTE, to_cents(mean_fare()).alias("price"))
    paths = all_pairs_shortest_paths(
        legs.filter(col("price") > 0).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    fares = paths.withColumn("price", from_cents("price", MONEY_TOTAL))
    return fares.toDF(*ROUTE, "cheapest_fare", "cheapest_legs", "fewest_legs")


def compute_airport_pagerank(facts: DataFrame) -> DataFrame:
    """Compute each airport's booking-weighted PageRank, along with its departure and arrival counts."""
    edges = materialize(
        facts.groupBy(*ROUTE)
        .agg(count("*").alias("weight"))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    traffic = (
        edges.selectExpr("source AS node", "weight AS departures", "0 AS arrivals")
        .union(edges.selectExpr("target", "0", "weight"))
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return (
        pagerank(edges)
        .join(traffic, "node")
        .withColumnsRenamed({"node": "airport_code", "score": "hub_score"})
    )


def find_airline_components(facts: DataFrame) -> DataFrame:
    """Find the connected components of each airline's route network, labelled by their lowest airport code."""
    components = connected_components(
        facts.withColumnsRenamed(_EDGE_COLUMN_MAPPING), ["airline"]
    )
    components_with_size = with_group_totals(
        components, ["airline", "component"], count("*").alias("component_size")
    )
    return components_with_size.withColumnRenamed("node", "airport_code")
