"""Tests that compare the generic operators with brute-force results on multi-partition data."""

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from farehouse.analytics.connections import find_cheapest_connections
from farehouse.operators.graphs import (
    all_pairs_shortest_paths,
    connected_components,
    pagerank,
)
from farehouse.operators.quantiles import exact_percentiles
from farehouse.operators.running import running_totals
from farehouse.schemas import LONG, MONEY, STAGING, TEXT, Field, TableSpec
from tests.support import make_df, make_record, values

AMOUNTS_SPEC = TableSpec(
    "amounts", (Field("group", TEXT), Field("place_no", LONG), Field("amount", MONEY))
)
EDGES_SPEC = TableSpec(
    "edges",
    (
        Field("source", LONG),
        Field("target", LONG),
        Field("price", LONG),
        Field("weight", LONG),
    ),
)


def make_edges_df(spark, edges):
    rows = [
        {"source": src, "target": dst, "price": weight, "weight": weight}
        for (src, dst), weight in edges.items()
    ]
    return make_df(spark, EDGES_SPEC, rows)


@pytest.mark.parametrize("group_by", [[], ["group"]], ids=["whole table", "groups"])
def test_running_totals(strained_spark, group_by):
    rng = random.Random(1)
    groups = [None] * 6 + ["hot"] * 6 + ["rare"]
    rows = [
        {
            "group": rng.choice(groups),
            "place_no": n,
            "amount": Decimal(rng.randint(-9, 9)),
        }
        for n in range(500)
    ]
    group_totals, expected = defaultdict(int), {}
    for row in reversed(rows):
        key = tuple(row[column] for column in group_by)
        group_totals[key] += row["amount"]
        expected[row["place_no"]] = group_totals[key]
    amounts_df = make_df(strained_spark, AMOUNTS_SPEC, rows)
    totals_df = running_totals(
        amounts_df, {"total": col("amount")}, [desc("place_no")], group_by
    )
    assert dict(values(totals_df, "place_no", "total")) == expected


def test_exact_percentiles(strained_spark):
    def nearest_rank_percentile(cents, percent):
        return (
            Decimal(sorted(cents)[max(math.ceil(percent * len(cents) / 100), 1) - 1])
            / 100
        )

    rng = random.Random(2)
    groups = {
        "one": [7],
        "equal": [500] * 40,
        "around zero": [rng.randint(-450, 450) for _ in range(333)],
        "wide": [rng.randint(-(10**12) + 1, 10**12 - 1) for _ in range(200)],
    }
    rows = [
        {"group": name, "amount": Decimal(cents) / 100}
        for name, amounts in groups.items()
        for cents in amounts
    ]
    percents = [0, 1, 33, 50, 99, 100]
    expected = [
        (name, percent, len(amounts), nearest_rank_percentile(amounts, percent))
        for name, amounts in groups.items()
        for percent in percents
    ]
    percentiles_df = exact_percentiles(
        make_df(strained_spark, AMOUNTS_SPEC, rows), "amount", percents, ["group"]
    )
    assert values(
        percentiles_df, "group", "percent", "record_count", "amount"
    ) == sorted(expected)


def test_all_pairs_shortest_paths(spark):
    rng = random.Random(3)
    nodes = range(14)
    edges = {
        (rng.choice(nodes), rng.choice(nodes)): rng.randint(1, 6) for _ in range(30)
    }
    cheapest = defaultdict(
        lambda: (math.inf, 0), {edge: (price, 1) for edge, price in edges.items()}
    )
    min_hops = defaultdict(lambda: math.inf, dict.fromkeys(edges, 1))
    for via, src, dst in itertools.product(nodes, repeat=3):
        cheapest[src, dst] = min(
            cheapest[src, dst], tuple(np.add(cheapest[src, via], cheapest[via, dst]))
        )
        min_hops[src, dst] = min(
            min_hops[src, dst], min_hops[src, via] + min_hops[via, dst]
        )
    expected = [
        (src, dst, *cheapest[src, dst], hops)
        for (src, dst), hops in min_hops.items()
        if src != dst and hops < math.inf
    ]
    assert values(all_pairs_shortest_paths(make_edges_df(spark, edges))) == sorted(
        expected
    )


def test_connected_components_of_long_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(4).sample(range(100), 100)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(100, 164)),
        *((299, n) for n in range(200, 299)),
    ]
    actual = values(
        connected_components(
            make_edges_df(spark, dict.fromkeys([*edges, (300, 300)], 1))
        ),
        "node",
        "component",
    )
    assert actual == [
        (node, node // 100 * 100) for node in [*range(164), *range(200, 301)]
    ]


@pytest.mark.parametrize("shape", ["mixed", "single loop"])
def test_pagerank_converges_to_fixed_point(spark, shape):
    rng = random.Random(5)
    edges = {(0, 0): 1}
    if shape == "mixed":
        edges |= {
            (rng.randrange(20), rng.randrange(30)): rng.choice([1, 2, 1000])
            for _ in range(50)
        }
        edges |= dict.fromkeys(
            [
                *itertools.pairwise(range(30, 45)),
                (44, 40),
                (50, 51),
                (51, 50),
                (52, 50),
            ],
            1,
        )
    nodes = sorted({node for edge in edges for node in edge})
    transition_matrix = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    scores = dict(values(pagerank(make_edges_df(spark, edges))))
    assert [scores[node] for node in nodes] == pytest.approx(expected, rel=1e-8)


def test_cheapest_connections_at_a_busy_hub(strained_spark):
    rng = random.Random(6)
    legs = []
    for leg_id in rng.sample(range(10_000), 600):
        route = rng.choice([(rng.choice("ABC"), "HUB"), ("HUB", rng.choice("ABCD"))])
        departure = datetime(1969, 12, 30) + timedelta(minutes=10 * rng.randrange(600))
        arrival = departure + timedelta(minutes=10 * rng.randint(1, 30))
        leg = make_record(
            id=leg_id,
            source=route[0],
            destination=route[1],
            base_fare_bdt=Decimal(rng.randint(1, 25)),
        )
        legs.append(
            leg | {"departure_date_time": departure, "arrival_date_time": arrival}
        )
    min_layover = timedelta(minutes=40)
    max_layover = timedelta(minutes=110)

    cheapest_by_trip = {}
    for leg1, leg2 in itertools.product(legs, repeat=2):
        is_connection = (
            leg1["destination"] == leg2["source"]
            and leg2["destination"] != leg1["source"]
        )
        if (
            is_connection
            and min_layover
            <= leg2["departure_date_time"] - leg1["arrival_date_time"]
            <= max_layover
        ):
            trip = (
                leg1["source"],
                leg2["destination"],
                "Economy",
                leg1["departure_date_time"].date(),
            )
            candidate = (
                leg1["base_fare_bdt"] + leg2["base_fare_bdt"] + 300,
                leg1["id"],
                leg2["id"],
                leg2["source"],
            )
            cheapest_by_trip[trip] = min(
                cheapest_by_trip.get(trip, candidate), candidate
            )

    actual = values(
        find_cheapest_connections(
            make_df(strained_spark, STAGING, legs), min_layover, max_layover
        )
    )
    assert actual == sorted(
        (*trip, *rest, price) for trip, (price, *rest) in cheapest_by_trip.items()
    )
