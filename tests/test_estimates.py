"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import bisect
import math
from collections import Counter, defaultdict
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from farehouse.analytics import queries, sketches
from farehouse.audits.quarantine import sample_for_review
from farehouse.audits.queries import quarantine_review_sample
from farehouse.schemas import FACTS, QUARANTINE, ROUTE
from farehouse.sources.datasets import table_path
from tests.support import make_fact, make_df, sorted_rows, values


def parametrize_datasets(query):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, name) for name in ("sf0.01", "awkward", "empty")]
    )


def read_table_rows(data_dir, table_name="fare_facts"):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


@parametrize_datasets(queries.approx_fare_percentiles)
def test_approx_percentiles_are_observed_fares_within_half_percent_rank_error(
    data_dir, result
):
    fares_by_group = defaultdict(list)
    for row in read_table_rows(data_dir):
        bisect.insort(
            fares_by_group[row["airline"], row["class"]], row["total_fare_bdt"]
        )
    actual = sorted_rows(result)
    assert [row[:3] for row in actual] == sorted(
        (*group, percent) for group in fares_by_group for percent in (50, 90, 99)
    )
    for airline, cabin, percent, count, fare in actual:
        group = fares_by_group[airline, cabin]
        assert count == len(group)
        assert fare in group
        assert bisect.bisect_right(group, fare) >= math.floor(
            (percent / 100 - 0.005) * count
        )
        assert bisect.bisect_left(group, fare) <= math.ceil(
            (percent / 100 + 0.005) * count
        )


@parametrize_datasets(queries.approx_distinct_services)
def test_distinct_service_estimates_are_within_five_percent(data_dir, result):
    rows_by_airline = defaultdict(list, {None: read_table_rows(data_dir)})
    for row in rows_by_airline[None]:
        rows_by_airline[row["airline"]].append(row)
    actual = sorted_rows(result)
    assert len(actual) == len(rows_by_airline)
    for airline, row_count, batch_count, estimate in actual:
        rows = rows_by_airline[airline]
        services = set(map(itemgetter("airline", *ROUTE, "departure_date"), rows))
        assert (row_count, batch_count) == (
            len(rows),
            len({row["batch_id"] for row in rows}),
        )
        assert abs(estimate - len(services)) <= max(2, 0.05 * len(services))


def test_service_sketches_merge_incrementally_across_batches(spark, warehouse):
    table = warehouse.table(sketches.SERVICE_SKETCHES)
    for batch_id, destinations in (("old", "BC"), ("new", "CD")):
        facts = [
            make_fact(0, route=("A", destination), batch_id=batch_id)
            for destination in destinations
        ]
        table.append(sketches.build_service_sketches(make_df(spark, FACTS, facts)))
    assert values(sketches.estimate_distinct_services(table.read())) == [
        ("Alpha Air", 4, 2, 3),
        (None, 4, 2, 3),
    ]


def assert_frequent_markets(actual, exact_counts):
    total = exact_counts.total()
    estimates = {tuple(market): estimate for *market, estimate in actual}
    assert {
        market for market, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for market, estimate in estimates.items():
        assert exact_counts[market] >= 0.001 * total
        assert abs(estimate - exact_counts[market]) <= 0.001 * total


@parametrize_datasets(queries.approx_frequent_markets)
def test_frequent_markets(data_dir, result):
    markets = map(itemgetter("airline", *ROUTE, "class"), read_table_rows(data_dir))
    assert_frequent_markets(sorted_rows(result), Counter(markets))


def test_frequent_markets_when_cardinality_exceeds_sketch_capacity(spark):
    facts_df = spark.range(400_000, numPartitions=7).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN -2 - int(cbrt(id) * 2) ELSE id END) AS airline",
        "'A' AS source_iata",
        "'B' AS destination_iata",
        "'Economy' AS class",
    )
    assert_frequent_markets(
        values(sketches.find_frequent_markets(facts_df)),
        Counter(map(tuple, facts_df.toPandas().to_numpy())),
    )


@parametrize_datasets(quarantine_review_sample)
def test_review_sample_draws_up_to_25_source_rows_per_message(data_dir, result):
    strata = defaultdict(set)
    for row in read_table_rows(data_dir, "fare_quarantine"):
        strata[row["validation_message"]].add(
            (row["id"], row["file_name"], row["source_row_number"])
        )
    samples = defaultdict(list)
    for message, sample_number, stratum_size, *row in sorted_rows(result):
        samples[message].append(tuple(row))
        assert (sample_number, stratum_size) == (
            len(samples[message]),
            len(strata[message]),
        )
    for message, rows in strata.items():
        assert len(samples[message]) == min(25, len(rows))
        assert samples[message] == sorted(rows.intersection(samples[message]))


def test_review_sample_is_deterministic_and_uniform(spark):
    quarantine_df = make_df(
        spark,
        QUARANTINE,
        [
            {"id": row_id, "validation_message": str(row_id // 100)}
            for row_id in range(20_000)
        ],
    )
    sampled_ids = values(sample_for_review(quarantine_df), "id")
    assert values(sample_for_review(quarantine_df.repartition(5)), "id") == sampled_ids
    assert values(sample_for_review(quarantine_df, seed=1), "id") != sampled_ids
    assert list(
        Counter(row_id % 100 // 25 for row_id in sampled_ids).values()
    ) == pytest.approx([1250] * 4, rel=0.1)


@parametrize_datasets(queries.airport_hub_rank)
def test_hub_scores_satisfy_pagerank_equation(data_dir, result):
    route_counts = Counter(
        (row["source_iata"], row["destination_iata"])
        for row in read_table_rows(data_dir)
    )
    departures, arrivals = (
        Counter(route[endpoint] for route in route_counts.elements())
        for endpoint in (0, 1)
    )
    actual = sorted_rows(result)
    scores = {airport: score for airport, score, _, _ in actual}
    assert set(scores) == set(departures + arrivals)
    dangling_mass = sum(
        score for airport, score in scores.items() if not departures[airport]
    )
    for airport, score, *traffic in actual:
        inflow = sum(
            scores[src] * count / departures[src]
            for (src, dst), count in route_counts.items()
            if dst == airport
        )
        assert score == pytest.approx(
            (0.15 + 0.85 * dangling_mass) / len(scores) + 0.85 * inflow, rel=1e-9
        )
        assert traffic == [departures[airport], arrivals[airport]]
