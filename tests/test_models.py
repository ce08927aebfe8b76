"""Tests that evaluate the models on held-out data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from farehouse.models import (
    advice,
    cabins,
    demand,
    elasticity,
    fares,
    queries,
    segments,
)
from farehouse.models.price_model import PriceModel
from farehouse.schemas import FACTS, STAGING
from farehouse.sources.datasets import TABLES, read_table
from tests.support import (
    assert_same_rows,
    make_fact,
    make_df,
    make_record,
    run_sql,
    values,
)

# Only the provided datasets contain signal that a model can be expected to learn.
DATASETS_WITH_SIGNAL = ["sf0.001", "sf0.01"]


def parametrize_datasets(query):
    return pytest.mark.parametrize(
        ("query", "dataset"),
        [(query, name) for name in [*DATASETS_WITH_SIGNAL, "awkward", "empty"]],
    )


@parametrize_datasets(queries.fare_prediction)
def test_fare_predictions_outperform_class_mean_baseline(dataset, data_dir, result):
    reference_sql = """
        WITH training AS (FROM fare_facts WHERE departure_date < '2025-07-01')
        SELECT flight_price_id, total_fare_bdt AS actual_fare,
               coalesce((SELECT avg(total_fare_bdt) FROM training WHERE class = later.class),
                        (SELECT avg(total_fare_bdt) FROM training)) AS baseline_fare
        FROM fare_facts AS later WHERE departure_date >= '2025-07-01'
    """
    assert_same_rows(result.drop("predicted_fare"), run_sql(data_dir, reference_sql))
    actual, baseline, predicted = (
        column.cast(pa.float64()).to_numpy() for column in result.columns[1:]
    )
    assert np.isfinite(predicted).all()
    if dataset in DATASETS_WITH_SIGNAL:
        assert abs(predicted - actual).mean() <= 0.6 * abs(baseline - actual).mean()


def test_holdout_fares_do_not_leak_into_predictions(spark):
    training_rows = [make_fact(0, "100"), make_fact(0, "400", cabin="Business")] * 50

    def predict_fares(holdout_fare):
        holdout_rows = [
            make_fact(100, holdout_fare, day=date(2025, 8, 1), cabin="Business"),
            make_fact(
                101,
                holdout_fare,
                day=date(2025, 8, 1),
                cabin="Unseen",
                airline="Unseen",
                route=("X", "Y"),
            ),
        ]
        return values(
            fares.backtest_fares(
                make_df(spark, FACTS, training_rows + holdout_rows), date(2025, 7, 1)
            ),
            "predicted_fare",
        )

    low_fare_predictions = predict_fares("1")
    assert low_fare_predictions == pytest.approx([200, 400], rel=0.05)
    assert predict_fares("99999") == pytest.approx(low_fare_predictions, rel=1e-6)


def test_price_model_weights_bookings_equally(spark):
    # The two spellings form two groups with identical features, so the fit is their weighted
    # geometric mean: 100 * 1024 ** 0.1.
    facts_df = make_df(
        spark,
        FACTS,
        [make_fact(0, "100")] * 9000
        + [make_fact(0, "102400", airline="ALPHA AIR")] * 1000,
    )
    predictions_df = PriceModel.fit(
        facts_df, "total_fare_bdt", ["airline"]
    ).with_log_price(facts_df)
    assert predictions_df.select(exp("log_price")).first()[0] == pytest.approx(
        200, rel=1e-3
    )


@parametrize_datasets(queries.route_demand_forecast)
def test_demand_forecast_outperforms_naive_baseline(dataset, data_dir, result):
    reference_sql = """
        SELECT source_iata, destination_iata, week_start,
               count(*) FILTER (departure_date - week_start BETWEEN 0 AND 6) AS actual_bookings,
               count(*) FILTER (departure_date BETWEEN '2025-09-29' AND '2025-10-05') AS naive_bookings
        FROM (SELECT *, DATE '2025-10-06' + 7 * unnest(range(12))::INTEGER AS week_start FROM fare_facts)
        GROUP BY ALL HAVING min(departure_date) < '2025-10-06'
    """
    assert_same_rows(result.drop("forecast_bookings"), run_sql(data_dir, reference_sql))
    actual, naive, forecast = (column.to_numpy() for column in result.columns[3:])
    assert np.isfinite(forecast).all()
    assert (forecast >= 0).all()
    if dataset in DATASETS_WITH_SIGNAL:
        assert ((forecast - actual) ** 2).sum() <= 0.9 * ((naive - actual) ** 2).sum()


@pytest.mark.parametrize("usual", [2, 200])
def test_demand_forecast_captures_yearly_seasonality_at_any_volume_without_leakage(
    spark, usual
):
    start = date(2025, 10, 6)
    bookings_by_week = dict.fromkeys(range(-90, 0), usual) | {-50: 4 * usual, 0: 5000}
    facts = [
        make_fact(0, day=start + timedelta(weeks=week))
        for week, count in bookings_by_week.items()
        for _ in range(count)
    ]
    forecast_df = demand.forecast_demand(make_df(spark, FACTS, facts), start, weeks=4)
    forecast = values(forecast_df, "week_start", "forecast_bookings")
    assert [bookings / usual for _, bookings in forecast] == pytest.approx(
        [1, 1, 4, 1], rel=0.02
    )


def test_demand_forecast_is_robust_to_spikes_and_new_routes(spark):
    start = date(2025, 10, 6)
    weekly_bookings = {
        "spiked": dict.fromkeys(range(-40, 0), 20) | {-2: 3000},
        "young": dict.fromkeys(range(-5, 0), 20),
    }
    facts = [
        make_fact(0, route=("A", destination), day=start + timedelta(weeks=week))
        for destination, bookings in weekly_bookings.items()
        for week, count in bookings.items()
        for _ in range(count)
    ]
    forecast_df = demand.forecast_demand(make_df(spark, FACTS, facts), start, weeks=1)
    assert values(forecast_df, "forecast_bookings") == pytest.approx([20, 20], rel=0.05)


@parametrize_datasets(queries.route_segments)
def test_route_segments_are_compact_and_converged(data_dir, result):
    reference_sql = """
        SELECT source_iata, destination_iata, avg(total_fare_bdt) AS avg_fare,
               avg(days_before_departure) AS avg_lead_days, avg(is_peak_season::INTEGER) AS peak_share
        FROM fare_facts GROUP BY ALL HAVING count(*) >= 10
    """
    assert_same_rows(result.drop("segment"), run_sql(data_dir, reference_sql))
    if result.num_rows:
        features = np.column_stack(
            [column.to_numpy() for column in result.columns[2:5]]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = result["segment"].to_numpy()
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            squared_distances[np.arange(len(features)), labels].sum()
            <= 0.5 * (features**2).sum()
        )
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize(
    "fares_of_routes",
    [["5"] * 3, ["5", "5", "9"], ["1", "1.01", "1.02", "1.03"] + ["900000"] * 30],
)
def test_segment_count_matches_distinct_feature_vector_count(spark, fares_of_routes):
    facts = [
        make_fact(0, fare, route=("A", str(route)))
        for route, fare in enumerate(fares_of_routes)
        for _ in range(10)
    ]
    labels = values(segments.segment_routes(make_df(spark, FACTS, facts)), "segment")
    assert len(labels) == len(fares_of_routes)
    assert set(labels) == set(range(len(set(fares_of_routes))))


@parametrize_datasets(queries.suggest_cabin_class)
def test_suggested_classes_outperform_majority_class_baseline(
    dataset, data_dir, result
):
    reference_sql = (
        "SELECT id, class AS stated_class FROM fare_staging WHERE base_fare_bdt > 0"
    )
    assert_same_rows(result.drop("suggested_class"), run_sql(data_dir, reference_sql))
    classes = run_sql(
        data_dir, "SELECT class FROM fare_facts GROUP BY class ORDER BY count(*) DESC"
    )[0].to_pylist()
    assert set(result["suggested_class"].to_pylist()) <= set(classes)
    if dataset in DATASETS_WITH_SIGNAL:
        labeled_pdf = result.to_pandas().dropna()
        assert (
            labeled_pdf.stated_class != labeled_pdf.suggested_class
        ).sum() <= 0.8 * (labeled_pdf.stated_class != classes[0]).sum()


def test_stated_classes_do_not_leak_into_suggestions(spark):
    facts = [make_fact(0, "100")] * 30 + [make_fact(0, "400", cabin="Business")] * 10
    stated_classes = [None, "Economy", "Other"]
    staging_rows = [
        make_record(id=row_id, base_fare_bdt=Decimal(400), cabin=cabin)
        for row_id, cabin in enumerate(stated_classes)
    ]
    staging_rows.append({"id": 3, "base_fare_bdt": Decimal("0.01")})
    suggestions_df = cabins.suggest_classes(
        make_df(spark, FACTS, facts), make_df(spark, STAGING, staging_rows)
    )
    assert values(suggestions_df, "id", "suggested_class") == list(
        enumerate(["Business"] * 3 + ["Economy"])
    )


def test_recommended_price_is_exact_fare_maximizing_revenue_floor(strained_spark):
    fares_by_cabin = {
        "close": ["100.01", "150.49", "150.99", "300.97"],
        "tie": ["10.00", "20.00", "-5.00"],
    }
    facts = [
        make_fact(0, fare, cabin=cabin)
        for cabin, cabin_fares in fares_by_cabin.items()
        for fare in cabin_fares
    ]
    columns = [
        "class",
        "median_fare",
        "actual_revenue",
        "recommended_fare",
        "bookings_floor",
        "revenue_floor",
    ]
    assert values(
        advice.recommend_prices(make_df(strained_spark, FACTS, facts)), *columns
    ) == [
        (
            "close",
            Decimal("150.49"),
            Decimal("702.46"),
            Decimal("150.49"),
            3,
            Decimal("451.47"),
        ),
        ("tie", 10, 30, 10, 2, 20),
    ]


@pytest.mark.parametrize(
    ("cheap", "dear", "move"), [(900, 100, "lower"), (550, 450, "raise")]
)
def test_elasticity_is_relative_booking_change_over_log_fare_change(
    spark, cheap, dear, move
):
    bookings = [make_fact(0, "100")] * cheap + [make_fact(0, "200")] * dear
    declined_offers = [make_fact(0, "100")] * (1000 - cheap) + [make_fact(0, "200")] * (
        1000 - dear
    )
    duplicated_offers = [
        row | {"offer_id": offer_id} for offer_id, row in enumerate(declined_offers)
    ] * 2
    declined_df = make_df(spark, TABLES["fare_declined_offers"], duplicated_offers)
    estimate = elasticity.estimate_price_elasticity(
        make_df(spark, FACTS, bookings), declined_df
    ).first()
    assert (estimate.offers, estimate.advice) == (2000, move)
    assert estimate.elasticity == pytest.approx((dear - cheap) / 500 / np.log(2))


@pytest.mark.parametrize("stray_days", [[], [date(2026, 12, 31)], [date(2052, 1, 1)]])
def test_network_recommendations_ignore_outlier_dates_and_exclude_discontinued_routes(
    spark, stray_days
):
    booking_history = {
        ("Alpha Air", "AB"): {2024: 10, 2025: 20},
        ("Alpha Air", "AC"): {2024: 10, 2025: 2},
        ("Alpha Air", "CB"): {2020: 3},
        ("Beta", "BC"): {2025: 30},
        ("Beta", "CB"): {2025: 30},
    }
    facts = [
        make_fact(0, route=route, airline=airline, day=date(year, 6, 1))
        for (airline, route), bookings_by_year in booking_history.items()
        for year, bookings in bookings_by_year.items()
        for _ in range(bookings)
    ]
    facts += [make_fact(0, route="XY", day=day) for day in stray_days]
    staging_rows = [
        make_record(source="A", destination=destination) for destination in "BBBC"
    ]
    recommendations_df = advice.recommend_network_changes(
        make_df(spark, FACTS, facts), make_df(spark, STAGING, staging_rows)
    )
    assert values(
        recommendations_df,
        "airline",
        "source_iata",
        "destination_iata",
        "action",
        "revenue_at_stake_bdt",
    ) == [
        ("Alpha Air", "A", "B", "increase", 2000),
        ("Alpha Air", "A", "C", "drop", 200),
        ("Alpha Air", "B", "C", "add", 1500),
    ]


def test_recommendations_cover_all_bookings_and_network_actions(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    advice_totals_df = queries.dynamic_price_advice(spark, data_dir).agg(
        F.sum("record_count"), F.sum("actual_revenue")
    )
    fact_totals_df = read_table(spark, data_dir, "fare_facts").agg(
        F.count("*"), F.sum("total_fare_bdt")
    )
    assert advice_totals_df.first() == fact_totals_df.first()
    assert set(
        values(queries.route_network_optimization(spark, data_dir), "action")
    ) == {"add", "drop", "increase"}
