"""Tests for table state after fact loads, KPI refreshes and data repairs."""

import shutil
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from farehouse.operators import kpis
from farehouse.plans.kpis import prune_top_routes, refresh_kpis
from farehouse.plans.lookups import LookupTable, cluster_tables
from farehouse.plans.repairs import (
    latest_batch_id,
    deduplicate_facts,
    reprocess_corrections,
    rollback_batch,
)
from farehouse.plans.trial import InjectedFailure, with_failure_after_write
from farehouse.plans.validate import validate_batch
from farehouse.runs import Run
from farehouse.schemas import FACTS
from farehouse.sources.clustered import FACT_LAYOUT
from farehouse.sources.datasets import TABLES, read_table
from farehouse.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    RUN,
    make_arrow_table,
    snapshot_warehouse,
    make_fact,
    make_df,
    make_invalid_record,
    make_record,
    count_scanned_rows,
    values,
)

EARLIER = NOW - timedelta(days=30)


def store(table, rows, load_id=None):
    table.append(make_df(table.spark, table.spec, rows), load_id)


def make_quarantined_row(row_id, **overrides):
    metadata = {
        "quarantine_timestamp": EARLIER,
        "batch_id": "old",
        "quarantine_notes": "seen",
        "file_name": "a.csv",
    }
    return (
        make_invalid_record(
            id=row_id, is_valid=False, validation_message="; Old reason"
        )
        | metadata
        | overrides
    )


@pytest.mark.parametrize(
    ("fares", "mean"),
    [
        ({"100.00": 1, "100.01": 1}, "100.01"),
        ({"-100.00": 1, "-100.01": 1}, "-100.01"),
        ({"100.01": 10_000, "100.00": 10_001}, "100.00"),
    ],
)
def test_means_are_rounded_once_half_away_from_zero(spark, fares, mean):
    facts_df = make_df(
        spark,
        FACTS,
        [make_fact(0, fare) for fare, count in fares.items() for _ in range(count)],
    )
    assert values(
        kpis.airline_fares(kpis.aggregate_fare_totals(facts_df, "airline")),
        "avg_total_fare_bdt",
    ) == [Decimal(mean)]


def test_means_of_combined_totals_are_exact_for_trillions_of_bookings(spark):
    booking_count = 2 * 10**12 + 1
    totals_df = spark.range(1).select(
        lit("airline").alias("grain"),
        lit("Alpha Air").alias("airline"),
        lit(booking_count).alias("bookings"),
        lit(Decimal(100 * booking_count + 10**10))
        .cast("decimal(22,2)")
        .alias("fare_sum"),
    )
    assert values(
        kpis.airline_fares(kpis.combine_totals(totals_df, "airline")),
        "avg_total_fare_bdt",
    ) == [Decimal(100)]


def test_stale_top_route_is_retained_until_pruned(warehouse):
    store(
        warehouse.facts,
        [make_fact(row_id, route=("AAA", f"B{row_id:02}")) for row_id in range(20)],
    )
    refresh_kpis(warehouse, Run("old", EARLIER))
    store(
        warehouse.facts,
        [make_fact(row_id, route=("NEW", "BBB")) for row_id in (20, 21)],
    )

    refresh_kpis(warehouse, RUN)
    last_updated_by_route = dict(
        values(warehouse.top_routes, "route_name", "last_updated")
    )
    assert len(last_updated_by_route) == 21
    assert {
        route
        for route, timestamp in last_updated_by_route.items()
        if timestamp == EARLIER
    } == {"AAA to B19"}

    assert values(
        prune_top_routes(warehouse, RUN).filter("movement != 'stayed'"),
        "destination_iata",
    ) == ["B19"]
    assert values(warehouse.top_routes, "last_updated") == [NOW] * 20


def test_kpi_refresh_is_incremental_idempotent_and_writes_totals_once(warehouse, inbox):
    for row_id, airline in ((1, "Alpha Air"), (2, "Gone")):
        pq.write_table(
            make_arrow_table(FACTS, [make_fact(row_id, "100.00", airline=airline)]),
            inbox / f"{row_id}.parquet",
        )
    warehouse.facts.attach(str(inbox))
    refresh_kpis(warehouse, RUN)
    warehouse.facts.merge(make_df(warehouse.spark, FACTS, [make_fact(2, "200.00")]))
    for row_id in (3, 4):
        store(warehouse.facts, [make_fact(row_id, "450.00")])
    (inbox / "1.parquet").write_text("Made unreadable for the test.")

    refresh_kpis(warehouse, RUN, prune=True)
    kpis_before_rerun = [values(table) for table in warehouse.kpi_tables]
    refresh_kpis(warehouse, RUN, prune=True)

    assert kpis_before_rerun[0] == [("Alpha Air", 300, 4, NOW)]
    assert [values(table) for table in warehouse.kpi_tables] == kpis_before_rerun
    assert (
        len(warehouse.fact_totals.segments())
        == len(warehouse.fact_totals.unused_folders())
        == 1
    )


def test_kpi_refresh_fully_recomputes_when_deleted_facts_are_vacuumed(warehouse):
    for row_id in (1, 2):
        store(warehouse.facts, [make_fact(row_id)], f"load {row_id}")
    refresh_kpis(warehouse, RUN)
    warehouse.facts.replace_load(
        make_df(warehouse.spark, FACTS, [make_fact(2, "300.00")]), "load 2"
    )
    for directory in warehouse.facts.unused_folders():
        shutil.rmtree(directory)
    refresh_kpis(warehouse, RUN)
    assert values(warehouse.airline_fares) == [("Alpha Air", 200, 2, NOW)]


def test_validation_upserts_quarantined_rows_by_id(warehouse):
    store(
        warehouse.quarantine,
        [make_quarantined_row(1), make_quarantined_row(2), make_quarantined_row(3)],
    )
    store(
        warehouse.staging, [make_invalid_record(id=1), make_record(id=2)], RUN.batch_id
    )
    validate_batch(warehouse, RUN)
    assert values(
        warehouse.quarantine, "id", "quarantine_timestamp", "quarantine_notes"
    ) == [
        (1, NOW, None),
        (2, EARLIER, "seen"),
        (3, EARLIER, "seen"),
    ]
    assert values(warehouse.staging, "id") == [2]


def test_corrections_release_or_update_quarantined_rows_and_recover_from_failure(
    spark, warehouse
):
    store(
        warehouse.quarantine,
        [make_quarantined_row(1), make_quarantined_row(2), make_quarantined_row(3)],
    )
    store(warehouse.facts, [make_fact(1, airline="Replaced")])
    corrections = [
        make_record(correction_id=1, id=1),
        make_record(correction_id=2, id=2, duration_hrs=Decimal(41)),
    ]
    corrections_df = make_df(spark, TABLES["fare_corrections"], corrections)

    with pytest.raises(InjectedFailure):
        reprocess_corrections(
            with_failure_after_write(warehouse, "facts"), corrections_df, RUN
        )
    reprocess_corrections(warehouse, corrections_df, RUN)
    snapshot_before_rerun = snapshot_warehouse(warehouse)
    reprocess_corrections(warehouse, corrections_df, RUN)

    assert snapshot_warehouse(warehouse) == snapshot_before_rerun
    assert values(warehouse.facts, "flight_price_id", "airline", "batch_id") == [
        (1, "Alpha Air", "first")
    ]
    assert values(warehouse.airline_fares, "airline") == ["Alpha Air"]
    columns = [
        "id",
        "base_fare_bdt",
        "quarantine_reason_summary",
        "quarantine_notes",
        "file_name",
        "batch_id",
    ]
    assert values(warehouse.quarantine, *columns) == [
        (2, 1000, "; Invalid duration", "seen", "a.csv", "old"),
        (3, -5, None, "seen", "a.csv", "old"),
    ]


def test_rollback_removes_batch_from_facts_quarantine_and_kpis(warehouse):
    historical_facts = [
        make_fact(1, ingestion_timestamp=EARLIER),
        make_fact(2, batch_id=None),
        make_fact(3, batch_id="new", ingestion_timestamp=None),
    ]
    store(warehouse.facts, historical_facts)
    store(warehouse.facts, [make_fact(4, batch_id="new", airline="Gone")], "new")
    store(
        warehouse.quarantine,
        [
            make_quarantined_row(5),
            make_quarantined_row(6, batch_id="new"),
            make_quarantined_row(7, batch_id=None),
        ],
    )
    refresh_kpis(warehouse, RUN)

    rollback_batch(warehouse, latest_batch_id(warehouse.facts.read()), RUN)

    assert values(warehouse.facts, "flight_price_id") == [1, 2]
    assert values(warehouse.quarantine, "id") == [5, 7]
    assert values(warehouse.airline_bookings, "airline", "booking_count") == [
        ("Alpha Air", 2)
    ]


def test_deduplication_removes_reloaded_rows_and_preserves_original_batch(warehouse):
    store(
        warehouse.facts,
        [
            make_fact(1, batch_id=None),
            make_fact(4, batch_id=None),
            make_fact(2),
            make_fact(3, "5.00"),
        ],
    )
    assert values(deduplicate_facts(warehouse, RUN)) == [(2, "old", 1, None)]
    assert values(deduplicate_facts(warehouse, RUN)) == []
    assert values(warehouse.facts, "flight_price_id") == [1, 3, 4]
    assert values(warehouse.airline_bookings, "booking_count") == [3]


def test_lookup_table_preserves_values(spark, awkward_dir, tmp_path):
    facts_df = read_table(spark, awkward_dir, "fare_facts")
    assert values(
        LookupTable.build(facts_df, str(tmp_path), FACT_LAYOUT).read()
    ) == values(facts_df)


def test_lookups_support_month_partition_pruning_and_route_data_skipping(
    strained_spark, tmp_path
):
    rows = [
        make_fact(row_id, route=(f"A{row_id % 50:02}", "BBB")) for row_id in range(600)
    ] + [make_fact(600, day=date(2025, 4, 30))]
    table = LookupTable.build(
        make_df(strained_spark, FACTS, rows), str(tmp_path), FACT_LAYOUT
    )

    april_df = table.in_months(date(2025, 4, 1), date(2025, 4, 1))
    assert values(april_df, "flight_price_id") == [600]
    assert (
        "PartitionFilters: [isnotnull(lookup_month"
        in april_df._jdf.queryExecution().executedPlan().toString()
    )

    source_index = FACTS.columns.index("source_iata")
    march_files = tmp_path.glob("facts/lookup_month=202503/*.parquet")
    source_stats = [
        pq.read_metadata(path).row_group(0).column(source_index).statistics
        for path in march_files
    ]
    assert len(source_stats) == 3
    assert sum(stats.min <= "A25" <= stats.max for stats in source_stats) == 1


def test_clustered_table_lookups_reflect_later_writes_and_skip_other_months_and_routes(
    strained_spark, tmp_path
):
    def make_facts(row_ids):
        return [
            make_fact(
                row_id,
                route=(f"A{row_id % 50:02}", "BBB"),
                day=date(2025, 1 + row_id % 3, 1),
            )
            for row_id in row_ids
        ]

    warehouse = Warehouse(strained_spark, str(tmp_path / "warehouse"))
    store(warehouse.facts, make_facts(range(30_000)))
    cluster_tables(warehouse)
    initial_segments = warehouse.facts.segments()

    table = Warehouse(strained_spark, warehouse.location).facts
    store(table, make_facts(range(30_000, 60_000)))
    assert table.segments()[:1] == initial_segments
    table.delete_where(col("flight_price_id") == 2)
    pq.write_table(
        make_arrow_table(FACTS, make_facts([60_001, 60_002])), tmp_path / "late.parquet"
    )
    table.attach(str(tmp_path / "late.parquet"))

    march_df = table.in_months(date(2025, 3, 1), date(2025, 3, 31))
    assert values(march_df, "flight_price_id") == list(range(5, 60_003, 3))
    assert count_scanned_rows(march_df) < 25_000
    assert count_scanned_rows(table.read().filter("source_iata = 'A25'")) < 30_000
