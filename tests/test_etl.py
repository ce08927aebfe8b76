"""End-to-end ETL tests covering incremental batches, replays, failure recovery and the quality gate."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from farehouse.plans.batches import StageOrderError
from farehouse.plans.etl import run_etl, run_etl_per_file
from farehouse.plans.ingest import ingest_csv, ingest_new_files
from farehouse.plans.trial import InjectedFailure, with_failure_after_write
from farehouse.plans.validate import validate_batch
from farehouse.runs import Policy, Run
from farehouse.sources.deliveries import scan_csv
from farehouse.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    RUN,
    snapshot_warehouse,
    make_invalid_record,
    make_record,
    values,
    write_csv,
)

LATER_RUN = Run("007", NOW + timedelta(days=1))
MIXED_RECORDS = [
    make_record(total_fare_bdt="9999"),
    make_invalid_record(),
    make_record(
        airline="Beta",
        seasonality="Eid",
        base_fare_bdt="50",
        source="BBB",
        destination="AAA",
    ),
]


@pytest.fixture
def delivery(inbox):
    return write_csv(inbox / "fares.csv", MIXED_RECORDS)


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("undisturbed")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    run_etl(warehouse, write_csv(base_dir / "fares.csv", MIXED_RECORDS), RUN)
    return warehouse


def test_initial_run_populates_all_tables(undisturbed):
    assert values(undisturbed.staging, "id", "file_name", "is_valid") == [
        (row_id, "fares.csv", True) for row_id in (1, 3)
    ]
    assert values(
        undisturbed.quarantine,
        "id",
        "source_row_number",
        "batch_id",
        "quarantine_timestamp",
    ) == [(2, 2, "first", NOW)]
    assert values(
        undisturbed.facts,
        "flight_price_id",
        "departure_date",
        "is_peak_season",
        "total_fare_bdt",
    ) == [
        (1, date(2025, 3, 1), False, Decimal(1150)),
        (3, date(2025, 3, 1), True, Decimal(200)),
    ]
    assert values(undisturbed.airline_fares) == [
        ("Alpha Air", 1150, 1, NOW),
        ("Beta", 200, 1, NOW),
    ]
    assert values(undisturbed.airline_bookings) == [
        ("Alpha Air", 1, NOW),
        ("Beta", 1, NOW),
    ]
    assert values(undisturbed.season_fares) == [
        ("Eid", True, 200, 1, NOW),
        ("Regular", False, 1150, 1, NOW),
    ]
    assert values(undisturbed.top_routes, "route_name") == ["AAA to BBB", "BBB to AAA"]
    assert values(undisturbed.validation_summaries) == [
        ("first", None, 3, 2, 1, Decimal("33.33"), True, True)
    ]
    assert values(undisturbed.rule_hits, "rule_no", "flagged_rows") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 0),
    ]


def test_second_batch_appends_rows_and_replay_preserves_ids(warehouse, delivery):
    run_etl(warehouse, delivery, RUN)
    run_etl(warehouse, delivery, replace(LATER_RUN, time=NOW))
    actual = values(warehouse.facts, "flight_price_id", "batch_id")
    assert actual == [(1, "first"), (3, "first"), (4, "007"), (6, "007")]
    assert values(warehouse.airline_fares) == [
        ("Alpha Air", 1150, 2, NOW),
        ("Beta", 200, 2, NOW),
    ]

    snapshot_before_replay = snapshot_warehouse(warehouse)
    run_etl(warehouse, delivery, RUN)
    assert snapshot_warehouse(warehouse) == snapshot_before_replay


def test_replay_exceeding_its_id_range_gets_new_ids(warehouse, inbox, delivery):
    ingest_csv(warehouse, delivery, RUN)
    ingest_csv(warehouse, delivery, LATER_RUN)
    ingest_csv(warehouse, write_csv(inbox / "longer.csv", [make_record()] * 4), RUN)
    assert values(warehouse.staging, "id") == [4, 5, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("resume", [True, False])
def test_restart_after_any_write_matches_uninterrupted_run(
    warehouse, delivery, undisturbed, resume
):
    for table_name in [
        "id_ranges",
        "staging",
        "quarantine",
        "rule_hits",
        "facts",
        "season_fares",
    ]:
        with pytest.raises(InjectedFailure, match=table_name):
            run_etl(
                with_failure_after_write(warehouse, table_name),
                delivery,
                RUN,
                resume=resume,
            )
    run_etl(warehouse, delivery, RUN, resume=resume)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(undisturbed)
    assert values(warehouse.validation_summaries) == values(
        undisturbed.validation_summaries
    )


def test_reingesting_corrected_file_removes_its_quarantined_rows(warehouse, inbox):
    for records in (
        [make_invalid_record(), make_record()],
        [make_record(), make_record()],
    ):
        ingest_csv(warehouse, write_csv(inbox / "fares.csv", records), RUN)
        validate_batch(warehouse, RUN)
    assert values(warehouse.quarantine) == []
    assert values(warehouse.staging, "id") == [1, 2]


def test_empty_input_succeeds_without_modifying_facts_or_kpis(warehouse, inbox):
    summary = run_etl(warehouse, write_csv(inbox / "fares.csv", []), RUN)
    assert tuple(summary) == ("first", None, 0, 0, 0, 0, False, True)
    assert [table.version() for table in warehouse.analytics_tables] == [1] * 5


def test_missing_input_writes_nothing(warehouse, inbox):
    with pytest.raises(AnalysisException):
        run_etl(warehouse, str(inbox / "nothing.csv"), RUN)
    assert not Path(warehouse.location).exists()


def test_total_fare_overflow_fails_load(warehouse, inbox):
    path = write_csv(
        inbox / "fares.csv", [make_record(), make_record(base_fare_bdt="9999999999.99")]
    )
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        run_etl(warehouse, path, RUN)
    assert values(warehouse.facts) == []


def test_policy_configures_quality_gate_peak_seasons_top_routes_and_time_format(
    warehouse, inbox
):
    timestamps = {
        "departure_date_time": "01.03.2025 08:00",
        "arrival_date_time": "01.03.2025 09:00",
    }
    path = write_csv(
        inbox / "fares.csv",
        [make_record(**timestamps), make_record(source="CCC", **timestamps)]
        + [make_record()] * 38,
    )
    policy = Policy(
        max_invalid_pct=Decimal(95),
        peak_seasons=("Regular",),
        top_route_count=1,
        time_format="dd.MM.yyyy HH:mm",
    )
    run_etl(warehouse, path, replace(RUN, policy=policy))
    assert values(warehouse.facts, "is_peak_season") == [True, True]
    assert values(warehouse.top_routes, "route_name") == ["AAA to BBB"]


def test_polling_ingests_each_file_exactly_once_after_failure(
    warehouse, inbox, delivery
):
    with pytest.raises(InjectedFailure):
        ingest_new_files(
            with_failure_after_write(warehouse, "staging"), str(inbox), RUN
        )
    write_csv(inbox / "more [1].csv", [make_record()])
    write_csv(inbox / "none.csv", [])
    assert ingest_new_files(warehouse, str(inbox), RUN) == 1

    write_csv(inbox / "none.csv", [make_record()])
    versions = [table.version() for table in warehouse.tables.values()]
    assert ingest_new_files(warehouse, str(inbox), LATER_RUN) == 0
    assert [table.version() for table in warehouse.tables.values()] == versions
    assert values(warehouse.staging, "id", "file_name") == [
        *((n, "fares.csv") for n in (1, 2, 3)),
        (4, "more [1].csv"),
    ]


def test_polling_rejects_new_files_with_duplicate_names(warehouse, inbox, delivery):
    (inbox / "later").mkdir()
    write_csv(inbox / "later" / "fares.csv", MIXED_RECORDS)
    with pytest.raises(ValueError, match="remembered by name"):
        ingest_new_files(warehouse, str(inbox), RUN)
    assert not warehouse.staging.exists()


def test_polling_ingests_hidden_file_exactly_once(warehouse, inbox):
    write_csv(inbox / "_late 1%.csv", MIXED_RECORDS)
    assert [
        ingest_new_files(warehouse, str(inbox), run) for run in (RUN, LATER_RUN)
    ] == [3, 0]
    assert values(warehouse.staging, "file_name") == ["_late 1%.csv"] * 3
