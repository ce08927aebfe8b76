"""Integration tests for batch jobs: replays after repairs, and loads after failed quality gates and rollbacks."""

import pytest
from farehouse.plans.batches import StageOrderError, compact_tables
from farehouse.plans.etl import run_etl, run_etl_per_file
from farehouse.plans.ingest import ingest_csv
from farehouse.plans.repairs import reprocess_corrections, rollback_batch
from farehouse.plans.validate import validate_batch
from farehouse.runs import Run
from farehouse.sources.datasets import TABLES
from farehouse.sources.deliveries import scan_csv
from tests.support import (
    NOW,
    snapshot_warehouse,
    make_df,
    make_invalid_record,
    make_record,
    values,
    write_csv,
)

A, B, C = (Run(name, NOW) for name in "ABC")
MOSTLY_INVALID_RECORDS = [make_record(airline="Held")] + [make_invalid_record()] * 10


@pytest.fixture
def delivery(inbox):
    return write_csv(
        inbox / "fares.csv",
        [make_record(), make_invalid_record(), make_record(airline="Beta")],
    )


def fact_ids(warehouse):
    return values(warehouse.facts, "flight_price_id")


def test_replay_does_not_requarantine_corrected_row(spark, warehouse, delivery):
    run_etl(warehouse, delivery, A)
    reprocess_corrections(
        warehouse,
        make_df(
            spark, TABLES["fare_corrections"], [make_record(correction_id=1, id=2)]
        ),
        B,
    )
    corrected_snapshot = snapshot_warehouse(warehouse)
    assert run_etl(warehouse, delivery, A).invalid_count == 1
    assert snapshot_warehouse(warehouse) == corrected_snapshot
    assert (fact_ids(warehouse), values(warehouse.quarantine)) == ([1, 2, 3], [])
