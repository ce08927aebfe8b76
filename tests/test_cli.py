"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from farehouse.catalog import discover_queries
from farehouse.cli import main
from farehouse.schemas import AIRLINE_BOOKINGS, STAGING, TOP_ROUTES
from farehouse.sources.datasets import table_path
from tests.support import (
    NOW,
    make_fact,
    make_invalid_record,
    make_record,
    values,
    write_csv,
    write_dataset,
)


@pytest.fixture
def farehouse(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_batch_lifecycle_from_ingest_to_rollback(
    farehouse, warehouse, inbox, tmp_path, capsys
):
    path = write_csv(inbox / "a.csv", [make_record(), make_invalid_record()])
    corrections_dir = write_dataset(
        tmp_path, fare_corrections=[make_record(correction_id=1, id=2, airline="Beta")]
    )
    batch_args = ["--batch-id", "b1", "--run-time", NOW.isoformat()]
    for command, *args in (["init"], ["ingest", path], ["validate"], ["load"]):
        assert farehouse(command, warehouse.location, *args, *batch_args) == 0
    assert values(warehouse.airline_fares) == [("Alpha Air", 1150, 1, NOW)]

    assert (
        farehouse(
            "correct",
            warehouse.location,
            table_path(corrections_dir, "fare_corrections"),
        )
        == 0
    )
    assert farehouse("rollback", warehouse.location, "b1") == 0
    capsys.readouterr()
    assert farehouse("show", warehouse.location, "airline_fares") == 0
    output = capsys.readouterr().out
    assert "Beta" in output
    assert "Alpha Air" not in output


def test_failed_quality_gate_exits_with_status_1(farehouse, warehouse, inbox, capsys):
    path = write_csv(inbox / "a.csv", [make_record(), make_invalid_record()])
    assert farehouse("etl", warehouse.location, path, "--max-invalid-pct", "49.99") == 1
    assert "1 of 2 records" in capsys.readouterr().err


def test_reports_error_for_out_of_order_stage_or_unknown_table(
    farehouse, warehouse, capsys
):
    assert farehouse("load", warehouse.location, "--batch-id", "b1") == 1
    assert "has not been validated" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="top_routes"):
        farehouse("show", warehouse.location, "routes")


def test_attached_history_is_merged_deduplicated_and_compacted(
    farehouse, warehouse, tmp_path, capsys
):
    history = [
        make_fact(1),
        make_fact(2, batch_id="again"),
        make_fact(3, airline="Edited"),
    ]
    data_dir = write_dataset(
        tmp_path, fare_facts=history, fare_staging=[make_record(id=3)]
    )
    for table in ("facts", "staging"):
        assert (
            farehouse(
                "attach",
                warehouse.location,
                table,
                table_path(data_dir, f"fare_{table}"),
            )
            == 0
        )
    assert farehouse("load", warehouse.location, "--mode", "merge") == 0
    assert values(warehouse.airline_bookings, "airline", "booking_count") == [
        ("Alpha Air", 3)
    ]
    assert farehouse("remove-reloads", warehouse.location) == 0
    capsys.readouterr()

    assert farehouse("compact", warehouse.location) == 0

    assert values(warehouse.facts, "flight_price_id") == [1, 3]
    unreferenced_paths = tuple(capsys.readouterr().out.splitlines())
    assert unreferenced_paths
    assert not any(
        path.startswith(unreferenced_paths)
        for table in warehouse.tables.values()
        for path in table.paths()
    )


def test_all_three_stages_succeed_with_no_new_files(farehouse, warehouse, inbox):
    for command, *args in (
        ["ingest", inbox, "--mode", "new-files"],
        ["validate"],
        ["load"],
    ):
        assert farehouse(command, warehouse.location, *args, "--batch-id", "idle") == 0
    assert not warehouse.facts.exists()


def test_cr_line_endings_fail_with_file_name_unless_mixed_flag_is_set(
    farehouse, warehouse, inbox, capsys
):
    path = Path(
        write_csv(
            inbox / "mac.csv", [make_record(departure_date_time="2025-03-01T08:00")]
        )
    )
    path.write_bytes(path.read_bytes().replace(b"\n", b"\r"))
    assert farehouse("etl", warehouse.location, inbox) == 1
    assert "mac.csv" in capsys.readouterr().err
    assert farehouse("lay-out", warehouse.location) == 0
    assert farehouse("etl", warehouse.location, inbox, "--mixed") == 0
    assert values(warehouse.facts, "departure_month") == [3]


def test_watch_processes_available_files_and_exits(
    farehouse, warehouse, inbox, tmp_path
):
    write_csv(inbox / "a.csv", [make_record()])
    assert farehouse("watch", warehouse.location, inbox, tmp_path / "progress") == 0
    assert values(warehouse.facts, "airline") == ["Alpha Air"]


def test_lists_queries_and_exports_results(
    spark, farehouse, awkward_dir, tmp_path, capsys
):
    assert farehouse("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert (
        farehouse("query", "kpi_top_routes", awkward_dir, "--output", tmp_path / "top")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []
