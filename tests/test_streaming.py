"""Tests for stream recovery from a failure between a table write and the micro-batch's checkpoint commit."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farehouse.definitions import load_sql_definition
from farehouse.plans.trial import InjectedFailure, trial_warehouse
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import feeds, queries, records
from tests.support import NOW, assert_same_rows, make_df, run_sql, values

CRASH_AFTER = {
    queries.stream_csv_to_kpis: "facts",
    queries.stream_validate_and_quarantine: "quarantine",
    queries.stream_quality_alerts: "hourly_quality",
    queries.stream_seasonal_kpi_upsert: "season_fares",
    queries.stream_top_routes: "monthly_top_routes",
    queries.stream_daily_bookings_with_late: "late_facts",
    queries.stream_drop_restaged_rows: "source_records",
    queries.stream_match_corrections: "correction_matches",
}


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


class CrashInjector:
    """Runs a named query's streams and injects one failure in the second input wave, after ``table`` is written."""

    def __init__(self, table):
        self.table = table
        self.armed = False
        self.happened = False
        self.warehouse = None

    def trial_warehouse(self, spark, *args):
        self.warehouse = Warehouse(
            spark, trial_warehouse(spark, *args).location, self._on_change
        )
        return self.warehouse

    def play(self, writers, sources):
        for wave in reversed(range(feeds.WAVES)):
            self.armed = wave == 1
            for feed in sources:
                feed.release(wave)
            for writer in writers:
                if self.armed:
                    with suppress(StreamingQueryException):
                        run_available_now(writer)
                run_available_now(writer)

    def _on_change(self, table):
        if self.armed and table == self.table:
            self.armed, self.happened = False, True
            raise InjectedFailure


@pytest.fixture(scope="module")
def after_crash(spark, dataset_dirs):
    """Run the queries concurrently and map each to a future holding its result and crash injector."""
    thread_state = threading.local()

    def run_with_crash(query):
        thread_state.crash = CrashInjector(CRASH_AFTER[query])
        return (
            query(spark.newSession(), dataset_dirs["sf0.001"]).toArrow(),
            thread_state.crash,
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(
            queries,
            "trial_warehouse",
            lambda *args: thread_state.crash.trial_warehouse(*args),
        )
        patch.setattr(
            queries, "play_with_restart", lambda *args: thread_state.crash.play(*args)
        )
        return {query: pool.submit(run_with_crash, query) for query in CRASH_AFTER}


@pytest.mark.parametrize("query", CRASH_AFTER)
def test_batch_replay_does_not_lose_or_duplicate_rows(after_crash, dataset_dirs, query):
    actual, injector = after_crash[query].result()
    assert injector.happened
    assert_same_rows(
        actual, run_sql(dataset_dirs["sf0.001"], load_sql_definition(query))
    )


def test_late_facts_are_recorded_exactly_once(after_crash):
    _, injector = after_crash[queries.stream_daily_bookings_with_late].result()
    tables = injector.warehouse.tables
    late_ids = values(tables["late_facts"], "flight_price_id")
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(values(tables["daily_bookings"], "late_bookings"))
        > 0
    )


def test_ingested_records_get_unique_ids_and_are_stored_exactly_once(after_crash):
    _, injector = after_crash[queries.stream_csv_to_kpis].result()
    warehouse = injector.warehouse
    ids = sorted(values(warehouse.staging, "id") + values(warehouse.quarantine, "id"))
    assert ids == list(
        range(1, sum(values(warehouse.validation_summaries, "total_rows")) + 1)
    )
    fact_ids = values(warehouse.facts, "flight_price_id")
    assert (
        len(set(fact_ids))
        == len(fact_ids)
        == sum(values(warehouse.season_fares, "record_count"))
    )


def test_correction_arriving_before_and_after_its_row_matches_once(
    spark, warehouse, tmp_path
):
    spec = records.CORRECTION_MATCHES
    events_dir = tmp_path / "events"
    events_dir.mkdir()
    events_df = spark.readStream.schema(spec.schema).parquet(str(events_dir))
    matches_table = warehouse.table(spec)
    writer = records.match_corrections(
        events_df, events_df, matches_table, str(tmp_path / "progress")
    )
    correction = {"correction_id": 7, "id": 1, "corrected_at": NOW}
    for event in (correction, {"id": 1, "quarantine_timestamp": NOW}, correction):
        make_df(spark, spec, [event]).write.mode("append").parquet(str(events_dir))
        run_available_now(writer)
    assert values(matches_table) == [(7, 1, NOW, NOW, 0)]


def test_small_batch_write_amplification_is_at_most_2x(
    strained_spark, dataset_dirs, warehouse, monkeypatch
):
    monkeypatch.setattr(feeds, "WAVES", 12)
    monkeypatch.setattr(queries, "trial_warehouse", lambda *args: warehouse)
    input_count = sum(
        values(
            queries.stream_drop_restaged_rows(strained_spark, dataset_dirs["sf0.001"]),
            "copies",
        )
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.location).rglob("*.parquet")
        )
        <= 2 * input_count
    )
