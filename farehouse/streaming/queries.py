"""Named queries for the streaming jobs.

Each replays a dataset table in batches, restarts the job midway, and returns the stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.plans.trial import trial_warehouse
from farehouse.runtime import scratch_path
from farehouse.schemas import ROUTE, SEASON
from farehouse.sources.datasets import read_table
from farehouse.streaming import kpis, quality, records
from farehouse.streaming.deliveries import load_arriving_files
from farehouse.streaming.feeds import (
    create_delivery_feed,
    play_with_restart,
    create_table_feed,
)


def stream_csv_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming CSV files with a per-file quality gate and return the final airline fare KPI."""
    warehouse = trial_warehouse(spark, data_dir)
    feed = create_delivery_feed(read_table(spark, data_dir, "fare_csv_lines"))
    play_with_restart(
        [load_arriving_files(warehouse, feed.watched, _progress_path(spark))], [feed]
    )
    return warehouse.airline_fares.read().drop("last_updated")


def stream_validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of staged rows and return each row's target table and validation message."""
    warehouse = trial_warehouse(spark, data_dir)
    feed, staged_df = create_table_feed(
        read_table(spark, data_dir, "fare_staging"), "id"
    )
    play_with_restart(
        [
            quality.validate_rows(
                staged_df, *warehouse.staging_tables, _progress_path(spark)
            )
        ],
        [feed],
    )
    clean_df = warehouse.staging.read().withColumn("stored_in", lit("clean"))
    rejected_df = warehouse.quarantine.read().withColumn("stored_in", lit("quarantine"))
    combined_df = clean_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(
        "id", "stored_in", "validation_message", "file_name", "source_row_number"
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a stream of staged rows and return the invalid row percentage and alert flag per hour."""
    table = trial_warehouse(spark, data_dir).table(quality.HOURLY_QUALITY)
    feed, staged_df = create_table_feed(
        read_table(spark, data_dir, "fare_staging"), "id"
    )
    play_with_restart(
        [quality.watch_hourly_quality(staged_df, table, _progress_path(spark))], [feed]
    )
    return table.read()


def stream_seasonal_kpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the seasonal KPI from a stream of facts and return its rows with a ``refreshed`` flag."""
    table = trial_warehouse(spark, data_dir, "season_fares").season_fares
    source_df = read_table(spark, data_dir, "fare_facts").select(
        "flight_price_id", *SEASON, "total_fare_bdt"
    )
    feed, facts_df = create_table_feed(source_df, "flight_price_id")
    play_with_restart(
        [kpis.maintain_season_fares(facts_df, table, _progress_path(spark))], [feed]
    )
    refreshed_df = source_df.select(*SEASON, lit(True).alias("refreshed")).distinct()
    return (
        table.read()
        .drop("last_updated")
        .join(refreshed_df, list(SEASON), "left")
        .fillna({"refreshed": False})
    )


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes from a stream of facts and return the 20 most booked per ingestion month."""
    table = trial_warehouse(spark, data_dir).table(kpis.MONTHLY_TOP_ROUTES)
    source_df = read_table(spark, data_dir, "fare_facts").select(
        "flight_price_id", *ROUTE, "total_fare_bdt", "ingestion_timestamp"
    )
    feed, facts_df = create_table_feed(source_df, "flight_price_id")
    play_with_restart(
        [kpis.maintain_monthly_top_routes(facts_df, table, _progress_path(spark))],
        [feed],
    )
    return table.read()


def stream_daily_bookings_with_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream facts, store late arrivals separately, and return on-time and late bookings per airline and day."""
    warehouse = trial_warehouse(spark, data_dir)
    daily_table = warehouse.table(kpis.DAILY_BOOKINGS)
    late_table = warehouse.table(kpis.LATE_FACTS)
    feed, facts_df = create_table_feed(
        read_table(spark, data_dir, "fare_facts"), "flight_price_id"
    )
    play_with_restart(
        kpis.maintain_daily_bookings(
            facts_df, daily_table, late_table, _progress_path(spark)
        ),
        [feed],
    )
    return daily_table.read()


def stream_drop_restaged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of staged rows and return one row per source record with its occurrence count."""
    table = trial_warehouse(spark, data_dir).table(records.SOURCE_RECORDS)
    feed, staged_df = create_table_feed(
        read_table(spark, data_dir, "fare_staging"), "id"
    )
    with records.use_rocksdb_state_store(spark):
        play_with_restart(
            [records.deduplicate_staged_rows(staged_df, table, _progress_path(spark))],
            [feed],
        )
    records.compact_source_records(table)
    return table.read().select(
        "id", "file_name", "source_row_number", "airline", "total_fare_bdt", "copies"
    )


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the correction and quarantine streams and return corrections made within 14 days of quarantine."""
    table = trial_warehouse(spark, data_dir).table(records.CORRECTION_MATCHES)
    quarantine_feed, quarantined_df = create_table_feed(
        read_table(spark, data_dir, "fare_quarantine").select(
            "id", "quarantine_timestamp"
        ),
        "id",
    )
    correction_feed, corrections_df = create_table_feed(
        read_table(spark, data_dir, "fare_corrections").select(
            "correction_id", "id", "corrected_at"
        ),
        "correction_id",
    )
    writer = records.match_corrections(
        quarantined_df, corrections_df, table, _progress_path(spark)
    )
    with records.use_rocksdb_state_store(spark):
        play_with_restart([writer], [quarantine_feed, correction_feed])
    return table.read()


def _progress_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream-progress")
