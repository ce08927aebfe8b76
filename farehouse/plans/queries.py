"""Batch jobs exposed as named queries. Each runs a job on a dataset in isolation and returns its stored output."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext, suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, zeroifnull

from farehouse.operators import kpis
from farehouse.operators.ingest import conform_types
from farehouse.operators.keys import KeyConflictError, check_primary_key
from farehouse.operators.quality import QualityGateError
from farehouse.plans import setup
from farehouse.plans.etl import run_etl, run_etl_per_file
from farehouse.plans.ingest import ingest_csv, ingest_new_files, ingest_strict
from farehouse.plans.kpis import prune_top_routes, refresh_kpis
from farehouse.plans.lookups import LookupTable, cluster_tables
from farehouse.plans.repairs import (
    latest_batch_id,
    deduplicate_facts,
    reprocess_corrections,
    rollback_batch,
)
from farehouse.plans.trial import (
    KPI_TABLE_NAMES,
    TRIAL_RUN,
    control_totals,
    id_and_fare_totals,
    run_with_injected_failure,
    kpi_overview,
    create_trial_inbox,
    trial_warehouse,
)
from farehouse.plans.validate import validate_batch
from farehouse.runtime import run_concurrently, materialize, scratch_path
from farehouse.schemas import (
    FACT_KEY,
    FACTS,
    KPI_TABLES,
    MONEY_TOTAL,
    QUARANTINE,
    TEXT,
    VALIDATION_SUMMARIES,
)
from farehouse.sources.clustered import LAYOUTS
from farehouse.sources.csv_export import read_monthly_csv, write_monthly_csv
from farehouse.sources.datasets import read_table
from farehouse.sources.deliveries import list_deliveries, scan_csv, write_deliveries
from farehouse.sources.tables import Table


@dataclass(frozen=True)
class LookupFilters:
    """Filter values for each lookup type. Date ranges are inclusive (start month, end month) pairs."""

    route: tuple[str, str] = ("VJS", "TTH")
    airline: str = "Air Nafojorn"
    season: str = "Eid"
    departure: tuple[date, date] = (date(2025, 12, 1), date(2025, 12, 1))
    quarantine_time: tuple[date, date] = (date(2025, 8, 1), date(2025, 8, 1))
    reason: str = "; Invalid duration"


ONE_MONTH_FILTERS = LookupFilters()
OPEN_ENDED_FILTERS = LookupFilters(quarantine_time=(date(2025, 8, 1), date.max))


def init_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run staging setup twice with an existing quarantine table; return both tables' columns and row counts."""
    warehouse = trial_warehouse(spark, data_dir, "quarantine")
    for _ in range(2):
        setup.init_staging_tables(spark, warehouse.location)
    return setup.describe_tables(warehouse.staging_tables)


def init_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analytics setup twice with an existing fact table; return all five tables' columns and row counts."""
    warehouse = trial_warehouse(spark, data_dir, "facts")
    for _ in range(2):
        setup.init_analytics_tables(spark, warehouse.location)
    return setup.describe_tables(warehouse.analytics_tables)


def ingest_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all source files and return the typed staging rows with ids and lineage."""
    warehouse = trial_warehouse(spark, data_dir)
    ingest_csv(warehouse, create_trial_inbox(spark, data_dir), TRIAL_RUN)
    return warehouse.staging.read()


def ingest_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or reject each file as a whole; return its schema validation result and staged row count."""
    warehouse = trial_warehouse(spark, data_dir)
    validation_df = ingest_strict(
        warehouse, create_trial_inbox(spark, data_dir), TRIAL_RUN
    )
    staged_counts_df = (
        warehouse.staging.read()
        .groupBy("file_name")
        .agg(count("*").alias("staged_rows"))
    )
    return validation_df.join(staged_counts_df, "file_name", "left").fillna(
        {"staged_rows": 0}
    )


def incremental_load_new_files(
    spark: SparkSession, data_dir: str, second_arrival_from: str = "fares_2026-02-15"
) -> DataFrame:
    """Poll an inbox three times as files arrive in two groups; return each file's run, row count and id range."""
    warehouse = trial_warehouse(spark, data_dir, "staging", "quarantine")
    initial_segments = warehouse.staging.segments()
    inbox = scratch_path(spark, "inbox")
    lines_df = read_table(spark, data_dir, "fare_csv_lines")
    arrives_first = col("file_name") < second_arrival_from
    for run_number, arrival_filter in enumerate(
        [arrives_first, ~arrives_first, None], start=1
    ):
        if arrival_filter is not None:
            write_deliveries(
                lines_df.filter(arrival_filter), f"{inbox}/arrival-{run_number}"
            )
        ingest_new_files(warehouse, inbox, replace(TRIAL_RUN, batch_id=str(run_number)))

    processed_df = warehouse.processed_files.read().select(
        "file_name", col("batch_id").cast("int").alias("loaded_in_run")
    )
    appended_df = (
        warehouse.staging.scan(
            [
                segment
                for segment in warehouse.staging.segments()
                if segment not in initial_segments
            ]
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_appended"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    files_df = list_deliveries(spark, inbox).select("file_name").distinct()
    return (
        files_df.join(processed_df, "file_name", "left")
        .join(appended_df, "file_name", "left")
        .fillna({"rows_appended": 0})
    )


def split_csv_by_departure_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source files as normalized CSV partitioned by departure month; return monthly control totals."""
    output_dir = scratch_path(spark, "months")
    write_monthly_csv(
        conform_types(scan_csv(spark, create_trial_inbox(spark, data_dir)).fields()),
        output_dir,
    )
    return (
        read_monthly_csv(spark, output_dir)
        .groupBy("departure_month")
        .agg(
            count("*").alias("record_count"),
            count_distinct("airline").alias("airlines"),
            zeroifnull(F.sum("base_fare_bdt")).cast(MONEY_TOTAL).alias("base_fare_sum"),
            zeroifnull(F.sum(length("source_name"))).alias("name_chars"),
        )
    )


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all staged rows and return each row's validation result and destination table."""
    warehouse = trial_warehouse(spark, data_dir, "staging", "quarantine")
    validate_batch(warehouse, TRIAL_RUN)
    valid_df, rejected_df = (
        table.read(TRIAL_RUN.batch_id).withColumn("stored_in", lit(table.spec.name))
        for table in warehouse.staging_tables
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "id",
        "is_valid",
        "validation_message",
        "stored_in",
        "quarantine_reason_summary",
        "batch_id",
        "quarantine_timestamp",
    )


def refresh_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert KPIs for the whole fact table into the existing KPI tables and return all their rows."""
    warehouse = trial_warehouse(spark, data_dir, "facts", *KPI_TABLE_NAMES)
    refresh_kpis(warehouse, TRIAL_RUN)
    return kpi_overview(warehouse)


def top_routes_refresh_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the route table to the current top 20 and return which routes entered, stayed or dropped."""
    return prune_top_routes(
        trial_warehouse(spark, data_dir, "facts", "top_routes"), TRIAL_RUN
    )


def fare_etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL on all source files into an empty warehouse and return the four KPI tables."""
    warehouse = trial_warehouse(spark, data_dir)
    run_etl(warehouse, create_trial_inbox(spark, data_dir), TRIAL_RUN)
    return kpi_overview(warehouse).drop("last_updated")


def etl_next_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch to existing data, then replay it; return each batch's row counts, id ranges and fare totals."""
    warehouse = trial_warehouse(
        spark, data_dir, "quarantine", "facts", *KPI_TABLE_NAMES
    )
    inbox = create_trial_inbox(spark, data_dir)
    for _ in range(2):
        run_etl(warehouse, inbox, TRIAL_RUN)
    fact_totals_df, quarantine_totals_df = (
        table.read()
        .groupBy(lit(table.spec.name).alias("table_name"), "batch_id")
        .agg(*id_and_fare_totals(*table.spec.key))
        for table in (warehouse.facts, warehouse.quarantine)
    )
    return fact_totals_df.unionByName(quarantine_totals_df)


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure after each stage's first write and resume the ETL; return each table's control totals."""
    warehouse = trial_warehouse(spark, data_dir)
    job = partial(
        run_etl,
        input_path=create_trial_inbox(spark, data_dir),
        run=TRIAL_RUN,
        resume=True,
    )
    for table_name in ("staging", "quarantine", "facts"):
        run_with_injected_failure(job, warehouse, table_name)
    job(warehouse)
    return control_totals([*warehouse.staging_tables, *warehouse.analytics_tables])


def etl_gate_each_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file as a separate batch and return its validation summary and loaded fact count."""
    warehouse = trial_warehouse(spark, data_dir)
    summaries_df = run_etl_per_file(
        warehouse, scan_csv(spark, create_trial_inbox(spark, data_dir)), TRIAL_RUN
    )
    fact_counts_df = (
        warehouse.facts.read().groupBy("batch_id").agg(count("*").alias("facts_loaded"))
    )
    return (
        summaries_df.join(fact_counts_df, "batch_id", "left")
        .drop("batch_id")
        .fillna({"facts_loaded": 0})
    )


def quarantine_reprocess_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to quarantined rows and release the valid ones; return each corrected id's outcome."""
    warehouse = trial_warehouse(spark, data_dir, "quarantine", "facts")
    return reprocess_corrections(
        warehouse, read_table(spark, data_dir, "fare_corrections"), TRIAL_RUN
    )


def rollback_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest batch and return each airline's removed fact count and rebuilt KPI."""
    warehouse = trial_warehouse(spark, data_dir, "quarantine", "facts")
    before_df = warehouse.facts.read()
    batch_id = latest_batch_id(before_df)
    if batch_id is None:
        refresh_kpis(warehouse, TRIAL_RUN, prune=True)
    else:
        rollback_batch(warehouse, batch_id, TRIAL_RUN)
    remaining_count = zeroifnull("record_count")
    return (
        before_df.groupBy("airline")
        .count()
        .join(warehouse.airline_fares.read(), "airline", "left")
        .select(
            "airline",
            lit(batch_id).cast(TEXT).alias("removed_batch_id"),
            (col("count") - remaining_count).alias("removed_rows"),
            remaining_count.alias("record_count"),
            "avg_total_fare_bdt",
        )
    )


def remove_reloaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate facts loaded by later batches and return each with its retained original."""
    return deduplicate_facts(trial_warehouse(spark, data_dir, "facts"), TRIAL_RUN)


def lookup_table_layout(
    spark: SparkSession, data_dir: str, lookups: LookupFilters = ONE_MONTH_FILTERS
) -> DataFrame:
    """Build lookup tables for facts, staging and quarantine and return the totals for each lookup type."""
    warehouse = trial_warehouse(spark, data_dir, "facts", "staging", "quarantine")
    output_dir = scratch_path(spark, "lookups")
    builds = [
        partial(
            LookupTable.build, warehouse.table(layout.spec).read(), output_dir, layout
        )
        for layout in LAYOUTS
    ]
    return _run_lookups(lookups, *run_concurrently(spark, *builds))


def _run_lookups(lookups: LookupFilters, *tables: Table | LookupTable) -> DataFrame:
    facts, staging, quarantine = tables
    facts_df, staging_df, quarantine_df = (table.read() for table in tables)
    source, destination = lookups.route
    in_season = col("seasonality") == lookups.season
    results_by_table = {
        facts: {
            "all": facts_df,
            "route": facts_df.filter(
                (col("source_iata") == source)
                & (col("destination_iata") == destination)
            ),
            "departure": facts.in_months(*lookups.departure),
            "season": facts_df.filter(in_season),
            "airline": facts_df.filter(col("airline") == lookups.airline),
        },
        staging: {
            "all": staging_df,
            "route": staging_df.filter(
                (col("source") == source) & (col("destination") == destination)
            ),
            "departure": staging.in_months(*lookups.departure),
            "season": staging_df.filter(in_season),
        },
        quarantine: {
            "all": quarantine_df,
            "time": quarantine.in_months(*lookups.quarantine_time),
            "reason": quarantine_df.filter(
                col("quarantine_reason_summary").startswith(lookups.reason)
            ),
        },
    }
    totals_dfs = [
        df.agg(
            lit(table.spec.name).alias("table_name"),
            lit(lookup_name).alias("lookup_name"),
            *id_and_fare_totals(*table.spec.key),
        )
        for table, results in results_by_table.items()
        for lookup_name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, totals_dfs)
