"""Ingestion stage: load source CSV files into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    lit,
    size,
    when,
    zeroifnull,
)

from farehouse.functions.csv_text import TimeFormat
from farehouse.functions.dates import audit_timestamp
from farehouse.operators.ingest import apply_defaults, assign_ids, conform_types
from farehouse.operators.keys import filter_to_key_range
from farehouse.operators.rules import rule_constraints
from farehouse.plans.batches import INGESTED, get_batch_ids, reserve_ids, in_id_ranges
from farehouse.runs import Run
from farehouse.runtime import materialize
from farehouse.schemas import RECORD
from farehouse.sources.deliveries import (
    Deliveries,
    list_deliveries,
    collect_readable_paths,
    scan_csv,
)
from farehouse.sources.warehouse import Warehouse


def ingest_csv(warehouse: Warehouse, path: str, run: Run) -> None:
    """Stage all records from the files under ``path``. A missing path raises before anything is written."""
    stage_deliveries(
        warehouse, scan_csv(warehouse.spark, path, run.policy.multiline), run
    )


def stage_deliveries(
    warehouse: Warehouse,
    deliveries: Deliveries,
    run: Run,
    files: DataFrame | None = None,
) -> None:
    """Stage ``deliveries``, optionally limited to ``files``, replacing the batch's previously staged rows."""
    record_count = (
        deliveries.record_count
        if files is None
        else files.agg(F.sum("record_count")).first()[0] or 0
    )
    first_id = reserve_ids(warehouse, run.batch_id, record_count)
    append_staging(warehouse, build_staging_rows(deliveries, run, first_id, files), run)


def build_staging_rows(
    deliveries: Deliveries, run: Run, first_id: int, files: DataFrame | None = None
) -> DataFrame:
    """Convert source records to typed staging rows with ids, lineage and audit timestamps."""
    return (
        deliveries.fields()
        .transform(assign_ids, deliveries.files if files is None else files, first_id)
        .transform(conform_types, time_format=run.policy.time_format)
        .transform(apply_defaults, run.time)
    )


def append_staging(warehouse: Warehouse, df: DataFrame, run: Run) -> None:
    """Atomically append a batch to staging by column name. A replay replaces the batch's existing rows."""
    table = warehouse.staging
    reserved_ranges = (
        get_batch_ids(warehouse, run.batch_id).ever if table.segments() else ()
    )
    retained_segments, stale_segments = table.without_load(
        run.batch_id, in_id_ranges("id", reserved_ranges)
    )
    table.commit(
        [*retained_segments, table.write(df, run.batch_id, INGESTED)], stale_segments
    )


def ingest_strict(warehouse: Warehouse, path: str, run: Run) -> DataFrame:
    """Stage only the files that fully match the schema and return the ``validate_file_schemas`` results."""
    deliveries = scan_csv(warehouse.spark, path, run.policy.multiline)
    validation_df = materialize(
        validate_file_schemas(deliveries, run.policy.time_format)
    )
    stage_deliveries(warehouse, deliveries, run, files=validation_df.filter("accepted"))
    return validation_df


def validate_file_schemas(
    deliveries: Deliveries, time_format: TimeFormat = None
) -> DataFrame:
    """Check each file's header and records against the declared schema.

    Business rule violations such as a negative fare don't reject a file; the validation stage handles them.
    """
    header_columns = col("column_names")
    required = lit([field.name for field in RECORD.fields if field.required])
    mismatches = concat(
        array_except(required, header_columns),
        array_except(header_columns, lit(RECORD.columns)),
    )
    bad_row_number = when(
        col("has_surplus_fields") | rule_constraints().broken, col("source_row_number")
    )
    error_stats_df = (
        conform_types(deliveries.fields(), time_format=time_format)
        .select("file_name", bad_row_number.alias("bad_row"))
        .groupBy("file_name")
        .agg(
            count("bad_row").alias("bad_records"),
            F.min("bad_row").alias("first_bad_row"),
        )
    )
    return (
        deliveries.files.join(error_stats_df, "file_name", "left")
        .select(
            "file_name",
            "record_count",
            (header_columns.isNull() | (size(mismatches) > 0)).alias("bad_header"),
            zeroifnull("bad_records").alias("bad_records"),
            "first_bad_row",
        )
        .withColumn("accepted", ~col("bad_header") & (col("bad_records") == 0))
    )


def ingest_new_files(warehouse: Warehouse, folder: str, run: Run) -> int:
    """Incrementally stage new files in ``folder``, identified by name, and return their record count.

    Previously ingested files are never opened. The processed files table is written last: if the job
    fails just before that, the file names in the staged rows still prevent duplicate ingestion.
    """
    listing_df = list_deliveries(warehouse.spark, folder)
    untracked_df = materialize(
        listing_df.join(warehouse.processed_files.read(), "file_name", "left_anti")
    )
    stored_df = (
        warehouse.staging.read()
        .select("file_name")
        .union(warehouse.quarantine.read().select("file_name"))
    )
    ingested_df = filter_to_key_range(stored_df, untracked_df, "file_name").distinct()
    paths = collect_readable_paths(
        untracked_df.join(ingested_df, "file_name", "left_anti")
    )
    if not paths:
        return 0

    deliveries = scan_csv(warehouse.spark, paths, run.policy.multiline)
    if deliveries.has_shared_names:
        raise ValueError(
            f"Files are remembered by name, but several new ones in {folder} have the same."
        )
    first_id = reserve_ids(warehouse, run.batch_id, deliveries.record_count, anew=False)
    warehouse.staging.append(
        build_staging_rows(deliveries, run, first_id), run.batch_id
    )
    audit_columns = {
        "batch_id": lit(run.batch_id),
        "processed_at": audit_timestamp(run.time),
    }
    warehouse.processed_files.append(
        deliveries.files.withColumns(audit_columns), run.batch_id
    )
    return deliveries.record_count
