"""End-to-end ETL pipeline: CSV ingestion, staging, validation and quarantine, fact load and KPI tables.

Each stage commits its output on completion, and a failed stage stops the downstream ones. Rerunning
a batch replaces its rows under the same ids without affecting other batches, so to recover from
any interruption, rerun the job with the same batch id and run time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row

from farehouse.plans.ingest import stage_deliveries
from farehouse.plans.load import load_batch
from farehouse.plans.validate import validate_batch, validate_each_file
from farehouse.runs import Run
from farehouse.sources.deliveries import Deliveries, scan_csv
from farehouse.sources.warehouse import Warehouse


def run_etl(
    warehouse: Warehouse, input_path: str, run: Run, resume: bool = False
) -> Row:
    """Load the CSV files under ``input_path`` as one batch and return its validation summary.

    If ``resume`` is true, stages completed by an interrupted run of this batch are skipped.
    Raises ``QualityGateError`` before any fact is written if too many records are invalid.
    """
    if not (resume and warehouse.staging.segments(run.batch_id)):
        _ingest(
            warehouse, scan_csv(warehouse.spark, input_path, run.policy.multiline), run
        )
    summary = validate_batch(warehouse, run)
    load_batch(warehouse, run)
    return summary


def run_etl_per_file(
    warehouse: Warehouse, deliveries: Deliveries, run: Run
) -> DataFrame:
    """Load each file as a separate batch, using one set of Spark jobs regardless of the number of files.

    Files that fail the quality gate are excluded without blocking the rest. Returns per-file validation summaries.
    """
    run = replace(run, per_file=True)
    _ingest(warehouse, deliveries, run)
    summaries = validate_each_file(warehouse, run, deliveries.files)
    load_batch(warehouse, run)
    return summaries


def _ingest(warehouse: Warehouse, deliveries: Deliveries, run: Run) -> None:
    for table in [*warehouse.staging_tables, *warehouse.analytics_tables]:
        table.create()
    stage_deliveries(warehouse, deliveries, run)
