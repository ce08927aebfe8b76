"""Helpers for trial runs, which use an isolated warehouse and inbox so the source dataset is never modified."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from farehouse.operators.kpis import to_common_schema
from farehouse.runs import Run
from farehouse.runtime import scratch_path
from farehouse.schemas import KPI_TABLES, LONG, MONEY, MONEY_TOTAL
from farehouse.sources.datasets import TABLES, read_table, table_path
from farehouse.sources.deliveries import write_deliveries
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse

# A fixed batch id and run time keep trial results comparable across runs.
TRIAL_RUN = Run("run_a", datetime(2026, 3, 1, tzinfo=UTC))

KPI_TABLE_NAMES = tuple(spec.name for spec in KPI_TABLES)

_DATASET_NAMES = {spec.name: name for name, spec in TABLES.items()}


class InjectedFailure(Exception):
    """Raised deliberately to test a job's failure recovery."""


def trial_warehouse(spark: SparkSession, data_dir: str, *table_names: str) -> Warehouse:
    """Create a warehouse in shared scratch space and seed ``table_names`` from the dataset.

    The dataset's files are attached rather than copied, and all changes are written to new files.
    Seeded staging rows are assigned to the ``TRIAL_RUN`` batch.
    """
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for name in table_names:
        load_id = TRIAL_RUN.batch_id if name == "staging" else None
        warehouse.tables[name].attach(
            table_path(data_dir, _DATASET_NAMES[name]), load_id
        )
    return warehouse


def create_trial_inbox(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's source CSV files to a new directory and return its path."""
    inbox = scratch_path(spark, "inbox")
    write_deliveries(read_table(spark, data_dir, "fare_csv_lines"), inbox)
    return inbox


def with_failure_after_write(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a handle to the same warehouse that raises ``InjectedFailure`` after a write to ``table_name``."""

    def inject_failure(changed_table: str) -> None:
        if changed_table == table_name:
            raise InjectedFailure(f"Stopped after writing {changed_table}.")

    return Warehouse(warehouse.spark, warehouse.location, on_change=inject_failure)


def run_with_injected_failure(
    job: Callable[[Warehouse], object], warehouse: Warehouse, table_name: str
) -> None:
    """Run ``job`` and abort it after it writes to ``table_name``. It may complete only if that table is empty."""
    try:
        job(with_failure_after_write(warehouse, table_name))
    except InjectedFailure:
        return
    if not warehouse.tables[table_name].read().isEmpty():
        raise RuntimeError(
            f"The job was to stop after writing {table_name}, but ran to its end."
        )


def kpi_overview(warehouse: Warehouse) -> DataFrame:
    """Union the four KPI tables into a common schema, with their keys cast to strings."""
    kpi_dfs = [
        to_common_schema(table.read(), table.spec, "last_updated")
        for table in warehouse.kpi_tables
    ]
    return reduce(DataFrame.unionByName, kpi_dfs)


def control_totals(tables: Sequence[Table]) -> DataFrame:
    """Return per-table counts and sums for detecting missing or duplicate rows."""

    def compute_totals(table: Table) -> DataFrame:
        amount = _first_existing_column(
            table, "total_fare_bdt", "avg_total_fare_bdt"
        ).cast(MONEY)
        return table.read().agg(
            lit(table.spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(*table.spec.key).alias("distinct_keys"),
            F.sum(amount).cast(MONEY_TOTAL).alias("amount_sum"),
            F.sum(
                _first_existing_column(table, "record_count", "booking_count").cast(
                    LONG
                )
            ).alias("counted_facts"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, tables))


def id_and_fare_totals(key_column: str) -> list[Column]:
    """Return aggregate expressions for the row count, id range and sum of total fares."""
    return [
        count("*").alias("row_count"),
        F.min(key_column).alias("min_id"),
        F.max(key_column).alias("max_id"),
        F.sum("total_fare_bdt").alias("total_fare_sum"),
    ]


def _first_existing_column(table: Table, *names: str) -> Column:
    return next((col(name) for name in names if name in table.spec.columns), lit(None))
