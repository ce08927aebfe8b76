"""Keep the four KPI tables in sync with the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from farehouse.functions.dates import audit_timestamp
from farehouse.operators import kpis
from farehouse.operators.keys import upsert
from farehouse.runs import Run
from farehouse.runtime import run_concurrently
from farehouse.schemas import ROUTE
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse


def refresh_kpis(warehouse: Warehouse, run: Run, prune: bool = False) -> None:
    """Recompute the KPIs over all batches and upsert each into its table.

    Stale rows (keys that no longer have facts, and routes no longer in the top N) are retained
    unless ``prune`` is set.
    """
    kpi_dfs = kpis.compute_kpis(fact_totals(warehouse), run.policy.top_route_count)
    writes = [
        partial(publish_kpi, table, kpi_dfs[table.spec.name], run, prune)
        for table in warehouse.kpi_tables
    ]
    run_concurrently(warehouse.spark, *writes)


def publish_kpi(
    table: Table, figures: DataFrame, run: Run, prune: bool = False
) -> None:
    """Add ``last_updated`` to ``figures`` and upsert into a KPI table, or overwrite it if ``prune`` is set."""
    updates_df = figures.withColumn("last_updated", audit_timestamp(run.time))
    table.overwrite(
        updates_df if prune else upsert(table.read(), updates_df, table.spec.key)
    )


def fact_totals(warehouse: Warehouse) -> DataFrame:
    """Return the KPI totals for the whole fact table, refreshing them if stale.

    Totals are stored with the fact table version they reflect. A single job updates them incrementally,
    adding the files written since that version and subtracting those removed. No other files are read.
    """
    facts = warehouse.facts
    totals = warehouse.fact_totals
    current_version = facts.version()
    aggregated_version = next(
        (int(segment.load) for segment in totals.segments() if segment.load.isdigit()),
        0,
    )
    if aggregated_version != current_version:
        changes = facts.changes_since(aggregated_version)
        updated_df = (
            kpis.apply_totals_delta(totals.read(), *changes)
            if changes
            else kpis.totals_by_grain(facts.read())
        )
        totals.overwrite(updated_df, load=str(current_version))
    return totals.read()


def prune_top_routes(warehouse: Warehouse, run: Run) -> DataFrame:
    """Overwrite the route table with the current top N and return which routes entered, stayed or dropped."""
    before_df = warehouse.top_routes.read()
    route_totals_df = kpis.combine_totals(fact_totals(warehouse), "route")
    publish_kpi(
        warehouse.top_routes,
        kpis.top_routes(route_totals_df, run.policy.top_route_count),
        run,
        prune=True,
    )

    old_df = before_df.select(
        *ROUTE,
        col("booking_count").alias("old_booking_count"),
        lit(True).alias("was_stored"),
    )
    movement = (
        when(isnull("was_stored"), "entered")
        .when(isnull("booking_count"), "dropped")
        .otherwise("stayed")
    )
    return old_df.join(warehouse.top_routes.read(), list(ROUTE), "full").select(
        *ROUTE,
        movement.alias("movement"),
        "old_booking_count",
        "booking_count",
        "avg_total_fare_bdt",
    )
