"""Data repair jobs: corrections, batch rollbacks and deduplication."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, when

from farehouse.functions.money import recompute_total
from farehouse.operators.quarantine import latest_corrections, reason_summary
from farehouse.operators.reloads import find_duplicate_facts
from farehouse.operators.rules import apply_rules
from farehouse.plans.batches import (
    ROLLED_BACK,
    StageOrderError,
    get_batch_ids,
    get_batch_fact_keys,
    filter_loadable_segments,
    in_id_ranges,
)
from farehouse.plans.kpis import refresh_kpis
from farehouse.plans.load import to_facts
from farehouse.runs import Run
from farehouse.runtime import materialize
from farehouse.schemas import RECORD
from farehouse.sources.warehouse import Warehouse


def reprocess_corrections(
    warehouse: Warehouse, corrections_df: DataFrame, run: Run
) -> DataFrame:
    """Revalidate quarantined rows using their latest correction and release valid rows to the fact table.

    Returns each corrected id's ``outcome``: released, still_invalid or not_quarantined. Facts are
    written before rows are deleted from quarantine, so a failure between the two writes loses no data.
    """
    quarantine_df = (
        warehouse.quarantine.read().drop(*RECORD.columns).withColumn("found", lit(True))
    )
    outcome = (
        when(isnull("found"), "not_quarantined")
        .when(col("is_valid"), "released")
        .otherwise("still_invalid")
    )
    validated_df = materialize(
        apply_rules(
            latest_corrections(corrections_df).join(quarantine_df, "id", "left"),
            run.policy.rules(),
        ).withColumns(
            {
                "outcome": outcome,
                "quarantine_reason_summary": reason_summary("validation_message"),
            }
        )
    )
    is_released = col("outcome") == "released"
    is_still_invalid = col("outcome") == "still_invalid"

    warehouse.facts.merge(to_facts(validated_df.filter(is_released), run), run.batch_id)
    warehouse.quarantine.merge(
        validated_df.filter(is_still_invalid),
        delete_keys=validated_df.filter(is_released),
    )
    refresh_kpis(warehouse, run, prune=True)
    return validated_df.select(
        "id",
        "correction_id",
        "outcome",
        when(is_still_invalid, col("validation_message")).alias("validation_message"),
        when(is_released, recompute_total("base_fare_bdt", "tax_surcharge_bdt")).alias(
            "total_fare_bdt"
        ),
    )


def latest_batch_id(facts_df: DataFrame) -> str | None:
    """Return the last loaded batch id (highest on ties), or None if no fact has both a batch id and a timestamp."""
    timestamped_df = facts_df.dropna(subset=["ingestion_timestamp", "batch_id"])
    load_times_df = timestamped_df.groupBy("batch_id").agg(
        F.max("ingestion_timestamp").alias("loaded_at")
    )
    latest = (
        load_times_df.orderBy(desc("loaded_at"), desc("batch_id"))
        .select("batch_id")
        .first()
    )
    return latest.batch_id if latest else None


def rollback_batch(warehouse: Warehouse, batch_id: str, run: Run) -> None:
    """Delete a batch from the quarantine and fact tables, and rebuild the KPIs.

    For a per-file run, pass the run's batch id to roll back all files or ``<run>/<file>`` for one. The batch's
    rows remain in staging but are excluded from later loads. Raises ``StageOrderError`` for an unknown batch.
    """
    staging = warehouse.staging
    quarantine = warehouse.quarantine
    facts = warehouse.facts
    target_run = Run(batch_id, per_file=True)
    if (
        warehouse.validation_summaries.read()
        .filter(col("batch_id") == target_run.batch_of_row())
        .isEmpty()
    ):
        target_run = Run(batch_id)
    ids = get_batch_ids(warehouse, batch_id)
    batch_segments = staging.segments(batch_id)
    fact_keys_df = materialize(
        get_batch_fact_keys(warehouse, facts.read(), target_run, ids)
    )
    in_batch = target_run.owns_row() | in_id_ranges("id", ids.ever)
    if (
        not (ids.attempts or batch_segments)
        and fact_keys_df.isEmpty()
        and quarantine.read().filter(in_batch).isEmpty()
    ):
        raise StageOrderError(f"There is no batch {batch_id!r}.")

    other_segments = [
        segment
        for segment in filter_loadable_segments(staging.segments())
        if segment not in batch_segments
    ]
    compacted_ids_df = (
        staging.scan(other_segments).filter(in_id_ranges("id", ids.ever)).select("id")
    )
    changes = staging.without_matches(
        other_segments, compacted_ids_df.union(fact_keys_df), move_to=ROLLED_BACK
    )
    staging.commit(
        [
            *changes.add,
            *(replace(segment, stage=ROLLED_BACK) for segment in batch_segments),
        ],
        [*changes.remove, *batch_segments],
    )
    quarantine.delete_where(in_batch)
    facts.delete_keys(fact_keys_df)
    refresh_kpis(warehouse, run, prune=True)


def deduplicate_facts(warehouse: Warehouse, run: Run) -> DataFrame:
    """Delete the facts identified by ``find_duplicate_facts``, rebuild the KPIs, and return the duplicates."""
    duplicates_df = materialize(find_duplicate_facts(warehouse.facts.read()))
    warehouse.facts.delete_keys(duplicates_df)
    refresh_kpis(warehouse, run, prune=True)
    return duplicates_df
