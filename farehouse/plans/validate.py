"""Validation stage: validate a staged batch and move its invalid rows to quarantine."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from farehouse.operators.quality import (
    count_rows,
    count_rule_hits,
    quality_gate,
    validation_summary,
)
from farehouse.operators.quarantine import annotate_quarantine
from farehouse.operators.rules import Rule, apply_rules
from farehouse.plans.batches import (
    FAILED_GATE,
    INGESTED,
    ROLLED_BACK,
    VALIDATED,
    StageOrderError,
    get_batch_ids,
    in_id_ranges,
)
from farehouse.runs import Run
from farehouse.runtime import run_concurrently
from farehouse.schemas import FACT_KEY, TEXT
from farehouse.sources.tables import Segment, Table
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_batch(warehouse: Warehouse, run: Run) -> Row:
    """Validate the staged rows of a batch and return its published summary.

    Raises ``QualityGateError`` if too many rows are invalid, but only after quarantine and the summary
    have been written, so the failure can be investigated.
    """
    _validate(warehouse, run, files=None)
    summary = warehouse.validation_summaries.read(run.batch_id).first()
    log.info(
        "Batch %s has %d invalid records in %d",
        run.batch_id,
        summary.invalid_count,
        summary.total_rows,
    )
    return quality_gate(summary)


def validate_each_file(warehouse: Warehouse, run: Run, files: DataFrame) -> DataFrame:
    """Validate a batch and return one summary per ``file_name`` in ``files``. Quality gate failures don't raise."""
    _validate(warehouse, run, files)
    return warehouse.validation_summaries.read(run.batch_id)


def is_validated(warehouse: Warehouse, run: Run) -> bool:
    """Return whether the batch is staged, has completed validation and hasn't been rolled back."""
    stages = {segment.stage for segment in _get_active_segments(warehouse, run)}
    return bool(stages) and stages <= {VALIDATED, FAILED_GATE}


def _get_active_segments(warehouse: Warehouse, run: Run) -> list[Segment]:
    return [
        segment
        for segment in warehouse.staging.segments(run.batch_id)
        if segment.stage != ROLLED_BACK
    ]


def _validate(warehouse: Warehouse, run: Run, files: DataFrame | None) -> None:
    if is_validated(warehouse, run):
        return
    staging, quarantine = warehouse.staging_tables
    staged_segments = _get_active_segments(warehouse, run)
    ids = get_batch_ids(warehouse, run.batch_id)
    if not staged_segments and not ids.is_empty:
        raise StageOrderError(
            f"Batch {run.batch_id!r} has not been staged, or has been rolled back."
        )
    if all(segment.stage == INGESTED for segment in staged_segments):
        # A re-ingested batch may contain corrected data, so delete its previously quarantined rows.
        quarantine.commit(
            *quarantine.without_load(
                run.batch_id, run.owns_row() | in_id_ranges("id", ids.ever)
            )
        )

    # Validate the batch and write it partitioned by validity in one pass. Staging keeps the valid partition.
    rules = run.policy.rules()
    partitions = staging.write_parts(
        apply_rules(staging.scan(staged_segments), rules), col("is_valid").cast(TEXT)
    )
    valid_segment = replace(
        partitions.pop("true", None) or staging.write(staging.scan([])),
        load=run.batch_id,
        stage=VALIDATED,
    )
    rejected_df = annotate_quarantine(
        staging.scan(list(partitions.values())), run.batch_of_row(), run.time
    )

    # Rows already corrected and released to the fact table still count as invalid, but aren't quarantined again.
    other_facts_df = (
        warehouse.facts.read().filter(~run.owns_row())
        if ids.is_replay
        else warehouse.facts.scan([])
    )
    released_ids_df = other_facts_df.filter(in_id_ranges(FACT_KEY, ids.current)).select(
        col(FACT_KEY).alias("id")
    )
    invalid_df = (
        quarantine.read(run.batch_id)
        .join(rejected_df, "id", "left_anti")
        .unionByName(rejected_df)
    )
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.merge(
            rejected_df.join(released_ids_df, "id", "left_anti"), run.batch_id
        ),
        lambda: _publish_metrics(
            warehouse, run, rules, staging.scan([valid_segment]), invalid_df, files
        ),
    )
    # Remove invalid rows from staging last, so a retry after an earlier failure still has the full input.
    staging.commit(
        add=_mark_gate_failures(
            warehouse, run, valid_segment, by_file=files is not None
        ),
        remove=staged_segments,
    )


def _mark_gate_failures(
    warehouse: Warehouse, run: Run, valid_segment: Segment, by_file: bool
) -> Sequence[Segment]:
    """Return the segments to commit, marking rows whose batch or file failed the quality gate as ``FAILED_GATE``."""
    failed_df = (
        warehouse.validation_summaries.read(run.batch_id)
        .filter("NOT passed")
        .select("file_name")
    )
    if by_file:
        return warehouse.staging.without_matches(
            [valid_segment], failed_df, move_to=FAILED_GATE
        ).add or [valid_segment]
    return [
        (
            valid_segment
            if failed_df.isEmpty()
            else replace(valid_segment, stage=FAILED_GATE)
        )
    ]


def _publish_metrics(
    warehouse: Warehouse,
    run: Run,
    rules: Sequence[Rule],
    valid_df: DataFrame,
    invalid_df: DataFrame,
    files: DataFrame | None,
) -> None:
    """Write validation summaries and rule hit counts. Only invalid rows are read in full, to find the failed rules."""
    validated_df = valid_df.select("file_name", "is_valid").union(
        invalid_df.select("file_name", "is_valid")
    )
    if files is None:
        counts_df = count_rows(validated_df).withColumn(
            "file_name", lit(None).cast(TEXT)
        )
    else:
        counts_df = (
            files.select("file_name")
            .join(count_rows(validated_df, "file_name"), "file_name", "left")
            .fillna(0)
        )
    summaries_df = validation_summary(counts_df, run.policy.max_invalid_pct).withColumn(
        "batch_id", run.batch_of_row()
    )
    rule_hits_df = count_rule_hits(invalid_df, rules).withColumn(
        "batch_id", lit(run.batch_id)
    )

    def publish(table: Table, metrics_df: DataFrame) -> None:
        retained_segments, stale_segments = table.without_load(
            run.batch_id, run.owns_row()
        )
        table.commit(
            [*retained_segments, table.write(metrics_df, run.batch_id)], stale_segments
        )

    run_concurrently(
        warehouse.spark,
        lambda: publish(warehouse.validation_summaries, summaries_df),
        lambda: publish(warehouse.rule_hits, rule_hits_df),
    )
