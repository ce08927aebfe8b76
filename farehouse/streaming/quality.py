"""Streaming validation and data quality monitoring for staged rows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.dates import utc_hour
from farehouse.operators.quality import count_rows, validation_summary
from farehouse.operators.quarantine import (
    annotate_quarantine,
    purge_invalid,
    quarantine_rows,
)
from farehouse.operators.rules import apply_rules
from farehouse.runs import DEFAULT_POLICY, Policy
from farehouse.runtime import run_concurrently
from farehouse.schemas import BOOLEAN, TIMESTAMP, LONG, PERCENT, Field, TableSpec
from farehouse.sources.tables import Table
from farehouse.streaming.sinks import foreach_batch, upsert_aggregates

HOURLY_QUALITY = TableSpec(
    "hourly_quality",
    (
        Field("hour_start", TIMESTAMP),
        Field("total_rows", LONG),
        Field("invalid_count", LONG),
        Field("invalid_pct", PERCENT),
        Field("alert", BOOLEAN),
    ),
    key=("hour_start",),
)


def validate_rows(
    staged_df: DataFrame,
    clean_table: Table,
    quarantine_table: Table,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Route each staged row exactly once to ``clean_table`` or, with its validation errors, to ``quarantine_table``."""
    rules = policy.rules()

    def validate_batch(batch_df: DataFrame, load_id: str) -> None:
        validated_df = apply_rules(batch_df, rules)
        rejected_df = annotate_quarantine(
            quarantine_rows(validated_df), load_id, datetime.now(UTC)
        )
        run_concurrently(
            clean_table.spark,
            lambda: clean_table.replace_load(purge_invalid(validated_df), load_id),
            lambda: quarantine_table.replace_load(rejected_df, load_id),
        )

    return foreach_batch(staged_df, checkpoint, validate_batch)


def watch_hourly_quality(
    staged_df: DataFrame, table: Table, checkpoint: str, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Maintain the invalid row percentage per UTC ingestion hour, flagging hours that fail the quality gate."""
    validated_df = apply_rules(
        staged_df.filter(isnotnull("ingestion_timestamp")), policy.rules()
    )
    counts_df = count_rows(
        validated_df, utc_hour("ingestion_timestamp").alias("hour_start")
    )
    summary_df = validation_summary(counts_df, policy.max_invalid_pct)
    return upsert_aggregates(
        summary_df.withColumn("alert", ~col("passed")), table, checkpoint
    )
