"""Named queries that run the audits on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.audits import (
    batches,
    deliveries,
    lineage,
    quarantine,
    reconciliation,
    spellings,
    staging,
)
from farehouse.operators.quality import (
    check_columns,
    count_rows,
    count_rule_hits,
    validation_summary,
)
from farehouse.operators.rules import apply_rules, get_valid_records
from farehouse.plans.trial import create_trial_inbox
from farehouse.schemas import KPI_TABLES
from farehouse.sources.datasets import read_table
from farehouse.sources.deliveries import scan_csv


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file's header columns as known, unknown, repeated or missing."""
    return deliveries.check_headers(
        scan_csv(spark, create_trial_inbox(spark, data_dir))
    )


def csv_type_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and rounded values per delivered file and non-string column."""
    return deliveries.count_type_failures(
        scan_csv(spark, create_trial_inbox(spark, data_dir))
    )


def validation_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that fail each quality rule, and those that fail only that rule."""
    return count_rule_hits(read_table(spark, data_dir, "fare_staging"))


def validation_summary_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staging data quality in one row, including whether it would pass the quality gate."""
    return validation_summary(
        count_rows(apply_rules(read_table(spark, data_dir, "fare_staging")))
    )


def column_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged values that violate a required-column or maximum-length constraint."""
    return check_columns(read_table(spark, data_dir, "fare_staging"))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record column in staging: null count, distinct count, range and most frequent value."""
    return staging.profile_columns(read_table(spark, data_dir, "fare_staging"))


def total_fare_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supplied totals that differ from base fare plus tax, by airline and sales channel."""
    return staging.summarize_total_fare_mismatches(
        get_valid_records(read_table(spark, data_dir, "fare_staging"))
    )


def duration_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes whose stated durations don't match the departure and arrival times."""
    return staging.summarize_duration_mismatches(
        get_valid_records(read_table(spark, data_dir, "fare_staging"))
    )


def airport_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport code's most frequent name and the number of conflicting occurrences in staging."""
    return staging.summarize_airport_name_conflicts(
        read_table(spark, data_dir, "fare_staging")
    )


def source_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row ranges of each source file that are missing or duplicated in staging."""
    return lineage.find_row_gaps(read_table(spark, data_dir, "fare_staging"))


def kpi_lineage_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source file's effect on each airline's mean fare."""
    return lineage.compute_fare_lineage(
        apply_rules(read_table(spark, data_dir, "fare_staging"))
    )


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by month and recorded reason."""
    return quarantine.count_reasons_by_month(
        read_table(spark, data_dir, "fare_quarantine")
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 25 quarantined rows per combination of reasons."""
    return quarantine.sample_for_review(read_table(spark, data_dir, "fare_quarantine"))


def batch_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and quarantined rows per batch, and flag spikes in the invalid rate."""
    return batches.compute_quality_alerts(
        read_table(spark, data_dir, "fare_facts"),
        read_table(spark, data_dir, "fare_quarantine"),
    )


def batch_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect batches whose fare distribution drifts from that of the whole fact table."""
    return batches.compute_fare_drift(read_table(spark, data_dir, "fare_facts"))


def airline_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airline's spelling variants, with metrics aggregated across them."""
    return spellings.find_spelling_variants(read_table(spark, data_dir, "fare_facts"))


def kpi_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored KPI tables against the fact table and list missing, stale or orphaned keys."""
    stored_kpis = {
        spec.name: read_table(spark, data_dir, f"stored_{spec.name}")
        for spec in KPI_TABLES
    }
    return reconciliation.find_kpi_discrepancies(
        read_table(spark, data_dir, "fare_facts"), stored_kpis
    )


def fact_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table values that merging the valid staged rows would overwrite."""
    valid_df = get_valid_records(read_table(spark, data_dir, "fare_staging"))
    return reconciliation.preview_merge_updates(
        valid_df, read_table(spark, data_dir, "fare_facts")
    )
