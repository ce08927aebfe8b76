"""Reports that support the manual review of quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    size,
    split,
    when,
    xxhash64,
)

from farehouse.functions.dates import utc_month
from farehouse.operators.joins import with_group_totals
from farehouse.operators.rules import MESSAGE_SEPARATOR

UNKNOWN_REASON = "unknown"


def count_reasons_by_month(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per UTC month and recorded reason. A row counts once under each of its reasons."""
    month = utc_month("quarantine_timestamp").alias("quarantine_month")
    per_message_df = quarantine_df.groupBy(month, "validation_message").agg(
        count("*").alias("rows"),
        count_if(coalesce("quarantine_notes", lit("")) == "").alias("unreviewed"),
    )
    reasons = array_distinct(
        array_remove(split("validation_message", MESSAGE_SEPARATOR), "")
    )
    return (
        with_group_totals(
            per_message_df, ["quarantine_month"], F.sum("rows").alias("month_rows")
        )
        .withColumn(
            "reasons", when(size(reasons) > 0, reasons).otherwise(lit([UNKNOWN_REASON]))
        )
        .withColumn("reason", explode("reasons"))
        .groupBy("quarantine_month", "reason")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(size("reasons") == 1, col("rows")).otherwise(0)).alias(
                "sole_reason_rows"
            ),
            F.sum("unreviewed").alias("unreviewed_rows"),
            (F.sum("rows") / F.max("month_rows")).alias("share_of_month"),
        )
    )


def sample_for_review(
    quarantine_df: DataFrame, rows_per_message: int = 25, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of up to ``rows_per_message`` rows per validation message.

    Selects the rows with the lowest hashes of seed and id, so the sample doesn't depend on
    partitioning. Each task keeps only its lowest hashes per message before the shuffle.
    """
    stratum_window = Window.partitionBy("validation_message")
    sample_df = (
        quarantine_df.withColumn("lot", xxhash64(lit(seed), "id"))
        .withColumn("lot_no", row_number().over(stratum_window.orderBy("lot", "id")))
        .filter(col("lot_no") <= rows_per_message)
        .withColumn("draw_no", row_number().over(stratum_window.orderBy("id")))
    )
    sizes_df = quarantine_df.groupBy(col("validation_message").alias("stratum")).agg(
        count("*").alias("stratum_rows")
    )
    return sample_df.join(
        sizes_df, col("validation_message").eqNullSafe(col("stratum"))
    ).select(
        "validation_message",
        "draw_no",
        "stratum_rows",
        "id",
        "file_name",
        "source_row_number",
    )
