"""Lineage audits that trace staged rows to their source files and row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from farehouse.functions.fares import record_fare
from farehouse.functions.money import mean_money
from farehouse.operators.joins import with_group_totals
from farehouse.operators.running import running_totals
from farehouse.schemas import MONEY_TOTAL


def find_row_gaps(staging_df: DataFrame) -> DataFrame:
    """Find the ranges of each file's row numbers that are ``missing`` or ``repeated`` in staging.

    Each row is exploded to the boundaries on both sides of its row number, so one aggregation compares
    all adjacent numbers without sorting any file. Boundaries between two numbers that each occur exactly
    once are filtered out, which removes nearly all of them.
    """
    boundaries_df = (
        staging_df.filter(isnotnull("file_name") & (col("source_row_number") >= 1))
        .select(
            "file_name", "source_row_number", explode(lit([0, 1])).alias("is_above")
        )
        .groupBy(
            "file_name", (col("source_row_number") - col("is_above")).alias("border")
        )
        .agg(
            F.sum(1 - col("is_above")).alias("rows_below"),
            F.sum("is_above").alias("rows_above"),
        )
        .filter("rows_below != 1 OR rows_above != 1")
        .withColumn(
            "is_change", least("rows_below", lit(2)) != least("rows_above", lit(2))
        )
    )
    numbered_df = running_totals(
        boundaries_df,
        {"changes": col("is_change").cast("long")},
        ["border"],
        ["file_name"],
    )

    # A boundary belongs to the range above it. Where the state changes, it also ends the range below.
    range_ids = array_distinct(
        array("changes", col("changes") - col("is_change").cast("long"))
    )
    is_range_end = col("stretch") < col("changes")
    return (
        numbered_df.withColumn("stretch", explode(range_ids))
        .groupBy("file_name", "stretch")
        .agg(
            zeroifnull(F.min(when(~is_range_end, col("border")))).alias("lower_border"),
            F.max(when(is_range_end, col("border"))).alias("last_row"),
            F.max(when(is_range_end, col("rows_below"))).alias("rows_at_last"),
            F.sum(when(is_range_end, 0).otherwise(col("rows_above"))).alias(
                "staged_rows"
            ),
        )
        .filter("last_row > lower_border AND rows_at_last != 1")
        .select(
            "file_name",
            (col("lower_border") + 1).alias("first_row"),
            "last_row",
            when(col("rows_at_last") == 0, "missing")
            .otherwise("repeated")
            .alias("problem"),
            "staged_rows",
        )
    )


def compute_fare_lineage(validated_df: DataFrame) -> DataFrame:
    """Return row counts per airline and file, and the airline's mean fare with and without that file."""
    is_valid = col("is_valid")
    row_number = when(is_valid, col("source_row_number"))
    per_file_df = (
        validated_df.filter(isnotnull("airline"))
        .groupBy("airline", "file_name")
        .agg(
            count_if(is_valid).alias("valid_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            F.min(row_number).alias("first_row"),
            F.max(row_number).alias("last_row"),
            F.sum(when(is_valid, record_fare()).otherwise(0)).alias("fare_sum"),
        )
    )
    row_count = col("airline_rows")
    fare_total = col("airline_fare_sum")
    return with_group_totals(
        per_file_df,
        ["airline"],
        F.sum("valid_rows").alias("airline_rows"),
        F.sum("fare_sum").alias("airline_fare_sum"),
    ).select(
        *per_file_df.drop("fare_sum").columns,
        mean_money(fare_total, row_count, MONEY_TOTAL).alias("airline_avg_fare"),
        mean_money(
            fare_total - col("fare_sum"), row_count - col("valid_rows"), MONEY_TOTAL
        ).alias("avg_without_file"),
    )
