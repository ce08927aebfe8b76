"""Profiling and consistency reports for staging data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from farehouse.functions.dates import (
    MICROS_PER_SECOND,
    wall_clock_from_micros,
    wall_clock_to_micros,
)
from farehouse.functions.fares import record_fare
from farehouse.functions.money import from_cents, to_cents
from farehouse.schemas import INT, LONG, MONEY_TOTAL, RECORD, TEXT, TIMESTAMP_NTZ, Field


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each record column's null count, exact distinct count, range and most frequent value in one scan.

    All columns are counted in a single aggregation by column and value. Numbers and timestamps are
    encoded as order-preserving integers and formatted as strings only in the result.
    """

    def encode_value(index: int, field: Field) -> Column:
        text = col(field.name) if field.type == TEXT else lit(None)
        return struct(
            lit(index).alias("column_no"),
            _to_ordinal(field).cast(LONG).alias("ordinal"),
            text.cast(TEXT).alias("text"),
        )

    def format_value(value: Column) -> Column:
        def has_type(data_type: object) -> Column:
            return col("column_no").isin(
                [i for i, field in enumerate(RECORD.fields) if field.type == data_type]
            )

        ordinal = value["ordinal"]
        return (
            when(has_type(TEXT), value["text"])
            .when(has_type(INT), ordinal.cast(TEXT))
            .when(
                has_type(TIMESTAMP_NTZ),
                substring_index(wall_clock_from_micros(ordinal).cast(TEXT), ".", 1),
            )
            .otherwise(from_cents(ordinal).cast(TEXT))
        )

    unpivoted_df = df.select(
        inline(
            array(*(encode_value(i, field) for i, field in enumerate(RECORD.fields)))
        )
    )
    all_columns_df = df.sparkSession.range(
        len(RECORD.fields), numPartitions=1
    ).selectExpr("int(id) AS column_no", "0L AS count")
    has_value = isnotnull("ordinal") | isnotnull("text")
    value = when(has_value, struct("ordinal", "text"))
    frequency_sort_key = when(
        has_value, struct((-col("count")).alias("rarity"), "ordinal", "text")
    )
    return (
        unpivoted_df.groupBy("column_no", "ordinal", "text")
        .count()
        .unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            F.sum(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.min(frequency_sort_key).alias("top"),
        )
        .select(
            get(lit(RECORD.columns), "column_no").alias("column_name"),
            "null_count",
            "distinct_count",
            format_value(col("lowest")).alias("min_value"),
            format_value(col("highest")).alias("max_value"),
            format_value(col("top")).alias("top_value"),
            zeroifnull(-col("top.rarity")).alias("top_count"),
        )
    )


def _to_ordinal(field: Field) -> Column:
    value = col(field.name)
    if field.type == TEXT:
        return lit(None)
    if field.type == TIMESTAMP_NTZ:
        return wall_clock_to_micros(value)
    return value if field.type == INT else to_cents(value)


def summarize_total_fare_mismatches(valid_df: DataFrame) -> DataFrame:
    """Compare supplied totals with base fare plus tax, which replaces them, by airline and sales channel."""
    fare_diff = col("total_fare_bdt") - record_fare()
    return valid_df.groupBy("airline", "booking_source").agg(
        count("*").alias("record_count"),
        count_if(fare_diff > 0).alias("overstated_rows"),
        count_if(fare_diff < 0).alias("understated_rows"),
        F.sum(fare_diff).cast(MONEY_TOTAL).alias("net_gap_bdt"),
        F.max(F.abs(fare_diff)).cast(MONEY_TOTAL).alias("largest_gap_bdt"),
    )


def summarize_duration_mismatches(
    valid_df: DataFrame, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Summarize mismatches between the stated duration and the departure and arrival times, per route.

    No validation rule compares these three columns. Times are local, so a constant offset indicates a route
    that crosses time zones, while varying gaps suggest data entry errors. A gap is stated minus elapsed time.
    """
    micros_per_minute = 60 * MICROS_PER_SECOND
    elapsed = wall_clock_to_micros(col("arrival_date_time")) - wall_clock_to_micros(
        col("departure_date_time")
    )
    gap_micros = (col("duration_hrs") * 60 * micros_per_minute).cast(LONG) - elapsed
    tolerance_micros = tolerance // timedelta(microseconds=1)
    mismatch_count = count_if(F.abs("gap") > tolerance_micros)
    return (
        valid_df.withColumn("gap", gap_micros)
        .groupBy("source", "destination")
        .agg(
            count("*").alias("record_count"),
            mismatch_count.alias("mismatched_rows"),
            (F.min("gap") / micros_per_minute).alias("lowest_gap_minutes"),
            (F.max("gap") / micros_per_minute).alias("highest_gap_minutes"),
            (
                (mismatch_count > 1) & (F.max("gap") - F.min("gap") <= tolerance_micros)
            ).alias("is_constant_offset"),
        )
        .filter(col("mismatched_rows") > 0)
    )


def summarize_airport_name_conflicts(df: DataFrame) -> DataFrame:
    """Return each airport code's most frequent name, and count occurrences with a different or null name."""
    airports = [
        struct(
            col(endpoint).alias("airport_code"), col(f"{endpoint}_name").alias("name")
        )
        for endpoint in ("source", "destination")
    ]
    named_count = when(isnotnull("name"), col("count")).otherwise(0)
    return (
        df.select(inline(array(*airports)))
        .filter(isnotnull("airport_code"))
        .groupBy("airport_code", "name")
        .count()
        .groupBy("airport_code")
        .agg(
            F.sum("count").alias("mentions"),
            F.sum(col("count") - named_count).alias("unnamed_mentions"),
            count("name").alias("distinct_names"),
            min_by("name", struct(-named_count, "name")).alias("main_name"),
            (F.sum(named_count) - F.max(named_count)).alias("conflicting_mentions"),
        )
    )
