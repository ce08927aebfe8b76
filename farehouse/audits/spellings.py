"""Detect spelling variants that split one airline across several KPI rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lower,
    min_by,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)

from farehouse.functions.money import mean_money
from farehouse.operators.kpis import aggregate_fare_totals
from farehouse.schemas import TEXT


def normalize_airline_name(airline: Column | str) -> Column:
    """Normalize the Unicode form, case and spacing of an airline name. Accents are preserved."""
    # Spark has no Unicode normalization. A lambda is pickled by value, so executors don't need this package.
    normalize_nfc = pandas_udf(lambda names: names.str.normalize("NFC"), TEXT)
    return regexp_replace(trim(lower(normalize_nfc(airline))), " +", " ")


def find_spelling_variants(facts_df: DataFrame) -> DataFrame:
    """Return each spelling with its carrier's most frequent spelling and combined metrics.

    Facts are aggregated by spelling first, so the pandas UDF processes each spelling only once.
    """
    carrier_window = Window.partitionBy("carrier")
    carrier_bookings = F.sum("bookings").over(carrier_window)
    return (
        aggregate_fare_totals(facts_df, "airline")
        .withColumn("carrier", normalize_airline_name("airline"))
        .select(
            "airline",
            col("bookings").alias("record_count"),
            min_by("airline", struct(-col("bookings"), "airline"))
            .over(carrier_window)
            .alias("main_spelling"),
            carrier_bookings.alias("carrier_count"),
            mean_money(F.sum("fare_sum").over(carrier_window), carrier_bookings).alias(
                "carrier_avg_fare"
            ),
        )
    )
