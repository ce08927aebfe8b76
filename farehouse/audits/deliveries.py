"""Data quality reports on delivered files, to share with the upstream provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DecimalType

from farehouse.functions.csv_text import TimeFormat, needs_rounding
from farehouse.operators.ingest import conform_types
from farehouse.schemas import RECORD, TEXT, Field
from farehouse.sources.deliveries import Deliveries


def check_headers(deliveries: Deliveries) -> DataFrame:
    """Classify each file's header fields as known, unknown or repeated, and list missing record columns."""
    name = col("column_name")
    position = col("index") + 1
    status = (
        when(array_position("column_names", name) < position, "repeated")
        .when(name.isin(RECORD.columns), "known")
        .otherwise("unknown")
    )
    headers_df = deliveries.files.select(
        "*", posexplode("column_names").alias("index", "column_name")
    ).select(
        "file_name",
        name,
        position.alias("field_position"),
        get("header", "index").alias("raw_header"),
        status.alias("status"),
    )
    missing_columns = array_except(
        lit(RECORD.columns), coalesce("column_names", array())
    )
    return headers_df.union(
        deliveries.files.select(
            "file_name", explode(missing_columns), lit(0), lit(None), lit("missing")
        )
    )


def count_type_failures(
    deliveries: Deliveries, time_format: TimeFormat = None
) -> DataFrame:
    """Count the values that are missing, unparseable or rounded on ingest, per file and non-string column."""
    fields = [field for field in RECORD.fields if field.type != TEXT]
    raw_df = deliveries.fields().withColumns(
        {f"{field.name}_text": col(field.name) for field in fields}
    )

    def classify_cast_result(field: Field) -> Column:
        text = col(f"{field.name}_text")
        null_reason = when(text.isNull(), "absent").when(
            isnull(field.name), "unreadable"
        )
        if isinstance(field.type, DecimalType):
            return null_reason.when(needs_rounding(text, field.type.scale), "rounded")
        return null_reason

    return (
        conform_types(raw_df, time_format=time_format)
        .groupBy(
            "file_name",
            *(classify_cast_result(field).alias(field.name) for field in fields),
        )
        .count()
        .unpivot(
            ["file_name", "count"],
            [field.name for field in fields],
            "column_name",
            "fate",
        )
        .groupBy("file_name", "column_name")
        .agg(
            F.sum("count").alias("record_count"),
            *(
                F.sum(when(col("fate") == outcome, col("count")).otherwise(0)).alias(
                    f"{outcome}_count"
                )
                for outcome in ("absent", "unreadable", "rounded")
            ),
        )
    )
