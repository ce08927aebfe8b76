"""Transform raw string records into staging table rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType

from farehouse.functions.csv_text import (
    TimeFormat,
    normalize_name,
    parse_decimal,
    parse_wall_clock,
    parse_whole_number,
)
from farehouse.functions.dates import audit_timestamp
from farehouse.operators.running import running_totals
from farehouse.runtime import broadcast_if_small
from farehouse.schemas import INT, RECORD, TEXT, TIMESTAMP_NTZ, TableSpec


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize CSV header names to table column names."""
    return df.toDF(*map(normalize_name, df.columns))


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], time_format: TimeFormat = None
) -> DataFrame:
    """Parse string ``columns`` as timezone-naive timestamps, skipping columns that don't exist."""
    existing_cols = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: parse_wall_clock(col(name), time_format) for name in existing_cols}
    )


def conform_types(
    fields: DataFrame, spec: TableSpec = RECORD, time_format: TimeFormat = None
) -> DataFrame:
    """Cast string columns to the types declared in ``spec``. Unparseable values become null.

    Amounts are rounded here, before validation, so a fare of 0.004 is treated as zero.
    """
    decimals = {
        f.name: parse_decimal(col(f.name), f.type)
        for f in spec.fields
        if isinstance(f.type, DecimalType)
    }
    integers = {
        f.name: parse_whole_number(col(f.name)) for f in spec.fields if f.type == INT
    }
    timestamp_cols = [
        field.name for field in spec.fields if field.type == TIMESTAMP_NTZ
    ]
    return parse_timestamps(
        fields.withColumns(decimals | integers), timestamp_cols, time_format
    )


def assign_ids(records: DataFrame, files: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive ids starting at ``first_id``, ordered by file name and row number.

    Each file's offset is the cumulative ``record_count`` of the preceding files, which avoids
    sorting the records. Records whose file is not in ``files`` are dropped.
    """
    counts_df = files.select("file_name", "record_count")
    totals_df = running_totals(
        counts_df, {"records_so_far": col("record_count")}, order_by=["file_name"]
    )
    offset = col("records_so_far") - col("record_count") + (first_id - 1)
    offsets_df = broadcast_if_small(
        totals_df.select("file_name", offset.alias("id_offset"))
    )
    keyed_df = records.join(offsets_df, "file_name").withColumn(
        "id", col("id_offset") + col("source_row_number")
    )
    return keyed_df.drop("id_offset")


def apply_defaults(records: DataFrame, now: datetime) -> DataFrame:
    """Add the ingestion timestamp to new staging rows and default them to valid until validation runs."""
    return records.withColumns(
        {
            "ingestion_timestamp": audit_timestamp(now),
            "is_valid": lit(True),
            "validation_message": lit(None).cast(TEXT),
        }
    )
