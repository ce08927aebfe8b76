"""Write and read standardized CSV exports, partitioned by departure month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit
from pyspark.sql.types import StructField, StructType

from farehouse.functions.csv_text import TIME_FORMAT
from farehouse.operators.ingest import normalize_headers
from farehouse.schemas import RECORD, TEXT

UNKNOWN_MONTH = "unknown"

# By default, Spark's CSV writer trims whitespace and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}


def write_monthly_csv(records_df: DataFrame, folder: str) -> None:
    """Write typed records with the standard headers to ``folder/departure_month=yyyy-MM``.

    The rebalance hint avoids small files and splits any month that is too large for one task.
    """
    month = coalesce(
        date_format(col("departure_date_time").cast("date"), "yyyy-MM"),
        lit(UNKNOWN_MONTH),
    )
    export_columns = [col(field.name).alias(field.header) for field in RECORD.fields]
    (
        records_df.select(*export_columns, month.alias("departure_month"))
        .hint("rebalance", "departure_month")
        .write.partitionBy("departure_month")
        .options(**_CSV_OPTIONS)
        .csv(folder)
    )


def read_monthly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_monthly_csv``, including the ``departure_month`` partition column."""
    schema = StructType(
        [StructField(field.header, field.type) for field in RECORD.fields]
    )
    reader = spark.read.schema(schema.add("departure_month", TEXT)).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    return normalize_headers(reader.csv(folder))
