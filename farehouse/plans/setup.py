"""Idempotent creation of the warehouse tables. Existing tables and their data are left unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse


def init_staging_tables(spark: SparkSession, location: str) -> None:
    """Create the staging and quarantine tables at ``location`` if they don't exist."""
    for table in Warehouse(spark, location).staging_tables:
        table.create()


def init_analytics_tables(spark: SparkSession, location: str) -> None:
    """Create the fact table and the four KPI tables at ``location`` if they don't exist."""
    for table in Warehouse(spark, location).analytics_tables:
        table.create()


def describe_tables(tables: Sequence[Table]) -> DataFrame:
    """Return one row per column of each table, with the table's row count. Raises if a table is missing."""

    def describe_table(table: Table) -> DataFrame:
        if not table.exists():
            raise FileNotFoundError(f"There is no table at {table.location}.")
        df = table.read()
        columns = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(field.dataType.simpleString()).alias("data_type"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(count("*").alias("row_count")).select(
            lit(table.spec.name).alias("table_name"),
            inline(array(*columns)),
            "row_count",
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))
