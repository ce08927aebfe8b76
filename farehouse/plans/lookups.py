"""Partitioning and clustering in place of database indexes, for live tables or copies used by other tools."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.runtime import run_concurrently
from farehouse.schemas import INT
from farehouse.sources.clustered import (
    LAYOUTS,
    MONTH_COLUMN,
    Layout,
    month_number,
    write_clustered,
)
from farehouse.sources.warehouse import Warehouse


def cluster_tables(warehouse: Warehouse) -> None:
    """Cluster the fact, staging and quarantine tables once. Subsequent writes use the same sort order."""
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(layout.spec).lay_out, layout) for layout in LAYOUTS),
    )


class LookupTable:
    """A plain Parquet copy of a table in ``folder``, partitioned by month according to ``layout``."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spec = layout.spec
        self._rows = spark.read.schema(
            layout.spec.schema.add(MONTH_COLUMN, INT)
        ).parquet(f"{folder}/{layout.spec.name}")

    @classmethod
    def build(cls, df: DataFrame, folder: str, layout: Layout) -> LookupTable:
        """Write all rows of ``df`` to a new lookup table, which must not already exist in ``folder``."""
        write_clustered(
            df.withColumn(MONTH_COLUMN, layout.month()),
            f"{folder}/{layout.spec.name}",
            [MONTH_COLUMN],
            layout.order,
        )
        return cls(df.sparkSession, folder, layout)

    def read(self) -> DataFrame:
        """Return all rows. Filters on the sort columns benefit from data skipping within each partition."""
        return self._rows.drop(MONTH_COLUMN)

    def in_months(self, start: date, end: date) -> DataFrame:
        """Return rows from the month of ``start`` through the month of ``end``, pruning all other partitions."""
        return self._rows.filter(
            col(MONTH_COLUMN).between(month_number(start), month_number(end))
        ).drop(MONTH_COLUMN)
