"""Clustered Parquet layouts that use data skipping in place of secondary indexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from farehouse.functions.dates import utc_date
from farehouse.schemas import FACTS, TIMESTAMP, QUARANTINE, STAGING, TableSpec

MONTH_COLUMN = "lookup_month"

# A page is the smallest unit a lookup reads, so limit it to a tenth of Parquet's default row count.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


@dataclass(frozen=True)
class Layout:
    """A table's clustering order: the month of ``time_column``, then ``sort_by``, then the primary key."""

    spec: TableSpec
    time_column: str
    sort_by: tuple[str, ...]

    @property
    def order(self) -> list[str]:
        """The sort columns within a month."""
        return [*self.sort_by, *self.spec.key]

    def month(self) -> Column:
        """Return each row's ``month_number``. Timezone-aware timestamps are evaluated in UTC."""
        time_col = col(self.time_column)
        day = (
            utc_date(time_col)
            if self.spec.schema[self.time_column].dataType == TIMESTAMP
            else time_col.cast("date")
        )
        return year(day) * 100 + F.month(day)


# Season correlates with month and airline with route, so filters on those columns also skip some data.
FACT_LAYOUT = Layout(
    FACTS,
    "departure_date",
    ("source_iata", "destination_iata", "airline", "seasonality"),
)
STAGING_LAYOUT = Layout(
    STAGING, "departure_date_time", ("source", "destination", "seasonality")
)
QUARANTINE_LAYOUT = Layout(
    QUARANTINE, "quarantine_timestamp", ("quarantine_reason_summary",)
)
LAYOUTS = (FACT_LAYOUT, STAGING_LAYOUT, QUARANTINE_LAYOUT)


def month_number(day: date) -> int:
    """Return the date's month as a yyyyMM integer, such as 202512."""
    return day.year * 100 + day.month


def write_clustered(
    df: DataFrame, folder: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> None:
    """Write ``df`` to a new folder, partitioned and sorted for data skipping.

    Filters on ``partition_by`` prune partitions. Within a partition, each file covers a narrow
    range of ``sort_by``, so Parquet statistics let readers skip row groups and pages. End ``sort_by``
    with a unique column so that a skewed value can be spread across multiple files.
    """
    sort_columns = [*partition_by, *sort_by]
    clustered_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    clustered_df.write.partitionBy(*partition_by).options(**SMALL_PAGE_OPTIONS).parquet(
        folder
    )
