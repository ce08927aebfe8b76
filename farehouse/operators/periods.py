"""Period-over-period comparison of totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when


def with_previous_period(
    totals: DataFrame, keys: Sequence[str], period_col: str, next_period: Column
) -> DataFrame:
    """Return ``bookings`` and ``fare_sum`` per key and period, with ``previous_bookings`` and ``previous_fare_sum``.

    Unlike ``lag``, this handles gaps between periods correctly. A key with bookings in one period
    always gets a row in the next, zero-filled if it has no bookings there.
    """

    def sum_for_period(name: str, is_previous: int) -> Column:
        return F.sum(when(col("is_previous") == is_previous, col(name)).otherwise(0))

    exploded_periods = posexplode(array(period_col, next_period)).alias(
        "is_previous", period_col
    )
    return (
        totals.select(*keys, "bookings", "fare_sum", exploded_periods)
        .groupBy(*keys, period_col)
        .agg(
            sum_for_period("bookings", 0).alias("bookings"),
            sum_for_period("fare_sum", 0).alias("fare_sum"),
            sum_for_period("bookings", 1).alias("previous_bookings"),
            sum_for_period("fare_sum", 1).alias("previous_fare_sum"),
        )
    )
