"""Column expressions for fare business logic: peak seasons, route labels and booking windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

# Peak season names, exactly as they appear in the source data.
PEAK_SEASONS = ("Winter Holidays", "Eid")

# Lower bound of each booking window, in days before departure.
BOOKING_WINDOW_STARTS = (0, 4, 8, 15, 31, 61, 121)


def peak_season_flag(
    season: Column, peak_seasons: Sequence[str] = PEAK_SEASONS
) -> Column:
    """Check whether ``season`` exactly matches one of ``peak_seasons``. Return false for null."""
    return coalesce(season.isin(*peak_seasons), lit(False))


def route_name(source: Column | str, destination: Column | str) -> Column:
    """Build a route label, such as ``AAA to BBB``."""
    return concat(source, lit(" to "), destination)


def record_fare() -> Column:
    """Compute a staged record's fare as base fare plus tax, ignoring the supplied total."""
    return col("base_fare_bdt") + col("tax_surcharge_bdt")


def booking_window(
    days: Column, window_starts: Sequence[int] = BOOKING_WINDOW_STARTS
) -> Column:
    """Return the start of the booking window that contains ``days``. The first and last windows are open-ended."""
    candidates = [when(days >= start, start) for start in reversed(window_starts[1:])]
    return coalesce(*candidates, lit(window_starts[0]))
