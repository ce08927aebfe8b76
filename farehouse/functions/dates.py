"""Calendar expressions. Audit times are instants read in UTC; flight times are wall-clock times."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

from farehouse.schemas import TIMESTAMP_NTZ

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def audit_timestamp(now: datetime | None = None) -> Column:
    """A fixed instant for audit columns, by default the present. A naive time is taken as UTC.

    Unlike ``current_timestamp()`` it keeps its value from one action to the next.
    """
    now = now or datetime.now(UTC)
    return lit(now if now.tzinfo else now.replace(tzinfo=UTC))


def date_parts(wall_clock: Column) -> tuple[Column, Column, Column]:
    """The date, month and year of a wall-clock time."""
    date = wall_clock.cast("date")
    return date, month(date), year(date)


def utc_date(instant: Column | str) -> Column:
    """The date of an instant in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """The first day of an instant's month in UTC."""
    return trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """The instant at which an instant's UTC clock hour starts."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date."""
    return trunc(date, "week")


def wall_clock_to_micros(wall_clock: Column) -> Column:
    """A wall-clock time as microseconds since 1970, on a clock without daylight saving."""
    seconds = (wall_clock - _wall_clock_epoch()).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def wall_clock_from_micros(micros: Column) -> Column:
    """The inverse of ``wall_clock_micros``."""
    return timestamp_add("MICROSECOND", micros, _wall_clock_epoch())


def _wall_clock_epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast(TIMESTAMP_NTZ)
