"""Exact decimal arithmetic on fares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, try_divide, when
from pyspark.sql.types import DecimalType

from farehouse.schemas import MONEY, PERCENT


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def mean_money(
    total: Column | str, count: Column | str, result_type: DecimalType = MONEY
) -> Column:
    """Return ``total / count`` rounded once to cents, half away from zero, or null if ``count`` is 0.

    ``round(avg(x), 2)`` would be wrong near half a cent, because ``avg`` itself keeps only six decimal
    places. Dividing a very high-precision decimal has the same problem, hence the cast.
    """
    return F.round(try_divide(_to_column(total).cast("decimal(24,2)"), count), 2).cast(
        result_type
    )


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return the count ``part`` as a percentage of ``total``, rounded once to 2 places, or null if ``total`` is 0."""
    return F.round(
        try_divide((_to_column(part) * 100).cast("decimal(20,0)"), total), 2
    ).cast(PERCENT)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def recompute_total(base: Column | str, tax: Column | str) -> Column:
    """Return base fare plus tax. A sum that overflows ``MONEY`` fails the job, with or without ANSI mode."""
    total = _to_column(base) + _to_column(tax)
    fare = total.try_cast(MONEY)
    overflow = raise_error(
        concat(lit("Base plus tax does not fit a fare: "), total.cast("string"))
    )
    return when(total.isNotNull() & fare.isNull(), overflow).otherwise(fare)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with 2 decimal places to integer cents."""
    return (_to_column(amount) * 100).cast("long")


def from_cents(cents: Column | str, result_type: DecimalType = MONEY) -> Column:
    """Convert integer cents to a decimal amount."""
    return (_to_column(cents).cast("decimal(20,0)") / 100).cast(result_type)
