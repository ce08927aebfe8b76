"""Data quality rules that staged records must pass to be loaded into the fact table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    least,
    length,
    lit,
    octet_length,
    when,
)

from farehouse.schemas import RECORD, Field, TableSpec

# The validation message for each rule, and the separator prepended to every message.
MISSING_VALUES = "Missing required column values"
BAD_FARE = "Negative or zero fare"
BAD_DURATION = "Invalid duration"
BAD_BOOKING_WINDOW = "Days before departure out of range"
BAD_CHRONOLOGY = "Departure after arrival"
CONSTRAINT_VIOLATION = "Schema constraint violated"
MESSAGE_SEPARATOR = "; "

# Columns required for a usable fare record.
CORE_COLUMNS = (
    "airline",
    "source",
    "destination",
    "base_fare_bdt",
    "tax_surcharge_bdt",
    "total_fare_bdt",
)


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that flags rows where ``broken`` is true. A null result is not a violation."""

    message: str
    broken: Column


RuleSet = Callable[[], Sequence[Rule]]


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def too_long(field: Field) -> Column:
    """Check whether a string exceeds the field's maximum length in code points."""
    # Check byte length first: it is cheap and rules out nearly every value.
    return (octet_length(field.name) > field.max_length) & (
        length(field.name) > field.max_length
    )


def rule_required(columns: Sequence[str] = CORE_COLUMNS) -> Rule:
    """Require all ``columns`` to be non-null. Blank strings are not treated as null."""
    return Rule(MISSING_VALUES, _any(isnull(name) for name in columns))


def rule_fares() -> Rule:
    """Require a positive base fare and supplied total, and a non-negative tax."""
    min_fare = least("base_fare_bdt", "total_fare_bdt")
    return Rule(BAD_FARE, (min_fare <= 0) | (col("tax_surcharge_bdt") < 0))


def rule_duration(max_hours: int = 40) -> Rule:
    """Require a flight duration greater than zero and at most ``max_hours``."""
    hours = col("duration_hrs")
    return Rule(BAD_DURATION, (hours <= 0) | (hours > max_hours))


def rule_booking_window(min_days: int = 0, max_days: int = 365) -> Rule:
    """Require bookings to be made between ``min_days`` and ``max_days`` before departure, inclusive."""
    return Rule(
        BAD_BOOKING_WINDOW, ~col("days_before_departure").between(min_days, max_days)
    )


def rule_chronology() -> Rule:
    """Require departure to be strictly before arrival."""
    return Rule(BAD_CHRONOLOGY, col("departure_date_time") >= col("arrival_date_time"))


def rule_constraints(
    spec: TableSpec = RECORD, nulls_checked_elsewhere: Sequence[str] = ()
) -> Rule:
    """Require rows to satisfy the not-null and maximum length constraints in ``spec``."""
    required_cols = [
        f.name
        for f in spec.fields
        if f.required and f.name not in nulls_checked_elsewhere
    ]
    length_limited_fields = [field for field in spec.fields if field.max_length]
    return Rule(
        CONSTRAINT_VIOLATION,
        _any([*map(isnull, required_cols), *map(too_long, length_limited_fields)]),
    )


def standard_rules() -> list[Rule]:
    """Return the six standard rules in the order their messages are recorded."""
    return [
        rule_required(),
        rule_fares(),
        rule_duration(),
        rule_booking_window(),
        rule_chronology(),
        rule_constraints(nulls_checked_elsewhere=CORE_COLUMNS),
    ]


def apply_rules(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Evaluate all rules in a single projection, setting ``is_valid`` and ``validation_message``.

    The message is overwritten, so revalidating a row never duplicates an error message.
    """
    rules = standard_rules() if rules is None else rules
    has_violation = _any(rule.broken for rule in rules)
    messages = [when(rule.broken, MESSAGE_SEPARATOR + rule.message) for rule in rules]
    return df.withColumns(
        {
            "is_valid": ~coalesce(has_violation, lit(False)),
            "validation_message": when(has_violation, concat_ws("", *messages)),
        }
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows marked as valid."""
    return validated_df.filter(col("is_valid"))


def get_valid_records(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return the records that pass every rule."""
    return filter_valid(apply_rules(df, rules))
