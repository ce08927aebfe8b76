"""Data quality metrics and the quality gate that fails a load with too many invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from farehouse.functions.money import percentage
from farehouse.operators.rules import Rule, standard_rules, too_long
from farehouse.schemas import INT, PERCENT, RECORD, TableSpec

# A load fails when its percentage of invalid records exceeds this threshold.
MAX_INVALID_PCT = Decimal(90)


class QualityGateError(RuntimeError):
    """Raised when a batch has too many invalid records for the rest to be trusted."""

    def __init__(self, summary: Row):
        super().__init__(
            f"{summary.invalid_count} of {summary.total_rows} records ({summary.invalid_pct}%) are invalid; "
            "no facts were loaded."
        )
        self.summary = summary


def count_rows(validated_df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute ``total_rows`` and ``invalid_count``, overall or per group. Supports streaming DataFrames."""
    return validated_df.groupBy(*group_by).agg(
        count("*").alias("total_rows"),
        count_if(~col("is_valid")).alias("invalid_count"),
    )


def invalid_share(counts_df: DataFrame) -> DataFrame:
    """Add ``invalid_pct`` to the result of ``count_rows``, using 0 when there are no rows."""
    invalid_pct = coalesce(
        percentage("invalid_count", "total_rows"), lit(0).cast(PERCENT)
    )
    return counts_df.withColumn("invalid_pct", invalid_pct)


def validation_summary(
    counts_df: DataFrame, max_invalid_pct: Decimal = MAX_INVALID_PCT
) -> DataFrame:
    """Build validation summaries from ``count_rows`` output. The threshold applies to the rounded percentage."""
    group_cols = [
        name
        for name in counts_df.columns
        if name not in ("total_rows", "invalid_count")
    ]
    return invalid_share(counts_df).select(
        *group_cols,
        "total_rows",
        (col("total_rows") - col("invalid_count")).alias("valid_rows"),
        "invalid_count",
        "invalid_pct",
        (col("invalid_count") > 0).alias("quarantined"),
        (col("invalid_pct") <= max_invalid_pct).alias("passed"),
    )


def quality_gate(summary: Row) -> Row:
    """Return ``summary`` if it passed, otherwise raise ``QualityGateError``."""
    if not summary.passed:
        raise QualityGateError(summary)
    return summary


def count_rule_hits(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """For each rule, count the records that violate it and those that violate only that rule."""
    rules = standard_rules() if rules is None else rules
    rule_cols = [f"rule_{rule_no}" for rule_no in range(1, len(rules) + 1)]
    flags = [
        when(rule.broken, 1).otherwise(0).alias(name)
        for rule, name in zip(rules, rule_cols, strict=True)
    ]
    combinations_df = df.groupBy(*flags).count()
    is_only_violation = (sum(map(col, rule_cols)) == 1).cast("int")

    def build_rule_metrics(rule_no: int, rule: Rule, name: str) -> Column:
        flagged_count = col(name) * col("count")
        return struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.message).alias("message"),
            zeroifnull(F.sum(flagged_count)).alias("flagged_rows"),
            zeroifnull(F.sum(flagged_count * is_only_violation)).alias(
                "only_rule_rows"
            ),
        )

    rule_metrics = [
        build_rule_metrics(index + 1, rule, rule_cols[index])
        for index, rule in enumerate(rules)
    ]
    return combinations_df.agg(array(*rule_metrics).alias("rules")).select(
        inline("rules")
    )


def check_columns(
    df: DataFrame, spec: TableSpec = RECORD, key: str = "id"
) -> DataFrame:
    """Return one row per value that violates ``spec``: ``missing`` (required but null) or ``too_long``."""

    def build_error(column: str, violation: str, length: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(violation).alias("violation"),
            length.alias("text_length"),
        )

    null_length = lit(None).cast(INT)
    missing = [
        when(isnull(f.name), build_error(f.name, "missing", null_length))
        for f in spec.fields
        if f.required
    ]
    overlong = [
        when(too_long(f), build_error(f.name, "too_long", F.length(f.name)))
        for f in spec.fields
        if f.max_length
    ]
    return df.select(key, inline(array(*missing, *overlong))).filter(
        col("violation").isNotNull()
    )
