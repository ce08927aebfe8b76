"""Reconciliation checks that report differences between tables before a job overwrites them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from farehouse.functions.fares import PEAK_SEASONS
from farehouse.operators.enrich import FACT_COLUMN_MAPPING, enrich
from farehouse.operators.kpis import (
    TOP_ROUTE_COUNT,
    compute_kpis,
    to_common_schema,
    totals_by_grain,
)
from farehouse.runtime import broadcast_if_small, materialize
from farehouse.schemas import FACT_CONTENT, FACT_KEY, KPI_TABLES, TEXT


def find_kpi_discrepancies(
    facts_df: DataFrame,
    stored_kpis: Mapping[str, DataFrame],
    top_route_count: int = TOP_ROUTE_COUNT,
) -> DataFrame:
    """Return the differences between ``stored_kpis``, keyed by table name, and KPIs recomputed from the facts.

    A key is ``missing`` if it exists only in the facts and ``stale`` if its metrics differ. It is ``orphaned``
    if it has no facts or is a route outside the top N; an upsert never removes those.
    """
    current_kpis = compute_kpis(materialize(totals_by_grain(facts_df)), top_route_count)
    join_keys = ["kpi", "key_1", "key_2"]

    def union_kpi_tables(
        tables: Mapping[str, DataFrame], struct_name: str
    ) -> DataFrame:
        union_df = reduce(
            DataFrame.union,
            (to_common_schema(tables[spec.name], spec) for spec in KPI_TABLES),
        )
        return union_df.select(
            *join_keys, struct("row_count", "avg_total_fare_bdt").alias(struct_name)
        )

    problem = (
        when(isnull("stored"), "missing")
        .when(isnull("actual"), "orphaned")
        .otherwise("stale")
    )
    return (
        union_kpi_tables(stored_kpis, "stored")
        .join(union_kpi_tables(current_kpis, "actual"), join_keys, "full")
        .filter(~col("stored").eqNullSafe(col("actual")))
        .select(
            *join_keys,
            problem.alias("problem"),
            col("stored.row_count").alias("stored_count"),
            col("actual.row_count").alias("actual_count"),
            col("stored.avg_total_fare_bdt").alias("stored_avg_fare"),
            col("actual.avg_total_fare_bdt").alias("actual_avg_fare"),
        )
    )


def preview_merge_updates(
    valid_df: DataFrame, facts_df: DataFrame, peak_seasons: Sequence[str] = PEAK_SEASONS
) -> DataFrame:
    """Return the stored values that merging ``valid_df`` into ``facts_df`` would change, as strings.

    Matching ids are found first, so that full rows from either table are shuffled only for those ids.
    """
    incoming_df = enrich(valid_df, peak_seasons).withColumnsRenamed(FACT_COLUMN_MAPPING)
    matched_keys_df = broadcast_if_small(
        incoming_df.select(FACT_KEY).join(facts_df, FACT_KEY, "left_semi")
    )

    def select_matched_rows(df: DataFrame, struct_name: str) -> DataFrame:
        return df.join(matched_keys_df, FACT_KEY, "left_semi").select(
            FACT_KEY, struct(*FACT_CONTENT).alias(struct_name)
        )

    def build_comparison(column: str) -> Column:
        values = (
            col(side)[column].cast(TEXT).alias(f"{side}_value")
            for side in ("stored", "staged")
        )
        return struct(lit(column).alias("column_name"), *values)

    return (
        select_matched_rows(facts_df, "stored")
        .join(select_matched_rows(incoming_df, "staged"), FACT_KEY)
        .select(FACT_KEY, inline(array(*map(build_comparison, FACT_CONTENT))))
        .filter("stored_value != staged_value")
    )
