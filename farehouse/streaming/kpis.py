"""Streaming KPIs over incoming facts. Running totals are kept in Spark's state store, so facts aren't rescanned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_diff,
    date_sub,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.dates import utc_date, utc_month
from farehouse.operators.keys import upsert
from farehouse.operators.kpis import (
    TOP_ROUTE_COUNT,
    aggregate_fare_totals,
    mean_fare,
    season_fares,
)
from farehouse.plans.kpis import publish_kpi
from farehouse.runs import Run
from farehouse.runtime import materialize
from farehouse.schemas import (
    DATE,
    FACTS,
    INT,
    LONG,
    MONEY,
    MONEY_TOTAL,
    ROUTE,
    SEASON,
    TEXT,
    Field,
    TableSpec,
)
from farehouse.sources.tables import Table
from farehouse.streaming.sinks import foreach_batch, upsert_aggregates

MONTHLY_TOP_ROUTES = TableSpec(
    "monthly_top_routes",
    (
        Field("load_month", DATE),
        Field("source_iata", TEXT),
        Field("destination_iata", TEXT),
        Field("route_rank", INT),
        Field("booking_count", LONG),
        Field("avg_total_fare_bdt", MONEY),
    ),
    key=("load_month", *ROUTE),
)

DAILY_BOOKINGS = TableSpec(
    "daily_bookings",
    (
        Field("airline", TEXT),
        Field("booking_date", DATE),
        Field("on_time_bookings", LONG),
        Field("late_bookings", LONG),
        Field("on_time_revenue", MONEY_TOTAL),
    ),
    key=("airline", "booking_date"),
)

LATE_FACTS = TableSpec("late_facts", FACTS.fields, FACTS.key)


def maintain_season_fares(
    facts_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert the seasonal KPI of all facts streamed so far into ``table``. Rows with other keys are unchanged."""

    def publish_batch(updates_df: DataFrame, load_id: str) -> None:
        publish_kpi(table, materialize(updates_df), Run(load_id))

    return foreach_batch(
        season_fares(aggregate_fare_totals(facts_df, *SEASON)),
        checkpoint,
        publish_batch,
        mode="update",
    )


def maintain_monthly_top_routes(
    facts_df: DataFrame, table: Table, checkpoint: str, top_n: int = TOP_ROUTE_COUNT
) -> DataStreamWriter:
    """Maintain the ``top_n`` most booked routes per UTC ingestion month in ``table``.

    Booking counts only increase, so a month's new top routes must be among its stored top routes and
    those updated in the micro-batch. Only these candidates need to be ranked.
    """
    timestamped_df = facts_df.filter(isnotnull("ingestion_timestamp"))
    totals_df = aggregate_fare_totals(
        timestamped_df, utc_month("ingestion_timestamp").alias("load_month"), *ROUTE
    )
    metrics_df = totals_df.select(
        *table.spec.key, col("bookings").alias("booking_count"), mean_fare()
    )
    rank_window = Window.partitionBy("load_month").orderBy(
        desc("booking_count"), *ROUTE
    )

    def update_rankings(updates_df: DataFrame, load_id: str) -> None:
        candidates_df = upsert(
            table.read().drop("route_rank"), materialize(updates_df), table.spec.key
        )
        ranked_df = candidates_df.withColumn(
            "route_rank", row_number().over(rank_window)
        )
        table.overwrite(ranked_df.filter(col("route_rank") <= top_n), load_id)

    return foreach_batch(metrics_df, checkpoint, update_rankings, mode="update")


def maintain_daily_bookings(
    facts_df: DataFrame,
    daily_table: Table,
    late_table: Table,
    checkpoint: str,
    grace_days: int = 7,
) -> list[DataStreamWriter]:
    """Count bookings per airline and booking date, and write late-arriving facts to ``late_table``.

    A fact is late if it was ingested more than ``grace_days`` after its booking date. A watermark would
    make lateness depend on arrival order. Returns two writers, one per table.
    """
    booking_date = date_sub("departure_date", "days_before_departure")
    is_late = coalesce(
        date_diff(utc_date("ingestion_timestamp"), booking_date) > grace_days,
        lit(False),
    )
    metrics_df = facts_df.groupBy("airline", booking_date.alias("booking_date")).agg(
        count_if(~is_late).alias("on_time_bookings"),
        count_if(is_late).alias("late_bookings"),
        F.sum(when(is_late, 0).otherwise(col("total_fare_bdt"))).alias(
            "on_time_revenue"
        ),
    )
    return [
        upsert_aggregates(
            metrics_df, daily_table, f"{checkpoint}/{daily_table.spec.name}"
        ),
        foreach_batch(
            facts_df.filter(is_late),
            f"{checkpoint}/{late_table.spec.name}",
            late_table.replace_load,
        ),
    ]
