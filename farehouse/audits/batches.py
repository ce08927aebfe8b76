"""Batch monitoring: spikes in rejected rows and drift in the fare distribution."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    ln,
    sequence,
    struct,
    when,
    zeroifnull,
)

from farehouse.functions.money import percentage
from farehouse.operators.quality import MAX_INVALID_PCT
from farehouse.operators.quantiles import exact_percentiles
from farehouse.operators.running import running_totals
from farehouse.runtime import materialize

_DECILES = range(10, 100, 10)


def compute_quality_alerts(
    facts: DataFrame,
    quarantine: DataFrame,
    baseline_batches: int = 8,
    max_invalid_pct: Decimal = MAX_INVALID_PCT,
) -> DataFrame:
    """Compare each batch's invalid row percentage with a rolling baseline of the preceding batches.

    ``alert`` is critical above the quality gate threshold, and a warning above twice the baseline.
    """
    outcomes = facts.select(
        "batch_id", col("ingestion_timestamp").alias("time"), lit(True).alias("loaded")
    ).union(quarantine.select("batch_id", "quarantine_timestamp", lit(False)))
    batches = (
        outcomes.filter(isnotnull("batch_id"))
        .groupBy("batch_id")
        .agg(
            F.min("time").alias("batch_time"),
            count_if("loaded").alias("loaded_rows"),
            count_if(~col("loaded")).alias("quarantined_rows"),
        )
    )
    numbered_batches = running_totals(
        batches, {"position": lit(1)}, [asc_nulls_last("batch_time"), "batch_id"]
    )

    # Explode each batch to its own position and to each later position whose baseline includes it.
    total_rows = col("loaded_rows") + col("quarantined_rows")
    is_baseline = col("distance") > 0
    baseline_pct = percentage(
        F.sum(when(is_baseline, col("quarantined_rows"))),
        F.sum(when(is_baseline, total_rows)),
    )
    invalid_pct = col("invalid_pct")
    return (
        numbered_batches.withColumn(
            "distance", explode(sequence(lit(0), lit(baseline_batches)))
        )
        .groupBy(col("position") + col("distance"))
        .agg(
            F.max(when(~is_baseline, struct(*batches.columns))).alias("batch"),
            baseline_pct.alias("baseline_pct"),
        )
        .filter(isnotnull("batch"))
        .select("batch.*", "baseline_pct")
        .select(
            *batches.columns,
            percentage("quarantined_rows", total_rows).alias("invalid_pct"),
            "baseline_pct",
        )
        .withColumn(
            "alert",
            when(invalid_pct > max_invalid_pct, "critical")
            .when(invalid_pct > 2 * col("baseline_pct"), "warning")
            .otherwise("ok"),
        )
    )


def compute_fare_drift(facts: DataFrame, max_stability_index: float = 0.2) -> DataFrame:
    """Compute each batch's population stability index (PSI), binning by the full table's exact fare deciles.

    Add-one smoothing keeps the index finite when a batch has an empty bin.
    """
    fare = col("total_fare_bdt")
    bin_edges = [
        row.total_fare_bdt
        for row in exact_percentiles(facts, "total_fare_bdt", _DECILES).collect()
    ]
    bin_cols = [f"band_{index}" for index in range(len(_DECILES) + 1)]
    batch_counts = materialize(
        facts.withColumn(
            "band", sum(((fare > edge).cast("int") for edge in bin_edges), lit(0))
        )
        .groupBy("batch_id")
        .agg(
            count("*").alias("record_count"),
            *(
                count_if(col("band") == index).alias(name)
                for index, name in enumerate(bin_cols)
            ),
        )
    )
    overall_counts = batch_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ["record_count", *bin_cols])
    ).first()

    def compute_psi_term(bin_col: str) -> Column:
        batch_share = (col(bin_col) + 1) / (col("record_count") + len(bin_cols))
        overall_share = (overall_counts[bin_col] + 1) / (
            overall_counts.record_count + len(bin_cols)
        )
        return (batch_share - overall_share) * ln(batch_share / overall_share)

    return batch_counts.select(
        "batch_id",
        "record_count",
        sum(map(compute_psi_term, bin_cols)).alias("stability_index"),
    ).withColumn("drifted", col("stability_index") > max_stability_index)
