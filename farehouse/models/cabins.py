"""Cabin class inference from base fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, ln, min_by, struct

from farehouse.models.price_model import PriceModel
from farehouse.operators.enrich import FACT_COLUMN_MAPPING
from farehouse.runtime import broadcast_if_small, materialize
from farehouse.schemas import TEXT

# Bucket width for log-price residuals: each level is a step of about 10% from the predicted fare.
_LEVEL_WIDTH = 0.1


def suggest_classes(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Predict the most likely cabin class for each staged row with a positive base fare.

    A price model predicts each record's fare with its class masked. The residual of the base fare is
    bucketed into a price level, and the suggestion is the most frequent class among facts at that level.
    Levels with no facts fall back to the most frequent class overall. Staged classes never affect the
    prediction.
    """
    model = PriceModel.fit(facts, "base_fare_bdt", ["airline", "class", "seasonality"])

    def with_price_level(df: DataFrame) -> DataFrame:
        masked_df = df.withColumnRenamed("class", "stated_class").withColumn(
            "class", lit(None).cast(TEXT)
        )
        level = floor((ln("base_fare_bdt") - col("log_price")) / _LEVEL_WIDTH)
        return model.with_log_price(masked_df).withColumn("level", level)

    class_counts = materialize(
        with_price_level(facts).groupBy("level", "stated_class").count()
    )
    most_frequent_class = min_by("stated_class", struct(-col("count"), "stated_class"))
    fallback_class = (
        class_counts.groupBy("stated_class")
        .agg(F.sum("count").alias("count"))
        .agg(most_frequent_class)
        .first()[0]
    )
    class_by_level = broadcast_if_small(
        class_counts.groupBy("level").agg(most_frequent_class.alias("likeliest"))
    )

    records = (
        staged.filter(col("base_fare_bdt") > 0)
        .withColumnsRenamed(FACT_COLUMN_MAPPING)
        .withColumn("departure_date", col("departure_date_time").cast("date"))
    )
    return (
        with_price_level(records)
        .join(class_by_level, "level", "left")
        .select(
            col("flight_price_id").alias("id"),
            "stated_class",
            coalesce("likeliest", lit(fallback_class)).alias("suggested_class"),
        )
    )
