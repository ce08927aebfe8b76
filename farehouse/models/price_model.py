"""A multiplicative price model with one factor each for route, airline and other booking features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    lower,
    stddev_pop,
    trim,
    when,
    year,
)

from farehouse.runtime import materialize_and_measure
from farehouse.schemas import ROUTE

# Number of feature hashing buckets, which keeps the model size fixed regardless of cardinality.
NUM_FEATURES = 1 << 16

# Prior strength, in bookings. Shrinks every factor towards 1 to stabilize low-volume routes.
PRIOR_BOOKINGS = 1.0


@dataclass(frozen=True)
class PriceModel:
    """A ridge regression of log price on booking features.

    The features are route, airport pair, both airports, lead time, quarter and the string columns in
    ``factors``. An unseen route is priced from its reverse route and its airports; any other unseen or
    null value has no effect. Quarters after the training period use the last quarter's price level.
    """

    factors: tuple[str, ...]
    last_quarter: int
    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls, bookings: DataFrame, price_col: str, factors: Sequence[str]
    ) -> PriceModel:
        """Fit on all ``bookings`` with a positive value in ``price_col``.

        Bookings with identical features are pre-aggregated to their mean log price and weighted by
        count, so the table is scanned once and the solver iterates only over the aggregated rows.
        """
        train_df, stats = materialize_and_measure(
            _with_periods(bookings.filter(col(price_col) > 0))
            .groupBy(*ROUTE, *factors, "lead_band", "quarter")
            .agg(count("*").alias("weight"), avg(ln(price_col)).alias("label"))
            .transform(_with_features, factors)
            .select("features", "weight", "label", "quarter"),
            weight=F.sum("weight"),
            last_quarter=F.max("quarter"),
            spread=stddev_pop("label"),
        )
        if not stats["weight"]:
            return cls(tuple(factors), 0, None)
        # Spark averages the loss over the weights and divides the penalty by the label standard deviation.
        penalty = PRIOR_BOOKINGS * stats["spread"] / stats["weight"]
        estimator = LinearRegression(
            weightCol="weight",
            predictionCol="log_price",
            regParam=penalty,
            standardization=False,
            tol=1e-4,
        )
        return cls(tuple(factors), stats["last_quarter"], estimator.fit(train_df))

    def with_log_price(self, bookings: DataFrame) -> DataFrame:
        """Add the predicted ``log_price``, which is null if the model had no training data."""
        if self.regression is None:
            return bookings.withColumn("log_price", lit(None).cast("double"))
        bookings_with_periods = _with_periods(bookings).withColumn(
            "quarter", least("quarter", lit(self.last_quarter))
        )
        return self.regression.transform(
            _with_features(bookings_with_periods, self.factors)
        ).select(*bookings.columns, "log_price")


def _with_periods(bookings: DataFrame) -> DataFrame:
    """Add a sequential ``quarter`` index and a log-scale ``lead_band`` that narrows closer to departure."""
    lead_days = greatest(col("days_before_departure").cast("double"), lit(0))
    lead_band = when(
        isnotnull("days_before_departure"), floor(log1p(lead_days) / math.log(2))
    )
    quarter = year("departure_date") * 4 + F.quarter("departure_date")
    return bookings.withColumns({"lead_band": lead_band, "quarter": quarter})


def _with_features(described: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add the sparse ``features`` vector. String values are trimmed and lowercased before hashing."""
    encoded_df = described.withColumns(
        {f"{name}_code": F.hash(lower(trim(name))) for name in (*ROUTE, *factors)}
    )
    source, destination = (f"{name}_code" for name in ROUTE)
    feature_specs = [
        ("route", source, destination),
        ("pair", least(source, destination), greatest(source, destination)),
        ("airport", source),
        ("airport", destination),
        ("lead", "lead_band"),
        ("quarter", "quarter"),
        *((name, f"{name}_code") for name in factors),
    ]
    terms = array(*(F.hash(lit(name), *values) for name, *values in feature_specs))
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(encoded_df.withColumn("traits", terms))
