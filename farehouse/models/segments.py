"""Route clustering by fare, booking lead time and peak-season share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from farehouse.functions.money import ratio
from farehouse.runtime import materialize
from farehouse.schemas import ROUTE

_FEATURES = ("avg_fare", "avg_lead_days", "peak_share")
_MAX_STARTS = 10

# Accept a k-means run once the unexplained fraction of the variance is at or below this threshold.
_MAX_UNEXPLAINED_VARIANCE = 0.5


def segment_routes(
    facts: DataFrame, num_segments: int = 5, min_bookings: int = 10
) -> DataFrame:
    """Return the three features and k-means segment of each route with at least ``min_bookings``.

    Features are standardized to unit variance, and all routes are weighted equally.
    """
    routes = materialize(
        facts.groupBy(*ROUTE)
        .agg(
            count("*").alias("bookings"),
            ratio(F.sum("total_fare_bdt"), count("*")).alias("avg_fare"),
            avg("days_before_departure").alias("avg_lead_days"),
            avg(col("is_peak_season").cast("int")).alias("peak_share"),
        )
        .filter(col("bookings") >= min_bookings)
        .drop("bookings")
    )
    route_count, *feature_stats = routes.agg(
        count("*"), *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    scaled_features: list[Column] = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
        if stddev and stddev > 1e-12 * abs(mean)
    ]
    if not scaled_features:
        return routes.withColumn("segment", lit(0))
    features_df = routes.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_kmeans_with_restarts(
        features_df, num_segments, total_variance=route_count * len(scaled_features)
    )
    return model.transform(features_df).drop("features")


def _fit_kmeans_with_restarts(
    features_df: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    """Fit k-means, restarting with a new seed if it converges to a poor local optimum or leaves a cluster empty."""

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        return (
            num_segments - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    models = []
    for seed in range(_MAX_STARTS):
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=2 + seed,
            maxIter=100,
            tol=1e-3,
            predictionCol="segment",
        )
        models.append(estimator.fit(features_df))
        if get_ranking_key(models[-1]) <= (
            0,
            _MAX_UNEXPLAINED_VARIANCE * total_variance,
        ):
            break
    return min(models, key=get_ranking_key)
