"""User segmentation by travel behaviour, such as non-travellers, commuters and tourists."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roamlake.functions.columns import row_count
from roamlake.mobility.track import city_visits
from roamlake.models.classifier import feature_vector
from roamlake.session import run_concurrently
from roamlake.sources.scratch import materialize, materialize_and_measure

FEATURES = {
    "travel_count": "ln(travel_count)",
    "city_count": "ln(city_count)",
    "active_days": "ln(active_days)",
    "main_share": "main_share",
}


def build_travel_profiles(track: DataFrame) -> DataFrame:
    """Compute each sender's visit, city and active-day counts, and main-city share of minutes."""
    track = materialize(track)
    active_days = track.groupBy("user_id").agg(
        expr("count(DISTINCT date(seen_at)) AS active_days")
    )
    return (
        city_visits(track)
        .groupBy("user_id", "zone_id")
        .agg(row_count("stays"), expr("sum(minutes) AS minutes"))
        .groupBy("user_id")
        .agg(
            expr("sum(stays) AS travel_count"),
            row_count("city_count"),
            expr("max(minutes) / sum(minutes) AS main_share"),
        )
        .join(active_days, "user_id")
        .select("user_id", *FEATURES)
    )


def segment_travellers(
    track: DataFrame, segments: int = 5, restarts: int = 5
) -> DataFrame:
    """Return travel profiles with a ``segment`` assigned by k-means on standardized features.

    About one initialization in ten converges to a poor local optimum, so the lowest-cost model
    from ``restarts`` runs is used.
    """
    stats_sql = ", ".join(
        f"avg({expression}), stddev_pop({expression})"
        for expression in FEATURES.values()
    )
    profiles, stats = materialize_and_measure(
        build_travel_profiles(track), f"struct({stats_sql})"
    )
    scaled_features = {
        name: f"({expression} - {mean!r}D) / {stddev!r}D"
        for (name, expression), mean, stddev in zip(
            FEATURES.items(), stats[::2], stats[1::2]
        )
        if stddev
    }
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.select("*", feature_vector(scaled_features))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, predictionCol="segment", tol=0.01, seed=seed).fit(
            features_df
        )

    models = run_concurrently(track.sparkSession, fit_kmeans, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
