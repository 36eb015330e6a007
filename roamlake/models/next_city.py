"""Next-city prediction for message senders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, when

from roamlake.functions.columns import row_count
from roamlake.mobility.track import city_arrivals
from roamlake.models.classifier import predict_probability, train_classifier
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import first_per_group
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.scratch import materialize

FEATURES = {
    "came_from": "next_zone <=> from_zone",
    "started_in": "next_zone <=> first_zone",
    "own_stays": "ln(1 + coalesce(stays, 0))",
    "flow_share": "ln(0.01 + coalesce(flow_share, 0))",
}


def predict_next_city(
    track: DataFrame, zones: ZoneIndex, cutoff: dt.date, model_path: str
) -> DataFrame:
    """Return each sender's city at ``cutoff``, their most likely next city and its probability.

    The model combines a sender's own history with all users' flows out of the current city. It is
    trained on every day before ``cutoff`` on which a sender changed city.
    """
    arrivals = materialize(city_arrivals(track.filter(expr("date(seen_at)") < cutoff)))
    candidates = materialize(_generate_candidates(arrivals))
    training_candidates = candidates.filter("went_to IS NOT NULL")
    examples = training_candidates.withColumn("outcome", expr("next_zone <=> went_to"))
    train_classifier(examples, FEATURES, model_path, always_fit=True)
    probability = predict_probability(track.sparkSession, FEATURES, model_path)
    scored = candidates.filter("went_to IS NULL").withColumn("probability", probability)
    # For cities with no recorded departures, arbitrarily fall back to the lowest other zone ID.
    fallback_zones = [
        when(col("current_zone") != zone.zone_id, zone.zone_id)
        for zone in zones.table.orderBy("zone_id").head(2)
    ]
    return first_per_group(
        scored, ["user_id"], [desc("probability"), "next_zone"]
    ).select(
        "user_id",
        "current_zone",
        coalesce("next_zone", *fallback_zones).alias("next_zone"),
        "probability",
    )


def _generate_candidates(arrivals: DataFrame) -> DataFrame:
    """Generate candidate destinations for each step of a sender's travel history.

    A step (``turn``) is the sender's first arrival or one day's moves, and ``went_to`` is the first
    city of the next step. Candidates are the other cities visited so far and the most common
    destination from the current city. Any further city would differ from that destination only by
    a smaller flow share.
    """
    arrivals = arrivals.withColumn(
        "turn", expr("date(arrived_at) - int(from_zone IS NULL)")
    )
    over_user_steps = "OVER (PARTITION BY user_id ORDER BY turn)"
    steps = (
        arrivals.groupBy("user_id", "turn")
        .agg(
            expr("max_by(zone_id, arrived_at) AS current_zone"),
            expr("max_by(from_zone, arrived_at) AS from_zone"),
            expr("min_by(zone_id, arrived_at) AS opening_zone"),
        )
        .withColumn("first_zone", expr(f"first(opening_zone) {over_user_steps}"))
        .withColumn("went_to", expr(f"lead(opening_zone) {over_user_steps}"))
    )
    next_zone = col("zone_id").alias("next_zone")
    over_city_visits = "OVER (PARTITION BY user_id, next_zone ORDER BY since)"
    visited_cities = (
        arrivals.groupBy("user_id", next_zone, col("turn").alias("since"))
        .count()
        .selectExpr(
            "*",
            f"sum(count) {over_city_visits} AS stays",
            f"lead(since) {over_city_visits} AS until",
        )
        .join(steps.select("user_id", "turn"), "user_id")
        .filter("turn >= since AND (until IS NULL OR turn < until)")
        .select("user_id", "turn", "next_zone", "stays")
    )
    flows = (
        arrivals.filter("from_zone IS NOT NULL")
        .groupBy(col("from_zone").alias("current_zone"), next_zone)
        .agg(row_count("moves"))
        .withColumn(
            "flow_share", expr("moves / sum(moves) OVER (PARTITION BY current_zone)")
        )
    )
    top_destinations = first_per_group(
        flows, ["current_zone"], [desc("moves"), "next_zone"]
    )
    candidates = (
        skew_join(steps, top_destinations, "current_zone", "left")
        .select("user_id", "turn", "next_zone")
        .join(visited_cities, ["user_id", "turn", "next_zone"], "full")
        .join(steps, ["user_id", "turn"])
        .filter("NOT next_zone <=> current_zone")
    )
    return skew_join(candidates, flows, ["current_zone", "next_zone"], "left")
