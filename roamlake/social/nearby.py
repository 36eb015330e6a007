"""Physical proximity between senders: nearest neighbours and encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, least, struct

from roamlake.functions.geo import KM_PER_DEGREE, distance_km, z_order
from roamlake.functions.times import recent_time_slots, time_slot
from roamlake.operators.events import latest_positions, user_positions
from roamlake.operators.joins import skew_join
from roamlake.operators.neighbours import nearest_neighbours
from roamlake.operators.proximity import distance_join
from roamlake.social.contacts import PAIR_KEY, conversations, canonical_pair
from roamlake.sources.scratch import materialize

POINTS_PER_BUNDLE = 64

_PAIR_DAY_KEY = [*PAIR_KEY, "day"]


def nearest_users(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each sender's nearest neighbours by latest position, with no distance limit."""
    return nearest_neighbours(latest_positions(events), count)


def user_encounters(
    events: DataFrame, max_km: float = 0.1, max_minutes: int = 10
) -> DataFrame:
    """Find sender pairs with messages under ``max_km`` and at most ``max_minutes`` apart.

    Each sender's points are bucketed by time and location, and the buckets are joined. If all point
    pairs of two buckets match, the encounter times come from the bucket bounds. Individual points
    are compared only for buckets that could still change the result for that pair and day, which
    avoids a quadratic blow-up between two high-volume senders at the same location.
    """
    max_interval = f"INTERVAL {max_minutes} MINUTES"
    cell_km = max_km / 8
    bucket_seconds = 30 * max(1, max_minutes)
    buckets = materialize(
        _bucket_points(user_positions(events).distinct(), cell_km, bucket_seconds)
    )
    lookback_seconds = 60 * max_minutes + bucket_seconds
    bounds = buckets.drop("points")
    earlier = bounds.withColumn("slot", time_slot("first", 2 * lookback_seconds))
    later = bounds.withColumn(
        "slot", recent_time_slots("first", 2 * lookback_seconds, lookback_seconds)
    )
    time_condition = f"first_right BETWEEN first_left AND last_left + {max_interval}"
    bucket_pairs = materialize(
        distance_join(
            earlier,
            later,
            max_km + 2.001 * cell_km,
            ["slot"],
            "user_id",
            time_condition,
        )
        .withColumn("slack_km", expr("radius_km_left + radius_km_right"))
        .filter(expr("distance_km - slack_km") < max_km)
        .select(*canonical_pair("user_id_left", "user_id_right"), "*")
        .selectExpr(
            *PAIR_KEY,
            *("bundle_left", "bundle_right"),
            "date(first_left) AS day",
            "first_left AS earliest",
            "least(last_left, last_right) AS latest",
            "greatest(distance_km - slack_km, 0) AS least_km",
            "distance_km + slack_km AS most_km",
            f"greatest(last_left, last_right) <= first_left + {max_interval} AS all_in_time",
        )
    )
    confirmed = (
        bucket_pairs.filter(col("all_in_time") & (col("most_km") < max_km))
        .groupBy(*_PAIR_DAY_KEY)
        .agg(F.min("earliest"), F.max("latest"), F.min("most_km"))
        .toDF(*_PAIR_DAY_KEY, "first_met", "last_met", "closest_km")
    )
    candidates = skew_join(bucket_pairs, confirmed, _PAIR_DAY_KEY, "left").filter(
        "closest_km IS NULL OR least_km < closest_km OR earliest < first_met OR latest > last_met"
    )
    encounters = (
        confirmed.union(_find_encounters(candidates, buckets, max_km, max_interval))
        .groupBy(*PAIR_KEY)
        .agg(
            expr("min(first_met) AS first_met"),
            expr("max(last_met) AS last_met"),
            expr("count(DISTINCT day) AS days_met"),
            expr("min(closest_km) AS closest_km"),
        )
    )
    return encounters.join(conversations(events), PAIR_KEY, "left").selectExpr(
        *encounters.columns, "first_date IS NOT NULL AS in_contact"
    )


def _bucket_points(points: DataFrame, cell_km: float, bucket_seconds: int) -> DataFrame:
    """Group each sender's ``points`` into size-limited buckets by day, time slot and grid cell.

    Each bucket includes its time range and bounding circle.
    """
    cell_degrees = cell_km / KM_PER_DEGREE
    cell = struct(
        expr("date(event_time)"),
        time_slot("event_time", bucket_seconds),
        *(floor(col(name) / cell_degrees) for name in ("lat", "lon")),
    )
    row_number = (
        "row_number() OVER (PARTITION BY user_id, cell ORDER BY curve, event_time)"
    )
    return (
        points.withColumns({"cell": cell, "curve": z_order()})
        .withColumn("run", expr(f"({row_number} - 1) div {POINTS_PER_BUNDLE}"))
        .groupBy("user_id", "cell", "run")
        .agg(
            expr("min(event_time) AS first"),
            expr("max(event_time) AS last"),
            expr("collect_list(struct(event_time, lat, lon)) AS points"),
            expr("max(lat) - min(lat) + (max(lon) - min(lon)) AS span"),
            *(
                expr(f"(min({name}) + max({name})) / 2 AS mid_{name}")
                for name in ("lat", "lon")
            ),
        )
        .selectExpr(
            *("user_id", "first", "last", "points", "mid_lat AS lat", "mid_lon AS lon"),
            f"span / 2 * {KM_PER_DEGREE!r}D AS radius_km",
            "monotonically_increasing_id() AS bundle",
        )
    )


def _find_encounters(
    pairs: DataFrame, buckets: DataFrame, max_km: float, max_interval: str
) -> DataFrame:
    """Compare the points of each bucket pair and return the time and distance of every encounter.

    The encounter time is returned as both ``first_met`` and ``last_met``.
    """
    for side in ("left", "right"):
        points = buckets.selectExpr(
            f"bundle AS bundle_{side}", f"points AS points_{side}"
        )
        pairs = skew_join(pairs, points, f"bundle_{side}")
    met_at = least("one.event_time", "other.event_time")
    distance = distance_km("one.lat", "one.lon", "other.lat", "other.lon")
    return (
        pairs.repartition(
            int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .withColumn("one", explode("points_left"))
        .withColumn("other", explode("points_right"))
        .filter(
            f"other.event_time BETWEEN one.event_time - {max_interval} AND one.event_time + {max_interval}"
        )
        .select(
            *_PAIR_DAY_KEY,
            met_at.alias("first_met"),
            met_at.alias("last_met"),
            distance.alias("km"),
        )
        .filter(col("km") < max_km)
    )
