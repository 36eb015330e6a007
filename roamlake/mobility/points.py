"""Point-to-point movement metrics. A point is a distinct timestamp and position for a sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, when

from roamlake.functions.columns import row_count
from roamlake.functions.geo import distance_km, is_valid_position
from roamlake.functions.payload import event_time
from roamlake.functions.times import seconds_between
from roamlake.operators.events import (
    recency_sort_key,
    user_positions,
    select_with_event_time,
)
from roamlake.operators.timelines import Timelines, positions_as_of
from roamlake.operators.zoning import ZoneIndex

MIN_JUMP_KM = 100.0
MAX_SPEED_KMH = 1000.0


def point_timelines(events: DataFrame) -> Timelines:
    """Build each sender's timeline of points, ordered by time, ``lat`` and ``lon``."""
    return Timelines(
        user_positions(events).select("user_id", "event_time", "lat", "lon")
    )


def compute_hops(events: DataFrame) -> DataFrame:
    """Return each point with the sender's ``earliest`` and ``latest`` preceding points.

    ``hop_km`` and ``hop_seconds`` are measured from ``latest`` and are null for the first point.
    """
    points = point_timelines(events).looking_back("struct(event_time, lat, lon)")
    return points.withColumns(
        {
            "hop_km": distance_km("latest.lat", "latest.lon", "lat", "lon"),
            "hop_seconds": seconds_between("latest.event_time", "event_time"),
        }
    )


def is_impossible_travel(
    min_km: float = MIN_JUMP_KM, max_speed_kmh: float = MAX_SPEED_KMH
) -> Column:
    """Return a predicate for hops too long to be positioning noise and too fast for air travel."""
    return expr(
        f"hop_km > {min_km}D AND hop_km * 3600 > {max_speed_kmh}D * hop_seconds"
    )


def user_travel_distance(events: DataFrame) -> DataFrame:
    """Compute each sender's total distance, longest hop and maximum displacement from the start."""
    displacement_km = distance_km("earliest.lat", "earliest.lon", "lat", "lon")
    return (
        compute_hops(events)
        .groupBy("user_id")
        .agg(
            row_count("points"),
            expr(
                "count_if(NOT date(event_time) <=> date(latest.event_time)) AS active_days"
            ),
            expr("coalesce(sum(hop_km), 0D) AS total_km"),
            expr("coalesce(max(hop_km), 0D) AS longest_hop_km"),
            coalesce(F.max(displacement_km), lit(0.0)).alias("farthest_km"),
        )
    )


def impossible_travel(
    events: DataFrame, min_km: float = MIN_JUMP_KM, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find hops above the distance and speed thresholds, which would create false city visits."""
    return (
        compute_hops(events)
        .filter(is_impossible_travel(min_km, max_speed_kmh))
        .selectExpr(
            "user_id",
            "latest.event_time AS from_time",
            "event_time AS to_time",
            "latest.lat AS from_lat",
            "latest.lon AS from_lon",
            "lat AS to_lat",
            "lon AS to_lon",
            "hop_km AS distance_km",
            "try_divide(hop_km * 3600, hop_seconds) AS speed_kmh",
        )
    )


def user_last_seen(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return each sender's last known position, zone and message time, or null where unknown."""
    has_position_and_time = is_valid_position() & isnotnull("event_time")
    latest = (
        events.filter("event.message_from IS NOT NULL")
        .select(
            expr("event.message_from AS user_id"),
            expr(
                "event_type = 'message' AND event.datetime IS NOT NULL AS is_dated_message"
            ),
            "lat",
            "lon",
            event_time().alias("event_time"),
        )
        .groupBy("user_id")
        .agg(
            F.max(when(has_position_and_time, recency_sort_key())).alias("latest"),
            expr("max(event_time) FILTER (WHERE is_dated_message) AS last_message_at"),
        )
        .selectExpr(
            "user_id",
            "latest.event_time AS seen_at",
            "-latest.south AS lat",
            "-latest.west AS lon",
            "last_message_at",
        )
    )
    return zones.assign_where_known(latest).select(
        "user_id", "seen_at", "lat", "lon", "zone_id", "last_message_at"
    )


def fill_missing_positions(
    events: DataFrame, zones: ZoneIndex, max_age_hours: int = 24
) -> DataFrame:
    """Return send times with no valid position, forward-filling one up to ``max_age_hours`` old."""
    sent_events = events.filter("event.message_from IS NOT NULL")
    unlocated = sent_events.filter(~is_valid_position().eqNullSafe(True))
    missing_positions = select_with_event_time(
        unlocated, expr("event.message_from AS user_id")
    )
    is_recent = f"event_time - last_seen.event_time <= INTERVAL {max_age_hours} HOURS"
    filled = (
        positions_as_of(missing_positions, user_positions(events))
        .withColumn("donor", expr(f"if({is_recent}, last_seen, NULL)"))
        .selectExpr(
            "user_id",
            "event_time",
            "donor.event_time AS donor_time",
            "donor.lat",
            "donor.lon",
        )
    )
    return zones.assign_where_known(filled)
