"""Build each sender's track (one city per active minute) and segment it into stays.

Most mobility reports take the track as input, so it can be materialized once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roamlake.functions.columns import row_count
from roamlake.functions.times import to_local_time
from roamlake.operators.events import message_positions, user_positions_by_minute
from roamlake.operators.runs import find_consecutive_runs
from roamlake.operators.zoning import ZoneIndex

HOME_AFTER_DAYS = 27

# Distances are rounded to ten metres when selecting the nearest city for each minute.
DISTANCE_DIGITS = 2


def assign_sighting_zones(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return ``user_id``, ``seen_at``, ``zone_id`` and rounded ``distance_km`` per position."""
    return zones.assign(user_positions_by_minute(events), DISTANCE_DIGITS).drop(
        "lat", "lon"
    )


def nearest_zone_per_minute(zoned_positions: DataFrame) -> DataFrame:
    """Reduce ``assign_sighting_zones`` to the nearest zone and row count per user and minute."""
    return (
        zoned_positions.groupBy("user_id", "seen_at")
        .agg(
            expr("min(struct(distance_km, zone_id)) AS closest"), row_count("positions")
        )
        .select(
            "user_id", "seen_at", "closest.zone_id", "closest.distance_km", "positions"
        )
    )


def city_track(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return ``user_id``, ``seen_at`` and ``zone_id`` for each minute a sender was active."""
    return nearest_zone_per_minute(assign_sighting_zones(events, zones)).drop(
        "distance_km", "positions"
    )


def user_minute_zone(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the track with each minute's city name, distance and distinct position count."""
    track = nearest_zone_per_minute(
        zones.assign(message_positions(events), DISTANCE_DIGITS)
    )
    return zones.describe(track, city="city").select(
        "user_id", "seen_at", "zone_id", "city", "distance_km", "positions"
    )


def city_visits(track: DataFrame) -> DataFrame:
    """Return one detailed row per stay: a run of a sender's consecutive track rows in one city.

    A stay ends when the next one starts, regardless of any inactivity gap. The final stay ends at
    the sender's last active minute. ``days`` is the duration as a calendar date difference.
    """
    return find_consecutive_runs(track, "seen_at", "zone_id").selectExpr(
        "user_id",
        "run_no AS stay_no",
        "label AS zone_id",
        "first_at AS arrived_at",
        "coalesce(next_at, last_at) AS ended_at",
        "datediff(coalesce(next_at, last_at), first_at) AS days",
        "length AS minutes",
        "previous_label AS from_zone",
        "previous_at AS set_out_at",
    )


def city_arrivals(track: DataFrame) -> DataFrame:
    """Return each sender's first active minute and every city change, with the previous zone."""
    return city_visits(track).select("user_id", "arrived_at", "zone_id", "from_zone")


def city_stays(track: DataFrame, home_after_days: int = HOME_AFTER_DAYS) -> DataFrame:
    """Return each sender's numbered stays, flagging the latest long stay as ``is_home``."""
    is_long_stay = f"days > {home_after_days}"
    # Window partitions stay small: long stays occur about monthly at most, and each short stay
    # gets its own partition.
    home_window = f"OVER (PARTITION BY user_id, if({is_long_stay}, NULL, arrived_at))"
    return city_visits(track).selectExpr(
        "user_id",
        "stay_no",
        "zone_id",
        "arrived_at",
        "ended_at",
        "days",
        f"{is_long_stay} AND arrived_at = max(arrived_at) {home_window} AS is_home",
    )


def get_home_zones(
    visits: DataFrame, home_after_days: int = HOME_AFTER_DAYS
) -> DataFrame:
    """Return ``user_id`` and ``home_zone``, the zone of the latest long stay (not the longest)."""
    return (
        visits.filter(f"days > {home_after_days}")
        .groupBy("user_id")
        .agg(expr("max_by(zone_id, arrived_at) AS home_zone"))
    )


def home_city(
    track: DataFrame, zones: ZoneIndex, home_after_days: int = HOME_AFTER_DAYS
) -> DataFrame:
    """Return the home zone id and city name for each sender with a known home."""
    home_zones = get_home_zones(city_visits(track), home_after_days)
    return zones.describe(home_zones, "home_zone", home_city="city").select(
        "user_id", "home_zone", "home_city"
    )


def with_local_time(track: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Add the zone's city name as ``act_city`` and convert ``seen_at`` to ``local_time``."""
    enriched = zones.describe(track, act_city="city", tz="tz")
    return enriched.withColumn("local_time", to_local_time("seen_at", "tz")).drop("tz")


def user_local_time(latest_zones: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Resolve the city name and local time for rows of ``user_id``, ``seen_at`` and ``zone_id``."""
    return with_local_time(latest_zones, zones).select(
        "user_id", "seen_at", "act_city", "local_time"
    )


def current_city(track: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return each sender's last active minute with its city and local time."""
    latest_zones = track.groupBy("user_id").agg(
        expr("max(seen_at) AS seen_at"), expr("max_by(zone_id, seen_at) AS zone_id")
    )
    return user_local_time(latest_zones, zones)
