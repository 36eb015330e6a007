"""The user mart: each sender's current city, home city and travel history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from roamlake.functions.columns import row_count
from roamlake.functions.times import to_local_time
from roamlake.mobility.track import HOME_AFTER_DAYS, city_track, city_visits
from roamlake.operators.zoning import ZoneIndex

USER_KEY = ["user_id"]
USER_FIELDS = ("message_from", "datetime", "message_ts")


def travel_count() -> Column:
    """Return an aggregate counting a sender's stays, including the first and any repeat visits."""
    return row_count("travel_count")


def travel_array(newest_first: bool = False) -> Column:
    """Return an aggregate listing the city of each stay in time order, at most one per minute."""
    stops = collect_list(struct("arrived_at", "city"))
    return sort_array(stops, asc=not newest_first)["city"].alias("travel_array")


def user_mart(
    events: DataFrame,
    zones: ZoneIndex,
    home_after_days: int = HOME_AFTER_DAYS,
    newest_first: bool = False,
) -> DataFrame:
    """Return one row per sender with their current city, home city, travel history and local time.

    The home city is that of the latest stay longer than ``home_after_days``, or null if none.
    """
    return build_user_mart_from_track(
        city_track(events, zones), zones, home_after_days, newest_first
    )


def build_user_mart_from_track(
    track: DataFrame, zones: ZoneIndex, home_after_days: int, newest_first: bool
) -> DataFrame:
    """Build ``user_mart`` from an existing city track."""
    visits = city_visits(track.select("user_id", "seen_at", "zone_id"))
    stays = zones.describe(visits, city="city", tz="tz")
    return (
        stays.groupBy("user_id")
        .agg(
            expr("max(struct(arrived_at, ended_at, city, tz)) AS latest"),
            expr(
                f"max_by(city, if(days > {home_after_days}, arrived_at, NULL)) AS home_city"
            ),
            travel_count(),
            travel_array(newest_first),
        )
        .select(
            "user_id",
            col("latest.city").alias("act_city"),
            "home_city",
            "travel_count",
            "travel_array",
            to_local_time("latest.ended_at", "latest.tz").alias("local_time"),
        )
    )
