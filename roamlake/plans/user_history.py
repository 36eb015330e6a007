"""SCD Type 2 history of each sender's current city and home city.

A sender's state on a given day matches the user mart built from the events staged up to that day.
Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from roamlake.functions.times import floor_time
from roamlake.mobility.track import DISTANCE_DIGITS, HOME_AFTER_DAYS
from roamlake.operators.events import user_positions
from roamlake.operators.joins import skew_join, repartition_by_workload
from roamlake.operators.zoning import ZoneIndex
from roamlake.plans.summaries import Summaries
from roamlake.sources.publishing import recover_interrupted_rewrites, write_mart
from roamlake.sources.scratch import materialize, scratch_space


def publish_user_history(
    events: DataFrame,
    zones: ZoneIndex,
    history_path: str,
    home_after_days: int = HOME_AFTER_DAYS,
) -> None:
    """Rebuild and overwrite the history of all senders."""
    summaries = Summaries(events.sparkSession, history_path)
    (minute_zones,) = summaries.replace(minutes=_closest_city_per_minute(events, zones))
    with scratch_space(events.sparkSession):
        write_mart(_versions(minute_zones, zones, home_after_days), history_path)


def update_user_history(
    events: DataFrame,
    zones: ZoneIndex,
    history_path: str,
    home_after_days: int = HOME_AFTER_DAYS,
) -> None:
    """Insert, close and correct versions for a delivery's senders. The update is idempotent."""
    spark = events.sparkSession
    (minute_zones,) = Summaries(spark, history_path).extend(
        minutes=_closest_city_per_minute(events, zones)
    )
    senders = events.selectExpr("event.message_from AS user_id").distinct()
    affected_minute_zones = skew_join(minute_zones, senders, "user_id", "left_semi")
    recover_interrupted_rewrites(spark, history_path)
    unaffected_versions = skew_join(
        spark.read.parquet(history_path), senders, "user_id", "left_anti"
    )
    with scratch_space(spark):
        updated_versions = _versions(affected_minute_zones, zones, home_after_days)
        write_mart(unaffected_versions.unionByName(updated_versions), history_path)


def users_as_of(spark: SparkSession, history_path: str, day: dt.date) -> DataFrame:
    """Return each sender's current city and home city as known on ``day``."""
    validity_filter = (
        f"valid_from <= DATE '{day}' AND (valid_to IS NULL OR valid_to > DATE '{day}')"
    )
    return (
        spark.read.parquet(history_path)
        .filter(validity_filter)
        .select("user_id", "act_city", "home_city")
    )


def _closest_city_per_minute(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the ``closest`` city per sender, minute and staging ``date``."""
    return (
        zones.assign(user_positions(events, "date"), DISTANCE_DIGITS)
        .groupBy("user_id", floor_time("event_time", "MINUTE").alias("seen_at"), "date")
        .agg(expr("min(struct(distance_km, zone_id)) AS closest"))
        .withColumn("day", expr("date(seen_at)"))
    )


def _build_daily_snapshots(minute_zones: DataFrame) -> DataFrame:
    """Build a snapshot of each sender's ``day`` as of every staging date that added events to it.

    Stays are measured in days, so only a day's first and last city and whether the sender moved are
    needed. Downstream row counts are thus bounded by the number of dates, not by message volume.
    """
    return (
        repartition_by_workload(minute_zones, minute_zones.count(), "user_id", "day")
        .withColumn(
            "revisions", expr("collect_set(date) OVER (PARTITION BY user_id, day)")
        )
        .withColumn("known_from", explode("revisions"))
        .filter("date <= known_from")
        .groupBy("user_id", "day", "known_from", "seen_at")
        .agg(expr("min(closest).zone_id AS zone_id"))
        .groupBy("user_id", "day", "known_from")
        .agg(
            expr("min_by(zone_id, seen_at) AS first_zone"),
            expr("max_by(zone_id, seen_at) AS last_zone"),
            expr("min(zone_id) != max(zone_id) AS moved"),
        )
    )


def _versions(
    minute_zones: DataFrame, zones: ZoneIndex, home_after_days: int
) -> DataFrame:
    day_window = "PARTITION BY user_id, as_of ORDER BY day"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_effective = (
        "date -> date >= known_from AND (known_until IS NULL OR date < known_until)"
    )
    arrival_day = "if(moved OR NOT previous_zone <=> first_zone, day, NULL)"
    end_of_long_stay = (
        f"if(datediff(day, previous_since) > {home_after_days}, day, NULL)"
    )
    snapshots = materialize(_build_daily_snapshots(minute_zones))
    # Snapshots are exploded across their sender's later dates, so size partitions for that fan-out.
    fan_out = snapshots.groupBy("user_id").agg(
        expr("count(*) * count(DISTINCT known_from) AS n")
    )
    states = (
        repartition_by_workload(
            snapshots, fan_out.agg(expr("nvl(sum(n), 0)")).first()[0], "user_id"
        )
        .selectExpr(
            "*",
            "lead(known_from) OVER (PARTITION BY user_id, day ORDER BY known_from) AS known_until",
            "collect_set(known_from) OVER (PARTITION BY user_id) AS dates",
        )
        .withColumn("as_of", expr(f"explode(filter(dates, {is_effective}))"))
        .withColumn("previous_zone", expr(f"lag(last_zone) OVER ({day_window})"))
        .withColumn(
            "previous_since",
            expr(f"max({arrival_day}) OVER ({day_window} {preceding_frame})"),
        )
        .groupBy("user_id", "as_of")
        .agg(
            expr("max_by(last_zone, day) AS act_zone"),
            expr(f"max_by(previous_zone, {end_of_long_stay}) AS home_zone"),
        )
    )
    states_with_city = zones.describe(states, "act_zone", act_city="city")
    version_window = "OVER (PARTITION BY user_id ORDER BY as_of)"
    return (
        zones.describe(states_with_city, "home_zone", home_city="city")
        .withColumn(
            "previous", expr(f"lag(struct(act_city, home_city)) {version_window}")
        )
        .filter("NOT previous <=> struct(act_city, home_city)")
        .selectExpr(
            "user_id",
            "as_of AS valid_from",
            f"lead(as_of) {version_window} AS valid_to",
            "act_city",
            "home_city",
        )
    )
