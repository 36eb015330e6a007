"""Streaming jobs that track each sender's current city, city arrivals and sessions.

Each batch appends only its changes to the table. Read a table with its ``read_`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from roamlake.functions.times import time_slot
from roamlake.mobility.track import (
    DISTANCE_DIGITS,
    city_arrivals,
    nearest_zone_per_minute,
    with_local_time,
)
from roamlake.operators.events import user_positions_by_minute, user_positions
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import first_per_group
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.logs import LogSpec, build_change_records, versioned_log_spec
from roamlake.sources.scratch import materialize, materialize_and_measure
from roamlake.streaming.feed import EventFeed, has_plausible_time

CURRENT_CITY_SCHEMA = (
    "user_id BIGINT, seen_at TIMESTAMP_NTZ, act_city STRING, local_time TIMESTAMP_NTZ"
)
ARRIVAL_SCHEMA = (
    "user_id BIGINT, arrived_at TIMESTAMP_NTZ, zone_id BIGINT, from_zone BIGINT"
)
SESSION_SCHEMA = (
    "user_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,"
    " events BIGINT, zone_id BIGINT"
)

_MINUTE_SCHEMA = (
    "user_id BIGINT, seen_at TIMESTAMP_NTZ, zone_id BIGINT, distance_km DOUBLE"
)
_ARRIVAL_KEY = ["user_id", "arrived_at"]
_SESSION_KEY = ["user_id", "started_at"]
_USER_DAY_KEY = ["user_id", "day"]


def _latest_minute_per_user(minutes: DataFrame) -> DataFrame:
    return first_per_group(
        minutes, ["user_id"], [desc("seen_at"), "distance_km", "zone_id"]
    )


def _build_dated_track(minutes: DataFrame) -> DataFrame:
    return (
        nearest_zone_per_minute(minutes)
        .drop("positions")
        .withColumn("day", expr("date(seen_at)"))
    )


def _first_minute_per_day(minutes: DataFrame) -> DataFrame:
    return first_per_group(
        minutes, _USER_DAY_KEY, ["seen_at", "distance_km", "zone_id"]
    )


_CITIES_LOG = LogSpec(
    f"{CURRENT_CITY_SCHEMA}, zone_id BIGINT, distance_km DOUBLE",
    _latest_minute_per_user,
    "user_id",
)
_TRACK_LOG = LogSpec(f"{_MINUTE_SCHEMA}, day DATE", _build_dated_track, "day")
_DAY_STARTS_LOG = LogSpec(
    f"{_MINUTE_SCHEMA}, day DATE", _first_minute_per_day, "user_id"
)
_ARRIVALS_LOG = versioned_log_spec(ARRIVAL_SCHEMA, _ARRIVAL_KEY, "arrived_at")
_SESSIONS_LOG = versioned_log_spec(SESSION_SCHEMA, _SESSION_KEY, "ended_at")


def read_current_cities(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``stream_current_city``."""
    return _CITIES_LOG.read(spark, table_path).drop("zone_id", "distance_km")


def read_city_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``stream_city_arrivals``."""
    return _ARRIVALS_LOG.read(spark, table_path).drop("batch", "removed")


def read_user_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by ``stream_user_sessions``."""
    return _SESSIONS_LOG.read(spark, table_path).drop("batch", "removed")


def stream_current_city(
    spark: SparkSession, feed: EventFeed, zones: ZoneIndex, table_path: str
) -> None:
    """Maintain each sender's last active minute, with its city and local time."""

    def process_batch(minutes: DataFrame, batch_id: int) -> None:
        feed.open_log(spark, _CITIES_LOG, table_path, batch_id)
        latest = _latest_minute_per_user(zones.assign(minutes, DISTANCE_DIGITS))
        _CITIES_LOG.append(with_local_time(latest, zones), table_path)

    feed.run(
        "current_city", user_positions_by_minute(feed.events(spark)), process_batch
    )


def stream_city_arrivals(
    spark: SparkSession, feed: EventFeed, zones: ZoneIndex, table_path: str
) -> None:
    """Maintain each sender's city arrivals, accepting arbitrarily late events.

    A late event can split a stay or change a minute's zone, so tracks are retained indefinitely.
    A batch reads tracks only for the days it affects. On a sender's other days, the only arrival
    candidates are the day's first minute and the stored arrivals.
    """
    track_path = feed.state_path("track")
    day_starts_path = feed.state_path("day_starts")
    track_columns = ["user_id", "seen_at", "zone_id"]

    def process_batch(minutes: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            _build_dated_track(zones.assign(minutes, DISTANCE_DIGITS))
        )
        days = [row.day for row in incoming.select("day").distinct().collect()]
        affected_keys = incoming.select(*_USER_DAY_KEY).distinct()
        senders = incoming.select("user_id").distinct()

        def read_for_senders(log: LogSpec, path: str) -> DataFrame:
            records = feed.open_log(spark, log, path, batch_id)
            return log.merge(skew_join(records, senders, "user_id", "left_semi"))

        stored = materialize(read_for_senders(_ARRIVALS_LOG, table_path))
        candidates = read_for_senders(_DAY_STARTS_LOG, day_starts_path).select(
            *track_columns, "day"
        )
        candidates = candidates.union(
            stored.selectExpr(*_ARRIVAL_KEY, "zone_id", "date(arrived_at)")
        )
        history = feed.open_log(spark, _TRACK_LOG, track_path, batch_id).filter(
            col("day").isin(days)
        )
        updated_track = _build_dated_track(
            skew_join(history, affected_keys, _USER_DAY_KEY, "left_semi").unionByName(
                incoming
            )
        )
        unchanged_track = (
            skew_join(candidates, affected_keys, _USER_DAY_KEY, "left_anti")
            .select(*track_columns)
            .distinct()
        )
        arrivals = city_arrivals(
            materialize(unchanged_track.union(updated_track.select(*track_columns)))
        )
        _ARRIVALS_LOG.append(
            build_change_records(stored, arrivals, _ARRIVAL_KEY, batch_id), table_path
        )
        _TRACK_LOG.append(incoming, track_path)
        _DAY_STARTS_LOG.append(_first_minute_per_day(incoming), day_starts_path)

    feed.run("arrivals", user_positions_by_minute(feed.events(spark)), process_batch)


def stream_user_sessions(
    spark: SparkSession,
    feed: EventFeed,
    zones: ZoneIndex,
    table_path: str,
    gap_minutes: int = 30,
) -> None:
    """Sessionize each sender's events, splitting on inactivity gaps longer than ``gap_minutes``.

    Open sessions are included, and a late event can update any session. A batch reads only its
    own senders' sessions that end recently enough to merge with its events.
    """

    def process_batch(positions: DataFrame, batch_id: int) -> None:
        stored = feed.open_log(spark, _SESSIONS_LOG, table_path, batch_id)
        time_columns = ("event_time AS started_at", "event_time AS ended_at")
        incoming, cutoff = materialize_and_measure(
            zones.assign(positions).selectExpr(
                "user_id", *time_columns, "1L AS events", "zone_id"
            ),
            f"string(min(started_at) - INTERVAL {gap_minutes} MINUTES)",
        )
        if cutoff is None:
            return
        # Sessions only grow, so if any version passes this filter, the latest version does too.
        recent = stored.filter(f"ended_at >= TIMESTAMP_NTZ '{cutoff}'")
        sender_sessions = skew_join(
            recent, incoming.select("user_id").distinct(), "user_id", "left_semi"
        )
        existing = materialize(
            _SESSIONS_LOG.merge(sender_sessions).select(*incoming.columns)
        )
        sessions = merge_sessions(incoming.union(existing), gap_minutes)
        _SESSIONS_LOG.append(
            build_change_records(existing, sessions, _SESSION_KEY, batch_id), table_path
        )

    feed.run(
        "sessions",
        user_positions(feed.events(spark), "date").filter(has_plausible_time()),
        process_batch,
    )


def merge_sessions(partial_sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each sender's partial sessions that are at most ``gap_minutes`` apart.

    Rows that start in the same time slot of that length always share a session, so they are
    pre-aggregated before the shuffle. This reduces even the busiest sender to a few dozen rows
    per day.
    """

    def aggregate_groups(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "group_no").agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(events) AS events"),
            expr("min(struct(started_at, zone_id)).zone_id AS zone_id"),
        )

    user_window = "PARTITION BY user_id ORDER BY started_at"
    previous_max_end = f"max(ended_at) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = f"started_at > busy_until + INTERVAL {gap_minutes} MINUTES"
    return (
        aggregate_groups(
            partial_sessions.withColumn(
                "group_no", time_slot("started_at", 60 * gap_minutes)
            )
        )
        .withColumn("busy_until", expr(previous_max_end))
        .withColumn(
            "group_no", expr(f"count_if({is_new_session}) OVER ({user_window})")
        )
        .transform(aggregate_groups)
        .drop("group_no")
    )
