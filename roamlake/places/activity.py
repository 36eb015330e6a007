"""Zone activity over time: rollups, active users, retention, hourly patterns and spikes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, unix_date

from roamlake.functions.columns import row_count
from roamlake.functions.geo import distance_km
from roamlake.functions.payload import EVENT_TYPES, event_time, type_counts
from roamlake.functions.times import to_local_time
from roamlake.operators.events import (
    distinct_activity,
    filter_geolocated_events,
    located_activity,
    user_positions,
    extract_subscriptions,
    select_with_event_time,
    with_calendar_periods,
)
from roamlake.operators.ranking import top_per_group
from roamlake.operators.timelines import positions_as_of
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.scratch import materialize


def zone_activity_rollup(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count distinct events and senders per zone by week, by month and overall.

    Rows with a null ``zone_id`` hold the totals across all zones.
    """
    sender_counts = (
        with_calendar_periods(zones.assign(distinct_activity(events)))
        .groupBy("month", "week", "zone_id", "sender_id")
        .agg(*type_counts())
    )
    return (
        sender_counts.selectExpr(
            "*",
            "stack(3, 'week', week, 'month', month, 'all', NULL) AS (period, period_start)",
        )
        .withColumn("zone_id", expr("explode(array(zone_id, NULL))"))
        .groupBy("period", "period_start", "zone_id")
        .agg(
            *(
                expr(f"sum({event_type}s) AS {event_type}s")
                for event_type in EVENT_TYPES
            ),
            expr("count(DISTINCT sender_id) AS senders"),
        )
    )


def senders_by_zone(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return ``zone_id``, ``date`` and ``sender_id`` for each geolocated event with a sender."""
    sender_events = located_activity(events).filter("sender_id IS NOT NULL")
    return zones.assign(sender_events).select("zone_id", "date", "sender_id")


def zone_active_users(
    events: DataFrame, zones: ZoneIndex, spans: Sequence[int] = (1, 7, 27)
) -> DataFrame:
    """Compute exact distinct sender counts per zone and date over trailing windows of days.

    Each active day emits +1 for the sender, then -1 when the window expires or on their next active
    day in that zone, whichever is first. The active user count is the running sum of these deltas.
    """
    next_active = "lead(date) OVER (PARTITION BY zone_id, sender_id ORDER BY date)"
    activity_gaps = materialize(
        senders_by_zone(events, zones)
        .distinct()
        .withColumn(
            "days_away", expr(f"least({max(spans)}, datediff({next_active}, date))")
        )
        .groupBy("zone_id", "date", "days_away")
        .agg(row_count("senders"))
    )
    deltas = activity_gaps.withColumn("span", explode(lit(list(spans)))).selectExpr(
        "zone_id",
        "span",
        "stack(2, date, senders, date + least(span, days_away), -senders) AS (date, step)",
    )
    daily_deltas = (
        zone_calendar(activity_gaps)
        .join(deltas, ["zone_id", "date"], "left")
        .groupBy("zone_id", "date")
        .agg(
            *(expr(f"sum(if(span = {days}, step, 0)) AS step_{days}") for days in spans)
        )
    )
    zone_window = "OVER (PARTITION BY zone_id ORDER BY date)"
    return daily_deltas.selectExpr(
        "zone_id",
        "date",
        *(f"sum(step_{days}) {zone_window} AS users_{days}d" for days in spans),
    )


def zone_calendar(df: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Build a date spine for each ``zone_id`` in a materialized table.

    Dates run from the table's earliest ``date`` to its latest, or to ``until`` if given.
    """
    end_date = lit(until) if until else F.max("date")
    first_day, last_day = df.agg(unix_date(F.min("date")), unix_date(end_date)).first()
    return (
        df.select("zone_id")
        .distinct()
        .withColumn(
            "day_no", expr(f"explode(sequence({first_day or 0}, {last_day or 0}))")
        )
        .selectExpr("zone_id", "date_from_unix_date(day_no) AS date")
    )


def count_daily_events(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count events per zone and date, omitting dates on which a zone has none."""
    zoned_events = zones.assign(located_activity(events))
    return zoned_events.groupBy("zone_id", "date").agg(row_count("events"))


def zone_activity_spikes(
    events: DataFrame, zones: ZoneIndex, history_days: int = 27, threshold: float = 3.0
) -> DataFrame:
    """Flag spikes in each zone's daily event count by z-score over the prior ``history_days``."""
    daily_counts = materialize(count_daily_events(events, zones))
    history_window = (
        "OVER (PARTITION BY zone_id ORDER BY date"
        f" ROWS BETWEEN {history_days} PRECEDING AND 1 PRECEDING)"
    )
    return (
        zone_calendar(daily_counts)
        .join(daily_counts, ["zone_id", "date"], "left")
        .fillna(0, ["events"])
        .selectExpr(
            "*",
            f"avg(events) {history_window} AS usual",
            f"stddev_samp(events) {history_window} AS spread",
            f"count(*) {history_window} AS known_days",
        )
        .filter(f"known_days = {history_days}")
        .drop("known_days")
        .withColumn("score", expr("try_divide(events - usual, spread)"))
        .withColumn(
            "is_spike", expr(f"coalesce(round(score, 6) > {threshold}D, false)")
        )
    )


def zone_retention_cohorts(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Compute weekly retention by registration zone and week, counting activity in any zone."""
    sent_events = events.filter("event.message_from IS NOT NULL")
    active_weeks = (
        with_calendar_periods(
            zones.assign(located_activity(sent_events, event_time().alias("time")))
        )
        .groupBy("sender_id", "week")
        .agg(
            expr("min(struct(date, time IS NULL, time, zone_id)).zone_id AS first_zone")
        )
    )
    sender_window = "OVER (PARTITION BY sender_id ORDER BY week)"
    cohort_key = ["zone_id", "cohort_week"]
    cohort_size = "max(active_users) OVER (PARTITION BY zone_id, cohort_week)"
    return (
        active_weeks.selectExpr(
            f"first(first_zone) {sender_window} AS zone_id",
            f"first(week) {sender_window} AS cohort_week",
            "week",
        )
        .groupBy(
            *cohort_key, expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
        )
        .agg(row_count("active_users"))
        .selectExpr(
            *cohort_key, "weeks_later", f"{cohort_size} AS cohort_size", "active_users"
        )
        .withColumn("retention", expr("active_users / cohort_size"))
    )


def zone_local_hours(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count each zone's events by local weekday (1 is Monday) and local hour."""
    zoned_events = zones.assign(
        select_with_event_time(
            filter_geolocated_events(events), "event_type", "lat", "lon"
        )
    )
    return (
        zones.describe(zoned_events, tz="tz")
        .withColumn("shown", to_local_time("event_time", "tz"))
        .groupBy(
            "zone_id",
            expr("weekday(shown) + 1 AS weekday"),
            expr("hour(shown) AS hour"),
        )
        .agg(row_count("events"), *type_counts())
        .withColumn("share", expr("events / sum(events) OVER (PARTITION BY zone_id)"))
    )


def zone_top_channels(
    events: DataFrame, zones: ZoneIndex, count: int = 10
) -> DataFrame:
    """Return the top channels by new subscribers per zone and month, with the zone's share."""
    subscriptions = extract_subscriptions(
        filter_geolocated_events(events), "date", "lat", "lon"
    )
    subscribers = (
        with_calendar_periods(zones.assign(subscriptions))
        .select("zone_id", "month", "channel_id", "subscriber")
        .distinct()
    )
    per_zone = subscribers.groupBy("zone_id", "month", "channel_id").agg(
        row_count("subscribers")
    )
    channel_totals = subscribers.groupBy("month", "channel_id").agg(
        expr("count(DISTINCT subscriber) AS everywhere")
    )
    return (
        top_per_group(
            per_zone, ["zone_id", "month"], [desc("subscribers"), "channel_id"], count
        )
        .join(channel_totals, ["month", "channel_id"])
        .withColumn("local_share", expr("subscribers / everywhere"))
        .select("zone_id", "month", "place", "channel_id", "subscribers", "local_share")
    )


def zone_message_flows(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Aggregate direct messages by sender zone and recipient zone.

    Each recipient is assigned a zone from their last known position as of the message time.
    """
    messages = events.filter(
        "event_type = 'message' AND event.message_to != event.message_from"
    )
    received_messages = zones.assign(
        user_positions(messages, "event.message_to")
    ).selectExpr(
        "message_to AS user_id",
        "event_time",
        "user_id AS sender_id",
        "lat AS from_lat",
        "lon AS from_lon",
        "zone_id AS from_zone",
    )
    with_recipient_position = positions_as_of(
        received_messages, user_positions(events)
    ).select("*", "last_seen.lat", "last_seen.lon")
    return (
        zones.assign_where_known(with_recipient_position)
        .withColumn("km", distance_km("from_lat", "from_lon", "lat", "lon"))
        .groupBy("from_zone", col("zone_id").alias("to_zone"))
        .agg(
            expr("sum(copies) AS messages"),
            expr("count(DISTINCT sender_id, user_id) AS pairs"),
            expr("sum(km * copies) / sum(copies) AS mean_km"),
        )
    )
