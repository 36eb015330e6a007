"""The zone mart: event and new-user counts per zone, by week and by month.

Periods are derived from the staging ``date``. A week that spans two months has one row per month,
and both rows show the totals for the whole week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roamlake.functions.columns import prevent_filter_pushdown
from roamlake.functions.payload import (
    EVENT_TYPES,
    event_time,
    payload_fields,
    time_text_expr,
    type_counts,
)
from roamlake.functions.times import parse_time
from roamlake.operators.events import (
    distinct_activity,
    located_activity,
    weighted_activity,
    with_calendar_periods,
)
from roamlake.operators.zoning import ZoneIndex, closest_per_key
from roamlake.sources.scratch import materialize

ZONE_KEY = ["month", "week", "zone_id"]
ZONE_FIELDS = ("message_from", "datetime", "message_ts")
PERIODS = ("week", "month")
ZONE_COUNTS = [
    f"{period}_{metric}" for period in PERIODS for metric in (*EVENT_TYPES, "user")
]


def zone_mart(
    events: DataFrame,
    zones: ZoneIndex,
    one_per_message_id: bool = False,
    registrations_by_zone: bool = True,
) -> DataFrame:
    """Return one row per month, week and zone, counting exact duplicate events once.

    The options reproduce the output of the mart's first version. ``one_per_message_id``
    deduplicates by message id (null ids form one group), keeping the event closest to a city. With
    ``registrations_by_zone=False``, a row repeats with every zone's new-user counts for its week.
    """
    activity = located_activity(
        events, *payload_fields("message_id"), event_time().alias("event_time")
    )
    if one_per_message_id:
        tiebreakers = ["date", "event_type", "sender_id", "event_time"]
        activity_events = registration_candidates = materialize(
            closest_per_key(activity, zones, "message_id", tiebreakers)
        )
    else:
        activity_events = zones.assign(distinct_activity(events))
        registration_candidates = zones.assign(activity)
    if registrations_by_zone:
        registration_candidates = registration_candidates.filter(
            "sender_id IS NOT NULL"
        )
    return attach_registrations(
        event_counts(activity_events),
        registration_counts(first_events(registration_candidates)),
        registrations_by_zone,
    )


def event_counts(zoned_events: DataFrame) -> DataFrame:
    """Count events by type per ``ZONE_KEY``, covering only days in both its week and its month."""
    return with_calendar_periods(zoned_events).groupBy(*ZONE_KEY).agg(*type_counts())


def first_events(zoned_events: DataFrame) -> DataFrame:
    """Return each sender's first event, ordered by ``date``, ``event_time`` (nulls last), zone."""
    first_event_expr = (
        "min(struct(date, event_time IS NULL, event_time, zone_id)) AS first"
    )
    return (
        zoned_events.groupBy("sender_id")
        .agg(expr(first_event_expr))
        .select("sender_id", "first.date", "first.event_time", "first.zone_id")
        .transform(with_calendar_periods)
    )


def registration_counts(first_events_df: DataFrame) -> DataFrame:
    """Count the senders in the output of ``first_events`` per ``ZONE_KEY``, as ``users``."""
    return first_events_df.groupBy(*ZONE_KEY).agg(expr("count(sender_id) AS users"))


def period_totals(counts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Replace each ``ZONE_KEY`` row's counts with its zone's weekly and monthly totals."""
    total_exprs = [
        f"sum(coalesce({metric}s, 0)) OVER (PARTITION BY zone_id, {period}) AS {period}_{metric}"
        for period in PERIODS
        for metric in metrics
    ]
    return counts.repartition("zone_id").selectExpr(*ZONE_KEY, *total_exprs)


def attach_registrations(
    activity: DataFrame, registrations: DataFrame, by_zone: bool = True
) -> DataFrame:
    """Join ``event_counts`` and ``registration_counts`` to produce the mart's rows."""
    if by_zone:
        mart = period_totals(
            activity.join(registrations, ZONE_KEY, "left"), (*EVENT_TYPES, "user")
        )
    else:
        user_totals = period_totals(registrations, ["user"]).drop("zone_id").distinct()
        mart = period_totals(activity, EVENT_TYPES).join(
            user_totals, ["month", "week"], "left"
        )
    return mart.select(*ZONE_KEY, *ZONE_COUNTS)


def daily_counts(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count distinct events of each type per ``date`` and ``zone_id``."""
    sums = (
        expr(f"sum(if(event_type = '{event_type}', weight, 0)) AS {event_type}s")
        for event_type in EVENT_TYPES
    )
    return zones.assign(weighted_activity(events)).groupBy("date", "zone_id").agg(*sums)


def first_sent_events(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Apply ``first_events`` to geolocated events with a non-null sender."""
    sent_events = events.filter("event.message_from IS NOT NULL")
    located = located_activity(
        sent_events, expr(f"{time_text_expr(events)} AS time_text")
    )
    parsed = located.withColumn(
        "event_time", prevent_filter_pushdown(parse_time("time_text"))
    )
    return first_events(zones.assign(parsed))


def build_zone_mart_from_daily_counts(
    daily_counts_df: DataFrame, first_events_df: DataFrame
) -> DataFrame:
    """Build ``zone_mart`` from the outputs of ``daily_counts`` and ``first_events``."""
    sums = (
        F.sum(f"{event_type}s").alias(f"{event_type}s") for event_type in EVENT_TYPES
    )
    counts = with_calendar_periods(daily_counts_df).groupBy(*ZONE_KEY).agg(*sums)
    return attach_registrations(counts, registration_counts(first_events_df))


def user_registrations(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return the zone and time of each sender's first event, treated as their registration."""
    return first_sent_events(events, zones).selectExpr(
        "sender_id AS user_id",
        "date AS registered_on",
        "month",
        "week",
        "event_time",
        "zone_id",
    )


def zone_registrations(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return ``week_user`` and ``month_user`` for each month, week and zone with a registration."""
    first_events_df = user_registrations(events, zones).withColumnRenamed(
        "user_id", "sender_id"
    )
    return period_totals(registration_counts(first_events_df), ["user"])


def zone_weekly_activity(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count distinct messages, reactions and subscriptions, with one row per zone and week."""
    return _aggregate_activity_by_period(events, zones, "week")


def zone_monthly_activity(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count distinct messages, reactions and subscriptions per zone and month."""
    return _aggregate_activity_by_period(events, zones, "month")


def _aggregate_activity_by_period(
    events: DataFrame, zones: ZoneIndex, period: str
) -> DataFrame:
    zoned_events = with_calendar_periods(zones.assign(distinct_activity(events)))
    return zoned_events.groupBy(period, "zone_id").agg(*type_counts())
