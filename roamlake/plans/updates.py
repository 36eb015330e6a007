"""Incremental updates of published marts from a single new delivery of events.

An update merges the delivery into the mart's summary tables and recomputes from those, avoiding a
full scan of the lake. Duplicate rows do not affect the marts, and any update can be rerun safely
after an interruption. Options must match those used to publish the mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roamlake.lake.merging import get_delivery_dates
from roamlake.marts.friends import FRIEND_FIELDS, add_recommendation_timestamps
from roamlake.marts.users import USER_FIELDS, USER_KEY, build_user_mart_from_track
from roamlake.marts.zones import (
    ZONE_FIELDS,
    ZONE_KEY,
    daily_counts,
    first_events,
    first_sent_events,
    build_zone_mart_from_daily_counts,
)
from roamlake.mobility.track import HOME_AFTER_DAYS, nearest_zone_per_minute
from roamlake.operators.changes import diff_by_key, upsert_rows
from roamlake.operators.events import last_message_time
from roamlake.operators.joins import skew_join
from roamlake.plans.publish import apply_suspect_filter, fingerprint, load_mart_inputs
from roamlake.plans.summaries import (
    Summaries,
    closest_match_per_pair,
    build_track_with_distances,
)
from roamlake.social.contacts import PAIR_KEY, first_message_dates
from roamlake.social.matching import (
    MAX_DISTANCE_KM,
    channel_matches,
    closest_match,
    zoned_subscriptions,
)
from roamlake.sources import files
from roamlake.sources.events import nullify_empty_event_type, read_days
from roamlake.sources.publishing import recover_interrupted_rewrites, write_mart
from roamlake.sources.scratch import materialize, materialize_and_measure


def update_user_mart(
    spark: SparkSession,
    delivery_path: str,
    cities_path: str,
    mart_path: str,
    home_after_days: int = HOME_AFTER_DAYS,
    newest_first: bool = False,
    suspects_path: str | None = None,
) -> DataFrame:
    """Recompute and upsert the rows of the delivery's senders from their stored tracks.

    Returns the ``change`` type (inserted or updated) for each ``user_id`` whose row changed.
    """
    delivery, zones = load_mart_inputs(
        spark, delivery_path, cities_path, suspects_path, USER_FIELDS
    )
    (minute_zones,) = Summaries(spark, mart_path).extend(
        track=build_track_with_distances(delivery, zones)
    )
    senders = delivery.selectExpr("event.message_from AS user_id").distinct()
    track = nearest_zone_per_minute(
        skew_join(minute_zones, senders, "user_id", "left_semi")
    )
    updates = build_user_mart_from_track(track, zones, home_after_days, newest_first)
    return _upsert(updates, USER_KEY, mart_path)


def update_zone_mart(
    spark: SparkSession,
    delivery_path: str,
    cities_path: str,
    mart_path: str,
    lake_path: str,
    suspects_path: str | None = None,
) -> DataFrame:
    """Recompute the counts for the delivery's dates and reassign registrations.

    Only the lake partitions for those dates are read, for deduplication. They must contain all
    earlier deliveries and may contain this one. Returns the ``change`` type (inserted or updated)
    for each key whose row changed.
    """
    delivery, zones = load_mart_inputs(
        spark, delivery_path, cities_path, suspects_path, ZONE_FIELDS
    )
    summaries = Summaries(spark, mart_path)
    dates = get_delivery_dates(delivery)
    existing = apply_suspect_filter(
        read_days(spark, lake_path, dates, ZONE_FIELDS), suspects_path
    )
    updated_counts = daily_counts(
        existing.unionByName(
            nullify_empty_event_type(delivery), allowMissingColumns=True
        ),
        zones,
    )
    unaffected_counts = summaries.read("days").filter(~col("date").isin(dates))
    (counts,) = summaries.replace(days=unaffected_counts.unionByName(updated_counts))
    (first_sent,) = summaries.extend(firsts=first_sent_events(delivery, zones))
    return _upsert(
        build_zone_mart_from_daily_counts(counts, first_events(first_sent)),
        ZONE_KEY,
        mart_path,
    )


def update_friend_mart(
    spark: SparkSession,
    delivery_path: str,
    cities_path: str,
    mart_path: str,
    changes_path: str,
    max_km: float = MAX_DISTANCE_KM,
    run_date: dt.date | None = None,
    suspects_path: str | None = None,
) -> None:
    """Publish the added, updated and withdrawn recommendations, and apply them to the mart.

    Only the delivery's subscriptions are matched. A marker file ties the change set to its
    delivery: a rerun preserves it, while a different delivery overwrites it even with no changes.
    """
    delivery, zones = load_mart_inputs(
        spark, delivery_path, cities_path, suspects_path, FRIEND_FIELDS
    )
    summaries = Summaries(spark, mart_path)
    new_positions = materialize(zoned_subscriptions(delivery, zones))
    all_positions = summaries.read("positions").unionByName(new_positions)
    _, matches, contacts, messages = summaries.extend(
        positions=new_positions,
        matches=closest_match_per_pair(
            channel_matches(all_positions, new_positions, max_km, where="true")
        ),
        contacts=first_message_dates(delivery),
        last_messages=last_message_time(delivery),
    )
    uncontacted_pairs = closest_match(matches, PAIR_KEY).join(
        contacts, PAIR_KEY, "left_anti"
    )
    last_messages = messages.groupBy("user_id").agg(
        F.max("last_message_at").alias("last_message_at")
    )
    recommendations = materialize(
        add_recommendation_timestamps(uncontacted_pairs, last_messages, zones, run_date)
    )
    changes = diff_by_key(
        _read_published_mart(spark, mart_path),
        recommendations.drop("processed_dttm"),
        PAIR_KEY,
    )
    change_set = changes.selectExpr(
        *PAIR_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn'"
        " ELSE 'updated' END AS change",
        "old.zone_id AS old_zone_id",
        "new.zone_id AS new_zone_id",
        "old.local_time AS old_local_time",
        "new.local_time AS new_local_time",
    )
    marker_path = f"{changes_path}/_delivery-{fingerprint(spark, delivery_path)}"
    if not files.exists(spark, marker_path) or not changes.isEmpty():
        write_mart(change_set, changes_path)
        files.mark(spark, marker_path)
    write_mart(recommendations, mart_path)


def _read_published_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    recover_interrupted_rewrites(spark, mart_path)
    return spark.read.parquet(mart_path)


def _upsert(updates: DataFrame, key_columns: list[str], mart_path: str) -> DataFrame:
    existing = _read_published_mart(updates.sparkSession, mart_path)
    changes, change_count = materialize_and_measure(
        diff_by_key(existing, updates, key_columns, "right"), "count(*)"
    )
    if change_count:
        write_mart(
            upsert_rows(existing, changes.select(*key_columns, "new.*"), key_columns),
            mart_path,
        )
    return changes.selectExpr(
        *key_columns, "if(old IS NULL, 'inserted', 'updated') AS change"
    )
