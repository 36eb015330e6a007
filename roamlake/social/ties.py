"""Social graph metrics: reply times, contact distances and clustering coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roamlake.functions.columns import prevent_filter_pushdown, row_count
from roamlake.functions.geo import distance_km
from roamlake.functions.payload import event_time
from roamlake.functions.times import seconds_between
from roamlake.operators.events import latest_positions
from roamlake.operators.joins import join_both_users
from roamlake.operators.overlap import with_shared_count
from roamlake.operators.timelines import Timelines
from roamlake.social.contacts import (
    PAIR_KEY,
    symmetrize_pairs,
    conversations,
    direct_messages,
    mutual_contacts,
)
from roamlake.sources.scratch import materialize


def reply_times(events: DataFrame, max_hours: int | None = None) -> DataFrame:
    """Compute each user's reply count and minimum and mean reply time.

    A message is a reply if the previous message in the conversation came from the other user. The
    delay is unbounded unless ``max_hours`` is set. Timestamp ties are broken by lowest sender ID.
    """
    messages = (
        direct_messages(
            events, prevent_filter_pushdown(event_time()).alias("event_time")
        )
        .filter("sender_id != recipient_id AND event_time IS NOT NULL")
        .selectExpr(
            "least(sender_id, recipient_id) AS user_id",
            "greatest(sender_id, recipient_id) AS partner_id",
            "event_time",
            "sender_id",
        )
    )
    return (
        Timelines(messages)
        .looking_back("struct(partner_id, event_time, sender_id)")
        .filter("latest.partner_id = partner_id AND latest.sender_id != sender_id")
        .withColumn("minutes", seconds_between("latest.event_time", "event_time") / 60)
        .filter("true" if max_hours is None else f"minutes <= {60 * max_hours}")
        .groupBy(col("sender_id").alias("user_id"))
        .agg(
            row_count("replies"),
            expr("min(minutes) AS fastest_minutes"),
            expr("avg(minutes) AS mean_minutes"),
        )
    )


def contact_distances(
    events: DataFrame, bands_km: Sequence[int] = (1, 2, 5, 10, 25, 100, 500)
) -> DataFrame:
    """Count contact pairs by the distance between their latest positions, in bands from 0 km.

    Shows how many actual contacts a given friend recommendation distance threshold would capture.
    """
    positions = materialize(latest_positions(events).drop("seen_at"))
    pairs = join_both_users(
        conversations(events).filter("user_left != user_right"), positions
    )
    cases = " ".join(
        f"WHEN km >= {start} THEN {start}" for start in sorted({0, *bands_km})[::-1]
    )
    km = distance_km("lat_left", "lon_left", "lat_right", "lon_right")
    return (
        pairs.withColumn("km", prevent_filter_pushdown(km))
        .groupBy(expr(f"CASE {cases} END AS from_km"))
        .agg(row_count("pairs"), expr("count_if(mutual) AS mutual_pairs"))
    )


def contact_triangles(events: DataFrame) -> DataFrame:
    """Count the triangles each user belongs to in the mutual contact graph.

    ``clustering`` is the local clustering coefficient, or null for a user with a single contact.
    """
    contacts = materialize(mutual_contacts(events))
    pairs = contacts.toDF(*PAIR_KEY).filter("user_left < user_right")
    common_counts = with_shared_count(pairs, contacts.toDF("owner", "item"), "common")
    return (
        symmetrize_pairs(common_counts, "user_id", "contact_id")
        .groupBy("user_id")
        .agg(row_count("contacts"), expr("sum(common) DIV 2 AS triangles"))
        .withColumn(
            "clustering", expr("try_divide(2 * triangles / contacts, contacts - 1)")
        )
    )
