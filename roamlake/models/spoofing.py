"""Detection of automated accounts and location spoofing.

No labelled data is available, so each signal uses thresholds based on plausible human behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from roamlake.functions.columns import row_count
from roamlake.functions.times import time_slot
from roamlake.mobility.points import compute_hops, is_impossible_travel
from roamlake.operators.events import select_with_event_time
from roamlake.operators.joins import attach_user_attributes, skew_join
from roamlake.operators.zoning import ZoneIndex
from roamlake.social.contacts import direct_messages

# Signal name -> (metric expression, upper limit of normal, threshold for a conclusive signal).
# The constants in the denominators smooth the ratios to avoid false positives on short histories.
SIGNALS = {
    "never_sleeps": ("sleepless_days / (active_days + 2)", 0.05, 0.5),
    "floods": ("log10(1 + distinct_times / greatest(1, active_days))", 2.0, 3.0),
    "clockwork": ("if(hop_count >= 20, 1 - least(1, gap_variation), 0)", 0.6, 0.95),
    "teleports": ("impossible_hops / (hop_count + 20)", 0.08, 0.3),
    "pinned_to_centres": ("centre_points / (hop_count + 20)", 0.1, 0.5),
    "cold_calls": (
        "log10(1 + unanswered) * unanswered / greatest(1, recipients)",
        1.3,
        2.3,
    ),
}
_ALWAYS_ACTIVE_MIN_HOURS = 20
_CENTRE_TOLERANCE_KM = 0.001


def detect_spoofed_accounts(
    events: DataFrame, zones: ZoneIndex, threshold: float = 0.6
) -> DataFrame:
    """Return each sender's signal strengths (0 to 1), overall ``score`` and ``is_suspect`` flag.

    The score is a noisy-OR that treats the signals as independent, so either one conclusive
    signal or several weak ones can flag an account.
    """
    sent_events = events.filter("event.message_from IS NOT NULL")
    sender = expr("event.message_from AS user_id")
    user_features = attach_user_attributes(
        sent_events.groupBy(sender).agg(row_count("events")),
        [
            _timing_features(select_with_event_time(sent_events, sender)),
            _movement_features(events, zones),
            _messaging_features(events),
        ],
    ).fillna(0)
    signal_exprs = [
        f"double(least(1, greatest(0, ({metric} - {lower}) / {upper - lower}))) AS {name}"
        for name, (metric, lower, upper) in SIGNALS.items()
    ]
    return (
        user_features.selectExpr("user_id", "events", *signal_exprs)
        .withColumn(
            "score", expr(f"1 - {' * '.join(f'(1 - {name})' for name in SIGNALS)}")
        )
        .withColumn("is_suspect", col("score") >= threshold)
    )


def exclude_suspect_events(events: DataFrame, account_scores: DataFrame) -> DataFrame:
    """Filter out messages, reactions and subscriptions from suspect senders."""
    suspects = account_scores.filter("is_suspect").selectExpr(
        "string(user_id) AS actor"
    )
    actor = expr(
        "coalesce(string(event.message_from), string(event.reaction_from), event.user)"
    )
    filtered_events = skew_join(
        events.withColumn("actor", actor), suspects, "actor", "left_anti"
    )
    return filtered_events.select(*events.columns)


def _timing_features(event_times: DataFrame) -> DataFrame:
    return (
        event_times.distinct()
        .withColumn("day", time_slot("event_time", 24 * 3600))
        .groupBy("user_id", "day")
        .agg(
            row_count("times"), expr("bit_or(shiftleft(1, hour(event_time))) AS hours")
        )
        .groupBy("user_id")
        .agg(
            row_count("active_days"),
            expr("sum(times) AS distinct_times"),
            expr(
                f"count_if(bit_count(hours) >= {_ALWAYS_ACTIVE_MIN_HOURS}) AS sleepless_days"
            ),
        )
    )


def _movement_features(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    return (
        zones.assign(compute_hops(events))
        .groupBy("user_id")
        .agg(
            expr("count(hop_km) AS hop_count"),
            count_if(is_impossible_travel()).alias("impossible_hops"),
            expr(f"count_if(distance_km < {_CENTRE_TOLERANCE_KM}) AS centre_points"),
            expr(
                "try_divide(stddev_pop(hop_seconds), avg(hop_seconds)) AS gap_variation"
            ),
        )
    )


def _messaging_features(events: DataFrame) -> DataFrame:
    return (
        direct_messages(events)
        .selectExpr(
            "stack(2, sender_id, recipient_id, true, recipient_id, sender_id, false)"
            " AS (user_id, contact_id, wrote)"
        )
        .groupBy("user_id", "contact_id")
        .agg(expr("any(wrote) AS wrote"), expr("every(wrote) AS in_vain"))
        .groupBy("user_id")
        .agg(
            expr("count_if(wrote) AS recipients"),
            expr("count_if(in_vain) AS unanswered"),
        )
    )
