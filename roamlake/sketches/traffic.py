"""Single-pass traffic statistics: distance quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, percentile_approx

from roamlake.functions.columns import row_count
from roamlake.operators.events import located_activity, with_calendar_periods
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.scratch import materialize

# Event type -> (kind of key to track, payload field that holds the key).
HEAVY_HITTER_KEYS = {
    "message": ("sender", "message_from"),
    "subscription": ("channel", "subscription_channel"),
    "reaction": ("message", "message_id"),
}

SCAN_TASKS_PER_SKETCH = 64


def approx_distance_quantiles(
    events: DataFrame, zones: ZoneIndex, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate quantiles and the exact max of distance to centre per zone and month."""
    accuracy = math.ceil(1 / rank_error)
    return (
        with_calendar_periods(zones.assign(located_activity(events)))
        .groupBy("zone_id", "month")
        .agg(
            row_count("events"),
            percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
            expr("max(distance_km) AS max_km"),
        )
        .selectExpr(
            "zone_id",
            "month",
            "events",
            "quantiles[0] AS p50_km",
            "quantiles[1] AS p90_km",
            "quantiles[2] AS p99_km",
            "max_km",
        )
    )


def approx_heavy_keys(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find senders, channels and messages with at least ``min_share`` of the rows of their kind.

    Keys with less than half that share are never reported. Each frequent-items sketch covers a
    group of scan tasks. Its count error, including for omitted keys, is below ``min_share / 8`` of
    its own rows, so the same bound holds for the sums over all sketches.
    """
    top_k = math.ceil(8 / min_share)
    when_clauses = " ".join(
        f"WHEN '{event_type}' THEN struct('{kind}' AS kind, event.{field} AS key_id)"
        for event_type, (kind, field) in HEAVY_HITTER_KEYS.items()
    )
    sketches = materialize(
        events.selectExpr(
            f"CASE event_type {when_clauses} END AS key",
            f"spark_partition_id() DIV {SCAN_TASKS_PER_SKETCH} AS sketch_no",
        )
        .filter("key.key_id IS NOT NULL")
        .groupBy("key.kind", "sketch_no")
        .agg(
            row_count("seen"),
            expr(f"approx_top_k(key.key_id, {top_k}, {4 * top_k}) AS top"),
        )
    )
    totals = sketches.groupBy("kind").agg(expr("sum(seen) AS total_rows"))
    return (
        sketches.selectExpr("kind", "inline(top) AS (key_id, estimate)")
        .groupBy("kind", "key_id")
        .agg(expr("sum(estimate) AS estimated_rows"))
        .join(broadcast(totals), "kind")
        .filter(f"estimated_rows >= {0.75 * min_share}D * total_rows")
    )
