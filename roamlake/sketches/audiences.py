"""Distinct senders per zone, estimated from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_sketch_agg,
    theta_union_agg,
)

from roamlake.operators.events import with_calendar_periods
from roamlake.operators.ranking import with_rank
from roamlake.operators.zoning import ZoneIndex
from roamlake.places.activity import senders_by_zone
from roamlake.sources.publishing import (
    read_for_update,
    read_or_empty,
    overwrite_partitions,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# 2**15 retained hashes: at most 512 KB per sketch, with a standard error of 0.55%.
THETA_LOG_ENTRIES = 15


def build_daily_sender_sketches(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of senders per zone and date."""
    sketch = hll_sketch_agg("sender_id", HLL_LOG_REGISTERS).alias("sketch")
    return senders_by_zone(events, zones).groupBy("zone_id", "date").agg(sketch)


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each zone's distinct senders per day, week and month from its daily sketches."""
    periods = (
        "stack(3, 'day', date, 'week', week, 'month', month) AS (period, period_start)"
    )
    return (
        with_calendar_periods(sketches)
        .selectExpr("zone_id", periods, "sketch")
        .groupBy("zone_id", "period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def approx_zone_users(
    events: DataFrame, zones: ZoneIndex, sketch_path: str
) -> DataFrame:
    """Update the stored daily sketches and return estimates for all stored days, weeks and months.

    New sketches are merged into those already stored, so each run needs only the new events, and
    late-arriving or duplicate events are handled correctly.
    """
    spark = events.sparkSession
    new_sketches = build_daily_sender_sketches(events, zones)
    all_sketches = new_sketches.union(
        read_for_update(spark, sketch_path, new_sketches.schema)
    )
    merged = all_sketches.groupBy("zone_id", "date").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    overwrite_partitions(merged, sketch_path)
    return estimate_users_by_period(
        read_or_empty(spark, sketch_path, new_sketches.schema)
    )


def build_audience_sketches(events: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Build a theta ``sketch`` of senders per zone. Unlike HyperLogLog, it can be intersected."""
    sketch = theta_sketch_agg("sender_id", THETA_LOG_ENTRIES).alias("sketch")
    return senders_by_zone(events, zones).groupBy("zone_id").agg(sketch)


def estimate_audience_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the sender union and intersection sizes for each zone pair from its sketches."""
    union_size = f"theta_sketch_estimate(theta_union(sketch_left, sketch_right, {THETA_LOG_ENTRIES}))"
    intersection_size = (
        "theta_sketch_estimate(theta_intersection(sketch_left, sketch_right))"
    )
    ranks = with_rank(sketches.select("zone_id"), ["zone_id"])
    ranked = sketches.join(ranks, "zone_id")
    pairs = (
        ranks.filter("rank > 1")
        .selectExpr("rank AS rank_right", "explode(sequence(1, rank - 1)) AS rank_left")
        .join(ranked.toDF("zone_a", "sketch_left", "rank_left"), "rank_left")
        .join(ranked.toDF("zone_b", "sketch_right", "rank_right"), "rank_right")
    )
    return pairs.selectExpr(
        "zone_a",
        "zone_b",
        f"{union_size} AS either_users",
        f"least({union_size}, {intersection_size}) AS both_users",
    )


def approx_zone_overlap(
    events: DataFrame, zones: ZoneIndex, sketch_path: str
) -> DataFrame:
    """Merge the events into the stored zone sketches and estimate the overlap of each zone pair."""
    spark = events.sparkSession
    new_sketches = build_audience_sketches(events, zones)
    all_sketches = new_sketches.union(
        read_for_update(spark, sketch_path, new_sketches.schema)
    )
    merged_sketch = theta_union_agg("sketch", THETA_LOG_ENTRIES).alias("sketch")
    overwrite_partitions(
        all_sketches.groupBy("zone_id").agg(merged_sketch), sketch_path
    )
    return estimate_audience_overlaps(
        read_or_empty(spark, sketch_path, new_sketches.schema)
    )
