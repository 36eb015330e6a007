"""Entry points for running approximate queries against a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.sketches import audiences, similarity, traffic
from roamlake.sources.scratch import new_scratch_path
from roamlake.tables import load_events_and_zones, load_events


def approx_zone_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct senders per zone by day, week and month."""
    events, zones = load_events_and_zones(spark, tables_dir)
    return audiences.approx_zone_users(
        events, zones, new_scratch_path(spark, "sketches")
    )


def approx_zone_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of zones."""
    events, zones = load_events_and_zones(spark, tables_dir)
    return audiences.approx_zone_overlap(
        events, zones, new_scratch_path(spark, "sketches")
    )


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of the distance from events to their city centre."""
    return traffic.approx_distance_quantiles(*load_events_and_zones(spark, tables_dir))


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the heavy hitters among senders, channels and messages."""
    return traffic.approx_heavy_keys(load_events(spark, tables_dir))


def approx_similar_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of users with similar channel subscriptions."""
    return similarity.approx_similar_subscribers(load_events(spark, tables_dir))
