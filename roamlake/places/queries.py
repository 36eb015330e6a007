"""Entry points that run the zone reports against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.operators.zoning import ZoneIndex
from roamlake.places import activity, anonymity, centres, coverage
from roamlake.places.edits import edited_zones
from roamlake.sources.scratch import new_scratch_path
from roamlake.tables import (
    load_events_and_zones,
    load_edit_lines,
    load_events,
    load_zones,
    table_path,
)


def nearest_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each geolocated event with its nearest city."""
    return coverage.nearest_zone(*load_events_and_zones(spark, tables_dir))


def zone_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each geolocated event to all cities within 100 km."""
    return coverage.zone_distances(*load_events_and_zones(spark, tables_dir))


def zone_distance_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the events within each radius of each city, and how many are assigned to its zone."""
    return coverage.zone_distance_rings(*load_events_and_zones(spark, tables_dir))


def nearest_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate events by nearest suburb."""
    suburbs = load_zones(spark, tables_dir, "suburbs")
    return coverage.nearest_suburb(load_events(spark, tables_dir), suburbs)


def rezone_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how the city edits file redistributes events across zones."""
    events, zones = load_events_and_zones(spark, tables_dir)
    new_zones = ZoneIndex(edited_zones(zones.table, load_edit_lines(spark, tables_dir)))
    return coverage.rezone_events(events, zones, new_zones)


def activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count events and senders per grid cell at three resolutions."""
    return coverage.activity_heatmap(load_events(spark, tables_dir))


def zone_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weekly, monthly and overall totals, per zone and across zones."""
    return activity.zone_activity_rollup(*load_events_and_zones(spark, tables_dir))


def zone_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each zone's distinct senders over the trailing 1, 7 and 27 days."""
    return activity.zone_active_users(*load_events_and_zones(spark, tables_dir))


def zone_activity_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag spikes in each zone's daily event count."""
    return activity.zone_activity_spikes(*load_events_and_zones(spark, tables_dir))


def zone_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute retention for each zone's weekly cohorts of new users."""
    return activity.zone_retention_cohorts(*load_events_and_zones(spark, tables_dir))


def zone_local_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each zone's events by local weekday and hour."""
    return activity.zone_local_hours(*load_events_and_zones(spark, tables_dir))


def zone_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten channels by new subscribers per zone and month."""
    return activity.zone_top_channels(*load_events_and_zones(spark, tables_dir))


def zone_message_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate direct messages by sender zone and recipient zone."""
    return activity.zone_message_flows(*load_events_and_zones(spark, tables_dir))


def refit_zone_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit each zone's centre to the centroid of its events."""
    return centres.refit_zone_centres(*load_events_and_zones(spark, tables_dir))


def release_anonymous_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish weekly activity in grid cells of at least five senders, and read it back."""
    output_path = new_scratch_path(spark, "anonymous-activity")
    anonymity.release_anonymous_activity(
        spark, table_path(tables_dir, "geo_events"), output_path
    )
    return spark.read.parquet(output_path)
