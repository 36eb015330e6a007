"""Queries for the zone mart's components and the user mart's history, over a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.marts import zones
from roamlake.plans.user_history import publish_user_history, update_user_history
from roamlake.sources.scratch import new_scratch_path
from roamlake.tables import load_events_and_zones, load_events


def user_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the zone and time of each sender's first event."""
    return zones.user_registrations(*load_events_and_zones(spark, tables_dir))


def zone_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count new users per zone, by week and by month."""
    return zones.zone_registrations(*load_events_and_zones(spark, tables_dir))


def zone_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count events of each type per zone and week."""
    return zones.zone_weekly_activity(*load_events_and_zones(spark, tables_dir))


def zone_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count events of each type per zone and month."""
    return zones.zone_monthly_activity(*load_events_and_zones(spark, tables_dir))


def user_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's versioned city history after an initial load and the next batch."""
    events, cities = load_events_and_zones(spark, tables_dir)
    path = new_scratch_path(spark, "user-history")
    publish_user_history(events, cities, path)
    update_user_history(load_events(spark, tables_dir, "geo_events_next"), cities, path)
    return spark.read.parquet(path)
