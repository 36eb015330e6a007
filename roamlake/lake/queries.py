"""Reports on the raw events in a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamlake.functions.payload import payload_fields
from roamlake.lake import quality
from roamlake.operators import events as views
from roamlake.sources.scratch import new_scratch_path
from roamlake.tables import load_events, table_path


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a unique id to every event."""
    fields = payload_fields("message_id", "sender_id", "subscriber")
    events_with_ids = views.with_event_id(load_events(spark, tables_dir))
    return events_with_ids.select(
        "event_id", "date", "event_type", *fields, "lat", "lon"
    )


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate events that were delivered more than once."""
    return views.dedupe_events(load_events(spark, tables_dir))


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize event arrival delays per staging date."""
    return quality.event_lateness(load_events(spark, tables_dir))


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows, geolocated rows, distinct senders and text characters per date and event type."""
    return quality.lake_inventory(load_events(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and invalid events to scratch paths, and return counts per date and verdict."""
    accepted_path = new_scratch_path(spark, "accepted")
    quarantine_path = new_scratch_path(spark, "quarantine")
    events_path = table_path(tables_dir, "geo_events")
    return quality.validate_events(spark, events_path, accepted_path, quarantine_path)
