"""Data quality checks for staged events and the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, expr, isnull, lit, when

from roamlake.functions.columns import prevent_filter_pushdown, row_count
from roamlake.functions.geo import is_valid_position
from roamlake.functions.payload import EVENT_TYPES, digest, event_time
from roamlake.sources import files
from roamlake.sources.events import (
    LAKE_PARTITION_COLUMNS,
    nullify_empty_event_type,
    partitioned_writer,
    read_events,
    write_event_lake,
)
from roamlake.sources.publishing import read_or_empty

ACCEPTED = "accepted"

# Payload fields that must be non-null for each event type.
REQUIRED_IDS = {
    "message": ("message_id", "message_from"),
    "reaction": ("message_id",),
    "subscription": ("user", "subscription_channel"),
}


def validation_status() -> Column:
    """Return an event's first failed check, or ``accepted``. A fully null position is allowed."""
    missing_id_expr = " OR ".join(
        f"event_type = '{event_type}' AND event.{field} IS NULL"
        for event_type, fields in REQUIRED_IDS.items()
        for field in fields
    )
    has_coordinate = expr("lat IS NOT NULL OR lon IS NOT NULL")
    return (
        when(isnull("event"), "no_payload")
        .when(~col("event_type").isin(*EVENT_TYPES).eqNullSafe(True), "bad_type")
        .when(expr(missing_id_expr), "missing_id")
        .when(event_time().isNull(), "bad_time")
        .when(has_coordinate & ~is_valid_position().eqNullSafe(True), "bad_position")
        .otherwise(ACCEPTED)
    )


def validate_events(
    spark: SparkSession, events_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid events to a lake and invalid events to a quarantine partitioned by ``verdict``.

    Both outputs are overwritten. Returns the ``row_count`` per date and verdict, as written.
    """
    files.require_disjoint_paths(spark, events_path, accepted_path, quarantine_path)
    events = read_events(spark, events_path)
    validated = events.withColumn(
        "verdict", prevent_filter_pushdown(validation_status())
    )
    is_accepted = col("verdict") == ACCEPTED
    write_event_lake(
        validated.filter(is_accepted).drop("verdict"), accepted_path, mode="overwrite"
    )
    quarantine_writer = partitioned_writer(validated.filter(~is_accepted), ["verdict"])
    quarantine_writer.parquet(quarantine_path, mode="overwrite")
    return (
        read_or_empty(spark, accepted_path, events.schema)
        .withColumn("verdict", lit(ACCEPTED))
        .union(read_or_empty(spark, quarantine_path, validated.schema))
        .groupBy("date", "verdict")
        .agg(row_count("row_count"))
    )


def event_lateness(events: DataFrame) -> DataFrame:
    """Summarize the delay in days between event time and arrival, per staging date."""
    return (
        events.select(
            "date",
            prevent_filter_pushdown(datediff("date", event_time())).alias("delay"),
        )
        .groupBy("date")
        .agg(
            row_count("row_count"),
            expr("count_if(delay IS NULL) AS no_time"),
            expr("count_if(delay < 0) AS ahead"),
            expr("count_if(delay = 0) AS same_day"),
            expr("count_if(delay BETWEEN 1 AND 7) AS within_week"),
            expr("count_if(delay > 7) AS older"),
            expr("max(delay) AS max_delay_days"),
        )
    )


def reconcile_lake(spark: SparkSession, staging_path: str, lake_path: str) -> DataFrame:
    """Report whether the lake has all rows of each staged day. Neither dataset is modified.

    ``missing_rows`` counts the distinct staged rows that have no exact match in the lake.
    """

    def read_with_source_flag(path: str, is_staged: bool) -> DataFrame:
        events = nullify_empty_event_type(read_events(spark, path))
        return events.withColumn("is_staged", lit(is_staged))

    combined = read_with_source_flag(staging_path, True).unionByName(
        read_with_source_flag(lake_path, False), allowMissingColumns=True
    )
    compare_columns = [
        name for name in combined.columns if name not in ("date", "is_staged")
    ]
    status_expr = (
        "CASE WHEN lake_rows = 0 THEN 'not_loaded' WHEN missing_rows > 0 THEN 'stale'"
        " WHEN staged_rows > lake_rows THEN 'copies_only' ELSE 'complete' END"
    )
    return (
        combined.groupBy("date", digest(*compare_columns))
        .agg(
            expr("count_if(is_staged) AS staged"),
            expr("count_if(NOT is_staged) AS loaded"),
        )
        .groupBy("date")
        .agg(
            expr("sum(staged) AS staged_rows"),
            expr("sum(loaded) AS lake_rows"),
            expr("count_if(loaded = 0) AS missing_rows"),
        )
        .filter("staged_rows > 0")
        .withColumn("status", expr(status_expr))
    )


def lake_inventory(events: DataFrame) -> DataFrame:
    """Count rows, geolocated rows, distinct senders and text characters per date and event type."""
    return events.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        row_count("row_count"),
        count_if(is_valid_position()).alias("located_rows"),
        expr("count(DISTINCT event.message_from) AS senders"),
        expr("coalesce(sum(char_length(event.message)), 0) AS text_chars"),
    )
