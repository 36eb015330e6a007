"""Upsert late-arriving events into the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from roamlake.functions.payload import digest
from roamlake.lake.loading import get_incomplete_days, prepare_for_writing
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import first_per_group
from roamlake.sources.events import (
    LAKE_PARTITION_COLUMNS,
    nullify_empty_event_type,
    read_days,
    read_events,
)
from roamlake.sources.publishing import overwrite_partitions
from roamlake.sources.scratch import materialize


def with_merge_key(events: DataFrame) -> DataFrame:
    """Add ``merge_key``, a hash of the date, the event type as stored and the full payload."""
    return nullify_empty_event_type(events).withColumn(
        "merge_key", digest("date", "event_type", "event")
    )


def get_delivery_dates(delivery: DataFrame) -> list[dt.date]:
    """Return the distinct dates in a delivery, sorted."""
    return sorted(row.date for row in delivery.select("date").distinct().collect())


def merge_late_events(
    spark: SparkSession, lake_path: str, delivery_path: str
) -> DataFrame:
    """Upsert a delivery into the lake: insert new events and update positions of existing ones.

    The delivery is deduplicated by merge key, keeping the row with the greatest ``lat``, then
    ``lon``. That row replaces all lake rows with the same key. Only the delivery's dates are
    rewritten. Returns the ``origin`` (``inserted`` or ``replaced``) of each delivered ``merge_key``.
    """
    prepare_for_writing(spark, lake_path)
    delivery = with_merge_key(read_events(spark, delivery_path))
    days = get_delivery_dates(delivery)
    if incomplete_days := get_incomplete_days(spark, lake_path).intersection(days):
        raise ValueError(
            f"Finish loading {min(incomplete_days)} first, or that would undo the merge"
        )
    existing = with_merge_key(read_days(spark, lake_path, days))
    existing_keys = existing.selectExpr("merge_key", "'replaced' AS origin").distinct()
    upserts = materialize(
        first_per_group(delivery, ["merge_key"], [desc("lat"), desc("lon")])
        .join(existing_keys, "merge_key", "left")
        .fillna({"origin": "inserted"})
    )
    unchanged = existing.join(upserts, "merge_key", "left_anti")
    merged = unchanged.unionByName(upserts, allowMissingColumns=True).drop(
        "merge_key", "origin"
    )
    overwrite_partitions(merged, lake_path, LAKE_PARTITION_COLUMNS)
    return upserts.select("merge_key", "origin")


def with_merge_status(lake: DataFrame, merge_result: DataFrame) -> DataFrame:
    """Add ``origin`` (``kept``, ``replaced`` or ``inserted``) to lake rows from a merge result."""
    labelled = skew_join(with_merge_key(lake), merge_result, "merge_key", "left")
    return labelled.fillna({"origin": "kept"}).drop("merge_key")
