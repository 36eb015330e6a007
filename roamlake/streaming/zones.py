"""Streaming hourly event counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from roamlake.functions.columns import prevent_filter_pushdown, row_count
from roamlake.functions.geo import is_valid_position
from roamlake.functions.payload import event_time, type_counts
from roamlake.functions.times import floor_time
from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.publishing import read_for_update, overwrite_partitions
from roamlake.sources.scratch import materialize
from roamlake.streaming.feed import EventFeed, append_batch, has_plausible_time

HOURLY_COUNT_SCHEMA = (
    "zone_id BIGINT, hour_start TIMESTAMP_NTZ,"
    " events BIGINT, messages BIGINT, reactions BIGINT, subscriptions BIGINT"
)
_STORED_SCHEMA = f"{HOURLY_COUNT_SCHEMA}, batch BIGINT, week DATE"
_COUNT_COLUMNS = ("events", "messages", "reactions", "subscriptions")
_ZONE_HOUR_KEY = ["zone_id", "hour_start"]
_PARTITION_COLUMNS = ["week"]


def stream_zone_hourly(
    spark: SparkSession,
    feed: EventFeed,
    zones: ZoneIndex,
    counts_path: str,
    rejects_path: str,
) -> None:
    """Maintain event counts per zone and UTC hour, partitioned by ``week``.

    Each batch's counts are added to the stored totals, so a late file can update any hour. Each
    row records the last ``batch`` applied to it, which makes retries idempotent. Events that cannot
    be assigned a zone or an hour are written in full, with a ``reason``, to ``rejects_path``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            batch.filter("reason IS NOT NULL").drop("event_time"),
            rejects_path,
            batch_id,
        )
        counts = materialize(
            zones.assign(batch.filter("reason IS NULL"))
            .groupBy("zone_id", floor_time("event_time", "HOUR").alias("hour_start"))
            .agg(row_count("events"), *type_counts())
            .selectExpr(
                "*", f"{batch_id}L AS batch", "trunc(hour_start, 'week') AS week"
            )
        )
        weeks = [row.week for row in counts.select("week").distinct().collect()]
        if not weeks:
            return
        stored = read_for_update(spark, counts_path, _STORED_SCHEMA, _PARTITION_COLUMNS)
        stored = stored.filter(col("week").isin(weeks))
        totals = (
            counts.join(
                stored.filter(f"batch = {batch_id}"), _ZONE_HOUR_KEY, "left_anti"
            )
            .unionByName(stored)
            .groupBy(*_ZONE_HOUR_KEY, *_PARTITION_COLUMNS)
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.max("batch").alias("batch"),
            )
        )
        overwrite_partitions(totals, counts_path, _PARTITION_COLUMNS)

    reject_reason = (
        when(~is_valid_position().eqNullSafe(True), "no_position")
        .when(isnull("event_time"), "no_time")
        .when(
            ~has_plausible_time(),
            expr("if(event_time < date, 'too_late', 'clock_ahead')"),
        )
    )
    events = feed.events(spark).withColumn(
        "event_time", prevent_filter_pushdown(event_time())
    )
    feed.run("counts", events.withColumn("reason", reject_reason), process_batch)
