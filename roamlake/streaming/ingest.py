"""Streaming jobs for lake ingestion and event deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roamlake.functions.payload import digest
from roamlake.lake.loading import prepare_for_writing
from roamlake.operators.ranking import first_per_group
from roamlake.operators.repeats import split_duplicate_candidates
from roamlake.sources import files
from roamlake.sources.events import LAKE_PARTITION_COLUMNS, write_event_lake
from roamlake.streaming.feed import EventFeed, append_batch
from roamlake.streaming.recent import update_and_load_state


def stream_lake_ingest(spark: SparkSession, feed: EventFeed, lake_path: str) -> None:
    """Append each staged row to the lake exactly once. Late rows go to their original partition.

    Each batch is written to a temporary directory, recorded with a marker, then moved into the lake
    file by file, so a restart only moves the remaining files. The result is a regular lake that
    other jobs may compact while the stream is stopped.
    """
    incoming_dir = f"{lake_path}/_incoming"
    marker_dir = feed.state_path("written")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not files.exists(spark, f"{marker_dir}/{batch_id}"):
            write_event_lake(batch, incoming_dir, mode="overwrite")
            files.create_marker(
                spark,
                f"{marker_dir}/{batch_id}",
                instead_of=f"{marker_dir}/{batch_id - 1}",
            )
        files.move_data_files(
            spark, incoming_dir, lake_path, depth=len(LAKE_PARTITION_COLUMNS)
        )

    files.require_disjoint_paths(spark, feed.staging_path, lake_path)
    files.make_folder(spark, lake_path)
    prepare_for_writing(spark, lake_path)
    feed.run("lake", feed.events(spark), process_batch)


def stream_dedupe_events(
    spark: SparkSession, feed: EventFeed, output_path: str, memory_days: int = 7
) -> None:
    """Deduplicate events by payload and date, dropping payloads seen in the prior ``memory_days``.

    Unlike Spark's ``dropDuplicatesWithinWatermark``, every occurrence refreshes the payload's TTL,
    even if it is dropped. State holds only digests and dates. A row from a backdated file is also
    dropped if a duplicate dated up to ``memory_days`` later has already arrived. Rows too late to
    check against the retained state are written to ``<output>.overdue``.
    """
    prev_date = "lag(date) OVER (PARTITION BY digest ORDER BY date, event IS NOT NULL)"
    next_state_date = "min(if(event IS NULL, date, NULL)) OVER (PARTITION BY digest ORDER BY date DESC)"
    gap_expr = f"least(datediff(date, {prev_date}), datediff({next_state_date}, date))"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        on_time_events, state = update_and_load_state(
            feed, batch, batch_id, ["digest", "date"], memory_days, output_path
        )
        unique_events, candidates = split_duplicate_candidates(
            on_time_events, "digest", earlier=state
        )
        matched_state = state.join(
            candidates.select("digest"), "digest", "left_semi"
        ).distinct()
        deduped_events = (
            first_per_group(
                candidates, ["digest", "date"], ["event_type", "lat", "lon"]
            )
            .unionByName(matched_state, allowMissingColumns=True)
            .withColumn("gap_days", expr(gap_expr))
            .filter(
                f"event IS NOT NULL AND (gap_days IS NULL OR gap_days > {memory_days})"
            )
            .drop("gap_days")
        )
        append_batch(
            unique_events.unionByName(deduped_events).drop("digest"),
            output_path,
            batch_id,
        )

    events = feed.events(spark).filter("event IS NOT NULL")
    feed.run("dedupe", events.withColumn("digest", digest("event")), process_batch)
