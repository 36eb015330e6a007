"""Tests that each stream matches its batch result across restarts and micro-batch replays."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from roamlake.definitions import build_definition_sql
from roamlake.lake.compaction import compact_event_lake
from roamlake.operators import zoning
from roamlake.sources.events import nullify_empty_event_type, read_events
from roamlake.streaming import ingest, matches, senders, zones
from roamlake.streaming.feed import EventFeed
from roamlake.streaming.recent import late_rows_path
from roamlake.tables import load_events, load_zones
from tests.building import (
    PERTH,
    data_file_mtimes,
    day,
    message,
    parse_timestamp,
    make_reaction,
    stage_events,
    make_zone_index,
)
from tests.comparing import assert_matches_sql, collect_sorted, collect_nested_rows


@pytest.fixture
def feed(tmp_path) -> EventFeed:
    return EventFeed(f"{tmp_path}/staging", f"{tmp_path}/checkpoint", backdated_days=0)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


def delete_last_commit(feed: EventFeed) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch was written."""
    for commits_dir in Path(feed.checkpoint_path).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            *commits_dir.glob(str(last_batch_id)),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ):
            path.unlink()


def replay_events(
    tables_dir: str, feed: EventFeed, run_stream: Callable[[], None]
) -> None:
    """Stream the events in date order, in chunks split mid-day, and simulate one crash."""
    events = pq.read_table(f"{tables_dir}/geo_events.parquet")
    events = events.take(pc.sort_indices(events["date"]))
    offsets = [0, len(events) // 4, len(events) * 3 // 5, len(events)]
    for start, end in zip(offsets, offsets[1:]):
        stage_events(Path(feed.staging_path), events[start:end])
        run_stream()
        if end == offsets[2]:
            delete_last_commit(feed)


def test_lake_ingest_loads_each_row_once(spark, awkward_tables, feed, output):
    replay_events(
        awkward_tables, feed, lambda: ingest.stream_lake_ingest(spark, feed, output)
    )
    mtimes_before = data_file_mtimes(output)
    ingest.stream_lake_ingest(spark, feed, output)
    assert data_file_mtimes(output) == mtimes_before
    expected = nullify_empty_event_type(load_events(spark, awkward_tables))
    assert collect_nested_rows(read_events(spark, output)) == collect_nested_rows(
        expected
    )


def test_lake_ingest_resumes_after_compaction_and_loads_month_old_file(
    spark, feed, output
):
    for sender in (1, 2):
        stage_events(Path(feed.staging_path), [message(sender)])
        ingest.stream_lake_ingest(spark, feed, output)
    compact_event_lake(spark, output)
    assert len(data_file_mtimes(output)) == 1
    delete_last_commit(feed)
    stage_events(Path(feed.staging_path), [message(3, "04-01")])
    for path in Path(feed.staging_path).glob("date=2022-04-01/*"):
        os.utime(path, (time.time() - 31 * 86400,) * 2)
    ingest.stream_lake_ingest(spark, feed, output)
    assert collect_sorted(read_events(spark, output), "event.message_from") == [
        (1,),
        (2,),
        (3,),
    ]


def test_running_stream_picks_up_new_files_one_per_batch(spark, tmp_path, output):
    staging_path = stage_events(
        tmp_path / "staging", [message(1, "05-01"), message(2, "05-02")]
    )
    feed = EventFeed(
        staging_path, f"{tmp_path}/checkpoint", interval_seconds=1, files_per_batch=1
    )
    stage_events(tmp_path / "later", [message(3, "05-03")])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(feed.checkpoint_path, "lake", "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(ingest.stream_lake_ingest, spark, feed, output)
        try:
            wait_for_batch(1)
            (tmp_path / "later" / "date=2022-05-03").rename(
                Path(staging_path, "date=2022-05-03")
            )
            wait_for_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(read_events(spark, output), "event.message_from") == [
        (1,),
        (2,),
        (3,),
    ]


def test_dedupe_matches_batch_result(spark, awkward_tables, feed, output):
    replay_events(
        awkward_tables, feed, lambda: ingest.stream_dedupe_events(spark, feed, output)
    )
    deduped_df = spark.read.parquet(output).selectExpr(
        "date",
        "event.message_id",
        "event.message_from AS sender_id",
        "event.reaction_from AS reactor_id",
        "event.user AS subscriber",
        "event.subscription_channel AS channel_id",
        "coalesce(event.datetime, event.message_ts) AS time_text",
    )
    assert_matches_sql(
        deduped_df, awkward_tables, build_definition_sql("first_deliveries")
    )


def test_dedupe_state_is_refreshed_by_duplicates_and_evicts_expired_payloads(
    spark, feed, output
):
    stage_events(Path(feed.staging_path), [message(2, "03-01")])
    for staging_date in ("03-01", "03-08", "03-15", "03-23"):
        stage_events(
            Path(feed.staging_path), [message(1, "03-01", staged=staging_date)]
        )
        ingest.stream_dedupe_events(spark, feed, output)
    deduped_rows = collect_sorted(
        spark.read.parquet(output), "event.message_from", "date"
    )
    assert deduped_rows == [(1, day("03-01")), (1, day("03-23")), (2, day("03-01"))]
    state_df = spark.read.parquet(f"{feed.state_path('recent')}/segment-*")
    assert (day("03-01"),) not in collect_sorted(state_df, "date")
    backdated = [
        message(2, "03-01", staged="03-02"),
        message(1, "03-01", staged="03-16"),
    ]
    stage_events(Path(feed.staging_path), [*backdated, message(3, "12-31")])
    ingest.stream_dedupe_events(spark, feed, output)
    assert collect_sorted(spark.read.parquet(late_rows_path(output)), "date") == [
        (day("03-02"),)
    ]
    assert spark.read.parquet(output).count() == len(deduped_rows) + 1


def test_dedupe_shuffles_only_duplicate_payloads(spark, feed, output, monkeypatch):
    ranked_row_counts = []
    first_per_group = ingest.first_per_group

    def spy_first_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return first_per_group(df, *args)

    monkeypatch.setattr(ingest, "first_per_group", spy_first_per_group)
    stage_events(
        Path(feed.staging_path), [message(sender) for sender in (*range(30), 0)]
    )
    ingest.stream_dedupe_events(spark, feed, output)
    assert collect_sorted(spark.read.parquet(output), "event.message_from") == [
        (n,) for n in range(30)
    ]
    assert ranked_row_counts == [2]


def test_zone_hourly_counts_or_rejects_every_row(
    spark, awkward_tables, feed, output, tmp_path
):
    stream_args = (
        spark,
        feed,
        load_zones(spark, awkward_tables),
        output,
        f"{tmp_path}/rejects",
    )
    replay_events(awkward_tables, feed, lambda: zones.stream_zone_hourly(*stream_args))
    counts = spark.read.parquet(output).drop("week", "batch")
    assert_matches_sql(
        counts, awkward_tables, build_definition_sql("zone_hourly_counts")
    )
    reject_reasons = collect_sorted(spark.read.parquet(f"{tmp_path}/rejects"), "reason")
    assert set(reject_reasons) == {
        ("no_position",),
        ("no_time",),
        ("too_late",),
        ("clock_ahead",),
    }
    accepted_count = sum(
        event_count for (event_count,) in collect_sorted(counts, "events")
    )
    assert (
        accepted_count + len(reject_reasons)
        == load_events(spark, awkward_tables).count()
    )


def test_zone_hourly_counts_rows_at_time_bounds_and_in_month_late_file(
    spark, feed, output, tmp_path
):
    for event_time, staging_date in (
        ("05-11 23:59:59", "05-10"),
        ("05-07", "05-10"),
        ("04-01", "04-01"),
    ):
        stage_events(
            Path(feed.staging_path), [message(1, event_time, staged=staging_date)]
        )
        zones.stream_zone_hourly(
            spark, feed, make_zone_index(spark), output, f"{tmp_path}/rejects"
        )
    assert collect_sorted(spark.read.parquet(output), "events") == [(1,)] * 3


@pytest.mark.parametrize(
    ("job", "read", "defined_as"),
    [
        (senders.stream_current_city, senders.read_current_cities, "current_city"),
        (senders.stream_city_arrivals, senders.read_city_arrivals, "city_arrivals"),
        (senders.stream_user_sessions, senders.read_user_sessions, "user_sessions"),
    ],
)
def test_sender_streams(
    spark, awkward_tables, feed, output, tmp_path, job, read, defined_as
):
    cities = load_zones(spark, awkward_tables)
    replay_events(
        awkward_tables,
        feed,
        lambda: job(spark, replace(feed, compact_every=1), cities, output),
    )
    assert_matches_sql(
        read(spark, output), awkward_tables, build_definition_sql(defined_as)
    )
    mtimes_before = data_file_mtimes(tmp_path)
    row_count_before = spark.read.parquet(output).count()
    stage_events(Path(feed.staging_path), [message(7, "05-30")])
    job(spark, feed, cities, output)
    assert mtimes_before.items() < data_file_mtimes(tmp_path).items()
    assert spark.read.parquet(output).count() <= row_count_before + 1


def test_stream_handles_zone_table_too_large_to_broadcast(
    spark, feed, output, monkeypatch
):
    monkeypatch.setattr(zoning, "MAX_BROADCAST_ZONES", 1)
    nearby_zones = make_zone_index(
        spark, [(1, "Perth", "-30,000002", "150"), (2, "Sydney", "-30", "150")]
    )
    stage_events(Path(feed.staging_path), [message(1)])
    senders.stream_current_city(spark, feed, nearby_zones, output)
    # Within a minute, distances are compared at ten-metre precision, so the two zones tie.
    assert collect_sorted(senders.read_current_cities(spark, output), "act_city") == [
        ("Perth",)
    ]


def test_late_event_merges_two_sessions(spark, feed, output):
    first_batch = [
        message(1, "05-01 23:30", PERTH),
        message(1, "05-02 00:30"),
        message(2, "05-05"),
    ]
    for events in (first_batch, [message(1, "05-02 00:00", staged="05-05")]):
        stage_events(Path(feed.staging_path), events)
        senders.stream_user_sessions(spark, feed, make_zone_index(spark), output)
    sessions = collect_sorted(
        senders.read_user_sessions(spark, output).filter("user_id = 1")
    )
    assert sessions == [
        (1, parse_timestamp("05-01 23:30"), parse_timestamp("05-02 00:30"), 3, 2)
    ]


@pytest.mark.parametrize(
    ("job", "read", "defined_as"),
    [
        (matches.stream_reaction_matches, None, "reaction_matches"),
        (
            matches.stream_friend_suggestions,
            matches.read_friend_suggestions,
            "dated_friend_suggestions",
        ),
    ],
)
@pytest.mark.usefixtures("everything_is_hot")
def test_matching_streams(spark, awkward_tables, feed, output, job, read, defined_as):
    replay_events(
        awkward_tables, feed, lambda: job(spark, replace(feed, compact_every=2), output)
    )
    output_df = (
        read(spark, output) if read else spark.read.parquet(output).drop("batch")
    )
    assert_matches_sql(output_df, awkward_tables, build_definition_sql(defined_as))


def test_message_stays_in_state_for_reaction_at_max_lateness(spark, feed, output):
    events = [
        message(1, "05-01", message_id=8),
        message(2, "05-05", message_id=9),
        make_reaction(8, "05-02", staged="05-05"),
    ]
    for event in events:
        stage_events(Path(feed.staging_path), [event])
        matches.stream_reaction_matches(spark, feed, output)
    assert collect_sorted(spark.read.parquet(output), "message_id", "distance_km") == [
        (8, 0.0)
    ]
