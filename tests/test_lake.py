"""Test lake ingestion and maintenance, including crash recovery."""

from __future__ import annotations

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from roamlake.lake import compaction
from roamlake.lake.loading import (
    backfill_lake_days,
    get_loaded_days,
    ingest_event_window,
    ingest_new_days,
    load_days,
)
from roamlake.lake.merging import merge_late_events, with_merge_status
from roamlake.lake.quality import reconcile_lake, validate_events
from roamlake.sources.events import (
    UnfinishedRewriteError,
    nullify_empty_event_type,
    read_events,
    write_event_lake,
    write_staging,
)
from roamlake.sources.schemas import SchemaError
from roamlake.tables import load_events, table_path
from tests.building import (
    NULL_POSITION,
    PERTH,
    data_file_mtimes,
    day,
    make_event_df,
    make_event_table,
    message,
    make_reaction,
    stage_events,
)
from tests.comparing import collect_sorted, collect_nested_rows
from tests.failing import SimulatedCrash, crashing_overwrite


@pytest.fixture
def staging(tmp_path) -> Path:
    return tmp_path / "staging"


@pytest.fixture
def lake(tmp_path) -> str:
    return f"{tmp_path}/lake"


def read_sender_ids(spark, lake: str) -> list[int]:
    return [
        sender
        for (sender,) in collect_sorted(read_events(spark, lake), "event.message_from")
    ]


def test_ingest_event_window_preserves_rows(spark, awkward_tables, staging, lake):
    events_df = load_events(spark, awkward_tables)
    write_staging(events_df, str(staging))
    ingest_event_window(spark, str(staging), lake, day("05-21"), depth=27)
    expected_df = nullify_empty_event_type(events_df).filter(
        "date BETWEEN '2022-04-25' AND '2022-05-21'"
    )
    assert collect_nested_rows(read_events(spark, lake)) == collect_nested_rows(
        expected_df
    )
    assert Path(lake, "date=2022-04-25", "event_type=message").is_dir()


def test_schema_evolution_preserves_extra_payload_field(spark, staging, lake):
    stage_events(staging, [message(1, "05-01"), message(2, "05-02")])
    tagged_payload = col("event").withField("tags", lit(["surf"]))
    write_staging(
        make_event_df(spark, [message(3)]).withColumn("event", tagged_payload),
        str(staging),
    )
    ingest_event_window(spark, str(staging), lake, day("05-21"))
    compaction.compact_event_lake(spark, lake)
    lake_df = read_events(spark, lake)
    expected = [(1, None), (2, None), (3, ["surf"])]
    assert collect_sorted(lake_df, "event.message_from", "event.tags") == expected


def test_ingest_fails_before_writing_when_partition_lacks_column(spark, staging, lake):
    stage_events(staging, [message(1, "05-01")])
    stage_events(staging, make_event_table([message(2, "05-02")]).drop_columns("lon"))
    with pytest.raises(SchemaError, match="2022-05-02.*lon is missing"):
        ingest_event_window(spark, str(staging), lake, day("05-21"))
    assert data_file_mtimes(lake) == {}


def test_incremental_ingest_skips_loaded_days_and_is_idempotent(spark, staging, lake):
    stage_events(staging, [message(1, "05-01"), message(2, "05-02")])
    assert len(ingest_new_days(spark, str(staging), lake, day("05-21"))) == 2
    first_mtimes = data_file_mtimes(lake)
    stage_events(staging, [message(20, "05-02"), message(3, "05-03")])
    assert ingest_new_days(spark, str(staging), lake, day("05-21")) == [day("05-03")]
    second_mtimes = data_file_mtimes(lake)
    assert ingest_new_days(spark, str(staging), lake, day("05-21")) == []
    assert (
        first_mtimes.items() < second_mtimes.items()
        and data_file_mtimes(lake) == second_mtimes
    )
    assert read_sender_ids(spark, lake) == [1, 2, 3]


def test_partially_loaded_day_is_overwritten_on_restart(spark, staging, lake):
    stage_events(staging, [message(1, "05-01"), message(2), message(3, "05-03")])
    ingest_new_days(spark, str(staging), lake, day("05-01"))
    committed_mtimes = data_file_mtimes(lake)
    with pytest.raises(SimulatedCrash):
        crash_hook = mock.Mock(side_effect=SimulatedCrash)
        load_days(
            spark, str(staging), lake, [day("05-02")], before_finishing=crash_hook
        )
    with pytest.raises(ValueError, match="Finish loading 2022-05-02"):
        merge_late_events(spark, lake, stage_events(staging, [message(2)]))
    assert get_loaded_days(spark, lake) == {day("05-01")}
    assert ingest_new_days(spark, str(staging), lake, day("05-03")) == [
        day("05-02"),
        day("05-03"),
    ]
    assert read_sender_ids(spark, lake) == [1, 2, 2, 3]
    assert committed_mtimes.items() < data_file_mtimes(lake).items()


def test_incremental_ingest_skips_days_written_by_other_jobs(
    spark, staging, lake, tmp_path
):
    stage_events(staging, [message(1, "05-01", message_id=1), message(9, "05-01")])
    validate_events(spark, str(staging), lake, f"{tmp_path}/quarantine")
    merge_late_events(spark, lake, stage_events(tmp_path / "delivery", [message(7)]))
    existing_mtimes = data_file_mtimes(lake)
    stage_events(staging, [message(2), message(3, "05-03")])
    assert ingest_new_days(spark, str(staging), lake, day("05-21")) == [day("05-03")]
    assert (
        read_sender_ids(spark, lake) == [1, 3, 7]
        and existing_mtimes.items() < data_file_mtimes(lake).items()
    )


def test_backfill_overwrites_days_and_optionally_skips_empty_ones(spark, staging, lake):
    existing_events = [
        message(1, "05-01"),
        message(2),
        make_reaction(1),
        message(3, "05-03"),
    ]
    write_event_lake(make_event_df(spark, existing_events), lake)
    stage_events(staging, [message(10, "05-01"), message(20)])
    for skip_empty, expected in (
        (True, [1, 3, 20]),
        (False, [1, 20]),
        (False, [1, 20]),
    ):
        backfill_lake_days(
            spark, str(staging), lake, day("05-02"), day("05-03"), skip_empty
        )
        assert read_sender_ids(spark, lake) == expected


def test_reconciliation_reports_all_four_day_statuses(spark, staging, lake):
    loaded_events = [
        message(1, "05-01"),
        message(2),
        {**message(3, "05-03", NULL_POSITION), "event_type": ""},
    ]
    write_event_lake(make_event_df(spark, loaded_events + [message(9, "04-01")]), lake)
    late_events = [message(1, "05-01", message="")] * 2 + [
        message(2),
        message(4, "05-04"),
    ]
    assert collect_sorted(
        reconcile_lake(spark, stage_events(staging, loaded_events + late_events), lake)
    ) == [
        (day("05-01"), 3, 1, 1, "stale"),
        (day("05-02"), 2, 1, 0, "copies_only"),
        (day("05-03"), 1, 1, 0, "complete"),
        (day("05-04"), 1, 0, 1, "not_loaded"),
    ]


def test_merge_upserts_events_and_rewrites_only_affected_days(spark, staging, lake):
    null_payload_event = {**message(0), "event": None, "event_type": None}
    existing_events = [
        message(1, "05-01"),
        *[message(2), message(3)] * 2,
        null_payload_event,
    ]
    write_event_lake(make_event_df(spark, existing_events), lake)
    unaffected_mtimes = data_file_mtimes(f"{lake}/date=2022-05-01")
    late_events = [
        message(2, "05-02", position) for position in (NULL_POSITION, PERTH, (-31, 170))
    ]
    late_events += [
        message(4, "05-03"),
        {**null_payload_event, "event_type": "", "lon": 1.0},
    ]
    merge_result = merge_late_events(spark, lake, stage_events(staging, late_events))
    status_df = with_merge_status(read_events(spark, lake), merge_result)
    assert collect_sorted(status_df, "event.message_from", "lon", "origin") == [
        (1, 150, "kept"),
        (2, 116, "replaced"),
        (3, 150, "kept"),
        (3, 150, "kept"),
        (4, 150, "inserted"),
        (None, 1, "replaced"),
    ]
    assert data_file_mtimes(f"{lake}/date=2022-05-01") == unaffected_mtimes


def test_merge_recovers_from_overwrite_crash_without_data_loss(spark, staging, lake):
    write_event_lake(make_event_df(spark, [message(1), message(2), message(2)]), lake)
    late_events_path = stage_events(staging, [message(3)])
    with crashing_overwrite(), pytest.raises(SimulatedCrash):
        merge_late_events(spark, lake, late_events_path)
    with pytest.raises(UnfinishedRewriteError):
        read_events(spark, lake)
    merge_late_events(spark, lake, late_events_path)
    assert read_sender_ids(spark, lake) == [1, 2, 2, 3]


def test_compaction_recovers_from_crash_and_skips_compact_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(compaction, "BYTES_PER_PASS", 1)
    write_event_lake(make_event_df(spark, [make_reaction(1)]), lake)
    compact_mtimes = data_file_mtimes(lake)
    appended_events = [
        message(1),
        {**message(2, "05-03"), "event_type": None},
        message(3, "05-03"),
    ]
    for _ in range(3):
        write_event_lake(make_event_df(spark, appended_events), lake, mode="append")
    rows_before = collect_nested_rows(read_events(spark, lake))
    with crashing_overwrite(), pytest.raises(SimulatedCrash):
        compaction.compact_event_lake(spark, lake)
    compaction.compact_event_lake(spark, lake)
    assert collect_nested_rows(read_events(spark, lake)) == rows_before
    assert (
        len(data_file_mtimes(lake)) == 4
        and compact_mtimes.items() < data_file_mtimes(lake).items()
    )


def test_compaction_splits_large_partition_of_duplicates_into_multiple_files(
    spark, lake
):
    duplicates = [message(1, message=random.Random(0).randbytes(5000).hex())] * 300
    for _ in range(6):
        write_event_lake(make_event_df(spark, duplicates), lake, mode="append")
    [(partition_bytes,)] = collect_sorted(
        compaction.get_partition_sizes(spark, lake), "bytes"
    )
    compaction.compact_event_lake(spark, lake, target_bytes=partition_bytes // 4 + 1)
    assert 2 <= len(data_file_mtimes(lake)) <= 4
    assert read_events(spark, lake).count() == 1800


def test_validation_routes_each_row_to_exactly_one_output(
    spark, awkward_tables, tmp_path, lake
):
    quarantine = f"{tmp_path}/quarantine"
    validate_events(spark, table_path(awkward_tables, "geo_events"), lake, quarantine)
    combined_df = read_events(spark, lake).unionByName(
        spark.read.parquet(quarantine).drop("verdict")
    )
    assert collect_nested_rows(combined_df) == collect_nested_rows(
        load_events(spark, awkward_tables)
    )


def test_jobs_reject_overlapping_input_and_output_paths(spark, staging, tmp_path):
    stage_events(staging, [message(1)])
    with pytest.raises(ValueError, match="must lie outside"):
        ingest_event_window(spark, str(staging), f"file://{staging}/", day("05-21"))
    with pytest.raises(ValueError, match="must lie outside"):
        validate_events(spark, str(staging), f"{staging}-accepted", str(tmp_path))
    assert read_sender_ids(spark, str(staging)) == [1]
