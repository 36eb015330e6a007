"""Tests for schema validation, city file I/O, crash-safe overwrites and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when

from roamlake.functions.payload import digest
from roamlake.operators.events import distinct_activity
from roamlake.places.edits import load_zones, upsert_zones
from roamlake.sources import files, scratch
from roamlake.sources.events import read_date_window, read_events, write_event_lake
from roamlake.sources.publishing import recover_interrupted_rewrites, write_mart
from roamlake.sources.schemas import SchemaError
from roamlake.sources.zones import read_edit_lines, read_zones, write_city_file
from roamlake.tables import load_places
from roamlake.tables import load_zones as zones_of_tables
from tests.awkward import EDIT_LINES
from tests.building import day, make_event_df, message, stage_events, write_city_csv
from tests.comparing import collect_sorted
from tests.failing import SimulatedCrash, crashing_overwrite
from tests.measuring import stored_row_counts


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("lat"), "required column lat is missing"),
        (lambda df: df.withColumn("lon", lit("east")), "lon is string, not double"),
        (
            lambda df: df.withColumn("event", col("event").dropFields("user")),
            "required column event.user is missing",
        ),
    ],
)
def test_schema_error_names_missing_or_mistyped_column(
    spark, tmp_path, damage, complaint
):
    write_event_lake(damage(make_event_df(spark, [message(1)])), f"{tmp_path}/lake")
    with pytest.raises(SchemaError, match=complaint):
        read_events(spark, f"{tmp_path}/lake")


def test_missing_path_raises_but_empty_directory_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_events(spark, f"{tmp_path}/absent")
    with pytest.raises(FileNotFoundError):
        read_date_window(spark, f"{tmp_path}/absent", day("05-21"))
    assert read_events(spark, str(tmp_path)).count() == 0


def test_read_date_window_prunes_partitions(spark, tmp_path):
    staging_path = stage_events(
        tmp_path, [message(1, time) for time in ("04-24", "04-25", "05-21", "05-22")]
    )
    # Deliberately write a corrupt file to a partition outside the window.
    (tmp_path / "date=2022-04-24" / "0.parquet").write_text("not Parquet")
    window_df = read_date_window(spark, staging_path, day("05-21"), depth=27)
    assert collect_sorted(window_df, "date") == [(day("04-25"),), (day("05-21"),)]


def test_reading_single_partition_keeps_date_column(spark, tmp_path):
    staging_path = stage_events(tmp_path, [message(1, "05-01"), message(2, "05-02")])
    assert collect_sorted(
        read_events(spark, f"{staging_path}/date=2022-05-02"), "date"
    ) == [(day("05-02"),)]


def test_city_file_round_trip_preserves_names(spark, awkward_tables, tmp_path):
    write_city_file(load_places(spark, awkward_tables), f"{tmp_path}/cities")
    expected = collect_sorted(zones_of_tables(spark, awkward_tables).table)
    assert collect_sorted(read_zones(spark, f"{tmp_path}/cities")) == expected


def test_read_zones_accepts_reordered_columns_and_optional_time_zone(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text(
        "\ufefflng;lat;tz;city;id\r\n115,6;-33,3;Australia/Perth;Bunbury;1\r\n1;2;;Hobart;2\r\n",
        encoding="utf-8",
    )
    assert collect_sorted(read_zones(spark, str(path))) == [
        (1, "Bunbury", -33.3, 115.6, "Australia/Perth"),
        (2, "Hobart", 2.0, 1.0, "Australia/Hobart"),
    ]


def test_read_zones_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "cities.csv").write_text("id;city;lat;lon\n1;Perth;1;1\n")
    with pytest.raises(SchemaError, match="lacks lng"):
        read_zones(spark, f"{tmp_path}/cities.csv")


def test_upsert_zones_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    zones_path = f"{tmp_path}/zones"
    quarantine_path = f"{tmp_path}/quarantine"
    load_zones(spark, write_city_csv(tmp_path / "cities.csv"), zones_path)
    (tmp_path / "edits.txt").write_text("\r\n".join(EDIT_LINES))
    lines = read_edit_lines(spark, f"{tmp_path}/edits.txt")
    assert (
        upsert_zones(spark, zones_path, lines, quarantine_path)
        .filter("change = 'added'")
        .count()
        == 5
    )
    first_run_rows = collect_sorted(spark.read.parquet(zones_path))
    assert (11, "Newer", -34.931, 138.604, "Australia/Brisbane") in first_run_rows
    assert (
        upsert_zones(spark, zones_path, lines, quarantine_path)
        .filter("change != 'unchanged'")
        .isEmpty()
    )
    assert collect_sorted(spark.read.parquet(zones_path)) == first_run_rows
    assert collect_sorted(spark.read.parquet(quarantine_path), "line_no", "reason") == [
        (6, "empty_name"),
        (10, "bad_id"),
        (11, "bad_id"),
        (12, "field_count"),
        (13, "field_count"),
        (14, "bad_centre"),
    ]


def test_write_mart_keeps_data_on_failure_and_can_overwrite_its_source(spark, tmp_path):
    mart_path = f"{tmp_path}/mart"
    write_mart(spark.range(2), mart_path)
    with pytest.raises(Exception, match="planned failure"):
        write_mart(
            spark.range(1).selectExpr("bigint(raise_error('planned failure')) AS id"),
            mart_path,
        )
    write_mart(spark.read.parquet(mart_path).selectExpr("id + 10 AS id"), mart_path)
    assert collect_sorted(spark.read.parquet(mart_path)) == [(10,), (11,)]


def test_interrupted_overwrite_is_recovered_exactly_once(spark, tmp_path):
    mart_path = f"{tmp_path}/mart"
    write_mart(spark.range(1), mart_path)
    with crashing_overwrite(), pytest.raises(SimulatedCrash):
        write_mart(spark.range(2), mart_path)
    recover_interrupted_rewrites(spark, mart_path)
    assert spark.read.parquet(mart_path).count() == 2
    write_mart(spark.range(3), mart_path)
    recover_interrupted_rewrites(spark, mart_path)
    assert spark.read.parquet(mart_path).count() == 3


def test_overwrite_writes_rows_once_and_recovers_from_crash_after_move(spark, tmp_path):
    mart_path = f"{tmp_path}/mart"
    write_mart(spark.range(1), mart_path)
    crash_after_move = mock.patch.object(
        files, "change_mark", side_effect=SimulatedCrash
    )
    with stored_row_counts() as written_counts:
        with crash_after_move, pytest.raises(SimulatedCrash):
            write_mart(spark.range(50), mart_path)
        recover_interrupted_rewrites(spark, mart_path)
    assert sum(written_counts) == spark.read.parquet(mart_path).count() == 50


def test_scratch_space_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_space(spark):
        inner_file = get_first_input_file(scratch.materialize(spark.range(1)))
        assert inner_file.is_relative_to(urlparse(scratch.get_shared_dir(spark)).path)
    assert outer_file.exists() and not inner_file.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert scratch.get_shared_dir(configured_session) == "/shared"


def test_deduplicates_across_timestamp_types_without_hashing_unique_events(
    spark, tmp_path
):
    def digest_only_duplicated_sender(*columns):
        unexpected_digest_error = raise_error("A single event was digested")
        return when(expr("event.message_from = 1"), digest(*columns)).otherwise(
            unexpected_digest_error
        )

    lake_path = f"{tmp_path}/lake"
    ntz_payload = col("event").withField(
        "datetime", col("event.datetime").cast("timestamp_ntz")
    )
    for sender, payload in ((2, ntz_payload), (3, col("event"))):
        events = make_event_df(spark, [message(1), message(sender)])
        write_event_lake(events.withColumn("event", payload), lake_path, mode="append")
    with mock.patch("roamlake.operators.events.digest", digest_only_duplicated_sender):
        activity = distinct_activity(read_events(spark, lake_path))
    assert collect_sorted(activity, "sender_id") == [(1,), (2,), (3,)]
