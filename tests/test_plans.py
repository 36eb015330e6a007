"""Test publishing, refreshing and incrementally updating the marts."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit

from roamlake.definitions import build_definition_sql
from roamlake.marts.friends import friend_mart
from roamlake.marts.users import user_mart
from roamlake.plans import publish, updates
from roamlake.sources.events import write_event_lake
from roamlake.sources.schemas import SchemaError
from roamlake.sources.zones import write_city_file
from roamlake.tables import load_events, load_places, table_path
from tests.building import (
    PERTH,
    data_file_mtimes,
    day,
    make_event_df,
    make_df,
    message,
    stage_events,
    make_subscription,
    write_city_csv,
)
from tests.comparing import assert_matches_sql, collect_sorted
from tests.failing import SimulatedCrash, crashing_overwrite

RUN_DATE = dt.date(2022, 6, 1)
ALL_EVENTS_SQL = "SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_next"


@pytest.fixture(scope="module")
def inputs(session, awkward_tables, tmp_path_factory) -> SimpleNamespace:
    input_dir = tmp_path_factory.mktemp("inputs")
    event_with_tags = col("event").withField("tags", lit(None).cast("string"))
    events = load_events(session, awkward_tables).withColumn("event", event_with_tags)
    write_event_lake(events, f"{input_dir}/lake")
    write_city_file(load_places(session, awkward_tables), f"{input_dir}/cities")
    batch_path = table_path(awkward_tables, "geo_events_next")
    return SimpleNamespace(
        first=(f"{input_dir}/lake", f"{input_dir}/cities"),
        update=(batch_path, f"{input_dir}/cities"),
    )


def test_replaying_friend_changelog_reproduces_updated_mart(
    spark, awkward_tables, inputs, tmp_path
):
    mart = f"{tmp_path}/mart"
    changes = f"{tmp_path}/changes"

    def read_recommendations() -> dict:
        return {row[:2]: row[3:] for row in collect_sorted(spark.read.parquet(mart))}

    publish.publish_friend_mart(
        spark, *inputs.first, mart, run_date=dt.date(2022, 5, 25)
    )
    replayed = read_recommendations()
    with crashing_overwrite(only_path=mart), pytest.raises(SimulatedCrash):
        updates.update_friend_mart(
            spark, *inputs.update, mart, changes, run_date=RUN_DATE
        )
    updates.update_friend_mart(spark, *inputs.update, mart, changes, run_date=RUN_DATE)
    expected_sql = build_definition_sql("friend_mart", ALL_EVENTS_SQL)
    assert_matches_sql(spark.read.parquet(mart), awkward_tables, expected_sql)
    change_rows = spark.read.parquet(changes).collect()
    assert {row.change for row in change_rows} == {"added", "updated", "withdrawn"}
    for row in change_rows:
        assert replayed.pop(row[:2], (None, None)) == (
            row.old_zone_id,
            row.old_local_time,
        )
        if row.change != "withdrawn":
            replayed[row[:2]] = (row.new_zone_id, row.new_local_time)
    assert replayed == read_recommendations()
    noop_batch = stage_events(tmp_path / "idle", [message(None)])
    updates.update_friend_mart(
        spark, noop_batch, inputs.first[1], mart, changes, run_date=RUN_DATE
    )
    assert spark.read.parquet(changes).isEmpty()


def test_marts_validate_only_required_fields_in_every_file(spark, tmp_path):
    lake = f"{tmp_path}/lake"
    mart = f"{tmp_path}/mart"
    cities = write_city_csv(tmp_path / "cities.csv")
    minimal_event = expr("struct(event.message_from, event.datetime, event.message_ts)")
    events = make_event_df(
        spark, [message(1, "05-01"), message(2, "05-02"), message(3, "05-03")]
    )
    write_event_lake(events, lake)
    write_event_lake(
        events.withColumns({"event": minimal_event, "app": lit("web")}), lake, "append"
    )
    publish.publish_zone_mart(spark, lake, cities, mart)
    with pytest.raises(SchemaError, match="event.user is missing"):
        publish.publish_friend_mart(spark, lake, cities, mart)
    write_event_lake(events.filter("date = '2022-05-02'").drop("lat"), lake, "append")
    for job in (publish.publish_user_mart, publish.publish_zone_mart):
        with pytest.raises(SchemaError, match="2022-05-02.*lat is missing"):
            job(spark, lake, cities, mart)
    assert collect_sorted(spark.read.parquet(mart), "month_message") == [(6,), (6,)]


def test_lake_scans_prune_columns_and_partitions(spark, inputs, capsys):
    events, zones = publish.load_mart_inputs(spark, *inputs.first, None)
    user_mart(events, zones).explain("formatted")
    friend_mart(events, zones).explain("formatted")
    plans = capsys.readouterr().out
    assert "message:string" not in plans
    assert "GreaterThanOrEqual(lat,-90.0)" in plans
    assert re.search(r"PartitionFilters: .*event_type#\d+ = message", plans)


def test_late_event_moves_registration_to_earlier_month(spark, tmp_path):
    lake = f"{tmp_path}/lake"
    mart = f"{tmp_path}/mart"
    cities = write_city_csv(tmp_path / "cities.csv")
    write_event_lake(
        make_event_df(spark, [message(1, "05-10"), message(2, "04-12")]), lake
    )
    publish.publish_zone_mart(spark, lake, cities, mart)
    batch = stage_events(tmp_path / "delivery", [message(1, "03-08", PERTH)])
    # Add a deliberately corrupt file to a date partition that the update should not read.
    (tmp_path / "lake/date=2022-05-10/event_type=message/0.parquet").write_text(
        "not Parquet"
    )
    changes = updates.update_zone_mart(spark, batch, cities, mart, lake)
    assert collect_sorted(changes, "zone_id", "change") == [
        (1, "updated"),
        (2, "inserted"),
    ]
    assert collect_sorted(
        spark.read.parquet(mart), "month", "month_message", "month_user"
    ) == [
        (day("03-01"), 1, 1),
        (day("04-01"), 1, 1),
        (day("05-01"), 1, 0),
    ]


def test_refresh_resumes_from_failed_mart_unless_inputs_changed(spark, tmp_path):
    lake = f"{tmp_path}/lake"
    marts = f"{tmp_path}/marts"
    cities = write_city_csv(tmp_path / "cities.csv")

    def add_user(user: int) -> None:
        write_event_lake(
            make_event_df(spark, [message(user), make_subscription(user, 1)]),
            lake,
            "append",
        )

    def refresh() -> list[str]:
        return publish.refresh_marts(spark, lake, cities, marts, RUN_DATE)

    def refresh_with_zone_failure() -> None:
        with mock.patch.object(
            publish, "rebuild_zones", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            refresh()

    def get_control_totals() -> list[int]:
        rows = collect_sorted(
            publish.mart_totals(spark, marts), "run_order", "control_total"
        )
        return [total for _, total in rows]

    add_user(1)
    assert refresh() == ["user_mart", "zone_mart", "friend_mart"]
    add_user(2)
    refresh_with_zone_failure()
    assert get_control_totals() == [2, 1, 0]
    assert refresh() == ["zone_mart", "friend_mart"]
    assert get_control_totals() == [2, 2, 1]
    refresh_with_zone_failure()
    add_user(3)
    assert len(refresh()) == 3
    assert get_control_totals() == [3, 3, 3]


def test_staging_to_marts_ignores_rows_outside_window_and_is_idempotent(
    spark, tmp_path
):
    events = [
        message(1),
        make_subscription(1, 1),
        make_subscription(2, 1),
        message(2, "04-24", to=1),
    ]
    staging = stage_events(tmp_path / "staging", events)
    paths = (
        staging,
        write_city_csv(tmp_path / "c.csv"),
        f"{tmp_path}/lake",
        f"{tmp_path}/marts",
    )
    lake_mtimes = []
    for _ in range(2):
        publish.staging_to_marts(spark, *paths, day("05-21"), run_date=RUN_DATE)
        lake_mtimes.append(data_file_mtimes(paths[2]))
        assert (
            collect_sorted(publish.mart_totals(spark, paths[3]), "row_count")
            == [(1,)] * 3
        )
    assert lake_mtimes[0] == lake_mtimes[1]


def test_suspects_are_excluded_from_mart_publish_and_update(spark, tmp_path):
    mart = f"{tmp_path}/mart"
    suspects = f"{tmp_path}/suspects"
    cities = write_city_csv(tmp_path / "cities.csv")
    predictions = make_df(
        spark, [(1, False), (2, True)], "user_id BIGINT, is_suspect BOOLEAN"
    )
    predictions.write.parquet(suspects)
    lake = stage_events(tmp_path / "events", [message(1), message(2)])
    publish.publish_user_mart(spark, lake, cities, mart, suspects_path=suspects)
    batch = stage_events(tmp_path / "delivery", [message(2, "05-03"), message(3)])
    updates.update_user_mart(spark, batch, cities, mart, suspects_path=suspects)
    assert collect_sorted(spark.read.parquet(mart), "user_id") == [(1,), (3,)]
