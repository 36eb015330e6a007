"""Test user erasure, audited releases, user history and the anonymized activity release."""

from __future__ import annotations

import math
from collections import defaultdict
from unittest import mock

import pytest

from roamlake.definitions import build_definition_sql, with_definitions
from roamlake.marts import queries as marts
from roamlake.places import queries as places
from roamlake.plans import publish, releases
from roamlake.plans.erasure import erase_users
from roamlake.plans.user_history import users_as_of
from roamlake.sources.events import read_events, write_event_lake
from tests.building import (
    data_file_mtimes,
    day,
    make_event_df,
    make_df,
    message,
    make_reaction,
    make_subscription,
    write_city_csv,
)
from tests.comparing import (
    assert_same_rows,
    collect_sorted,
    query_rows,
    collect_nested_rows,
)
from tests.failing import SimulatedCrash, crashing_overwrite
from tests.measuring import written_plans

ALL_EVENTS_SQL = "(SELECT * FROM geo_events UNION ALL SELECT * FROM geo_events_next)"


def publish_test_data(spark, tmp_path, events) -> tuple[str, str, str]:
    paths = (
        f"{tmp_path}/lake",
        write_city_csv(tmp_path / "cities.csv"),
        f"{tmp_path}/marts",
    )
    write_event_lake(make_event_df(spark, events), paths[0])
    publish.refresh_marts(spark, *paths)
    return paths


def test_erasure_recovers_from_crash_and_removes_all_user_data(spark, tmp_path):
    other_events = [
        message(1, "05-01"),
        *[message(2)] * 2,
        make_subscription(1, 1),
        make_subscription("0777", 1),
    ]
    requester_events = [
        message(777),
        make_subscription(777, 1),
        make_reaction(5, reaction_from=777),
    ]
    paths = publish_test_data(
        spark, tmp_path, [*other_events, *requester_events, message(1, to=777)]
    )
    unaffected_mtimes = data_file_mtimes(f"{paths[0]}/date=2022-05-01")
    requests_df = make_df(
        spark, [(" 777 ",), ("777",), ("01",), ("",), (None,)], "requester STRING"
    )
    requests_df.write.parquet(f"{tmp_path}/requests")
    with crashing_overwrite(), pytest.raises(SimulatedCrash):
        erase_users(spark, *paths, f"{tmp_path}/requests")
    with pytest.warns(UserWarning, match="lake.journal"):
        erase_users(spark, *paths, f"{tmp_path}/requests")
    expected = collect_nested_rows(make_event_df(spark, [*other_events, message(1)]))
    assert collect_nested_rows(read_events(spark, paths[0])) == expected
    assert data_file_mtimes(f"{paths[0]}/date=2022-05-01") == unaffected_mtimes
    mart_rows = query_rows(
        "", f"FROM read_parquet('{paths[2]}/**/*.parquet', union_by_name = true)"
    )
    assert mart_rows and not any(
        value in (777, "777") for row in mart_rows for value in row
    )


def test_erasure_rewrites_lake_without_shuffle(spark, tmp_path):
    other_events = [message(1, "05-01"), message(2), message(3)]
    paths = publish_test_data(
        spark, tmp_path, [*other_events, message(777, "05-01"), message(777)]
    )
    make_df(spark, [("777",)], "requester STRING").write.parquet(f"{tmp_path}/requests")
    with written_plans() as plans:
        erase_users(spark, *paths, f"{tmp_path}/requests")
    (rewrite_plan,) = (plan for path, plan in plans if path == paths[0])
    assert "Exchange" not in rewrite_plan
    assert len(data_file_mtimes(paths[0])) == 2
    assert collect_nested_rows(read_events(spark, paths[0])) == collect_nested_rows(
        make_event_df(spark, other_events)
    )


def test_release_goes_live_only_if_complete_and_audit_passes(spark, tmp_path):
    events = [message(1), make_subscription(1, 1), make_subscription(2, 1)]
    lake, _, candidate_dir = publish_test_data(spark, tmp_path, events)
    live_dir = f"{tmp_path}/live"
    with mock.patch.object(
        releases.files, "mark", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        releases.publish_audited_marts(spark, lake, candidate_dir, live_dir)
    assert releases.get_live_release_path(spark, live_dir) is None
    assert (
        releases.publish_audited_marts(spark, lake, candidate_dir, live_dir)
        .first()
        .accepted
    )
    first_release = releases.get_live_release_path(spark, live_dir)
    first_mtimes = data_file_mtimes(live_dir)
    write_event_lake(make_event_df(spark, [message(2, to=1)]), lake, mode="append")
    spark.read.parquet(f"{first_release}/user_mart").write.parquet(
        f"{candidate_dir}/user_mart", mode="append"
    )
    audit_df = releases.publish_audited_marts(spark, lake, candidate_dir, live_dir)
    assert collect_sorted(audit_df) == [
        (rule, 1, False) for rule in sorted(releases.AUDIT_RULES)
    ]
    assert ('{"user_id":2}',) in collect_sorted(
        spark.read.parquet(f"{candidate_dir}/findings"), "key"
    )
    assert (
        releases.get_live_release_path(spark, live_dir),
        data_file_mtimes(live_dir),
    ) == (first_release, first_mtimes)


def test_user_history_matches_daily_mart_snapshots(spark, awkward_tables, tmp_path):
    history_df = marts.user_mart_history(spark, awkward_tables)
    expected_versions, current_versions = [], {}
    dates_sql = f"SELECT DISTINCT date FROM {ALL_EVENTS_SQL} ORDER BY date"
    for (date,) in query_rows(awkward_tables, dates_sql):
        mart_sql = build_definition_sql(
            "user_mart", f"FROM {ALL_EVENTS_SQL} WHERE date <= '{date}'"
        )
        for user, *state in (row[:3] for row in query_rows(awkward_tables, mart_sql)):
            if user not in current_versions or current_versions[user][3:] != state:
                current_versions.get(user, [None] * 3)[2] = date
                current_versions[user] = [user, date, None, *state]
                expected_versions.append(current_versions[user])
        if date == day("05-01"):
            expected_snapshot = [
                (user, *version[3:]) for user, version in current_versions.items()
            ]
    assert_same_rows(collect_sorted(history_df), expected_versions)
    history_df.write.parquet(f"{tmp_path}/history")
    assert_same_rows(
        collect_sorted(users_as_of(spark, f"{tmp_path}/history", day("05-01"))),
        expected_snapshot,
    )


def test_anonymized_release_matches_reference_grid_generalization(
    spark, awkward_tables
):
    events_sql = (
        "SELECT DISTINCT * FROM typed_events WHERE located AND sender_id IS NOT NULL"
    )
    sql = with_definitions(f"SELECT week, lat, lon, sender_id FROM ({events_sql})")
    pending_rows = query_rows(awkward_tables, sql)
    expected = []
    for level in (256, 128, 64, 32, 16, 8, 4, 2, 1, 0):
        rows_by_cell = defaultdict(list)
        for row in pending_rows:
            rows_by_cell[
                row[0], level, math.floor(row[1] * level), math.floor(row[2] * level)
            ].append(row)
        pending_rows = []
        for cell, cell_rows in rows_by_cell.items():
            if (sender_count := len({row[3] for row in cell_rows})) >= 5 or not level:
                expected.append((*cell, len(cell_rows), sender_count))
            else:
                pending_rows += cell_rows
    assert_same_rows(
        collect_sorted(places.release_anonymous_activity(spark, awkward_tables)),
        expected,
    )
