"""Check that per-event mart transformations stay efficient without changing their results."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql.functions import col, expr, raise_error, when

from roamlake.functions.payload import digest
from roamlake.functions.times import parse_time, from_utc_ntz
from roamlake.marts.zones import daily_counts
from roamlake.operators import repeats
from roamlake.operators.events import user_positions_by_minute
from roamlake.plans import publish, summaries
from roamlake.sources.events import read_events, write_event_lake
from roamlake.sources.publishing import write_mart
from roamlake.sources.schemas import TIME_FIELDS
from tests.building import (
    PERTH,
    day,
    make_event,
    make_event_df,
    make_df,
    message,
    parse_timestamp,
    stage_events,
    write_city_csv,
    make_zone_index,
)
from tests.comparing import collect_sorted
from tests.measuring import written_plans


def test_splits_unique_rows_when_duplicates_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_HASHES", 50)
    df = spark.range(5100).selectExpr("id", "id % 5000 AS key")
    unique_df, candidates_df = repeats.split_duplicate_candidates(df, "key")
    assert unique_df.filter("key < 100").isEmpty()
    assert 200 <= candidates_df.count() < 250
    assert collect_sorted(unique_df.union(candidates_df)) == collect_sorted(df)


def test_daily_counts_hashes_only_duplicate_candidates_above_broadcast_limit(
    spark, monkeypatch
):
    def guarded_digest(*columns):
        error_expr = raise_error("A single event was digested")
        return when(expr("event.message_from <= 3"), digest(*columns)).otherwise(
            error_expr
        )

    monkeypatch.setattr(repeats, "MAX_BROADCAST_HASHES", 2)
    monkeypatch.setattr("roamlake.operators.events.digest", guarded_digest)
    events = [message(1), message(2), make_event(None, at=PERTH, message_from=3)] * 3
    events += [message(1, message=""), *map(message, range(4, 14))]
    counts_df = daily_counts(make_event_df(spark, events), make_zone_index(spark))
    assert collect_sorted(counts_df) == [
        (day("05-02"), 1, 13, 0, 0),
        (day("05-02"), 2, 0, 0, 0),
    ]


def test_daily_counts_reads_payloads_only_for_deduplication(spark, tmp_path, capsys):
    events_df = read_events(
        spark, stage_events(tmp_path, [message(1), message(1), message(2)])
    )
    counts_df = daily_counts(events_df, make_zone_index(spark))
    counts_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema: struct<event:") == 1
    assert collect_sorted(counts_df, "messages") == [(2,)]


def test_zone_assignment_computes_each_distance_once_without_pow(
    spark, tmp_path, capsys
):
    events_df = read_events(spark, stage_events(tmp_path, [message(1, at=PERTH)]))
    zone_ids_df = make_zone_index(spark).assign(events_df).select("zone_id")
    zone_ids_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("* (_x#") == 3 and "POWER((_x#" not in plan
    assert collect_sorted(zone_ids_df) == [(2,)]


def test_positions_by_minute_requires_complete_valid_timestamps(spark):
    # The last three values are synthetic malformed timestamps.
    inputs = ["1969-12-31 23:59:59.999999", "2022-03-13 02:30:07"]
    inputs += ["2022-04-01 10:00:60", "2022-04-01 10:00", "2022-04-31 10:00:00"]
    positions_df = user_positions_by_minute(
        make_event_df(spark, [message(1, datetime=text) for text in inputs])
    )
    expected = [dt.datetime(1969, 12, 31, 23, 59), parse_timestamp("03-13 02:30")]
    assert [minute for (minute,) in collect_sorted(positions_df, "seen_at")] == expected


def test_registration_write_is_not_blocked_by_deduplication(
    spark, tmp_path, monkeypatch
):
    write_started = threading.Event()

    def signal_and_write(df, path):
        write_started.set()
        write_mart(df, path)

    def count_after_write_starts(events_df, zones):
        assert write_started.wait(30)
        return daily_counts(events_df, zones)

    monkeypatch.setattr(summaries, "write_mart", signal_and_write)
    monkeypatch.setattr(summaries, "daily_counts", count_after_write_starts)
    mart_path = f"{tmp_path}/mart"
    summaries.rebuild_zones(
        make_event_df(spark, [message(1)] * 2), make_zone_index(spark), mart_path
    )
    assert collect_sorted(
        spark.read.parquet(mart_path), "week_message", "week_user"
    ) == [(1, 1)]


def test_prunes_message_text_from_timestamp_typed_partitions(spark, tmp_path):
    lake = f"{tmp_path}/lake"
    marts_dir = f"{tmp_path}/marts"
    typed_payload = col("event")
    for name in TIME_FIELDS:
        typed_payload = typed_payload.withField(
            name, expr(f"timestamp(event.{name} || 'Z')")
        )
    april_events = [
        message(1, "04-02 10:00", message_ts="2022-04-02 08:00:00"),
        message(1, "04-02", PERTH, datetime=None, message_ts="2022-04-02 09:00:00.5"),
    ]
    write_event_lake(
        make_event_df(spark, april_events).withColumn("event", typed_payload), lake
    )
    write_event_lake(make_event_df(spark, [message(2, "05-02")]), lake, "append")
    with written_plans() as plans:
        publish.refresh_marts(
            spark, lake, write_city_csv(tmp_path / "cities.csv"), marts_dir
        )
    outputs_reading_text = [path for path, plan in plans if "message:string" in plan]
    assert outputs_reading_text == [f"{marts_dir}/zone_mart.summaries/days"]
    users_df = spark.read.parquet(f"{marts_dir}/user_mart")
    assert collect_sorted(users_df, "user_id", "travel_count", "local_time") == [
        (1, 2, parse_timestamp("04-02 21:00")),
        (2, 1, parse_timestamp("05-02 10:00")),
    ]
    zones_df = spark.read.parquet(f"{marts_dir}/zone_mart").filter(
        "month = '2022-04-01'"
    )
    assert collect_sorted(zones_df, "zone_id", "month_user") == [(1, 0), (2, 1)]


def test_from_utc_ntz_matches_utc_string_cast(spark):
    inputs = [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59.999999",
        "2022-03-13 02:30:00.25",
    ]
    times_df = make_df(
        spark, zip([*inputs, "9999-12-31 23:59:59.999999", None]), "text STRING"
    )
    is_equal = from_utc_ntz(parse_time("text")).eqNullSafe(
        expr("timestamp(text || 'Z')")
    )
    assert collect_sorted(times_df.select(is_equal.alias("agrees"))) == [(True,)] * 5
