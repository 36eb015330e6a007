"""Test column expressions against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql.functions import count_distinct

from roamlake.functions import geo, times
from roamlake.functions.payload import digest
from roamlake.operators.proximity import with_distance_km
from tests.building import make_event_df, make_df, message


def evaluate_column(spark, column, values, schema: str) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return make_df(spark, rows, schema).select(column).toArrow().column(0).to_pylist()


def test_with_distance_km(spark):
    endpoints = [(0, 0), (1, 0), (0, 180), (None, 0), (91, 0)]
    df = make_df(
        spark,
        [(0, 0, *end) for end in endpoints],
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
    )
    rows = with_distance_km(df, *"abcd", digits=4).collect()
    assert [row.distance_km for row in rows] == [0, 111.1949, 20015.0868, None, None]


def test_antipodal_distance_is_half_circumference(spark):
    pairs = [(n / 7, 10.0, -n / 7, -170.0) for n in range(600)]
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    distances = evaluate_column(spark, geo.distance_km(*"abcd"), pairs, schema)
    assert distances == pytest.approx([geo.MAX_EARTH_DISTANCE_KM] * 600)


def test_is_valid_position_accepts_bounds_and_rejects_nan(spark):
    positions = [
        (90, -180),
        (0, 0),
        (90.01, 0),
        (0, math.nan),
        (-math.inf, 0),
        (None, 0),
    ]
    is_valid = evaluate_column(
        spark, geo.is_valid_position(), positions, "lat DOUBLE, lon DOUBLE"
    )
    assert list(map(bool, is_valid)) == [True, True, False, False, False, False]


def test_parse_degrees_accepts_only_plain_decimals(spark):
    inputs = [
        "-31,25",
        " -31.25 ",
        "7",
        "1e1",
        "+1",
        ".5",
        "1,",
        "1,2,3",
        "NaN",
        "1\n",
        "",
        None,
    ]
    parsed = evaluate_column(spark, geo.parse_degrees("text"), inputs, "text STRING")
    assert parsed == [-31.25, -31.25, 7.0] + [None] * 9


def test_parse_time_accepts_only_complete_valid_timestamps(spark):
    valid = [
        "2022-03-13 02:30:00",
        "2024-02-29 23:59:59.500",
        "0001-01-01 00:00:00.000001",
    ]
    # Synthetic malformed timestamps.
    invalid = [
        "2022-04-31 10:00:00",
        "2022-04-01 24:00:00",
        "2022-04-01 23:59:60",
        "0000-01-01 00:00:00",
        "2022-04-01 10:00:00.",
        "2022-04-01 10:00:00Z",
        " 2022-04-01 10:00:00",
        "2022-4-1 10:00:00",
        None,
    ]
    parsed = evaluate_column(
        spark, times.parse_time("text"), valid + invalid, "text STRING"
    )
    assert parsed == [*map(dt.datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_floor_time_rounds_down_pre_epoch_timestamps(spark):
    value = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999)
    floored = evaluate_column(
        spark, times.floor_time("t", "MINUTE"), [value], "t TIMESTAMP_NTZ"
    )
    assert floored == [dt.datetime(1969, 12, 31, 23, 59)]


def test_local_time_applies_dst_and_defaults_to_brisbane(spark):
    cities = ["Sydney", "Brisbane", "Darwin", "Perth", "Bunbury", "perth"]
    rows = [(city, dt.datetime(2024, 10, 5, 16)) for city in cities]
    local_times_df = (
        make_df(spark, rows, "city STRING, t TIMESTAMP_NTZ")
        .withColumn("tz", times.city_time_zone("city"))
        .select(times.time_of_day(times.to_local_time("t", "tz")))
    )
    expected = ["03:00:00", "02:00:00", "01:30:00", "00:00:00", "02:00:00", "02:00:00"]
    assert [row[0] for row in local_times_df.collect()] == expected


def test_digest_is_unique_per_distinct_payload(spark):
    long_text = "x" * 70_000
    payloads = [
        None,
        {},
        {"message": ""},
        {"user": ""},
        {"message_from": 1},
        {"message_to": 1},
        {"user": 'a","message":"b'},
        {"user": "a", "message": "b"},
        {"message": long_text + "a"},
        {"message": long_text + "b"},
    ]
    events_df = make_event_df(
        spark, [{**message(1), "event": payload} for payload in payloads * 2]
    )
    assert events_df.agg(count_distinct(digest("event"))).first()[0] == len(payloads)
