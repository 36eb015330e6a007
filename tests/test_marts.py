"""Test mart business rules at their boundaries against hand-computed results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.functions import expr, raise_error, when

from roamlake.functions.payload import digest
from roamlake.marts.friends import friend_mart
from roamlake.marts.users import user_mart
from roamlake.marts.zones import zone_mart
from tests.building import (
    BUNBURY,
    NULL_POSITION,
    PERTH,
    SYDNEY,
    day,
    make_event_df,
    message,
    parse_timestamp,
    north_of,
    make_reaction,
    make_subscription,
    make_zone_index,
)
from tests.comparing import collect_sorted


def build_mart_rows(spark, mart_fn, events, *columns, **options) -> list[tuple]:
    return collect_sorted(
        mart_fn(make_event_df(spark, events), make_zone_index(spark), **options),
        *columns,
    )


def test_home_city_requires_stay_longer_than_27_calendar_days(spark):
    events = [message(1, "01-01"), message(1, "01-28 23:59")]
    events += [message(2, "01-01 23:59"), message(2, "01-29 00:01")]
    assert build_mart_rows(spark, user_mart, events, "user_id", "home_city") == [
        (1, None),
        (2, "Sydney"),
    ]


def test_home_city_is_latest_long_stay_and_return_visits_count_as_travel(spark):
    visits = [
        ("01-01", SYDNEY),
        ("03-01", PERTH),
        ("04-01", SYDNEY),
        ("04-02 01:02:59", SYDNEY),
    ]
    assert build_mart_rows(
        spark, user_mart, [message(1, *visit) for visit in visits]
    ) == [
        (
            1,
            "Sydney",
            "Perth",
            3,
            ["Sydney", "Perth", "Sydney"],
            parse_timestamp("04-02 12:02"),
        )
    ]


def test_user_mart_options(spark):
    events = [message(1, "01-01", SYDNEY), message(1, "01-05", BUNBURY)]
    options = {"newest_first": True, "home_after_days": 3}
    rows = build_mart_rows(
        spark, user_mart, events, "home_city", "travel_array", **options
    )
    assert rows == [("Sydney", ["Bunbury", "Sydney"])]


def test_city_per_minute_uses_position_closest_to_zone_centre(spark):
    events = [
        message(1, "05-02 10:00:50", north_of(SYDNEY, 2)),
        message(1, "05-02 10:00:10", north_of(PERTH, 1)),
        message(2, "05-02 10:00:10", north_of(SYDNEY, 1.004)),
        message(2, "05-02 10:00:50", north_of(PERTH, 1.001)),
    ]
    assert build_mart_rows(spark, user_mart, events, "user_id", "act_city") == [
        (1, "Perth"),
        (2, "Sydney"),
    ]


def test_falls_back_to_message_ts_for_null_but_not_malformed_datetime(spark):
    fallback = {"message_ts": "2022-05-02 10:00:00"}
    events = [
        message(1, datetime=None, **fallback),
        message(2, datetime="n/a", **fallback),
    ]
    events += [message(3, datetime=None), message(4, "05-02", NULL_POSITION)]
    assert build_mart_rows(spark, user_mart, events, "user_id") == [(1,)]


def test_week_spanning_two_months_reports_totals_in_both(spark):
    events = [message(1, "04-30"), message(1, "05-01"), message(1, "05-01")]
    assert build_mart_rows(spark, zone_mart, events) == [
        (day("04-01"), day("04-25"), 1, 2, 0, 0, 1, 1, 0, 0, 1),
        (day("05-01"), day("04-25"), 1, 2, 0, 0, 1, 1, 0, 0, 0),
    ]


def test_deduplication_by_shared_or_null_message_id_is_opt_in(spark):
    events = [
        message(1, message_id=5),
        make_reaction(5),
        make_subscription(1, 1),
        make_subscription(2, 1),
    ]
    columns = ("week_message", "week_reaction", "week_subscription")
    assert build_mart_rows(spark, zone_mart, events, *columns) == [(1, 1, 2)]
    assert build_mart_rows(
        spark, zone_mart, events, *columns, one_per_message_id=True
    ) == [(1, 0, 1)]


def test_registration_fan_out_across_zones_is_opt_in(spark):
    events = [message(1), message(2, "05-02", PERTH), message(3, "05-02", PERTH)]
    columns = ("zone_id", "week_user")
    assert build_mart_rows(spark, zone_mart, events, *columns) == [(1, 1), (2, 2)]
    fanned_out = build_mart_rows(
        spark, zone_mart, events, *columns, registrations_by_zone=False
    )
    assert fanned_out == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_friend_pairs_use_exclusive_distance_limit_and_lexicographic_order(spark):
    events = [
        make_subscription(9, 1),
        make_subscription(10, 1, "03-01", north_of(SYDNEY, 0.999)),
    ]
    events += [
        make_subscription(1, 2),
        make_subscription(2, 2, "05-02", north_of(SYDNEY, 1.001)),
    ]
    events += [
        make_subscription(n, 3, "05-02", (0, lon))
        for n, lon in [(3, 179.999), (4, -179.999)]
    ]
    columns = ("user_left", "user_right")
    assert build_mart_rows(spark, friend_mart, events, *columns) == [
        ("10", "9"),
        ("3", "4"),
    ]
    assert build_mart_rows(spark, friend_mart, events, *columns, max_km=0.5) == [
        ("3", "4")
    ]


def test_friend_pairs_are_deduplicated_by_default(spark):
    events = [make_subscription(user, channel) for user in (1, 2) for channel in (1, 2)]
    assert len(build_mart_rows(spark, friend_mart, events)) == 1
    assert len(build_mart_rows(spark, friend_mart, events, distinct_pairs=False)) == 2


def test_message_with_null_position_counts_as_contact_by_default(spark):
    events = [
        make_subscription(1, 1),
        make_subscription(2, 1),
        message(2, "05-02", NULL_POSITION, to=1),
    ]
    assert build_mart_rows(spark, friend_mart, events) == []
    assert (
        len(build_mart_rows(spark, friend_mart, events, located_contacts_only=True))
        == 1
    )


def test_friend_mart_includes_run_date_and_left_user_local_time(spark):
    events = [make_subscription(user, 1) for user in (1, 2, 3)] + [
        message(1, "05-02 00:00:07.9")
    ]
    columns = ("user_left", "processed_dttm", "local_time")
    run_date = dt.date(2030, 1, 2)
    rows = build_mart_rows(spark, friend_mart, events, *columns, run_date=run_date)
    assert rows[1:] == [("1", run_date, "10:00:07"), ("2", run_date, None)]
    [_, default_run_date, utc_time] = build_mart_rows(
        spark, friend_mart, events, *columns, localize=False
    )[0]
    assert (
        utc_time == "00:00:07" and abs((default_run_date - dt.date.today()).days) <= 1
    )


def test_zone_mart_hashes_only_duplicate_candidates(spark, monkeypatch):
    def guarded_digest(*columns):
        error_expr = raise_error("A single event was digested")
        return when(expr("event.message_from = 1"), digest(*columns)).otherwise(
            error_expr
        )

    monkeypatch.setattr("roamlake.operators.events.digest", guarded_digest)
    events = [message(1), message(1), message(1, message=""), message(2), message(3)]
    assert build_mart_rows(spark, zone_mart, events, "week_message") == [(4,)]
