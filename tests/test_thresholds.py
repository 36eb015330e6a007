"""Tests for report thresholds and timestamp ties, using small inputs and hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest

from roamlake.mobility import habits, journeys, points
from roamlake.mobility.track import city_track
from roamlake.operators.events import dedupe_events
from roamlake.places import activity
from roamlake.social import matching, nearby, ties
from tests.building import (
    BUNBURY,
    NULL_POSITION,
    PERTH,
    SYDNEY,
    day,
    make_event_df,
    haversine_km,
    message,
    parse_timestamp,
    north_of,
    make_subscription,
    make_zone_index,
)
from tests.comparing import assert_same_rows, collect_sorted


@pytest.fixture
def zoned(spark):
    return lambda *events: (make_event_df(spark, events), make_zone_index(spark))


def test_dedupe_prefers_delivery_with_position_over_earlier_one(spark):
    deliveries = [
        message(1, "05-01", NULL_POSITION),
        *[message(1, "05-01", PERTH, "05-03")] * 2,
    ]
    deduped_df = dedupe_events(
        make_event_df(spark, [*deliveries, message(1, "05-01", SYDNEY, "05-03")])
    )
    assert collect_sorted(deduped_df, "date", "lon", "deliveries") == [
        (day("05-03"), 116, 4)
    ]


def test_flows_and_routes(zoned):
    user1_stops = zip(
        ("05-01 23:50", "05-02 00:00", "05-09 00:00"), (SYDNEY, PERTH, SYDNEY)
    )
    user2_stops = zip(
        ("05-02 00:00", "05-02 00:21", "05-03 00:21"), (SYDNEY, PERTH, SYDNEY)
    )
    track = city_track(
        *zoned(
            *(message(1, *s) for s in user1_stops),
            *(message(2, *s) for s in user2_stops),
        )
    )
    assert collect_sorted(journeys.city_flows(track)) == [
        (day("05-02"), 1, 2, 2, 2, 15.5),
        (day("05-02"), 2, 1, 1, 1, 1440),
        (day("05-09"), 2, 1, 1, 1, 7 * 1440),
    ]
    assert collect_sorted(journeys.frequent_routes(track)) == [("1>2>1", 3, 2, 2)]


def test_stay_of_exactly_27_days_is_trip_not_home_move(zoned):
    stops = [("03-01", SYDNEY), ("03-29", PERTH)]
    events, zones = zoned(
        *(message(1, *stop) for stop in [*stops, ("04-25 23:59", SYDNEY)]),
        *(message(2, *stop) for stop in [*stops, ("04-26 00:00", PERTH)]),
    )
    track = city_track(events, zones)
    assert collect_sorted(journeys.home_moves(track)) == [
        (2, parse_timestamp("03-29"), 1, 2, 28, 28)
    ]
    expected_trip = (
        1,
        parse_timestamp("03-29"),
        parse_timestamp("04-25 23:59"),
        1,
        haversine_km(SYDNEY, PERTH),
    )
    assert_same_rows(
        collect_sorted(journeys.trips_from_home(track, zones)), [expected_trip]
    )


def test_city_population_counts_inactive_sender_for_27_more_days(zoned):
    track = city_track(*zoned(message(1, "03-02 23:59")))
    population_df = journeys.daily_city_population(track, day("03-01"), day("05-24"))
    assert collect_sorted(population_df) == [
        (day("03-02") + dt.timedelta(n), 1, 0, 0, 1) for n in range(28)
    ]


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(spark):
    hops = {
        1: ("10:00", 99.9),
        2: ("10:00", 100.1),
        3: ("11:00", 999.9),
        4: ("11:00", 1000.1),
    }
    events = [message(user, "05-02 10:00") for user in hops]
    events += [
        message(user, f"05-02 {time}", north_of(SYDNEY, km))
        for user, (time, km) in hops.items()
    ]
    flagged_df = points.impossible_travel(make_event_df(spark, events))
    assert_same_rows(
        collect_sorted(flagged_df, "user_id", "speed_kmh"), [(2, None), (4, 1000.1)]
    )


def test_position_is_forward_filled_for_exactly_24_hours(zoned):
    null_position_events = (
        message(1, time, NULL_POSITION)
        for time in ("05-01", "05-02", "05-02 00:00:00.000001")
    )
    inputs = zoned(
        message(1, "05-01"), message(1, "05-01", BUNBURY), *null_position_events
    )
    filled_rows = collect_sorted(
        points.fill_missing_positions(*inputs), "event_time", "zone_id"
    )
    assert [zone_id for _, zone_id in filled_rows] == [3, 3, None]


def test_active_users_expire_at_each_rolling_window_boundary(zoned):
    counts = collect_sorted(
        activity.zone_active_users(*zoned(message(1, "03-01"), message(2, "03-29")))
    )
    expected = [(1, 1, 1), *[(0, 1, 1)] * 6, *[(0, 0, 1)] * 20, (0, 0, 0), (1, 1, 1)]
    assert [row[2:] for row in counts] == expected


def test_spike_requires_z_score_above_three(zoned):
    baseline_counts = [1] * 13 + [2] + [3] * 13
    events = [
        message(1, f"03-{n:02d}", position)
        for position, last_day_count in ((SYDNEY, 5), (PERTH, 6))
        for n, count in enumerate([*baseline_counts, last_day_count], start=1)
        for _ in range(count)
    ]
    expected = [(1, day("03-28"), 5, 2.0, 1.0, 3.0, False)]
    expected += [(2, day("03-28"), 6, 2.0, 1.0, 4.0, True)]
    assert_same_rows(
        collect_sorted(activity.zone_activity_spikes(*zoned(*events))), expected
    )


def test_retention_starts_weeks_on_monday_and_counts_activity_in_any_zone(zoned):
    inputs = zoned(message(1, "05-01"), message(2, "04-25"), message(1, "05-02", PERTH))
    assert collect_sorted(activity.zone_retention_cohorts(*inputs)) == [
        (1, day("04-25"), 0, 2, 2, 1.0),
        (1, day("04-25"), 1, 2, 1, 0.5),
    ]


def test_recipient_zone_lookup_includes_event_with_same_timestamp(zoned):
    sent_messages = (
        message(1, time, to=2) for time in ("05-01 23:59:59.999999", "05-02")
    )
    flows = activity.zone_message_flows(
        *zoned(*sent_messages, message(2, "05-02", PERTH))
    )
    expected = [(1, 2, 1, 1, haversine_km(SYDNEY, PERTH)), (1, None, 1, 1, None)]
    assert_same_rows(collect_sorted(flows), expected)


def test_friend_suggestion_ranking_and_backtest(spark):
    offsets_km = {1: 0, 9: 0.6, 10: -0.6, 5: 0.9}
    subscriptions = [
        make_subscription(user, 7, "04-24", north_of(SYDNEY, km))
        for user, km in offsets_km.items()
    ]
    subscriptions += [
        make_subscription(1, 8, "04-24"),
        make_subscription(5, 8, "04-24", PERTH),
    ]
    ranked_df = matching.ranked_friend_suggestions(make_event_df(spark, subscriptions))
    expected = [("1", 1, "5", 2, 900), ("1", 2, "10", 1, 600), ("1", 3, "9", 1, 600)]
    assert collect_sorted(ranked_df)[:3] == expected
    events = make_event_df(
        spark, [*subscriptions, message(5, "04-24", to=1), message(9, "04-25", to=1)]
    )
    backtest_df = matching.recommendation_backtest(
        events, make_zone_index(spark), day("04-25")
    )
    assert collect_sorted(backtest_df) == [(1, 1, 1, 0, 0.0), (1, 2, 2, 1, 0.5)]


def test_encounters_include_events_exactly_ten_minutes_apart(spark):
    events = [
        message(1, "05-01 23:55"),
        message(2, "05-02 00:05", north_of(SYDNEY, 0.0999), to=1),
        message(3, "05-01 23:44:59.999999"),
        message(4, "05-01 23:55", north_of(SYDNEY, -0.1001)),
    ]
    expected = [
        (
            1,
            2,
            parse_timestamp("05-01 23:55"),
            parse_timestamp("05-01 23:55"),
            1,
            0.0999,
            True,
        )
    ]
    assert_same_rows(
        collect_sorted(nearby.user_encounters(make_event_df(spark, events))), expected
    )


def test_reply_times_include_eight_day_and_zero_delays(spark):
    events = [
        message(2, "05-01", to=1),
        message(1, "05-09", to=2),
        message(2, "05-09", to=1),
    ]
    replies = collect_sorted(ties.reply_times(make_event_df(spark, events)))
    assert replies == [(1, 1, 8 * 1440, 8 * 1440), (2, 1, 0, 0)]


def test_commute_is_inferred_from_one_evening_and_one_morning_event(zoned):
    # On this Monday, Sydney is ten hours ahead of UTC.
    commuter_events = [
        message(1, "05-02 10:00"),
        message(1, "05-01 23:00", (-29.5, 150.0)),
    ]
    too_early_events = [message(2, "05-02 09:59"), message(2, "05-01 23:00")]
    commutes = habits.user_commutes(*zoned(*commuter_events, *too_early_events))
    expected = [(1, 1, 1, haversine_km(SYDNEY, (-29.5, 150)))]
    assert_same_rows(
        collect_sorted(commutes, "user_id", "home_days", "work_days", "commute_km"),
        expected,
    )
