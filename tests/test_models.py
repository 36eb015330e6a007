"""Test the models against simple baselines on holdout data and on degenerate inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from roamlake.definitions import build_definition_sql, with_definitions
from roamlake.models import channels as channel_model
from roamlake.models import queries
from roamlake.models.forecast import forecast_zone_activity
from roamlake.models.spoofing import (
    SIGNALS,
    detect_spoofed_accounts,
    exclude_suspect_events,
)
from tests import brute_force
from tests.building import (
    PERTH,
    SYDNEY,
    make_event_df,
    make_df,
    message,
    parse_timestamp,
    north_of,
    make_subscription,
    write_tables,
    make_zone_index,
)
from tests.comparing import assert_same_rows, collect_sorted, query_rows

TRAINING_EVENTS_SQL = "SELECT * FROM geo_events WHERE date < DATE '2022-04-25'"
HOLDOUT_RANGE_SQL = "BETWEEN DATE '2022-04-25' AND DATE '2022-05-21'"


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    positive = np.array(labels, dtype=bool)
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def channels_by_user(tables: str, events_sql: str) -> dict[str, set[int]]:
    sql = "SELECT subscriber, list(channel_id) FROM channel_members GROUP BY subscriber"
    return {
        user: set(ids)
        for user, ids in query_rows(tables, with_definitions(sql, events_sql))
    }


def query_churn_data(tables: str) -> list[tuple]:
    return query_rows(
        tables,
        "SELECT event.message_from AS user_id,"
        " DATE '2022-04-25' - max(date) FILTER (date < DATE '2022-04-25') AS silent,"
        f" NOT bool_or(date {HOLDOUT_RANGE_SQL}) FROM geo_events"
        " WHERE user_id IS NOT NULL GROUP BY 1 HAVING silent IS NOT NULL ORDER BY 1",
    )


def test_churn_scores_every_sender_before_cutoff(spark, tables):
    rows = collect_sorted(queries.predict_user_churn(spark, tables))
    assert [row[:2] for row in rows] == [
        expected[:2] for expected in query_churn_data(tables)
    ]
    assert all(0 <= row[2] <= 1 for row in rows)


def test_churn_beats_recency_and_base_rate_baselines(spark, large_tables):
    _, days_inactive, churned = zip(*query_churn_data(large_tables))
    scores = [
        row[2]
        for row in collect_sorted(queries.predict_user_churn(spark, large_tables))
    ]
    assert area_under_curve(scores, churned) >= area_under_curve(days_inactive, churned)
    assert np.mean((np.array(scores) - churned) ** 2) < np.var(churned)


def test_new_contacts_covers_every_recommended_pair(spark, tables):
    rows = collect_sorted(queries.predict_new_contacts(spark, tables))
    pairs = query_rows(
        tables, build_definition_sql("recommended_pairs", TRAINING_EVENTS_SQL)
    )
    assert [row[:2] for row in rows] == sorted(pair[:2] for pair in pairs)
    assert all(0 <= row[2] <= 1 for row in rows)


def test_new_contacts_auc_is_comparable_to_common_contacts_baseline(
    spark, large_tables
):
    contacts = defaultdict(set)
    for user, contact, _ in query_rows(
        large_tables, build_definition_sql("subscriber_contacts", TRAINING_EVENTS_SQL)
    ):
        contacts[user].add(contact)
    holdout_sql = f"SELECT user_left, user_right FROM subscriber_contacts WHERE first_date {HOLDOUT_RANGE_SQL}"
    holdout_pairs = set(query_rows(large_tables, with_definitions(holdout_sql)))
    rows = collect_sorted(queries.predict_new_contacts(spark, large_tables))
    labels = [row[:2] in holdout_pairs for row in rows]
    baseline_auc = area_under_curve(
        [len(contacts[a] & contacts[b]) for a, b, _ in rows], labels
    )
    assert area_under_curve([row[2] for row in rows], labels) >= baseline_auc - 0.03


def test_channel_recommendations_are_complete_ranked_and_exclude_subscriptions(
    spark, tables
):
    subscriptions = channels_by_user(tables, TRAINING_EVENTS_SQL)
    all_channels = set().union(*subscriptions.values())
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted(queries.recommend_channels(spark, tables)):
        recommendations[user].append(entry)
    assert set(recommendations) == {
        user for user in subscriptions if subscriptions[user] != all_channels
    }
    for user, entries in recommendations.items():
        ranks, channels, scores = zip(*entries)
        assert ranks == tuple(
            range(1, 1 + min(10, len(all_channels - subscriptions[user])))
        )
        assert len(set(channels) & all_channels - subscriptions[user]) == len(channels)
        assert list(scores) == sorted(scores, reverse=True)


def test_channel_recommendations_beat_popularity_baseline(spark, large_tables):
    train_channels = channels_by_user(large_tables, TRAINING_EVENTS_SQL)
    final_channels = channels_by_user(large_tables, "SELECT * FROM geo_events")
    subscriber_counts = Counter(
        channel for channels in train_channels.values() for channel in channels
    )
    popular = sorted(
        subscriber_counts, key=lambda channel: (-subscriber_counts[channel], channel)
    )
    baseline_hits = sum(
        not final_channels[user].isdisjoint(
            islice((c for c in popular if c not in subscribed), 10)
        )
        for user, subscribed in train_channels.items()
    )
    recommendations = collect_sorted(
        queries.recommend_channels(spark, large_tables), "subscriber", "channel_id"
    )
    assert (
        len(
            {
                user
                for user, channel in recommendations
                if channel in final_channels[user]
            }
        )
        > baseline_hits
    )


def test_channel_recommendations_match_brute_force_with_small_initial_depth(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(channel_model, "FIRST_DEPTH", 3)
    rng = random.Random(7)
    subscriptions = {
        str(user): {int(60 * rng.random() ** 2) for _ in range(1 + user % 6)}
        for user in range(300)
    }
    rows = [
        (user, channel)
        for user, subscribed in subscriptions.items()
        for channel in subscribed
    ]
    members = make_df(spark, rows, "subscriber STRING, channel_id BIGINT")
    channel_model.train_channel_model(members, str(tmp_path))
    related = collect_sorted(spark.read.parquet(f"{tmp_path}/related"))
    ranks = dict(
        collect_sorted(spark.read.parquet(f"{tmp_path}/popular"), "channel_id", "rank")
    )
    expected = []
    for user, subscribed in sorted(subscriptions.items()):
        fallbacks = {
            channel: rank
            for channel, rank in ranks.items()
            if rank <= len(subscribed) + 3
        }
        scores = Counter(dict.fromkeys(fallbacks, 0))
        for channel, candidate, weight in related:
            if channel in subscribed:
                scores[candidate] += weight
        ranked = sorted(
            set(scores) - subscribed,
            key=lambda c: (-scores[c], fallbacks.get(c, len(ranks) + 1), c),
        )
        expected += [
            (user, rank, c, scores[c] / 10**9) for rank, c in enumerate(ranked[:3], 1)
        ]
    assert (
        collect_sorted(channel_model.suggest_channels(members, str(tmp_path), 3))
        == expected
    )


def test_channel_recommendations_limit_join_fanout_for_hot_channel(
    spark, monkeypatch, tmp_path
):
    channel_expr = "explode(array(-1, id DIV 2)) AS channel_id"
    members = spark.range(1000).selectExpr("string(id) AS subscriber", channel_expr)
    channel_model.train_channel_model(members, str(tmp_path))
    pair_dfs, pair_up = [], channel_model.pair_up

    def pair_up_spy(*args):
        pair_dfs.append(pair_up(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(channel_model, "pair_up", pair_up_spy)
    recommendations = channel_model.suggest_channels(members, str(tmp_path), 10)
    assert collect_sorted(recommendations.where("subscriber = '0'"), "channel_id") == [
        (n,) for n in range(1, 11)
    ]
    assert sum(pairs.count() for pairs in pair_dfs) < 50 * 1000


def test_next_city_differs_from_current_city(spark, tables):
    latest_zone_sql = (
        "SELECT user_id, arg_max(zone_id, seen_at) FROM user_minute_zone"
        " WHERE seen_at < DATE '2022-04-25' GROUP BY 1 ORDER BY 1"
    )
    zone_ids = {zone[0] for zone in query_rows(tables, build_definition_sql("zones"))}
    rows = collect_sorted(queries.predict_next_city(spark, tables))
    assert [row[:2] for row in rows] == query_rows(
        tables, with_definitions(latest_zone_sql)
    )
    assert all(
        next_zone in zone_ids - {zone} and 0 <= prob <= 1
        for _, zone, next_zone, prob in rows
    )


def test_next_city_beats_most_common_destination_baseline(spark, large_tables):
    destinations = defaultdict(list)
    actual_next_zone = {}
    for user, time, zone, origin in sorted(
        query_rows(large_tables, build_definition_sql("city_arrivals"))
    ):
        if time < parse_timestamp("04-25"):
            destinations[origin].append(zone)
        else:
            actual_next_zone.setdefault(user, zone)
    baseline = {
        origin: brute_force.majority_vote(zones)[0]
        for origin, zones in destinations.items()
    }
    rows = collect_sorted(queries.predict_next_city(spark, large_tables))
    hits = sum(
        actual_next_zone.get(user) == next_zone for user, _, next_zone, _ in rows
    )
    assert hits > sum(
        actual_next_zone.get(user) == baseline[current_zone]
        for user, current_zone, _, _ in rows
    )


@pytest.mark.parametrize(("city_count", "expected"), [(1, None), (2, 2)])
def test_next_city_without_travel_history(spark, tmp_path, city_count, expected):
    cities = [(1, "Sydney", "-30", "150"), (2, "Perth", "-30", "116")][:city_count]
    tables = write_tables(tmp_path, [message(5, "04-01")], cities=cities)
    assert collect_sorted(queries.predict_next_city(spark, tables), "next_zone") == [
        (expected,)
    ]


def test_next_city_learns_from_three_days_of_history(spark, tmp_path):
    locations = [(-30.0, 150.0), (-30.0, 116.0), (-35.0, 116.0)]
    trips = [
        (user, locations[user % 3], locations[(user + 1 + user % 2) % 3])
        for user in range(12)
    ]
    events = [
        message(user, f"04-2{n}", destination if n == 2 else home)
        for user, home, destination in trips
        for n in (1, 2, 3)
    ]
    rows = collect_sorted(
        queries.predict_next_city(spark, write_tables(tmp_path, events))
    )
    assert [row[2] for row in rows] == [
        locations.index(destination) + 1 for _, _, destination in trips
    ]
    assert all(row[3] > 0.7 for row in rows)


def test_forecast_learns_growth_from_three_weeks(spark):
    days = [parse_timestamp("04-27") + dt.timedelta(offset) for offset in range(21)]
    events = [
        message(1, f"{d:%m-%d}")
        for n, d in enumerate(days)
        for _ in range(200 << n // 7)
    ]
    zones = make_zone_index(spark)
    forecast = forecast_zone_activity(
        make_event_df(spark, events), zones, queries.FORECAST_START
    )
    assert min(collect_sorted(forecast, "forecast"))[0] > 301


def test_forecast_covers_one_week_for_every_known_zone(spark, tables):
    counts_sql = "SELECT zone_id, date, count(*) FROM zoned_events GROUP BY ALL"
    daily_counts = Counter(
        {row[:2]: row[2] for row in query_rows(tables, with_definitions(counts_sql))}
    )
    forecast_dates = [
        queries.FORECAST_START + dt.timedelta(offset) for offset in range(7)
    ]
    rows = collect_sorted(queries.forecast_zone_activity(spark, tables))
    assert [
        (zone, date, actual, prev_week) for zone, date, _, actual, prev_week in rows
    ] == [
        (
            zone,
            date,
            daily_counts[zone, date],
            daily_counts[zone, date - dt.timedelta(7)],
        )
        for zone in sorted(
            {zone for zone, date in daily_counts if date < forecast_dates[0]}
        )
        for date in forecast_dates
    ]
    assert all(0 <= row[2] < math.inf for row in rows)


@pytest.mark.parametrize(
    ("active_days", "expected"), [(range(78), 2), ([0], 0), ([0, 70], 0)]
)
def test_forecast_for_constant_or_inactive_zone(spark, active_days, expected):
    days = [parse_timestamp("03-01") + dt.timedelta(offset) for offset in active_days]
    events = make_event_df(spark, [message(1, f"{day:%m-%d}") for day in days] * 2)
    forecast = forecast_zone_activity(
        events, make_zone_index(spark), queries.FORECAST_START
    )
    assert (
        collect_sorted(forecast, "forecast")
        == [(pytest.approx(expected, abs=0.01),)] * 7
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    rows = collect_sorted(queries.forecast_zone_activity(spark, large_tables))
    assert sum(abs(row[2] - row[3]) for row in rows) < sum(
        abs(row[4] - row[3]) for row in rows
    )


@pytest.mark.parametrize(
    ("query", "cutoff", "columns"),
    [
        (queries.predict_user_churn, queries.CUTOFF, "*"),
        (queries.predict_new_contacts, queries.CUTOFF, "*"),
        (queries.recommend_channels, queries.CUTOFF, "*"),
        (queries.forecast_zone_activity, queries.FORECAST_START, "forecast"),
    ],
)
def test_no_data_leakage_from_future_events(
    spark, sample_tables, tmp_path, query, cutoff, columns
):
    events = pq.read_table(f"{sample_tables}/geo_events.parquet").to_pylist()
    cities = query_rows(sample_tables, "SELECT * FROM cities")
    train_tables = write_tables(
        tmp_path, [row for row in events if row["date"] < cutoff], cities=cities
    )
    with_future = query(spark, sample_tables)
    without_future = query(spark, train_tables)
    assert_same_rows(
        collect_sorted(with_future, columns), collect_sorted(without_future, columns)
    )


def test_segment_profiles_match_reference_sql(spark, tables):
    profiles_sql = (
        "SELECT user_id, count(*) FILTER (from_zone IS DISTINCT FROM zone_id),"
        " count(DISTINCT zone_id), count(DISTINCT seen_at::DATE),"
        " list_max(map_values(histogram(zone_id))) / count(*) FROM track_steps GROUP BY user_id"
    )
    rows = collect_sorted(queries.segment_travellers(spark, tables))
    assert_same_rows(
        [row[:5] for row in rows], query_rows(tables, with_definitions(profiles_sql))
    )
    assert {row[5] for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})


def test_identical_profiles_share_one_segment(spark, tmp_path):
    tables = write_tables(tmp_path, [message(user) for user in range(3)])
    assert (
        collect_sorted(queries.segment_travellers(spark, tables), "segment")
        == [(0,)] * 3
    )


def test_segment_inertia_is_close_to_best_of_ten_kmeans_fits(spark, large_tables):
    rows = np.array(
        [
            row[1:]
            for row in collect_sorted(queries.segment_travellers(spark, large_tables))
        ]
    )
    features = np.column_stack([np.log(rows[:, :3]), rows[:, 3]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return (
            (features - compute_centroids(labels)[np.unique_inverse(labels)[1]]) ** 2
        ).sum()

    def fit_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(
            np.unique(features, axis=0), 5, replace=False
        )
        for _ in range(100):
            labels = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            centroids = compute_centroids(labels)
        return labels

    assert compute_inertia(rows[:, 4]) <= 1.15 * min(
        compute_inertia(fit_kmeans(seed)) for seed in range(10)
    )


def test_spoof_scores_cover_every_sender(spark, tables):
    senders_sql = "SELECT DISTINCT sender_id FROM typed_events WHERE sender_id IS NOT NULL ORDER BY 1"
    rows = collect_sorted(
        queries.detect_spoofed_accounts(spark, tables), "user_id", "score", *SIGNALS
    )
    assert [row[:1] for row in rows] == query_rows(
        tables, with_definitions(senders_sql)
    )
    assert all(0 <= value <= 1 for row in rows for value in row[1:])


def test_each_synthetic_bot_is_detected_by_matching_signal(spark):
    rng = random.Random(5)
    start = parse_timestamp("05-02 08:00")
    home = north_of(SYDNEY, 3)
    remote = north_of(PERTH, 3)

    def make_messages(
        user: int, minute_offsets, locations=(home,), recipients=(None,)
    ) -> list[dict]:
        times = sorted(
            start + dt.timedelta(minutes=offset) for offset in minute_offsets
        )
        return [
            message(
                user,
                f"{time:%m-%d %T}",
                rng.choice(locations),
                to=rng.choice(recipients),
            )
            for time in times
        ]

    def sample_daytime_offsets(count: int, days: int = 10) -> list[float]:
        return [1440 * rng.randrange(days) + rng.uniform(0, 600) for _ in range(count)]

    bots = {
        "never_sleeps": make_messages(1, [rng.uniform(0, 14400) for _ in range(800)]),
        "floods": make_messages(2, sample_daytime_offsets(2000, days=2)),
        "clockwork": make_messages(3, range(0, 14400, 180)),
        "teleports": make_messages(
            4, sample_daytime_offsets(200), locations=(home, remote)
        ),
        "pinned_to_centres": make_messages(
            5, sample_daytime_offsets(60), locations=(SYDNEY,)
        ),
        "cold_calls": make_messages(
            6, sample_daytime_offsets(300), recipients=range(1000, 2000)
        ),
    }
    human_events = [
        row
        for user in range(10, 30)
        for row in make_messages(user, sample_daytime_offsets(40), recipients=(11, 12))
    ]
    bot_events = [row for rows in bots.values() for row in rows] + [
        make_subscription(3, 1)
    ]
    events = make_event_df(spark, human_events + bot_events)
    predictions = detect_spoofed_accounts(events, make_zone_index(spark))
    suspects = predictions.where("is_suspect").orderBy("user_id").collect()
    assert [max(SIGNALS, key=suspect.__getitem__) for suspect in suspects] == list(bots)
    assert exclude_suspect_events(events, predictions).count() == len(human_events)


def test_most_active_sender_is_flagged_and_suspect_rate_is_low(spark, large_tables):
    predictions = queries.detect_spoofed_accounts(spark, large_tables)
    rows = collect_sorted(predictions, "events", "is_suspect")
    assert rows[-1][1]
    assert sum(is_suspect for _, is_suspect in rows) < 0.01 * len(rows)
