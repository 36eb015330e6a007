"""Test that sketch estimates stay within their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from roamlake.definitions import with_definitions
from roamlake.sketches import audiences, queries, traffic
from roamlake.sketches.similarity import approx_similar_subscribers
from roamlake.tables import load_events
from tests.building import make_zone_index
from tests.comparing import assert_same_rows, collect_sorted, query_rows


def generate_messages(spark, count: int, sender_expr: str, lon_expr: str = "150D"):
    return spark.range(0, count, 1, 8).selectExpr(
        f"struct({sender_expr} AS message_from, id AS message_id, 0L AS subscription_channel) AS event",
        "'message' AS event_type",
        "-30D AS lat",
        f"{lon_expr} AS lon",
        "DATE '2022-05-02' + int(id & 3) AS date",
    )


def test_zone_users(spark, tables):
    exact = query_rows(
        tables,
        with_definitions(
            "SELECT zone_id, period, start, count(DISTINCT sender_id) FROM ("
            " SELECT *, unnest(['day', 'week', 'month']) AS period,"
            " unnest([date, week, month]) AS start FROM zoned_events WHERE sender_id IS NOT NULL"
            ") GROUP BY ALL ORDER BY ALL"
        ),
    )
    estimates = collect_sorted(queries.approx_zone_users(spark, tables))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_zone_overlap(spark, tables):
    senders_sql = (
        "SELECT zone_id, list(sender_id) FROM zoned_events WHERE sender_id IS NOT NULL"
    )
    zone_users = dict(
        query_rows(tables, with_definitions(f"{senders_sql} GROUP BY zone_id"))
    )
    estimates = collect_sorted(queries.approx_zone_overlap(spark, tables))
    assert [row[:2] for row in estimates] == sorted(
        (left, right) for left in zone_users for right in zone_users if left < right
    )
    for left, right, approx_union, approx_intersection in estimates:
        exact_union = len({*zone_users[left], *zone_users[right]})
        tolerance = max(2, 0.03 * exact_union)
        assert 0 <= approx_intersection <= approx_union
        assert abs(approx_union - exact_union) <= tolerance
        assert (
            abs(
                approx_intersection
                - len(set(zone_users[left]) & set(zone_users[right]))
            )
            <= tolerance
        )


def test_high_cardinality_estimates_from_overlapping_batches(spark, tmp_path):
    events = generate_messages(
        spark,
        600_000,
        "if(id < 300000, id, id - 100000)",
        "if(id < 300000, 150D, 116D)",
    )
    zones = make_zone_index(spark)
    daily_path = f"{tmp_path}/daily"
    for batch_filter in ("event.message_id < 400000", "event.message_id > 100000"):
        overlap = audiences.approx_zone_overlap(
            events.filter(batch_filter), zones, f"{tmp_path}/whole"
        )
        users = audiences.approx_zone_users(
            events.filter(batch_filter), zones, daily_path
        )
    [(_, _, approx_union, approx_intersection)] = collect_sorted(overlap)
    assert (approx_union, approx_intersection) == pytest.approx(
        (500_000, 100_000), abs=15_000
    )
    weekly_users = collect_sorted(users.filter("period = 'week'"), "users")
    assert weekly_users == [(pytest.approx(300_000, rel=0.05),)] * 2
    assert (
        spark.read.parquet(daily_path).agg(F.max(length("sketch"))).first()[0] < 20_000
    )


def test_distance_quantiles(spark, tables):
    distances_sql = "SELECT zone_id, month, list(distance_km ORDER BY distance_km) FROM zoned_events"
    exact = query_rows(
        tables, with_definitions(f"{distances_sql} GROUP BY ALL ORDER BY 1, 2")
    )
    estimates = collect_sorted(queries.approx_distance_quantiles(spark, tables))
    assert_same_rows(
        [(*row[:3], row[-1]) for row in estimates],
        [
            (zone, month, len(distances), distances[-1])
            for zone, month, distances in exact
        ],
    )
    for estimate, (_, _, distances) in zip(estimates, exact):
        for quantile, km in zip((0.5, 0.9, 0.99), estimate[3:6]):
            min_rank = max(1, math.floor((quantile - 0.005) * len(distances)))
            max_rank = min(
                len(distances), math.ceil((quantile + 0.005) * len(distances)) + 1
            )
            assert (
                distances[min_rank - 1] - 1e-9 <= km <= distances[max_rank - 1] + 1e-9
            )


def test_heavy_hitters(spark, tables):
    exact = query_rows(
        tables,
        with_definitions(
            "SELECT kind, id, count(*), (sum(count(*)) OVER (PARTITION BY kind))::BIGINT FROM ("
            " SELECT 'sender', sender_id FROM typed_events WHERE event_type = 'message'"
            " UNION ALL"
            " SELECT 'message', message_id FROM typed_events WHERE event_type = 'reaction'"
            " UNION ALL"
            " SELECT 'channel', channel_id FROM typed_events WHERE event_type = 'subscription'"
            ") keys(kind, id) WHERE id IS NOT NULL GROUP BY kind, id"
        ),
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(queries.approx_heavy_keys(spark, tables))
    }
    for kind, key_id, count, total in exact:
        if (kind, key_id) in estimates:
            assert count >= 0.001 * total
            assert estimates.pop((kind, key_id)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.002 * total
    assert not estimates


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(traffic, "SCAN_TASKS_PER_SKETCH", 3)
    sender_expr = "CASE WHEN pmod(id, 500) = 0 THEN -1 WHEN pmod(id, 1100) = 1 THEN -2 ELSE id END"
    actual = collect_sorted(
        traffic.approx_heavy_keys(generate_messages(spark, 1_000_000, sender_expr))
    )
    assert actual == [("sender", -1, pytest.approx(2000, abs=1000), 1_000_000)]


@pytest.mark.parametrize(
    ("min_jaccard", "min_channels"), [(0.3, 1), (0.7, 4), (1.0, 2)]
)
def test_similar_subscribers_with_custom_thresholds(
    spark, awkward_tables, min_jaccard, min_channels
):
    channels_sql = (
        "SELECT subscriber, list(channel_id) FROM channel_members GROUP BY subscriber"
    )
    user_channels = {
        user: set(channel_ids)
        for user, channel_ids in query_rows(
            awkward_tables, with_definitions(channels_sql)
        )
        if len(channel_ids) >= min_channels
    }
    pairs = [
        (
            left,
            right,
            len(left_set & right_set),
            len(left_set & right_set) / len(left_set | right_set),
        )
        for left, left_set in user_channels.items()
        for right, right_set in user_channels.items()
        if left < right
    ]
    events = load_events(spark, awkward_tables)
    actual = collect_sorted(
        approx_similar_subscribers(events, min_jaccard, min_channels)
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[3] >= min_jaccard])
