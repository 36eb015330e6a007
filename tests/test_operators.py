"""Test the generic operators against brute-force results and check their skew handling."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from roamlake.graph import paths
from roamlake.operators import joins, neighbours, timelines, zoning
from roamlake.operators.events import with_event_id
from roamlake.operators.neighbours import nearest_neighbours
from roamlake.operators.proximity import distance_join
from roamlake.operators.ranking import with_rank
from roamlake.operators.runs import find_consecutive_runs
from roamlake.social.nearby import user_encounters
from roamlake.tables import load_events
from tests import brute_force
from tests.building import (
    SYDNEY,
    make_event_df,
    make_df,
    haversine_km,
    message,
    parse_timestamp,
    north_of,
    make_zone_index,
)
from tests.comparing import assert_same_rows, collect_sorted
from tests.measuring import stored_row_counts

POSITION_SCHEMA = "user_id BIGINT, lat DOUBLE, lon DOUBLE"


def random_positions(count: int, degrees: float, seed: int = 0) -> list[tuple]:
    """Generate (id, lat, lon) rows near the poles, antimeridian, equator and a mid-latitude point."""
    rng, positions = random.Random(seed), []
    for point_id in range(count):
        lat, lon = rng.choice([(90, 0), (-90, 0), (-17, 180), (0, 0), (60, 25)])
        lon += rng.uniform(-180, 180) if abs(lat) == 90 else rng.gauss(0, degrees)
        lat = max(-90.0, min(90.0, lat + rng.gauss(0, degrees)))
        positions.append((point_id, lat, (lon + 180) % 360 - 180))
    return positions


@pytest.mark.parametrize(
    ("reach_km", "degrees"), [(0.1, 0.001), (1, 0.01), (900, 8), (15000, 30)]
)
def test_distance_join_matches_brute_force(spark, reach_km, degrees):
    positions = random_positions(250, degrees)
    points = make_df(spark, positions, POSITION_SCHEMA)
    actual = collect_sorted(
        distance_join(points, points, reach_km), "user_id_left", "user_id_right"
    )
    assert actual == [
        (left_id, right_id)
        for left_id, *left_coords in positions
        for right_id, *right_coords in positions
        if haversine_km(left_coords, right_coords) < reach_km
    ]


def test_distance_join_rejects_non_positive_radius(spark):
    points = make_df(spark, [], POSITION_SCHEMA)
    with pytest.raises(ValueError, match="must be positive"):
        distance_join(points, points, 0)


@pytest.mark.parametrize("owner", [None, "owner"])
def test_hot_key_pairs_are_complete_and_spread_across_partitions(
    spark, monkeypatch, owner
):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 25)
    rows = [(min(n // 200, 1) * n, 0 if n % 2 else n, n) for n in range(300)]
    df = make_df(spark, rows, "key BIGINT, owner BIGINT, n BIGINT")
    pairs = joins.pair_up(df, df, ["key"], owner).withColumn(
        "task", spark_partition_id()
    )
    expected = [
        (left[2], right[2])
        for left, right in itertools.product(rows, rows)
        if left[0] == right[0] and not (owner and left[1] == right[1])
    ]
    assert collect_sorted(pairs, "n_left", "n_right") == expected
    assert (
        max(collect_sorted(pairs.groupBy("task").count(), "count"))[0]
        < len(expected) / 3
    )


def test_skewed_owners_pair_with_each_other_without_self_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 20)
    rows = [(0, n % 3 if n < 150 else n, n) for n in range(180)]
    df = make_df(spark, rows, "key BIGINT, owner BIGINT, n BIGINT")
    assert collect_sorted(
        joins.pair_up(df, df, ["key"], "owner"), "n_left", "n_right"
    ) == [
        (left[2], right[2])
        for left, right in itertools.product(rows, rows)
        if left[1] != right[1]
    ]
    salt_plan = joins._estimate_salt_plan(df, df, ["key"], "owner")
    left, right = (
        joins._salt_and_replicate(
            df.filter("owner < 3"), salt_plan, ["key"], "owner", *sides
        )
        for sides in (("left", "right"), ("right", "left"))
    )
    assert left.join(right, ["left_strip", "right_strip", "owner"]).isEmpty()


def test_skew_join_splits_hot_key_between_two_aggregations(spark, capsys):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = skew_session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id < 80000, 0, id) AS key"
    )
    joined = joins.skew_join(df, df.groupBy("key").count(), "key")
    totals = joined.groupBy("key").agg(F.max("id"), F.max("count"))
    assert len(totals.collect()) == 20_001
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("digits", [None, 0])
@pytest.mark.parametrize("limit", [None, "MAX_INLINE_ZONES", "MAX_BROADCAST_ZONES"])
def test_all_zone_assignment_strategies_match_brute_force(
    spark, monkeypatch, limit, digits
):
    if limit:
        monkeypatch.setattr(zoning, limit, 3)
    centres = [
        (n, round(lat, 4), round(lon, 4))
        for n, lat, lon in random_positions(25, 0.02, seed=1)
    ]
    centres = [centre for centre in centres if abs(centre[1]) < 90]
    centres += [(-1, *centres[0][1:]), (99, *centres[1][1:])]
    zones = make_zone_index(
        spark, [(n, "", f"{lat:f}", f"{lon:f}") for n, lat, lon in centres]
    )
    positions = random_positions(200, 0.05) + random_positions(20, 40)

    def find_nearest_zone(position) -> tuple:
        distances = [
            (haversine_km(position, centre), zone_id) for zone_id, *centre in centres
        ]
        return min(
            (km if digits is None else round(km, digits), n) for km, n in distances
        )[::-1]

    actual = collect_sorted(
        zones.assign(make_df(spark, positions, POSITION_SCHEMA), digits)
    )
    assert_same_rows(actual, [(*row, *find_nearest_zone(row[1:])) for row in positions])


@pytest.mark.parametrize("limit", [None, "MAX_INLINE_ZONES", "MAX_BROADCAST_ZONES"])
def test_zone_assignment_distinguishes_centres_20_cm_apart(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(zoning, limit, 1)
    zones = make_zone_index(
        spark, [(1, "", "-30,000002", "150"), (2, "", "-30", "150")]
    )
    points = make_df(
        spark,
        [(1, -30, 150), (2, -30.0000009, 150), (3, -30.000001, 150)],
        POSITION_SCHEMA,
    )
    assert collect_sorted(zones.assign(points), "user_id", "zone_id") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_no_zone_is_assigned_without_valid_cities(spark):
    zones = make_zone_index(spark, [(1, "Lost", "n/a", "")])
    points = make_df(spark, [(1, 0, 0)], POSITION_SCHEMA)
    assert collect_sorted(zones.assign(points)) == []
    assert collect_sorted(zones.assign_where_known(points)) == [(1, 0, 0, None)]


def test_zone_assignment_uses_no_shuffle_or_python_udf(spark, sample_tables, capsys):
    make_zone_index(spark).assign(
        load_events(spark, sample_tables).select("lat", "lon")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_consecutive_runs_merge_across_blocks(spark):
    rng, rows, expected = random.Random(2), [], []
    for user, (count, repeat_prob) in enumerate(
        itertools.product([1, 2, 9, 300], [0, 0.5, 0.97, 1])
    ):
        label, history = 0, []
        for minute in sorted(rng.sample(range(200 * 1440), count)):
            label = (
                label
                if rng.random() < repeat_prob
                else (label + rng.choice([1, 2])) % 3
            )
            time = dt.datetime(2022, 1, 1) + dt.timedelta(minutes=minute)
            history.append((user, time, label, rng.randrange(99)))
        rows += history
        sentinel = [(None,) * 4]
        groups = [
            sentinel,
            *(list(g) for _, g in itertools.groupby(history, lambda r: r[2])),
            sentinel,
        ]
        for run_number, (prev_run, run, next_run) in enumerate(
            zip(groups, groups[1:], groups[2:]), 1
        ):
            run_stats = (run[0][1], run[-1][1], len(run), max(row[3] for row in run))
            adjacent_values = (prev_run[-1][2], prev_run[-1][1], next_run[0][1])
            expected.append((user, run_number, run[0][2], *run_stats, *adjacent_values))
    df = make_df(spark, rows, "user_id BIGINT, t TIMESTAMP_NTZ, kind INT, height INT")
    assert_same_rows(
        collect_sorted(find_consecutive_runs(df, "t", "kind", "height")), expected
    )


def test_timeline_is_sliced_when_all_timestamps_are_equal(spark, monkeypatch):
    monkeypatch.setattr(timelines, "ROWS_PER_SLICE", 10)
    df = spark.range(30_000).selectExpr("1L AS user_id", "0 AS time", "id")
    sliced = timelines.Timelines(df)
    assert (
        max(collect_sorted(sliced.distinct_rows().groupBy("slice").count(), "count"))[0]
        < 300
    )
    actual = sliced.looking_back("if(id IN (5, 20000), id, NULL)")
    assert collect_sorted(actual, "id", "earliest", "latest") == [
        (n, None, None) if n <= 5 else (n, 5, 5 if n <= 20_000 else 20_000)
        for n in range(30_000)
    ]


def test_encounters_avoid_row_explosion_for_colocated_message_bursts(spark):
    rng = random.Random(8)
    times = [
        f"05-02 10:{n // 600:02d}:{n // 10 % 60:02d}.{n % 10}00" for n in range(6000)
    ]
    offset_ranges = {1: (0, 0.01), 2: (0.02, 0.03)}
    offsets_km = {
        user: [rng.uniform(*bounds) for _ in times]
        for user, bounds in offset_ranges.items()
    }
    events = [
        message(n, t, north_of(SYDNEY, km))
        for n in offsets_km
        for t, km in zip(times, offsets_km[n])
    ]
    with stored_row_counts() as row_counts:
        encounters = collect_sorted(user_encounters(make_event_df(spark, events)))
    expected = (
        1,
        2,
        parse_timestamp(times[0]),
        parse_timestamp(times[-1]),
        1,
        min(offsets_km[2]) - max(offsets_km[1]),
        False,
    )
    assert_same_rows(encounters, [expected])
    assert max(row_counts) < 20_000


def test_bidirectional_search_bounds_intermediate_rows_on_high_degree_graph(spark):
    offsets = [sign * n**3 for n in range(1, 26) for sign in (1, -1)]
    node_count = 40_009
    edges = spark.range(node_count).select(
        col("id").alias("near"), explode(lit(offsets)).alias("by")
    )
    edges = edges.select("near", pmod(expr("near + by"), lit(node_count)).alias("far"))
    hops = {0: 0}
    for depth in range(1, 5):
        hops = {
            (node + offset) % node_count: depth for node in hops for offset in offsets
        } | hops
    pairs = [(0, target) for target in (1, 2, *range(1000, 20_000, 1000))]
    with stored_row_counts() as row_counts:
        actual = collect_sorted(
            paths._shortest_path_lengths(
                make_df(spark, pairs, "near LONG, far LONG"), edges, node_count, 4
            )
        )
    assert actual == [
        (0, target, hops[target]) for _, target in pairs if target in hops
    ]
    assert max(row_counts) <= len(pairs) * 50**2


def test_neighbour_candidates_are_bounded_for_outliers_of_dense_cluster(spark):
    rng = random.Random(9)
    cluster = [(n, rng.gauss(0, 0.05), rng.gauss(0, 0.05)) for n in range(3000)]
    outliers = [(-n, 0.0, (-2.2) ** n) for n in range(1, 7)]
    users = neighbours._with_search_radius(
        make_df(spark, cluster + outliers, POSITION_SCHEMA), 5
    )
    ranked = with_rank(
        users.withColumn("place", expr("int(user_id < 0)")), ["curve", "user_id"]
    )
    assert neighbours._find_candidate_neighbours(ranked, 3006, 5).count() < 300 * len(
        outliers
    )


@pytest.mark.parametrize("size", [1, 2, 6, 260])
def test_nearest_neighbours_with_clusters_outliers_and_small_inputs(spark, size):
    points = (
        random_positions(20, 50)
        + random_positions(120, 0.00003, seed=1)
        + [(0, 60.0, 25.0)] * 120
    )
    ids = random.Random(6).sample(range(1000), len(points))
    positions = [(user, *point[1:]) for user, point in zip(ids, points)][:size]
    actual = collect_sorted(
        nearest_neighbours(make_df(spark, positions, POSITION_SCHEMA), 5)
    )
    assert actual == sorted(brute_force.nearest_neighbours(positions, 5))


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 4).selectExpr("id", "xxhash64(id) AS noise")
    assert with_rank(df, [desc("id")]).filter("rank = 400000 - id").count() == 400_000


def test_event_ids_are_unique_and_existing_ids_are_preserved(spark, awkward_tables):
    events = load_events(spark, awkward_tables)
    ids = [
        event_id for (event_id,) in collect_sorted(with_event_id(events), "event_id")
    ]
    assert len(set(ids)) == events.count() and ids[0] >= 0
    assert with_event_id(events.withColumn("event_id", lit(7))).first().event_id == 7
