"""Check iterative and sequential algorithms against pure Python reference implementations."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roamlake.definitions import build_definition_sql, with_definitions
from roamlake.graph import queries as graph
from roamlake.graph.groups import infer_home_city
from roamlake.graph.neighbourhoods import density_clusters
from roamlake.graph.paths import recommendation_hops
from roamlake.mobility import queries as mobility
from roamlake.mobility.lingering import stay_points
from roamlake.operators import timelines
from roamlake.operators.components import connected_components
from roamlake.places import queries as places
from roamlake.places.centres import refit_zone_centres
from tests import brute_force
from tests.building import (
    NULL_POSITION,
    PERTH,
    SYDNEY,
    make_event_df,
    make_df,
    message,
    parse_timestamp,
    north_of,
    make_subscription,
    make_zone_index,
)
from tests.comparing import assert_same_rows, collect_sorted, query_rows


def query_with_definitions(tables: str, query: str) -> list[tuple]:
    return query_rows(tables, with_definitions(query))


def make_mutual_messages(*users: int) -> list[dict]:
    edges = list(zip(users, users[1:]))
    symmetric_edges = edges + [(dst, src) for src, dst in edges]
    return [
        message(src, "05-02", NULL_POSITION, to=dst) for src, dst in symmetric_edges
    ]


def test_contact_components(spark, tables):
    edges = query_with_definitions(
        tables, "SELECT sender_id, recipient_id FROM message_links"
    )
    actual = collect_sorted(graph.contact_components(spark, tables))
    assert_same_rows(actual, brute_force.components(edges))


def test_connected_components_handles_long_chains_star_and_self_loop(
    spark, everything_is_hot
):
    shuffled_ids = random.Random(1).sample(range(2000, 3000), 1000)
    edges = [(n, n + 1) for n in range(1000)] + list(
        zip(shuffled_ids, shuffled_ids[1:])
    )
    edges += [(9999, leaf) for leaf in range(5000, 5500)] + [(-1, -1)]
    actual = collect_sorted(
        connected_components(make_df(spark, edges, "one BIGINT, other BIGINT"))
    )
    assert_same_rows(actual, brute_force.components(edges))


def test_contact_communities(spark, tables):
    expected = brute_force.label_propagation(
        query_rows(tables, build_definition_sql("mutual_contacts"))
    )
    actual_df = graph.contact_communities(spark, tables)
    assert_same_rows(collect_sorted(actual_df), expected)


def test_contact_pagerank(spark, tables):
    edges = query_with_definitions(
        tables,
        "SELECT DISTINCT sender_id, recipient_id FROM message_links"
        " WHERE sender_id <> recipient_id",
    )
    assert_same_rows(
        collect_sorted(graph.contact_pagerank(spark, tables)),
        brute_force.pagerank(edges),
    )


def test_infer_home_city(spark, tables):
    home_zones = dict(
        query_with_definitions(tables, "SELECT user_id, home_zone FROM home_city")
    )
    expected = brute_force.infer_homes(
        home_zones, query_rows(tables, build_definition_sql("mutual_contacts"))
    )
    assert_same_rows(collect_sorted(graph.infer_home_city(spark, tables)), expected)


def test_home_city_propagates_from_both_chain_ends_and_breaks_tie(spark):
    residents = [(1, PERTH), (5, SYDNEY)]
    events = [
        message(user, time, city)
        for user, city in residents
        for time in ("03-01", "04-30")
    ]
    events += make_mutual_messages(1, 2, 3, 4, 5)
    actual = collect_sorted(
        infer_home_city(make_event_df(spark, events), make_zone_index(spark))
    )
    assert actual == [
        (1, 2, 0, None),
        (2, 2, 1, 1),
        (3, 1, 2, 1),
        (4, 1, 1, 1),
        (5, 1, 0, None),
    ]


def test_hops_respect_limit_and_distinguish_handles_from_numeric_ids(spark):
    events = make_mutual_messages(1, 2, 3, 4, 5, 6)
    for channel, other_user in enumerate([2, 3, 4, 5, 6, "03"]):
        events += [
            make_subscription(1, channel),
            make_subscription(other_user, channel),
        ]
    assert collect_sorted(recommendation_hops(make_event_df(spark, events))) == [
        ("03", "1", None),
        ("1", "3", 2),
        ("1", "4", 3),
        ("1", "5", 4),
        ("1", "6", None),
    ]


def test_user_neighbourhoods(spark, tables):
    positions = query_with_definitions(
        tables, "SELECT user_id, lat, lon FROM last_positions"
    )
    actual = collect_sorted(graph.user_neighbourhoods(spark, tables))
    assert_same_rows(actual, brute_force.density_clusters(positions, 1.0, 5))


def test_density_clusters_near_distance_threshold(spark):
    rng, points = random.Random(3), []
    for site in range(30):
        centre = (rng.uniform(-70, 70), 180.0 if site == 0 else rng.uniform(-180, 180))
        for lat, lon in (centre, north_of(centre, 1.19)):
            for _ in range(20):
                wrapped_lon = (lon + rng.uniform(-0.001, 0.001) + 180) % 360 - 180
                points.append((lat + rng.uniform(-0.001, 0.001), wrapped_lon))
    positions = [(user, *point) for user, point in enumerate(points)]
    users_df = make_df(spark, positions, "user_id BIGINT, lat DOUBLE, lon DOUBLE")
    expected = brute_force.density_clusters(positions, 1.0, 5)
    assert 30 < len({cluster for _, _, cluster in expected}) < 60
    assert_same_rows(collect_sorted(density_clusters(users_df, 1.0, 5)), expected)


def test_stay_points(spark, tables):
    expected = brute_force.stay_points(
        query_rows(tables, build_definition_sql("sightings"))
    )
    assert_same_rows(collect_sorted(mobility.stay_points(spark, tables)), expected)


@pytest.mark.parametrize("metres_per_step", [0, 3, 29])
def test_stay_points_for_single_sender_across_timeline_slices(
    spark, monkeypatch, metres_per_step
):
    monkeypatch.setattr(timelines, "ROWS_PER_SLICE", 50)
    times = [
        parse_timestamp("05-02") + dt.timedelta(minutes=4 * step) for step in range(400)
    ]
    points = [north_of(SYDNEY, step * metres_per_step / 1000) for step in range(400)]
    events = [
        message(1, f"{time:%m-%d %H:%M}", point) for time, point in zip(times, points)
    ]
    expected = brute_force.stay_points(
        (1, time, *point) for time, point in zip(times, points)
    )
    assert_same_rows(
        collect_sorted(stay_points(make_event_df(spark, events))), expected
    )


def test_refit_zone_centres(spark, tables):
    zones = query_with_definitions(tables, "SELECT zone_id, lat, lon FROM zones")
    positions = query_with_definitions(
        tables, "SELECT lat, lon FROM typed_events WHERE located"
    )
    actual = collect_sorted(places.refit_zone_centres(spark, tables))
    assert_same_rows(actual, brute_force.refit_centres(zones, positions))


def test_refit_keeps_centre_when_position_vectors_cancel_out(spark):
    events_df = make_event_df(
        spark, [message(1, "05-02", (0, 0)), message(1, "05-02", (0, 180))]
    )
    refitted_df = refit_zone_centres(
        events_df, make_zone_index(spark, [(1, "Only", "10", "20")]), 1
    )
    assert collect_sorted(refitted_df, "lat", "lon", "moved_m", "events") == [
        (10.0, 20.0, 0, 2)
    ]
