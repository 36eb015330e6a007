"""Python reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.building import haversine_km


def build_adjacency(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return dict(neighbours)


def components(edges: Iterable[tuple[int, int]]) -> list[tuple]:
    neighbours = build_adjacency(edges)
    rows = []
    visited = set()
    for start in sorted(neighbours):
        if start in visited:
            continue
        members, frontier = {start}, {start}
        while frontier:
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - members
            members |= frontier
        visited |= members
        rows += [(node, start, len(members)) for node in members]
    return rows


def majority_vote(votes: Iterable[int]) -> tuple[int, int]:
    return min(Counter(votes).items(), key=lambda item: (-item[1], item[0]))


def label_propagation(
    edges: Iterable[tuple[int, int]], iterations: int = 10
) -> list[tuple]:
    neighbours = build_adjacency(edges)
    labels = {user: user for user in neighbours}
    for _ in range(iterations):
        labels = {
            user: majority_vote(labels[node] for node in (user, *contacts))[0]
            for user, contacts in neighbours.items()
        }
    sizes = Counter(labels.values())
    return [
        (
            user,
            label,
            sizes[label],
            sum(labels[other] == label for other in neighbours[user]),
        )
        for user, label in labels.items()
    ]


def pagerank(edges: list[tuple[int, int]], iterations: int = 20) -> list[tuple]:
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    users = {*out_degree, *in_degree}
    ranks = {user: 1 / len(users) for user in users}
    for _ in range(iterations):
        dangling_mass = sum(ranks[user] for user in users if not out_degree[user])
        contributions = {user: dangling_mass / len(users) for user in users}
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {user: 0.15 / len(users) + 0.85 * contributions[user] for user in users}
    return [(user, ranks[user], in_degree[user], out_degree[user]) for user in users]


def infer_homes(homes: dict[int, int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    neighbours = build_adjacency(edges)
    known = {user: (zone, 0, None) for user, zone in homes.items()}
    for iteration in range(1, len(neighbours) + 1):
        inferred = {
            user: majority_vote(known[other][0] for other in contacts if other in known)
            for user, contacts in neighbours.items()
            if user not in known and any(other in known for other in contacts)
        }
        if not inferred:
            break
        known.update(
            {user: (zone, iteration, votes) for user, (zone, votes) in inferred.items()}
        )
    return [(user, *assignment) for user, assignment in known.items()]


def density_clusters(
    positions: list[tuple], radius_km: float, min_users: int
) -> list[tuple]:
    neighbours = {
        user: [
            other
            for other, *other_pos in positions
            if haversine_km(pos, other_pos) < radius_km
        ]
        for user, *pos in positions
    }
    core = {user for user, others in neighbours.items() if len(others) >= min_users}
    core_edges = [
        (user, other) for user in core for other in neighbours[user] if other in core
    ]
    labels = {user: component_id for user, component_id, _ in components(core_edges)}
    rows = []
    for user, others in neighbours.items():
        cluster_id = min(
            (labels[other] for other in others if other in core), default=None
        )
        role = "core" if user in core else "noise" if cluster_id is None else "border"
        rows.append((user, role, cluster_id))
    return rows


def nearest_neighbours(positions: list[tuple], k: int) -> list[tuple]:
    rows = []
    for user, *pos in positions:
        ranked = sorted(
            (round(1000 * haversine_km(pos, other_pos)), other)
            for other, *other_pos in positions
            if other != user
        )
        rows += [
            (user, rank, other, metres)
            for rank, (metres, other) in enumerate(ranked[:k], 1)
        ]
    return rows


def stay_points(points: Iterable[tuple]) -> list[tuple]:
    groups = []
    for user, time, *position in sorted(set(points)):
        if (
            groups
            and groups[-1][0] == user
            and haversine_km(groups[-1][1], position) < 0.2
        ):
            groups[-1][2].append(time)
        else:
            groups.append((user, position, [time]))
    return [
        (user, times[0], times[-1], *anchor, len(times))
        for user, anchor, times in groups
        if times[-1] - times[0] >= dt.timedelta(minutes=20)
    ]


def refit_centres(zones: list, positions: list, iterations: int = 10) -> list[tuple]:
    def to_unit_vectors(degrees: list) -> np.ndarray:
        lat, lon = np.radians(np.reshape(degrees, (-1, 2))).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
        )

    def assign_clusters() -> np.ndarray:
        return np.linalg.norm(
            points[:, None] - to_unit_vectors(centres), axis=2
        ).argmin(axis=1)

    zones, points = sorted(zones), to_unit_vectors(positions)
    centres = [centre for _, *centre in zones]
    for _ in range(iterations):
        labels = assign_clusters()
        for index in set(labels):
            x, y, z = points[labels == index].sum(axis=0)
            centres[index] = np.degrees(
                [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
            ).tolist()
    labels, rows = assign_clusters(), []
    for index, ((zone_id, *initial_centre), centre) in enumerate(zip(zones, centres)):
        distances_km = [
            haversine_km(centre, positions[n]) for n in np.flatnonzero(labels == index)
        ]
        mean_m = (
            round(1000 * sum(distances_km) / len(distances_km))
            if distances_km
            else None
        )
        shift_m = round(1000 * haversine_km(initial_centre, centre))
        rows.append((zone_id, *centre, shift_m, len(distances_km), mean_m))
    return rows
