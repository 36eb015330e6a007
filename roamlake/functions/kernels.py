"""The three steps that no built-in function can express. They run in tasks, on bounded batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions themselves, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Differences on the unit sphere below this are floating-point noise, and count as ties.
FLOAT_TOLERANCE = 1e-15
_COMPARISONS_PER_BLOCK = 20_000


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Positions in degrees as rows of x, y and z on the unit sphere."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def nearest_centres(points: np.ndarray, centres: np.ndarray, step: float) -> np.ndarray:
    """The index of the first nearest centre for each unit vector.

    Angles are rounded to multiples of ``step`` before they are compared, unless it is 0. The
    points are halved again and again until few centres can still be nearest to any in a block.
    """
    nearest = np.zeros(len(points), dtype=np.int64)
    located = np.flatnonzero(np.isfinite(points).all(axis=1))
    pending = [(located, np.arange(len(centres)))] if len(located) else []
    while pending:
        members, near = pending.pop()
        block = points[members]
        low, high = block.min(axis=0), block.max(axis=0)
        gaps = np.linalg.norm(centres[near] - (low + high) / 2, axis=1)
        near = near[
            gaps <= gaps.min() + np.linalg.norm(high - low) + step + 4 * FLOAT_TOLERANCE
        ]
        if len(members) == 1 or len(members) * len(near) <= _COMPARISONS_PER_BLOCK:
            nearest[members] = near[_argmin_distance(block, centres[near], step)]
        else:
            ordered = members[np.argsort(block[:, np.argmax(high - low)])]
            pending += [(half, near) for half in np.array_split(ordered, 2)]
    return nearest


def _argmin_distance(
    points: np.ndarray, centres: np.ndarray, step: float
) -> np.ndarray:
    chords = np.sqrt(
        sum((points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(3))
    )
    if not step:
        return (chords <= chords.min(axis=1, keepdims=True) + FLOAT_TOLERANCE).argmax(
            axis=1
        )
    return np.floor(2 * np.arcsin(np.minimum(1.0, chords / 2)) / step + 0.5).argmin(
        axis=1
    )


def merge_into_stars(
    batches: Iterator[pa.RecordBatch], links_per_merge: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Link each node to a random ``centre`` of its component among a bounded share of links."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= links_per_merge:
            yield _contract_to_stars(pa.Table.from_batches(held), seed)
            held, count = [], 0
    if count:
        yield _contract_to_stars(pa.Table.from_batches(held), seed)


def _contract_to_stars(links: pa.Table, seed: int) -> pa.RecordBatch:
    ids, ends = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    shuffled = np.random.default_rng(seed).permutation(len(ids))
    ids = ids[shuffled]
    ends = np.argsort(shuffled)[ends.reshape(2, -1)]
    parent = np.arange(len(ids))
    while ends.size:
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        ends = parent[ends]
        ends = ends[:, ends[0] != ends[1]]
    return pa.record_batch({"node": ids, "centre": ids[parent]})


def merge_around_anchors(
    batches: Iterator[pa.RecordBatch], chord: float
) -> Iterator[pa.RecordBatch]:
    """Merge sorted visits into the one that anchors their group, while within ``chord`` of it.

    A visit has ``user_id``, ``slice``, ``lat``, ``lon``, ``left_at`` and ``points``. A batch's
    last group may go on, so it is held back and becomes the first visit of the next batch.
    """
    still_open = []
    for batch in batches:
        if batch.num_rows:
            groups = _group_visits_by_anchor(
                pa.concat_batches([*still_open, batch]), chord
            )
            yield groups[:-1]
            still_open = [groups[-1:]]
    yield from still_open


def _group_visits_by_anchor(visits: pa.RecordBatch, chord: float) -> pa.RecordBatch:
    vectors = unit_vectors(visits["lat"].to_numpy(), visits["lon"].to_numpy())
    # After a hop of twice the reach, a visit is out of reach whichever the anchor is.
    is_anchor = np.ones(len(vectors), dtype=bool)
    is_anchor[1:] = np.linalg.norm(np.diff(vectors, axis=0), axis=1) > 2 * chord
    for name in ("user_id", "slice"):
        is_anchor[1:] |= np.diff(visits[name].to_numpy()) != 0
    xs, ys, zs = vectors.T.tolist()
    anchor = 0
    for index in np.flatnonzero(~is_anchor).tolist():
        if is_anchor[index - 1]:
            anchor = index - 1
        dx = xs[index] - xs[anchor]
        dy = ys[index] - ys[anchor]
        dz = zs[index] - zs[anchor]
        is_anchor[index] = dx * dx + dy * dy + dz * dz >= chord * chord
    firsts = np.flatnonzero(is_anchor)
    groups = dict(zip(visits.schema.names, visits.take(firsts).columns))
    groups["left_at"] = visits["left_at"].take(np.append(firsts[1:], len(vectors)) - 1)
    groups["points"] = np.add.reduceat(visits["points"].to_numpy(), firsts)
    return pa.record_batch(groups, schema=visits.schema)
