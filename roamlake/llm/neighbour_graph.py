"""A graph of near neighbours by Euclidean distance, built by NN-descent (Dong et al., 2011).

A node's circle is itself, its nearest known nodes, and the nearest of the nodes that count it among
theirs. Each iteration joins circles with their members' vectors, introduces the members of a circle
to each other, and lets every node keep the best it has met. Circles are handled in blocks of
bounded size, so a vector travels once to each block that needs it, and no task holds the graph.

The descent starts from neighbours among the nodes around the same pivots, which saves most of its
iterations on a large table. The pivots are a sample of at most ``MAX_PIVOTS`` nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    xxhash64,
)

from roamlake.llm import ragged
from roamlake.llm.frames import discarding_shuffles, shuffle_partitions
from roamlake.llm.vectors import to_matrix, deduplicate_vectors_by_id
from roamlake.operators.ranking import top_per_group
from roamlake.sources.scratch import materialize, materialize_and_measure

# How many requests, and how many components of the requested vectors, one block may hold.
NUMBERS_PER_BLOCK = 1 << 24
MIN_BLOCKS = 16
FIRST_GROUP_SIZE = 512
PIVOTS_PER_NODE = 8
MAX_PIVOTS = 1 << 14

_PRIME, _MULTIPLIER = (1 << 31) - 1, 1_583_458_089
_DISTANCES_PER_BATCH = 1 << 18
_NEIGHBOURHOODS_PER_BATCH = 16
_EDGES_PER_BATCH = 1 << 20
_NEAREST_SCHEMA = "node LONG, others ARRAY<LONG>, distances ARRAY<FLOAT>"
_VECTOR_BATCH_SCHEMA = (
    "block LONG, nodes BINARY, vectors BINARY, number_type STRING, to_beat BINARY"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """``rows`` (id, vector) and ``nodes`` (node, vector, and the ``members`` of its circle).

    Rows with equal vectors are one node, named by their smallest id, so copies neither crowd each
    other's circles nor skew a join.
    """

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimensions: int
    degree: int


def build_neighbour_graph(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 32,
    settled_share: float = 0.5,
    max_iterations: int = 20,
) -> NeighbourGraph:
    """Index every usable vector, iterating until ``settled_share`` of the links stay as they were.

    ``one_per_id`` says which rows are usable and what a repeated id means. If lengths differ, only
    vectors of the most common length take part. An empty table gives an empty graph.
    """
    rows = materialize(
        deduplicate_vectors_by_id(vectors, id_col, vector_col).drop("label").dropna()
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    dimensions, _ = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    rows = rows.filter(F.size("vector") == dimensions)
    nodes, size = materialize_and_measure(
        rows.groupBy("vector").agg(F.min("id").alias("node")), "count(*)"
    )
    blocks = _neighbourhood_block_count(size, dimensions, degree)
    block = assign_block(col("node"), blocks)

    def keep_best(offers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_candidates(offers, degree).to_batches()

    def improved(offers: DataFrame) -> tuple[DataFrame, float | None]:
        best = group_by_block(offers, block, blocks)
        with discarding_shuffles(offers.sparkSession):
            return materialize_and_measure(
                best.applyInArrow(keep_best, f"{_NEAREST_SCHEMA}, known LONG"),
                "try_divide(sum(known), sum(size(others)))",
            )

    nearest, _ = improved(
        _generate_initial_candidates(nodes, size, degree).withColumn(
            "known", lit(False)
        )
    )
    circles = _build_neighbourhoods(nodes, nearest, degree)
    for _ in range(max_iterations):
        offers = _generate_neighbourhood_candidates(circles, blocks, degree)
        nearest, unchanged = improved(
            offers.withColumn("known", lit(False)).union(
                nearest.withColumn("known", lit(True))
            )
        )
        circles = _build_neighbourhoods(nodes, nearest, degree)
        if unchanged is None or unchanged >= settled_share:
            break
    return NeighbourGraph(rows, circles.drop("to_beat"), size, dimensions, degree)


def block_count(numbers: int) -> int:
    """As few blocks as can hold so many numbers."""
    return max(MIN_BLOCKS, numbers // NUMBERS_PER_BLOCK + 1)


def assign_block(ids: Column | np.ndarray, blocks: int) -> Column | np.ndarray:
    """Deal ids into blocks, in the same way in a plan and inside a task."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % blocks


def group_by_block(rows: DataFrame, block: Column, blocks: int) -> GroupedData:
    """Group rows by ``block``, in enough tasks that each has to sort only a few blocks."""
    tasks = max(shuffle_partitions(rows), blocks if blocks > MIN_BLOCKS else 1)
    # New aliases let two groupings of one table be cogrouped.
    others = (col(name).alias(name) for name in rows.columns if name != "block")
    return (
        rows.select(block.alias("block"), *others)
        .repartition(tasks, "block")
        .groupBy("block")
    )


def build_block_requests(names: np.ndarray, blocks: int) -> list[dict]:
    """For each ``block`` that holds some of these nodes, the distinct ``wanted`` ones as bytes."""
    names = np.sort(names)
    names = np.append(names[:1], names[1:][names[1:] != names[:-1]])
    homes = assign_block(names, blocks).astype(np.min_scalar_type(blocks))
    parts = np.split(
        names[np.argsort(homes, kind="stable")], np.cumsum(np.bincount(homes))
    )
    return [
        {"block": n, "wanted": part.tobytes()}
        for n, part in enumerate(parts)
        if len(part)
    ]


def unpack_numbers(cells: pa.ChunkedArray, number_type: type | str) -> np.ndarray:
    """The numbers in binary cells, end to end."""
    return np.frombuffer(b"".join(cell.as_buffer() for cell in cells), number_type)


def _neighbourhood_block_count(size: int, dimensions: int, degree: int) -> int:
    """A block gets each vector once, so if all vectors fit in one, only requests take up room."""
    requests = size * (2 * degree + 1)
    return block_count(
        requests * (dimensions if size * dimensions > NUMBERS_PER_BLOCK else 1)
    )


def _generate_neighbourhood_candidates(
    circles: DataFrame, blocks: int, degree: int
) -> DataFrame:
    """Each block gets its members' vectors in one parcel from each other, and introduces them."""

    def ask(own: pa.Table) -> pa.Table:
        requests = pa.Table.from_pylist(
            build_block_requests(ragged.from_lists(own["members"])[0], blocks)
        )
        return requests.append_column(
            "asker", pa.repeat(own["block"][0], len(requests))
        )

    def introduce(own: pa.Table, parcels: pa.Table) -> pa.Table:
        return _local_join(own, parcels, degree)

    def at_home(*columns: str) -> GroupedData:
        return group_by_block(
            circles.select("node", *columns), assign_block(col("node"), blocks), blocks
        )

    def delivered(rows: DataFrame) -> GroupedData:
        return group_by_block(rows, col("block"), blocks)

    requests = at_home("members").applyInArrow(
        ask, "block LONG, wanted BINARY, asker LONG"
    )
    holders = at_home("vector", "to_beat").cogroup(delivered(requests))
    parcels = holders.applyInArrow(_build_vector_batches, _VECTOR_BATCH_SCHEMA)
    return (
        at_home("members")
        .cogroup(delivered(parcels))
        .applyInArrow(introduce, _NEAREST_SCHEMA)
    )


def _build_vector_batches(nodes: pa.Table, requests: pa.Table) -> pa.Table:
    """One row for each block that asks for some of these nodes."""
    nodes = nodes.sort_by("node")
    names = nodes["node"].to_numpy()
    to_beat = nodes["to_beat"].to_numpy().astype(np.float32)
    points = to_matrix(nodes["vector"])
    wanted = (np.frombuffer(cell.as_py(), np.int64) for cell in requests["wanted"])
    places = [np.searchsorted(names, own) for own in wanted]
    return pa.table(
        {
            "block": requests["asker"],
            "nodes": requests["wanted"],
            "vectors": [points[own].tobytes() for own in places],
            "number_type": [points.dtype.str] * len(places),
            "to_beat": [to_beat[own].tobytes() for own in places],
        }
    )


def _sorted_points(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The names of nodes in ascending order, and their vectors."""
    names = nodes["node"].to_numpy()
    order = np.argsort(names)
    return names[order], to_matrix(nodes["vector"])[order]


def _generate_initial_candidates(nodes: DataFrame, size: int, degree: int) -> DataFrame:
    """First neighbours from one random group per node, and from a group at each of its pivots."""

    def nearest_in_group(group: pa.Table) -> pa.Table:
        names, points = _sorted_points(group)
        others, squared = _find_k_nearest(points, points, degree + 1)
        own, place = np.nonzero(others != np.arange(len(names))[:, None])
        distances = np.sqrt(squared[own, place].clip(0)).astype(np.float32)
        return _to_adjacency_lists(names[own], names[others[own, place]], distances)

    at_random = f"pmod(xxhash64(node, -1), {size // FIRST_GROUP_SIZE + 1}) AS group"
    grouped = nodes.selectExpr("node", "vector", "-1L AS cell", at_random)
    if size >= FIRST_GROUP_SIZE:
        grouped = grouped.union(_assign_pivot_cells(nodes, size))
    return (
        grouped.repartition(shuffle_partitions(nodes), "cell", "group")
        .groupBy("cell", "group")
        .applyInArrow(nearest_in_group, _NEAREST_SCHEMA)
    )


def _assign_pivot_cells(nodes: DataFrame, size: int) -> DataFrame:
    """Each node in the ``cell`` of each of its nearest pivots. Crowded cells have many groups."""
    cell_size = 4 * FIRST_GROUP_SIZE
    per_node = PIVOTS_PER_NODE
    count = min(MAX_PIVOTS, per_node * max(per_node, size // cell_size))
    sample = nodes.orderBy(xxhash64("node")).limit(count).select("vector").collect()
    pivots = nodes.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in sample])
    )

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, _ = _find_k_nearest(
                to_matrix(batch["vector"]), pivots.value, per_node
            )
            bounds = np.arange(len(cells) + 1) * cells.shape[1]
            yield batch.append_column("cells", ragged.to_lists(cells.ravel(), bounds))

    placed = materialize(
        nodes.mapInArrow(with_cells, f"{nodes.schema.toDDL()}, cells ARRAY<LONG>")
    )
    seats = placed.selectExpr("node", "vector", "explode(cells) AS cell")
    groups = seats.groupBy("cell").agg(
        expr(f"count(*) DIV {2 * cell_size} + 1 AS groups")
    )
    return seats.join(broadcast(groups), "cell").selectExpr(
        "node", "vector", "cell", "pmod(xxhash64(node, cell), groups) AS group"
    )


def _find_k_nearest(
    points: np.ndarray, among: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the places of its ``count`` nearest, unordered, and the squared distances."""
    centre = np.median(among, axis=0)
    points, among = (
        np.subtract(side, centre, dtype=np.float64) for side in (points, among)
    )
    norms = np.einsum("nd,nd->n", among, among)
    doubled = -2 * among.T
    count = min(count, len(among))
    step = _DISTANCES_PER_BATCH // len(among) + 1
    places = np.empty((len(points), count), np.int64)
    squared = np.empty((len(points), count))
    for start in range(0, len(points), step):
        part = slice(start, start + step)
        scores = points[part] @ doubled
        scores += norms
        places[part] = np.argpartition(scores, count - 1, axis=1)[:, :count]
        squared[part] = np.take_along_axis(scores, places[part], axis=1)
    return places, squared + np.einsum("nd,nd->n", points, points)[:, None]


def _build_neighbourhoods(
    nodes: DataFrame, nearest: DataFrame, degree: int
) -> DataFrame:
    """A hub is near to very many nodes; only the closest of them join its circle."""
    reverse = nearest.selectExpr(
        "node AS admirer", "inline(arrays_zip(others, distances)) AS (node, distance)"
    )
    admirers = (
        top_per_group(reverse, ["node"], ["distance", "admirer"], degree)
        .groupBy("node")
        .agg(collect_list("admirer").alias("admirers"))
    )
    members = (
        "array_distinct(flatten(array_compact(array(array(node), others, admirers))))"
    )
    to_beat = (
        f"if(size(others) < {degree}, float('inf'), array_max(distances)) AS to_beat"
    )
    joined = nodes.join(nearest, "node", "left").join(admirers, "node", "left")
    return materialize(
        joined.selectExpr("node", "vector", f"{members} AS members", to_beat)
    )


def _local_join(circles: pa.Table, parcels: pa.Table, degree: int) -> pa.Table:
    """For each member of a block's circles, those it meets there that beat its worst neighbour."""
    names = unpack_numbers(parcels["nodes"], np.int64)
    to_beat = unpack_numbers(parcels["to_beat"], np.float32)
    points = unpack_numbers(
        parcels["vectors"], parcels["number_type"][0].as_py()
    ).reshape(len(names), -1)
    limits = np.append(to_beat.astype(np.float64) ** 2, -np.inf)
    seated, bounds = ragged.from_lists(circles["members"])
    sizes = np.diff(bounds)
    all_seats = np.full((len(sizes), sizes.max()), -1)
    all_seats[ragged.sequence_indices(bounds), ragged.concat_ranges(0, sizes)] = (
        pc.index_in(seated, pa.array(names))
    )

    def best_of(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        links = [np.concatenate(column) for column in zip(*parts)]
        best = _top_k_edge_indices(*links, degree)
        return [column[best] for column in links]

    met, waiting = [], 0
    for start in range(0, len(all_seats), _NEIGHBOURHOODS_PER_BATCH):
        seats = all_seats[start : start + _NEIGHBOURHOODS_PER_BATCH]
        squared = _squared_distances(points[seats])
        better = np.flatnonzero(
            (squared < limits[seats][:, :, None]) & (seats >= 0)[:, None, :]
        )
        circle, own, other = np.unravel_index(better, squared.shape)
        distances = np.sqrt(squared.take(better).clip(0)).astype(np.float32)
        met.append([seats[circle, own], seats[circle, other], distances])
        waiting += len(better)
        if waiting > _EDGES_PER_BATCH:
            met, waiting = [best_of(met)], 0
    owners, others, distances = best_of(met)
    return _to_adjacency_lists(names[owners], names[others], distances)


def _squared_distances(circles: np.ndarray) -> np.ndarray:
    """Between the points of each circle, and infinite from a point to itself."""
    points = np.subtract(circles, circles[:, :1], dtype=np.float64)
    norms = np.einsum("csd,csd->cs", points, points)
    squared = points @ (-2 * points).transpose(0, 2, 1)
    squared += norms[:, None, :]
    squared += norms[:, :, None]
    np.einsum("css->cs", squared)[:] = np.inf
    return squared


def _top_k_edge_indices(
    owners: np.ndarray, others: np.ndarray, distances: np.ndarray, degree: int
) -> np.ndarray:
    """The places of each owner's ``degree`` shortest distinct links. Ends are small numbers."""
    pairs = owners.astype(np.int64) << 32 | others
    order = np.argsort(pairs)
    order = order[np.diff(pairs[order], prepend=-1) > 0]
    # Floats that are not negative sort as their bits do.
    order = order[
        np.argsort(pairs[order] >> 32 << 32 | distances[order].view(np.uint32))
    ]
    return order[ragged.concat_ranges(0, np.bincount(owners[order])) < degree]


def _merge_candidates(offers: Iterator[pa.RecordBatch], degree: int) -> pa.Table:
    """Fold a block's offers into each node's best links, and count those that were ``known``."""
    kept = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.float32, bool)]
    for batch in offers:
        others, bounds = ragged.from_lists(batch["others"])
        rows = ragged.sequence_indices(bounds)
        distances, _ = ragged.from_lists(batch["distances"])
        nodes, known = (np.asarray(batch[name])[rows] for name in ("node", "known"))
        offered = nodes, others, distances, known
        nodes, others, distances, known = map(np.concatenate, zip(kept, offered))
        a, b = (
            pa.array(ends).dictionary_encode().indices.to_numpy()
            for ends in (nodes, others)
        )
        best = _top_k_edge_indices(a, b, distances, degree)
        pairs = a.astype(np.int64) << 32 | b
        was_known = np.isin(pairs[best], pairs[known], assume_unique=True)
        kept = [nodes[best], others[best], distances[best], was_known]
    table = _to_adjacency_lists(*kept[:3])
    known = ragged.reduce_sequences(
        kept[3], ragged.from_lists(table["others"])[1], dtype=np.int64
    )
    return table.append_column("known", pa.array(known))


def _to_adjacency_lists(
    nodes: np.ndarray, others: np.ndarray, distances: np.ndarray
) -> pa.Table:
    """One row per node, from links that are grouped by node."""
    starts = np.flatnonzero(np.append(len(nodes) > 0, nodes[1:] != nodes[:-1]))
    bounds = np.append(starts, len(nodes))
    lists = ragged.to_lists(others, bounds), ragged.to_lists(distances, bounds)
    return pa.table([nodes[starts], *lists], ["node", "others", "distances"])
