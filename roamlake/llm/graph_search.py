"""Approximate nearest neighbours by greedy search in a neighbour graph.

All queries walk the graph together. Each keeps a beam of the nearest nodes it has seen, and one hop
fetches the circles of the beam's newcomers. A query stops when a hop leaves its answer as it is.

Vectors do not travel to the queries. A query sends the ids that it wants to the blocks that hold
them, where they are measured, and only the few that can enter its beam come back.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from roamlake.llm import ragged
from roamlake.llm.frames import discarding_shuffles
from roamlake.llm.neighbour_graph import (
    NeighbourGraph,
    build_block_requests,
    block_count,
    assign_block,
    group_by_block,
    unpack_numbers,
)
from roamlake.llm.vectors import to_matrix, deduplicate_vectors_by_id
from roamlake.operators.joins import skew_join
from roamlake.operators.ranking import top_per_group
from roamlake.sources.scratch import materialize, materialize_and_measure

RECALL_SAMPLE_SIZE = 100
MAX_BEAM_WIDTH = 4096

_BEAM_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "target": pa.binary(),
        "beam": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float64()),
        "requests": pa.list_(pa.struct({"block": pa.int64(), "wanted": pa.binary()})),
    }
)
_PACKED_DTYPES = {
    "nodes": np.int64,
    "distances": np.float64,
    "sizes": np.int64,
    "members": np.int64,
}
_RESPONSE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), **dict.fromkeys(_PACKED_DTYPES, pa.binary())}
)


@dataclass(frozen=True)
class SearchResult:
    """``neighbours`` (query_id, rank, id, distance), their measured recall, and the beam used."""

    neighbours: DataFrame
    recall: float
    beam: int


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    beam: int = 256,
    min_recall: float = 0.93,
    skip_own_id: bool = True,
) -> SearchResult:
    """Each query's ``k`` nearest rows found, or all if there are fewer; ties to the smaller id.

    Distances are exact, in double precision. Recall is measured against brute force for a sample of
    the queries, and the search is repeated with twice the beam while it is below ``min_recall``.
    Queries are read like the indexed rows, and one without a usable vector gets no result. With
    ``skip_own_id``, the row that has a query's id is no candidate for it.
    """
    usable = deduplicate_vectors_by_id(queries, id_col, vector_col).where(
        size("vector") == graph.dimensions
    )
    targets, count = materialize_and_measure(
        skew_join(usable, graph.nodes, "vector", "left").selectExpr(
            "id AS query_id",
            "CAST(vector AS ARRAY<DOUBLE>) AS target",
            "node AS own_node",
        ),
        "count(*)",
    )
    # Ties go to the smaller id, so no further copy of a vector can be among anyone's nearest.
    copies = top_per_group(graph.rows, ["vector"], ["id"], k + 1).select(
        "id", F.min("id").over(Window.partitionBy("vector")).alias("node")
    )

    def ranked(candidates: DataFrame) -> DataFrame:
        allowed = candidates.where("id != query_id") if skip_own_id else candidates
        best = top_per_group(allowed, ["query_id"], ["distance", "id"], k)
        return best.selectExpr("query_id", "place AS rank", "id", "distance")

    truth = (
        ranked(_brute_force_knn(graph, targets, k + 1))
        .select("query_id", "id")
        .collect()
    )
    is_audited = col("query_id").isin(sorted({row.query_id for row in truth}))
    beam = max(beam, k + 1)
    while True:
        reached = _walk(graph, targets, count, beam, k + 1)
        neighbours = materialize(ranked(reached.join(copies, "node")))
        found = neighbours.where(is_audited).select("query_id", "id").collect()
        recall = len(set(truth) & set(found)) / len(truth) if truth else 1.0
        if recall >= min_recall or beam >= min(graph.size, MAX_BEAM_WIDTH):
            break
        beam *= 2
    if recall < min_recall:
        warnings.warn(
            f"Recall is only {recall:.3f}; build the graph with a higher degree"
        )
    return SearchResult(neighbours, recall, beam)


def _walk(
    graph: NeighbourGraph, targets: DataFrame, count: int, beam: int, k: int
) -> DataFrame:
    """The ``k`` nearest nodes that each query reaches from its own node and some random ones."""
    entries = graph.nodes.select("node").orderBy(xxhash64("node")).limit(beam).collect()
    entry_nodes = ", ".join(["own_node", *(f"{row.node}L" for row in entries)])
    starts = targets.selectExpr(
        "query_id", "target", f"array_compact(array({entry_nodes})) AS ids"
    )
    # An id takes the room of two components. A block with too many requests is copied into lanes.
    circle = 2 * (2 * graph.degree + 1)
    blocks = block_count(graph.size * (graph.dimensions + circle))
    lanes = -(
        -block_count(count * (beam * circle + blocks * 2 * graph.dimensions)) // blocks
    )
    # Nodes are dealt evenly, so a block offers twice its share of a beam, and a whole answer.
    share = min(beam, k + 2 * beam // blocks)
    query_blocks = block_count(count * blocks * share * circle)
    nodes = graph.nodes.withColumn("lane", expr(f"explode(sequence(0, {lanes - 1}))"))
    held = group_by_block(
        nodes, assign_block(col("node"), blocks) * lanes + col("lane"), blocks * lanes
    )
    holder = col("block") * lanes + assign_block(col("query_id"), lanes)
    to_beat = f"coalesce(try_element_at(distances, {beam}), double('inf')) AS to_beat"

    def set_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_init_beams(batch, blocks) for batch in batches)

    def measure(own: pa.Table, requests: pa.Table) -> pa.Table:
        return _score_requested_nodes(own, requests, share)

    def hop(queries: pa.Table, replies: pa.Table) -> pa.Table:
        return _advance_beams(queries, replies, beam, k, blocks)

    def by_query(rows: DataFrame) -> GroupedData:
        return group_by_block(
            rows, assign_block(col("query_id"), query_blocks), query_blocks
        )

    walking = starts.mapInArrow(set_out, from_arrow_schema(_BEAM_SCHEMA))
    arrived = []
    while True:
        requests = walking.selectExpr("query_id", "target", to_beat, "inline(requests)")
        asked = held.cogroup(group_by_block(requests, holder, blocks * lanes))
        replies = asked.applyInArrow(measure, from_arrow_schema(_RESPONSE_SCHEMA))
        answered = by_query(walking.drop("requests")).cogroup(by_query(replies))
        with discarding_shuffles(targets.sparkSession):
            beams, moving = materialize_and_measure(
                answered.applyInArrow(hop, from_arrow_schema(_BEAM_SCHEMA)),
                "count_if(size(requests) > 0)",
            )
        arrived.append(beams.where("size(requests) = 0"))
        walking = beams.where("size(requests) > 0")
        if not moving:
            nearest = f"inline(slice(arrays_zip(beam, distances), 1, {k})) AS (node, distance)"
            return reduce(DataFrame.union, arrived).selectExpr("query_id", nearest)


def _euclidean_distances(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    offsets = points - target
    return np.sqrt(np.einsum("nd,nd->n", offsets, offsets))


def _init_beams(starts: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """Queries that have seen nothing yet, and ask for the ``ids`` of their first nodes."""
    rows = [
        {
            "query_id": query_id.as_py(),
            "target": target.values.to_numpy().tobytes(),
            "beam": [],
            "distances": [],
            "requests": build_block_requests(ids.values.to_numpy(), blocks),
        }
        for query_id, target, ids in zip(*starts.columns)
    ]
    return pa.RecordBatch.from_pylist(rows, _BEAM_SCHEMA)


def _score_requested_nodes(nodes: pa.Table, requests: pa.Table, share: int) -> pa.Table:
    """For each request, the ``share`` nearest nodes that can enter the beam, with their circles."""
    nodes = nodes.sort_by("node")
    names = nodes["node"].to_numpy()
    points = to_matrix(nodes["vector"])
    members, bounds = ragged.from_lists(nodes["members"])
    sizes, replies = np.diff(bounds), []
    for row in zip(
        *requests.select(["query_id", "target", "to_beat", "wanted"]).columns
    ):
        query_id, target, to_beat, wanted = (cell.as_py() for cell in row)
        places = np.searchsorted(names, np.frombuffer(wanted, np.int64))
        distances = _euclidean_distances(
            points.take(places, axis=0), np.frombuffer(target)
        )
        near = np.flatnonzero(distances <= to_beat)
        best = near[np.argsort(distances[near], kind="stable")[:share]]
        if len(kept := places[best]):
            circles = members[ragged.concat_ranges(bounds[kept], sizes[kept])]
            packed = map(
                np.ndarray.tobytes, (names[kept], distances[best], sizes[kept], circles)
            )
            replies.append({"query_id": query_id, **dict(zip(_PACKED_DTYPES, packed))})
    return pa.Table.from_pylist(replies, _RESPONSE_SCHEMA)


def _advance_beams(
    queries: pa.Table, replies: pa.Table, width: int, k: int, blocks: int
) -> pa.Table:
    """Merge the replies to each query into its beam, and ask for the newcomers' circles."""
    replies = replies.sort_by("query_id")
    askers, moved = replies["query_id"].to_numpy(), []
    for query_id, target, *seen in zip(
        *queries.select(_BEAM_SCHEMA.names[:-1]).columns
    ):
        beam, distances = (cell.values.to_numpy() for cell in seen)
        first, end = (
            np.searchsorted(askers, query_id.as_py(), side)
            for side in ("left", "right")
        )
        offered, offered_distances, sizes, members = (
            unpack_numbers(replies[name][first:end], number_type)
            for name, number_type in _PACKED_DTYPES.items()
        )
        candidates = np.append(beam, offered)
        distances = np.append(distances, offered_distances)
        best = np.lexsort((candidates, distances))[:width]
        is_new = best >= len(beam)
        is_followed = np.zeros(len(offered), bool)
        is_followed[best[is_new] - len(beam)] = is_new[:k].any()
        sighted = members[is_followed.repeat(sizes)]
        is_known = np.asarray(pc.is_in(sighted, pa.array(candidates)))
        moved.append(
            {
                "query_id": query_id.as_py(),
                "target": target.as_py(),
                "beam": candidates[best],
                "distances": distances[best],
                "requests": build_block_requests(sighted[~is_known], blocks),
            }
        )
    return pa.Table.from_pylist(moved, _BEAM_SCHEMA)


def _brute_force_knn(graph: NeighbourGraph, targets: DataFrame, k: int) -> DataFrame:
    """For a sample of the queries, the ``k`` nearest rows of every batch of rows."""
    sample = targets.orderBy(xxhash64("query_id")).limit(RECALL_SAMPLE_SIZE).collect()
    audited = [(row.query_id, np.array(row.target)) for row in sample]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            points = to_matrix(batch["vector"])
            for query_id, target in audited:
                distances = _euclidean_distances(points, target)
                best = np.lexsort((ids, distances))[:k]
                columns = [np.full(len(best), query_id), ids[best], distances[best]]
                yield pa.record_batch(columns, ["query_id", "id", "distance"])

    return graph.rows.mapInArrow(nearest, "query_id LONG, id LONG, distance DOUBLE")
