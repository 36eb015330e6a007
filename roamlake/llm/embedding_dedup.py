"""Near-duplicate embedding detection using a subspace pigeonhole join, with no false negatives.

Unit vectors with cosine similarity of at least c are within a squared distance of 2 - 2c. After a
random rotation and a split into low-dimensional subspaces, such a pair is within a proportional
share of that threshold in at least one subspace. Each subspace is range-joined on a grid. A
candidate pair is assigned to the first subspace in which it matches, so it is verified once, by the
task that finds it. Tasks emit only edge counts and a spanning forest, never the full set of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, size

from roamlake.functions.kernels import merge_into_stars
from roamlake.llm import ragged
from roamlake.llm.frames import shuffle_partitions
from roamlake.llm.vectors import to_matrix, deduplicate_vectors_by_id
from roamlake.operators.components import connected_components
from roamlake.operators.joins import skew_join
from roamlake.sources.scratch import materialize

SUBSPACE_DIMENSIONS = 8
ROWS_PER_STRIP = 4096
MAX_GRID_AXES = 6

# Rotated coordinates are quantized to multiples of 1 / _QUANTIZATION_SCALE. This makes distances
# exact, so all tasks agree on which subspace a pair matches in. The distance threshold allows for
# the quantization error.
_QUANTIZATION_SCALE = 32_000
_CELL_BITS = 10
_ROWS_PER_BATCH = 64
_COMPONENTS_PER_BATCH = 1 << 21
_EDGES_PER_MERGE = 500_000
_CELL_KEY = ["label", "dimensions", "subspace", "cell"]


def cluster_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    min_cosine: float = 0.93,
    rows_per_strip: int = ROWS_PER_STRIP,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` per id.

    Vectors are linked if they have the same length, the same non-null label and a cosine similarity
    of at least ``min_cosine`` in double precision. Exact duplicates are collapsed for the join, but
    each counts towards ``n_links``. Null or zero vectors, and those with a null or non-finite
    element, have no links. Null ids are dropped, a duplicate id keeps its greatest valid vector,
    and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    deduplicated = materialize(
        deduplicate_vectors_by_id(vectors, id_col, vector_col, label_col)
    )
    nodes = materialize(
        deduplicated.filter("label IS NOT NULL AND vector IS NOT NULL")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
        .withColumn("dimensions", size("vector"))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    tile_key = [*_CELL_KEY, "low_strip", "high_strip"]
    tile_results = materialize(
        _partition_into_tiles(nodes, min_cosine, rows_per_strip)
        .repartition(shuffle_partitions(nodes), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(join_tile, "node LONG, centre LONG, links LONG")
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        tile_results.filter("node != centre").select("node", "centre")
    )
    clustered_nodes = nodes.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    component_id = coalesce("component_id", "node", "id")
    return skew_join(deduplicated, clustered_nodes, ["label", "vector"], "left").select(
        col("id").alias(id_col),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _partition_into_tiles(
    nodes: DataFrame, min_cosine: float, rows_per_strip: int
) -> DataFrame:
    """Replicate each node to the grid cells where it may match, and split skewed cells into tiles.

    Labels with more nodes use more grid axes. A cell that is still too large is hash-partitioned
    into strips, and each pair of strips forms one tile.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            for length in np.unique(dimensions):
                yield _assign_grid_cells(batch.filter(dimensions == length), min_cosine)

    axes_expr = f"least({MAX_GRID_AXES}, greatest(1, ceil(log2(count(*) / {rows_per_strip})))) AS axes"
    grids = nodes.groupBy("label", "dimensions").agg(expr(axes_expr))
    nodes_with_cells = materialize(
        skew_join(nodes, grids, ["label", "dimensions"])
        .select("node", "vector", "dimensions", "axes")
        .mapInArrow(
            assign_cells,
            "node LONG, code BINARY, cells ARRAY<STRUCT<subspace: LONG, cell: LONG, moved: LONG>>",
        )
        .join(nodes, "node")
    )
    assignments = nodes_with_cells.select(
        "node", "label", "dimensions", inline("cells")
    )
    cell_sizes = assignments.groupBy(*_CELL_KEY).count().filter("count > 1")
    num_strips_expr = f"ceil(count / {rows_per_strip})"
    return (
        skew_join(assignments, cell_sizes, _CELL_KEY)
        .withColumn("strip", expr(f"pmod(xxhash64(node), {num_strips_expr})"))
        .withColumn("other_strip", expr(f"explode(sequence(0, {num_strips_expr} - 1))"))
        .selectExpr(
            *assignments.columns,
            "least(strip, other_strip) AS low_strip",
            "greatest(strip, other_strip) AS high_strip",
            "strip",
        )
        .join(nodes_with_cells.select("node", "copies", "code", "vector"), "node")
    )


def _subspace_radius(min_cosine: float, num_subspaces: int) -> float:
    """Return the distance threshold for one subspace, in quantized coordinates."""
    return _QUANTIZATION_SCALE * math.sqrt(
        (2 - 2 * min_cosine) / num_subspaces
    ) + math.sqrt(SUBSPACE_DIMENSIONS + 1)


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled by a power of two to avoid overflow when squaring."""
    points = to_matrix(vectors).astype(np.float64)
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points, np.sqrt(np.einsum("nd,nd->n", points, points))


def _assign_grid_cells(batch: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Compute each node's rotated, quantized coordinates (``code``) and its grid cells.

    A node is assigned to its own cell and to the next-higher adjacent cells within the radius.
    ``moved`` is a bitmask of the axes along which the cell is shifted. Two nodes are compared only
    in a cell where their bitmasks are disjoint.
    """
    points, norms = _rescale_vectors(batch["vector"])
    num_nodes, dimensions = points.shape
    num_subspaces = -(-dimensions // SUBSPACE_DIMENSIONS)
    gaussian = np.random.default_rng(0).normal(
        size=(num_subspaces * SUBSPACE_DIMENSIONS, dimensions)
    )
    codes = np.rint(
        _QUANTIZATION_SCALE * (points / norms[:, None]) @ np.linalg.qr(gaussian).Q.T
    ).astype(np.int16)
    radius = _subspace_radius(min_cosine, num_subspaces)
    cell_width = max(math.ceil(2 * radius), 4 * _QUANTIZATION_SCALE >> _CELL_BITS)
    num_axes = batch["axes"].to_numpy()
    coords = codes.reshape(num_nodes, num_subspaces, -1)[:, :, : num_axes.max()].astype(
        np.int64
    )
    is_grid_axis = np.arange(num_axes.max()) < num_axes[:, None, None]
    base_cells = (coords // cell_width) * is_grid_axis
    boundary_gaps = np.where(
        is_grid_axis, cell_width - coords % cell_width, 2 * cell_width
    )
    assignments = []
    for shift_mask in range(1 << num_axes.max()):
        shifts = shift_mask >> np.arange(num_axes.max()) & 1
        row_indices, subspace_indices = np.nonzero(
            boundary_gaps**2 @ shifts <= radius**2
        )
        cells = (base_cells[row_indices, subspace_indices] + shifts) @ (
            1 << _CELL_BITS * np.arange(num_axes.max())
        )
        assignments.append(
            (
                row_indices,
                subspace_indices,
                cells,
                np.full(len(row_indices), shift_mask),
            )
        )
    row_indices, *fields = map(np.concatenate, zip(*assignments))
    cells = pa.StructArray.from_arrays(fields, ["subspace", "cell", "moved"]).take(
        np.argsort(row_indices)
    )
    return pa.record_batch(
        {
            "node": batch["node"],
            "code": ragged.to_binary(
                codes.ravel(), codes.shape[1] * np.arange(num_nodes + 1)
            ),
            "cells": ragged.to_lists(
                cells, ragged.lengths_to_bounds(np.bincount(row_indices))
            ),
        }
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return node degrees (``links``) within one tile, and a spanning forest of the linked nodes."""
    tile = tile.sort_by("node").combine_chunks()
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    points, norms = _rescale_vectors(tile["vector"])
    degrees = np.zeros(len(node_ids), np.int64)

    def iter_edges() -> Iterator[pa.RecordBatch]:
        for candidates in _iter_candidate_pairs(tile, min_cosine):
            num_chunks = (
                candidates.shape[1] * points.shape[1] // _COMPONENTS_PER_BATCH + 1
            )
            for a, b in np.array_split(candidates, num_chunks, axis=1):
                cosines = np.einsum("nd,nd->n", points[a], points[b]) / (
                    norms[a] * norms[b]
                )
                a = a[cosines >= min_cosine]
                b = b[cosines >= min_cosine]
                np.add.at(degrees, a, copy_counts[b])
                np.add.at(degrees, b, copy_counts[a])
                yield pa.record_batch({"node": node_ids[a], "other": node_ids[b]})

    forest = [
        stars.append_column("links", pa.array(np.zeros(stars.num_rows, np.int64)))
        for stars in merge_into_stars(iter_edges(), _EDGES_PER_MERGE, seed=0)
    ]
    degree_batch = pa.record_batch(
        {"node": node_ids, "centre": node_ids, "links": degrees}
    )
    return pa.Table.from_batches([degree_batch.filter(degrees > 0), *forest])


def _iter_candidate_pairs(tile: pa.Table, min_cosine: float) -> Iterator[np.ndarray]:
    """Yield row index pairs within the radius in the tile's subspace but in no earlier subspace.

    Both strips are sorted along the subspace's last axis and scanned with a sliding window.
    """
    codes = ragged.from_binary(tile["code"].chunk(0))[0].view(np.int16)
    subspace_coords = codes.reshape(tile.num_rows, -1, SUBSPACE_DIMENSIONS).transpose(
        1, 0, 2
    )
    radius = _subspace_radius(min_cosine, len(subspace_coords))
    squared_radius = math.floor(radius**2)
    subspace, low_strip, high_strip = (
        tile[key][0].as_py() for key in ("subspace", "low_strip", "high_strip")
    )
    *earlier_subspaces, coords = subspace_coords[: subspace + 1].astype(
        np.float64, order="C"
    )
    strips = tile["strip"].to_numpy()
    shift_masks = tile["moved"].to_numpy()
    order = np.argsort(coords[:, -1], kind="stable")
    left_indices = order[strips[order] == low_strip]
    right_indices = order[strips[order] == high_strip]
    squared_norms = np.einsum("nd,nd->n", coords, coords)
    # Augment the rows so that the dot product of a left and a right row is their squared distance.
    left_rows = np.column_stack([-2 * coords, squared_norms, np.ones(len(coords))])[
        left_indices
    ]
    right_rows = np.column_stack([coords, np.ones(len(coords)), squared_norms])[
        right_indices
    ]
    right_sort_keys = coords[right_indices, -1]
    for start in range(0, len(left_indices), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        key_range = coords[left_indices[batch][[0, -1]], -1] + [-radius - 1, radius + 1]
        window_start, window_end = np.searchsorted(right_sort_keys, key_range)
        window_start = start if low_strip == high_strip else window_start
        i, j = np.nonzero(
            left_rows[batch] @ right_rows[window_start:window_end].T <= squared_radius
        )
        pairs = np.stack([left_indices[start + i], right_indices[window_start + j]])
        pairs = pairs[
            :,
            ((i < j) | (low_strip != high_strip))
            & (shift_masks[pairs[0]] & shift_masks[pairs[1]] == 0),
        ]
        for earlier_coords in earlier_subspaces:
            deltas = earlier_coords[pairs[0]] - earlier_coords[pairs[1]]
            pairs = pairs[:, np.einsum("nd,nd->n", deltas, deltas) > squared_radius]
        yield pairs
