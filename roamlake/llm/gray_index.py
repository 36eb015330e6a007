"""Hamming distance self-join for 64-bit fingerprints, using a hierarchical Gray-order index.

Fingerprints that are adjacent in Gray order share many bits. Each index node covers a contiguous
range of them and stores a ``mask`` of their common bits and the ``pattern`` of those bits. A
child's mask is a superset of its parent's, so the masked distance between two nodes is a lower
bound for their descendants, and node pairs above the threshold can be pruned.

The upper levels are DataFrames of index pages, traversed pairwise with joins. Within a task, each
page pair is searched the same way, using binary trees built over the pages' entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roamlake.functions.kernels import merge_into_stars
from roamlake.llm.frames import shuffle_partitions
from roamlake.operators.ranking import with_rank
from roamlake.sources.scratch import materialize, materialize_and_measure

PAGE_SIZE = 4096
_PAIRS_PER_BATCH = 1 << 14
_EDGES_PER_MERGE = 500_000
_ALL_BITS = np.uint64(2**64 - 1)
_PAGE_STRUCT_EXPR = "struct(number, masks, patterns)"

Level = tuple[np.ndarray, np.ndarray]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within a Hamming distance.

    Every pair within ``max_distance`` is found, but each task reduces its pairs to a spanning
    forest. This preserves connected components and keeps a dense cluster's output linear in size.
    """
    if page_size < 2:
        raise ValueError("A page needs room for two entries")

    def expand_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_page"], batch["right_page"]):
                yield from _iter_candidate_pairs(left, right, max_distance, page_size)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_into_stars(expand_page_pairs(batches), _EDGES_PER_MERGE, seed=0)

    *lower_levels, root = _build_index_pages(fingerprints, page_size)
    pairs = root.selectExpr(
        f"{_PAGE_STRUCT_EXPR} AS left_page", f"{_PAGE_STRUCT_EXPR} AS right_page"
    )
    for pages in reversed(lower_levels):
        pairs = _join_pages(
            materialize(pairs.mapInArrow(expand_page_pairs, "left LONG, right LONG")),
            pages,
        )
    return pairs.mapInArrow(build_edges, "node LONG, centre LONG")


def _build_index_pages(fingerprints: DataFrame, page_size: int) -> list[DataFrame]:
    """Build one DataFrame of pages per index level, ordered from the leaves to the root."""
    ranked = fingerprints.selectExpr(
        "fingerprint AS pattern", "fingerprint AS gray_rank"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        ranked = ranked.withColumn("gray_rank", prefix_xor)
    # The Gray code is cyclic, so sorting ranks as signed integers still preserves adjacency.
    entries = with_rank(ranked, ["gray_rank"]).selectExpr(
        "rank - 1 AS number", "-1L AS mask", "pattern"
    )
    levels = []
    while True:
        pages, num_pages = materialize_and_measure(
            entries.groupBy(expr(f"number div {page_size} AS parent"))
            .agg(
                expr("~(bit_or(pattern) ^ bit_and(pattern)) & bit_and(mask) AS mask"),
                expr("bit_and(pattern) AS pattern"),
                expr(
                    "sort_array(collect_list(struct(number, mask, pattern))) AS entries"
                ),
            )
            .selectExpr(
                "parent AS number",
                "mask",
                "pattern",
                "entries.pattern AS patterns",
                f"if({bool(levels)}, entries.mask, NULL) AS masks",
            ),
            "count(*)",
        )
        levels.append(pages)
        if num_pages <= 1:
            return levels
        entries = pages


def _join_pages(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each pair to its two pages. Pages are evenly filled, so work per pair is similar."""
    for side in ("left", "right"):
        side_pages = pages.selectExpr(
            f"number AS {side}", f"{_PAGE_STRUCT_EXPR} AS {side}_page"
        )
        pairs = pairs.repartition(shuffle_partitions(pairs), side).join(
            side_pages, side
        )
    return pairs.select("left_page", "right_page")


def _iter_candidate_pairs(
    left: pa.StructScalar, right: pa.StructScalar, max_distance: int, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the unpruned entry pairs of two pages: child page numbers, or leaf fingerprints."""
    height = (max(len(left["patterns"]), len(right["patterns"])) - 1).bit_length()
    left_ids, left_levels = _build_page_hierarchy(left, height, page_size)
    right_ids, right_levels = _build_page_hierarchy(right, height, page_size)
    same_page = left["number"] == right["number"]
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (a_masks, a_patterns), (b_masks, b_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        diff_bits = a_patterns.take(a, mode="clip") ^ b_patterns.take(b, mode="clip")
        diff_bits &= a_masks.take(a, mode="clip") & b_masks.take(b, mode="clip")
        match_indices = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
        a, b = a[match_indices], b[match_indices]
        is_valid = (
            (a < len(a_masks)) & (b < len(b_masks)) & ((a <= b) | (not same_page))
        )
        a, b = a[is_valid], b[is_valid]
        if level == 0:
            should_emit = (left_ids[a] != right_ids[b]) | left["masks"].is_valid
            if should_emit.any():
                pairs = {
                    "left": left_ids[a[should_emit]],
                    "right": right_ids[b[should_emit]],
                }
                yield pa.record_batch(pairs)
            continue
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            x = 2 * a[start : start + _PAIRS_PER_BATCH]
            y = 2 * b[start : start + _PAIRS_PER_BATCH]
            children = np.concatenate([x, x, x + 1, x + 1]), np.concatenate(
                [y, y + 1, y, y + 1]
            )
            stack.append((level - 1, *children))


def _build_page_hierarchy(
    page: pa.StructScalar, height: int, page_size: int
) -> tuple[np.ndarray, list[Level]]:
    """Return a page's entry IDs and the masks and patterns per binary tree level, leaves first."""
    entry_ids = patterns = page["patterns"].values.to_numpy()
    masks = np.full(len(patterns), _ALL_BITS)
    if page["masks"].is_valid:
        entry_ids = page["number"].as_py() * page_size + np.arange(len(patterns))
        masks = page["masks"].values.to_numpy().view(np.uint64)
    levels = [(masks, patterns.view(np.uint64))]
    for _ in range(height):
        masks, patterns = levels[-1]
        siblings = np.minimum(np.arange(1, len(masks) + 1, 2), len(masks) - 1)
        parent_masks = (
            masks[::2] & masks[siblings] & ~(patterns[::2] ^ patterns[siblings])
        )
        levels.append((parent_masks, patterns[::2] & parent_masks))
    return entry_ids, levels
