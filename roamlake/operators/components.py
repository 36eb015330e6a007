"""Connected components by iterative star contraction.

Each task contracts the edges in its partition into stars. A node that belongs to several stars
connects their centres, and those edges form the next, much smaller graph. Centres are chosen at
random, so the number of iterations is logarithmic in the graph size, regardless of its diameter.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from roamlake.functions.columns import row_count
from roamlake.functions.kernels import merge_into_stars
from roamlake.operators.joins import skew_join
from roamlake.sources.scratch import materialize, materialize_and_measure

LINKS_PER_MERGE = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id`` (the lowest node ID) and ``component_size``.

    ``links`` is an undirected edge list with two non-null bigint columns. Duplicate edges and
    self-loops are allowed.
    """
    levels = []
    remaining_edges = links.toDF("node", "other")
    while True:
        stars, shared_node_count = materialize_and_measure(
            _star_centres(remaining_edges, seed=len(levels)),
            "count_if(size(centres) > 1)",
        )
        levels.append(stars.selectExpr("node", "array_min(centres) AS centre"))
        if not shared_node_count:
            break
        remaining_edges = (
            stars.selectExpr("array_min(centres) AS node", "explode(centres) AS other")
            .filter("node != other")
            .distinct()
        )
    node_roots = levels.pop()
    for level in reversed(levels):
        merged = level.join(node_roots.toDF("centre", "merged_into"), "centre", "left")
        node_roots = materialize(
            merged.selectExpr("node", "coalesce(merged_into, centre) AS centre")
        )
    components = node_roots.groupBy("centre").agg(
        F.min("node").alias("component_id"), row_count("component_size")
    )
    return skew_join(node_roots, components, "centre").drop("centre")


def _star_centres(links: DataFrame, seed: int) -> DataFrame:
    """Return the ``centres`` of the stars containing each node, at most one per merge batch.

    Edges are fully sorted within each partition so that task retries are deterministic.
    """
    contract_partition = partial(
        merge_into_stars, links_per_merge=LINKS_PER_MERGE, seed=seed
    )
    return (
        links.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "other")
        .mapInArrow(contract_partition, "node BIGINT, centre BIGINT")
        .groupBy("node")
        .agg(collect_set("centre").alias("centres"))
    )
