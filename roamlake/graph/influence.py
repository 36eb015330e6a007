"""User influence scores, computed by PageRank on the direct message graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from roamlake.graph.adjacency import Adjacency, adjacency
from roamlake.social.contacts import direct_messages
from roamlake.sources.scratch import materialize_and_measure


def contact_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct sender-to-recipient edges, excluding self-loops.

    Scores sum to 1. Each is the sum of incoming contributions plus a uniform base. The base
    redistributes all rank not propagated along edges, so dangling nodes need no separate step.
    """
    with adjacency(
        direct_messages(events).filter("sender_id != recipient_id").distinct()
    ) as graph:
        return _pagerank(graph, iterations, damping)


def _pagerank(graph: Adjacency, iterations: int, damping: float) -> DataFrame:
    endpoints = graph.rows.selectExpr(
        "user_id", "0L AS ins", "size(targets) AS outs"
    ).union(graph.rows.selectExpr("explode(targets)", "1L", "0"))
    degrees = endpoints.groupBy("user_id").agg(
        expr("sum(ins) AS in_links"), expr("sum(outs) AS out_links")
    )
    users, num_users = materialize_and_measure(degrees, "greatest(1, count(*))")
    incoming_rank, propagated_mass = users.selectExpr("user_id", "0D AS inherited"), 0.0

    def score_expr() -> Column:
        return coalesce("inherited", lit(0.0)) + (1 - propagated_mass) / num_users

    for _ in range(iterations):
        senders = graph.join(incoming_rank, "left").withColumn("score", score_expr())
        contribs = senders.selectExpr(
            "explode(targets) AS user_id", "score / degree AS share"
        )
        incoming_rank, propagated_mass = materialize_and_measure(
            contribs.groupBy("user_id").agg(
                expr(f"{damping}D * sum(share) AS inherited")
            ),
            "coalesce(sum(inherited), 0D)",
        )
    scored = users.join(incoming_rank, "user_id", "left").withColumn(
        "score", score_expr()
    )
    return scored.select("user_id", "score", "in_links", "out_links")
