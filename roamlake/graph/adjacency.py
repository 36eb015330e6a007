"""Sharded adjacency lists for iterative graph jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from roamlake.functions.columns import row_count
from roamlake.operators.joins import broadcast_if_small, skew_join
from roamlake.sources.scratch import materialize, materialize_and_measure

TARGETS_PER_ROW = 1000


@dataclass(frozen=True)
class Adjacency:
    """Adjacency list whose ``rows`` have ``user_id``, ``degree``, ``shard`` and ``targets``.

    High-degree users (hubs) are sharded across partitions to keep the ``targets`` arrays small.
    ``hubs`` lists the ``shards`` of each such user, or is None if there are no hubs.
    """

    rows: DataFrame
    hubs: DataFrame | None

    def join(self, user_attrs: DataFrame, how: str = "inner") -> DataFrame:
        """Join per-user attributes. Only ``user_attrs`` is shuffled, replicated once per shard."""
        if self.hubs is None:
            return self.rows.join(user_attrs, "user_id", how)
        shard = expr("explode(coalesce(shards, array(0L))) AS shard")
        replicated = user_attrs.join(self.hubs, "user_id", "left").select(
            *user_attrs.columns, shard
        )
        return self.rows.join(replicated, ["user_id", "shard"], how)


@contextmanager
def adjacency(links: DataFrame) -> Iterator[Adjacency]:
    """Materialize distinct edges and yield a cached adjacency list, partitioned and sorted by key.

    Partitions lost to executor failure, or read after the context exits, are recomputed from the
    materialized table.
    """
    links = links.toDF("user_id", "target")
    degrees = links.groupBy("user_id").agg(row_count("degree"))
    shard_count = f"ceil(degree / {TARGETS_PER_ROW})"
    is_hub = f"degree > {TARGETS_PER_ROW}"
    sharded, num_hub_rows = materialize_and_measure(
        skew_join(links, degrees, "user_id")
        .groupBy(
            "user_id", "degree", expr(f"pmod(xxhash64(target), {shard_count}) AS shard")
        )
        .agg(collect_list("target").alias("targets")),
        f"count_if({is_hub})",
    )
    hubs, join_keys = None, ["user_id"]
    if num_hub_rows:
        hub_shards = (
            sharded.filter(is_hub)
            .groupBy("user_id")
            .agg(expr("collect_set(shard) AS shards"))
        )
        hubs = broadcast_if_small(materialize(hub_shards), num_hub_rows)
        join_keys = ["user_id", "shard"]
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        sharded.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # Populate the cache: Spark only uses a cached table's partitioning once it is computed.
        rows.count()
        yield Adjacency(rows, hubs)
    finally:
        rows.unpersist()


def majority_vote(votes: DataFrame, label_col: str) -> DataFrame:
    """Return each user's most frequent label and its ``votes``, breaking ties by lowest label."""
    top_label = expr(f"min(struct(-votes, {label_col})).{label_col} AS {label_col}")
    return (
        votes.groupBy("user_id", label_col)
        .agg(row_count("votes"))
        .groupBy("user_id")
        .agg(top_label, F.max("votes").alias("votes"))
    )
