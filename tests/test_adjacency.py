"""Test that iterative joins shuffle only the user state, not the cached adjacency lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from roamlake.graph.adjacency import TARGETS_PER_ROW, adjacency


@pytest.fixture
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("degree", [5, 20 * TARGETS_PER_ROW])
def test_join_covers_all_edges_without_shuffling_graph(
    spark, no_small_tables, capsys, degree
):
    edges = spark.range(degree + 3).selectExpr(
        f"greatest(0, id - {degree - 1}) AS user_id", "id"
    )
    state = spark.range(3).selectExpr("id AS user_id", "10 * id AS value")
    with adjacency(edges) as graph:
        joined = graph.join(state)
        joined.explain()
        plan_above_scan, scan, _ = capsys.readouterr().out.partition(
            "InMemoryTableScan"
        )
        assert scan and "Exchange" not in plan_above_scan
        edge_counts = joined.groupBy("value").agg(F.sum(size("targets"))).collect()
        assert dict(edge_counts) == {0: degree, 10: 1, 20: 1}
        partitions = (
            graph.rows.select("user_id", spark_partition_id())
            .filter("user_id = 0")
            .collect()
        )
        assert (len(set(partitions)) > 1) == (degree > TARGETS_PER_ROW)
    assert not graph.rows.is_cached
