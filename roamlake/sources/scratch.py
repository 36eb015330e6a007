"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from roamlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch_space", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roamlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active scratch space, falling back to the shared directory."""
    return files.unique_path(
        _active_scratch_space.get() or get_shared_dir(spark), label
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Open a scratch directory that is deleted on exit. Write final output before exiting."""
    with files.temporary_folder(
        spark, get_shared_dir(spark), "roamlake"
    ) as scratch_dir:
        token = _active_scratch_space.set(scratch_dir)
        try:
            yield
        finally:
            _active_scratch_space.reset(token)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating its lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives Spark accurate
    size statistics for join planning. Pass ``reader`` to load the result in another session.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate a SQL aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(agg_expr).alias("value"))
    )
    return materialized_df, observation.get["value"]
