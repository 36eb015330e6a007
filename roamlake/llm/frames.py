"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Built = TypeVar("Built")


def column(name: str) -> Column:
    """Return the top-level column with this exact name, quoted so that dots are literal."""
    return col("`" + name.replace("`", "``") + "`")


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Select only ``id`` and ``text`` to avoid name collisions; also return the id's SQL type."""
    df = docs.select(
        column(id_col).alias("id"), column(text_col).cast("string").alias("text")
    )
    return df, df.schema["id"].dataType.simpleString()


def assign_fold(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Assign a deterministic holdout fold: the CRC-32 of the id string, modulo ``num_folds``."""
    return crc32(column(id_col).cast("string")) % num_folds


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing small but compute-heavy partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that builds a value once per worker and caches it for later tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, so files do not accumulate over iterations."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
