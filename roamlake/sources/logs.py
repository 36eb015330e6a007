"""Append-only, merge-on-read log tables.

Write cost scales with the size of the change rather than the table. The merge function must
tolerate duplicate rows so that an interrupted append can be retried safely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc
from pyspark.sql.types import StructType

from roamlake.operators.changes import diff_by_key
from roamlake.operators.ranking import first_per_group
from roamlake.sources.publishing import read_or_empty, write_mart


@dataclass(frozen=True)
class LogSpec:
    """A log table definition. Files are sorted by ``sorted_by`` to enable data skipping."""

    schema: str
    merge: Callable[[DataFrame], DataFrame]
    sorted_by: str

    def rows(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the raw log records without merging them."""
        return read_or_empty(spark, path, self.schema)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read and merge the log into the current table snapshot."""
        return self.merge(self.rows(spark, path))

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows without modifying existing files."""
        sorted_df = (
            self._conformed(df).hint("rebalance").sortWithinPartitions(self.sorted_by)
        )
        sorted_df.write.parquet(path, mode="append")

    def compact(self, df: DataFrame, path: str) -> None:
        """Merge ``df`` and overwrite the log with the result."""
        write_mart(self._conformed(self.merge(df)).orderBy(self.sorted_by), path)

    def _conformed(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*(col(field.name).cast(field.dataType) for field in fields))


def versioned_log_spec(schema: str, key: Sequence[str], sorted_by: str) -> LogSpec:
    """Define a log that keeps the latest ``batch`` per key, with ``removed`` marking tombstones."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return first_per_group(df, key, [desc("batch")]).filter("NOT removed")

    return LogSpec(
        f"{schema}, batch BIGINT, removed BOOLEAN", get_latest_records, sorted_by
    )


def build_change_records(
    old: DataFrame, new: DataFrame, key: list[str], batch_id: int
) -> DataFrame:
    """Diff ``old`` and ``new`` into versioned log records. Tombstones retain the old values."""
    return (
        diff_by_key(old, new, key)
        .withColumn("values", coalesce("new", "old"))
        .selectExpr(*key, "values.*", f"{batch_id} AS batch", "new IS NULL AS removed")
    )
