"""Crash-safe overwrites of published Parquet tables.

Spark's overwrite clears the target before writing and cannot read from the path it writes to, so
new rows are staged in ``<path>.journal`` first. A full overwrite then moves the staged files into
place, writing the rows only once; a partition overwrite rewrites the affected partitions. If that
step is interrupted, the next writer completes it. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roamlake.sources import files

ArrangeFn = Callable[[DataFrame], DataFrame]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it has no data yet."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if files.find_data_file(spark, path) is None:
        return empty_dataframe(spark, fields)
    return spark.read.schema(fields).parquet(path).select(*fields.names)


def read_for_update(
    spark: SparkSession, path: str, schema: StructType | str, layout: Sequence[str] = ()
) -> DataFrame:
    """Recover interrupted rewrites, then call ``read_or_empty``. For the table's writer only."""
    recover_interrupted_rewrites(spark, path, layout)
    return read_or_empty(spark, path, schema)


def write_mart(mart: DataFrame, path: str) -> None:
    """Overwrite a whole mart. If computing it fails, the published version stays in place."""
    recover_interrupted_rewrites(mart.sparkSession, path)
    overwrite_partitions(mart, path)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    layout: Sequence[str] = (),
    arrange: ArrangeFn | None = None,
) -> None:
    """Overwrite the partitions present in ``rows``, or all of ``path`` if ``layout`` is empty.

    ``rows`` may be derived from ``path``; call ``recover_interrupted_rewrites`` before reading it.
    ``layout`` lists the partition columns. ``arrange`` repartitions the rows of the affected
    partitions, which determines the number of output files.
    """
    spark = rows.sparkSession
    if files.find_data_file(spark, path) is None:
        _overwrite(rows, path, layout, arrange)
        return
    with files.temporary_folder(
        spark, _journal_path(path), "rewrite", keep_on_error=True
    ) as entry:
        rows.write.parquet(f"{entry}/rows")
        files.mark(spark, f"{entry}/PENDING")
        _apply_journal_entry(
            spark, spark.read.schema(rows.schema), entry, path, layout, arrange
        )


def list_interrupted_rewrites(spark: SparkSession, path: str) -> list[str]:
    """List journal entries that have not been fully applied to ``path``."""
    markers = files.glob_paths(spark, f"{_journal_path(path)}/*/PENDING")
    return [marker.removesuffix("/PENDING") for marker in markers]


def recover_interrupted_rewrites(
    spark: SparkSession, path: str, layout: Sequence[str] = ()
) -> None:
    """Complete any interrupted ``overwrite_partitions``. Its entry is kept, marked ``APPLIED``."""
    for entry in list_interrupted_rewrites(spark, path):
        _apply_journal_entry(spark, spark.read, entry, path, layout, None)


def list_orphaned_journal_entries(spark: SparkSession, pattern: str) -> list[str]:
    """List journal entries with data left by interrupted jobs, for tables matching ``pattern``."""
    data_paths = files.glob_paths(
        spark, f"{_journal_path(pattern)}/*/rows/{{part-*,_temporary}}"
    )
    return sorted({path.rpartition("/rows/")[0] for path in data_paths})


def _apply_journal_entry(
    spark: SparkSession,
    reader: DataFrameReader,
    entry: str,
    path: str,
    layout: Sequence[str],
    arrange: ArrangeFn | None,
) -> None:
    if layout:
        _overwrite(reader.parquet(f"{entry}/rows"), path, layout, arrange)
    else:
        if not files.exists(spark, f"{entry}/MOVING"):
            _overwrite(reader.parquet(f"{entry}/rows").limit(0), path, layout, None)
            files.mark(spark, f"{entry}/MOVING")
        files.move_data_files(spark, f"{entry}/rows", path)
    files.change_mark(spark, f"{entry}/PENDING", f"{entry}/APPLIED")


def _journal_path(path: str) -> str:
    return f"{path.rstrip('/')}.journal"


def _overwrite(
    rows: DataFrame, path: str, layout: Sequence[str], arrange: ArrangeFn | None
) -> None:
    if arrange:
        rows = arrange(rows)
    elif layout:
        rows = rows.hint("rebalance", *layout)
    writer = rows.write.mode("overwrite")
    if layout:
        writer = writer.partitionBy(*layout).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
