"""Event I/O. Staging is partitioned by ``date``, the lake by ``date`` and ``event_type``."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from roamlake.functions.payload import PRECOMPUTED_TIME_TEXT_COL
from roamlake.functions.times import to_utc_ntz
from roamlake.session import run_concurrently
from roamlake.sources import files
from roamlake.sources.footers import group_by_schema
from roamlake.sources.publishing import list_interrupted_rewrites, empty_dataframe
from roamlake.sources.schemas import (
    CORE_FIELDS,
    EVENT_SCHEMA,
    TIME_FIELDS,
    SchemaError,
    validate_event_schema,
)

# Data file paths grouped by read schema.
FilesBySchema = dict[StructType, list[str]]

LAKE_PARTITION_COLUMNS = ("date", "event_type")
DEFAULT_DEPTH_DAYS = 27


class UnfinishedRewriteError(RuntimeError):
    """A lake merge or compaction is in progress or was interrupted, so rows may be missing."""


def date_partition_path(path: str, day: dt.date) -> str:
    """Return the path of a date partition in staging or the lake."""
    return f"{path}/date={day.isoformat()}"


def folder_day(path: str) -> dt.date:
    """Parse the date from a path at or under a date partition."""
    return dt.date.fromisoformat(path.rpartition("/date=")[2].partition("/")[0])


def list_partition_dates(spark: SparkSession, path: str) -> set[dt.date]:
    """Return the partition dates under ``path``, which must be partitioned by date."""
    _require_readable(spark, path)
    days = {
        folder_day(partition) for partition in files.glob_paths(spark, f"{path}/date=*")
    }
    if not days and files.find_data_file(spark, path):
        raise SchemaError(f"The events in {path} are not laid out in folders by date")
    return days


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The range from {start} to {end} holds no day")
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def window_days(end_date: dt.date, depth: int) -> list[dt.date]:
    """Return the dates in the ``depth``-day window ending on ``end_date``."""
    return days_between(end_date - dt.timedelta(days=depth - 1), end_date)


def read_events(
    spark: SparkSession,
    path: str,
    needs: Sequence[str] = CORE_FIELDS,
    ready_times: bool = False,
) -> DataFrame:
    """Read events from a lake, staging, a date partition of either, or plain Parquet files.

    Every file must contain the payload fields in ``needs``. Schemas may otherwise differ: missing
    fields are null, extra fields are kept, and time fields stored as timestamps become UTC strings.

    Spark reads the entire payload struct when one step accesses two of these converted fields. To
    avoid that, ``ready_times`` also provides the event time in ``PRECOMPUTED_TIME_TEXT_COL``.
    """
    _require_readable(spark, path)
    return _read(
        spark, path.rpartition("/date=")[0] or path, [path], needs, ready_times
    )


def read_days(
    spark: SparkSession,
    path: str,
    days: Iterable[dt.date],
    needs: Sequence[str] = CORE_FIELDS,
) -> DataFrame:
    """Read the given date partitions as in ``read_events``, skipping any that do not exist."""
    partition_paths = [
        date_partition_path(path, day)
        for day in sorted(list_partition_dates(spark, path).intersection(days))
    ]
    return (
        _read(spark, path, partition_paths, needs)
        if partition_paths
        else empty_dataframe(spark, EVENT_SCHEMA)
    )


def validate_date_partitions(
    spark: SparkSession, path: str, days: Sequence[dt.date]
) -> dict[dt.date, FilesBySchema]:
    """Validate existing partitions in one pass and group each one's files for ``read_files``."""
    files_by_date = defaultdict(lambda: defaultdict(list))
    if days:
        scan = _scan_files(
            spark, path, [date_partition_path(path, day) for day in days], EVENT_SCHEMA
        )
        for schema, paths in _validate_and_group_files(scan, CORE_FIELDS).items():
            for file in paths:
                files_by_date[folder_day(file)][schema].append(file)
    return files_by_date


def read_files(
    spark: SparkSession,
    root: str,
    files_by_schema: FilesBySchema,
    ready_times: bool = False,
) -> DataFrame:
    """Read validated files under ``root`` into a single DataFrame."""
    scans = (
        _scan_files(spark, root, [*map(_escape_glob, paths)], schema, ready_times)
        for schema, paths in files_by_schema.items()
    )
    return (
        _union_by_name(scans)
        if files_by_schema
        else empty_dataframe(spark, EVENT_SCHEMA)
    )


def infer_event_schema(spark: SparkSession, path: str) -> StructType:
    """Infer one merged schema for all files at ``path``, as required for streaming reads."""
    schemas = list(
        _validate_and_group_files(
            _scan_files(spark, path, [path], EVENT_SCHEMA), CORE_FIELDS
        )
    )
    if len({tuple(_time_field_types(schema).values()) for schema in schemas}) > 1:
        raise SchemaError(f"The files in {path} store times in different types")
    return _union_by_name(
        empty_dataframe(spark, schema) for schema in schemas or [EVENT_SCHEMA]
    ).schema


def cast_times_to_string(events: DataFrame) -> DataFrame:
    """Cast timestamp-typed payload time fields to the UTC strings that all jobs expect."""
    for name, data_type in _time_field_types(events.schema).items():
        if data_type != StringType():
            payload = col("event").withField(name, _cast_to_string(name, data_type))
            events = events.withColumn("event", payload)
    return events


def read_date_window(
    spark: SparkSession, path: str, end_date: dt.date, depth: int = DEFAULT_DEPTH_DAYS
) -> DataFrame:
    """Read events in the ``depth``-day window ending on ``end_date``."""
    return read_days(spark, path, window_days(end_date, depth))


def nullify_empty_event_type(events: DataFrame) -> DataFrame:
    """Set empty event types to null, as in the lake: partition paths cannot distinguish the two."""
    return events.withColumn("event_type", expr("nullif(event_type, '')"))


def partitioned_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    """Return a writer that rebalances to limit small files and split skewed partitions."""
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    return writer.option("partitionOverwriteMode", "static")


def write_staging(events: DataFrame, path: str) -> None:
    """Append events to a staging directory."""
    partitioned_writer(events, ["date"]).mode("append").parquet(path)


def write_event_lake(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write events unchanged with the lake's partitioning. ``mode`` applies to the whole lake."""
    partitioned_writer(events, LAKE_PARTITION_COLUMNS).mode(mode).parquet(path)


def _require_readable(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There are no events at {path}")
    if list_interrupted_rewrites(spark, path):
        raise UnfinishedRewriteError(
            f"{path} is half rewritten; run the stopped job again"
        )


def _read(
    spark: SparkSession,
    root: str,
    paths: list[str],
    needs: Sequence[str],
    ready_times: bool = False,
) -> DataFrame:
    default_scan = _scan_files(spark, root, paths, EVENT_SCHEMA, ready_times)
    files_by_schema = _validate_and_group_files(default_scan, needs)
    if len(files_by_schema) > 1:
        return read_files(spark, root, files_by_schema, ready_times)
    schema = next(iter(files_by_schema), EVENT_SCHEMA)
    if schema == EVENT_SCHEMA:
        return default_scan
    return _scan_files(spark, root, paths, schema, ready_times)


def _scan_files(
    spark: SparkSession,
    root: str,
    paths: list[str],
    schema: StructType,
    ready_times: bool = False,
) -> DataFrame:
    reader = spark.read.schema(schema)
    if paths != [root]:
        reader = reader.option("basePath", root)
    events = reader.parquet(*paths).select(*schema.names)
    if ready_times:
        time_cols = (
            _cast_to_string(name, data_type)
            for name, data_type in _time_field_types(schema).items()
        )
        events = events.withColumn(PRECOMPUTED_TIME_TEXT_COL, coalesce(*time_cols))
    return cast_times_to_string(events)


def _cast_to_string(name: str, data_type: DataType) -> Column:
    field = f"event.{name}"
    return (to_utc_ntz(field) if data_type == TimestampType() else col(field)).cast(
        "string"
    )


def _validate_and_group_files(scan: DataFrame, needs: Sequence[str]) -> FilesBySchema:
    spark = scan.sparkSession

    def validate_group(paths: list[str]) -> StructType:
        file_schema = spark.read.parquet(_escape_glob(paths[0])).schema
        partition_fields = [
            EVENT_SCHEMA[name]
            for name in LAKE_PARTITION_COLUMNS
            if f"/{name}=" in paths[0]
        ]
        return validate_event_schema(
            StructType(file_schema.fields + partition_fields), paths[0], needs
        )

    groups = group_by_schema(spark, [unquote(uri) for uri in scan.inputFiles()])
    files_by_schema = defaultdict(list)
    for schema, paths in zip(run_concurrently(spark, validate_group, groups), groups):
        files_by_schema[schema] += paths
    return files_by_schema


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _time_field_types(schema: StructType) -> dict:
    return {name: schema["event"].dataType[name].dataType for name in TIME_FIELDS}


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
