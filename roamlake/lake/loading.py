"""Load date partitions from staging into the lake.

Each day is a separate Spark write that overwrites its partition. A STARTED marker is set before the
write and changed to DONE after it, so a load can be interrupted at any point and incomplete days
are rewritten on retry. All other days in the lake count as complete, whichever job wrote them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from roamlake.session import run_concurrently
from roamlake.sources import files
from roamlake.sources.events import (
    DEFAULT_DEPTH_DAYS,
    LAKE_PARTITION_COLUMNS,
    validate_date_partitions,
    date_partition_path,
    days_between,
    folder_day,
    read_files,
    list_partition_dates,
    window_days,
)
from roamlake.sources.publishing import recover_interrupted_rewrites

_LOAD_MARKERS_DIR = "_loads"


def ingest_event_window(
    spark: SparkSession,
    staging_path: str,
    lake_path: str,
    end_date: dt.date,
    depth: int = DEFAULT_DEPTH_DAYS,
) -> list[dt.date]:
    """Load the ``depth`` days ending on ``end_date``, and return the days written."""
    return load_days(spark, staging_path, lake_path, window_days(end_date, depth))


def ingest_new_days(
    spark: SparkSession,
    staging_path: str,
    lake_path: str,
    end_date: dt.date,
    depth: int = DEFAULT_DEPTH_DAYS,
) -> list[dt.date]:
    """Load the missing or incomplete days in the window, and return the days written.

    Completed days are skipped even if staging has changed; ``reconcile_lake`` detects those.
    """
    pending_days = set(window_days(end_date, depth)) - get_loaded_days(spark, lake_path)
    return load_days(spark, staging_path, lake_path, pending_days)


def backfill_lake_days(
    spark: SparkSession,
    staging_path: str,
    lake_path: str,
    first_day: dt.date,
    last_day: dt.date,
    spare_unstaged: bool = False,
) -> list[dt.date]:
    """Overwrite each day in an inclusive range with its staged rows, and return the days written.

    Days missing from staging are emptied in the lake unless ``spare_unstaged`` is set.
    """
    days = days_between(first_day, last_day)
    return load_days(spark, staging_path, lake_path, days, spare_unstaged)


def get_loaded_days(spark: SparkSession, lake_path: str) -> set[dt.date]:
    """Return the days that have rows in the lake and no incomplete load."""
    days_with_data = map(
        folder_day, files.glob_paths(spark, f"{lake_path}/date=*/event_type=*")
    )
    return set(days_with_data) - get_incomplete_days(spark, lake_path)


def get_incomplete_days(spark: SparkSession, lake_path: str) -> set[dt.date]:
    """Return the days whose latest load started but did not complete."""
    return set(
        map(
            folder_day,
            files.glob_paths(spark, f"{lake_path}/{_LOAD_MARKERS_DIR}/date=*/STARTED"),
        )
    )


def load_days(
    spark: SparkSession,
    staging_path: str,
    lake_path: str,
    days: Iterable[dt.date],
    spare_unstaged: bool = True,
    before_finishing: Callable[[dt.date], None] | None = None,
) -> list[dt.date]:
    """Overwrite the given date partitions in the lake with staged data, without a shuffle.

    Every file's schema is validated before any day is written. ``before_finishing`` is called after
    each day is written; if it raises, that day remains marked as incomplete.
    """
    files.require_disjoint_paths(spark, staging_path, lake_path)
    days = set(days)
    staged_days = sorted(list_partition_dates(spark, staging_path) & days)
    files.make_folder(spark, lake_path)
    prepare_for_writing(spark, lake_path)
    staged_files = validate_date_partitions(spark, staging_path, staged_days)

    def load_day(day: dt.date) -> None:
        marker_dir = date_partition_path(f"{lake_path}/{_LOAD_MARKERS_DIR}", day)
        events = read_files(spark, staging_path, staged_files.get(day, {})).drop("date")
        files.create_marker(
            spark, f"{marker_dir}/STARTED", instead_of=f"{marker_dir}/DONE"
        )
        writer = events.write.option("partitionOverwriteMode", "static").partitionBy(
            "event_type"
        )
        writer.parquet(date_partition_path(lake_path, day), mode="overwrite")
        if before_finishing:
            before_finishing(day)
        files.change_mark(spark, f"{marker_dir}/STARTED", f"{marker_dir}/DONE")

    target_days = (
        staged_days
        if spare_unstaged
        else sorted({*staged_days, *list_partition_dates(spark, lake_path) & days})
    )
    run_concurrently(spark, load_day, target_days)
    return target_days


def prepare_for_writing(spark: SparkSession, lake_path: str) -> None:
    """Check that a batch job can write to the lake, and recover any interrupted rewrites."""
    if not files.exists(spark, lake_path):
        raise FileNotFoundError(f"There is no lake at {lake_path}")
    if files.exists(spark, f"{lake_path}/_spark_metadata"):
        raise ValueError(
            f"A file sink owns {lake_path}; readers would not see other jobs' files"
        )
    recover_interrupted_rewrites(spark, lake_path, LAKE_PARTITION_COLUMNS)
