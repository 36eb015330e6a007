"""Erase user data from the lake, the marts and their summaries."""

from __future__ import annotations

import datetime as dt
import warnings
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roamlake.lake.loading import prepare_for_writing
from roamlake.plans.publish import refresh_marts
from roamlake.sources import files
from roamlake.sources.events import (
    LAKE_PARTITION_COLUMNS,
    date_partition_path,
    read_days,
    read_events,
)
from roamlake.sources.publishing import (
    list_orphaned_journal_entries,
    overwrite_partitions,
)
from roamlake.sources.scratch import materialize, scratch_space

_ACTOR_FIELDS = ("message_from", "reaction_from", "user")
_PARTITION_EXPR = "concat_ws('/', date, event_type) AS _folder"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def erase_users(
    spark: SparkSession,
    lake_path: str,
    cities_path: str,
    output_dir: str,
    requests_path: str,
    run_date: dt.date | None = None,
    suspects_path: str | None = None,
) -> None:
    """Delete the events of each ``requester``, null them out as recipients, and rebuild the marts.

    Requesters are trimmed and matched exactly, with IDs compared as decimal strings. Only
    partitions that reference a requester are rewritten, and an interrupted erasure is safe to
    rerun. If interrupted jobs have left orphaned journal entries, a warning lists their
    directories, which an operator must delete.
    """
    prepare_for_writing(spark, lake_path)
    with scratch_space(spark):
        requests = spark.read.parquet(requests_path).selectExpr(
            "trim(requester) AS name"
        )
        _erase_in_lake(
            spark, lake_path, materialize(requests.filter("name != ''").distinct())
        )
    refresh_marts(spark, lake_path, cities_path, output_dir, run_date, suspects_path)
    table_globs = (lake_path, f"{output_dir}/*", f"{output_dir}/*.summaries/*")
    if orphans := [
        entry
        for glob in table_globs
        for entry in list_orphaned_journal_entries(spark, glob)
    ]:
        warnings.warn(
            f"Delete these leftovers, which may hold erased users: {', '.join(orphans)}"
        )


def _erase_in_lake(spark: SparkSession, lake_path: str, requesters: DataFrame) -> None:
    affected_partitions = materialize(
        _flag_rows_for_erasure(read_events(spark, lake_path), requesters)
        .groupBy(*LAKE_PARTITION_COLUMNS, "_folder")
        .agg(
            expr("any(_own OR _addressed) AS named"),
            expr("every(_own) AS nothing_left"),
        )
        .filter("named")
    )
    partitions = affected_partitions.collect()
    if not partitions:
        return
    events = read_days(spark, lake_path, {partition.date for partition in partitions})
    redacted_recipient = expr("if(_addressed, NULL, event.message_to)")
    retained_events = (
        _flag_rows_for_erasure(events, requesters)
        .join(affected_partitions, "_folder", "left_semi")
        .filter("NOT _own")
        .withColumn("event", col("event").withField("message_to", redacted_recipient))
        .select(*events.columns)
    )
    # Rows are read partition by partition, so no shuffle is needed to keep the file count low.
    overwrite_partitions(
        retained_events, lake_path, LAKE_PARTITION_COLUMNS, arrange=lambda df: df
    )
    # The overwrite only touches partitions that still have rows, so empty the others explicitly.
    empty_df = spark.createDataFrame([], events.drop(*LAKE_PARTITION_COLUMNS).schema)
    for partition in (partition for partition in partitions if partition.nothing_left):
        for path in files.glob_paths(
            spark, f"{date_partition_path(lake_path, partition.date)}/event_type=*"
        ):
            if unquote(path.rpartition("/event_type=")[2]) == (
                partition.event_type or _HIVE_DEFAULT_PARTITION
            ):
                empty_df.write.parquet(path, mode="overwrite")


def _flag_rows_for_erasure(events: DataFrame, requesters: DataFrame) -> DataFrame:
    """Flag rows whose actor (``_own``) or recipient (``_addressed``) requested erasure.

    Also adds ``_folder``, which identifies the row's partition.
    """
    joined = events
    for field in (*_ACTOR_FIELDS, "message_to"):
        join_condition = expr(f"string(event.{field}) = _erased_{field}")
        joined = joined.join(
            requesters.toDF(f"_erased_{field}"), join_condition, "left"
        )
    return joined.selectExpr(
        "*",
        _PARTITION_EXPR,
        f"coalesce({', '.join(f'_erased_{field}' for field in _ACTOR_FIELDS)}) IS NOT NULL AS _own",
        "_erased_message_to IS NOT NULL AS _addressed",
    )
