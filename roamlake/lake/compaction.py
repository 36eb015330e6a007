"""Compaction of the small files created by appends."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod

from roamlake.functions.columns import row_count
from roamlake.lake.loading import prepare_for_writing
from roamlake.sources import files
from roamlake.sources.events import LAKE_PARTITION_COLUMNS, read_days
from roamlake.sources.publishing import empty_dataframe, overwrite_partitions
from roamlake.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024**2

# Each pass compacts whole days up to roughly this size, which limits temporary storage use.
BYTES_PER_PASS = 1024**4

_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY,"
    " date DATE, event_type STRING"
)
_PARTITION_DIR_EXPR = "concat_ws('/', date, event_type) AS folder"


def get_partition_sizes(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per ``date`` and ``event_type``."""
    if files.find_data_file(spark, lake_path):
        listing = (
            spark.read.format("binaryFile").schema(_FILE_LISTING_SCHEMA).load(lake_path)
        )
    else:
        listing = empty_dataframe(spark, _FILE_LISTING_SCHEMA)
    return listing.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        row_count("files"), expr("sum(length) AS bytes")
    )


def compact_event_lake(
    spark: SparkSession, lake_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition that has more files than its size requires. Rows are unchanged.

    Returns the result of ``get_partition_sizes`` from before compaction.
    """
    prepare_for_writing(spark, lake_path)
    sizes_before = materialize(get_partition_sizes(spark, lake_path))
    target_files_expr = f"ceil(bytes / {target_bytes}) AS wanted_files"
    fragmented = sizes_before.selectExpr(
        "*", _PARTITION_DIR_EXPR, target_files_expr
    ).filter("files > wanted_files")
    file_counts = fragmented.select("folder", "wanted_files")

    def repartition_for_write(df: DataFrame) -> DataFrame:
        # Hash the file name and row index so that duplicate rows are also distributed evenly.
        salt_expr = "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
        return (
            df.selectExpr("*", _PARTITION_DIR_EXPR, salt_expr)
            .join(file_counts, "folder")
            .repartition("folder", pmod("place", "wanted_files"))
            .select(*df.columns)
        )

    days_by_pass = defaultdict(list)
    cumulative_bytes = 0
    for day, day_bytes in sorted(fragmented.groupBy("date").sum("bytes").collect()):
        days_by_pass[cumulative_bytes // BYTES_PER_PASS].append(day)
        cumulative_bytes += day_bytes
    for days in days_by_pass.values():
        events = read_days(spark, lake_path, days).selectExpr("*", _PARTITION_DIR_EXPR)
        events_to_compact = events.join(file_counts, "folder", "left_semi").drop(
            "folder"
        )
        overwrite_partitions(
            events_to_compact, lake_path, LAKE_PARTITION_COLUMNS, repartition_for_write
        )
    return sizes_before
