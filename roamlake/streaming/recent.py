"""File-based state store for a stream's recent rows.

Each batch writes its rows to its own segment directory and reads only the segments that overlap
its date window. State is evicted by reusing the directory of an expired segment. Marker files
record which batch owns each segment, so a retried batch finds the same directory and the same
previous state.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_date, when

from roamlake.sources import files
from roamlake.sources.publishing import empty_dataframe
from roamlake.streaming.feed import EventFeed, append_batch

_MIN_EPOCH_DAY = -(10**7)


class _Watermark(NamedTuple):
    """A batch's segment, date range and eviction watermark, with dates as epoch days.

    Rows dated on or before ``forgotten`` may have been evicted after this batch.
    """

    batch_id: int
    segment: int
    first_day: int
    last_day: int
    forgotten: int

    def marker(self, root: str) -> str:
        return f"{root}/claims/{'_'.join(map(str, self))}"

    def folder(self, root: str) -> str:
        return f"{root}/segment-{self.segment}"


def late_rows_path(output_path: str) -> str:
    """Return the side output path for rows that arrived after the state they need was evicted."""
    return f"{output_path.rstrip('/')}.overdue"


def update_and_load_state(
    feed: EventFeed,
    batch: DataFrame,
    batch_id: int,
    columns: Sequence[str],
    window_days: int,
    output_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Save the given ``columns`` of a batch, which must include ``date``, to the state store.

    Returns the batch without its late rows, which go to the side output, and the state rows from
    previous batches that fall within ``window_days`` of its date range.
    """
    spark = batch.sparkSession
    root = feed.state_path("recent")
    names = (
        path.rpartition("/")[2]
        for path in files.glob_paths(spark, f"{root}/claims/[0-9]*")
    )
    watermarks = sorted(_Watermark(*map(int, name.split("_"))) for name in names)
    current = (
        watermarks.pop() if watermarks and watermarks[-1].batch_id == batch_id else None
    )
    day = unix_date("date")
    is_on_time = day - window_days > (
        watermarks[-1].forgotten if watermarks else _MIN_EPOCH_DAY
    )
    on_time_day = when(is_on_time, day)
    first_day, last_day, late_count = batch.agg(
        F.min(on_time_day), F.max(on_time_day), count_if(~is_on_time)
    ).first()
    if late_count:
        append_batch(batch.filter(~is_on_time), late_rows_path(output_path), batch_id)
    on_time_rows = batch.filter(is_on_time)
    new_state = on_time_rows.select(*columns)
    previous_state = empty_dataframe(spark, new_state.schema)
    if first_day is None:
        return on_time_rows, previous_state
    retention_days = window_days + feed.backdated_days
    current = current or _advance_watermark(
        spark, root, watermarks, batch_id, first_day, last_day, retention_days
    )
    new_state.write.parquet(current.folder(root), mode="overwrite")
    low = first_day - window_days
    high = last_day + window_days
    if segment_paths := [
        w.folder(root) for w in watermarks if w.last_day >= low and w.first_day <= high
    ]:
        previous_state = (
            spark.read.schema(new_state.schema)
            .parquet(*segment_paths)
            .filter(day.between(low, high))
        )
    return on_time_rows, previous_state


def _advance_watermark(
    spark: SparkSession,
    root: str,
    previous: list[_Watermark],
    batch_id: int,
    first_day: int,
    last_day: int,
    retention_days: int,
) -> _Watermark:
    """Record the batch's watermark, reusing the oldest segment if it has expired.

    Both this batch and the previous one must be past the segment's retention period, so a single
    bad date cannot trigger eviction.
    """
    evicted_through = previous[-1].forgotten if previous else _MIN_EPOCH_DAY
    watermark = _Watermark(
        batch_id, len(previous), first_day, last_day, evicted_through
    )
    oldest = min(previous, key=lambda w: w.last_day, default=None)
    if (
        oldest
        and oldest.last_day < min(first_day, previous[-1].last_day) - retention_days
    ):
        watermark = watermark._replace(
            segment=oldest.segment, forgotten=max(evicted_through, oldest.last_day)
        )
        files.change_mark(spark, oldest.marker(root), watermark.marker(root))
    else:
        files.mark(spark, watermark.marker(root))
    return watermark
