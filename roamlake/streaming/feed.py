"""Source, trigger and state management shared by the streaming jobs.

State is stored in Parquet and processed with batch queries. Spark's built-in state stores would
send a hot key to a single task and silently drop rows older than the watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from roamlake.sources.events import infer_event_schema, cast_times_to_string
from roamlake.sources.logs import LogSpec
from roamlake.sources.publishing import recover_interrupted_rewrites
from roamlake.sources.scratch import materialize, scratch_space

# How far an event time may lag or lead its staging date before it is considered invalid.
MAX_DELAY_DAYS = 3
MAX_AHEAD_DAYS = 1

# By default, Spark skips a new file that was last modified a week before the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class EventFeed:
    """A job's streaming source of staging files. Every job needs its own ``checkpoint_path``.

    Without ``interval_seconds``, the job processes the available files and stops. Jobs that expire
    state retain it for an extra ``backdated_days`` to allow for out-of-order files. Jobs that
    append to a change log compact it every ``compact_every`` batches.
    """

    staging_path: str
    checkpoint_path: str
    interval_seconds: int | None = None
    files_per_batch: int | None = None
    backdated_days: int = 14
    compact_every: int = 100

    def events(self, spark: SparkSession) -> DataFrame:
        """Return the event stream, with its schema inferred from the files present at startup."""
        schema = infer_event_schema(spark, self.staging_path)
        reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return cast_times_to_string(
            reader.parquet(self.staging_path).select(*schema.names)
        )

    def run(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler(batch, batch_id)`` for each micro-batch. The handler must be idempotent.

        Each batch is materialized once and read in the session that started the stream, because the
        stream's own session disables adaptive query execution, including skew join optimization.
        """
        spark = stream.sparkSession

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_space(spark):
                handler(materialize(batch, reader=spark), batch_id)

        sink = stream.writeStream.foreachBatch(run_batch)
        if self.interval_seconds:
            sink = sink.trigger(processingTime=f"{self.interval_seconds} seconds")
        else:
            sink = sink.trigger(availableNow=True)
        query = sink.start(checkpointLocation=f"{self.checkpoint_path}/{name}")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def state_path(self, name: str) -> str:
        """Return the path of one of the job's state tables."""
        return f"{self.checkpoint_path}/tables/{name}"

    def open_log(
        self, spark: SparkSession, log: LogSpec, path: str, batch_id: int
    ) -> DataFrame:
        """Recover and compact the log as needed, then return the batch's unmerged initial state."""

        def read_prior_records() -> DataFrame:
            df = log.rows(spark, path)
            return df.filter(f"batch < {batch_id}") if "batch" in df.columns else df

        recover_interrupted_rewrites(spark, path)
        if batch_id and batch_id % self.compact_every == 0:
            log.compact(read_prior_records(), path)
        return read_prior_records()


def has_plausible_time() -> Column:
    """Check whether ``event_time`` is within the allowed range of the staging ``date``."""
    return expr(
        f"datediff(date, event_time) BETWEEN -{MAX_AHEAD_DAYS} AND {MAX_DELAY_DAYS}"
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a Parquet table exactly once. A retry overwrites its own partition."""
    df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")
