"""Anonymized weekly activity, aggregated to grid cells coarse enough to hide individual senders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roamlake.functions.columns import row_count
from roamlake.operators.events import distinct_activity, with_calendar_periods
from roamlake.operators.joins import skew_join
from roamlake.sources import files
from roamlake.sources.events import read_events
from roamlake.sources.publishing import write_mart
from roamlake.sources.scratch import materialize, scratch_space

CELLS_PER_DEGREE = (256, 128, 64, 32, 16, 8, 4, 2, 1)
_CELL_KEY = ["week", "cell_y", "cell_x"]


def release_anonymous_activity(
    spark: SparkSession, lake_path: str, output_path: str, min_senders: int = 5
) -> None:
    """Publish ``anonymize_activity`` output, which has no user IDs, text or exact positions."""
    files.require_disjoint_paths(spark, lake_path, output_path)
    with scratch_space(spark):
        events = read_events(spark, lake_path, needs=["message_from"])
        write_mart(anonymize_activity(events, min_senders), output_path)


def anonymize_activity(events: DataFrame, min_senders: int = 5) -> DataFrame:
    """Count distinct geolocated ``events`` and their ``senders`` per week and grid cell.

    A cell is released if it has at least ``min_senders`` senders, counting only events not already
    released in a finer cell. Other events roll up to a parent cell twice as wide. Events remaining
    after the coarsest level form one row per week with no location, in which
    ``cells_per_degree``, ``cell_y`` and ``cell_x`` are 0.
    """

    def aggregate_by_sender(
        df: DataFrame, cell_y_expr: str, cell_x_expr: str
    ) -> DataFrame:
        binned = df.withColumns(
            {"cell_y": expr(cell_y_expr), "cell_x": expr(cell_x_expr)}
        )
        return binned.groupBy(*_CELL_KEY, "sender_id").agg(
            F.sum("events").alias("events")
        )

    def aggregate_by_cell(senders: DataFrame, level: int) -> DataFrame:
        cells = senders.groupBy(*_CELL_KEY).agg(
            F.sum("events").alias("events"), row_count("senders")
        )
        return cells.selectExpr(
            "week", f"{level} AS cells_per_degree", *cells.columns[1:]
        )

    sent_events = with_calendar_periods(
        distinct_activity(events.filter("event.message_from IS NOT NULL"))
    )
    finest_cell = (
        f"int(floor({coord} * {CELLS_PER_DEGREE[0]}))" for coord in ("lat", "lon")
    )
    pending = aggregate_by_sender(
        sent_events.withColumn("events", lit(1)), *finest_cell
    )
    released = []
    for level in CELLS_PER_DEGREE:
        pending = materialize(pending)
        released.append(
            aggregate_by_cell(pending, level).filter(col("senders") >= min_senders)
        )
        remaining = skew_join(
            pending, released[-1].select(*_CELL_KEY), _CELL_KEY, "left_anti"
        )
        pending = aggregate_by_sender(
            remaining, "shiftright(cell_y, 1)", "shiftright(cell_x, 1)"
        )
    return reduce(
        DataFrame.union,
        [*released, aggregate_by_cell(aggregate_by_sender(remaining, "0", "0"), 0)],
    )
