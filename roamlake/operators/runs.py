"""Gaps-and-islands detection of same-label runs in each user's history, such as stays in a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from roamlake.functions.times import time_slot

BLOCK_SECONDS = 14 * 24 * 3600


def find_consecutive_runs(
    df: DataFrame, time_column: str, label: str, peak: str = "0"
) -> DataFrame:
    """Return one row per run of consecutive rows with the same non-null label for a ``user_id``.

    ``df`` must have at most one row per user and minute. The result has the run's ``label``, 1-based
    ``run_no``, ``first_at``, ``last_at``, ``length`` in rows and maximum ``peak``, plus
    ``previous_label`` and ``previous_at`` from the preceding row and ``next_at`` from the next row.

    To avoid processing a user's full history in one task, runs are first found within two-week
    blocks. Only the first and last run of each block are then merged across block boundaries.
    """
    single_row_runs_df = df.selectExpr(
        "user_id",
        f"{label} AS label",
        "1L AS run_no",
        f"{time_column} AS first_at",
        f"{time_column} AS last_at",
        "1L AS length",
        f"{peak} AS peak",
        "NULL AS previous_label",
        "NULL AS previous_at",
        "NULL AS next_at",
    )
    block = time_slot("first_at", BLOCK_SECONDS)
    is_interior_run = expr("previous_at IS NOT NULL AND next_at IS NOT NULL")
    merged_df = _merge_adjacent_runs(
        _merge_adjacent_runs(single_row_runs_df, block), when(is_interior_run, block)
    )
    # The last run starting in a block has the correct run_no, so derive the others from it.
    descending_window = "OVER (PARTITION BY user_id, lane ORDER BY first_at DESC)"
    run_no = expr(
        f"first(run_no) {descending_window} - row_number() {descending_window} + 1"
    )
    return merged_df.withColumn("lane", block).withColumn("run_no", run_no).drop("lane")


def _merge_adjacent_runs(runs_df: DataFrame, partition_key: Column) -> DataFrame:
    """Merge adjacent runs that have the same label, per user and ``partition_key``.

    The last run of a block also increments ``run_no`` to account for that block's interior runs.
    """
    window = "OVER (PARTITION BY user_id, lane ORDER BY first_at)"
    lag_lead_columns = {
        "previous_label": expr(f"coalesce(previous_label, lag(label) {window})"),
        "previous_at": expr(f"coalesce(previous_at, lag(last_at) {window})"),
        "next_at": expr(f"coalesce(next_at, lead(first_at) {window})"),
    }
    run_increment = "if(label <=> previous_label, 0, greatest(1, run_no - 1))"
    return (
        runs_df.withColumn("lane", partition_key)
        .withColumns(lag_lead_columns)
        .withColumn("run_no", expr(f"sum({run_increment}) {window}"))
        .groupBy("user_id", "lane", "run_no", "label")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(length) AS length"),
            expr("max(peak) AS peak"),
            expr("min_by(previous_label, first_at) AS previous_label"),
            expr("min_by(previous_at, first_at) AS previous_at"),
            expr("max_by(next_at, first_at) AS next_at"),
        )
    )
