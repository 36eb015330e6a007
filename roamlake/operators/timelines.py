"""Lookback windows over each user's events, with high-volume users split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from roamlake.functions.columns import prevent_filter_pushdown, row_count
from roamlake.operators.joins import broadcast_if_small
from roamlake.sources.scratch import materialize_and_measure

ROWS_PER_SLICE = 50_000

SLICE_KEY = ["user_id", "slice"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Timelines:
    """The rows of each ``user_id``, ordered by all other columns from left to right.

    Randomly sampled rows act as boundaries that range-partition each timeline into numbered slices.
    Users with more rows are spread over more tasks, even if all rows share a timestamp. Nearly
    every user has only slice 0. The boundaries affect load balancing, never the results.

    ``cuts`` holds the boundaries per user, or is None if no timeline needs splitting.
    """

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self._order = ", ".join(name for name in df.columns if name != "user_id")
        boundaries_df, (self._cut_count, self._most_cuts) = materialize_and_measure(
            df.sample(1 / ROWS_PER_SLICE, seed=1)
            .groupBy("user_id")
            .agg(expr(f"sort_array(collect_set(struct({self._order}))) AS cuts"))
            .filter("size(cuts) > 1"),
            "struct(sum(size(cuts)) AS total, max(size(cuts)) AS most)",
        )
        self.cuts: DataFrame | None = boundaries_df if self._cut_count else None

    def distinct_rows(self) -> DataFrame:
        """Deduplicate rows, adding ``copies``, ``slice`` and ``is_cut`` (true for split timelines)."""
        return self._sliced(
            self._rows.groupBy(*self._rows.columns).agg(row_count("copies"))
        )

    def looking_back(self, value_expr: str) -> DataFrame:
        """Return ``distinct_rows`` with the ``earliest`` and ``latest`` preceding non-null values."""
        slice_window = f"OVER (PARTITION BY user_id, slice ORDER BY {self._order} {_PRECEDING_ROWS_FRAME})"
        df = self.distinct_rows().selectExpr(
            "*",
            f"first({value_expr}, true) {slice_window} AS earliest",
            f"last({value_expr}, true) {slice_window} AS latest",
        )
        if self.cuts is not None:
            carryover_df = broadcast_if_small(
                self._carried_over(value_expr), self._cut_count
            )
            df = df.join(carryover_df, SLICE_KEY, "left").withColumns(
                {
                    "earliest": coalesce("carried.earliest", "earliest"),
                    "latest": coalesce("latest", "carried.latest"),
                }
            )
        return df.drop("slice", "is_cut", "carried")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's ``slice``, the number of boundaries before it, using binary search."""
        if self.cuts is None:
            return df.selectExpr("*", "0 AS slice", "false AS is_cut")
        sliced_df = df.join(
            broadcast_if_small(self.cuts, self._cut_count), "user_id", "left"
        )
        sliced_df = sliced_df.selectExpr(
            "*", "0 AS slice", "cuts IS NOT NULL AS is_cut"
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_after_boundary = (
                f"get(cuts, slice + {2**bit - 1}) < struct({self._order})"
            )
            updated_slice = expr(f"slice + if({is_after_boundary}, {2**bit}, 0)")
            sliced_df = sliced_df.withColumn(
                "slice", prevent_filter_pushdown(updated_slice)
            )
        return sliced_df.drop("cuts")

    def _carried_over(self, value_expr: str) -> DataFrame:
        """For each slice after slice 0, return the first and last non-null values of earlier slices."""
        sort_key = f"struct({self._order})"
        slice_endpoints_df = (
            self._sliced(self._rows.filter(f"{value_expr} IS NOT NULL"))
            .filter("is_cut")
            .groupBy(*SLICE_KEY)
            .agg(
                expr(f"min_by({value_expr}, {sort_key}) AS earliest"),
                expr(f"max_by({value_expr}, {sort_key}) AS latest"),
            )
        )
        cumulative_window = "OVER (PARTITION BY user_id ORDER BY slice)"
        return (
            self.cuts.selectExpr("user_id", "posexplode(cuts) AS (slice, cut)")
            .join(slice_endpoints_df, SLICE_KEY, "left")
            .selectExpr(
                "user_id",
                "slice + 1 AS slice",
                f"struct(first(earliest, true) {cumulative_window} AS earliest,"
                f" last(latest, true) {cumulative_window} AS latest) AS carried",
            )
        )


def positions_as_of(events_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """As-of join each event to the latest position of its ``user_id`` at or before ``event_time``.

    Returns the distinct events with their number of ``copies`` and a ``last_seen`` struct
    (``event_time``, ``lat``, ``lon``), which is null if no position matches. Ties between positions
    with the same timestamp are broken by lowest ``lat``, then lowest ``lon``.
    """
    history_df = positions_df.selectExpr(
        "user_id", "event_time", "false AS is_moment", "-lat AS south", "-lon AS west"
    )
    combined_df = history_df.unionByName(
        events_df.withColumn("is_moment", lit(True)), allowMissingColumns=True
    )
    position_expr = (
        "if(is_moment, NULL, struct(event_time, -south AS lat, -west AS lon))"
    )
    return (
        Timelines(combined_df)
        .looking_back(position_expr)
        .filter("is_moment")
        .selectExpr(*events_df.columns, "copies", "latest AS last_seen")
    )
