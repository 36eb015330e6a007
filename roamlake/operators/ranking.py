"""Row ranking that avoids sorting an entire group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from roamlake.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1 in ``place``.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed group
    shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order``. Null keys form one group."""
    return top_per_group(rows, keys, order, 1).drop("place")


def with_rank(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global, 1-based row number as ``rank``. ``order`` must not produce ties."""
    sorted_df = materialize(
        rows.orderBy(*order)
        .withColumn("rank", monotonically_increasing_id())
        .withColumn("sorted_part", shiftright("rank", _ROW_BITS))
    )
    partition_sizes = dict(sorted_df.groupBy("sorted_part").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[int(sorted_part)]"
    )
    rank = expr(f"{partition_offset} + rank - shiftleft(sorted_part, {_ROW_BITS})")
    return sorted_df.withColumn("rank", rank).drop("sorted_part")
