"""General column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Spark pushes a filter below a projection by copying the projected expression into it. It does
    not do so for generators, and exploding a single-element array leaves the rows unchanged.
    """
    return explode(array(expr))


def row_count(alias: str) -> Column:
    """Return a ``count(*)`` aggregate with the given alias."""
    return F.expr(f"count(*) AS {alias}")
