"""Tables of embeddings, and their form inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from roamlake.llm.frames import column

# NaN sorts above infinity, so the first test rejects it too.
_VALID_VECTOR_SQL = """
    array_max(vector) < double('inf') AND array_min(vector) > double('-inf')
    AND (array_max(vector) != 0 OR array_min(vector) != 0)
    AND NOT exists(vector, x -> x IS NULL)
"""


def deduplicate_vectors_by_id(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str | None = None
) -> DataFrame:
    """``id``, ``vector`` and ``label`` for each non-null integer id.

    A vector that is empty or zero, or has a null or non-finite component, becomes null. An id that
    repeats keeps its greatest usable vector. Without ``label_col``, all rows have the same label.
    """
    named = rows.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).alias("vector"),
        (column(label_col) if label_col else lit(0)).alias("label"),
    )
    return (
        named.filter("id IS NOT NULL")
        .withColumn("vector", expr(f"if({_VALID_VECTOR_SQL}, vector, NULL)"))
        .groupBy("id")
        .agg(F.max(struct("vector", "label")).alias("chosen"))
        .select("id", "chosen.*")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in their own type."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
