"""Group Parquet files by schema, reading their footers on the executors."""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group files that have the same column names and types."""
    if len(paths) < 2:
        return [[path] for path in paths]
    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    groups = defaultdict(list)
    for path, signature in paths_df.mapInArrow(
        _add_schema_signatures, "path STRING, columns STRING"
    ).collect():
        groups[signature].append(path)
    return sorted(map(sorted, groups.values()))


def _add_schema_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = [
            _read_schema_signature(path) for path in batch["path"].to_pylist()
        ]
        yield batch.append_column("columns", pa.array(signatures, pa.string()))


def _read_schema_signature(path: str) -> str:
    """Return a hash of the file's schema, or its path if Arrow cannot open it.

    The fallback puts the file in its own group, so Spark can either read it or report the error.
    """
    try:
        footer = pq.read_metadata(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
    except (OSError, pa.ArrowException):
        return path
    columns = [
        (field.name, str(field.type)) for field in footer.schema.to_arrow_schema()
    ]
    return hashlib.sha256(repr(columns).encode()).hexdigest()
