"""Test helpers that capture row counts and query plans for a job's intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock
from urllib.parse import urlparse

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter


@contextmanager
def stored_row_counts() -> Iterator[list[int]]:
    """Record the row count and print the plan of each Parquet table written in this context."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str, **options) -> None:
        writer._df.explain()
        original_write(writer, path, **options)
        counts.append(ds.dataset(urlparse(path).path).count_rows())

    with mock.patch.object(DataFrameWriter, "parquet", write_and_count):
        yield counts


@contextmanager
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Record the path and formatted plan of each Parquet table written in this context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        explain = writer._spark._jvm.PythonSQLUtils.explainString
        plans.append((path, explain(writer._df._jdf.queryExecution(), "formatted")))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield plans
