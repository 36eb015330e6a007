"""Helpers for comparing Spark results with independently computed expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "geo_events geo_events_next cities suburbs city_edit_lines erasure_requests".split()
)


def query_table(tables_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``query_table`` as tuples."""
    return _to_tuples(query_table(tables_dir, sql))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(_to_tuples(df.select(*columns or ["*"]).toArrow()), key=_sort_key)


def collect_nested_rows(events: DataFrame) -> list[tuple]:
    """Collect nested rows as JSON so that they can be sorted and compared."""
    return collect_sorted(
        events.selectExpr(f"to_json(struct({', '.join(sorted(events.columns))}))")
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        is_equal = len(got) == len(wanted) and all(map(_values_equal, got, wanted))
        assert (
            is_equal
        ), f"{got} is not {wanted} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = query_table(tables_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> list[tuple]:
    def value_key(value: object) -> tuple:
        if value is None:
            return (2,)
        if isinstance(value, float):
            return (1,) if math.isnan(value) else (0, round(value, 7))
        return (0, value)

    return [value_key(value) for value in row]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
