"""Reference definitions of each result, written in DuckDB SQL.

The files in each package's ``sql`` directory are brute-force implementations that the tests compare
the Spark jobs against. A file can select from any other by name and can use the macros below.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_MACROS = {
    "km_between": (
        "(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({1}.lat - {0}.lat) / 2), 2)"
        " + cos(radians({0}.lat)) * cos(radians({1}.lat))"
        " * pow(sin(radians({1}.lon - {0}.lon) / 2), 2)))))"
    ),
    "readable_time": (
        r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        r"(\.\d{{1,6}})?') AND {0} >= '0001' THEN try_cast({0} AS TIMESTAMP) END"
    ),
    "plain_decimal": (
        r"CASE WHEN regexp_full_match({0}, ' *-?\d+([,.]\d+)? *')"
        " THEN try_cast(replace({0}, ',', '.') AS DOUBLE) END"
    ),
    "time_zone_of": (
        "CASE WHEN 'Australia/' || {0} IN (SELECT name FROM pg_timezone_names())"
        " THEN 'Australia/' || {0} ELSE 'Australia/Brisbane' END"
    ),
    "wall_time": "timezone({1}, timezone('UTC', {0}))",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_definition_sql(
    name: str, events_sql: str = "SELECT * FROM geo_events"
) -> str:
    """Build a single SQL statement that computes the named result over ``events_sql``."""
    return with_definitions(f"SELECT * FROM {name}", events_sql)


def with_definitions(query: str, events_sql: str = "SELECT * FROM geo_events") -> str:
    """Prepend the definitions that ``query`` transitively depends on as CTEs, and expand macros."""
    paths = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
    ctes = {"input_events": events_sql}

    def add_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in paths and name not in ctes:
                definition = paths[name].read_text(encoding="utf-8")
                add_dependencies(definition)
                ctes[name] = definition

    add_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].format(
            *map(str.strip, match[2].split(","))
        ),
        f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)",
    )
