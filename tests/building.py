"""Builders for small synthetic test inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamlake.operators.zoning import ZoneIndex
from roamlake.sources.schemas import EVENT_SCHEMA
from roamlake.sources.zones import parse_zones

Position = tuple[float | None, float | None]

# The coordinates are fictitious; only the city names matter, as they determine the time zones.
SYDNEY = (-30.0, 150.0)
PERTH = (-30.0, 116.0)
BUNBURY = (-35.0, 116.0)
NULL_POSITION = (None, None)
CITIES = [
    (1, "Sydney", "-30,0", "150,0"),
    (2, "Perth", "-30", "116"),
    (3, "Bunbury", "-35", "116"),
]

_PLACE_SCHEMA = pa.schema(
    {"id": pa.int64(), "city": pa.utf8(), "lat": pa.utf8(), "lng": pa.utf8()}
)


def day(text: str) -> dt.date:
    """Parse ``MM-DD`` as a date in 2022."""
    return dt.date.fromisoformat(f"2022-{text[:5]}")


def parse_timestamp(text: str) -> dt.datetime:
    """Parse ``MM-DD``, with an optional time of day, as a timestamp in 2022."""
    return dt.datetime.fromisoformat(f"2022-{text}")


def north_of(position: Position, km: float) -> Position:
    return position[0] + math.degrees(km / 6371), position[1]


def haversine_km(start: Sequence[float], end: Sequence[float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def make_event(
    event_type: str | None,
    time: str = "05-02",
    at: Position = SYDNEY,
    staged: str | None = None,
    **payload: object,
) -> dict:
    """Build an event whose partition date is ``staged``, defaulting to the date of ``time``."""
    fields = {"datetime": parse_timestamp(time).isoformat(" "), **payload}
    date = day(staged or time)
    return {
        "event": fields,
        "event_type": event_type,
        "lat": at[0],
        "lon": at[1],
        "date": date,
    }


def message(
    sender: int | None, *when_and_where, to: int | None = None, **others
) -> dict:
    return make_event(
        "message", *when_and_where, message_from=sender, message_to=to, **others
    )


def make_reaction(message_id: int | None, *when_and_where, **others) -> dict:
    return make_event("reaction", *when_and_where, message_id=message_id, **others)


def make_subscription(user: object, channel: int, *when_and_where, **others) -> dict:
    ids = {"user": str(user), "subscription_channel": channel}
    return make_event("subscription", *when_and_where, **ids, **others)


def make_event_table(events: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(events), to_arrow_schema(EVENT_SCHEMA))


def make_event_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_event_table(events))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema))), schema
    )


def make_zone_index(spark: SparkSession, cities: Sequence[tuple] = CITIES) -> ZoneIndex:
    return ZoneIndex(
        parse_zones(spark.createDataFrame(_make_arrow_table(cities, _PLACE_SCHEMA)))
    )


def stage_events(directory: Path, events: Iterable[dict] | pa.Table) -> str:
    """Append the events to a staging directory, writing one file per date partition."""
    table = events if isinstance(events, pa.Table) else make_event_table(events)
    directory.mkdir(exist_ok=True)
    pq.write_to_dataset(table, directory, partition_cols=["date"])
    return str(directory)


def write_city_csv(path: Path, cities: Sequence[tuple] = CITIES) -> str:
    lines = ["id;city;lat;lng", *(";".join(map(str, city)) for city in cities)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def write_tables(
    directory: Path,
    events: Iterable[dict],
    next_events: Iterable[dict] = (),
    cities: Sequence[tuple] = CITIES,
    suburbs: Sequence[tuple] = CITIES,
    edit_lines: Sequence[str] = (),
) -> str:
    """Write each input table to ``directory`` as Parquet and return the directory path."""
    line_schema = pa.schema({"line_no": pa.int64(), "line": pa.utf8()})
    for name, table in {
        "geo_events": make_event_table(events),
        "geo_events_next": make_event_table(next_events),
        "cities": _make_arrow_table(cities, _PLACE_SCHEMA),
        "suburbs": _make_arrow_table(suburbs, _PLACE_SCHEMA),
        "city_edit_lines": _make_arrow_table(
            enumerate(edit_lines, start=1), line_schema
        ),
        "erasure_requests": pa.table(
            {"requester": [" 9 ", "101", "0102", "guest-é", "", None]}
        ),
    }.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file under a directory to its modification time."""
    paths = Path(directory).rglob("*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def _make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
