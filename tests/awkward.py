"""Small synthetic tables with many ties, boundary values and malformed records."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

from tests.building import Position, write_tables

CITIES = [
    (9, "Sydney", "-33,8700", "151,2100"),
    (4, 'Twin; of "Sydney"', "-33.87", " 151.21 "),
    (10, "Lord_Howe", "-33,8760", "151,2230"),
    (2, "St Ombré", "-16,8000", "179,9990"),
    (7, "St Ombré", "-16,8030", "-179,9960"),
    (10**17 + 3, "Adelaide", "-34,9300", "138,6000"),
    (5, " perth ", "89,9990", "10"),
    (6, "Swapped", "151,2", "-33,8"),
    (8, "Unknown", "n/a", ""),
]
EDIT_LINES = [
    "id;city;lat;lng",
    "4;Darwin;-33,8700;151,2100",
    " 10 ; Lord_Howe ; -33,8800 ; 151,2300 ",
    "11;New;-34,9;138,7",
    "011;Newer;-34.9310;138.6040",
    "11;;-1;1",
    "",
    "  ",
    "6;Repaired;0;0",
    "x;Bad id;1;1",
    "1234567890123456789;Long id;1;1",
    "12;Too few;1",
    "13;Too many;1;1;",
    "14;Exponent;1e1;1",
    "9;Sydney;-33.87;151.210",
]

_CLUSTER_CENTRES = [
    (-33.873, 151.216),
    (-16.801, 180.0),
    (-34.93, 138.6),
    (89.997, 0.0),
    (0.0, 0.0),
]
_BOUNDARY_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (-33.87, 151.21),
    (90.0, 180.0),
    (-90.0, -180.0),
]
_INVALID_POSITIONS = [
    (None, None),
    (1.0, None),
    (math.nan, 1.0),
    (999.0, 999.0),
    (1.0, math.inf),
]
# Synthetic malformed timestamps.
_INVALID_TIMES = [
    "",
    "n/a",
    "2022-04-31 10:15:00",
    "2022-04-01 24:00:00",
    "2022-04-01T10:15:00",
    "2022-04-01 10:15:00\n",
    "2022-04-01 10:15:00.1234567",
    "2022-04-01",
]
_USERS = [7, 9, 10, 2**53, 2**53 + 1, -5, *range(100, 170)]
_SKEWED_USER_ID = 7
_START_TIME = dt.datetime(2022, 3, 1)
# Using few dates keeps the test lakes small. They cover DST transitions and month boundaries.
_DAY_OFFSETS = [0, 12, 30, 31, 32, 33, 54, 55, 60, 61, 68, 75, 81, 84]
_NEXT_DAY_OFFSETS = [68, 75, 81, 86, 91]


def write_edge_case_tables(directory: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    events = _random_batch(rng, 1800, _DAY_OFFSETS, [])
    suburbs = [(500 - n, None, *map(str, _random_position(rng, n))) for n in range(120)]
    next_events = _random_batch(rng, 300, _NEXT_DAY_OFFSETS, events)
    return write_tables(directory, events, next_events, CITIES, suburbs, EDIT_LINES)


def _random_batch(
    rng: random.Random, count: int, day_offsets: list[int], previous_events: list
) -> list[dict]:
    events = [_random_event(rng, day_offsets) for _ in range(count)]
    for original in rng.choices(previous_events + events, k=count // 8):
        lat, lon = _random_position(rng, rng.randrange(5))
        staging_date = (_START_TIME + dt.timedelta(rng.choice(day_offsets))).date()
        overrides = rng.choice(
            [{}, {}, {"lat": lat, "lon": lon}, {"date": staging_date}]
        )
        events.append({**original, **overrides})
    return events + events[:1] * 20


def _random_event(rng: random.Random, day_offsets: list[int]) -> dict:
    user = _SKEWED_USER_ID if rng.random() < 1 / 3 else rng.choice(_USERS)
    day_offset = rng.choice(day_offsets)
    timestamp = _START_TIME + dt.timedelta(
        days=day_offset
        - rng.choices([0, 1, 3, 4, 8, 365, -1, -2], [40, 2, 2, 1, 1, 1, 1, 1])[0],
        hours=rng.choice([2, 15, 23]),
        minutes=10 * rng.randrange(9),
        microseconds=rng.choice([0, 0, 0, 1, 59_999_999]),
    )
    event_type = rng.choices(["message", "reaction", "subscription"], [5, 2, 3])[0]
    raw_time = (
        timestamp.isoformat(" ") if rng.random() < 0.95 else rng.choice(_INVALID_TIMES)
    )
    payload = {
        "message_ts": "2022-03-09 09:09:09",
        rng.choice(["datetime", "message_ts"]): raw_time,
    }
    if event_type == "message":
        friend = _USERS[(_USERS.index(user) + rng.randint(-2, 2)) % len(_USERS)]
        recipient = rng.choices([friend, _SKEWED_USER_ID, None], [20, 1, 2])[0]
        if user == _SKEWED_USER_ID:
            recipient = rng.choice(_USERS[:40])
        message_text = rng.choice([None, "", 'a "quoted"\nline', "ü\U0001f998"])
        payload.update(message_from=user, message_to=recipient, message=message_text)
    if event_type == "subscription":
        subscriber = rng.choices([str(user), f"0{user}", "guest-é", ""], [30, 1, 1, 1])[
            0
        ]
        payload.update(user=subscriber, subscription_channel=int(rng.expovariate(0.25)))
    else:
        payload["message_id"] = 2**33 + int(rng.expovariate(0.05))
    if rng.random() < 0.1:
        payload[rng.choice(sorted(payload))] = None
    # The skewed user moves constantly; most others stay in one cluster, and some relocate midway.
    is_roaming = user == _SKEWED_USER_ID or rng.random() < 0.08
    cluster_index = (
        rng.randrange(3) if is_roaming else user + (user % 3 == 0 and day_offset > 40)
    )
    lat, lon = _random_position(rng, cluster_index)
    return {
        "event": rng.choices([payload, None, {}], [60, 1, 1])[0],
        "event_type": rng.choices(
            [event_type, None, "", "Message", "a/b=*"], [80, 1, 1, 1, 1]
        )[0],
        "lat": lat,
        "lon": lon,
        "date": (_START_TIME + dt.timedelta(day_offset)).date(),
    }


def _random_position(rng: random.Random, cluster_index: int) -> Position:
    if rng.random() < 0.12:
        return rng.choice(_INVALID_POSITIONS * 2 + _BOUNDARY_POSITIONS)
    lat, lon = _CLUSTER_CENTRES[cluster_index % len(_CLUSTER_CENTRES)]
    lon += (
        rng.uniform(-180, 180) if lat > 89 else rng.gauss(0, rng.choice([0.001, 0.008]))
    )
    return min(90.0, lat + rng.gauss(0, 0.001)), (lon + 180) % 360 - 180
