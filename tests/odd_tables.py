"""Generate input tables dense in edge cases: ties, boundary values, polar coordinates, nulls, duplicates and unusual names.

All data, including the deliberately corrupt lines, is synthetic.
"""

import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import at, event, json_line, make_period_event

HOUR, DAY = 3600, 86400

_ORGANIZATIONS = ["org", "org", "org", "Org", "org ", "", "örg-😀", "örg-￮"]
_VEHICLES = [
    "bus",
    "Bus",
    "bus ",
    "",
    "車",
    "😀",
    "￮",
    "van-1",
    "van-2",
    "van-3",
    "van-4",
]
_BASE_LOCATIONS = [
    (52.5, 13.4),
    (52.5, 13.4),
    (0.0005, -0.0005),
    (-33.9, 179.9995),
    (89.9995, 10.0),
]
_EVENT_GAPS = [
    0,
    0.000001,
    0.5,
    10,
    30,
    30,
    30,
    30,
    60,
    60,
    120,
    300,
    300.000001,
    600,
    600.5,
    HOUR,
    26 * HOUR,
]
_DURATIONS = [
    None,
    -60,
    0,
    0.000001,
    30,
    90,
    600,
    HOUR,
    2 * HOUR,
    63 * HOUR,
    65 * HOUR,
    200 * DAY,
    9000 * DAY,
]
_INVALID_TIMESTAMPS = [
    "",
    "n/a",
    " 2023-12-10T00:00:00Z",
    "2023-02-30T08:00:00Z",
    "2023-12-10T24:00:00",
    "2023-12-10",
    None,
]
_EXTREME_TIMESTAMPS = [
    "0001-01-02T00:00:00Z",
    "1582-10-10 12:00:00",
    "9999-12-30T23:59:59.999999Z",
]
_EDGE_CASE_COORDINATES = [
    (None, None),
    (None, 13.4),
    (52.5, None),
    (math.nan, math.nan),
    (math.nan, 13.4),
    (91.0, 0.0),
    (0.0, -181.0),
    (math.inf, 1e-7),
    (0.0, 0.0),
    (90.0, -180.0),
    (13.4, 52.5),
]
_LOAD_TIMES = [
    "2023-12-11 00:00",
    "2023-12-14 12:00",
    "2023-12-20 23:59:59.999999",
    "2023-12-27 12:00",
    "2024-01-03",
]

_OBJECT_KEYS = [
    "data/2024/plain.json",
    "data/2024/évents (1) [a] {b}.json",
    "data/2024/10:15+01 50% *?.json",
    "data/_hidden/.also.json",
    "data//twice/../up.json",
    "data/both.json",
    "data/both.json/inner.json",
    "data/%2F.json",
    f"data/{'very long é%.' * 30}json",
    "/rooted.json",
    "replay/outside.json",
    "data/upper.JSON",
    "data/lines.ndjson",
    "data/old.json.bak",
    "data/_DONE",
]
_EDGE_CASE_LINES = [
    "",
    " \t\r",
    "{}",
    '["heartbeat"]',
    "42",
    "null",
    "<html>no answer</html>",
    '{"event":"update","on":"veh',
    '{"event":"update"} trailing',
    '{"event":"update"}{"event":"create"}',
    '  {"event" :\r"caf\\u00e9\\n", "data": null}\r',
    '{"event":true,"data":{"id":17,"location":{"lat":"52.5","lng":13}}}',
    '{"EVENT":"update","data":{"id":"x","location":"unknown","tags":["a",null]}}',
    '{"data":[1],"a.b":1,"a":{"b":2,"":{},"c":{"d":{"e":{"f":{"g":false}}}}}}',
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_SCHEMA = pa.schema(
    (
        name,
        (
            pa.float64()
            if name in ("location_lat", "location_lng")
            else _TIMESTAMP_TYPE if name == "loaded_at" else pa.string()
        ),
    )
    for name in event(None, None)
)


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    raw_events = generate_edge_case_events(rng)
    batch = pa.Table.from_pylist(rng.sample(raw_events, 30), _RAW_SCHEMA).drop_columns(
        ["start_at", "finish_at", "loaded_at"]
    )
    batch = batch.select(batch.column_names[::-1]).append_column(
        "location_accuracy", [[None, 4.5, 0.0] * 10]
    )
    objects, lines = _generate_source_data(rng, raw_events)
    tables = {
        "raw_data": pa.Table.from_pylist(raw_events, _RAW_SCHEMA),
        "merged_batch": batch.append_column("tags", [[None, [], ["ramp", None]] * 10]),
        "source_objects": pa.Table.from_pylist(objects),
        "source_lines": pa.Table.from_pylist(lines),
        "lake_objects": pa.Table.from_pylist(_generate_lake_objects(rng)),
        "load_runs": pa.Table.from_pylist(_generate_load_runs(rng)),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")


def write_empty_tables(folder: Path, like: Path) -> None:
    for path in like.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)


def generate_edge_case_events(rng: random.Random) -> list[dict]:
    rows = [row for _ in range(45) for row in _generate_vehicle_events(rng)]
    event_times = [row["created_at"] for row in rows]
    for _ in range(150):
        start = rng.choice([rng.choice(event_times), rng.randrange(48) * HOUR])
        duration = rng.choice(_DURATIONS)
        period_id = rng.choice([*(f"period-{i}" for i in range(70)), "bus"])
        created_half_hour = rng.randrange(4)
        row = make_period_event(
            period_id, start, None if duration is None else start + duration
        )
        rows.append(
            row
            | {
                "created_at": created_half_hour * HOUR / 2,
                "organization_id": rng.choice(_ORGANIZATIONS),
            }
        )

    rows += [dict(row) for row in rng.choices(rows, k=200)]
    for row in rows:
        row["created_at"] = row["location_created_at"] = _format_timestamp(
            rng, row["created_at"]
        )
        row["loaded_at"] = _parse_utc(rng.choice(_LOAD_TIMES))
        if rng.random() < 0.08:
            row |= _random_corruption(rng)
    rows += [dict(row) for row in rng.choices(rows, k=100)]
    for timestamp in _EXTREME_TIMESTAMPS:
        rows += [
            event("bus", 0, 1.0, 1.0, created_at=timestamp),
            event("bus", 0, event_name="register", created_at=timestamp),
        ]
    rows.append(
        make_period_event(
            "ages",
            0,
            0,
            start_at=_EXTREME_TIMESTAMPS[0],
            finish_at=_EXTREME_TIMESTAMPS[-1],
        )
    )
    rng.shuffle(rows)
    return rows


def _generate_vehicle_events(rng: random.Random) -> list[dict]:
    """Generate a sequence of events for one vehicle, leaving `created_at` as an offset in seconds."""
    vehicle_id, org_id, (lat, lng) = (
        rng.choice(_VEHICLES),
        rng.choice(_ORGANIZATIONS),
        rng.choice(_BASE_LOCATIONS),
    )
    event_time = rng.choice(
        [
            0,
            0,
            0,
            DAY - 600,
            17 * DAY - 600,
            21 * DAY - 600,
            24 * DAY - 900,
            -19701 * DAY - 300,
        ]
    )
    rows, step_deg = [], 0
    for _ in range(rng.randrange(1, 70)):
        event_time += rng.choice(_EVENT_GAPS if rng.random() < 0.3 else [30, 60])
        step_deg = rng.choice([0, 0.0002, 0.004]) if rng.random() < 0.2 else step_deg
        lat = min(lat + step_deg * rng.uniform(-1, 1), 90)
        lng = (lng + step_deg * rng.uniform(-1, 2) + 180) % 360 - 180
        event_name = rng.choices(["update", "register", "deregister"], [12, 1, 1])[0]
        location = (
            (lat + rng.choices([0, -0.5], [25, 1])[0], lng)
            if event_name == "update"
            else (None, None)
        )
        rows.append(
            event(
                vehicle_id,
                0,
                *location,
                event_name=event_name,
                organization_id=org_id,
                created_at=event_time,
            )
        )
    return rows


def _format_timestamp(rng: random.Random, seconds: float) -> str:
    timestamp = at(seconds)
    tz = timezone(timedelta(minutes=rng.choice([-210, 60, 345])))
    local_timestamp = timestamp.replace(tzinfo=UTC).astimezone(tz)
    return rng.choice(
        [
            f"{timestamp.isoformat()}Z",
            timestamp.isoformat(" "),
            local_timestamp.isoformat(),
        ]
    )


def _random_corruption(rng: random.Random) -> dict:
    lat, lng = rng.choice(_EDGE_CASE_COORDINATES)
    corruptions = [
        {"location_lat": lat, "location_lng": lng},
        {"location_lat": lat, "location_lng": lng},
        {
            rng.choice(
                ["created_at", "location_created_at", "start_at", "finish_at"]
            ): rng.choice(_INVALID_TIMESTAMPS)
        },
        {
            rng.choice(["event_name", "on_entity"]): rng.choice(
                [None, "", "Update", "vehicle "]
            )
        },
        {rng.choice(["id", "organization_id"]): None},
    ]
    return rng.choice(corruptions)


def _generate_source_data(
    rng: random.Random, raw_events: list[dict]
) -> tuple[list[dict], list[dict]]:
    json_lines = [
        line
        for line in map(json_line, raw_events)
        if "NaN" not in line and "Infinity" not in line
    ]
    lines = []
    for key in [*_OBJECT_KEYS, "data/unlisted.json"]:
        content = rng.sample(json_lines, 70) + _EDGE_CASE_LINES
        rng.shuffle(content)
        lines += [
            {"object_key": key, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(content, 1)
        ]
    rng.shuffle(lines)
    objects = [
        {
            "object_key": key,
            "last_modified": _near_load_time(rng),
            "size_bytes": size,
            "etag": rng.choice("ab"),
        }
        for size, key in enumerate([*_OBJECT_KEYS, "data/empty.json"])
    ]
    return objects, lines


def _generate_lake_objects(rng: random.Random) -> list[dict]:
    object_keys = [
        *_OBJECT_KEYS[1:],
        "data/empty.json",
        "data/gone.json",
        "data/unlisted.json",
    ]
    cutoff = _parse_utc("2023-12-09 12:00")
    rows = []
    for lake_key in [
        *(f"raw/{key}" for key in object_keys),
        "other/data/x.json",
        "RAW/data/x.json",
    ]:
        for version in rng.sample(range(9), rng.randint(1, 3)):
            updated_at = rng.choice(
                [
                    _near_load_time(rng),
                    cutoff + timedelta(microseconds=rng.randint(-1, 1)),
                ]
            )
            metadata = {"size_bytes": version, "etag": rng.choice("ab")}
            rows.append(
                {
                    "lake_key": lake_key,
                    "version_id": version,
                    "updated_at": updated_at,
                    **metadata,
                }
            )
    return rows


def _generate_load_runs(rng: random.Random) -> list[dict]:
    start_times = [
        None,
        *map(
            _parse_utc,
            (
                "2024-01-07 14:30",
                "2024-01-07 17:00",
                "2024-01-07 17:00",
                "2024-01-07 18:00",
            ),
        ),
    ]
    outcomes = ["success", "success", "success", "Success", "failed", None]
    return [
        {
            "run_id": run_id,
            "scheduled_at": start_times[1],
            "started_at": start_times[run_id % 5],
            "outcome": rng.choice(outcomes),
        }
        for run_id in range(10)
    ]


def _near_load_time(rng: random.Random) -> datetime:
    return _parse_utc("2024-01-07 18:00") + timedelta(
        seconds=rng.choice([-9000, -3600.001, -3600, -1800, 0, 0.001])
    )


def _parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)
