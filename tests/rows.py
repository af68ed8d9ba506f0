"""Builders for small test inputs. All ids, locations and timestamps are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetloom.sources.inputs import EVENT_COLUMNS, RAW_SCHEMA
from fleetloom.sources.tables import create_literal_df
from fleetloom.tracks.positions import POSITION_SCHEMA

BASE_TIME = datetime(2023, 12, 10)
KM_PER_DEGREE = 6371.0088 * math.pi / 180


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_positions_df(spark: SparkSession, positions) -> DataFrame:
    return create_literal_df(spark, positions, POSITION_SCHEMA)


def make_raw_df(spark: SparkSession, events) -> DataFrame:
    return create_literal_df(spark, [tuple(row.values()) for row in events], RAW_SCHEMA)


def event(entity_id, seconds, lat=None, lng=None, **overrides) -> dict:
    """Build a raw event row, by default a vehicle update for the organization "org"."""
    row = dict.fromkeys(EVENT_COLUMNS) | {"loaded_at": BASE_TIME.replace(tzinfo=UTC)}
    row |= {
        "event_name": "update",
        "on_entity": "vehicle",
        "organization_id": "org",
        "id": entity_id,
    }
    return (
        row
        | {
            "created_at": _format_timestamp(seconds),
            "location_lat": lat,
            "location_lng": lng,
        }
        | overrides
    )


def make_period_event(period_id, start, finish, announced=-1000, **overrides) -> dict:
    bounds = {
        "start_at": _format_timestamp(start),
        "finish_at": _format_timestamp(finish),
    }
    return (
        event(
            period_id,
            announced,
            event_name="create",
            on_entity="operating_period",
            **bounds,
        )
        | overrides
    )


def json_line(row: dict) -> str:
    """Serialize a raw row as the nested JSON line that flattens back to it."""
    location = {
        "lat": row["location_lat"],
        "lng": row["location_lng"],
        "at": row["location_created_at"],
    }
    data = {
        "id": row["id"],
        "location": location,
        "start": row["start_at"],
        "finish": row["finish_at"],
    }
    envelope = {
        "event": row["event_name"],
        "on": row["on_entity"],
        "at": row["created_at"],
    }
    return json.dumps(
        {**envelope, "organization_id": row["organization_id"], "data": data}
    )


def write_events(path: Path, lines) -> None:
    """Write a JSON Lines file, serializing raw rows and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            f"{line if isinstance(line, str) else json_line(line)}\n" for line in lines
        ).encode()
    )


def haversine_km(lat_a: float, lng_a: float, lat_b: float, lng_b: float) -> float:
    dlat = math.radians(lat_b - lat_a)
    dlng = math.radians(lng_b - lng_a)
    cos_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    return (
        2
        * 6371.0088
        * math.asin(
            min(
                1.0,
                math.sqrt(
                    math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlng / 2) ** 2
                ),
            )
        )
    )


def _format_timestamp(seconds: float | None) -> str | None:
    return None if seconds is None else f"{at(seconds).isoformat()}Z"
