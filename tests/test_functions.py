"""Test column expressions on hand-picked values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from fleetloom.functions.geo import (
    encode_cell_id,
    decode_cell_id,
    great_circle_km,
    grid_index,
)
from fleetloom.functions.keys import location_key, surrogate_key
from fleetloom.functions.time import parse_timestamp, utc_day, utc_hour_of_day, utc_week
from fleetloom.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.rows import KM_PER_DEGREE

VALID_TIMESTAMPS = {
    "2023-12-10T08:30:00Z": datetime(2023, 12, 10, 8, 30),
    "2023-12-10 08:30:00": datetime(2023, 12, 10, 8, 30),
    "2023-12-10T14:15:00+05:45": datetime(2023, 12, 10, 8, 30),
    "2023-12-31T23:00:00.5-03:30": datetime(2024, 1, 1, 2, 30, 0, 500_000),
    "2024-02-29T00:00:00.000001": datetime(2024, 2, 29, 0, 0, 0, 1),
    "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    "0001-01-01T00:00:00Z": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-12-10",
    "2023-12-10T08:30Z",
    " 2023-12-10T08:30:00Z",
    "2023-12-10T08:30:00Z\n",
    "2023-12-10t08:30:00z",
    "2023-12-10T08:30:00.Z",
    "2023-12-10T08:30:00.1234567Z",
    "2023-12-10T08:30:00+0100",
    "2023-12-10T08:30:00+01:60",
    "2023-02-29T08:30:00Z",
    "2023-12-10T24:00:00Z",
    "2023-12-10T08:30:60Z",
    "0000-01-01T00:00:00Z",
    "٢٠٢٣-12-10T08:30:00Z",
    "1702197000000",
]


def test_timestamps_are_parsed_strictly_as_utc(spark):
    df = create_literal_df(
        spark,
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
        "text string",
    )
    assert dict(
        collect_rows(df.select("text", parse_timestamp("text")))
    ) == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_calendar_fields_use_utc_and_round_down_before_epoch(spark):
    df = create_literal_df(
        spark,
        [(datetime(1969, 12, 31, 23, 59, 59),), (datetime(2024, 1, 1),)],
        "at timestamp",
    )
    assert collect_rows(
        df.select(utc_day("at"), utc_week("at"), utc_hour_of_day("at"))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 29), 23),
        (date(2024, 1, 1), date(2024, 1, 1), 0),
    ]


def test_surrogate_keys_do_not_collide(spark):
    values = [None, "", "-", "a", "a-b", "b", "1:a", "0:"]
    pairs_df = create_literal_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    keys = {
        key
        for (key,) in collect_rows(pairs_df.select(surrogate_key(col("a"), col("b"))))
    }
    assert len(keys) == len(values) ** 2 and None not in keys


def test_location_keys_match_only_for_equal_coordinates(spark):
    coords = [
        (0.0, 1.0),
        (-0.0, 1.0),
        (1.0, 0.0),
        (math.nextafter(1, 2), 0.0),
        (None, 1.0),
        (1.0, None),
    ]
    coords_df = create_literal_df(spark, coords, "lat double, lng double")
    keys = collect_rows(coords_df.select(location_key(col("lat"), col("lng"))))
    assert keys[0] == keys[1] and len(set(keys)) == len(coords) - 1


def test_great_circle_distance(spark):
    endpoints = [
        (52.5, 13.4, 52.5, 13.4),
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 0.0, -30.0, 180.0),
        (None, 0.0, 0.0, 0.0),
    ]
    legs_df = create_literal_df(
        spark, endpoints, "a double, b double, c double, d double"
    )
    distances = [km for (km,) in collect_rows(legs_df.select(great_circle_km(*"abcd")))]
    assert distances == [
        0.0,
        pytest.approx(KM_PER_DEGREE),
        pytest.approx(180 * KM_PER_DEGREE),
        None,
    ]


def test_cell_ids_sort_in_row_major_order_and_round_trip(spark):
    degrees = (-0.015, -0.001, 0.0, 89.999)
    coords_df = create_literal_df(
        spark,
        [(lat, lng) for lat in degrees for lng in degrees],
        "lat double, lng double",
    )
    cells_df = coords_df.select(
        grid_index("lat", 100).alias("y"), grid_index("lng", 100).alias("x")
    )
    encoded_df = cells_df.select(encode_cell_id("y", "x").alias("number")).orderBy(
        "number"
    )
    indices = (-2, -1, 0, 8999)
    assert collect_rows(encoded_df.select(*decode_cell_id("number", "y", "x"))) == [
        (y, x) for y in indices for x in indices
    ]
