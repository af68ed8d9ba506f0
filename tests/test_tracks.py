"""Tests for track outlier filtering and simplification against sequential reference implementations."""

import itertools
import math
from operator import itemgetter

import pytest

from fleetloom.tracks.positions import read_reports
from fleetloom.tracks.queries import track_simplify, track_speed_filter
from fleetloom.tracks.simplify import TOLERANCE_DEGREES, simplify_tracks
from fleetloom.tracks.speed_filter import drop_speed_outliers, find_speed_outliers
from tests import brute_force
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, run_sql_definition, collect_rows
from tests.rows import at, make_positions_df


def expected_rejections(positions: list[tuple]) -> list[tuple]:
    return [
        (*vehicle_key, *outlier)
        for vehicle_key, rows in group_by_key(positions, itemgetter(0, 1)).items()
        for outlier in brute_force.rejected_positions([row[2:] for row in rows])
    ]


def daily_tracks(positions: list[tuple]) -> list[list[tuple]]:
    return list(
        group_by_key(sorted(positions), lambda row: (*row[:2], row[2].date())).values()
    )


def assert_preserves_shape(simplified: list[tuple], positions: list[tuple]) -> None:
    simplified_set = set(simplified)
    assert len(simplified_set) == len(simplified) and simplified_set <= set(positions)
    for track in daily_tracks(positions):
        assert {track[0], track[-1]} <= simplified_set
        points = [complex(*row[3:]) for row in track]
        for start, end in itertools.pairwise(
            i for i, row in enumerate(track) if row in simplified_set
        ):
            errors = [
                brute_force.distance_to_segment(point, points[start], points[end])
                for point in points[start:end]
            ]
            assert max(errors) <= TOLERANCE_DEGREES


def test_speed_filter(spark, data_dir):
    expected = expected_rejections(run_sql_definition("vehicle_positions", data_dir))
    assert expected
    assert_same_rows(track_speed_filter(spark, data_dir), expected)
    assert_same_rows(
        find_speed_outliers(read_reports(spark, data_dir), slices=12), expected
    )


def test_consecutive_outliers_can_span_multiple_slices(spark):
    track = [
        ("org", "bus", at(0), 0.0, 0.0),
        *(("org", "bus", at(30 * n), 1.0, n / 1e4) for n in range(1, 140)),
    ]
    assert len(expected_rejections(track)) > len(track) / 2
    assert_same_rows(
        find_speed_outliers(make_positions_df(spark, track), slices=8),
        expected_rejections(track),
    )
    assert drop_speed_outliers(make_positions_df(spark, track)).count() == len(
        track
    ) - len(expected_rejections(track))


def test_simplification_preserves_shape_and_approximates_douglas_peucker_count(
    spark, data_dir
):
    positions = run_sql_definition("vehicle_positions", data_dir)
    simplified = collect_rows(track_simplify(spark, data_dir))
    assert_preserves_shape(simplified, positions)
    tracks = [[complex(*row[3:]) for row in track] for track in daily_tracks(positions)]
    expected_count = sum(
        brute_force.douglas_peucker_count(points, TOLERANCE_DEGREES)
        for points in tracks
    )
    assert len(simplified) == pytest.approx(expected_count, rel=0.01)


def test_simplification_is_independent_of_chunk_size_and_duplicates(spark):
    circular = [
        ("org", "bus", at(n**2 / 100), math.sin(n / 299) / 50, math.cos(n / 299) / 50)
        for n in range(2000)
    ]
    straight = [("org", "van", at(n), n / 1e4, 0.0) for n in range(1000)]
    zigzag = [("org", "cab", at(n), n % 2 / 100, 0.0) for n in range(1001)]
    positions = circular + straight + zigzag
    simplified = collect_rows(simplify_tracks(make_positions_df(spark, positions)))
    assert_preserves_shape(simplified, positions)
    assert (
        sum(row[1] == "van" for row in simplified) == 2
        and sum(row[1] == "bus" for row in simplified) < 120
    )
    assert_same_rows(
        simplify_tracks(
            make_positions_df(spark, positions + straight[5:6] * 2000), max_piece=600
        ),
        simplified,
    )
