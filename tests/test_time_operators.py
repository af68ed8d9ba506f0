"""Tests for timelines and interval joins against pure-Python reference implementations on synthetic timestamps."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleetloom.functions.time import SECOND
from fleetloom.operators.timeline import SLICE_COLUMN, Timeline
from fleetloom.sources.tables import create_literal_df
from tests.compare import assert_same_rows
from tests.rows import at

HOUR, DAY = 3600, 86400


def _generate_histories() -> dict[str, list[tuple[int, int]]]:
    """Generate time-ordered (second, value) pairs per key, covering short steps, hour boundaries and long gaps."""
    rng, histories = random.Random(2), {}
    for key, length in {"long": 150, "short": 12, "single": 1}.items():
        steps = rng.choices(
            [1, 299, 300, 900, HOUR, 70 * HOUR], [1, 2, 6, 4, 2, 0.3], k=length
        )
        histories[key] = [
            (second, rng.randint(-9, 9))
            for second in itertools.accumulate(steps, initial=-HOUR)
        ][1:]
    return histories


def _generate_intervals() -> list[tuple]:
    rng, intervals = random.Random(3), []
    for interval_id in range(80):
        key = rng.choice(["long", "long", "short", "single", "unused"])
        start = rng.choice(HISTORIES.get(key, [(0, 0)]))[0] - rng.choice([0, 0, 1, 450])
        duration = rng.choice(
            [None, -1, 0, 1, 300, 900, HOUR, 64 * HOUR, 100 * DAY, 9000 * DAY]
        )
        intervals.append(
            (
                key,
                interval_id,
                at(start),
                None if duration is None else at(start + duration),
            )
        )
    return intervals


HISTORIES = _generate_histories()
INTERVALS = _generate_intervals()


def get_history_in_interval(key: str, start, end) -> list[tuple]:
    history = [(at(second), value) for second, value in HISTORIES.get(key, [])]
    return [
        (ts, value)
        for ts, value in history
        if start <= ts and (end is None or ts < end)
    ]


@pytest.fixture(params=[True, False], ids=["spread", "plain"])
def timeline(request):
    return Timeline(("key",), "at", spread=request.param)


@pytest.fixture
def points(spark):
    rows = [
        (key, at(second), value)
        for key, history in HISTORIES.items()
        for second, value in history
    ]
    return create_literal_df(
        spark,
        random.Random(0).sample(rows, len(rows)),
        "key string, at timestamp, value bigint",
    )


@pytest.fixture
def intervals(spark):
    return create_literal_df(
        spark, INTERVALS, "key string, name bigint, start timestamp, finish timestamp"
    )


def test_lag_and_lead_values(timeline, points):
    expected = []
    for key, history in HISTORIES.items():
        values = [None, *(value for _, value in history), None]
        expected += [
            (key, at(second), value, values[i], values[i + 2])
            for i, (second, value) in enumerate(history)
        ]
    assert_same_rows(
        timeline.around(points, {"before": "value"}, {"after": "value"}).drop(
            SLICE_COLUMN
        ),
        expected,
    )


def test_running_aggregates(timeline, points):
    expected = []
    for key, history in HISTORIES.items():
        values = [value for _, value in history]
        for i, (second, value) in enumerate(history):
            expected.append(
                (
                    key,
                    at(second),
                    value,
                    sum(values[: i + 1]),
                    max(values[:i], default=None),
                )
            )
    running_sum_df = timeline.running_sum(points, "total", "value")
    assert_same_rows(
        timeline.earlier_max(running_sum_df, "record", "value").drop(SLICE_COLUMN),
        expected,
    )


def test_deduplicates_by_key_and_timestamp(timeline, points):
    duplicated_df = points.union(points).union(
        points.withColumn("value", col("value") + 1)
    )
    assert_same_rows(
        timeline.least_per_instant(duplicated_df, "value").drop(SLICE_COLUMN), points
    )


def test_as_of_lookup(timeline, points):
    expected = []
    for key, history in HISTORIES.items():
        state = None
        for second, value in history:
            state = value if value > 6 else state
            expected.append((key, at(second), value, state))
    changes_df = points.filter("value > 6").withColumnRenamed("value", "state")
    assert_same_rows(timeline.as_of(points, changes_df, "state"), expected)


def test_merge_intervals(timeline, points):
    expected = []
    for key, history in HISTORIES.items():
        merged = []
        for second, value in history:
            end = second + 300 * abs(value)
            if merged and second - merged[-1][1] <= 300:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 1)
            else:
                merged.append((second, end, 1))
        expected += [(key, at(start), at(end), count) for start, end, count in merged]
    intervals_df = points.withColumn(
        "end", expr("timestamp_seconds(unix_seconds(at) + 300 * abs(value))")
    )
    assert_same_rows(
        timeline.merge_intervals(
            intervals_df, "end", 300 * SECOND, {"count": (F.sum, lit(1))}
        ),
        expected,
    )
