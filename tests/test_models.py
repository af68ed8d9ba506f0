"""Test approximate aggregates against exact values, and models against naive baselines on held-out days."""

import bisect
import math
from collections import Counter
from datetime import timedelta
from operator import itemgetter
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit

from fleetloom.defaults import TRAINING_END, TRAINING_START
from fleetloom.models import queries, trip_duration
from fleetloom.models.forecast import forecast_activity
from fleetloom.tracks.queries import vehicle_positions, vehicle_trips
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, run_sql_definition, collect_rows

START = TRAINING_START.replace(tzinfo=None)
END = TRAINING_END.replace(tzinfo=None)
HOUR = timedelta(hours=1)


def test_approx_distinct_counts(spark, data_dir):
    columns = "organization_id, updated_at::DATE::VARCHAR, vehicle_id, lat, lng"
    events = run_sql_definition("vehicle_events", data_dir, columns)
    rollup_rows = [
        (org_id, span, *rest)
        for org_id, day, *rest in events
        for span in (day, day[:7], "all")
    ]
    rows_by_span = group_by_key(rollup_rows, itemgetter(0, 1))
    estimates = collect_rows(queries.approx_distinct_fleet(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(rows)) for key, rows in rows_by_span.items()],
    )
    for org_id, span, _, vehicle_count, location_count in estimates:
        rows = rows_by_span[org_id, span]
        exact_counts = len({row[2] for row in rows}), len(
            {row[3:] for row in rows if None not in row[3:]}
        )
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip((vehicle_count, location_count), exact_counts)
        )


def test_speed_quantiles(spark, data_dir):
    legs = run_sql_definition(
        "vehicle_legs", data_dir, "organization_id, hour(to_at), speed_kmh, seconds"
    )
    legs_by_hour = group_by_key(
        sorted(leg for leg in legs if leg[3] <= 300 and 3 <= leg[2] <= 150),
        itemgetter(0, 1),
    )
    estimates = collect_rows(queries.approx_speed_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(rows)) for key, rows in legs_by_hour.items()],
    )
    for org_id, hour, count, *quantiles in estimates:
        speeds = [leg[2] for leg in legs_by_hour[org_id, hour]]
        for probability, kmh in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect.bisect(speeds, kmh - 1e-9)
            high_rank = bisect.bisect(speeds, kmh + 1e-9)
            assert (
                low_rank < high_rank
                and low_rank <= (probability + 0.005) * count
                and high_rank >= (probability - 0.005) * count
            )


@pytest.mark.parametrize(
    ("tables", "max_error_ratio"), [("large_dir", 0.85), ("medium_dir", 1.0)]
)
def test_forecast_beats_training_mean_baseline(spark, request, tables, max_error_ratio):
    """The smaller fleet has a looser threshold: its organizations drive on few, random days, leaving little signal."""
    data_dir = request.getfixturevalue(tables)
    columns = "DISTINCT organization_id, date_trunc('hour', updated_at), vehicle_id"
    activity = Counter(
        row[:2] for row in run_sql_definition("vehicle_positions", data_dir, columns)
    )
    training_counts = Counter(
        org_id for org_id, hour in activity.elements() if START <= hour < END
    )
    forecast = collect_rows(queries.fleet_activity_forecast(spark, data_dir))
    holdout_keys = [
        (org_id, END + HOUR * offset)
        for org_id in training_counts
        for offset in range(168)
    ]
    assert_same_rows(
        [row[:3] for row in forecast], [(*key, activity[key]) for key in holdout_keys]
    )

    model_sse = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    baseline_sse = sum(
        (actual - training_counts[org_id] * HOUR / (END - START)) ** 2
        for org_id, _, actual, _ in forecast
    )
    assert model_sse <= max_error_ratio * baseline_sse


def test_future_positions_do_not_leak_into_forecast(spark, odd_dir):
    positions_df = vehicle_positions(spark, odd_dir)
    full_forecast, train_only_forecast = (
        collect_rows(
            forecast_activity(df, TRAINING_START, TRAINING_END).drop("actual_vehicles")
        )
        for df in (positions_df, positions_df.filter(col("updated_at") < TRAINING_END))
    )
    assert full_forecast and all(0 <= row[2] < math.inf for row in full_forecast)
    assert_same_rows(full_forecast, train_only_forecast)


def test_trip_duration_model_beats_training_median_baseline(spark, large_dir):
    trips = run_sql_definition(
        "vehicle_trips", large_dir, "organization_id, vehicle_id, started_at, ended_at"
    )
    training_median = median(
        (end - start).total_seconds() for *_, start, end in trips if end < END
    )
    holdout_trips = [
        (*vehicle_key, start, (end - start).total_seconds())
        for *vehicle_key, start, end in trips
        if start >= END
    ]
    predictions = collect_rows(queries.trip_duration_model(spark, large_dir))
    assert_same_rows([row[:4] for row in predictions], holdout_trips)
    assert all(0 < row[4] < math.inf for row in predictions)
    assert mean(abs(row[3] - row[4]) for row in predictions) <= 0.75 * mean(
        abs(row[3] - training_median) for row in predictions
    )


def test_unseen_inputs_get_predictions_unless_training_set_is_empty(spark, odd_dir):
    trips_df = vehicle_trips(spark, odd_dir).checkpoint()
    unseen_df = trips_df.withColumns(
        {"organization_id": lit("new"), "end_lat": lit(-80.0)}
    )
    trained_predictions, untrained_predictions = (
        [
            row[-1]
            for row in collect_rows(
                trip_duration.predict(trip_duration.train(training_df), unseen_df)
            )
        ]
        for training_df in (trips_df, trips_df.limit(0))
    )
    assert trained_predictions and all(
        0 < seconds < math.inf for seconds in trained_predictions
    )
    assert untrained_predictions == [None] * len(trained_predictions)


def test_standby_points(spark, data_dir):
    assignments = collect_rows(queries.standby_points(spark, data_dir))
    stops = run_sql_definition(
        "vehicle_stops", data_dir, "organization_id, vehicle_id, arrived_at, lat, lng"
    )
    assert_same_rows([row[:5] for row in assignments], stops)

    def compute_centroid(rows):
        return mean(row[3] for row in rows), mean(row[4] for row in rows)

    baseline_sse = 0
    for region in group_by_key(
        assignments, lambda row: (row[0], math.floor(row[3]), math.floor(row[4]))
    ).values():
        clusters, centroid = group_by_key(region, itemgetter(5, 6)), compute_centroid(
            region
        )
        assert len(clusters) == min(5, len({row[3:5] for row in region}))
        assert all(
            math.dist(point, compute_centroid(rows)) <= 0.0001
            for point, rows in clusters.items()
        )
        assert all(
            math.dist(row[3:5], row[5:]) <= math.dist(row[3:5], point)
            for row in region
            for point in clusters
        )
        baseline_sse += sum(math.dist(row[3:5], centroid) ** 2 for row in region)
    assert (
        sum(math.dist(row[3:5], row[5:]) ** 2 for row in assignments)
        <= baseline_sse / 4
    )
