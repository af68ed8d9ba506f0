"""Test the load, tracker and missing-period reports against hand-computed results for synthetic events."""

from fleetloom.ingest.audits import reconcile_runs
from fleetloom.periods.queries import exclusive_period_distance, unannounced_service
from fleetloom.sources.tables import create_literal_df
from fleetloom.tracks.health import count_faults
from tests.compare import assert_same_rows
from tests.rows import KM_PER_DEGREE, at, event, make_period_event, make_raw_df

LEG_KM = KM_PER_DEGREE / 1000


def write_raw_table(spark, folder, events) -> str:
    make_raw_df(spark, events).write.parquet(f"{folder}/raw_data.parquet")
    return str(folder)


def make_driving_events(vehicle_id: str, *seconds: int) -> list[dict]:
    return [
        event(vehicle_id, second, index / 1000, 1.0)
        for index, second in enumerate(seconds)
    ]


def test_reconciliation_assigns_each_row_to_one_run_and_marks_runs_after_last_load_unknown(
    spark,
):
    run_log = [
        (1, 0, "success"),
        (2, 10, "success"),
        (3, 20, "failed"),
        (4, 20, "success"),
        (5, 30, "failed"),
    ]
    run_log += [(6, 35, "failed"), (7, None, "skipped"), (8, 50, "success")]
    runs = [
        (run_id, None if start is None else at(start), outcome)
        for run_id, start, outcome in run_log
    ]
    runs = create_literal_df(
        spark, runs, "run_id bigint, started_at timestamp, outcome string"
    )
    loads = [("a", 0), ("a", 20), ("b", 20), ("c", 30), ("d", 40)]
    reconciled_df = reconcile_runs(
        runs,
        make_raw_df(
            spark,
            [event(entity_id, 0, loaded_at=at(start)) for entity_id, start in loads],
        ),
    )
    assert_same_rows(
        reconciled_df.select("run_id", "row_count", "repeated_rows", "status"),
        [
            (1, 1, 0, "loaded"),
            (2, 0, 0, "empty"),
            (3, 0, 0, "shared_start"),
            (4, 2, 1, "loaded"),
            (5, 1, 0, "partial"),
            (6, 0, 0, "idle"),
            (7, 0, 0, "idle"),
            (8, 0, 0, "unknown"),
            (None, 1, 0, "unlogged"),
        ],
    )


def test_counts_each_tracker_fault_type(spark):
    events = [
        event("bus", -1, 1.0, 1.0),
        event("bus", None, 1.0, 1.0),
        event("bus", 90, 0.0, 0.0),
        event("bus", -(10**9), 1.0, 1.0),
        event("bus", -61, 1.0, 1.0, location_created_at="2023-12-10T00:00:00Z"),
        event("van", 0, event_name="register"),
    ]
    expected = [
        ("org", "bus", 5, 1, 1, 1, 1, 1, 0.8, 90.0),
        ("org", "van", 1, 0, 0, 0, 0, 0, 0.0, None),
    ]
    assert_same_rows(count_faults(make_raw_df(spark, events)), expected)


def test_legs_outside_periods_are_merged_into_intervals(spark, tmp_path):
    events = [
        make_period_event("shift", 0, 100),
        *make_driving_events("bus", 50, 80, 110, 140, 9000, 9030),
        *make_driving_events("van", 1900, 1930),
    ]
    expected = [
        ("org", at(80), at(1930), 3, 3 * LEG_KM),
        ("org", at(9000), at(9030), 1, LEG_KM),
    ]
    assert_same_rows(
        unannounced_service(spark, write_raw_table(spark, tmp_path, events)), expected
    )


def test_leg_is_assigned_to_latest_period_containing_both_endpoints(spark, tmp_path):
    periods = [
        make_period_event("open", 10, None),
        make_period_event("b", 20, 45),
        make_period_event("a", 20, 45),
        make_period_event("brief", 20, 35),
    ]
    result_df = exclusive_period_distance(
        spark,
        write_raw_table(
            spark, tmp_path, periods + make_driving_events("bus", 0, 10, 20, 30, 40, 50)
        ),
    )
    leg_counts = {None: 1, "open": 2, "brief": 1, "a": 1}
    assert_same_rows(
        result_df,
        [
            ("org", period_id, 1, count, count * LEG_KM)
            for period_id, count in leg_counts.items()
        ],
    )
