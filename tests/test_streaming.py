"""Tests that streaming jobs match their SQL definitions regardless of arrival order or restarts."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetloom.operators.joins import apply_bloom_filter
from fleetloom.sources.tables import create_literal_df
from fleetloom.streaming.contact import ReportingSessions, SilenceAlerts
from fleetloom.streaming.distance import PeriodDistances
from fleetloom.streaming.events import CorrectedFact, DistinctEvents
from fleetloom.streaming.fleet import FleetWindows, LiveFleetState
from fleetloom.streaming.ingest import RawIngest
from tests.compare import assert_matches_definition, assert_same_rows
from tests.faults import (
    first_write_to,
    interrupting,
    restart_until_done,
    run_with_every_write_interrupted,
)
from tests.rows import at, event, make_raw_df, write_events

JOBS = {
    "stream_period_distance": PeriodDistances,
    "stream_silence_alerts": SilenceAlerts,
    "stream_fact_upsert": CorrectedFact,
    "stream_reporting_sessions": ReportingSessions,
    "stream_fleet_windows": FleetWindows,
    "stream_live_fleet_state": LiveFleetState,
    "stream_event_dedup": DistinctEvents,
}


@pytest.fixture(scope="module")
def restarted_jobs(spark, odd_dir, tmp_path_factory):
    """Run each job on uneven, out-of-order batches, interrupting every write of the third batch once."""
    input_dir = tmp_path_factory.mktemp("inbox")
    jobs_dir = tmp_path_factory.mktemp("jobs")
    raw_table = pq.read_table(Path(odd_dir) / "raw_data.parquet")
    for start, end in itertools.pairwise(
        [0, 700, 701, len(raw_table) - 9, len(raw_table)]
    ):
        pq.write_table(raw_table[start:end], input_dir / f"{start:05}.parquet")

    def run_job(name: str):
        job = JOBS[name](spark, f"{jobs_dir}/{name}")
        restart_until_done(lambda: job.catch_up(str(input_dir), files_per_batch=1))
        return job

    with interrupting(first_write_to("batch=2")), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    restarted_jobs, odd_dir, name
):
    assert_matches_definition(restarted_jobs[name].result().read(), name, odd_dir)


def test_alert_is_raised_then_closed_then_retracted(spark, tmp_path):
    job = SilenceAlerts(spark, str(tmp_path))

    def replay_and_get_alerts(*events):
        return job.replay([make_raw_df(spark, events)]).select(
            "silent_from", "resumed_at"
        )

    assert_same_rows(
        replay_and_get_alerts(
            event("bus", 0, event_name="register", loaded_at=at(600))
        ),
        [],
    )
    assert_same_rows(
        replay_and_get_alerts(event("van", 0, loaded_at=at(601))), [(at(0), None)]
    )
    assert_same_rows(replay_and_get_alerts(event("bus", 1000)), [(at(0), at(1000))])
    assert_same_rows(replay_and_get_alerts(event("bus", 600)), [])


def test_late_events_update_adjacent_alerts_and_late_deregister_retracts_later_alerts(
    spark, tmp_path
):
    week = 7 * 86400
    history = [
        event("bus", 0, event_name="register"),
        *(event("bus", i * week) for i in range(1, 12)),
    ]
    late_events = [
        event("bus", -(10**9)),
        event("bus", 4 * week + 1),
        event("bus", 9 * week, event_name="deregister"),
    ]
    alerts_df = SilenceAlerts(spark, str(tmp_path)).replay(
        [make_raw_df(spark, history), make_raw_df(spark, late_events)]
    )
    expected = [(at(i * week + (i == 4)), at((i + 1) * week)) for i in range(9)]
    assert_same_rows(alerts_df.select("silent_from", "resumed_at"), expected)


def test_upsert_writes_only_new_or_updated_fact_rows(spark, tmp_path):
    first_batch = [
        event("bus", second, 1.0, 1.0, loaded_at=at(100)) for second in range(50)
    ]
    second_batch = [
        first_batch[0],
        event("bus", 1, 2.0, 2.0, loaded_at=at(99)),
        event("bus", 2, 3.0, 3.0, loaded_at=at(101)),
    ]
    second_batch.append(event("van", None))
    fact_df = CorrectedFact(spark, str(tmp_path)).replay(
        [make_raw_df(spark, first_batch), make_raw_df(spark, second_batch)]
    )
    assert_same_rows(fact_df.groupBy("location_lat").count(), [(1.0, 49), (3.0, 1)])
    assert spark.read.parquet(f"{tmp_path}/fct_event/added/batch=1").count() == 1
    assert_same_rows(spark.read.parquet(f"{tmp_path}/dim_entity"), [("bus", "vehicle")])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/dim_organization"), [("org",)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dim_location").select("location_lat"),
        [(1.0,), (2.0,), (3.0,)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unkeyed_events").select("entity_id"), [("van",)]
    )


def test_late_event_merges_into_session_ending_weeks_later(spark, tmp_path):
    session_events = [event("bus", 300 * i) for i in range(9000)]
    batches = [
        make_raw_df(spark, session_events),
        make_raw_df(spark, [event("bus", -1)]),
    ]
    sessions_df = ReportingSessions(spark, str(tmp_path)).replay(batches)
    assert_same_rows(sessions_df, [("org", "bus", at(-1), at(300 * 8999), 9001)])


def test_bloom_filter_prunes_history_without_shuffle(spark):
    history_df = spark.range(200_000).selectExpr("nullif(id, 7) AS key")
    filtered_df = apply_bloom_filter(
        history_df,
        create_literal_df(spark, [(1,), (None,), (-5,)], "key bigint"),
        ["key"],
    )
    assert {(1,), (None,)} <= set(
        map(tuple, filtered_df.collect())
    ) and filtered_df.count() < 10
    assert filtered_df.rdd.getNumPartitions() == history_df.rdd.getNumPartitions()


def test_each_file_is_ingested_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    job = RawIngest(spark, f"{tmp_path}/home")
    # The truncated JSON line is synthetic test data.
    write_events(
        input_dir / "day 1/a.json", [event("a", 0), '{"cut', "", event("a", 0)]
    )
    write_events(input_dir / "day 1/a.json.bak", [event("backup", 0)])
    run_with_every_write_interrupted(lambda: job.catch_up(str(input_dir)), tmp_path)
    write_events(input_dir / "b.json", [event("b", 0)])
    for _ in range(2):
        job.catch_up(str(input_dir))
    assert_same_rows(job.read().select("id"), [("a",), ("a",), ("b",)])
    assert_same_rows(job.zone.quarantine.read(), [("day 1/a.json", '{"cut')])
