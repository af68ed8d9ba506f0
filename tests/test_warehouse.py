"""Tests for building and incrementally loading the star schema, using synthetic events."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetloom.plans.warehouse import Warehouse
from fleetloom.sources.inputs import read_raw
from fleetloom.sources.tables import SchemaDriftError, Table
from fleetloom.warehouse.dates import build_calendar
from fleetloom.warehouse.dimensions import LOCATION
from fleetloom.warehouse.fact import with_coordinates
from fleetloom.warehouse.high_water import append_run
from fleetloom.warehouse.merge import KeyedFact
from fleetloom.warehouse.staging import (
    TimestampParseError,
    stage_events,
    stage_with_quarantine,
)
from tests.compare import assert_same_rows, get_file_mtimes, collect_rows
from tests.faults import run_with_every_write_interrupted
from tests.rows import at, event, make_period_event, make_raw_df

DAY = 86400


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_build_calendar_returns_expected_dates_and_attributes(spark):
    days = collect_rows(build_calendar(spark))
    assert len(days) == 1825 and days == sorted(days)
    assert days[0] == (
        "20190101",
        "2019-01-01",
        2019,
        "2019-01",
        "01",
        1,
        "January",
        "Tuesday",
        False,
    )
    assert days[-1] == (
        "20231230",
        "2023-12-30",
        2023,
        "2023-12",
        "12",
        30,
        "December",
        "Saturday",
        True,
    )
    assert [
        row[0]
        for row in collect_rows(
            build_calendar(spark, date(2024, 2, 28), date(2024, 3, 1))
        )
    ] == ["20240228", "20240229"]


def test_valid_events_pass_quality_checks_and_are_published_to_catalog(
    spark, warehouse
):
    raw_df = make_raw_df(
        spark,
        [
            make_period_event("shift", 0, 100),
            event("bus", 1, 52.5, 13.4),
            event("bus", 0, event_name="register"),
        ],
    )
    warehouse.build(raw_df)
    warehouse.publish("clean")
    assert warehouse.test(raw_df)
    assert spark.table("stg_events").count() == 3
    star_join = "clean.fct_event JOIN clean.dim_location USING (location_id) JOIN clean.dim_entity USING (entity_id)"
    assert_same_rows(
        spark.sql(f"SELECT entity_type, location_lat FROM {star_join}"),
        [("operating_period", None), ("vehicle", 52.5), ("vehicle", None)],
    )


def test_incremental_load_appends_only_events_after_high_water_mark(spark, warehouse):
    batches = [
        [event("no time yet", None)],
        [event("first", 10), event("no time", None)],
        [],
        [
            event("late", 9),
            event("tie", 10),
            event("new", 10.000001),
            event("new", 10.000001),
        ],
    ]
    events = []
    for batch in batches:
        events += batch
        warehouse.build(make_raw_df(spark, events))
    fact_df = warehouse.fact.read_with_batch().select("entity_id", "run_no")
    assert_same_rows(
        fact_df, [("no time yet", 1), ("first", 2), ("new", 4), ("new", 4)]
    )


def test_append_with_schema_drift_raises_before_writing(spark, warehouse, tmp_path):
    warehouse.build(make_raw_df(spark, [event("bus", 0)]))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SchemaDriftError, match="location_id"):
        append_run(warehouse.fact, warehouse.fact.read().drop("location_id"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_fact_files_are_sorted_by_event_time(spark, warehouse, tmp_path, medium_dir):
    warehouse.build(read_raw(spark, medium_dir))
    files = sorted(tmp_path.glob("fct_event/*/*.parquet"))
    timestamps = [
        ts
        for file in files
        for ts in pq.ParquetFile(file).read()["updated_at"].drop_null().to_pylist()
    ]
    assert timestamps and timestamps == sorted(timestamps)


def test_strict_staging_raises_on_unparseable_timestamps_before_writing(
    spark, tmp_path
):
    tables = Table(spark, tmp_path / "accepted"), Table(spark, tmp_path / "rejected")
    raw_df = make_raw_df(
        spark, [event("bus", 0), event("van", 0, 91.0, finish_at="soon")]
    )
    with pytest.raises(TimestampParseError, match="soon"):
        stage_with_quarantine(raw_df, *tables, strict=True)
    assert not get_file_mtimes(tmp_path)

    rejected_df = stage_with_quarantine(raw_df, *tables)
    assert_same_rows(
        rejected_df.select("id", "reasons"),
        [("van", "bad_coordinate,bad_time,half_location")],
    )
    assert_same_rows(
        tables[0].read().select("entity_id", "updated_at"), [("bus", at(0))]
    )


def test_merge_keeps_first_delivery_after_interrupted_writes_and_replays(
    spark, tmp_path
):
    fact = KeyedFact(spark, str(tmp_path))
    first_batch_df = stage_events(
        make_raw_df(spark, [event("bus", 5, 2.0, 2.0), event("bus", 5), event(None, 5)])
    )
    second_batch_df = stage_events(
        make_raw_df(
            spark, [event("bus", 5, 1.0, 1.0), event("bus", -9 * DAY, 3.0, 3.0)]
        )
    )
    run_with_every_write_interrupted(lambda: fact.merge(first_batch_df, 1), tmp_path)
    fact.merge(second_batch_df, 2)
    fact.merge(second_batch_df, 3)
    fact_with_coords_df = with_coordinates(
        fact.table.read(), LOCATION.table(spark, str(tmp_path)).read()
    )
    assert_same_rows(
        fact_with_coords_df.select("updated_at", "location_lat"),
        [(at(5), 2.0), (at(-9 * DAY), 3.0)],
    )
    assert spark.read.parquet(f"{tmp_path}/unkeyed_events").count() == 1


def test_backfill_writes_only_partitions_with_new_events(spark, tmp_path):
    fact = KeyedFact(spark, str(tmp_path))
    fact.insert(
        stage_events(make_raw_df(spark, [event("bus", DAY - 1), event("bus", DAY)]))
    )
    unchanged_partition = tmp_path / "fct_event_by_day/event_day=2023-12-10"
    partition_mtimes = get_file_mtimes(unchanged_partition)

    late_events_df = stage_events(
        make_raw_df(
            spark, [event("bus", DAY - 1), event("van", DAY), event("van", 2 * DAY)]
        )
    )
    assert sorted(fact.backfill(late_events_df)) == ["2023-12-11", "2023-12-12"]
    assert (
        fact.table.read().count() == 4
        and partition_mtimes
        and get_file_mtimes(unchanged_partition) == partition_mtimes
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert (
        fact.backfill(late_events_df) == []
        and get_file_mtimes(tmp_path) == mtimes_before_rerun
    )
