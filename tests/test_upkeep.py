"""Warehouse maintenance tests on synthetic events: hourly cycles, full refreshes, compaction and erasure."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetloom.defaults import LOAD_TIME
from fleetloom.functions.time import as_utc
from fleetloom.ingest.queries import raw_small_file_merge
from fleetloom.plain_sql import render_definition
from fleetloom.plans.cycle import HourlyCycle
from fleetloom.plans.upkeep import (
    erase_entities,
    files_by_load_day,
    compact_small_files,
)
from fleetloom.sources.buckets import FolderBucket
from fleetloom.sources.tables import create_literal_df
from fleetloom.warehouse.queries import hourly_warehouse_cycle, warehouse_publish
from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    get_file_mtimes,
    open_tables,
    collect_rows,
)
from tests.faults import Interrupted, interrupting
from tests.rows import at, event, make_raw_df, write_events

DAY = 86400


@pytest.fixture
def site(spark, tmp_path):
    return HourlyCycle(spark, f"{tmp_path}/the home")


def run_until_interrupted(job, path_pattern: str) -> None:
    with interrupting(lambda path: path_pattern in path + "$"), pytest.raises(
        Interrupted
    ):
        job()


def test_cycle_records_rows_exactly_once_after_interruption(spark, site, tmp_path):
    site.zone.table.append(make_raw_df(spark, [event("bus", 10, 1.0, 1.0)]), "history")
    site.warehouse.build(site.zone.read())
    write_events(
        tmp_path / "bucket/a.json",
        [event("bus", 5, 1.0, 1.0), event("van", 20, 2.0, 2.0), "corrupt"],
    )
    os.utime(tmp_path / "bucket/a.json", (0, as_utc(at(3600)).timestamp()))
    bucket = FolderBucket(spark, tmp_path / "bucket")

    run_until_interrupted(lambda: site.run(bucket, at(3600)), "warehouse/test_results")
    site.run(bucket, at(3600))
    site.run(bucket, at(3600))
    site.run(bucket, at(DAY))
    warehouse_metrics = (2, 1, 2, 2, at(20), 1)
    assert_same_rows(
        site.ledger.read(),
        [
            (at(3600), 1, 2, 1, *warehouse_metrics),
            (at(DAY), 0, 0, 0, *warehouse_metrics),
        ],
    )
    assert_same_rows(
        site.test_history.read().filter("NOT passed").select("test"),
        [("row_count_equal",)] * 2,
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_cycle_matches_stage_sql_definitions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    conn = open_tables(data_dir)

    def query_scalar(name: str, aggregate: str = "count(*)"):
        return conn.sql(
            f"SELECT {aggregate} FROM ({render_definition(name)})"
        ).fetchall()[0][0]

    raw_count = query_scalar("stg_events")
    fact_count = query_scalar("fct_event")
    watermark = query_scalar("fct_event", "max(updated_at)")
    conn.execute(f"CREATE TABLE loaded AS {render_definition('raw_hourly_load')}")
    conn.execute("CREATE OR REPLACE VIEW raw_data AS SELECT * FROM loaded")
    appended_count = query_scalar(
        "fct_event", f"count(*) FILTER (updated_at > '{watermark or '-infinity'}')"
    )

    (run,) = hourly_warehouse_cycle(spark, data_dir, [LOAD_TIME]).drop("mark").collect()
    assert (run.loaded_rows, run.appended_rows) == (
        query_scalar("stg_events") - raw_count,
        appended_count,
    )
    assert run[4:8] == (
        query_scalar("dim_entity"),
        query_scalar("dim_organization"),
        query_scalar("dim_location"),
        fact_count + appended_count,
    )


def test_refresh_recovers_late_rows_despite_schema_drift_and_interruptions(spark, site):
    warehouse = site.warehouse
    raw_df = make_raw_df(spark, [event("bus", 10), event("late", 9)])
    old_entities_df = create_literal_df(
        spark, [("old", None)], "entity_id string, entity_type string"
    )
    warehouse.dimensions["dim_entity"].replace(old_entities_df)
    warehouse.fact.append(
        create_literal_df(spark, [("old", 1)], "entity_id string, updated_at int"), 1
    )

    def get_entity_ids() -> list[list[str]]:
        tables = warehouse.fact, warehouse.dimensions["dim_entity"]
        return [
            sorted(row.entity_id for row in table.read().collect()) for table in tables
        ]

    run_until_interrupted(lambda: warehouse.refresh(raw_df), "fct_event.journal")
    assert get_entity_ids() == [["old"]] * 2
    run_until_interrupted(lambda: warehouse.refresh(raw_df), "fct_event$")
    assert get_entity_ids() == [["bus", "late"]] * 2
    warehouse.build(raw_df)
    assert get_entity_ids() == [["bus", "late"]] * 2 and warehouse.test(raw_df)
    assert spark.read.parquet(warehouse.fact.folder.path).count() == 2


def test_published_relations_and_new_raw_rows_are_visible_to_other_sessions(
    spark, odd_dir
):
    columns = collect_rows(warehouse_publish(spark, odd_dir))
    relations = {
        relation: (relation_type, row_count)
        for relation, _, relation_type, _, row_count, _ in columns
    }
    staged_rows = run_sql_definition(
        "staged_rows", odd_dir, "updated_at, entity_id, entity_type, batch_no"
    )
    assert len(columns) == 44 and len(relations) == 7
    assert (relations["raw_data"], relations["stg_events"]) == (
        ("table", len(staged_rows)),
        ("view", len(staged_rows)),
    )
    assert relations["dim_entity"] == (
        "table",
        len({row[1:3] for row in staged_rows if row[3] < 3}),
    )
    null_timestamp_count = sum(row[0] is None for row in staged_rows)
    assert (
        "stg_events",
        "updated_at",
        "view",
        "timestamp",
        len(staged_rows),
        null_timestamp_count,
    ) in columns


def test_compaction_preserves_rows_and_erasure_removes_all_copies(
    spark, site, tmp_path
):
    def load_batch(seconds: int) -> None:
        latitudes = {"bus": 1.0, "gone": 7.0}
        events = [
            event(entity_id, seconds, lat, lat, loaded_at=at(seconds))
            for entity_id, lat in latitudes.items()
        ]
        site.zone.table.append(make_raw_df(spark, events), f"at{seconds}")

    for seconds in (0, 1, DAY, DAY + 1):
        load_batch(seconds)
    site.warehouse.build(site.zone.read())
    site.warehouse.publish("upkeep", site.zone.table)
    run_until_interrupted(lambda: compact_small_files(site.zone), "_merged")
    assert site.zone.read().count() == 8 and compact_small_files(site.zone) == 1
    compacted_mtimes = get_file_mtimes(tmp_path)
    assert (
        compact_small_files(site.zone) == 0
        and get_file_mtimes(tmp_path) == compacted_mtimes
    )
    load_batch(2)
    assert compact_small_files(site.zone) == 1
    first_day = files_by_load_day(site.zone).orderBy("load_day").first()
    assert first_day[:4] == (date(2023, 12, 10), 3, 6, 1)
    assert spark.newSession().table("upkeep.stg_events").count() == 10

    erasure_ids_df = create_literal_df(spark, [("gone",), (None,)], "id string")
    run_until_interrupted(
        lambda: erase_entities(erasure_ids_df, site.zone, site.warehouse),
        f"batch=at{DAY}$",
    )
    assert site.zone.read().filter("id = 'bus'").count() == 5
    erase_entities(erasure_ids_df, site.zone, site.warehouse)
    assert (
        spark.newSession().table("upkeep.raw_data").count()
        == site.zone.read().count()
        == 5
    )
    assert site.warehouse.fact.read().count() == 4
    stored_rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert not any(
        "gone" in row.values() or row.get("location_lat") == 7.0 for row in stored_rows
    )


def test_compacts_each_load_day_except_latest_to_one_file(spark, odd_dir):
    daily_stats = sorted(raw_small_file_merge(spark, odd_dir).collect())
    load_day_expr = "make_timestamp(epoch_us(loaded_at))::DATE"
    daily_counts_sql = f"SELECT {load_day_expr}, count(DISTINCT loaded_at), count(*) FROM raw_data GROUP BY 1"
    assert_same_rows(
        [day[:3] for day in daily_stats],
        open_tables(odd_dir).sql(daily_counts_sql).fetchall(),
    )
    assert all(
        day.files_before >= day.load_count and day.bytes_after > 0
        for day in daily_stats
    )
    *earlier_days, latest_day = daily_stats
    assert earlier_days and all(
        day.merged and day.files_after == 1 for day in earlier_days
    )
    assert not latest_day.merged and latest_day.files_after == latest_day.files_before


def test_compaction_and_publish_handle_empty_tables(spark, empty_dir):
    assert_same_rows(raw_small_file_merge(spark, empty_dir), [])
    published_df = warehouse_publish(spark, empty_dir)
    assert_same_rows(
        published_df.groupBy("row_count", "null_count").count(),
        [(0, 0, 35), (1825, 0, 9)],
    )
