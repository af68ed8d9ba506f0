"""Test the load job on the local filesystem. All files, including their corrupt lines, are synthetic."""

import hashlib
import json
import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from fleetloom.functions.time import utc
from fleetloom.ingest.queries import (
    bucket_to_distance_report,
    lake_catch_up,
    lake_sync_plan,
    raw_widening_load,
)
from fleetloom.plans.load import (
    RawZone,
    load_hourly,
    load_listed,
    load_unseen,
    replace_with_recent,
    sync_lake,
)
from fleetloom.plans.report import run_distance_report
from fleetloom.plans.warehouse import Warehouse
from fleetloom.sources.buckets import FolderBucket, SnapshotBucket
from fleetloom.sources.inputs import EVENT_COLUMNS, EVENT_SCHEMA
from fleetloom.sources.lake import Lake
from fleetloom.sources.objects import file_name, file_name_to_key, list_files
from fleetloom.sources.tables import Table, create_literal_df
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    get_file_mtimes,
    open_tables,
)
from tests.faults import Interrupted, interrupting, run_with_every_write_interrupted
from tests.rows import KM_PER_DEGREE, event, json_line, make_period_event, write_events

NOW = utc("2024-01-07 18:00")
HOUR = timedelta(hours=1)


class LoadEnvironment:
    """A source bucket, lake and raw zone under one directory."""

    def __init__(self, spark, folder: Path):
        self.source = folder / "bucket"
        self.home = folder / "the home"
        self.source.mkdir()
        self.bucket, self.lake = FolderBucket(spark, self.source), Lake(
            spark, self.home / "lake"
        )
        self.zone = RawZone(spark, self.home / "raw")
        self.places = self.bucket, self.lake, self.zone

    def put(self, key: str, age: timedelta = timedelta(0), lines=None) -> None:
        """Write a bucket file with mtime `NOW - age`. By default it contains one event whose id is `key`."""
        write_events(self.source / key, [event(key, 0)] if lines is None else lines)
        os.utime(
            self.source / key, ns=(0, round((NOW - age).timestamp() * 1000) * 1_000_000)
        )

    def loaded(self) -> list[str]:
        return sorted(row.id for row in self.zone.read().collect())


@pytest.fixture
def site(spark, tmp_path):
    return LoadEnvironment(spark, tmp_path)


def test_first_run_loads_all_files_and_later_runs_load_last_hour(site):
    site.put("data/old.json", 500 * HOUR)
    site.put("data/old.JSON", 500 * HOUR)
    site.put("data/empty.json", 500 * HOUR, lines=[])
    load_hourly(*site.places, NOW - 5 * HOUR)
    assert site.loaded() == ["data/old.json"]

    one_ms = timedelta(milliseconds=1)
    for name, age in {
        "too old": HOUR + one_ms,
        "first": HOUR,
        "last": 0 * HOUR,
        "too new": -one_ms,
    }.items():
        site.put(f"data/{name}.json", age)
    for _ in range(2):
        load_hourly(*site.places, NOW)
    assert site.loaded() == ["data/first.json", "data/last.json", "data/old.json"]

    mtimes_before = get_file_mtimes(site.home)
    load_hourly(*site.places, NOW + 9 * HOUR)
    assert get_file_mtimes(site.home) == mtimes_before


def test_corrupt_lines_are_quarantined_with_object_key(site):
    key = "data/_a [1] 10:15+é.json"
    site.put(key, lines=[event("bus", 0), "", '{"cut', " \r", event("bus", 0)])
    load_hourly(*site.places, NOW)
    assert site.loaded() == ["bus", "bus"]
    assert_same_rows(site.zone.quarantine.read(), [(key, '{"cut')])
    assert (site.home / "lake/raw" / key).read_bytes() == (
        site.source / key
    ).read_bytes()


def test_line_with_bom_is_quarantined_regardless_of_position(site):
    bom_line = "\ufeff" + json_line(event("bus", 0))
    site.put("data/a.json", lines=[bom_line, event("van", 0), bom_line])
    load_hourly(*site.places, NOW)
    assert site.loaded() == ["van"]
    assert_same_rows(site.zone.quarantine.read(), [("data/a.json", bom_line)] * 2)


@pytest.mark.parametrize("listable", [False, True])
def test_object_keys_round_trip_through_file_names(spark, listable):
    plain_keys = ["data/évents (2) [a].json", "_a/.b", "50% 10:15+1 %20.json", "..."]
    keys = [
        *plain_keys,
        "/a//../b/./",
        "%2F%25%/%-",
        "a.json/b.json",
        "é" * 400 + ".json",
    ]
    assert listable or [file_name(key) for key in plain_keys] == plain_keys
    assert all(
        0 < len(segment.encode()) < 256
        for key in keys
        for segment in file_name(key, listable).split("/")
    )
    names_df = create_literal_df(
        spark, [(file_name(key, listable),) for key in keys], "name string"
    )
    assert_same_rows(
        names_df.select(file_name_to_key(names_df.name, listable)), list(zip(keys))
    )


def test_interrupted_initial_load_is_retried_as_full_load(site):
    site.put("data/old.json", 500 * HOUR)
    run_with_every_write_interrupted(lambda: load_hourly(*site.places, NOW), site.home)
    assert site.loaded() == ["data/old.json"]


def test_load_unseen_recovers_from_failed_run(site):
    site.put("data/a.json")
    load_unseen(*site.places, NOW)
    site.put("data/b.json", 500 * HOUR)
    with interrupting(lambda path: "raw_data" in path), pytest.raises(Interrupted):
        load_unseen(*site.places, NOW + HOUR)
    load_unseen(*site.places, NOW + 2 * HOUR)
    load_unseen(*site.places, NOW + HOUR)
    site.put("data/a.json", -HOUR)
    load_unseen(*site.places, NOW + 3 * HOUR)
    assert site.loaded() == [
        "data/a.json",
        "data/b.json",
    ], "a file that was only touched is not loaded again"


def test_sync_copies_only_new_or_changed_content(site):
    site.put("data/a.json")
    site.put("data/b.json")
    assert sync_lake(site.bucket, site.lake).count() == 2
    site.put("data/a.json", -HOUR)
    site.put("data/b.json", lines=[event("data/B.json", 0)])
    assert_same_rows(sync_lake(site.bucket, site.lake), [("data/b.json",)])


def test_catch_up_overwrites_stale_copy(spark, medium_dir, tmp_path):
    key = (
        "raw/"
        + lake_sync_plan(spark, medium_dir)
        .filter("action = 'refresh'")
        .first()
        .object_key
    )
    write_events(tmp_path / key, ["an old version"])
    checksums = {
        row.lake_key: row.content_md5
        for row in lake_catch_up(spark, medium_dir, str(tmp_path)).collect()
    }
    assert b"an old version" not in (tmp_path / key).read_bytes()
    assert checksums == {
        name: hashlib.md5((tmp_path / name).read_bytes()).hexdigest()
        for name in {*checksums, key}
    }


@pytest.mark.parametrize("folders_per_task", [1, 100])
def test_list_files_finds_hidden_and_empty_files_recursively(
    spark, site, folders_per_task
):
    keys = ["top.json", "a/_hidden/.deep/x.json", "a/b/y.json", "c/z"]
    for key in keys:
        site.put(key, lines=[])
    assert_same_rows(
        list_files(spark, site.bucket.path, folders_per_task).select("file_name"),
        list(zip(keys)),
    )


def test_load_listed_reports_result_per_distinct_key(spark, site):
    site.put("data/a.json", lines=[event("bus", 0), "", "oops"])
    site.put("data/unlisted.json")
    keys_df = create_literal_df(
        spark,
        [("data/a.json",), ("data/a.json",), ("data/gone.json",)],
        "object_key string",
    )
    summary_df = load_listed(keys_df, *site.places, NOW)
    assert_same_rows(
        summary_df, [("data/a.json", True, 1, 2), ("data/gone.json", False, 0, 0)]
    )
    assert site.loaded() == ["bus"]


def test_copy_preserves_bytes_and_skips_missing_objects(spark, site):
    content = b'\xff\xfe{"a":1}\r\n\nno final line feed'
    (site.source / "a.json").write_bytes(content)
    copied_df = site.bucket.copy(
        create_literal_df(
            spark, [("a.json",), ("vanished.json",)], "object_key string"
        ),
        site.lake,
    )
    assert_same_rows(
        site.lake.describe(copied_df),
        [("raw/a.json", 2, hashlib.md5(content).hexdigest())],
    )
    assert (site.home / "lake/raw/a.json").read_bytes() == content


def test_large_object_is_written_and_read_in_parts_and_truncated_on_overwrite(
    spark, site
):
    for line_count in (25, 1):
        rows = [
            (key, line_no, "é" * line_no)
            for key in ("data/big.json", "data/other.json")
            for line_no in range(line_count)
        ]
        lines = create_literal_df(
            spark, rows, "object_key string, line_no bigint, line_text string"
        )
        copied_df = SnapshotBucket(lines, lines, lines_per_part=2).copy(
            lines.select("object_key").distinct(), site.lake
        )
        content = "".join(f"{text}\n" for *_, text in rows[:line_count])
        assert (site.home / "lake/raw/data/big.json").read_bytes() == content.encode()
        result_df = site.lake.read_lines(
            copied_df.filter("object_key = 'data/big.json'"), range_bytes=4
        )
        assert_same_rows(result_df, [(key, text) for key, _, text in rows[:line_count]])


def test_table_is_overwritten_only_when_recent_events_exist(spark, site):
    target = Table(spark, site.home / "recent", EVENT_SCHEMA)
    for name, suffix, modified_at in [
        ("earlier", ".json.gz", NOW),
        ("later", "._COPYING_", NOW + 2 * HOUR),
    ]:
        path = site.home / f"lake/raw/data/{name}{suffix}"
        write_events(path, [event(name, 0)])
        os.utime(path, (0, modified_at.timestamp()))
    for now, expected in {
        NOW: ["earlier", "later"],
        NOW + 3 * HOUR: ["later"],
        NOW + 9 * HOUR: ["later"],
    }.items():
        replace_with_recent(site.lake, target, now)
        assert sorted(row.id for row in target.read().collect()) == expected


def test_missing_or_empty_batch_writes_nothing(spark, site, tmp_path):
    create_literal_df(spark, [], EVENT_SCHEMA).write.parquet(f"{tmp_path}/empty")
    for batch in ("missing", "empty"):
        site.zone.append_parquet(f"{tmp_path}/{batch}", batch)
    assert not site.home.exists()


def test_report_recovers_from_failure_at_every_write(spark, site):
    track = [event("bus", 10, 0.0, 0.0), event("bus", 20, 1.0, 0.0)]
    site.put(
        "data/a.json",
        lines=[
            make_period_event("shift", 0, 100),
            *track,
            "oops",
            *track,
            event("van", 30, 5.0, 5.0),
        ],
    )
    job = partial(run_distance_report, spark, site.bucket, site.home, NOW)
    report_df = run_with_every_write_interrupted(job, site.home)
    assert_same_rows(report_df, [("shift", "org", 2, KM_PER_DEGREE / 2)])

    warehouse = Warehouse(spark, site.home / "warehouse")
    assert site.zone.read().count() == warehouse.fact.read().count() == 6
    failed_df = warehouse.test_results.read().filter("NOT passed")
    assert_same_rows(failed_df, [("fct_event", "event_id", "unique", 2, False)])


def test_schema_evolution_preserves_declared_columns_and_adds_new_ones(
    spark, medium_dir
):
    loaded_df = raw_widening_load(spark, medium_dir)
    assert_matches_definition(
        loaded_df.select(*EVENT_COLUMNS), "raw_first_load", medium_dir
    )

    battery_filter = (
        "object_key LIKE '%.json' AND json_valid(line_text) AND 'battery' IN line_text"
    )
    lines = (
        open_tables(medium_dir)
        .sql(f"SELECT line_text FROM source_lines WHERE {battery_filter}")
        .fetchall()
    )
    batteries = [json.loads(line)["data"]["battery"] for (line,) in lines]
    assert batteries
    assert_same_rows(
        loaded_df.select("battery_level", "battery_charging").dropna("all"),
        [(float(battery["level"]), battery["charging"]) for battery in batteries],
    )
