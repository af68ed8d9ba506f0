"""Tests that jobs limit shuffle and storage size and scale partition counts with input size. All data is synthetic."""

import random
import re
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, expr, lit

from fleetloom.ingest.compaction import compact
from fleetloom.models.queries import standby_points, trip_duration_model
from fleetloom.models.standby import assign_standby_points
from fleetloom.operators import sizing, timeline
from fleetloom.operators.set_similarity import _generate_candidate_pairs
from fleetloom.places.areas import find_hubs
from fleetloom.places.encounters import find_encounters
from fleetloom.places.queries import stop_hubs
from fleetloom.plans.cycle import HourlyCycle
from fleetloom.plans.upkeep import erase_entities
from fleetloom.plans.warehouse import Warehouse
from fleetloom.sources.tables import DayTable, KeyedTable, Table, create_literal_df
from fleetloom.streaming.distance import PeriodDistances
from fleetloom.tracks.queries import vehicle_stops, vehicle_trips
from fleetloom.warehouse.data_tests import Unique
from fleetloom.warehouse.dates import build_calendar
from fleetloom.warehouse.dimensions import LOCATION
from fleetloom.warehouse.fact import to_fact_rows, restored, slim, with_coordinates
from fleetloom.warehouse.marts import activity_rollup
from fleetloom.warehouse.merge import KeyedFact
from fleetloom.warehouse.staging import stage_events
from tests.compare import assert_same_rows
from tests.faults import Interrupted, interrupting
from tests.rows import at, event, make_period_event, make_raw_df, make_positions_df


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return a session with automatic broadcast joins disabled and a target of ten rows per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    monkeypatch.setattr("fleetloom.operators.skew._ROWS_PER_PROBE", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_encounters_do_not_shuffle_non_matching_pairs(
    small_tasks, hot_keys_everywhere, capsys
):
    parked_positions = [
        ("org", f"bus-{bus}", at(20 * tick), 52.0, 13.0)
        for bus in range(4)
        for tick in range(15)
    ]
    encounters_df = find_encounters(make_positions_df(small_tasks, parked_positions))
    assert get_query_plan(encounters_df, capsys).count("Exchange") == 3
    assert [row.meeting_count for row in encounters_df.collect()] == [15 + 2 * 14] * 6


def make_fleet_df(spark, *extra_events):
    """Build 80 raw events for eight vehicles that drive for four minutes and stop for five, plus `extra_events`."""
    events = [
        event(f"bus-{bus}", 60 * n, 52 + min(n, 4) / 200, 13.0 + bus)
        for n in range(10)
        for bus in range(8)
    ]
    return make_raw_df(spark, [*events, *extra_events])


def get_compression_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_slim_fact_rows_round_trip_for_any_key_format(spark):
    fact_df = to_fact_rows(stage_events(make_fleet_df(spark)))
    assert (
        slim(fact_df)
        .filter("event_id IS NOT NULL OR length(location_id) != 16")
        .isEmpty()
    )
    keys = explode(lit([None, "", "é", "A" * 32, "a" * 16, "a" * 32, "a" * 32 + "\n"]))
    combined_df = fact_df.union(
        fact_df.withColumn("event_id", keys).withColumn("location_id", col("event_id"))
    )
    assert sorted(restored(slim(combined_df)).collect(), key=repr) == sorted(
        combined_df.collect(), key=repr
    )


def test_merge_deduplicates_matches_and_partitions_in_one_shuffle(
    small_tasks, hot_keys_everywhere, tmp_path, capsys
):
    fact = KeyedFact(small_tasks, str(tmp_path))
    fact.merge(stage_events(make_fleet_df(small_tasks)), 1)
    missing_df = fact._missing(
        stage_events(make_fleet_df(small_tasks, event("new", 0), event("new", 0)))
    )
    plan = get_query_plan(missing_df, capsys)
    assert plan.count("rangepartitioning") == 1 and "SortMergeJoin" not in plan
    assert [row.entity_id for row in missing_df.collect()] == [
        "new"
    ] and get_compression_codecs(tmp_path) == {"ZSTD"}


def test_distance_stream_writes_positions_sorted_by_vehicle(spark, tmp_path):
    job = PeriodDistances(spark, str(tmp_path))
    job.apply(make_fleet_df(spark, make_period_event("open", 0, None)), 0)
    (file,) = (tmp_path / "positions").rglob("*.parquet")
    vehicle_ids = pq.ParquetFile(file).read()["vehicle_id"].to_pylist()
    assert (
        vehicle_ids == sorted(vehicle_ids) and job.read().first().position_count == 80
    )


def test_read_in_place_returns_current_rows(spark, tmp_path):
    schema = "id long, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.commit(
        create_literal_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema),
        create_literal_df(spark, [], schema),
        0,
    )
    table.commit(
        create_literal_df(spark, [(2, "new")], schema),
        create_literal_df(spark, [(2, "b"), (3, "c")], schema),
        1,
    )
    assert_same_rows(table.read_in_place(), [(1, "a"), (2, "new")])


def test_refresh_uses_zstd_compression(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh(make_fleet_df(spark))
    assert warehouse.fact.read().count() == 80 and get_compression_codecs(tmp_path) == {
        "ZSTD"
    }


def test_uniqueness_check_on_binary_encoded_keys_is_exact(spark, capsys):
    keys = ["ab" * 16, "ab" * 16, "AB" * 16, "x", "x", "", None, None]
    duplicates_df = Unique("model", "id").violations(
        {"model": spark.range(1).select(explode(lit(keys)).alias("id"))}
    )
    assert "unhex" in get_query_plan(duplicates_df, capsys)
    assert_same_rows(duplicates_df, [("ab" * 16, 2), ("x", 2)])


def test_backfill_writes_one_zstd_file_per_small_partition(spark, tmp_path):
    fact = KeyedFact(spark, str(tmp_path))
    fact.insert(stage_events(make_fleet_df(spark)))
    assert fact.backfill(stage_events(make_raw_df(spark, [event("late", 5)]))) == [
        "2023-12-10"
    ]
    assert len(list((tmp_path / "fct_event_by_day").rglob("*.parquet"))) == 1
    assert fact.table.read().count() == 81 and get_compression_codecs(tmp_path) == {
        "ZSTD"
    }


def test_initial_and_incremental_builds_use_zstd_compression(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(make_fleet_df(spark))
    warehouse.build(make_fleet_df(spark, event("new", 1000)))
    assert warehouse.fact.read().count() == 81 and get_compression_codecs(tmp_path) == {
        "ZSTD"
    }


def test_candidate_generation_prunes_sets_that_only_share_rare_items(spark):
    rng = random.Random(0)
    bitmaps = [
        (set_id, sum(1 << bit for bit in rng.sample(range(60), 20)))
        for set_id in range(200)
    ]
    sets_df = create_literal_df(spark, bitmaps, "low long, bits long").selectExpr(
        "'g' AS group", "struct(low) AS content", "20L AS size", "0L AS block", "bits"
    )
    assert _generate_candidate_pairs(sets_df, Fraction(7, 10)).count() < 50


def test_rollup_location_count_partitions_scale_with_input(
    small_tasks, hot_keys_everywhere, capsys
):
    extra_events = [
        event("bus-0", 0, 52.0, 13.0, event_name=None),
        event("bus-0", 1, 52.0, event_name="half"),
    ]
    rollup_df = activity_rollup(
        to_fact_rows(stage_events(make_fleet_df(small_tasks, *extra_events))),
        build_calendar(small_tasks),
    )
    assert ", 9), REPARTITION_BY_NUM" in get_query_plan(rollup_df, capsys)
    expected = [
        *((depth, None, 40) for depth in range(4)),
        (4, "update", 40),
        (4, None, 1),
        (4, "half", 0),
    ]
    assert_same_rows(
        rollup_df.select("depth", "event_type", "location_count"), expected
    )


def test_star_join_partitions_scale_with_input(small_tasks, tmp_path):
    warehouse = Warehouse(small_tasks, str(tmp_path))
    warehouse.build(make_fleet_df(small_tasks))
    events_df = warehouse.events()
    assert events_df.rdd.getNumPartitions() == 8 and events_df.count() == 80


def test_erasure_rewrites_tables_with_zstd_compression(spark, tmp_path):
    cycle = HourlyCycle(spark, str(tmp_path))
    cycle.zone.table.append(make_fleet_df(spark), "history")
    cycle.warehouse.build(cycle.zone.read())
    erase_entities(
        create_literal_df(spark, [("bus-0",)], "id string"), cycle.zone, cycle.warehouse
    )
    assert (
        cycle.zone.read().count() == cycle.warehouse.fact.read().count() == 70
        and get_compression_codecs(tmp_path) == {"ZSTD"}
    )


def test_coordinate_join_partitions_scale_with_input(small_tasks):
    fact_df = to_fact_rows(
        stage_events(make_fleet_df(small_tasks)), "entity_location_lat"
    )
    locations_df = fact_df.selectExpr(
        "location_id", "entity_location_lat AS location_lat", "0d AS location_lng"
    ).distinct()
    joined_df = with_coordinates(fact_df, locations_df)
    assert (
        joined_df.rdd.getNumPartitions() == 8
        and joined_df.filter("location_lat = entity_location_lat").count() == 80
    )


def test_compaction_scales_partitions_with_input_and_restores_config(
    small_tasks, tmp_path
):
    small_tasks.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    original_conf = small_tasks.conf.getAll
    assert (
        compact(
            make_fleet_df(small_tasks), Table(small_tasks, f"{tmp_path}/compacted")
        ).count()
        == 80
    )
    assert (
        len(list(tmp_path.rglob("*.parquet"))) > 4
        and small_tasks.conf.getAll == original_conf
    )


@pytest.fixture
def track_tasks(small_tasks, tmp_path, monkeypatch):
    """Return a fleet query runner that reports the first timeline split's partition count and the output row count."""
    offset_seconds = timedelta(days=20).total_seconds()
    last_trip = event("bus-0", offset_seconds, 52.0, 13.0), event(
        "bus-0", offset_seconds + 60, 52.01, 13.0
    )
    make_fleet_df(small_tasks, *last_trip).write.parquet(f"{tmp_path}/raw_data.parquet")
    original_split = timeline.Timeline.split
    partition_counts = []

    def split_spy(self, df):
        split_df = original_split(self, df)
        if not partition_counts:
            partition_counts.append(split_df.rdd.getNumPartitions())
        return split_df

    def run_query(query) -> tuple[int, int]:
        row_count = query(small_tasks, str(tmp_path)).count()
        return partition_counts[0], row_count

    monkeypatch.setattr(timeline.Timeline, "split", split_spy)
    return run_query


def test_vehicle_stops_partitions_scale_with_input(track_tasks):
    assert track_tasks(vehicle_stops) == (9, 8)


def test_standby_points_initial_partitions_scale_with_input(track_tasks):
    assert track_tasks(standby_points) == (9, 8)


def test_stop_hubs_initial_partitions_scale_with_input(track_tasks):
    assert track_tasks(stop_hubs) == (9, 8)


def test_duration_model_initial_partitions_scale_with_input(track_tasks):
    assert track_tasks(trip_duration_model) == (9, 1)


def test_vehicle_trips_partitions_scale_with_input(track_tasks):
    assert track_tasks(vehicle_trips) == (9, 9)


def test_interrupted_backfill_recovers_from_journal_without_event_ids(spark, tmp_path):
    fact = KeyedFact(spark, str(tmp_path))
    all_events_df = stage_events(make_fleet_df(spark, event("late", 5)))
    fact.insert(stage_events(make_fleet_df(spark)))
    with interrupting(lambda path: path.endswith("/fct_event_by_day")), pytest.raises(
        Interrupted
    ):
        fact.backfill(all_events_df)
    journal_df = spark.read.parquet(f"{tmp_path}/fct_event_by_day.journal/rows")
    assert (
        journal_df.filter("event_id IS NULL AND length(location_id) = 16").count() == 81
    )
    assert fact.backfill(all_events_df) == []
    assert sorted(fact.table.read().drop("event_day").collect()) == sorted(
        to_fact_rows(all_events_df).collect()
    )


def test_recovers_from_journal_with_full_fact_rows(spark, tmp_path):
    fact = KeyedFact(spark, str(tmp_path))
    fact_df = to_fact_rows(
        stage_events(make_fleet_df(spark)), expr("DATE '2023-12-10' AS event_day")
    )
    with interrupting(lambda path: path.endswith("/fct_event_by_day")), pytest.raises(
        Interrupted
    ):
        DayTable(
            spark, fact.table.folder.path, fact_df.schema.toDDL(), "event_day"
        ).replace_days(fact_df)
    fact.table.recover()
    assert sorted(fact.table.read().collect()) == sorted(fact_df.collect())


def test_interrupted_build_recovers_locations_from_coordinate_journal(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    raw_df = make_fleet_df(spark, event("new", 1000, -0.0), event("new", 1001))
    dim_location = warehouse.dimensions[LOCATION.name]
    expected = sorted(LOCATION.members(stage_events(raw_df)).collect())
    warehouse.build(make_fleet_df(spark))
    with interrupting(lambda path: path.endswith("/dim_location")), pytest.raises(
        Interrupted
    ):
        warehouse.build(raw_df)
    assert spark.read.parquet(f"{tmp_path}/dim_location.journal/rows").columns == [
        "location_lat",
        "location_lng",
    ]
    assert sorted(dim_location.read().collect()) == expected
    warehouse.build(raw_df)
    assert (
        sorted(dim_location.read().collect()) == expected
        and warehouse.fact.read().count() == 82
    )


@pytest.mark.parametrize("hot_rows", [20_000, 12])
def test_with_coordinates_matches_left_join_for_any_key_format(
    small_tasks, monkeypatch, capsys, hot_rows
):
    monkeypatch.setattr("fleetloom.operators.skew.MIN_HOT_ROWS", hot_rows)
    staged_df = stage_events(
        make_fleet_df(
            small_tasks,
            event("half", 0, 1.0),
            *(event(f"van-{n}", n) for n in range(20)),
        )
    )
    fact_df = to_fact_rows(staged_df)
    locations_df = LOCATION.members(staged_df)
    keys = explode(lit([None, "", "é", "a" * 32, "unknown"]))
    fact_df = fact_df.union(
        fact_df.filter("entity_id = 'half'").withColumn("location_id", keys)
    )
    extra_locations = [
        (key, 1.0, 2.0) for key in (None, "", "é", "é", "a" * 32, "unused")
    ]
    locations_df = locations_df.union(
        create_literal_df(small_tasks, extra_locations, LOCATION.schema)
    )

    joined_df = with_coordinates(fact_df, locations_df).drop("has_location_id")
    assert not re.search(
        r"hashpartitioning\([^)]*location_id", get_query_plan(joined_df, capsys)
    )
    expected_df = fact_df.join(locations_df, "location_id", "left").select(
        *joined_df.columns
    )
    assert sorted(joined_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


@pytest.fixture
def fewest_tasks(tmp_path, monkeypatch, capsys):
    """Return a job runner that reports the minimum hash shuffle partitions in any write and the output row count."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def run_job(job) -> tuple[int, int]:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        job().write.parquet(f"{tmp_path}/result")
        partition_counts = re.findall(
            r"Exchange hashpartitioning.* (\d+)\), [A-Z_]+,", capsys.readouterr().out
        )
        return (
            min(map(int, partition_counts)),
            pq.read_table(tmp_path / "result").num_rows,
        )

    return run_job


def test_vehicle_stops_shuffles_all_scale_with_skewed_input(
    small_tasks, hot_keys_everywhere, fewest_tasks, tmp_path
):
    make_fleet_df(small_tasks).write.parquet(f"{tmp_path}/raw_data.parquet")
    assert fewest_tasks(lambda: vehicle_stops(small_tasks, str(tmp_path))) == (8, 8)


def make_stop_grid(spark):
    """Build a grid of 60 stops in six rows of ten, spaced about 200 metres apart within each row."""
    key_exprs = "'org' AS organization_id", "string(id) AS vehicle_id"
    time_exprs = (
        "timestamp_seconds(id) AS arrived_at",
        "timestamp_seconds(id + 200) AS left_at",
    )
    return spark.range(0, 60, 1, 1).selectExpr(
        *key_exprs,
        *time_exprs,
        "52 + id % 10 * 0.0018d AS lat",
        "id div 10 * 1d AS lng",
    )


def test_assign_standby_points_partitions_scale_with_stop_count(
    small_tasks, fewest_tasks
):
    assert fewest_tasks(lambda: assign_standby_points(make_stop_grid(small_tasks))) == (
        6,
        60,
    )


def test_find_hubs_partitions_scale_with_stop_count(small_tasks, fewest_tasks):
    assert fewest_tasks(lambda: find_hubs(make_stop_grid(small_tasks))) == (6, 6)


def test_duration_model_training_partitions_scale_with_trip_count(
    small_tasks, fewest_tasks, tmp_path
):
    start_times = [timedelta(days=20 * (bus % 2)).total_seconds() for bus in range(50)]
    events = [
        event(f"bus-{bus}", t + 60 * n, 52 + n / 100, 13.0)
        for bus, t in enumerate(start_times)
        for n in range(2)
    ]
    make_raw_df(small_tasks, events).write.parquet(f"{tmp_path}/raw_data.parquet")
    assert fewest_tasks(lambda: trip_duration_model(small_tasks, str(tmp_path))) == (
        5,
        25,
    )


def test_vehicle_trips_shuffles_all_scale_with_skewed_input(
    small_tasks, hot_keys_everywhere, fewest_tasks, tmp_path
):
    make_fleet_df(small_tasks).write.parquet(f"{tmp_path}/raw_data.parquet")
    assert fewest_tasks(lambda: vehicle_trips(small_tasks, str(tmp_path))) == (8, 8)
