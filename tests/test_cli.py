"""Test the CLI commands in the order a scheduler would run them."""

import json

from fleetloom.cli import main
from fleetloom.plans.load import RawZone
from fleetloom.plans.warehouse import Warehouse
from fleetloom.streaming.fleet import LiveFleetState
from fleetloom.warehouse.merge import KeyedFact
from tests.compare import assert_same_rows
from tests.rows import at, event, json_line, make_period_event, write_events


def test_load_build_and_test(spark, tmp_path, capsys):
    home_args = ["--home", f"{tmp_path}/home"]
    bucket_args = ["--bucket", f"{tmp_path}/bucket"]
    write_events(
        tmp_path / "bucket/data/a.json",
        [make_period_event("shift", 0, 100), event("bus", 1, 0.0, 0.0)],
    )
    assert [
        main(["load", *bucket_args, *home_args]),
        main(["build", *home_args]),
        main(["test", *home_args]),
    ] == [0, 0, 0]

    write_events(
        tmp_path / "bucket/data/b.json",
        [event("bus", 2, 1.0, 0.0, event_name="teleport")],
    )
    assert main(["report", *bucket_args, *home_args]) == 0
    assert "111.195" in capsys.readouterr().out
    assert main(["test", *home_args]) == 1


def test_loads_with_schema_evolution_are_merged_incrementally(spark, tmp_path, capsys):
    home = f"{tmp_path}/home"
    path_args = ["--bucket", f"{tmp_path}/bucket", "--home", home]
    load_args = ["load", "--unseen", "--column", "seats", "double", *path_args, "--now"]
    late_line = json.dumps(json.loads(json_line(event("bus", 1))) | {"seats": 8})
    for day, lines in {
        "2024-01-01": [event("bus", 9)],
        "2024-01-02": [event("bus", 9), late_line],
    }.items():
        write_events(tmp_path / f"bucket/{day}.json", lines)
        main([*load_args, day])
        main(["merge", "--home", home])
    main(["merge", "--home", home])
    assert capsys.readouterr().out.splitlines() == [
        "merged 1 batches",
        "merged 1 batches",
        "merged 0 batches",
    ]

    assert_same_rows(
        RawZone(spark, f"{home}/raw").read(all_columns=True).select("seats"),
        [(None,), (None,), (8.0,)],
    )
    fact_df = KeyedFact(spark, f"{home}/keyed_warehouse").table.read()
    assert_same_rows(fact_df.select("updated_at"), [(at(1),), (at(9),)])


def test_copy_then_read_recent_files(spark, tmp_path):
    write_events(tmp_path / "bucket/data/a.json", [event("bus", 1)])
    main(
        [
            "copy",
            "--bucket",
            f"{tmp_path}/bucket",
            "--home",
            f"{tmp_path}/home",
            "--last-hour",
        ]
    )
    main(["recent", "--home", f"{tmp_path}/home"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/home/recent_events").select("id"), [("bus",)]
    )


def test_streaming_ingest_feeds_warehouse_and_downstream_streams(spark, tmp_path):
    home = f"{tmp_path}/home"
    write_events(tmp_path / "bucket/a.json", [event("bus", 1, 52.5, 13.4)])
    main(["stream", "ingest", "--inbox", f"{tmp_path}/bucket", "--home", home])
    main(["stream", "fleet-state", "--home", home])
    main(["build", "--home", home])
    state_df = LiveFleetState(spark, f"{home}/streams/fleet-state").read()
    assert_same_rows(state_df.select("vehicle_id", "lat"), [("bus", 52.5)])
    assert Warehouse(spark, f"{home}/warehouse").fact.read().count() == 1
