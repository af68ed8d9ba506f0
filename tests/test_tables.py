"""Tests for table storage, including idempotent writes and recovery from interrupted writes."""

import random
from datetime import date
from pathlib import Path

import pytest

from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize, scratch_scope
from fleetloom.sources.tables import (
    BatchTable,
    DayTable,
    KeyedTable,
    SchemaDriftError,
    Table,
    conform_to_schema,
    partition_filter,
    create_literal_df,
)
from tests.compare import assert_same_rows, get_file_mtimes
from tests.faults import Interrupted, interrupting

SCHEMA = "key string, value bigint, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_batch_append_is_atomic_and_idempotent(spark, rows, tmp_path):
    table = BatchTable(spark, tmp_path, SCHEMA, "day")
    table.append(rows(), "nothing")
    with interrupting(lambda path: True), pytest.raises(Interrupted):
        table.append(rows(("half", 0, TUESDAY)), "first")
    assert_same_rows(table.read(), [])

    table.append(rows(("a", 1, MONDAY), ("b", 2, None)), "first")
    table.append(rows(("again", 3, MONDAY)), "first")
    assert_same_rows(table.read(), [("a", 1, MONDAY), ("b", 2, None)])
    assert_same_rows(
        table.read().filter(partition_filter("day", [None, "2024-01-02"])),
        [("b", 2, None)],
    )


def test_replace_is_atomic_when_interrupted(spark, rows, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA)
    table.replace(rows(("old", 1, MONDAY)))
    for failure_path, expected in (("journal/rows", "old"), ("/table", "new")):
        with interrupting(
            lambda path, suffix=failure_path: path.endswith(suffix)
        ), pytest.raises(Interrupted):
            table.replace(rows(("new", 1, MONDAY)))
        assert_same_rows(table.read(), [(expected, 1, MONDAY)])
    table.append(rows(("more", 2, None)))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table"), [("new", 1, MONDAY), ("more", 2, None)]
    )


def test_batch_compaction_limits_directories_read(spark, rows, tmp_path):
    table = BatchTable(spark, tmp_path / "table", SCHEMA, "day", merge_every=2)
    batches = [
        [],
        [],
        [("a", 2, MONDAY), ("b", 2, None)],
        [("c", 3, MONDAY)],
        [("d", 4, TUESDAY)],
    ]
    for batch_id, batch in enumerate(batches):
        table.append(rows(*batch), batch_id)
    assert sorted(table.folders().values()) == [["0", "1", "2", "3"], ["4"]]
    (tmp_path / "table/batch=2").rename(tmp_path / "expired")
    table.append(rows(("again", 0, MONDAY)), 2)
    assert_same_rows(table.read(), sum(batches, []))
    assert_same_rows(
        table.read_with_batch([3, 4]).select("key", "batch"), [("c", "3"), ("d", "4")]
    )


@pytest.mark.parametrize(("partition_column", "fold_every"), [("day", None), (None, 4)])
def test_keyed_table_applies_upserts_and_deletes(
    spark, rows, tmp_path, partition_column, fold_every
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], partition_column, fold_every)
    rng, expected = random.Random(1), {}
    for batch_id in range(11):
        changed_rows = [
            (key, batch_id, MONDAY if key < "e" else TUESDAY)
            for key in rng.sample("abcdefghij", 3)
        ]
        table.commit(rows(*changed_rows[1:]), rows(*changed_rows), batch_id)
        expected.pop(changed_rows[0][0], None)
        expected |= {row[0]: row for row in changed_rows[1:]}
    assert_same_rows(table.read(), list(expected.values()))
    if fold_every:
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "batch=8",
            "batch=9",
            "batch=10",
        }


def test_revise_is_atomic_and_writes_only_changed_rows(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], "day")
    before = [("same", None, MONDAY), ("moved", 1, MONDAY), ("gone", 1, TUESDAY)]
    after = [("same", None, MONDAY), ("moved", 1, TUESDAY)]
    table.revise(rows(), rows(*before), 0)
    with interrupting(lambda path: "retired" in path), pytest.raises(Interrupted):
        table.revise(table.read(), rows(*after), 1)
    assert_same_rows(table.read(), before)

    table.revise(table.read(), rows(*after), 1)
    assert_same_rows(table.read(), after)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/added/batch=1"), after[1:])


def test_interrupted_partition_overwrite_recovers_from_journal(spark, rows, tmp_path):
    table = DayTable(spark, tmp_path / "days", SCHEMA, "day")
    table.append(rows(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    monday_mtimes = get_file_mtimes(tmp_path / "days" / f"day={MONDAY}")
    with interrupting(lambda path: path.endswith("/days")), pytest.raises(Interrupted):
        table.replace_days(rows(("c", 3, TUESDAY)))
    (tmp_path / "days" / f"day={TUESDAY}").rename(tmp_path / "lost in mid-swap")

    table.recover()
    assert_same_rows(table.read(), [("a", 1, MONDAY), ("c", 3, TUESDAY)])
    assert get_file_mtimes(tmp_path / "days" / f"day={MONDAY}") == monday_mtimes


@pytest.mark.parametrize(
    ("columns", "offending"),
    [
        (["*", "1 AS extra"], "extra"),
        (["key", "day"], "value"),
        (["key", "int(value) AS value", "day"], "value"),
    ],
)
def test_schema_drift_error_identifies_offending_column(rows, columns, offending):
    with pytest.raises(SchemaDriftError) as exc_info:
        conform_to_schema(rows().selectExpr(*columns), rows().schema)
    assert exc_info.value.column == offending


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    files = materialize(rows(("a", 1, MONDAY))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(rows(("a", 1, MONDAY)))
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(existing_df))
        assert_same_rows(scoped_df, existing_df)
    assert get_file_mtimes(checkpoint_dir) == mtimes_before
