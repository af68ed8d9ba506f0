"""Helpers for comparing results regardless of row order and running the reference SQL definitions."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetloom.plain_sql import render_definition

INPUT_TABLES = (
    "raw_data",
    "merged_batch",
    "source_objects",
    "source_lines",
    "lake_objects",
    "load_runs",
)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that files were not rewritten."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql_definition(name: str, data_dir, columns: str = "*") -> list[tuple]:
    """Run a reference SQL definition in DuckDB and return its rows."""
    return (
        open_tables(data_dir)
        .sql(f"SELECT {columns} FROM ({render_definition(name)})")
        .fetchall()
    )


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def assert_matches_definition(df: DataFrame, name: str, data_dir) -> None:
    assert_matches_sql(df, render_definition(name), open_tables(data_dir))


def assert_matches_sql(df: DataFrame, statement: str, connection) -> None:
    expected = connection.sql(statement)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Compare DataFrames or lists of tuples, ignoring row order. Floats use a tolerance because summation order varies."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        "float" if isinstance(value, float) else repr(value) for value in row
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and isinstance(got, type(wanted))
