"""Append-only incremental loads of the fact table: each run adds the rows after the high-water mark.

This is the cheapest way to keep the fact table current, but late-arriving events are never loaded.
`find_skipped_rows` reports the skipped rows, and `fleetloom.warehouse.merge` is the lossless alternative.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from fleetloom.functions.evaluation import once, filter_not_null
from fleetloom.functions.time import utc_day
from fleetloom.operators.sizing import sized_for
from fleetloom.operators.skew import hot_keys, join_salted
from fleetloom.sources.scratch import materialize
from fleetloom.sources.tables import (
    BatchTable,
    SchemaDriftError,
    conform_to_schema,
    create_literal_df,
)
from fleetloom.warehouse.fact import (
    EVENT_KEYS,
    HAS_ENTITY_AND_ORGANIZATION,
    materialize_events,
)
from fleetloom.warehouse.staging import stage_events


def list_completed_runs(fact: BatchTable) -> list[int]:
    """Return the completed run numbers, oldest first."""
    return sorted(map(int, fact.batches()))


def get_high_water_mark(fact: BatchTable) -> int | None:
    """Return the latest stored timestamp in epoch microseconds, or None if no row has a timestamp.

    Timestamps strictly increase from run to run, so the latest run with a non-null timestamp
    determines the high-water mark and older runs are not read.
    """
    for run_no in reversed(list_completed_runs(fact)):
        high_water_mark = (
            fact.read([run_no]).agg(unix_micros(F.max("updated_at"))).first()[0]
        )
        if high_water_mark is not None:
            return high_water_mark
    return None


def append_run(fact: BatchTable, df: DataFrame, run_no: int | None = None) -> None:
    """Append `df` as a run, by default the next one. Schema drift raises `SchemaDriftError` before writing."""
    runs = list_completed_runs(fact)
    if runs:
        df = conform_to_schema(df, fact.read(runs[-1:]).schema)
    fact.append(df, run_no or max(runs, default=0) + 1)


def try_append_runs(
    spark: SparkSession, fact: BatchTable, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to append each named batch and report the results. Schema drift in one does not block later batches."""
    results = []
    for attempt, df in batches.items():
        offending_column = None
        try:
            append_run(fact, df)
        except SchemaDriftError as exc:
            offending_column = exc.column
        results.append(
            (attempt, offending_column is None, offending_column, fact.read().count())
        )
    schema = (
        "attempt string, accepted boolean, offending_column string, table_rows bigint"
    )
    return create_literal_df(spark, results, schema)


def get_incremental_events(fact: BatchTable, staged: DataFrame) -> DataFrame:
    """Materialize the events to append: all of them on the initial load, otherwise those after the high-water mark."""
    if list_completed_runs(fact):
        staged = filter_not_null(staged, "updated_at")
        high_water_mark = get_high_water_mark(fact)
        if high_water_mark is not None:
            staged = staged.filter(unix_micros("updated_at") > high_water_mark)
    return materialize_events(staged)


def summarize_recovered_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per `event_day` of a refreshed fact table, count the rows before and after, and the distinct events recovered."""
    combined = before.selectExpr(*EVENT_KEYS, "true AS is_old").union(
        after.selectExpr(*EVENT_KEYS, "false")
    )
    event_counts = combined.groupBy(*EVENT_KEYS).agg(
        expr("count_if(is_old) AS old"), expr("count_if(NOT is_old) AS new")
    )
    daily_counts = event_counts.groupBy(utc_day("updated_at").alias("event_day")).agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        expr("count_if(old = 0) AS recovered_events"),
    )
    with sized_for(combined):
        return materialize(daily_counts.filter("rows_after > 0"))


def find_skipped_rows(raw: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return the rows that incremental runs at `cutoffs`, plus one final run, would read but never append.

    `reason` is 'no_time', 'tie' or 'late'. `already_stored` flags harmless duplicates, whose entity
    and timestamp were loaded by an earlier run.
    """
    run_no = sum(
        ((col("loaded_at") >= cutoff).cast("long") for cutoff in cutoffs),
        lit(1).cast("long"),
    )
    events = (
        stage_events(raw, "loaded_at")
        .filter(HAS_ENTITY_AND_ORGANIZATION)
        .withColumn("run_no", run_no)
    )

    max_ts_by_run = dict(
        events.groupBy("run_no").agg(unix_micros(F.max("updated_at"))).collect()
    )
    high_water_marks = [
        max(
            (
                ts
                for prior_run, ts in max_ts_by_run.items()
                if prior_run < run and ts is not None
            ),
            default=None,
        )
        for run in range(1, len(cutoffs) + 2)
    ]
    high_water_mark = timestamp_micros(
        element_at(lit(high_water_marks).cast("array<long>"), col("run_no").cast("int"))
    )
    reason = expr(
        "CASE WHEN run_no = 1 THEN NULL WHEN updated_at IS NULL THEN 'no_time'"
        " WHEN updated_at = mark THEN 'tie' WHEN updated_at < mark THEN 'late' END"
    )
    classified = (
        events.withColumn("updated_at", once("updated_at"))
        .withColumn("mark", high_water_mark)
        .withColumn("reason", reason)
    )

    stored = (
        classified.filter("reason IS NULL")
        .groupBy(*EVENT_KEYS)
        .agg(F.min("run_no").alias("stored_by"))
    )
    skipped = classified.filter("reason IS NOT NULL")
    return join_salted(
        skipped, stored, EVENT_KEYS, "left", hot_keys(events, EVENT_KEYS)
    ).selectExpr(
        "run_no",
        "entity_id",
        "organization_id",
        "event_type",
        "updated_at",
        "mark",
        "reason",
        "coalesce(stored_by < run_no, false) AS already_stored",
    )
