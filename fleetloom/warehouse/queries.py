"""Warehouse jobs that run on a data directory. Jobs that write tables use a new scratch directory."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetloom.defaults import CYCLE_TIMES, RUN_CUTOFFS
from fleetloom.plans.cycle import HourlyCycle
from fleetloom.plans.upkeep import erase_entities, find_inactive_vehicles
from fleetloom.plans.warehouse import Warehouse, describe_database
from fleetloom.session import run_concurrently
from fleetloom.sources.buckets import SnapshotBucket
from fleetloom.sources.inputs import (
    read_input,
    read_raw,
    split_by_load_time,
    snapshots_at,
)
from fleetloom.sources.scratch import materialize, scratch_folder
from fleetloom.sources.tables import Table, create_literal_df
from fleetloom.warehouse import diagnostics, marts
from fleetloom.warehouse.dates import build_calendar, build_complete_calendar
from fleetloom.warehouse.dimensions import (
    ENTITY_DIMENSION,
    EVENT_DIMENSIONS,
    LOCATION,
    ORGANIZATION_DIMENSION,
    Dimension,
)
from fleetloom.warehouse.fact import EVENT_KEYS, fact_rows, star_join, with_coordinates
from fleetloom.warehouse.high_water import find_skipped_rows, summarize_recovered_rows
from fleetloom.warehouse.history import build_organization_history
from fleetloom.warehouse.merge import KeyedFact
from fleetloom.warehouse.staging import (
    register_staging,
    stage_events,
    stage_with_quarantine,
)


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw table with warehouse column names and parsed timestamps, and register it as a view."""
    return register_staging(read_raw(spark, data_dir))


def staging_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the raw rows that fail validation, each with all its rejection reasons."""
    staging_dir = scratch_folder(spark, "staging")
    accepted = Table(spark, f"{staging_dir}/accepted")
    rejected = Table(spark, f"{staging_dir}/rejected")
    return stage_with_quarantine(read_raw(spark, data_dir), accepted, rejected, strict)


def dim_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity dimension (vehicles and operating periods)."""
    return ENTITY_DIMENSION.rebuild(
        stage_events(read_raw(spark, data_dir)), scratch_folder(spark, "warehouse")
    )


def dim_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the organization dimension."""
    return ORGANIZATION_DIMENSION.rebuild(
        stage_events(read_raw(spark, data_dir)), scratch_folder(spark, "warehouse")
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from event coordinates."""
    return LOCATION.rebuild(
        stage_events(read_raw(spark, data_dir)), scratch_folder(spark, "warehouse")
    )


def dim_date_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, extended with every event date so that no fact row is orphaned."""
    table = Table(spark, f"{scratch_folder(spark, 'warehouse')}/dim_date")
    return table.replace(
        build_complete_calendar(stage_events(read_raw(spark, data_dir)))
    )


def dimension_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Load the dimensions incrementally and report how many members each batch inserted."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    batches = [
        stage_events(batch)
        for batch in split_by_load_time(read_raw(spark, data_dir), cutoffs)
    ]

    def load_dimension(dimension: Dimension) -> list[tuple]:
        report, count_before = [], 0
        for batch_no, staged in enumerate(batches, 1):
            dimension.add_members(staged, warehouse_dir)
            count_after = dimension.table(spark, warehouse_dir).read().count()
            report.append(
                (
                    dimension.name,
                    batch_no,
                    dimension.members(staged).count(),
                    count_after - count_before,
                    count_after,
                )
            )
            count_before = count_after
        return report

    reports = run_concurrently(
        spark, *(partial(load_dimension, dimension) for dimension in EVENT_DIMENSIONS)
    )
    schema = "dimension string, batch_no bigint, batch_members bigint, inserted bigint, table_rows bigint"
    return create_literal_df(
        spark, [row for report in reports for row in report], schema
    )


def fct_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full event fact table and return it with each row's location coordinates."""
    warehouse = _build_warehouse(spark, data_dir)
    return with_coordinates(
        warehouse.fact.read(), warehouse.dimensions[LOCATION.name].read()
    )


def fact_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact, including entity type and date key, by explicitly joining all four dimensions."""
    staged = stage_events(read_raw(spark, data_dir))
    return star_join(
        staged,
        *(dimension.members(staged) for dimension in EVENT_DIMENSIONS),
        build_calendar(spark),
    )


def fct_event_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Return the append-only fact table after one run per cutoff and a final run, with each row's run number."""
    warehouse = _build_warehouse(spark, data_dir, cutoffs)
    fact = warehouse.fact.read_with_batch().withColumn(
        "run_no", col("run_no").cast("long")
    )
    return with_coordinates(fact, warehouse.dimensions[LOCATION.name].read())


def fct_event_full_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Fully refresh a fact table loaded incrementally at `cutoffs`, and report the rows recovered per day."""
    warehouse = _build_warehouse(spark, data_dir, cutoffs)
    keys_before = materialize(warehouse.fact.read().select(*EVENT_KEYS))
    warehouse.refresh(read_raw(spark, data_dir))
    return summarize_recovered_rows(keys_before, warehouse.fact.read())


def fct_event_lost_rows(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Return the events that the high-water mark excludes from the append-only fact table, with the reason."""
    return find_skipped_rows(read_raw(spark, data_dir), cutoffs)


def fct_event_merge(
    spark: SparkSession, data_dir: str, batch_order: Sequence[int] = (1, 2, 2, 3)
) -> DataFrame:
    """Return the keyed fact table after merging the numbered batches in `batch_order`, including replays."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    fact = KeyedFact(spark, warehouse_dir)
    batches = split_by_load_time(read_raw(spark, data_dir), RUN_CUTOFFS)
    for batch_no in batch_order:
        fact.merge(stage_events(batches[batch_no - 1]), batch_no)
    return with_coordinates(
        fact.table.read().drop("event_day"), LOCATION.table(spark, warehouse_dir).read()
    )


def fact_day_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_CUTOFFS[-1]
) -> DataFrame:
    """Backfill the keyed fact table with rows loaded at or after `cutoff`, and report the changes per day partition."""
    fact = KeyedFact(spark, scratch_folder(spark, "warehouse"))
    initial_batch, late_batch = split_by_load_time(read_raw(spark, data_dir), [cutoff])
    fact.insert(stage_events(initial_batch))
    counts_before = materialize(
        fact.table.read().groupBy("event_day").agg(count("*").alias("rows_before"))
    )
    rewritten_days = fact.backfill(stage_events(late_batch))
    counts_after = (
        fact.table.read().groupBy("event_day").agg(count("*").alias("rows_after"))
    )
    daily_counts = counts_before.join(counts_after, "event_day", "right").fillna(
        0, ["rows_before"]
    )
    return daily_counts.withColumn(
        "rewritten", col("event_day").cast("string").isin(rewritten_days)
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema, publish it as a new database, and return each model's row count."""
    warehouse = _build_warehouse(spark, data_dir)
    warehouse.publish(_new_database_name())
    return warehouse.row_counts(read_raw(spark, data_dir))


def warehouse_publish(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_CUTOFFS[-1]
) -> DataFrame:
    """Publish the raw table and star schema as of `cutoff`, append later rows, and list the columns from a new session."""
    initial_batch, late_batch = split_by_load_time(read_raw(spark, data_dir), [cutoff])
    cycle = _bootstrap_hourly_cycle(initial_batch)
    database = _new_database_name()
    cycle.warehouse.publish(database, cycle.zone.table)
    cycle.zone.table.append(late_batch, "late")
    return materialize(describe_database(spark.newSession(), database), session=spark)


def hourly_warehouse_cycle(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = CYCLE_TIMES
) -> DataFrame:
    """Run the hourly cycle on a bootstrapped warehouse at each of `run_times`, and return the run log."""
    bucket = SnapshotBucket(
        read_input(spark, data_dir, "source_objects"),
        read_input(spark, data_dir, "source_lines"),
    )
    cycle = _bootstrap_hourly_cycle(read_raw(spark, data_dir))
    for run_time in run_times:
        cycle.run(bucket, run_time)
    return cycle.ledger.read()


def retired_vehicle_erasure(
    spark: SparkSession, data_dir: str, since: datetime = RUN_CUTOFFS[-1]
) -> DataFrame:
    """Erase vehicles with no rows loaded at or after `since`, and count the rows deleted from each table."""
    cycle = _bootstrap_hourly_cycle(read_raw(spark, data_dir))
    tables = {"raw_data": cycle.zone, "fct_event": cycle.warehouse.fact}
    tables |= {
        dimension.name: cycle.warehouse.dimensions[dimension.name]
        for dimension in EVENT_DIMENSIONS
    }

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, *(table.read().count for table in tables.values())
        )

    counts_before = count_rows()
    erase_entities(
        find_inactive_vehicles(cycle.zone.read(), since), cycle.zone, cycle.warehouse
    )
    report = [
        (name, before, before - after, after)
        for name, before, after in zip(tables, counts_before, count_rows())
    ]
    return create_literal_df(
        spark,
        report,
        "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint",
    )


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the result of every declared data test."""
    warehouse = _build_warehouse(spark, data_dir)
    warehouse.test(read_raw(spark, data_dir))
    return warehouse.test_results.read()


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the entity dimension and the fact table."""
    models = _build_lazy_models(spark, data_dir)
    return diagnostics.find_duplicate_keys(models["dim_entity"], models["fct_event"])


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a null in a required column."""
    return diagnostics.find_missing_values(
        _build_lazy_models(spark, data_dir)["fct_event"]
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity and event types that are not among the accepted values."""
    return diagnostics.find_unaccepted_values(_build_lazy_models(spark, data_dir))


def dq_row_count_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each layer's row count with that of its upstream layer."""
    return diagnostics.layer_row_counts(_build_lazy_models(spark, data_dir))


def dq_row_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact and staging row counts per organization, explaining any difference."""
    staged = stage_events(read_raw(spark, data_dir))
    return diagnostics.reconcile_row_counts(staged, ENTITY_DIMENSION.members(staged))


def fact_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, including calendar days with no events and event days outside the calendar."""
    return marts.calendar_coverage(
        _build_lazy_models(spark, data_dir)["fct_event"], build_calendar(spark)
    )


def star_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts by organization, month, weekend and event type, with subtotals."""
    return marts.activity_rollup(
        _build_lazy_models(spark, data_dir)["fct_event"], build_calendar(spark)
    )


def vehicle_organization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each vehicle's operating organization, with validity intervals."""
    table = Table(
        spark, f"{scratch_folder(spark, 'warehouse')}/vehicle_organization_history"
    )
    return table.replace(
        build_organization_history(stage_events(read_raw(spark, data_dir)))
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ()
) -> Warehouse:
    """Build the star schema with one run per cutoff and a final run."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    for run_no, raw in enumerate(snapshots_at(read_raw(spark, data_dir), cutoffs), 1):
        warehouse.build(raw, run_no)
    return warehouse


def _bootstrap_hourly_cycle(raw: DataFrame) -> HourlyCycle:
    """Create an `HourlyCycle` in a new scratch directory, seed its raw table with `raw`, and build the star schema."""
    cycle = HourlyCycle(raw.sparkSession, scratch_folder(raw.sparkSession, "home"))
    cycle.zone.table.append(raw, "history")
    cycle.warehouse.build(cycle.zone.read())
    return cycle


def _new_database_name() -> str:
    return f"warehouse_{uuid.uuid4().hex}"


def _build_lazy_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Define the models as lazy DataFrames over the raw table so that queries benefit from column pruning."""
    raw = read_raw(spark, data_dir)
    staged = stage_events(raw)
    entities = ENTITY_DIMENSION.members(staged)
    return {
        "raw_data": raw,
        "stg_events": staged,
        "dim_entity": entities,
        "fct_event": fact_rows(staged, entities),
    }
