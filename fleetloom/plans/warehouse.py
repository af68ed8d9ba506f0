"""Warehouse job: build all models in dependency order, register them in the catalog and test them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from fleetloom.operators.sizing import sized_for, estimate_num_partitions
from fleetloom.operators.skew import hot_keys, join_salted, row_salt
from fleetloom.session import run_concurrently
from fleetloom.sources.catalog import create_database
from fleetloom.sources.tables import BatchTable, Table
from fleetloom.warehouse.data_tests import run_tests
from fleetloom.warehouse.dates import build_calendar
from fleetloom.warehouse.dimensions import (
    ENTITY_DIMENSION,
    EVENT_DIMENSIONS,
    LOCATION,
    rebuild_dimensions,
)
from fleetloom.warehouse.fact import fact_rows, materialize_events, with_coordinates
from fleetloom.warehouse.high_water import (
    append_run,
    list_completed_runs,
    get_incremental_events,
)
from fleetloom.warehouse.staging import STAGING_VIEW, publish_staging, register_staging


class Warehouse:
    """A star schema in one folder: four dimensions and the append-only event fact table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.dimensions = {dim.name: dim.table(spark, path) for dim in EVENT_DIMENSIONS}
        self.dimensions["dim_date"] = Table(spark, f"{path}/dim_date")
        self.fact = BatchTable(spark, f"{path}/fct_event", batch_column="run_no")
        self.tables = {**self.dimensions, "fct_event": self.fact}
        self.test_results = Table(spark, f"{path}/test_results")

    def build(
        self,
        raw_df: DataFrame,
        run_no: int | None = None,
        dim_date: DataFrame | None = None,
    ) -> None:
        """Rebuild the dimensions, then create or append to the fact table. Repeating a run adds no rows."""
        staged_df = register_staging(raw_df)
        with sized_for(raw_df):
            events, _, _ = run_concurrently(
                self.spark,
                lambda: get_incremental_events(self.fact, staged_df),
                lambda: rebuild_dimensions(staged_df, self.path),
                lambda: self.dimensions["dim_date"].replace(
                    build_calendar(self.spark) if dim_date is None else dim_date
                ),
            )
            append_run(
                self.fact,
                fact_rows(
                    events,
                    self.dimensions[ENTITY_DIMENSION.name].read(),
                    in_time_order=True,
                ),
                run_no,
            )

    def refresh(self, raw_df: DataFrame, dim_date: DataFrame | None = None) -> None:
        """Run a full refresh of the dimensions and the fact table, ignoring its current high-water mark and schema.

        This picks up late-arriving events that `build` missed. No table is committed until all have been written.
        """
        staged_df = register_staging(raw_df)
        dimension_dfs = {dim.name: dim.members(staged_df) for dim in EVENT_DIMENSIONS}
        dimension_dfs["dim_date"] = (
            build_calendar(self.spark) if dim_date is None else dim_date
        )

        def prepare_fact() -> Callable[[], None]:
            fact_df = fact_rows(
                materialize_events(staged_df),
                dimension_dfs[ENTITY_DIMENSION.name],
                in_time_order=True,
            )
            return self.fact.prepare(fact_df, self.next_run_no())

        dimension_jobs = (
            partial(self.dimensions[name].prepare, df)
            for name, df in dimension_dfs.items()
        )
        with sized_for(raw_df):
            commits = run_concurrently(self.spark, prepare_fact, *dimension_jobs)
            run_concurrently(self.spark, *commits)

    def next_run_no(self) -> int:
        return max(list_completed_runs(self.fact), default=0) + 1

    def publish(self, database: str, raw_table: BatchTable | None = None) -> None:
        """Register the model tables in `database`. If `raw_table` is given, also register it and its staging view."""
        create_database(self.spark, database)
        for name, table in self.tables.items():
            table.publish(f"{database}.{name}")
        if raw_table is not None:
            raw_table.publish(f"{database}.raw_data")
            publish_staging(self.spark, database)

    def models(self, raw_df: DataFrame) -> dict[str, DataFrame]:
        """Return the staging view over `raw_df` and the materialized models, keyed by name."""
        return {
            STAGING_VIEW: register_staging(raw_df),
            **{name: table.read() for name, table in self.tables.items()},
        }

    def events(self) -> DataFrame:
        """Join the fact table to its dimensions, using staging column names, as input for track and period jobs.

        The fact table doesn't store the entity type, so each row is joined to every type known for its id.
        """
        fact_df = self.fact.read()
        with_coords_df = with_coordinates(
            fact_df.withColumn("salt", row_salt(fact_df)),
            self.dimensions[LOCATION.name].read(),
        )
        entities_df = self.dimensions[ENTITY_DIMENSION.name].read()
        num_partitions = estimate_num_partitions(self.spark, fact_df.count())
        skewed_keys = hot_keys(fact_df, ["entity_id"], num_partitions)
        joined_df = join_salted(
            with_coords_df,
            entities_df,
            ["entity_id"],
            hot=skewed_keys,
            salt=col("salt"),
            tasks=num_partitions,
        ).drop("salt")
        return joined_df.withColumnsRenamed(
            {
                "location_lat": "entity_location_lat",
                "location_lng": "entity_location_lng",
            }
        )

    def row_counts(self, raw_df: DataFrame) -> DataFrame:
        """Return the materialization type and row count of each model."""
        materializations = {STAGING_VIEW: "view", "fct_event": "incremental"}
        count_dfs = [
            df.select(lit(name), lit(materializations.get(name, "table")), count("*"))
            for name, df in self.models(raw_df).items()
        ]
        return reduce(DataFrame.union, count_dfs).toDF(
            "model", "materialized", "row_count"
        )

    def test(self, raw_df: DataFrame) -> bool:
        """Run all declared data tests, save the results and return whether they all passed."""
        with sized_for(raw_df):
            return run_tests(
                {"raw_data": raw_df, **self.models(raw_df)}, self.test_results
            )


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Profile each column (type, row count, null count) of a database's tables and views, read via the catalog."""
    profile_dfs = []
    for relation in spark.catalog.listTables(database):
        if not relation.isTemporary:
            df = spark.table(f"{database}.{relation.name}").drop("batch", "run_no")
            column_stats = [
                struct(
                    lit(relation.name).alias("relation"),
                    lit(name).alias("column_name"),
                    lit("view" if relation.tableType == "VIEW" else "table").alias(
                        "kind"
                    ),
                    lit(data_type).alias("data_type"),
                    count("*").alias("row_count"),
                    count_if(isnull(name)).alias("null_count"),
                )
                for name, data_type in df.dtypes
            ]
            profile_dfs.append(df.agg(array(*column_stats).alias("columns")))
    return reduce(DataFrame.union, profile_dfs).select(inline("columns"))
