"""Hourly warehouse pipeline: load, rebuild dimensions, append to the fact table, run tests and record run metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, timestamp_micros

from fleetloom.functions.time import as_utc
from fleetloom.plans.load import RawZone, load_last_hour, format_run_name
from fleetloom.plans.warehouse import Warehouse
from fleetloom.sources.buckets import Bucket
from fleetloom.sources.folders import Folder
from fleetloom.sources.lake import Lake
from fleetloom.sources.tables import BatchTable
from fleetloom.warehouse.dimensions import (
    ENTITY_DIMENSION,
    LOCATION,
    ORGANIZATION_DIMENSION,
)
from fleetloom.warehouse.high_water import get_high_water_mark


class HourlyCycle:
    """Manages the lake, raw table and star schema under `home`, recording each run in `ledger` and `test_history`."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.lake = Lake(spark, f"{home}/lake")
        self.zone = RawZone(spark, f"{home}/raw")
        self.warehouse = Warehouse(spark, f"{home}/warehouse")
        self.ledger = BatchTable(spark, f"{home}/cycles/ledger")
        self.test_history = BatchTable(spark, f"{home}/cycles/test_results")
        self._run_numbers = Folder(spark, f"{home}/cycles/run_numbers")

    def run(self, bucket: Bucket, now: datetime) -> DataFrame:
        """Run all stages for the hour ending at `now` and return the run's ledger row.

        Test failures don't abort the run. To resume an interrupted run, rerun it with the same `now`.
        """
        run_name = format_run_name(now)
        if not self.ledger.has(run_name):
            load_last_hour(bucket, self.lake, self.zone, now)
            raw_df = self.zone.read()
            run_no = self._run_no(run_name)
            self.warehouse.build(raw_df, run_no)
            self.warehouse.test(raw_df)
            self.test_history.append(self.warehouse.test_results.read(), run_name)
            self.ledger.append(self._account(now, run_no), run_name)
        return self.ledger.read([run_name])

    def _run_no(self, run_name: str) -> int:
        """Get or assign the run's fact table batch number. It is persisted so that a retry finds its own rows."""
        if not self._run_numbers.exists(run_name):
            self._run_numbers.write_text(run_name, str(self.warehouse.next_run_no()))
        return int(self._run_numbers.read_text(run_name))

    def _account(self, now: datetime, run_no: int) -> DataFrame:
        run_name = format_run_name(now)
        fact = self.warehouse.fact
        dimensions = self.warehouse.dimensions
        metric_dfs = {
            "object_count": self.zone.manifests.read([run_name]),
            "loaded_rows": self.zone.read_batch(run_name),
            "appended_rows": fact.read([run_no]),
            "entity_rows": dimensions[ENTITY_DIMENSION.name].read(),
            "organization_rows": dimensions[ORGANIZATION_DIMENSION.name].read(),
            "location_rows": dimensions[LOCATION.name].read(),
            "fact_rows": fact.read(),
            "failed_tests": self.test_history.read([run_name]).filter("NOT passed"),
        }
        *count_cols, failed_tests = (
            df.agg(count("*")).scalar().alias(name) for name, df in metric_dfs.items()
        )
        high_water_mark = timestamp_micros(
            lit(get_high_water_mark(fact)).cast("long")
        ).alias("mark")
        return self.spark.range(1, numPartitions=1).select(
            lit(as_utc(now)).alias("run_at"), *count_cols, high_water_mark, failed_tests
        )
