"""Declarative data tests and a runner that records the result of each test."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fleetloom.functions.keys import pack_key, unpack_key
from fleetloom.sources.tables import Table
from fleetloom.warehouse.staging import ENTITY_TYPES, EVENT_TYPES

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Reports one failure for each row in which the column is null."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def failures(self) -> Column:
        return count_if(isnull(self.column))


@dataclass(frozen=True)
class Unique:
    """Reports one failure for each non-null value that occurs in more than one row."""

    name: ClassVar[str] = "unique"
    model: str
    column: str

    def violations(self, models: Models) -> DataFrame:
        values = models[self.model].select(col(self.column).alias("value"))
        if values.dtypes != [("value", "string")]:
            return _value_counts(values, "value").filter("row_count > 1")
        duplicates = _value_counts(
            values.withColumn("value", pack_key("value")), "value"
        ).filter("row_count > 1")
        return duplicates.withColumn("value", unpack_key("value"))


@dataclass(frozen=True)
class AcceptedValues:
    """Reports one failure for each distinct non-null value with no exact match in `values`."""

    name: ClassVar[str] = "accepted_values"
    model: str
    column: str
    values: tuple[str, ...]

    def failures(self) -> Column:
        return count_distinct(
            when(~col(self.column).isin(*self.values), col(self.column))
        )

    def violations(self, models: Models) -> DataFrame:
        return _value_counts(models[self.model], self.column).filter(
            ~col("value").isin(*self.values)
        )


@dataclass(frozen=True)
class RowCountEqual:
    """Reports one failure if the model's row count differs from that of `other`."""

    name: ClassVar[str] = "row_count_equal"
    column: ClassVar[str] = "*"
    model: str
    other: str

    def counts(self, models: Models) -> DataFrame:
        combined = (
            models[self.model]
            .selectExpr("true AS own")
            .union(models[self.other].selectExpr("false"))
        )
        return combined.selectExpr(
            "count_if(own) AS row_count", "count_if(NOT own) AS other_row_count"
        )

    def violations(self, models: Models) -> DataFrame:
        return self.counts(models).filter("row_count != other_row_count")


DataTest = NotNull | Unique | AcceptedValues | RowCountEqual

REQUIRED_FACT_COLUMNS = (
    "event_id",
    "entity_id",
    "updated_at",
    "location_id",
    "event_type",
)
_CALENDAR_COLUMNS = "date_id date_day year year_month month day month_name day_of_week is_weekend".split()

WAREHOUSE_TESTS: tuple[DataTest, ...] = (
    RowCountEqual("stg_events", "raw_data"),
    Unique("dim_entity", "entity_id"),
    NotNull("dim_entity", "entity_id"),
    NotNull("dim_entity", "entity_type"),
    AcceptedValues("dim_entity", "entity_type", ENTITY_TYPES),
    Unique("dim_organization", "organization_id"),
    NotNull("dim_organization", "organization_id"),
    Unique("dim_location", "location_id"),
    NotNull("dim_location", "location_id"),
    Unique("dim_date", "date_id"),
    *(NotNull("dim_date", column) for column in _CALENDAR_COLUMNS),
    RowCountEqual("fct_event", "stg_events"),
    Unique("fct_event", "event_id"),
    *(NotNull("fct_event", column) for column in REQUIRED_FACT_COLUMNS),
    AcceptedValues("fct_event", "event_type", EVENT_TYPES),
)


def verdicts(models: Models, tests: Sequence[DataTest] = WAREHOUSE_TESTS) -> DataFrame:
    """Return one row per test with its failure count. Except for uniqueness tests, a model's tests share one scan."""
    summary_dfs = []
    checks_by_model = defaultdict(list)
    row_count_checks = []
    for test in tests:
        if isinstance(test, Unique):
            summary_dfs.append(
                test.violations(models).agg(
                    array(_test_result_struct(test, count("*"))).alias("verdicts")
                )
            )
        elif isinstance(test, RowCountEqual):
            model_count, other_count = (
                F.max(when(col("model") == name, col("rows")))
                for name in (test.model, test.other)
            )
            row_count_checks.append(
                _test_result_struct(test, (model_count != other_count).cast("long"))
            )
            checks_by_model.update(
                {name: checks_by_model[name] for name in (test.model, test.other)}
            )
        else:
            checks_by_model[test.model].append(
                _test_result_struct(test, test.failures())
            )
    for model, checks in checks_by_model.items():
        agg_exprs = (
            array(*checks).alias("verdicts"),
            lit(model).alias("model"),
            count("*").alias("rows"),
        )
        summary_dfs.append(models[model].agg(*agg_exprs))
    summaries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )
    results = summaries.agg(
        concat(flatten(collect_list("verdicts")), array(*row_count_checks)).alias(
            "verdicts"
        )
    )
    return results.select(inline("verdicts")).withColumn("passed", col("failures") == 0)


def run_tests(
    models: Models, results_table: Table, tests: Sequence[DataTest] = WAREHOUSE_TESTS
) -> bool:
    """Run every test, store the results, and return whether all tests passed."""
    return results_table.replace(verdicts(models, tests)).filter("NOT passed").isEmpty()


def _test_result_struct(test: DataTest, failures: Column) -> Column:
    labels = {"model": test.model, "column_name": test.column, "test": test.name}
    return struct(
        *(lit(label).alias(name) for name, label in labels.items()),
        failures.alias("failures")
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(isnotnull(column))
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("row_count"))
    )
