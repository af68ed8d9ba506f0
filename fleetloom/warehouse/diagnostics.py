"""Diagnostics for tracing data test failures back to the source of the offending rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, isnull, lit, when

from fleetloom.warehouse.data_tests import (
    REQUIRED_FACT_COLUMNS,
    WAREHOUSE_TESTS,
    AcceptedValues,
    Models,
    RowCountEqual,
)
from fleetloom.warehouse.fact import find_duplicate_entity_ids, with_fanout_count


def find_duplicate_keys(dim_entity: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the keys that fail a uniqueness test. Event keys are reported as entity ID and timestamp."""
    duplicate_ids = find_duplicate_entity_ids(dim_entity).selectExpr(
        "'dim_entity' AS model", "entity_id", "copies AS occurrences"
    )
    duplicate_events = (
        fact.groupBy("entity_id", "updated_at")
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return duplicate_events.selectExpr("'fct_event' AS model", "*").unionByName(
        duplicate_ids, allowMissingColumns=True
    )


def find_missing_values(fact: DataFrame) -> DataFrame:
    """Return one row for each null value in a required fact column."""
    null_columns = array(
        *(when(isnull(column), column) for column in REQUIRED_FACT_COLUMNS)
    )
    exploded = fact.select(
        explode(null_columns).alias("column_name"),
        "entity_id",
        "organization_id",
        "updated_at",
        "event_type",
    )
    return exploded.filter("column_name IS NOT NULL")


def find_unaccepted_values(models: Models) -> DataFrame:
    """Return each value that fails an accepted-values test, with its row count."""
    violation_dfs = [
        test.violations(models).select(
            lit(test.model), lit(test.column), "value", "row_count"
        )
        for test in WAREHOUSE_TESTS
        if isinstance(test, AcceptedValues)
    ]
    return reduce(DataFrame.union, violation_dfs).toDF(
        "model", "column_name", "bad_value", "row_count"
    )


def layer_row_counts(models: Models) -> DataFrame:
    """Return the row counts of both models in each row-count test."""
    count_dfs = [
        test.counts(models).select(
            lit(test.model).alias("model"), lit(test.other).alias("other_model"), "*"
        )
        for test in WAREHOUSE_TESTS
        if isinstance(test, RowCountEqual)
    ]
    return reduce(DataFrame.union, count_dfs).withColumn(
        "counts_equal", expr("row_count = other_row_count")
    )


def reconcile_row_counts(staged: DataFrame, dim_entity: DataFrame) -> DataFrame:
    """Per organization, count fact rows dropped for a null entity or organization and added by duplicate entity IDs."""
    return (
        with_fanout_count(staged, dim_entity)
        .groupBy("organization_id")
        .agg(
            count("*").alias("staged_rows"),
            expr("count_if(copies = 0) AS dropped_rows"),
            expr("sum(greatest(copies - 1, 0)) AS added_rows"),
            F.sum("copies").alias("fact_rows"),
        )
        .withColumn("counts_equal", expr("fact_rows = staged_rows"))
    )
