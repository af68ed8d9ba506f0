"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull


def once(expr: Column | str) -> Column:
    """Wrap `expr` so it is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines a column's expression into every filter on it; a generator acts as an optimization
    barrier. Sort order isn't preserved across a generator, so don't use this between window operations.
    """
    return explode(array(expr))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where an expensive column is not null, evaluating it only once."""
    return df.withColumn(column, once(column)).filter(isnotnull(column))
