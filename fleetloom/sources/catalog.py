"""Catalog registration for persisted tables. They are external, so the catalog never moves or deletes their files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, name: str) -> None:
    """Create a database if it doesn't exist. It uses the default location, so dropping it deletes no table data."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_column: str | None = None,
) -> None:
    """Register the Parquet folder at `path` as external table `name`, recreating it if the schema has changed."""
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    columns += [(partition_column, "string")] if partition_column else []
    if spark.catalog.tableExists(name):
        metadata = dict(
            row[:2]
            for row in spark.sql(
                f"DESCRIBE EXTENDED {quote_identifier(name)}"
            ).collect()
        )
        if metadata.get("Type") != "EXTERNAL" or metadata.get("Comment") != path:
            raise ValueError(f"{name} already names something other than {path}")
        if spark.table(name).dtypes == columns:
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {quote_identifier(name)}")
    columns_ddl = ", ".join(
        f"{quote_identifier(column)} {data_type}" for column, data_type in columns
    )
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    location_clause = (
        f"LOCATION {_quote_string_literal(path)} COMMENT {_quote_string_literal(path)}"
    )
    spark.sql(
        f"CREATE TABLE {quote_identifier(name)} ({columns_ddl}) USING parquet {partition_clause} {location_clause}"
    )


def set_partitions(
    spark: SparkSession, name: str, column: str, locations: Mapping[str, str]
) -> None:
    """Add and drop table partitions to match `locations`, which maps each value of `column` to its folder."""
    table = quote_identifier(name)
    existing = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    specs = {
        value: f"PARTITION ({column} = {_quote_string_literal(value)})"
        for value in existing ^ set(locations)
    }
    if stale := existing - set(locations):
        spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(specs[value] for value in stale)}"
        )
    if add_clauses := [
        f"{specs[value]} LOCATION {_quote_string_literal(locations[value])}"
        for value in set(locations) - existing
    ]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dot-separated SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
