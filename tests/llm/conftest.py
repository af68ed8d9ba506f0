import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def tables(medium_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
        )
    return connection
