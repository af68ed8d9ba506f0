import os
from pathlib import Path

import pytest

from fleetloom.operators import skew
from fleetloom.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Limit JIT compilation, which takes longer than execution on inputs this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Small Arrow batches force Python UDFs to carry state across batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder, like=Path(odd_dir))
    return str(folder)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case dataset and a month of fleet data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def hot_keys_everywhere(monkeypatch):
    """Force operators to use their skew-handling plans regardless of row count."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(skew, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(skew, "_ROWS_PER_PROBE", 1)
