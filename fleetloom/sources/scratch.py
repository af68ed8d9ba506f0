"""Materialize intermediate results on shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetloom.sources.folders import TemporaryFolder

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder below `spark.checkpoint.dir` that lasts as long as the application."""
    return TemporaryFolder(spark, _get_scratch_root(spark), label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside this block on exit, so long-running jobs don't fill the disk."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, compression: str | None = None, session: SparkSession | None = None
) -> DataFrame:
    """Compute `df` once, write it to Parquet and read it back, using `session` if given.

    This truncates the lineage and gives the planner accurate size statistics: Spark broadcasts the
    result in a join if the files are under the broadcast threshold, and shuffles it otherwise.
    """
    spark = session or df.sparkSession
    scope = _scratch_scope.get()
    path = (
        f"{scope.path if scope else scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    )
    (df.write.option("compression", compression) if compression else df.write).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a folder in the warehouse, which executors also share."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/fleetloom-scratch"
    )
