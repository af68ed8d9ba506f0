"""Fault injection helpers that simulate a node failure in the middle of a write."""

import itertools
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class Interrupted(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def interrupting(should_fail: Callable[[str], bool]):
    """Make Parquet writes to matching paths leave uncommitted files (no `_SUCCESS` marker) and then raise."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path):
        if not should_fail(path):
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise Interrupted(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def first_write_to(substring: str) -> Callable[[str], bool]:
    """Return a predicate that matches the first write to each path containing `substring`."""
    seen_paths = set()

    def should_fail(path: str) -> bool:
        is_first = substring in path and path not in seen_paths
        seen_paths.add(path)
        return is_first

    return should_fail


def restart_until_done(job: Callable[[], object]):
    """Retry `job` after each injected failure until it succeeds, and assert that it failed at least once."""
    for restarts in itertools.count():
        try:
            result = job()
        except Interrupted:
            continue
        except StreamingQueryException as error:
            if Interrupted.__name__ not in str(error):
                raise
        else:
            assert restarts > 0
            return result


def run_with_every_write_interrupted(job: Callable[[], object], base_dir: Path):
    with interrupting(first_write_to(str(base_dir))):
        return restart_until_done(job)
