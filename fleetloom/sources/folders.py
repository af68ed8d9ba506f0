"""File system utilities for any storage accessible through the session's Hadoop configuration."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def has_files(self, name: str = ".") -> bool:
        """Return whether `name` contains any files, searching recursively and stopping at the first one."""
        return (
            self.exists(name) and self._fs.listFiles(self._child(name), True).hasNext()
        )

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted names of a folder's direct children."""
        statuses = self._fs.listStatus(self._child(name)) if self.exists(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it so that readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name))) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.create(self._child(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A folder that this run creates and can therefore delete. A pre-existing path is never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._is_own = not self.exists()
        self.create()

    def remove(self) -> None:
        if self._is_own:
            self._fs.delete(self._root, True)


class TemporaryFolder(OwnedFolder):
    """A new, randomly named folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._root)
