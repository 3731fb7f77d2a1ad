"""Directory operations for any file system Spark can write to. These never delete or overwrite data."""

import json
import uuid
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession

_RECORD_FILE = "record.json"


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding hidden ones that Spark ignores."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self, subdir: str) -> None:
        self._fs.mkdirs(self._at(subdir))

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._at(name), epoch_millis, -1)

    @staticmethod
    def new_draft() -> str:
        """Return a unique staging path that Spark ignores, even if it is moved into another directory."""
        return f"_drafts/_{uuid.uuid4().hex}"

    def move(self, source: str, destination: str) -> bool:
        """Rename a subdirectory unless ``destination`` exists. Only one concurrent writer gets ``True``."""
        if self.has(destination):
            return False
        renamed = self._fs.rename(self._at(source), self._at(destination))
        if not renamed and not self.has(destination):
            raise OSError(f"could not rename {self / source} to {self / destination}")
        # If a concurrent writer just created the destination, Hadoop nests the source inside it.
        return renamed and not self.has(f"{destination}/{source.rpartition('/')[2]}")

    def read_record(self, name: str) -> dict:
        with closing(self._fs.open(self._at(f"{name}/{_RECORD_FILE}"))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_record(self, name: str, record: Mapping) -> bool:
        """Atomically create a small JSON record. Returns ``False`` if ``name`` already exists.

        Each record has its own directory, because renaming a file can silently overwrite another.
        """
        staging_dir = self.new_draft()
        with closing(
            self._fs.create(self._at(f"{staging_dir}/{_RECORD_FILE}"), False)
        ) as stream:
            stream.write(json.dumps(record).encode())
        self._fs.mkdirs(self._at(name).getParent())
        return self.move(staging_dir, name)

    def _at(self, name: str):
        return self._path_class(self / name)
