"""Versioned model storage. A version becomes current only once fully written; older ones are retained."""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from backbeat.sources.files import Folder
from backbeat.sources.tables import VersionLog


class ModelStore:
    """Stores the versions of one model under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self.versions = VersionLog(self.root)

    def publish(
        self, save_fn: Callable[[str], None], metadata: Mapping | None = None
    ) -> None:
        """Call ``save_fn`` on a new directory, then publish it with ``metadata`` as the current version."""
        version_dir = self.versions.new_folder()
        save_fn(self.root / version_dir)
        self.versions.publish([version_dir], self.versions.current().folders, metadata)

    def current(self) -> tuple[str, dict]:
        """Return the directory and metadata of the current version."""
        version = self.versions.current()
        if not version.folders:
            raise FileNotFoundError(f"no model has been saved at {self.root.path}")
        return self.root / version.folders[-1], version.notes
