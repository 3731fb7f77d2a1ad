"""Offline store holding the full history of each feature view as date-partitioned Parquet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.operators.calendar import Span
from backbeat.operators.retrieval import ViewReader
from backbeat.sources.files import Folder
from backbeat.sources.inputs import read_with_schema
from backbeat.sources.tables import DatedTable


class OfflineStore:
    """Stores each feature view in a ``DatedTable`` under ``path``.

    Until a view is first written, reads fall back to ``offline_<view>.parquet`` in the ``exports``
    directory. Exports are never modified.
    """

    def __init__(self, spark: SparkSession, path: str, exports: str | None = None):
        self.spark = spark
        self.path = path
        self.exports = exports

    def table(self, view: FeatureView, rebalance: bool = True) -> DatedTable:
        """Return the view's table, which validates writes against the view's schema."""
        return DatedTable(
            self.spark, f"{self.path}/{view.name}", view.schema, rebalance
        )

    def read(
        self,
        view: FeatureView,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the view's history, optionally from ``start`` to ``end`` inclusive."""
        table = self.table(view)
        if self.exports is None or table.exists():
            return table.read(start, end)
        return read_with_schema(
            self.spark, f"{self.exports}/{_export_name(view)}", view.schema, start, end
        )

    def reader_for(
        self, entity_df: DataFrame, time_column: Column | str = EVENT_TIME
    ) -> ViewReader:
        """Return a reader that scans only the dates needed for a point-in-time join with ``entity_df``."""
        time_range = Span.of(entity_df, time_column)
        return lambda view: self.read(view, *time_range.widened(before=view.ttl))

    def editable(self, view: FeatureView) -> DatedTable:
        """Return the view's table, seeding it from the export, if any, when it does not exist yet."""
        table = self.table(view)
        if self.exports and not table.exists():
            if Folder(self.spark, self.exports).has(_export_name(view)):
                table.replace(self.read(view))
        return table


def _export_name(view: FeatureView) -> str:
    return f"offline_{view.name}.parquet"
