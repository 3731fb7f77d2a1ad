"""Online store holding the latest row per key of each feature view, for lookup joins."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructType

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.frames import greatest_per_key
from backbeat.schema import conform_to_schema
from backbeat.sources.jdbc import SqlOfflineStore
from backbeat.sources.offline import OfflineStore
from backbeat.sources.tables import Batch, KeyedTable

PUSH_ID = "push_id"

_REVISION = "revision"
_PUBLISHED_ENDS = "published_ends"


def push_schema(view: FeatureView) -> StructType:
    """Return the schema of pushed rows: the view's columns plus a monotonically increasing push ID."""
    return view.schema.add(PUSH_ID, LongType())


class OnlineStore:
    """Stores each feature view in a ``KeyedTable`` under ``path``.

    For each key, the entire row with the latest timestamp is retained. Ties are broken by highest
    push ID, then by latest write (so corrections replace the original row), and finally by greatest
    feature values.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, view: FeatureView) -> DataFrame:
        """Return a snapshot of the view's current rows, unaffected by later writes."""
        return self._table(view).read().select(*view.schema.names)

    def read_with_push_ids(self, view: FeatureView) -> DataFrame:
        return self._table(view).read().select(*push_schema(view).names)

    def version(self, view: FeatureView) -> int:
        """Return the view's version number, which increases with every write."""
        return self._table(view).versions.current().number

    def is_empty(self, view: FeatureView) -> bool:
        """Return whether the view has never been materialized or pushed to."""
        return not self._table(view).exists()

    def upsert(
        self,
        view: FeatureView,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert ``df``, dropping rows with null keys or timestamps. The ``push_id`` column is optional."""
        if PUSH_ID not in df.columns:
            df = df.withColumn(PUSH_ID, lit(None).cast("long"))
        df = conform_to_schema(
            df, push_schema(view), f"rows for online view {view.name}"
        )
        table = self._table(view)
        revision = lit(table.versions.current().number).cast("long")
        valid_df = df.where(present(*view.keys, EVENT_TIME))
        table.upsert(valid_df.withColumn(_REVISION, revision), batch, notes)

    def materialize(
        self,
        view: FeatureView,
        offline_store: OfflineStore | SqlOfflineStore,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> None:
        """Upsert the view's offline rows into the online store, optionally from ``start`` to ``end``."""
        self.upsert(view, offline_store.read(view, start, end))

    def materialize_up_to(
        self,
        view: FeatureView,
        offline_store: OfflineStore | SqlOfflineStore,
        end: datetime,
        initial_start: datetime | None = None,
    ) -> None:
        """Materialize incrementally from the previous run's end, or ``initial_start`` on the first run.

        The end time is committed atomically with the rows, so an interrupted run is safe to retry
        and repeating a completed run is a no-op.
        """
        end_times, end = self.published_ends(view), utc.as_utc(end)
        if not end_times or end_times[-1] < end:
            df = offline_store.read(
                view, end_times[-1] if end_times else initial_start, end
            )
            self.upsert(
                view,
                df,
                notes={_PUBLISHED_ENDS: [ts.isoformat() for ts in [*end_times, end]]},
            )

    def evict_expired(self, view: FeatureView, now: datetime) -> None:
        """Evict keys whose row has exceeded the view's TTL as of ``now``."""
        self._table(view).compact(
            keep=utc.in_time_range(EVENT_TIME, now - view.ttl, None)
        )

    def published_ends(self, view: FeatureView) -> list[datetime]:
        """Return the end times of the view's incremental materializations, oldest first."""
        end_times = self._table(view).notes().get(_PUBLISHED_ENDS, [])
        return [datetime.fromisoformat(end) for end in end_times]

    def _table(self, view: FeatureView) -> KeyedTable:
        deduplicate = partial(
            greatest_per_key, keys=view.keys, first_by=[EVENT_TIME, PUSH_ID, _REVISION]
        )
        schema = push_schema(view).add(_REVISION, LongType())
        return KeyedTable(self.spark, f"{self.path}/{view.name}", schema, deduplicate)
