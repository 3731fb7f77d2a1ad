"""Key filtering and caching to limit feature store reads per micro-batch."""

from pyspark.sql import DataFrame

from backbeat.definitions import FeatureService, FeatureView
from backbeat.operators.lookup import KeyFilter
from backbeat.operators.retrieval import ViewReader
from backbeat.sources.online import OnlineStore


def restrict_to_batch_keys(
    batch: DataFrame, service: FeatureService, read_view: ViewReader
) -> ViewReader:
    """Wrap ``read_view`` to filter on the keys in ``batch``, so shuffle size scales with the batch."""
    key_filter = KeyFilter(batch, [entity.key for entity in service.entities])
    return lambda view: key_filter.apply(read_view(view), view.keys)


class ViewCache:
    """Reads online views and caches unchanged ones on the executors across micro-batches.

    A view is cached on the second read of the same version, which avoids caching views that change with
    every batch. If an executor is lost, its cached partitions are reloaded from the store.
    """

    def __init__(self, store: OnlineStore):
        self.store = store
        self._held: dict[str, tuple[int, DataFrame]] = {}

    def read(self, view: FeatureView) -> DataFrame:
        """Read the current version of the view."""
        version = self.store.version(view)
        if view.name in self._held:
            cached_version, df = self._held[view.name]
            if cached_version == version:
                return df if df.is_cached else df.persist()
            df.unpersist()
        df = self.store.read(view)
        self._held[view.name] = version, df
        return df

    def close(self) -> None:
        for _, df in self._held.values():
            df.unpersist()
