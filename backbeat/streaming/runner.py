"""Start streaming queries with exactly-once sinks and await their termination."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from backbeat.sources.tables import Batch

type BatchHandler = Callable[[DataFrame, Batch], None]

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and source options for a streaming job. By default it processes the available files and stops.

    Set ``interval``, such as "1 minute", to keep it running. Set ``brokers`` to read play messages from
    the Kafka ``topic`` instead of files. The first run begins at ``starting_offsets``, which defaults to
    latest for windowed aggregations and earliest otherwise. ``files_per_batch`` and
    ``messages_per_batch`` split a large backlog into smaller micro-batches. A job with a watermark first
    sorts the files by event time, and rejects batch limits that could make rows late.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    brokers: str | None = None
    topic: str = "plays"
    messages_per_batch: int | None = None
    starting_offsets: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


class QueryGroup:
    """Manages a job's streaming queries. Each is checkpointed at ``<checkpoints>/<name>``."""

    def __init__(self, checkpoints: str, options: StreamOptions):
        self.checkpoints = checkpoints
        self.options = options
        self.started: list[StreamingQuery] = []

    def append_files(
        self,
        name: str,
        stream: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        **options,
    ) -> StreamingQuery:
        """Append to a Parquet folder using Spark's exactly-once file sink."""
        writer = stream.writeStream.format("parquet").options(path=path, **options)
        return self._start(
            name, writer.partitionBy(*partition_by) if partition_by else writer
        )

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Call ``handler`` on each non-empty micro-batch. A handler error fails the batch and the query.

        After a restart, the last micro-batch may be replayed with the same ``Batch``. ``reduce`` shrinks
        each batch before it is cached for the handler.
        """

        def process_batch(df: DataFrame, batch_id: int) -> None:
            stream_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # count() fully materializes the batch once, which commits its state even if the handler
            # is a no-op, and gives the planner accurate size statistics.
            df = (reduce(df) if reduce else df).persist()
            try:
                if df.count():
                    handler(df, Batch(stream_id, batch_id))
            finally:
                df.unpersist()

        return self._start(name, stream.writeStream.foreachBatch(process_batch))

    def wait(self) -> None:
        """Block until all queries terminate, or raise as soon as one fails."""
        active = self.started
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]

    def stop(self) -> None:
        for query in self.started:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        interval = self.options.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoints}/{name}"
        )
        self.started.append(query)
        return query


@contextmanager
def run_queries(
    checkpoints: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> Iterator[QueryGroup]:
    """Run the queries started in the block concurrently and await termination. All are stopped on exit."""
    queries = QueryGroup(checkpoints, options)
    try:
        yield queries
        queries.wait()
    finally:
        queries.stop()
