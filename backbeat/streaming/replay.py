"""Replay a recorded table as a stream, preserving its original arrival order and batching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg

from backbeat.functions import utc
from backbeat.sources.files import Folder

_MIN_FILE_ROWS = 5_000


class Replay:
    """Stages ``df`` under ``path``, with one partition per ``period`` of ``arrival_time``.

    A partition is delivered by moving its folder into the inbox that ``stream`` watches. A replay
    recreated with the same path resumes with the pending partitions. Large partitions are split into
    one file per core so that they can be read in parallel.
    """

    def __init__(
        self, df: DataFrame, path: str, arrival_time: Column | str, period: timedelta
    ):
        self.spark = df.sparkSession
        self.schema = df.schema
        self.root = Folder(self.spark, path)
        if not self.root.has("pending"):
            staging_dir = self.root.new_draft()
            deliveries = df.withColumn(
                "delivery", utc.period_index(arrival_time, period)
            )
            writer = deliveries.hint("rebalance", "delivery").write.partitionBy(
                "delivery"
            )
            avg_rows = (
                deliveries.groupBy("delivery").count().agg(avg("count")).first()[0] or 0
            )
            max_rows_per_file = max(
                int(avg_rows) // self.spark.sparkContext.defaultParallelism + 1,
                _MIN_FILE_ROWS,
            )
            writer.option("maxRecordsPerFile", max_rows_per_file).parquet(
                self.root / staging_dir
            )
            self.root.make("inbox")
            self.root.move(staging_dir, "pending")

    def pending(self) -> list[int]:
        """Return the sorted indexes of the periods not yet delivered."""
        return sorted(
            int(name.partition("=")[2]) for name in self.root.names("pending")
        )

    def has_started(self) -> bool:
        return bool(self.root.names("inbox"))

    def deliver(self, through: int | None = None) -> None:
        """Move pending partitions into the inbox, up to and including period ``through`` (default: all)."""
        for period in self.pending():
            if through is None or period <= through:
                self.root.move(f"pending/delivery={period}", f"inbox/{period}")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.root / "inbox/*")
