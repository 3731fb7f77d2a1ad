"""Split a file backlog into micro-batches without any rows falling behind the watermark."""

import time
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame

from backbeat.definitions import EVENT_TIME
from backbeat.sources.files import Folder

_COVERED = "_covered"


class OrderedBacklog:
    """A copy of the input under ``path``, range-partitioned into files by event time.

    Input files are in arbitrary order, so advancing the watermark between them would drop rows as
    late. Each load is committed with a single rename, together with a manifest of its source files.
    """

    def __init__(self, df: DataFrame, path: str):
        self.spark = df.sparkSession
        self.rows = df
        self.root = Folder(self.spark, path)

    def catch_up(self, add_event_time: Callable[[DataFrame], DataFrame]) -> None:
        """Range-partition new input files, keeping the file count. ``add_event_time`` adds ``event_timestamp``."""
        manifests = [
            self.root.read_record(f"loads/{name}/{_COVERED}")
            for name in self.root.names("loads")
        ]
        new_files = sorted(
            set(self.rows.inputFiles()).difference(
                *[manifest["files"] for manifest in manifests]
            )
        )
        self.root.make("loads")
        if not new_files:
            return
        staging_dir = self.root.new_draft()
        timestamped_df = add_event_time(
            self.spark.read.schema(self.rows.schema).parquet(*map(unquote, new_files))
        )
        output_df = timestamped_df.select(
            *dict.fromkeys([*self.rows.columns, EVENT_TIME])
        )
        output_df = output_df.repartitionByRange(len(new_files), EVENT_TIME)
        output_df.select(*self.rows.columns).write.parquet(self.root / staging_dir)

        # Spark's file source processes files in modification time order.
        mtime_ms = max(
            [
                time.time_ns() // 1_000_000,
                *[manifest["last_stamp"] for manifest in manifests],
            ]
        )
        for name in sorted(
            self.root.names(staging_dir), key=lambda name: int(name.split("-")[1])
        ):
            mtime_ms += 1000
            self.root.set_modified(f"{staging_dir}/{name}", mtime_ms)
        self.root.create_record(
            f"{staging_dir}/{_COVERED}", {"files": new_files, "last_stamp": mtime_ms}
        )
        self.root.move(staging_dir, f"loads/{len(manifests)}")

    def stream(self, files_per_batch: int | None) -> DataFrame:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = self.spark.readStream.schema(self.rows.schema).options(**options)
        return reader.parquet(self.root / "loads/*/*.parquet")
