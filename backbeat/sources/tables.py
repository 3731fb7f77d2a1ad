"""Parquet tables with atomic commits.

Spark's overwrite deletes the old files before the new ones exist, and its append duplicates rows when
a micro-batch is replayed. These tables write every change to a new folder and then commit it with a
single rename. Concurrent readers are unaffected, and a table can be overwritten from its own data.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, lit
from pyspark.sql.types import StructType

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.schema import conform_to_schema
from backbeat.session import setting
from backbeat.sources.files import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Prefixes of Spark dates outside Python's date range. These partitions are never pruned.
_OUT_OF_RANGE_YEAR_PREFIXES = ("-", "0000", "+")
# Maximum concurrent partition writers per task. Beyond this, the task sorts its remaining rows.
_OPEN_DATES = 64


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch so that tables can detect replays."""

    stream_id: str
    number: int

    @property
    def folder(self) -> str:
        return f"batch={self.stream_id}-{self.number}"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and metadata (``notes``). Version 0 means "never written"."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed."""
        return batch is not None and batch.number <= self.notes.get(
            f"stream {batch.stream_id}", -1
        )


class VersionLog:
    """A commit log of numbered records under ``_versions`` that tracks the active data folders."""

    def __init__(self, root: Folder):
        self.root = root

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a directory listing."""
        latest, stride = 0, 1
        while self.root.has(self._record(latest + stride)):
            latest, stride = latest + stride, stride * 2
        while stride := stride // 2:
            if self.root.has(self._record(latest + stride)):
                latest += stride
        if latest == 0:
            return Version()
        return Version(latest, **self.root.read_record(self._record(latest)))

    def publish(
        self,
        added: Iterable[str],
        removed: Iterable[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Atomically commit folder and metadata changes. Entries in ``notes`` set to ``None`` are deleted.

        Additions from concurrent writers are preserved.
        """
        added, removed = list(added), set(removed)
        while True:
            base = self.current()
            if not removed <= set(base.folders):
                raise RuntimeError(
                    f"{self.root.path} was rewritten by another job; run again"
                )
            folders = [name for name in base.folders if name not in removed] + added
            merged_notes = {**base.notes, **(notes or {})}
            new_notes = {
                name: value for name, value in merged_notes.items() if value is not None
            }
            if self.root.create_record(
                self._record(base.number + 1), {"folders": folders, "notes": new_notes}
            ):
                return

    @staticmethod
    def new_folder() -> str:
        return f"data/{uuid.uuid4().hex}"

    def unused_folders(self) -> list[str]:
        """List unreferenced paths for a retention job: old versions, failed runs and in-progress writes."""
        referenced = {name.split("/")[1] for name in self.current().folders}
        return [
            self.root / f"data/{name}"
            for name in self.root.names("data")
            if name not in referenced
        ]

    @staticmethod
    def _record(version: int) -> str:
        return f"_versions/{version:010d}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer can recognize as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


class Table:
    """A table with atomic overwrites and appends. It is empty until its first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, path)
        self.versions = VersionLog(self.root)

    def exists(self) -> bool:
        return self.versions.current().number > 0

    def notes(self) -> dict:
        return self.versions.current().notes

    def read(self) -> DataFrame:
        return self._scan(self.versions.current().folders)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Atomically overwrite the table's data with ``df`` and all of its metadata with ``notes``."""
        previous = self.versions.current()
        self._swap(
            previous.folders, df, {**dict.fromkeys(previous.notes), **(notes or {})}
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, notes: Mapping | None = None
    ) -> None:
        """Append ``df``, unless ``batch`` has already been committed."""
        if not self.versions.current().holds(batch):
            progress = {f"stream {batch.stream_id}": batch.number} if batch else {}
            self._swap([], df, {**progress, **(notes or {})})

    def _swap(
        self, removed: list[str], df: DataFrame, notes: Mapping | None = None
    ) -> list[str]:
        df = conform_to_schema(df, self.schema, f"rows for {self.root.path}")
        added = self._write(df, self.versions.new_folder())
        self.versions.publish(added, removed, notes)
        return added

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        df.write.parquet(self.root / folder)
        return [folder]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[self.root / name for name in folders]
        )


class DatedTable(Table):
    """A table partitioned by ``dt``, the UTC date of ``event_timestamp``.

    Time range reads and updates touch only the matching partitions. Rows are rebalanced by date
    before a write, which splits large partitions and coalesces small ones. Pass ``rebalance=False``
    if the input is already clustered by date. Rows are then written directly, skipping the sort by
    date that Spark would otherwise spill to disk.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, rebalance: bool = True
    ):
        super().__init__(spark, path, schema)
        self.rebalance = rebalance

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all rows, or only those from ``start`` to ``end`` inclusive."""
        if start is None and end is None:
            return super().read()
        return self._scan(self._folders_between(start, end)).where(
            utc.in_time_range(EVENT_TIME, start, end)
        )

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> None:
        """Overwrite the range from ``start`` to ``end`` with ``df``. Fails if any input row is out of range."""
        in_range = utc.in_time_range(EVENT_TIME, start, end)
        range_check = assert_true(
            in_range, f"a row lies outside the range from {start} to {end}"
        )
        df = conform_to_schema(df, self.schema, f"rows for {self.root.path}").where(
            range_check.isNull()
        )
        affected_folders = self._folders_between(start, end)
        self._swap(
            affected_folders,
            self._scan(affected_folders).where(~in_range).unionByName(df),
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Merge ``df`` into its date partitions by applying ``combine`` to the union of existing and new rows.

        Returns the contents of the rewritten partitions.
        """
        df = conform_to_schema(df, self.schema, f"rows for {self.root.path}")
        partition_date = coalesce(
            utc.utc_date(EVENT_TIME).cast("string"), lit(_NULL_PARTITION)
        )
        dates = {dt for (dt,) in df.select(partition_date).distinct().collect()}
        affected_folders = [
            name
            for name in self.versions.current().folders
            if _parse_partition_date(name) in dates
        ]
        return self._scan(
            self._swap(
                affected_folders,
                combine(self._scan(affected_folders).unionByName(df)),
                notes,
            )
        )

    def _folders_between(
        self, start: datetime | None, end: datetime | None
    ) -> list[str]:
        min_dt = (date.min if start is None else utc.as_utc(start).date()).isoformat()
        max_dt = (date.max if end is None else utc.as_utc(end).date()).isoformat()
        dates = {
            name: _parse_partition_date(name)
            for name in self.versions.current().folders
        }
        return [
            name
            for name, dt in dates.items()
            if min_dt <= dt <= max_dt or dt.startswith(_OUT_OF_RANGE_YEAR_PREFIXES)
        ]

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        df = df.withColumn("dt", utc.utc_date(EVENT_TIME))
        if self.rebalance:
            df.hint("rebalance", "dt").write.partitionBy("dt").parquet(
                self.root / folder
            )
        else:
            with setting(
                df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(_OPEN_DATES),
            ):
                df.write.partitionBy("dt").parquet(self.root / folder)
        return [f"{folder}/{name}" for name in self.root.names(folder)]


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("dt=")[2]


class KeyedTable(Table):
    """A merge-on-read table with one row per key, for small, frequent upserts.

    ``combine`` reduces rows to one per key and must give the same result when applied incrementally.
    Each upsert writes only a delta, which is merged with the other rows at read time. The table is
    compacted once it has more than ``max_updates`` data folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        max_updates: int = 30,
    ):
        super().__init__(spark, path, schema)
        self.combine = combine
        self.max_updates = max_updates

    def read(self) -> DataFrame:
        folders = self.versions.current().folders
        return (
            self._scan(folders)
            if len(folders) < 2
            else self.combine(self._scan(folders))
        )

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, notes: Mapping | None = None
    ) -> None:
        """Upsert ``df`` into the table, unless ``batch`` has already been committed."""
        self.append(df, batch, notes)
        if len(self.versions.current().folders) > self.max_updates:
            self.compact()

    def compact(self, keep: Column | None = None) -> None:
        """Compact the table into one folder, optionally retaining only rows that match ``keep``."""
        folders = self.versions.current().folders
        if folders:
            df = self._scan(folders)
            self._swap(folders, df if keep is None else self.combine(df).where(keep))

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        return super()._write(self.combine(df), folder)


class AppendOnlyTable:
    """An append-only table with one folder per append, compatible with any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, path)

    def read(self) -> DataFrame:
        return (
            self._scan("")
            if self.root.has("")
            else empty_dataframe(self.spark, self.schema)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. The write is idempotent for a given ``batch``."""
        df = conform_to_schema(df, self.schema, f"rows for {self.root.path}")
        folder = batch.folder if batch else f"batch=run-{uuid.uuid4().hex}"
        if not self.root.has(folder):
            staging_dir = self.root.new_draft()
            df.write.parquet(self.root / staging_dir)
            self.root.move(staging_dir, folder)
        return self._scan(folder)

    def last_batch(self, stream_id: str) -> int | None:
        """Return the highest batch ID appended for ``stream_id``, or ``None`` if there is none."""
        prefix = f"batch={stream_id}-"
        batch_ids = [
            int(name.removeprefix(prefix))
            for name in self.root.names()
            if name.startswith(prefix)
        ]
        return max(batch_ids, default=None)

    def _scan(self, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.root / folder)
            .select(*self.schema.names)
        )
