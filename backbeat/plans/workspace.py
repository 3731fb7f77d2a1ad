"""Access to a job's inputs, feature stores and outputs."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType

from backbeat.definitions import EVENT_TIME
from backbeat.ml.boosting import load_trees
from backbeat.ml.onnx import OnnxModel
from backbeat.ml.trees import TREES_SCHEMA, TreeEnsemble
from backbeat.plans.service import SKIP_V1, TRACK_REALTIME, get_service
from backbeat.session import scratch_dir
from backbeat.sources.archive import Archive
from backbeat.sources.files import Folder
from backbeat.sources.inputs import read_with_schema, read_stream_with_schema
from backbeat.sources.jdbc import SqlOfflineStore
from backbeat.sources.offline import OfflineStore
from backbeat.sources.online import OnlineStore, push_schema
from backbeat.sources.plays import PLAY_SCHEMA, REASON, decode_plays, read_plays
from backbeat.sources.served import (
    REQUEST_SCHEMA,
    SERVER_LOG_SCHEMA,
    request_time,
    served_schema,
)
from backbeat.sources.tables import AppendOnlyTable, Table
from backbeat.sources.topic import (
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    KafkaTopic,
    latest_offsets,
)
from backbeat.streaming.backlog import OrderedBacklog
from backbeat.streaming.runner import QueryGroup, StreamOptions, run_queries

INPUT_SCHEMAS = {
    "plays": PLAY_SCHEMA,
    "play_messages": MESSAGE_SCHEMA,
    "feature_pushes": push_schema(TRACK_REALTIME),
    "predict_requests": REQUEST_SCHEMA,
    "served_features": served_schema(SKIP_V1),
    "server_log": SERVER_LOG_SCHEMA,
    "model_trees": TREES_SCHEMA,
    "model_files": StructType()
    .add("model_name", "string")
    .add("model_bytes", "binary"),
}
ARCHIVE_PATH = "history/archive"

# Transforms that derive the event-time column for each watermarked input.
_EVENT_TIME_TRANSFORMS = {
    "plays": lambda df: df,
    "play_messages": decode_plays,
    "served_features": lambda df: df.withColumn(EVENT_TIME, request_time()),
}


@dataclass(frozen=True)
class FeatureConfig:
    """Selects a job's feature service from ``SERVICES`` and the offline store holding its history.

    ``offline_url`` is the JDBC URL of a database to read instead of the Parquet store.
    ``zoned_timestamps`` must match the value used when the tables were loaded.
    """

    service: str = SKIP_V1.name
    offline_url: str | None = None
    zoned_timestamps: bool = False


SKIP_FEATURES = FeatureConfig()


class Workspace:
    """A job's input and working directories.

    ``data_dir`` is read-only and holds the inputs, each a Parquet file or directory named
    ``<table>.parquet``. ``work_dir`` holds the stores, outputs, models and streaming checkpoints.
    Jobs that share it can reuse each other's outputs and resume their own runs. If it is omitted,
    the job starts from scratch in a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        features: FeatureConfig = SKIP_FEATURES,
    ):
        self.spark = spark
        self.service = get_service(features.service)
        self.data_dir = str(data_dir).rstrip("/")
        self.work_dir = str(work_dir or scratch_dir(spark, "work")).rstrip("/")
        self.offline = OfflineStore(spark, self.path("offline"), exports=self.data_dir)
        self.feature_history: OfflineStore | SqlOfflineStore = self.offline
        if url := features.offline_url:
            self.feature_history = SqlOfflineStore(
                spark, url, zoned_timestamps=features.zoned_timestamps
            )
        self.online = OnlineStore(spark, self.path("online"))
        self.archive = Archive(spark, self.path(ARCHIVE_PATH))

    def input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(
        self, name: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read an input, optionally from ``start`` to ``end``. Raises on missing or mistyped columns."""
        return read_with_schema(
            self.spark, self.input_path(name), INPUT_SCHEMAS[name], start, end
        )

    def history(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read plays from the input and the topic archive, optionally from ``start`` to ``end``."""
        archive_paths = [self.path(ARCHIVE_PATH)] if self._has(ARCHIVE_PATH) else []
        return read_plays(
            self.spark, self.input_path("plays"), *archive_paths, start=start, end=end
        )

    def archived_offsets(self) -> dict[str, int]:
        """Return the latest offset covered by ``history`` for each topic partition."""
        return latest_offsets(self.archive.read()) if self._has(ARCHIVE_PATH) else {}

    def served(self) -> DataFrame:
        """Return the union of the ``served_features`` input and the predictions logged by jobs."""
        input_df = self.read("served_features")
        log = self.served_log()
        return input_df.unionByName(log.read()) if log.root.has("") else input_df

    def stream(
        self, name: str, options: StreamOptions, start: str = "earliest"
    ) -> DataFrame:
        """Read an input as a stream. Kafka starts at ``start`` unless ``options`` overrides it."""
        if name == "play_messages" and options.brokers:
            topic = KafkaTopic(options.brokers, options.topic)
            return topic.subscribe(
                self.spark,
                options.starting_offsets or start,
                options.messages_per_batch,
            )
        return read_stream_with_schema(
            self.spark,
            self.input_path(name),
            INPUT_SCHEMAS[name],
            options.files_per_batch,
        )

    def timed_stream(self, name: str, options: StreamOptions, job: str) -> DataFrame:
        """Stream an input for a watermarked ``job`` so that batching a backlog never makes rows late.

        A job first run with ``files_per_batch`` reads a copy sorted by event time on all later runs.
        """
        backlog_dir = f"backlogs/{job}/{name}"
        if not (
            options.files_per_batch
            or options.messages_per_batch
            or self._has(backlog_dir)
        ):
            return self.stream(name, options, start="latest")
        if options.interval or options.brokers:
            raise ValueError(
                f"{job} can only be cut into batches on a backlog of files, or rows become late"
            )
        if self._has(f"checkpoints/{job}") and not self._has(backlog_dir):
            raise ValueError(
                f"{job} first ran without files_per_batch, and cannot resume with it"
            )
        backlog = OrderedBacklog(self.read(name), self.path(backlog_dir))
        backlog.catch_up(_EVENT_TIME_TRANSFORMS[name])
        return backlog.stream(options.files_per_batch)

    def live_plays(self) -> DataFrame:
        """Decode the recorded topic messages and return the valid plays."""
        return filter_accepted(decode_plays(self.read("play_messages")))

    def model_file(self, name: str = SKIP_V1.name) -> OnnxModel:
        """Load the named ONNX classifier from the ``model_files`` input."""
        return OnnxModel.from_table(
            self.read("model_files"), name, self.service.feature_names
        )

    def trees(self, model_dir: str | None = None) -> TreeEnsemble:
        """Load the trained tree ensemble from ``model_dir``, defaulting to the deployed model."""
        feature_names = self.service.feature_names
        trees_df = (
            load_trees(self.spark, model_dir, feature_names)
            if model_dir
            else self.read("model_trees")
        )
        return TreeEnsemble(trees_df, len(feature_names))

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite the output table ``name`` and read it back."""
        table = Table(self.spark, self.path(name), df.schema)
        table.replace(df)
        return table.read()

    def log(self, name: str, schema: StructType) -> AppendOnlyTable:
        """Return the append-only table ``name``, written by either this library or Spark's file sink."""
        return AppendOnlyTable(self.spark, self.path(name), schema)

    def served_log(self) -> AppendOnlyTable:
        """Return the prediction log for this workspace's service, in the ``served_features`` format."""
        name = (
            "served/log"
            if self.service is SKIP_V1
            else f"served/{self.service.name}_log"
        )
        return self.log(name, served_schema(self.service))

    def queries(
        self, job: str, options: StreamOptions
    ) -> AbstractContextManager[QueryGroup]:
        """Return a context manager for starting the job's streaming queries and awaiting them on exit."""
        return run_queries(self.path(f"checkpoints/{job}"), options)

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.work_dir).has(name)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return validated_df.where(isnull(REASON)).drop(REASON)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, including their ``reason``."""
    return validated_df.where(isnotnull(REASON))


def to_quarantine_records(decoded_df: DataFrame) -> DataFrame:
    """Return rejected messages with the columns needed to locate, repair and replay them."""
    return filter_rejected(decoded_df).select(*MESSAGE_ID, "payload", REASON)
