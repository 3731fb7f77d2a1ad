"""Streaming ingestion of the plays topic: raw archival, deduplication and training row generation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from backbeat.definitions import EVENT_TIME, LABEL, build_schema
from backbeat.operators.retrieval import get_historical_features
from backbeat.plans.features import build_labels
from backbeat.plans.service import SKIP_V1
from backbeat.plans.workspace import Workspace, filter_accepted, to_quarantine_records
from backbeat.session import run_concurrently
from backbeat.sources.plays import PLAY_SCHEMA, REASON, decode_plays
from backbeat.sources.tables import Batch
from backbeat.sources.topic import ARRIVAL_ORDER, MESSAGE_ID
from backbeat.streaming.enrich import restrict_to_batch_keys
from backbeat.streaming.operators import emit_new_key_markers, first_of_new_keys
from backbeat.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def archive_play_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Append the topic's valid plays to the raw archive and quarantine invalid messages.

    The archive is uncompressed Parquet partitioned by event date ``dt`` and hour ``hr``, regardless of
    arrival time. ``read_plays`` reads it like the history. One subscription feeds both sinks, so
    every message is decoded once and written to exactly one of them. Returns the full archive.
    """
    ws = Workspace(spark, data_dir, work_dir)
    decoded = decode_plays(ws.stream("play_messages", stream))
    decoded = decoded.withColumn("payload", when(isnotnull(REASON), col("payload")))
    quarantine = ws.log("quarantine/archive", to_quarantine_records(decoded).schema)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            spark,
            lambda: ws.archive.append(filter_accepted(batch_df), batch),
            lambda: quarantine.append(to_quarantine_records(batch_df), batch),
        )

    with ws.queries("archive", stream) as queries:
        queries.each_batch("messages", decoded, write_batch)
    return ws.archive.read()


def stream_dedupe_plays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Deduplicate plays by event id, keeping the first, so producer retries do not inflate counts.

    State holds only the ids and never expires. Messages without an id cannot be deduplicated and are all kept.
    """
    ws = Workspace(spark, data_dir, work_dir)
    plays = filter_accepted(decode_plays(ws.stream("play_messages", stream))).select(
        *ARRIVAL_ORDER, *PLAY_SCHEMA.names
    )
    output = ws.log("history/deduplicated", plays.drop("appended_at").schema)
    deduplicate = partial(first_of_new_keys, key="event_id", order=ARRIVAL_ORDER)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        output.append(batch_df.drop("appended_at"), batch)

    with ws.queries("dedupe", stream) as queries:
        queries.each_batch(
            "ids",
            emit_new_key_markers(plays, "event_id"),
            append_batch,
            reduce=deduplicate,
        )
    return output.read()


def stream_training_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Build training rows with point-in-time correct features from a stream of plays.

    Each micro-batch prunes its offline store reads to the dates and keys it can match.
    """
    ws = Workspace(spark, data_dir, work_dir)
    plays = filter_accepted(decode_plays(ws.stream("play_messages", stream)))
    labels = build_labels(plays, keep=MESSAGE_ID)
    label_schema = labels.select(*MESSAGE_ID, "event_id", EVENT_TIME, LABEL).schema
    output = ws.log(
        "training/live_rows",
        StructType([*label_schema, *build_schema(SKIP_V1.features)]),
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        read_view = restrict_to_batch_keys(
            batch_df, SKIP_V1, ws.offline.reader_for(batch_df)
        )
        output.append(
            get_historical_features(batch_df, SKIP_V1, read_view).select(
                *output.schema.names
            ),
            batch,
        )

    with ws.queries("training_rows", stream) as queries:
        queries.each_batch("labels", labels, append_batch)
    return output.read()
