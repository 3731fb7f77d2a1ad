"""Streaming jobs that keep features up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.frames import greatest_per_key, alias_columns
from backbeat.operators.windows import COUNT
from backbeat.plans.features import (
    REALTIME_SLIDE,
    REALTIME_WINDOW,
    USER_LOOKBACK,
    to_track_realtime,
    to_user_stats,
    listening_measures,
    skip_measures,
    skip_rate,
)
from backbeat.plans.service import TRACK_REALTIME, USER_STATS
from backbeat.plans.serving.publish import publish_missing_views
from backbeat.plans.workspace import Workspace, filter_accepted, to_quarantine_records
from backbeat.session import run_concurrently
from backbeat.sources.plays import decode_plays
from backbeat.sources.tables import Batch, KeyedTable
from backbeat.streaming.operators import aggregate_closed_windows
from backbeat.streaming.replay import Replay
from backbeat.streaming.runner import DEFAULT_STREAM_OPTIONS, QueryGroup, StreamOptions


def track_realtime_stream_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each track's play and skip counts online, over a one-hour window that slides every minute.

    A window is pushed once the topic has a play 30 seconds past the window's end. An idle track
    retains its last non-empty window. Returns the online table.
    """
    ws = Workspace(spark, data_dir, work_dir)
    messages = ws.timed_stream("play_messages", stream, "track_realtime")
    with ws.queries("track_realtime", stream) as queries:
        push_realtime_windows(ws, queries, messages, "track_realtime")
    return ws.online.read(TRACK_REALTIME)


def sliding_counts_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append each track's closed one-hour windows to a table and return that table."""
    ws = Workspace(spark, data_dir, work_dir)
    plays = filter_accepted(
        decode_plays(ws.timed_stream("play_messages", stream, "sliding_counts"))
    )
    _append_windows(ws, build_realtime_windows(plays), "sliding_counts", stream)
    return ws.log("windows/sliding_counts", TRACK_REALTIME.schema).read()


def late_event_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the topic in hourly batches by arrival time and return the emitted windows.

    The query is stopped and resumed from its checkpoint between batches. A late play counts only
    towards the windows that are still open.
    """
    ws = Workspace(spark, data_dir, work_dir)
    replay = Replay(
        ws.read("play_messages"), ws.path("replays/hourly"), "appended_at", utc.HOUR
    )
    windows = build_realtime_windows(filter_accepted(decode_plays(replay.stream())))
    run_query = partial(
        _append_windows, ws, windows, "hourly_deliveries", DEFAULT_STREAM_OPTIONS
    )
    if replay.has_started():
        run_query()
    for hour in replay.pending():
        replay.deliver(through=hour)
        run_query()
    return ws.log("windows/hourly_deliveries", TRACK_REALTIME.schema).read()


def push_features_online(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert rows pushed by another job into the online realtime table and return that table.

    The latest window wins, with ties broken by the latest push, so replays and out-of-order delivery
    do not affect the result. Pushes with a null track or timestamp are quarantined.
    """
    ws = Workspace(spark, data_dir, work_dir)
    view = TRACK_REALTIME
    publish_missing_views(ws, [view])
    pushes = ws.stream("feature_pushes", stream)
    quarantine = ws.log("quarantine/pushes", pushes.schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            spark,
            lambda: ws.online.upsert(view, batch_df, batch),
            lambda: quarantine.append(
                batch_df.where(~present(*view.keys, EVENT_TIME)), batch
            ),
        )

    with ws.queries("pushes", stream) as queries:
        queries.each_batch("online", pushes, upsert_batch)
    return ws.online.read_with_push_ids(view)


def stream_user_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the user view from a stream of plays, as an alternative to the daily rebuild.

    After each midnight, that day's snapshots are published online and upserted into the view's
    history by user and timestamp. Returns all emitted snapshots.
    """
    ws = Workspace(spark, data_dir, work_dir)
    view = USER_STATS
    plays = ws.timed_stream("plays", stream, "user_stats")
    offline_table = ws.offline.editable(view)
    snapshot_log = ws.log("windows/user_stats", view.schema)
    windows = aggregate_closed_windows(
        plays, view.keys, listening_measures(), USER_LOOKBACK, view.cadence
    )

    def write_snapshots(batch_df: DataFrame, batch: Batch) -> None:
        def replace_matching_rows(combined: DataFrame) -> DataFrame:
            return combined.join(
                batch_df, [*view.keys, EVENT_TIME], "anti"
            ).unionByName(batch_df)

        run_concurrently(
            spark,
            lambda: offline_table.merge(batch_df, replace_matching_rows),
            lambda: ws.online.upsert(view, batch_df, batch),
            lambda: snapshot_log.append(batch_df, batch),
        )

    with ws.queries("user_stats", stream) as queries:
        queries.each_batch("snapshots", to_user_stats(windows), write_snapshots)
    return snapshot_log.read()


def stream_track_lifetime(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Bootstrap each track's lifetime totals from the history, then update them from the topic.

    The table stores integer counts rather than rates, so batches sum exactly in any order.
    """
    ws = Workspace(spark, data_dir, work_dir)
    measure_cols = alias_columns(
        {
            COUNT: lit(1).cast("long"),
            **skip_measures(),
            "last_played_at": col(EVENT_TIME),
        }
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("track_id").agg(
            F.sum(COUNT).alias(COUNT),
            F.sum("n_skips").alias("n_skips"),
            F.max("last_played_at").alias("last_played_at"),
        )

    increments = filter_accepted(
        decode_plays(ws.stream("play_messages", stream))
    ).select("track_id", *measure_cols)
    totals = KeyedTable(
        spark, ws.path("online/track_lifetime"), increments.schema, aggregate_totals
    )
    if not totals.exists():
        history = ws.read("plays").where(present("track_id", EVENT_TIME))
        totals.replace(history.select("track_id", *measure_cols))
    with ws.queries("track_lifetime", stream) as queries:
        queries.each_batch("totals", increments, totals.upsert)
    return totals.read().select(
        "track_id",
        col(COUNT).alias("track_lifetime_plays"),
        skip_rate().alias("track_lifetime_skip_rate"),
        "last_played_at",
    )


def build_realtime_windows(plays: DataFrame) -> DataFrame:
    """Aggregate a stream of plays into finalised rows of the realtime view."""
    window_sums = aggregate_closed_windows(
        plays, ["track_id"], skip_measures(), REALTIME_WINDOW, REALTIME_SLIDE
    )
    return to_track_realtime(window_sums)


def push_realtime_windows(
    ws: Workspace, queries: QueryGroup, messages: DataFrame, quarantine_name: str
) -> StreamingQuery:
    """Start the queries that push closed windows to the online store and quarantine invalid messages."""
    decoded = decode_plays(messages)
    queries.append_files(
        "quarantine",
        to_quarantine_records(decoded),
        ws.path(f"quarantine/{quarantine_name}"),
    )
    upsert = partial(ws.online.upsert, TRACK_REALTIME)
    keep_latest = partial(
        greatest_per_key, keys=TRACK_REALTIME.keys, first_by=[EVENT_TIME]
    )
    return queries.each_batch(
        "windows",
        build_realtime_windows(filter_accepted(decoded)),
        upsert,
        reduce=keep_latest,
    )


def _append_windows(
    ws: Workspace, windows: DataFrame, name: str, stream: StreamOptions
) -> None:
    with ws.queries(name, stream) as queries:
        queries.append_files("windows", windows, ws.path(f"windows/{name}"))
