"""Candidate features not yet in the service: additional windows, keys and exact point-in-time aggregates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import FloatType, LongType

from backbeat.definitions import EVENT_TIME, Entity, FeatureView, Field
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.calendar import Calendar, snapshot_join
from backbeat.operators.frames import greatest_per_key, union_all
from backbeat.operators.retrieval import join_views_as_of
from backbeat.operators.running import Total, totals_at
from backbeat.operators.sketches import sliding_distinct
from backbeat.operators.windows import COUNT, merge_sums, sliding_sums
from backbeat.plans.features import (
    REALTIME_WINDOW,
    USER_LOOKBACK,
    listening_measures,
    mean_play_ms,
    skip_measures,
    skip_rate,
)
from backbeat.plans.service import TRACK_REALTIME, USER
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import REQUEST_EPOCH, request_time

USER_GENRE_STATS = FeatureView(
    name="user_genre_stats",
    entities=(USER, Entity("genre", "genre")),
    features=(
        Field("user_genre_plays_7d", LongType(), low=1),
        Field("user_genre_skip_rate_7d", FloatType(), low=0, high=1),
    ),
    ttl=timedelta(days=2),
)


def multi_window_user_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    lookback_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute daily user snapshots for several lookback windows, sharing one scan and daily aggregate."""
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    calendar = Calendar.spanning(plays)
    measures = listening_measures()

    def build_snapshots(days: int) -> DataFrame:
        lookback = days * utc.DAY
        sums = sliding_sums(
            plays, ["user_id"], measures, lookback, utc.DAY, calendar.after(lookback)
        )
        return sums.select(
            "user_id",
            lit(days).alias("lookback_days"),
            EVENT_TIME,
            col(COUNT).alias("n_plays"),
            skip_rate().alias("skip_rate"),
            mean_play_ms().alias("avg_play_ms"),
        )

    return union_all(map(build_snapshots, lookback_days))


def user_genre_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a view of seven-day stats per user and genre, and point-in-time join it to every event."""
    ws = Workspace(spark, data_dir, work_dir)
    view = USER_GENRE_STATS
    plays = ws.read("plays")
    ws.offline.table(view).replace(
        sliding_sums(
            plays, view.keys, skip_measures(), USER_LOOKBACK, view.cadence
        ).select(
            *view.keys,
            EVENT_TIME,
            col(COUNT).alias("user_genre_plays_7d"),
            skip_rate().alias("user_genre_skip_rate_7d"),
        )
    )
    events = plays.select("event_id", *view.keys, EVENT_TIME)
    matched = join_views_as_of(events, [view], ws.offline.read).select(
        "event_id", f"{view.name}.*"
    )
    return matched.withColumnRenamed(EVENT_TIME, "feature_timestamp").distinct()


def user_variety_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute daily snapshots of each user's exact distinct track count over the last seven days.

    ``repeat_share`` is the fraction of plays that repeat a track within the window. A track is counted
    only on its first day in the window, which allows pre-aggregating tracks before the snapshot join.
    """
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    daily_counts = (
        plays.where(present("user_id", "track_id"))
        .groupBy(
            "user_id", "track_id", utc.floor_time(EVENT_TIME, utc.DAY).alias(EVENT_TIME)
        )
        .count()
    )
    # Snapshots up to counted_until still include the previous day on which the user played the track.
    previous_play_day = lag(EVENT_TIME).over(
        Window.partitionBy("user_id", "track_id").orderBy(EVENT_TIME)
    )
    counted_until = greatest(
        utc.shift(previous_play_day, USER_LOOKBACK), col(EVENT_TIME)
    )
    totals = (
        daily_counts.withColumn("counted_until", counted_until)
        .groupBy("user_id", EVENT_TIME, "counted_until")
        .agg(F.sum("count").alias("plays"), count("*").alias("tracks"))
        .repartition("user_id")
    )
    is_first_in_window = col("snapshot") > col("counted_until")
    n_plays = F.sum("plays")
    n_tracks = zeroifnull(F.sum(when(is_first_in_window, col("tracks"))))
    return (
        snapshot_join(
            totals, Calendar.spanning(plays).after(USER_LOOKBACK), USER_LOOKBACK
        )
        .groupBy("user_id", col("snapshot").alias(EVENT_TIME))
        .agg(
            n_tracks.alias("n_tracks"),
            ((n_plays - n_tracks) / n_plays).cast("float").alias("repeat_share"),
        )
    )


def user_features_at_event_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute seven-day user features as of each event's timestamp rather than the previous midnight.

    The window excludes the event itself and any other event with the same timestamp.
    """
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    events = plays.select("event_id", "user_id", EVENT_TIME)
    measures = {COUNT: lit(1)} | listening_measures()
    totals = {name: Total(value, USER_LOOKBACK) for name, value in measures.items()}
    return totals_at(events, plays, ["user_id"], totals).select(
        *events.columns,
        skip_rate().alias("user_skip_rate_7d"),
        col(COUNT).alias("user_plays_7d"),
        mean_play_ms(otherwise=None).alias("user_avg_play_ms"),
    )


def track_features_at_request_time(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute track features as of each request time, as a store with no staleness would serve them."""
    ws = Workspace(spark, data_dir, work_dir)
    requests = ws.read("served_features").select(
        "track_id", request_time().alias(EVENT_TIME)
    )
    play_measure = lit(1)
    skip_measure = skip_measures()["n_skips"]
    totals = {
        COUNT: Total(play_measure),
        "n_skips": Total(skip_measure),
        "track_plays_last_1h": Total(play_measure, REALTIME_WINDOW),
        "track_skips_last_1h": Total(skip_measure, REALTIME_WINDOW),
    }
    return totals_at(requests, ws.read("plays"), ["track_id"], totals).select(
        "track_id",
        unix_seconds(EVENT_TIME).alias(REQUEST_EPOCH),
        col(COUNT).alias("track_lifetime_plays"),
        skip_rate().alias("track_lifetime_skip_rate"),
        *TRACK_REALTIME.feature_names,
    )


def approx_track_listeners(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute daily snapshots of each track's seven-day play count and approximate distinct listeners."""
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    lookback = timedelta(days=7)
    calendar = Calendar.spanning(plays).after(lookback)
    listeners = sliding_distinct(plays, ["track_id"], "user_id", lookback, calendar)
    return listeners.withColumnsRenamed(
        {COUNT: "n_plays", "n_distinct": "listeners_7d"}
    )


def merge_hourly_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up the stored hourly counts into daily totals per track, without rescanning the plays.

    Rows not aligned to the hour are excluded because their windows overlap the others, and duplicate
    hours count once. Timestamps mark the window end, so a midnight row belongs to the previous day.
    """
    stored = Workspace(spark, data_dir, work_dir).offline.read(TRACK_REALTIME)
    hourly_counts = stored.where(
        isnotnull("track_id") & utc.is_period_start(EVENT_TIME, utc.HOUR)
    )
    partial_sums = greatest_per_key(hourly_counts, ["track_id", EVENT_TIME]).select(
        "track_id",
        utc.utc_date(utc.shift(EVENT_TIME, -utc.HOUR)).alias("play_date"),
        lit(1).alias("n_hours"),
        col("track_plays_last_1h").alias("n_plays"),
        col("track_skips_last_1h").alias("n_skips"),
    )
    return merge_sums(partial_sums, ["track_id", "play_date"])
