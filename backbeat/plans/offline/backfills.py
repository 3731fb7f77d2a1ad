"""Backfills that update part of an offline table or rebuild it to match the streaming features."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.calendar import Calendar
from backbeat.operators.frames import greatest_per_key, union_all
from backbeat.operators.lookup import KeyFilter, lookup_join
from backbeat.operators.retrieval import get_latest_rows
from backbeat.operators.windows import (
    COUNT,
    FIRST_STEP,
    expand_runs,
    merge_sums,
    sliding_runs,
    window_aggregates,
)
from backbeat.plans.features import (
    REALTIME_SLIDE,
    REALTIME_WINDOW,
    USER_LOOKBACK,
    to_track_realtime,
    skip_measures,
    track_hourly,
    user_stats,
)
from backbeat.plans.offline.builds import APPLIED_OFFSETS
from backbeat.plans.service import TRACK_REALTIME, TRACK_STATS, USER_STATS
from backbeat.plans.workspace import Workspace, filter_accepted
from backbeat.session import run_concurrently, stage
from backbeat.sources.online import PUSH_ID, push_schema
from backbeat.sources.plays import decode_plays
from backbeat.sources.tables import DatedTable
from backbeat.sources.topic import filter_after_offsets, latest_offsets

_SLIDING = "sliding_windows"
_TRACK_TIME_KEYS = ["track_id", EVENT_TIME]


def backfill_sliding_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the realtime view with the streaming job's one-hour windows, sliding every minute.

    This avoids the training-serving skew caused by training on hourly tumbling windows. The table
    can have 60 rows per play, so windows are rebalanced by date while still run-length encoded
    and are expanded only on write.
    """
    ws = Workspace(spark, data_dir, work_dir)
    plays = ws.history().where(isnotnull("track_id"))
    runs = sliding_runs(
        plays, ["track_id"], skip_measures(), REALTIME_WINDOW, REALTIME_SLIDE
    )
    day = utc.utc_date(utc.period_start(col(FIRST_STEP), REALTIME_SLIDE))
    windows = expand_runs(
        runs.withColumn("day", day).hint("rebalance", "day"), REALTIME_SLIDE
    )
    ws.offline.table(TRACK_REALTIME, rebalance=False).replace(
        to_track_realtime(windows), {_SLIDING: True}
    )
    return ws.offline.read(TRACK_REALTIME)


def backfill_user_stats_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    start: datetime = datetime(2024, 5, 22, tzinfo=UTC),
    end: datetime = datetime(2024, 5, 26, tzinfo=UTC),
) -> DataFrame:
    """Backfill missed loads by recomputing the user snapshots from ``start`` to ``end``.

    Reads only the plays in those snapshots' lookback windows and overwrites only their date
    partitions. Returns the full table.
    """
    ws = Workspace(spark, data_dir, work_dir)
    plays = ws.history(start - USER_LOOKBACK, end)
    table = ws.offline.editable(USER_STATS)
    table.replace_range(user_stats(plays, Calendar.between(start, end)), start, end)
    return table.read()


def incremental_track_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    snapshot: datetime = datetime(2024, 6, 16, tzinfo=UTC),
) -> DataFrame:
    """Incrementally write one snapshot from each track's latest complete row and subsequent plays.

    A track without such a row is aggregated from its first play, and has null genre and tempo until
    the next full rebuild. Returns the new snapshot.
    """
    ws = Workspace(spark, data_dir, work_dir)
    table = ws.offline.editable(TRACK_STATS)
    count_col = "track_lifetime_plays"
    rate_col = "track_lifetime_skip_rate"
    is_before_snapshot = col(EVENT_TIME) < utc.instant(snapshot)
    complete_rows = table.read(end=snapshot).where(
        is_before_snapshot & present(count_col, rate_col)
    )
    base = stage(
        get_latest_rows(complete_rows, TRACK_STATS).withColumnRenamed(
            EVENT_TIME, "base_time"
        )
    )
    plays = ws.history(end=snapshot).where(is_before_snapshot & isnotnull("track_id"))
    # Pre-aggregate plays by day before the join. Keep exact timestamps only on days with a non-midnight base_time.
    partial_days = base.where(~utc.is_period_start("base_time", utc.DAY)).select(
        utc.period_index("base_time", utc.DAY)
    )
    is_partial_day = utc.period_index(EVENT_TIME, utc.DAY).isin(
        [day for (day,) in partial_days.distinct().collect()]
    )
    bucket_start = when(is_partial_day, col(EVENT_TIME)).otherwise(
        utc.floor_time(EVENT_TIME, utc.DAY)
    )
    sums = plays.groupBy("track_id", bucket_start.alias("since")).agg(
        *window_aggregates(skip_measures())
    )
    sums = lookup_join(sums, base.select("track_id", "base_time"), ["track_id"])
    new_sums = sums.where("base_time IS NULL OR since >= base_time").drop(
        "since", "base_time"
    )
    increments = merge_sums(new_sums, ["track_id"])
    n_plays = zeroifnull(count_col) + zeroifnull(COUNT)
    n_skips = zeroifnull(col(count_col) * col(rate_col).cast("double")) + zeroifnull(
        "n_skips"
    )
    updated_stats = base.join(increments, "track_id", "full").select(
        "track_id",
        utc.instant(snapshot).alias(EVENT_TIME),
        n_plays.alias(count_col),
        try_divide(n_skips, n_plays).cast("float").alias(rate_col),
        "genre",
        "tempo",
    )
    table.replace_range(updated_stats, snapshot, snapshot)
    return table.read(snapshot, snapshot)


def backfill_late_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge topic plays missing from the history into the hourly table, regardless of lateness.

    Only affected date partitions are rewritten. Offsets are committed together with the counts, so no
    message is counted twice. A missing table is first built from the history, and a sliding-window
    table raises ``ValueError``. Returns the hourly rows changed by this run, with their new totals.
    """
    ws = Workspace(spark, data_dir, work_dir)
    plays = ws.read("plays")
    table = ws.offline.table(TRACK_REALTIME)
    if not table.exists():
        table.replace(track_hourly(plays))
    if _SLIDING in table.notes():
        raise ValueError(
            "the realtime table holds sliding windows, to which hourly counts cannot be added"
        )
    applied_offsets = table.notes().get(APPLIED_OFFSETS, {})
    messages = filter_after_offsets(ws.read("play_messages"), applied_offsets)
    incoming = stage(
        filter_accepted(decode_plays(messages)).select(
            "event_id", *_TRACK_TIME_KEYS, "skipped"
        )
    )
    existing_ids = (
        KeyFilter(incoming, ["event_id"])
        .apply(plays.select("event_id"), ["event_id"])
        .distinct()
    )
    flagged_plays = lookup_join(
        incoming, existing_ids.withColumn("known", lit(True)), ["event_id"]
    )
    increments = stage(track_hourly(flagged_plays.where(isnull("known"))))
    offset_metadata = {APPLIED_OFFSETS: applied_offsets | latest_offsets(messages)}
    merged = table.merge(
        increments, partial(merge_sums, keys=_TRACK_TIME_KEYS), offset_metadata
    )

    n_plays = col("track_plays_last_1h")
    change_kind = when(n_plays > col("plays_added"), "update").otherwise("insert")
    changes = increments.select(*_TRACK_TIME_KEYS, n_plays.alias("plays_added"))
    return merged.join(changes, _TRACK_TIME_KEYS).withColumn("change_kind", change_kind)


def merge_pushes_into_offline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert pushed windows into a copy of the offline realtime table, keeping one row per track and window.

    The latest push replaces earlier pushes and batch rows; counts are never summed. The first run
    copies the offline table, and later runs rewrite only the date partitions that have pushes.
    """
    ws = Workspace(spark, data_dir, work_dir)
    table = DatedTable(
        spark, ws.path("offline/track_realtime_pushed"), push_schema(TRACK_REALTIME)
    )
    incoming = ws.read("feature_pushes")
    if not table.exists():
        incoming = union_all([incoming, ws.offline.read(TRACK_REALTIME)])
    has_keys = present(*_TRACK_TIME_KEYS)
    keep_latest_push = partial(
        greatest_per_key, keys=_TRACK_TIME_KEYS, first_by=[PUSH_ID]
    )
    run_concurrently(
        spark,
        lambda: table.merge(incoming.where(has_keys), keep_latest_push),
        lambda: ws.save("quarantine/unmerged_pushes", incoming.where(~has_keys)),
    )
    return table.read()
