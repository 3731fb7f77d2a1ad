"""Batch checks of the streaming job against the recorded topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import all_of, present
from backbeat.operators.frames import summarise
from backbeat.operators.lookup import lookup_join
from backbeat.operators.running import Total, totals_at, totals_before
from backbeat.plans.features import REALTIME_SLIDE, REALTIME_WINDOW, skip_measures
from backbeat.plans.service import TRACK_REALTIME
from backbeat.plans.workspace import Workspace
from backbeat.session import stage
from backbeat.sources.online import PUSH_ID
from backbeat.sources.plays import REASON, decode_plays
from backbeat.streaming.operators import WATERMARK_DELAY


def topic_health_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report message volume and data quality issues per topic partition and arrival hour.

    Among valid messages, ``n_wrong_key`` counts those not keyed by their track ID and ``n_late`` those
    delayed by more than the watermark delay. ``n_early`` counts those with an event time after their
    arrival time, which advances the watermark and closes windows prematurely.
    """
    decoded = decode_plays(Workspace(spark, data_dir, work_dir).read("play_messages"))
    is_valid = isnull(REASON)
    delay_micros = when(is_valid, unix_micros("appended_at") - unix_micros(EVENT_TIME))
    return decoded.groupBy(
        "topic_partition", utc.period_end("appended_at", utc.HOUR).alias("hour_end")
    ).agg(
        count("*").alias("n_messages"),
        count(REASON).alias("n_invalid"),
        count_if(is_valid & ~col("message_key").eqNullSafe(col("track_id"))).alias(
            "n_wrong_key"
        ),
        count_if(delay_micros > utc.to_micros(WATERMARK_DELAY)).alias("n_late"),
        count_if(delay_micros < 0).alias("n_early"),
        (F.max(delay_micros) / utc.to_micros(utc.SECOND)).alias("max_delay_seconds"),
    )


def audit_pushed_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile each pushed window against counts recomputed from the topic, including late messages."""
    ws = Workspace(spark, data_dir, work_dir)
    window_keys = ["track_id", EVENT_TIME]
    pushes = ws.read("feature_pushes").where(present(*window_keys))
    totals = {
        "recount_plays": Total(lit(1), REALTIME_WINDOW),
        "recount_skips": Total(skip_measures()["n_skips"], REALTIME_WINDOW),
    }
    plays = stage(ws.live_plays().select(*window_keys, "skipped"))
    recounts = totals_at(pushes.select(*window_keys), plays, ["track_id"], totals)
    counts_match = all_of(
        col(pushed_col).eqNullSafe(col(recount_col))
        for pushed_col, recount_col in zip(TRACK_REALTIME.feature_names, totals)
    )
    return lookup_join(pushes, recounts, window_keys).select(
        PUSH_ID, *TRACK_REALTIME.schema.names, *totals, counts_match.alias("agrees")
    )


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    delay_seconds: Sequence[int] = (0, 30, 120, 600, 3600),
) -> DataFrame:
    """For each watermark delay, count the messages that would be dropped from some or all of their windows.

    The watermark for a message is the maximum event time of the plays that arrived strictly before
    it, minus the delay. The message is dropped from any window that this watermark has closed.
    """
    plays = Workspace(spark, data_dir, work_dir).live_plays()
    arrivals = stage(
        plays.groupBy(
            "appended_at", utc.period_index(EVENT_TIME, REALTIME_SLIDE).alias("slide")
        ).agg(count("*").alias("messages"), F.max(EVENT_TIME).alias("newest"))
    )
    with_max_event_time = totals_before(
        arrivals.drop("newest"),
        arrivals.select("appended_at", "newest"),
        keys=[],
        position="appended_at",
        block=utc.period_index("appended_at", utc.MINUTE),
        combine=F.max,
    )
    n_windows = REALTIME_WINDOW // REALTIME_SLIDE

    def sum_over_messages(value: Column) -> Column:
        return zeroifnull(F.sum(value.cast("long") * col("messages")))

    def build_lateness_metrics(delay: int) -> dict[str, Column]:
        watermark_slide = utc.period_index(
            utc.shift("newest", -delay * utc.SECOND), REALTIME_SLIDE
        )
        n_missed_windows = least(
            greatest(watermark_slide - col("slide"), lit(0)), lit(n_windows)
        )
        return {
            "delay_seconds": lit(delay),
            "n_messages": sum_over_messages(lit(1)),
            "n_partly_late": sum_over_messages(
                (n_missed_windows > 0) & (n_missed_windows < n_windows)
            ),
            "n_fully_late": sum_over_messages(n_missed_windows == n_windows),
            "n_lost_windows": sum_over_messages(n_missed_windows),
        }

    return summarise(with_max_event_time, map(build_lateness_metrics, delay_seconds))
