"""Reports on training-serving skew and feature drift."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.functions import utc
from backbeat.functions.logic import all_of, first_matching_case, present
from backbeat.operators.asof import History, asof_join
from backbeat.operators.drift import population_stability
from backbeat.operators.frames import stack, summarise
from backbeat.operators.lookup import lookup_join
from backbeat.operators.retrieval import get_historical_features, join_views_as_of
from backbeat.plans.features import REALTIME_SLIDE, REALTIME_WINDOW
from backbeat.plans.service import SKIP_V1, TRACK_REALTIME
from backbeat.plans.workspace import Workspace
from backbeat.sources.online import PUSH_ID
from backbeat.sources.served import REQUEST_SCHEMA, request_time, unpack_served
from backbeat.streaming.operators import WATERMARK_DELAY


def feature_skew_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report how often and by how much each served feature differs from its point-in-time offline value.

    ``n_mismatch`` counts unequal values, and ``n_null_mismatch`` counts values that are null on only one side.
    """
    ws = Workspace(spark, data_dir, work_dir)

    def build_mismatch_aggs(name: str) -> dict[str, Column]:
        served = col(f"features.{name}")
        expected = col(name)
        return {
            "feature": lit(name),
            "n_rows": count("*"),
            "n_mismatch": count_if(served != expected),
            "n_null_mismatch": count_if(served.isNull() != expected.isNull()),
            "mean_abs_diff": avg(
                F.abs(served.cast("double") - expected.cast("double"))
            ),
        }

    return summarise(
        join_served_with_offline_features(ws),
        map(build_mismatch_aggs, SKIP_V1.feature_names),
    )


def skew_cause_breakdown(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count requests by date, view and cause of skew.

    A view's served values are classified as ``ok``, ``missing_online`` (all null), ``stale`` (matching
    an offline row for the key at or before the request time) or ``unexplained``.
    """
    ws = Workspace(spark, data_dir, work_dir)
    views = SKIP_V1.stored_views
    served = unpack_served(ws.served())
    served = join_views_as_of(
        served, views, ws.offline.reader_for(served, request_time()), request_time()
    )
    for view in views:
        join_keys = [*view.keys, *view.feature_names]
        first_seen = (
            ws.offline.read(view)
            .groupBy(*join_keys)
            .agg(F.min(EVENT_TIME).alias(f"{view.name}_since"))
        )
        served = lookup_join(served, first_seen.where(present(*view.keys)), join_keys)

    def classify_skew(view: FeatureView) -> dict[str, Column]:
        feature_names = view.feature_names
        causes = {
            "ok": all_of(
                col(name).eqNullSafe(col(f"{view.name}.{name}"))
                for name in feature_names
            ),
            "missing_online": all_of(isnull(name) for name in feature_names),
            "stale": col(f"{view.name}_since") <= request_time(),
        }
        return {
            "view_name": lit(view.name),
            "cause": first_matching_case(causes, "unexplained"),
        }

    request_date = utc.utc_date(request_time()).alias("request_date")
    classified = served.select(request_date, stack(map(classify_skew, views)))
    return classified.groupBy(*classified.columns).agg(count("*").alias("n_requests"))


def tumbling_sliding_gap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each track's hourly tumbling-window count (training) with its sliding-window count (serving).

    All plays in a minute share the same two counts, except that a play exactly on the hour can still match
    the hourly row expiring then. Plays are therefore pre-aggregated to at most two weighted rows per minute.
    """
    plays = (
        Workspace(spark, data_dir, work_dir)
        .read("plays")
        .where(present("track_id", EVENT_TIME))
    )
    minute_counts = plays.groupBy(
        "track_id",
        utc.floor_time(EVENT_TIME, REALTIME_SLIDE).alias(EVENT_TIME),
        utc.is_period_start(EVENT_TIME, REALTIME_WINDOW).alias("on_the_hour"),
    ).agg(count("*").alias("plays"))
    hourly = zeroifnull("hourly")
    sliding = zeroifnull("sliding")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * col("plays")) / F.sum("plays")

    return (
        _add_hourly_and_sliding_counts(minute_counts)
        .groupBy("track_id")
        .agg(
            F.sum("plays").alias("n_labels"),
            F.sum(when(hourly != sliding, col("plays")).otherwise(0)).alias(
                "n_different"
            ),
            weighted_mean(hourly).alias("mean_hourly"),
            weighted_mean(sliding).alias("mean_sliding"),
            weighted_mean(F.abs(hourly - sliding)).alias("mean_abs_diff"),
        )
    )


def replay_realtime_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the realtime row each request would have read from a store fed by batch loads and pushes.

    A loaded row is available from its timestamp, and a pushed row once the stream has closed its
    window. The latest available row is used regardless of age; pushes take precedence on timestamp ties.
    """
    ws = Workspace(spark, data_dir, work_dir)
    view = TRACK_REALTIME
    offline_rows = ws.offline.read(view).withColumn(PUSH_ID, lit(None).cast("long"))

    def build_history(name: str, df: DataFrame, available_at: Column) -> History:
        history_rows = df.select(
            "track_id",
            available_at.alias(EVENT_TIME),
            struct(
                EVENT_TIME, PUSH_ID, *view.feature_names, lit(name).alias("origin")
            ).alias("row"),
        )
        return History(name, history_rows, view.keys, ttl=None)

    histories = [
        build_history("offline", offline_rows, col(EVENT_TIME)),
        build_history(
            "push", ws.read("feature_pushes"), utc.shift(EVENT_TIME, WATERMARK_DELAY)
        ),
    ]
    return (
        asof_join(ws.read("predict_requests"), histories, request_time())
        .withColumn("newest", greatest("offline.row", "push.row"))
        .select(*REQUEST_SCHEMA.names, "newest.*")
        .withColumnRenamed(EVENT_TIME, "feature_timestamp")
        .drop(PUSH_ID)
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    baseline_end: datetime = datetime(2024, 6, 9, tzinfo=UTC),
) -> DataFrame:
    """Compute the daily population stability index (PSI) of each served feature from ``baseline_end`` on.

    Values are binned by the deciles of the requests before ``baseline_end``. As a rule of thumb, a PSI
    above 0.25 indicates significant drift.
    """
    served = unpack_served(Workspace(spark, data_dir, work_dir).served())
    is_baseline = request_time() < utc.instant(baseline_end)
    request_date = utc.utc_date(request_time())
    drift = population_stability(
        served, SKIP_V1.feature_names, is_baseline, request_date
    )
    return drift.withColumnRenamed("period", "request_date")


def join_served_with_offline_features(ws: Workspace) -> DataFrame:
    """Return served records with their ``features`` struct plus a point-in-time offline column per feature."""
    served = ws.served()
    return get_historical_features(
        served, SKIP_V1, ws.offline.reader_for(served, request_time()), request_time()
    )


def _add_hourly_and_sliding_counts(minute_counts: DataFrame) -> DataFrame:
    """Add the ``hourly`` and ``sliding`` window sums of ``plays`` as of each track and minute.

    Windows are partitioned by track and day, so rows within the next day's lookback are replicated into it.
    """
    ttl = TRACK_REALTIME.ttl
    event_day = utc.period_index(EVENT_TIME, utc.DAY)
    last_affected_day = utc.period_index(
        utc.shift(EVENT_TIME, ttl + REALTIME_WINDOW), utc.DAY
    )

    def sum_prior_plays(period: timedelta, max_lag: int, min_lag: int) -> Column:
        window_spec = Window.partitionBy("track_id", "day").orderBy(
            utc.period_index(EVENT_TIME, period)
        )
        return F.sum("plays").over(window_spec.rangeBetween(-max_lag, -min_lag))

    *unexpired, expiring = [
        sum_prior_plays(REALTIME_WINDOW, n, n)
        for n in range(1, ttl // REALTIME_WINDOW + 2)
    ]
    counts = {
        "hourly": coalesce(*unexpired, when(col("on_the_hour"), expiring)),
        "sliding": sum_prior_plays(
            REALTIME_SLIDE, REALTIME_WINDOW // REALTIME_SLIDE, 1
        ),
    }
    replicated = minute_counts.withColumn(
        "day", explode(sequence(event_day, last_affected_day))
    )
    return replicated.withColumns(counts).where(col("day") == event_day)
