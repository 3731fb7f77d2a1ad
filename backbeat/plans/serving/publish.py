"""Offline-to-online store materialization and online feature lookups."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, coalesce, col, concat_ws, lit, when

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.functions import utc
from backbeat.operators.frames import union_all
from backbeat.operators.retrieval import get_online_features
from backbeat.plans.workspace import SKIP_FEATURES, FeatureConfig, Workspace
from backbeat.session import map_concurrently
from backbeat.sources.served import request_time


def materialize_online_store(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    start: datetime = datetime(2024, 6, 1, tzinfo=UTC),
    end: datetime = datetime(2024, 6, 15, tzinfo=UTC),
    features: FeatureConfig = SKIP_FEATURES,
) -> DataFrame:
    """Upsert each key's latest offline row between ``start`` and ``end``, and return the online store.

    Keys that have no rows in the range, or already have a newer online row, are left unchanged.
    """
    ws = Workspace(spark, data_dir, work_dir, features)
    publish_views(ws, ws.service.stored_views, start, end)
    return read_online_store(ws)


def materialize_incremental(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    ends: Sequence[datetime] = tuple(
        datetime(2024, 6, day, tzinfo=UTC) for day in (15, 16, 17)
    ),
    first_start: datetime = datetime(2024, 6, 1, tzinfo=UTC),
    features: FeatureConfig = SKIP_FEATURES,
) -> DataFrame:
    """Materialize up to each timestamp in ``ends``, resuming each run from the end of the previous one.

    A daily schedule passes a single end time. Returns the online store with ``run_end``, the end
    time of the first run whose range contains the row.
    """
    ws = Workspace(spark, data_dir, work_dir, features)

    def materialize_view(view: FeatureView) -> Column:
        for end in ends:
            ws.online.materialize_up_to(view, ws.feature_history, end, first_start)
        published_ends = array(*map(utc.instant, ws.online.published_ends(view)))
        run_end = array_min(
            F.filter(published_ends, lambda end: end >= col(EVENT_TIME))
        )
        return when(col("view_name") == view.name, run_end)

    run_ends = map_concurrently(spark, materialize_view, ws.service.stored_views)
    return read_online_store(ws).withColumn("run_end", coalesce(*run_ends))


def online_lookup_with_ttl(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up online features for each request, excluding values that had expired at request time.

    Each view has a lookup status of ``present``, ``expired`` or ``not_found``.
    """
    ws = Workspace(spark, data_dir, work_dir)
    publish_missing_views(ws)
    requests = ws.read("predict_requests")
    return get_online_features(
        requests, ws.service, ws.online.read, fresh_at=request_time()
    )


def evict_expired_online_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    now: datetime = datetime(2024, 6, 16, 20, tzinfo=UTC),
) -> DataFrame:
    """Evict the online rows that are past their TTL at ``now``, and return the remaining rows.

    This keeps the store's size proportional to the number of active keys. Inactive keys are served
    nulls, as they were in training. The offline store is not modified.
    """
    ws = Workspace(spark, data_dir, work_dir)
    publish_missing_views(ws)
    map_concurrently(
        spark, lambda view: ws.online.evict_expired(view, now), ws.service.stored_views
    )
    return read_online_store(ws)


def publish_views(
    ws: Workspace,
    views: Sequence[FeatureView],
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Materialize the views concurrently over a time range, which defaults to their full history."""
    map_concurrently(
        ws.spark,
        lambda view: ws.online.materialize(view, ws.feature_history, start, end),
        views,
    )


def publish_missing_views(ws: Workspace, views: Sequence[FeatureView] = ()) -> None:
    """Materialize any of ``views`` that were never published. Defaults to the service's stored views."""
    publish_views(
        ws,
        [view for view in views or ws.service.stored_views if ws.online.is_empty(view)],
    )


def read_online_store(ws: Workspace) -> DataFrame:
    """Return all online rows keyed by ``view_name`` and ``entity_id``, with null for other views' features."""
    return union_all(
        ws.online.read(view).select(
            lit(view.name).alias("view_name"),
            concat_ws("|", *view.keys).alias("entity_id"),
            EVENT_TIME,
            *view.feature_names,
        )
        for view in ws.service.stored_views
    )
