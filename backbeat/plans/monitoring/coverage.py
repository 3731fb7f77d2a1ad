"""Reports on feature coverage for labels and requests, and on the causes of missing features."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    unix_micros,
    when,
)

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.asof import History, asof_join
from backbeat.operators.frames import summarise, union_all
from backbeat.operators.gaps import find_ttl_gaps
from backbeat.operators.lookup import lookup_join_all
from backbeat.operators.retrieval import (
    join_current_views,
    get_latest_rows,
    join_views_as_of,
)
from backbeat.plans.service import SKIP_V1, TRACK_STATS, USER_STATS
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import REQUEST_EPOCH

# Entity id prefix for each daily view.
_ID_PREFIXES = {USER_STATS: "u_", TRACK_STATS: "t_"}


def feature_coverage_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the labels that match a feature row per date and view, and break down the rest by cause.

    A label is unmatched if its key's last row had expired, its first row did not exist yet, or the key is unknown.
    """
    ws = Workspace(spark, data_dir, work_dir)
    views = SKIP_V1.stored_views
    histories = [_read_history_timestamps(ws, view, view.ttl) for view in views]
    first_seen_lookups = [
        (
            h.rows.groupBy(*h.keys).agg(F.min(EVENT_TIME).alias(f"first_{h.name}")),
            h.keys,
        )
        for h in histories
    ]

    def build_coverage_aggs(view: FeatureView) -> dict[str, Column]:
        first_seen = col(f"first_{view.name}")
        return {
            "view_name": lit(view.name),
            "n_labels": count("*"),
            "n_matched": count(view.name),
            "n_expired": count_if(isnull(view.name) & (first_seen <= col(EVENT_TIME))),
            "n_not_yet": count_if(first_seen > col(EVENT_TIME)),
            "n_unknown": count_if(first_seen.isNull()),
        }

    labels = lookup_join_all(
        asof_join(_read_timestamped_labels(ws), histories), first_seen_lookups
    )
    dated_labels = labels.withColumn("label_date", utc.utc_date(EVENT_TIME))
    return summarise(dated_labels, map(build_coverage_aggs, views), by=["label_date"])


def ttl_sensitivity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    ttl_hours: Sequence[int] = (1, 2, 6, 24, 48, 168),
) -> DataFrame:
    """Report label coverage and mean feature age for each view and candidate TTL.

    All TTLs are evaluated from a single as-of join that uses the longest one.
    """
    ws = Workspace(spark, data_dir, work_dir)
    views = SKIP_V1.stored_views
    histories = [
        _read_history_timestamps(ws, view, max(ttl_hours) * utc.HOUR) for view in views
    ]

    def build_coverage_aggs(view: FeatureView, hours: int) -> dict[str, Column]:
        age = when(col(view.name) <= utc.to_micros(hours * utc.HOUR), col(view.name))
        return {
            "view_name": lit(view.name),
            "ttl_hours": lit(hours),
            "n_labels": count("*"),
            "n_matched": count(age),
            "mean_age_seconds": avg(age) / utc.to_micros(utc.SECOND),
        }

    feature_ages = asof_join(_read_timestamped_labels(ws), histories).withColumns(
        {
            v.name: unix_micros(EVENT_TIME) - unix_micros(f"{v.name}.{EVENT_TIME}")
            for v in views
        }
    )
    return summarise(
        feature_ages,
        [build_coverage_aggs(view, hours) for view in views for hours in ttl_hours],
    )


def feature_history_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find gaps between consecutive daily rows during which a key's features had expired.

    Each gap includes the number of affected labels, to help decide whether a backfill is worthwhile.
    """
    ws = Workspace(spark, data_dir, work_dir)
    plays = ws.read("plays")
    return union_all(
        find_ttl_gaps(ws.offline.read(view), plays, view.keys, view.ttl).select(
            lit(view.name).alias("view_name"),
            col(*view.keys).alias("entity_id"),
            "last_seen",
            "next_seen",
            col("n_events").alias("n_labels_lost"),
        )
        for view in (USER_STATS, TRACK_STATS)
    )


def unknown_entity_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report requested users and tracks that are missing from the offline store.

    ``repaired_id`` is set when the requested id is a known id with a duplicated prefix.
    """
    ws = Workspace(spark, data_dir, work_dir)
    requests = ws.read("predict_requests")

    def find_unknown_entities(view: FeatureView, prefix: str) -> DataFrame:
        (entity,) = view.entities
        known_ids = (
            ws.offline.read(view)
            .select(col(entity.key).alias("repaired_id"))
            .distinct()
        )
        requested_id = col("entity_id")
        known_id = col("repaired_id")
        normalised_id = regexp_replace(requested_id, rf"\A{prefix}{prefix}", prefix)
        return (
            requests.where(isnotnull(entity.key))
            .groupBy(
                lit(entity.name).alias("entity"), col(entity.key).alias("entity_id")
            )
            .agg(
                count("*").alias("n_requests"),
                F.min(REQUEST_EPOCH).alias("first_epoch"),
                F.max(REQUEST_EPOCH).alias("last_epoch"),
            )
            .join(known_ids, requested_id == known_id, "left_anti")
            .join(known_ids, normalised_id == known_id, "left")
        )

    return union_all(
        find_unknown_entities(view, prefix) for view, prefix in _ID_PREFIXES.items()
    )


def leakage_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure data leakage per stored feature when each key's latest row replaces a point-in-time join."""
    ws = Workspace(spark, data_dir, work_dir)
    views = SKIP_V1.stored_views
    histories = {view: ws.offline.read(view) for view in views}
    point_in_time = join_views_as_of(_read_timestamped_labels(ws), views, histories.get)
    joined = join_current_views(
        point_in_time,
        views,
        lambda view: get_latest_rows(histories[view], view),
        "latest_",
    )

    def build_leakage_aggs(view: FeatureView, name: str) -> dict[str, Column]:
        expected = col(f"{view.name}.{name}")
        latest = col(f"latest_{view.name}.{name}")
        return {
            "feature": lit(name),
            "n_labels": count("*"),
            "n_future": count_if(
                col(f"latest_{view.name}.{EVENT_TIME}") > col(EVENT_TIME)
            ),
            "n_changed": count_if(~expected.eqNullSafe(latest)),
            "mean_abs_diff": avg(
                F.abs(expected.cast("double") - latest.cast("double"))
            ),
        }

    return summarise(
        joined,
        [
            build_leakage_aggs(view, name)
            for view in views
            for name in view.feature_names
        ],
    )


def _read_timestamped_labels(ws: Workspace) -> DataFrame:
    return (
        ws.read("plays")
        .select("user_id", "track_id", EVENT_TIME)
        .where(isnotnull(EVENT_TIME))
    )


def _read_history_timestamps(
    ws: Workspace, view: FeatureView, ttl: timedelta
) -> History:
    """Read only the keys and timestamps of a view's history."""
    columns = [*view.keys, EVENT_TIME]
    return History(
        view.name,
        ws.offline.read(view).select(*columns).where(present(*columns)),
        view.keys,
        ttl,
    )
