"""Offline store exports for downstream systems."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backbeat.operators.asof import validity_intervals
from backbeat.plans.service import SKIP_V1, TRACK_STATS, USER_STATS
from backbeat.plans.workspace import Workspace


def read_feature_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    view: str = USER_STATS.name,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a view's declared columns from the offline store, optionally between ``start`` and ``end``."""
    return Workspace(spark, data_dir, work_dir).offline.read(
        SKIP_V1.stored_view(view), start, end
    )


def feature_validity_intervals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    view: str = TRACK_STATS.name,
) -> DataFrame:
    """Return a view's history as non-overlapping ``[valid_from, valid_to)`` intervals.

    A range join on these intervals is equivalent to the point-in-time join, including TTL expiry.
    """
    feature_view = SKIP_V1.stored_view(view)
    history = Workspace(spark, data_dir, work_dir).offline.read(feature_view)
    return validity_intervals(history, feature_view.keys, feature_view.ttl)
