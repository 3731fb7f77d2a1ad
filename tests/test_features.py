"""Tests for the skip model's features, using seven plays with hand-computed expected values."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from backbeat import SchemaError
from backbeat.operators.on_demand import apply_on_demand
from backbeat.operators.retrieval import (
    get_historical_features,
    get_latest_rows,
    get_online_features,
)
from backbeat.plans.features import (
    VIEW_BUILDERS,
    build_labels,
    track_hourly,
    track_stats,
    user_stats,
)
from backbeat.plans.service import REQUEST_FEATURES, SKIP_V1
from backbeat.session import stage
from backbeat.sources.plays import PLAY_SCHEMA
from backbeat.sources.served import REQUEST_SCHEMA, request_time
from tests.support import assert_rows, at, frame, collect_sorted_rows

SEVEN_PLAYS = [
    ("e1", "u1", "t1", "jazz", at("2024-01-01 00:00:00"), 10_000, 200_000, True, "ios"),
    (
        "e2",
        "u1",
        "t1",
        "jazz",
        at("2024-01-01 00:59:59"),
        100_000,
        200_000,
        False,
        "ios",
    ),
    (
        "e3",
        "u2",
        "t2",
        "techno",
        at("2024-01-01 01:00:00"),
        20_000,
        200_000,
        True,
        "ios",
    ),
    ("e4", "u1", "t1", "pop", at("2024-01-06 12:30:00"), 40_000, 200_000, False, "ios"),
    ("e5", "u1", "t1", "pop", at("2024-01-07 23:59:59"), 10_000, 200_000, True, "ios"),
    ("e6", "u1", "t1", "pop", at("2024-01-08 00:00:00"), 70_000, 200_000, False, "ios"),
    (
        "e7",
        "u2",
        "t2",
        "techno",
        at("2024-01-09 10:00:00"),
        50_000,
        200_000,
        False,
        "ios",
    ),
]


@pytest.fixture(scope="module")
def plays(spark):
    return frame(spark, SEVEN_PLAYS, PLAY_SCHEMA)


@pytest.fixture(scope="module")
def histories(plays):
    return {
        view: stage(VIEW_BUILDERS[view.name](plays)) for view in SKIP_V1.stored_views
    }


def test_user_snapshots(plays):
    expected = [
        ("u1", at("2024-01-08"), 1 / 2, 4, 40_000),
        ("u1", at("2024-01-09"), 1 / 3, 3, 40_000),
        ("u2", at("2024-01-08"), 1, 1, 20_000),
    ]
    assert_rows(user_stats(plays), expected)


def test_no_user_snapshots_in_first_week(plays):
    assert user_stats(plays.where("event_id < 'e6'")).isEmpty()


def test_played_ms_sum_does_not_overflow(plays):
    max_duration_plays = plays.withColumn("played_ms", lit(2**63 - 1))
    assert_rows(
        user_stats(max_duration_plays).select("user_avg_play_ms"), [(2.0**63,)] * 3
    )


def test_track_snapshots(plays):
    expected = [
        *[("t1", at(f"2024-01-0{day}"), 2, 1 / 2, 3) for day in range(2, 7)],
        ("t1", at("2024-01-07"), 3, 1 / 3, 3),
        ("t1", at("2024-01-08"), 4, 2 / 4, 3),
        ("t1", at("2024-01-09"), 5, 2 / 5, 4),
        *[("t2", at(f"2024-01-0{day}"), 1, 1, -1) for day in range(2, 10)],
    ]
    assert_rows(track_stats(plays).drop("tempo"), expected)


def test_track_hourly_counts(plays):
    expected = [
        ("t1", at("2024-01-01 01:00"), 2, 1),
        ("t1", at("2024-01-06 13:00"), 1, 0),
        ("t1", at("2024-01-08 00:00"), 1, 1),
        ("t1", at("2024-01-08 01:00"), 1, 0),
        ("t2", at("2024-01-01 02:00"), 1, 1),
        ("t2", at("2024-01-09 11:00"), 1, 0),
    ]
    assert_rows(track_hourly(plays), expected)


def test_point_in_time_join_prevents_label_leakage(plays, histories):
    examples = get_historical_features(build_labels(plays), SKIP_V1, histories.get)
    count_cols = ["user_plays_7d", "track_lifetime_plays", "track_plays_last_1h"]
    expected = [
        *[(event_id, None, None, None, False) for event_id in ("e1", "e2", "e3")],
        ("e4", None, 2, None, True),
        ("e5", None, 3, None, True),
        ("e6", 4, 4, 1, False),
        ("e7", 1, 1, None, False),
    ]
    assert_rows(examples.select("event_id", *count_cols, "is_weekend"), expected)


def test_rejects_labels_with_missing_join_key_or_feature_name_collision(
    plays, histories
):
    with pytest.raises(SchemaError, match="missing track_id"):
        get_historical_features(
            build_labels(plays).drop("track_id"), SKIP_V1, histories.get
        )
    with pytest.raises(SchemaError, match="already have the columns genre"):
        get_historical_features(plays, SKIP_V1, histories.get)


def test_online_features_with_ttls_match_historical_features(spark, histories):
    times = [
        "2024-01-09 13:00:00",
        "2024-01-09 13:00:01",
        "2024-01-10 00:00:01",
        "2024-01-11 00:00:01",
    ]
    keys = [("u1", "t1"), ("u2", "t2"), ("u9", None)]
    requests = frame(
        spark,
        [("r", *key, int(at(t).timestamp())) for t in times for key in keys],
        REQUEST_SCHEMA,
    )
    historical_df = get_historical_features(
        requests, SKIP_V1, histories.get, request_time()
    )
    online_df = get_online_features(
        requests, SKIP_V1, lambda v: get_latest_rows(histories[v], v), request_time()
    )
    assert_rows(
        online_df.select(*historical_df.columns), collect_sorted_rows(historical_df)
    )
    assert {row.user_stats_status for row in online_df.collect()} == {
        "present",
        "expired",
        "not_found",
    }


def test_on_demand_view_supports_pandas_transform(spark):
    def compute_time_features(inputs: pd.DataFrame) -> pd.DataFrame:
        days, seconds = divmod(inputs["request_ts_epoch"].astype("Int64"), 86_400)
        return pd.DataFrame(
            {"is_weekend": (days + 3) % 7 > 4, "hour_of_day": seconds // 3600}
        )

    requests = frame(
        spark, [(1718409599,), (1718409600,), (-1,), (None,)], "request_ts_epoch long"
    )
    result = apply_on_demand(
        requests,
        replace(REQUEST_FEATURES, transform=compute_time_features, uses_pandas=True),
    )
    assert_rows(
        result, collect_sorted_rows(apply_on_demand(requests, REQUEST_FEATURES))
    )


def test_on_demand_view_enforces_declared_schema(spark):
    requests = frame(spark, [(0,)], "request_ts_epoch long")
    with pytest.raises(SchemaError, match="missing request_ts_epoch"):
        apply_on_demand(requests.toDF("time"), REQUEST_FEATURES)
    with pytest.raises(SchemaError, match="missing is_weekend; mistyped hour_of_day"):
        apply_on_demand(
            requests,
            replace(REQUEST_FEATURES, transform=lambda epoch: {"hour_of_day": epoch}),
        )
    identity_view = replace(
        REQUEST_FEATURES, transform=lambda inputs: inputs, uses_pandas=True
    )
    with pytest.raises(PythonException, match="request_features gave"):
        apply_on_demand(requests, identity_view).collect()
