"""Tests that approximate aggregations stay within their error bounds and hash sampling is exact."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from backbeat.functions.utc import DAY
from backbeat.operators.calendar import Calendar
from backbeat.operators.sampling import sample_by_hash
from backbeat.operators.sketches import sliding_distinct
from backbeat.plans.catalog import load_sql
from backbeat.plans.monitoring.tables import approx_feature_quantiles
from backbeat.plans.offline.candidates import approx_track_listeners
from backbeat.plans.service import SKIP_V1
from tests.support import assert_rows, frame, run_sql, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_listener_estimates_are_within_tolerance_and_play_counts_exact(spark, data_dir):
    estimated = collect_sorted_rows(approx_track_listeners(spark, data_dir))
    exact = collect_sorted_rows(run_sql(load_sql("exact_track_listeners"), data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - expected[3]) <= max(1, 0.05 * expected[3])
        for row, expected in zip(estimated, exact)
    )


@pytest.mark.parametrize("n_users", [1_400, 5_000, 200_000])
def test_distinct_estimate_is_independent_of_order_and_duplicates(spark, n_users):
    def estimate_distinct(df, user_col):
        event_time = timestamp_seconds(user_col % 7 * 86_400).alias("event_timestamp")
        events = df.select(
            lit("t").alias("track"), user_col.cast("string").alias("user"), event_time
        )
        return (
            sliding_distinct(events, ["track"], "user", 7 * DAY, Calendar(7, 7))
            .first()
            .n_distinct
        )

    baseline = estimate_distinct(spark.range(0, n_users, numPartitions=1), col("id"))
    assert baseline == pytest.approx(n_users, rel=0.03)
    assert (
        estimate_distinct(
            spark.range(3 * n_users, 0, -1, numPartitions=5), col("id") % n_users
        )
        == baseline
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sorted_values = {}
    for view in SKIP_V1.stored_views:
        pdf = run_sql(f"FROM offline_{view.name}", data_dir).to_pandas()
        for date, group in pdf.groupby(
            pdf.event_timestamp.values.astype("datetime64[D]")
        ):
            sorted_values |= {
                (name, date.date()): np.sort(group[name].dropna())
                for name in view.feature_names
            }

    result = collect_sorted_rows(approx_feature_quantiles(spark, data_dir))
    assert len(result) == 5 * sum(len(group) > 0 for group in sorted_values.values())
    for feature, date, percentile, count, value in result:
        group = sorted_values[feature, date]
        ranks = np.flatnonzero(group == value) + 1
        assert (
            count == len(group)
            and abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1
        )


def test_hash_sample_is_exact_with_heavily_duplicated_key(spark):
    ids = [f"e{i}" for i in range(200)]
    df = frame(spark, zip(ids + ["e0"] * 20_000), "id string")
    sorted_by_hash = sorted(
        ids, key=lambda text: hashlib.md5(text.encode()).hexdigest()
    )
    assert_rows(sample_by_hash(df, "id", 10), zip(sorted_by_hash[:10]))
