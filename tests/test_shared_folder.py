"""Integration tests for dependent jobs that share a work directory."""

import pytest
from backbeat.plans.flows import daily_refresh_job
from backbeat.plans.live.features import stream_user_stats
from backbeat.plans.monitoring.skew import feature_skew_report
from backbeat.plans.offline.backfills import (
    backfill_late_plays,
    backfill_sliding_counts,
)
from backbeat.plans.service import TRACK_REALTIME, USER_STATS
from backbeat.plans.serving.scoring import score_requests_job
from backbeat.plans.workspace import Workspace
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def ws(spark, configure, awkward_dir, work_dir) -> Workspace:
    configure("spark.sql.shuffle.partitions", "2")
    return Workspace(spark, awkward_dir, work_dir)


def run(job, ws: Workspace, **options):
    return job(ws.spark, ws.data_dir, ws.work_dir, **options)


def test_streamed_snapshots_are_upserted_into_offline_store(ws):
    existing_rows = collect_sorted_rows(ws.offline.read(USER_STATS))
    emitted_rows = collect_sorted_rows(run(stream_user_stats, ws))
    keys = {row[:2] for row in emitted_rows}
    assert len(keys) == len(emitted_rows)
    assert_rows(
        ws.offline.read(USER_STATS),
        emitted_rows + [row for row in existing_rows if row[:2] not in keys],
    )


def test_late_play_backfill_rejects_sliding_window_table(ws):
    n_windows = run(backfill_sliding_counts, ws).count()
    with pytest.raises(ValueError, match="sliding windows"):
        run(backfill_late_plays, ws)
    assert ws.offline.read(TRACK_REALTIME).count() == n_windows


def test_served_returns_union_of_input_and_logged_predictions(ws):
    input_rows = collect_sorted_rows(ws.served())
    logged_df = ws.served_log().append(ws.read("served_features").limit(5))
    assert_rows(ws.served(), input_rows + collect_sorted_rows(logged_df))


def test_skew_report_includes_requests_served_from_archived_plays(ws):
    run(daily_refresh_job, ws)
    n_input = ws.read("served_features").count()
    n_served = run(score_requests_job, ws).count()
    assert n_served > 0
    assert_rows(
        run(feature_skew_report, ws).select("n_rows").distinct(),
        [(n_input + n_served,)],
    )
