"""Tests for batch job idempotency and quarantining of invalid records."""

import pytest
from backbeat.plans.catalog import jobs
from backbeat.plans.features import track_hourly
from backbeat.plans.ingest.history import validate_plays
from backbeat.plans.ingest.server_log import parse_served_log
from backbeat.plans.offline.backfills import backfill_late_plays
from backbeat.plans.service import TRACK_REALTIME
from backbeat.plans.workspace import Workspace
from backbeat.sources.plays import PLAY_SCHEMA
from backbeat.sources.served import unpack_served
from backbeat.sources.tables import Table
from tests.support import assert_rows, collect_sorted_rows


def test_late_play_backfill_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, work_dir
):
    backfill_late_plays(spark, awkward_dir, work_dir)
    assert backfill_late_plays(spark, awkward_dir, work_dir).isEmpty()

    ws = Workspace(spark, awkward_dir, work_dir)
    new_plays = (
        ws.live_plays()
        .join(ws.read("plays"), "event_id", "anti")
        .select(*PLAY_SCHEMA.names)
    )
    assert_rows(
        ws.offline.read(TRACK_REALTIME),
        collect_sorted_rows(track_hourly(ws.read("plays").union(new_plays))),
    )


def test_each_log_line_is_imported_or_quarantined_once(spark, awkward_dir, work_dir):
    for _ in range(2):
        records = parse_served_log(spark, awkward_dir, work_dir)
    ws = Workspace(spark, awkward_dir, work_dir)
    assert_rows(
        unpack_served(ws.served_log().read()),
        collect_sorted_rows(records.drop("line_id")),
    )
    quarantined_lines = spark.read.parquet(ws.path("quarantine/log_lines")).select(
        "line_id"
    )
    request_lines = (
        ws.read("server_log").where("contains(line, 'request_id=')").select("line_id")
    )
    assert_rows(
        records.select("line_id").union(quarantined_lines),
        collect_sorted_rows(request_lines),
    )


def test_union_of_valid_and_quarantined_plays_equals_input(
    spark, awkward_dir, work_dir
):
    validate_plays(spark, awkward_dir, work_dir)
    ws = Workspace(spark, awkward_dir, work_dir)
    valid_df, invalid_df = (
        Table(spark, ws.path(name), PLAY_SCHEMA).read()
        for name in ("history/clean", "quarantine/plays")
    )
    assert_rows(valid_df.union(invalid_df), collect_sorted_rows(ws.read("plays")))
