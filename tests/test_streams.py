"""Tests for streaming jobs: restarts, failure recovery and late events."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backbeat.functions.utc import HOUR
from backbeat.plans.catalog import jobs
from backbeat.plans.live.features import (
    sliding_counts_stream,
    track_realtime_stream_job,
)
from backbeat.plans.live.ingest import archive_play_stream, stream_dedupe_plays
from backbeat.plans.live.serving import live_serving_loop, score_request_stream
from backbeat.plans.service import TRACK_REALTIME
from backbeat.plans.workspace import ARCHIVE_PATH, INPUT_SCHEMAS, Workspace
from backbeat.session import CLUSTER_DEFAULTS
from backbeat.sources.files import Folder
from backbeat.sources.online import OnlineStore
from backbeat.sources.plays import read_plays
from backbeat.sources.topic import ARRIVAL_ORDER, MESSAGE_SCHEMA
from backbeat.streaming.enrich import ViewCache
from backbeat.streaming.operators import interval_join
from backbeat.streaming.runner import QueryGroup, StreamOptions, run_queries
from tests.support import (
    add_file,
    arrow_table,
    assert_rows,
    at,
    frame,
    make_play_message,
)

TOPIC = {"play_messages": ARRIVAL_ORDER}
# Streaming inputs for each job, with an arrival order that leaves the job's result unchanged.
STREAMED_INPUTS = {
    "archive_play_stream": TOPIC,
    "stream_dedupe_plays": TOPIC,
    "stream_track_lifetime": TOPIC,
    "stream_training_rows": TOPIC,
    "push_features_online": {"feature_pushes": ["track_plays_last_1h"]},
    "score_request_stream": {"predict_requests": ["request_id"]},
    "stream_skew_monitor": {"served_features": ["p_skip"]},
    "stream_user_stats": {"plays": ["event_timestamp"]},
    "stream_outcome_join": {
        "plays": ["event_timestamp"],
        "served_features": ["request_ts_epoch"],
    },
}
WRITTEN_BY_FILE_SINK = {"stream_outcome_join"}


@pytest.fixture
def data_dir(tmp_path: Path) -> Path:
    return tmp_path / "data"


def copy_inputs(source: str, target: Path, without: list[str]) -> None:
    shutil.copytree(
        source,
        target,
        ignore=shutil.ignore_patterns(*[f"{name}.parquet" for name in without]),
    )


def deliver(data_dir: Path, input_name: str, rows: list[tuple]) -> None:
    add_file(data_dir, input_name, arrow_table(rows, INPUT_SCHEMAS[input_name]))


def crash_after_each_write(patch: pytest.MonkeyPatch) -> None:
    """Inject a failure after each micro-batch is written but before it is committed to the checkpoint."""
    original_each_batch = QueryGroup.each_batch

    def failing_each_batch(self, name, stream_df, handler, **options):
        def handle_then_fail(batch_df, batch):
            handler(batch_df, batch)
            raise RuntimeError("power cut")

        return original_each_batch(self, name, stream_df, handle_then_fail, **options)

    patch.setattr(QueryGroup, "each_batch", failing_each_batch)


def test_late_play_counts_only_in_open_windows(spark, configure, data_dir, work_dir):
    for name, value in CLUSTER_DEFAULTS.items():
        configure(name, value)
    batches = [
        [("a", "10:00:10"), ("b", "10:05:30")],
        [("a", "10:00:20"), ("a", "08:00:00"), ("z", "13:00:00")],
    ]
    window_counts = []
    for plays in batches:
        deliver(
            data_dir,
            "play_messages",
            [make_play_message(0, key, f"2024-01-01 {t}") for key, t in plays],
        )
        windows_df = sliding_counts_stream(spark, data_dir, work_dir)
        window_counts.append(windows_df.count())

    def make_rows(
        track_id: str, first_minute: int, last_minute: int, plays: int
    ) -> list[tuple]:
        return [
            (track_id, at("2024-01-01 10:00") + n * HOUR / 60, plays, 0)
            for n in range(first_minute, last_minute + 1)
        ]

    assert window_counts == [5, 120]
    assert_rows(
        windows_df,
        make_rows("a", 1, 5, plays=1)
        + make_rows("a", 6, 60, plays=2)
        + make_rows("b", 6, 65, 1),
    )


def test_old_backlog_plays_are_not_dropped_as_late(spark, data_dir, work_dir):
    times = {"unset": "0001-01-01", "old": "1969-07-01", "new": "2024-01-01"}
    deliver(
        data_dir,
        "play_messages",
        [make_play_message(0, track_id, time) for track_id, time in times.items()],
    )
    expected = [
        (track_id, at(times[track_id]) + HOUR, 1, 0) for track_id in ("unset", "old")
    ]
    assert_rows(track_realtime_stream_job(spark, data_dir, work_dir), expected)


def test_failed_push_fails_batch_and_is_retried_on_restart(
    spark, data_dir, work_dir, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("store is down")

    malformed_message = (0, 3, at("2024-01-01 10:02"), "a", "{")
    plays = [
        make_play_message(1, "a", "2024-01-01 10:00", skipped=True),
        make_play_message(2, "b", "2024-01-01 10:03"),
    ]
    deliver(data_dir, "play_messages", [*plays, malformed_message])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="store is down"
    ):
        patch.setattr(OnlineStore, "upsert", failing_upsert)
        track_realtime_stream_job(spark, data_dir, work_dir)
    assert not spark.streams.active

    assert_rows(
        track_realtime_stream_job(spark, data_dir, work_dir),
        [("a", at("2024-01-01 10:02"), 1, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{work_dir}/quarantine/track_realtime"),
        [(0, 3, "{", "bad_json")],
    )


def test_archive_writes_small_uncompressed_files_readable_by_batch_jobs(
    spark, data_dir, work_dir
):
    deliver(
        data_dir,
        "play_messages",
        [make_play_message(n, "a", "2024-01-01 23:59") for n in range(10_001)],
    )
    archive_play_stream(spark, data_dir, work_dir)
    partition_dir = Path(work_dir, ARCHIVE_PATH, "dt=2024-01-01/hr=23")
    file_metadata = [
        pq.read_metadata(path) for path in partition_dir.rglob("*.parquet")
    ]
    assert sorted(metadata.num_rows for metadata in file_metadata) == [1, 10_000]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"UNCOMPRESSED"}
    assert read_plays(spark, f"{work_dir}/{ARCHIVE_PATH}").count() == 10_001


def test_partially_archived_batch_recovers_without_duplicates(
    spark, data_dir, work_dir, monkeypatch
):
    def move_first_partition_only(self, subfolder, new_name, original_move=Folder.move):
        if "hr=11" in new_name:
            raise OSError("store is down")
        return original_move(self, subfolder, new_name)

    plays = [make_play_message(hour, "a", f"2024-01-01 {hour}:00") for hour in (10, 11)]
    deliver(
        data_dir, "play_messages", [*plays, (0, 12, at("2024-01-01 12:00"), "a", "{")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="store is down"
    ):
        patch.setattr(Folder, "move", move_first_partition_only)
        archive_play_stream(spark, data_dir, work_dir)
    assert_rows(
        archive_play_stream(spark, data_dir, work_dir).select("hr"), [(10,), (11,)]
    )
    assert_rows(
        spark.read.parquet(f"{work_dir}/quarantine/archive").drop("batch"),
        [(0, 12, "{", "bad_json")],
    )


def test_deduplication_state_stores_only_event_ids(spark, data_dir, work_dir):
    ids = enumerate(["e", "e", None, None])
    deliver(
        data_dir,
        "play_messages",
        [make_play_message(n, "a", "2024-01-01", event_id=id_) for n, id_ in ids],
    )
    assert_rows(
        stream_dedupe_plays(spark, data_dir, work_dir).select("topic_offset"),
        [(0,), (2,), (3,)],
    )
    state_df = spark.read.load(f"{work_dir}/checkpoints/dedupe/ids", "statestore")
    assert_rows(state_df.select("key.*"), [("e",)])
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"void"}


def request(request_id: str, timestamp: str, user: str | None = "u_0") -> tuple:
    return request_id, user, "t_new", int(at(timestamp).timestamp())


def test_each_request_batch_reads_latest_online_features(
    spark, awkward_dir, data_dir, work_dir
):
    copy_inputs(awkward_dir, data_dir, without=["predict_requests"])
    ws = Workspace(spark, data_dir, work_dir)
    first_batch = [
        request("before", "2024-07-01"),
        request("bad", "2024-07-01", user=None),
    ]
    deliver(data_dir, "predict_requests", first_batch)
    score_request_stream(spark, data_dir, work_dir)
    ws.online.upsert(
        TRACK_REALTIME,
        frame(spark, [("t_new", at("2024-07-01"), 5, 4)], TRACK_REALTIME.schema),
    )
    deliver(data_dir, "predict_requests", [request("after", "2024-07-01")])
    score_request_stream(spark, data_dir, work_dir)

    served_df = (
        ws.served_log().read().select("request_id", "features.track_plays_last_1h")
    )
    assert_rows(served_df, [("before", None), ("after", 5)])
    quarantined_df = spark.read.parquet(ws.path("quarantine/requests"))
    assert_rows(quarantined_df.select("request_id", "reason"), [("bad", "no_user")])


def test_live_serving_loop_serves_window_as_soon_as_it_closes(
    spark, awkward_dir, data_dir, work_dir, monkeypatch
):
    def add_files_while_running(queries: QueryGroup) -> None:
        def deliver_and_process(input_name: str, rows: list[tuple]) -> None:
            deliver(data_dir, input_name, rows)
            for query in queries.started:
                # The first call may return at the end of a trigger that started before the file was written.
                query.processAllAvailable()
                query.processAllAvailable()

        deliver_and_process("predict_requests", [request("before", "2024-07-01 10:05")])
        plays = [("t_new", "10:10"), ("t_new", "10:20"), ("t_new", "10:21:40")]
        deliver_and_process(
            "play_messages",
            [make_play_message(1, key, f"2024-07-01 {time}") for key, time in plays],
        )
        deliver_and_process("predict_requests", [request("after", "2024-07-01 10:22")])

    copy_inputs(awkward_dir, data_dir, without=["predict_requests", "play_messages"])
    for input_name in ("predict_requests", "play_messages"):
        (data_dir / f"{input_name}.parquet").mkdir()
    monkeypatch.setattr(QueryGroup, "wait", add_files_while_running)
    served_df = live_serving_loop(
        spark, data_dir, work_dir, stream=StreamOptions(interval="100 milliseconds")
    )
    counts_df = served_df.where("p_skip BETWEEN 0 AND 1").select(
        "request_id", "track_plays_last_1h"
    )
    assert_rows(counts_df, [("before", None), ("after", 2)])


def test_view_is_cached_only_while_unchanged(spark, work_dir):
    store = OnlineStore(spark, work_dir)
    view_cache = ViewCache(store)
    rows = [("a", at("2024-07-01"), 1, 0), ("b", at("2024-07-01"), 2, 0)]
    store.upsert(TRACK_REALTIME, frame(spark, rows[:1], TRACK_REALTIME.schema))
    assert not view_cache.read(TRACK_REALTIME).is_cached
    unchanged_df = view_cache.read(TRACK_REALTIME)
    assert unchanged_df.is_cached
    store.upsert(TRACK_REALTIME, frame(spark, rows[1:], TRACK_REALTIME.schema))
    assert_rows(view_cache.read(TRACK_REALTIME), rows)
    assert not unchanged_df.is_cached


def test_interval_join_evicts_expired_state(spark, data_dir, work_dir):
    deliver(
        data_dir,
        "play_messages",
        [make_play_message(0, "a", f"{year}-01-01") for year in range(1960, 1980)],
    )
    messages_df = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
        str(data_dir / "play_messages.parquet")
    )
    requests_df, plays_df = (
        messages_df.selectExpr("message_key", f"appended_at AS {t}")
        for t in ("asked", "played")
    )
    joined_df = interval_join(
        requests_df, plays_df, ["message_key"], "asked", "played", HOUR
    )
    with run_queries(f"{work_dir}/checkpoints") as queries:
        query = queries.append_files("pairs", joined_df, f"{work_dir}/pairs")
    assert spark.read.parquet(f"{work_dir}/pairs").count() == 20
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
