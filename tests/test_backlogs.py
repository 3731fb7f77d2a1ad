"""Tests for micro-batch size limits on backlogs and for Kafka starting offsets."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from backbeat.plans.catalog import jobs
from backbeat.plans.workspace import Workspace
from backbeat.sources.topic import KafkaTopic
from backbeat.streaming.runner import StreamOptions

WATERMARKED_INPUTS = {
    "sliding_counts_stream": ["play_messages"],
    "track_realtime_stream_job": ["play_messages"],
    "stream_user_stats": ["plays"],
    "stream_outcome_join": ["plays", "served_features"],
}


@pytest.mark.parametrize(
    "options",
    [
        StreamOptions(interval="1 minute", files_per_batch=1),
        StreamOptions(brokers="b", messages_per_batch=9),
    ],
)
def test_rejects_batch_limits_that_could_cause_late_rows(
    spark, awkward_dir, work_dir, options
):
    with pytest.raises(ValueError, match="rows become late"):
        Workspace(spark, awkward_dir, work_dir).timed_stream(
            "play_messages", options, "windows"
        )


def test_only_windowed_jobs_default_to_latest_offsets(
    spark, awkward_dir, work_dir, monkeypatch
):
    monkeypatch.setattr(KafkaTopic, "subscribe", KafkaTopic.source_options)
    ws = Workspace(spark, awkward_dir, work_dir)
    default_options = StreamOptions(brokers="b")
    earliest_options = StreamOptions(brokers="b", starting_offsets="earliest")
    assert ws.stream("play_messages", default_options)["startingOffsets"] == "earliest"
    assert (
        ws.timed_stream("play_messages", default_options, "windows")["startingOffsets"]
        == "latest"
    )
    assert (
        ws.timed_stream("play_messages", earliest_options, "windows")["startingOffsets"]
        == "earliest"
    )
