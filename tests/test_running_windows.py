"""What a stream of sliding windows keeps between its deliveries, and how those are read."""

import random
from collections import defaultdict
from pathlib import Path

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from backbeat.functions.utc import HOUR, MINUTE, SECOND
from backbeat.streaming.operators import WATERMARK_DELAY, aggregate_closed_windows
from backbeat.streaming.replay import Replay
from backbeat.streaming.runner import run_queries
from tests.support import add_file, arrow_table, assert_rows, at


def test_sliding_windows_are_exact_without_per_window_state_rows(spark, tmp_path):
    rng = random.Random(1)
    start = at("1969-12-31 23:00")
    keys = ["a", "a\0b", "a\0c", ""]
    schema = StructType.fromDDL("key string, event_timestamp timestamp, amount long")
    watermark, amounts_by_window = start - 100 * HOUR, defaultdict(list)
    for hour in range(3):
        max_event_time = start + hour * HOUR + WATERMARK_DELAY
        event_times = [
            max_event_time - rng.randrange(3 * 3600) * SECOND for _ in range(20)
        ]
        events = [
            (rng.choice(keys), event_time, rng.choice([None, 0, -3, 2**55 + 1]))
            for event_time in event_times
        ]
        events.append((f"only in hour {hour}", max_event_time, None))
        for key, event_time, amount in events:
            for window_end in (
                event_time.replace(second=0) + offset * MINUTE
                for offset in range(1, 61)
            ):
                if window_end > watermark:
                    amounts_by_window[key, window_end].append(amount)
        watermark = max_event_time - WATERMARK_DELAY
        add_file(tmp_path, "events", arrow_table(events, schema))
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/events.parquet")
        windows = aggregate_closed_windows(
            stream, ["key"], {"total": col("amount")}, HOUR, MINUTE
        )
        with run_queries(f"{tmp_path}/checkpoints") as queries:
            query = queries.append_files("windows", windows, f"{tmp_path}/windows")

    expected = [
        (
            key,
            len(amounts),
            None if set(amounts) == {None} else sum(filter(None, amounts)),
            window_end,
        )
        for (key, window_end), amounts in amounts_by_window.items()
        if window_end <= watermark
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/windows"), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal <= len(keys) + 1


def test_large_replay_batch_is_split_into_files_for_parallel_reads(spark, work_dir):
    df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "timestamp_seconds(id % 60) AS arrival"
    )
    Replay(df, work_dir, "arrival", HOUR).deliver()
    files = list(Path(work_dir, "inbox").rglob("*.parquet"))
    assert len(files) >= min(spark.sparkContext.defaultParallelism, 8)
    assert spark.read.parquet(*map(str, files)).count() == 40_000
