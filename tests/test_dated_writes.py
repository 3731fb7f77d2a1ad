"""Tests for date-partitioned writes of rows that are already grouped by date."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa

from backbeat.sources.tables import DatedTable


def test_write_starts_before_input_is_exhausted(spark, work_dir):
    def generate_batches(batches):
        def make_batch(n_rows: int, was_writing: bool) -> pa.RecordBatch:
            timestamps = pa.array(np.arange(n_rows) * 10**6, pa.timestamp("us", "UTC"))
            return pa.record_batch(
                {
                    "event_timestamp": timestamps,
                    "was_writing": np.full(n_rows, was_writing),
                }
            )

        list(batches)
        yield from [make_batch(100_000, False)] * 3
        deadline = time.monotonic() + 20
        while (
            not any(Path(work_dir).rglob("*.parquet")) and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield make_batch(1, any(Path(work_dir).rglob("*.parquet")))

    schema = "event_timestamp timestamp, was_writing boolean"
    df = spark.range(0, 1, numPartitions=1).mapInArrow(generate_batches, schema)
    table = DatedTable(spark, work_dir, df.schema, rebalance=False)
    table.replace(df)
    assert dict(table.read().groupBy("was_writing").count().collect()) == {
        False: 300_000,
        True: 1,
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
