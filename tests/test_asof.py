"""Tests for the point-in-time join against a brute-force history lookup for each probe row."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, timestamp_seconds

from backbeat.functions.utc import HOUR, MICROSECOND
from backbeat.operators import skew
from backbeat.operators.asof import History, asof_join, validity_intervals
from tests.support import (
    assert_rows,
    at,
    frame,
    largest_task_share,
    physical_plan,
    collect_sorted_rows,
)

PROBE_SCHEMA = "key string, event_timestamp timestamp"
HISTORY_SCHEMA = f"{PROBE_SCHEMA}, first int, second int"
NOON = at("2024-01-01 12:00")


def make_key_timestamps(seed: int, count: int) -> list[tuple]:
    """Generate (key, timestamp) pairs around the epoch, with many ties, nulls and near-boundary values."""
    choice = random.Random(seed).choice
    hours = [-2000, -9, -8, -2, -1, 0, 1, 2, 6, 8, 10, 96, 98, 3000]
    timestamps = [
        at("1970-01-01") + hour * HOUR + offset * MICROSECOND
        for hour in hours
        for offset in (-1, 0, 1)
    ]
    return [
        (choice(["a", "a", "a", "A", "", "b", None]), choice([*timestamps, None]))
        for _ in range(count)
    ]


def make_history_rows(seed: int, count: int = 120) -> list[tuple]:
    choice = random.Random(-seed).choice
    return [
        (*pair, choice([None, 1, 2]), choice([None, 1, 2]))
        for pair in make_key_timestamps(seed, count)
    ]


def brute_force_asof_lookup(
    probe: tuple, history: list[tuple], ttl: timedelta | None, forward: bool = False
) -> dict | None:
    def is_candidate(row: tuple) -> bool:
        if None in (*probe, row[1]) or row[0] != probe[0]:
            return False
        age = row[1] - probe[1] if forward else probe[1] - row[1]
        return age >= timedelta() and (ttl is None or age <= ttl)

    best_match = (min if forward else max)(
        filter(is_candidate, history),
        key=lambda row: (row[1], row[2] or 0, row[3] or 0),
        default=None,
    )
    return best_match and dict(
        zip(("event_timestamp", "first", "second"), best_match[1:])
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_lookup(spark, either_path, forward):
    probes = make_key_timestamps(0, 300)
    ttls = {"exact": timedelta(), "short": 2 * HOUR, "endless": None}
    rows = {name: make_history_rows(seed) for seed, name in enumerate(ttls, start=1)}
    histories = [
        History(name, frame(spark, rows[name], HISTORY_SCHEMA), ["key"], ttl)
        for name, ttl in ttls.items()
    ]
    for subset in (histories, histories[1:2]):
        expected = [
            (
                *p,
                *[
                    brute_force_asof_lookup(p, rows[h.name], h.ttl, forward)
                    for h in subset
                ],
            )
            for p in probes
        ]
        assert_rows(
            asof_join(frame(spark, probes, PROBE_SCHEMA), subset, forward=forward),
            expected,
        )


def test_ttl_bounds_are_inclusive_and_nulls_are_not_forward_filled(spark):
    history_df = frame(
        spark, [("a", NOON - HOUR, 1, 1), ("a", NOON, 2, None)], HISTORY_SCHEMA
    )
    expected = [
        ("a", NOON - MICROSECOND, 1, 1),
        ("a", NOON, 2, None),
        ("a", NOON + 2 * HOUR, 2, None),
        ("a", NOON + 2 * HOUR + MICROSECOND, None, None),
    ]
    joined = asof_join(
        frame(spark, expected, PROBE_SCHEMA),
        [History("row", history_df, ["key"], 2 * HOUR)],
    )
    assert_rows(
        joined.select("key", "event_timestamp", "row.first", "row.second"), expected
    )


def test_histories_with_same_join_keys_share_one_shuffle(spark):
    history_df = frame(spark, make_history_rows(1), HISTORY_SCHEMA)
    histories = [
        History("hourly", history_df, ["key"], HOUR),
        History("daily", history_df, ["key"], 24 * HOUR),
    ]
    assert (
        physical_plan(
            asof_join(frame(spark, make_key_timestamps(0, 9), PROBE_SCHEMA), histories)
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("key", ["hot", None])
def test_duplicate_probes_are_distributed_across_partitions(
    spark, configure, monkeypatch, key
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1000)
    duplicates_df = spark.range(0, 64_000, numPartitions=32).select(
        lit(key).cast("string").alias("key"),
        timestamp_seconds(col("id") * 0).alias("event_timestamp"),
    )
    history = History("row", duplicates_df.withColumn("value", lit(7)), ["key"], HOUR)
    joined = asof_join(duplicates_df, [history])
    assert largest_task_share(joined) < 1 / 3
    assert_rows(joined.groupBy("row.value").count(), [(key and 7, 64_000)])


def test_salted_probes_are_returned_exactly_once_after_shuffle_output_loss(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 500)
    events_df = spark.range(0, 20_000, numPartitions=5).selectExpr(
        "'hot' AS user",
        "'hot' AS track",
        "timestamp_seconds(id % 3) AS event_timestamp",
        "id",
    )
    histories = [
        History(f"of_{key}", events_df[key, "event_timestamp"], [key], HOUR)
        for key in ("user", "track")
    ]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    seen_ids = []
    # Partitions are fetched one at a time, so later ones read recomputed shuffle output.
    for row in asof_join(events_df, histories).toLocalIterator():
        seen_ids.append(row.id)
        assert (
            row.of_user.event_timestamp
            == row.of_track.event_timestamp
            == row.event_timestamp
        )
        if len(seen_ids) % 4000 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(seen_ids) == list(range(20_000))


def test_high_frequency_history_is_distributed_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "MAX_POSITIONS_PER_CELL", skew.ROWS_PER_SLICE)
    events_df = spark.range(120_000).select(
        lit("hot").alias("key"), timestamp_millis("id").alias("event_timestamp"), "id"
    )
    history = History(
        "row", events_df.where("id % 2 = 0 AND id <= 100000"), ["key"], HOUR
    )
    joined = asof_join(events_df, [history])
    assert largest_task_share(joined) < 1 / 4
    assert joined.where("row.id = least(id - id % 2, 100000)").count() == 120_000


def test_narrow_time_buckets_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(skew.HotCells, "too_dense", True)
    probes = make_key_timestamps(0, 300)
    rows = make_history_rows(1)
    history = History("row", frame(spark, rows, HISTORY_SCHEMA), ["key"], 2 * HOUR)
    expected = [
        (*probe, brute_force_asof_lookup(probe, rows, history.ttl)) for probe in probes
    ]
    assert_rows(asof_join(frame(spark, probes, PROBE_SCHEMA), [history]), expected)


def test_validity_intervals_match_asof_lookup(spark):
    rows = make_history_rows(1)
    intervals = collect_sorted_rows(
        validity_intervals(frame(spark, rows, HISTORY_SCHEMA), ["key"], 2 * HOUR)
    )
    for key, timestamp in make_key_timestamps(0, 300):
        active_rows = [
            (start, *values)
            for interval_key, start, end, *values in intervals
            if timestamp and interval_key == key and start <= timestamp < end
        ]
        match = brute_force_asof_lookup((key, timestamp), rows, 2 * HOUR)
        assert active_rows == ([tuple(match.values())] if match else [])
