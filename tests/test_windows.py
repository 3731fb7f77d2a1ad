"""Tests for windowed and cumulative sums, checked against a brute-force reference implementation."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from backbeat.functions.utc import DAY, EPOCH, HOUR, MICROSECOND, MINUTE
from backbeat.operators.calendar import Calendar, snapshot_join
from backbeat.operators.windows import (
    COUNT,
    MODE,
    cumulative_sums,
    sliding_sums,
    tumbling_sums,
)
from tests.support import assert_rows, at, frame

SCHEMA = "key string, event_timestamp timestamp, amount long, tag string"
KEYS = ["a", "a", "b", "", None]
LIFETIME_WINDOW = timedelta(days=1000)


def make_events(seed: int, count: int = 150) -> list[tuple]:
    """Generate random events at and near minute, hour and day boundaries, before and after the epoch."""
    choice = random.Random(seed).choice
    timestamps = [
        EPOCH + day * DAY + minute * MINUTE + offset_micros * MICROSECOND
        for day in (-3, 0, 1, 4)
        for minute in (-60, -1, 0, 30, 60)
        for offset_micros in (-1, 0)
    ]
    return [
        (
            choice(KEYS),
            choice([*timestamps, None]),
            choice([-5, 0, 3, 2**40]),
            choice(["x", "y", "Z", None]),
        )
        for _ in range(count)
    ]


EVENTS = make_events(seed=1) + [("rare", EPOCH, 1, None)]


def events_in_window(key: str | None, end: datetime, size: timedelta) -> list[tuple]:
    return [
        event
        for event in EVENTS
        if event[0] == key and event[1] and end - size <= event[1] < end
    ]


def windows(window_ends: set[datetime], size: timedelta) -> list[tuple]:
    events_by_window = {
        (key, end): events_in_window(key, end, size)
        for key in {*KEYS, "rare"}
        for end in window_ends
    }
    return [
        (*window, len(rows), sum(row[2] for row in rows))
        for window, rows in events_by_window.items()
        if rows
    ]


def candidate_window_ends(size: timedelta, slide: timedelta) -> set[datetime]:
    buckets = {(ts - EPOCH) // slide for _, ts, *_ in EVENTS if ts}
    return {
        EPOCH + (bucket + offset) * slide
        for bucket in buckets
        for offset in range(size // slide + 2)
    }


@pytest.fixture
def events(spark):
    return frame(spark, EVENTS, SCHEMA)


def test_tumbling_sums(events):
    result_df = tumbling_sums(events, ["key"], {"total": col("amount")}, HOUR)
    assert_rows(result_df, windows(candidate_window_ends(HOUR, HOUR), HOUR))


@pytest.mark.parametrize(
    ("size", "slide"), [(HOUR, MINUTE), (3 * DAY, DAY), (HOUR, HOUR)]
)
def test_sliding_sums(events, size, slide):
    result_df = sliding_sums(events, ["key"], {"total": col("amount")}, size, slide)
    expected = windows(candidate_window_ends(size, slide), size)
    assert_rows(result_df.select("key", "event_timestamp", COUNT, "total"), expected)


def test_window_size_must_be_multiple_of_slide(events):
    with pytest.raises(ValueError, match="whole number of steps"):
        sliding_sums(events, ["key"], {}, HOUR, 7 * MINUTE)


def test_cumulative_sums_forward_fill_missing_days_and_track_mode(events):
    def compute_mode(key: str | None, end: datetime) -> str | None:
        tag_counts = Counter(
            tag
            for *_, tag in events_in_window(key, end, LIFETIME_WINDOW)
            if tag is not None
        )
        return min(tag_counts, key=lambda tag: (-tag_counts[tag], tag), default=None)

    result_df = cumulative_sums(
        events, ["key"], {"total": col("amount")}, Calendar.spanning(events), "tag"
    )
    expected = [
        (*row, compute_mode(*row[:2]))
        for row in windows({EPOCH + n * DAY for n in range(-4, 5)}, LIFETIME_WINDOW)
    ]
    assert_rows(
        result_df.select("key", "event_timestamp", COUNT, "total", MODE), expected
    )


@pytest.mark.parametrize("lookback", [2 * DAY, None])
def test_snapshot_join_matches_events_within_lookback(events, lookback):
    joined_df = snapshot_join(
        events, Calendar.between(EPOCH - HOUR, EPOCH + 3 * DAY), lookback
    )
    result_df = joined_df.groupBy("key", "snapshot").agg(F.count("*"), F.sum("amount"))
    assert_rows(
        result_df,
        windows({EPOCH + n * DAY for n in range(4)}, lookback or LIFETIME_WINDOW),
    )


def test_calendar_starts_after_warm_up_period(spark, events):
    calendar = Calendar.spanning(events)
    assert_rows(
        calendar.after(7 * DAY).snapshots(spark),
        [(at("1970-01-04"),), (at("1970-01-05"),)],
    )
    assert calendar.after(30 * DAY).snapshots(spark).isEmpty()
    assert Calendar.spanning(events.limit(0)).snapshots(spark).isEmpty()
