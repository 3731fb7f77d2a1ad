"""Tests for distinct track counts per user over a rolling 7-day window."""

from backbeat.functions.utc import DAY, MICROSECOND
from backbeat.plans.offline.candidates import user_variety_stats
from backbeat.sources.plays import PLAY_SCHEMA
from tests.support import add_file, arrow_table, assert_rows, at, physical_plan


def test_counts_weekly_distinct_tracks_without_exploding_tracks_per_snapshot(
    spark, tmp_path
):
    start = at("2024-01-01")
    plays = [
        (f"gap {gap}", start + day * DAY)
        for gap in (1, 6, 7, 8, 15)
        for day in range(0, 31, gap)
    ]
    plays += [plays[0], ("late at night", start + 9 * DAY - MICROSECOND)]
    records = [
        {"event_id": "e", "user_id": "u", "track_id": track_id, "event_timestamp": ts}
        for track_id, ts in plays
    ]
    add_file(
        tmp_path,
        "plays",
        arrow_table(
            [list(map(row.get, PLAY_SCHEMA.names)) for row in records], PLAY_SCHEMA
        ),
    )

    expected = []
    for window_end in (start + day * DAY for day in range(7, 31)):
        played_tracks = [
            track_id
            for track_id, ts in plays
            if window_end - 7 * DAY <= ts < window_end
        ]
        expected.append(
            (
                "u",
                window_end,
                len(set(played_tracks)),
                1 - len(set(played_tracks)) / len(played_tracks),
            )
        )
    result_df = user_variety_stats(spark, tmp_path)
    plan_after_explode = physical_plan(result_df).partition("Generate")[0]
    assert_rows(result_df, expected, tolerance=1e-6)
    assert "track_id" not in plan_after_explode and "Exchange" not in plan_after_explode
