"""Tests that topic messages are merged into the play history incrementally."""

from backbeat.plans.ingest.history import merge_topic_into_history
from backbeat.plans.workspace import INPUT_SCHEMAS
from tests.support import add_file, arrow_table, assert_rows, at, make_play_message


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path, work_dir):
    def append_input(name: str, rows: list[tuple]) -> None:
        add_file(tmp_path, name, arrow_table(rows, INPUT_SCHEMAS[name]))

    def make_message(offset: int, event_id: str, day: int) -> tuple:
        return make_play_message(
            offset, f"from {offset}", f"2024-01-0{day}", event_id=event_id
        )

    append_input("plays", [("old", "u", "t", "pop", at("2024-01-01"))])
    append_input(
        "play_messages", [make_message(1, "moved", 2), make_message(2, "same", 3)]
    )
    files_before = set(merge_topic_into_history(spark, tmp_path, work_dir).inputFiles())

    append_input(
        "play_messages",
        [
            make_message(3, "moved", 4),
            make_message(4, "new", 5),
            make_message(5, "old", 6),
        ],
    )
    merged_df = merge_topic_into_history(spark, tmp_path, work_dir)
    unchanged_files = files_before.intersection(merged_df.inputFiles())
    assert {path.split("/")[-2] for path in unchanged_files} == {
        "dt=2024-01-01",
        "dt=2024-01-03",
    }
    expected_tracks = {"old": "t", "same": "from 2", "moved": "from 3", "new": "from 4"}
    assert_rows(merged_df.select("event_id", "track_id"), expected_tracks.items())

    append_input("plays", [("new", "u", "late", "pop", at("2024-01-07"))])
    merged_df = merge_topic_into_history(spark, tmp_path, work_dir)
    assert_rows(
        merged_df.select("event_id", "track_id"),
        (expected_tracks | {"new": "late"}).items(),
    )
