"""Tests for inputs, tables and stores: schema validation and atomic, idempotent writes."""

from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, lit

from backbeat import SchemaError
from backbeat.functions.utc import DAY, HOUR, period_end, utc_date
from backbeat.operators.windows import merge_sums
from backbeat.plans.service import TRACK_REALTIME as VIEW
from backbeat.session import map_concurrently, shared_dir, stage
from backbeat.sources.inputs import read_with_schema
from backbeat.sources.jdbc import SqlOfflineStore, create_embedded_database
from backbeat.sources.offline import OfflineStore
from backbeat.sources.online import OnlineStore, push_schema
from backbeat.sources.tables import (
    Batch,
    DatedTable,
    KeyedTable,
    AppendOnlyTable,
    Table,
)
from tests.support import assert_rows, at, frame

NOON = at("2024-06-02 12:00")
ROWS = [
    ("a", NOON - DAY, 1, 0),
    ("a", NOON, 2, 1),
    ("b", NOON + HOUR, 3, None),
    (None, None, 4, 4),
]
TASK_FAILURE = (Py4JJavaError, PySparkException)


@pytest.fixture
def rows(spark):
    return partial(frame, spark, schema=VIEW.schema)


def inject_task_failure(df: DataFrame) -> DataFrame:
    return df.where(
        assert_true(col("track_plays_last_1h") < 3, "lost the disk").isNull()
    )


def test_read_with_schema_selects_declared_columns(spark, rows, work_dir):
    rows(ROWS).select(
        lit(1).alias("extra"), *reversed(VIEW.schema.names)
    ).write.parquet(work_dir)
    assert_rows(read_with_schema(spark, work_dir, VIEW.schema), ROWS)


def test_read_with_schema_prunes_date_partitions(spark, rows, work_dir):
    rows(ROWS).withColumn("dt", utc_date("event_timestamp")).write.partitionBy(
        "dt"
    ).parquet(work_dir)
    corrupt_partition = Path(work_dir, "dt=2024-06-03")
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.parquet").write_text(
        "made up for the test, and fails any job that reads it"
    )
    assert_rows(
        read_with_schema(spark, work_dir, VIEW.schema, NOON - HOUR, NOON), ROWS[1:2]
    )
    assert_rows(read_with_schema(spark, work_dir, VIEW.schema, end=NOON), ROWS[:2])


def test_read_with_schema_rejects_missing_or_mistyped_columns(spark, rows, work_dir):
    rows(ROWS).drop("track_id").withColumn(
        "event_timestamp", lit("noon")
    ).write.parquet(work_dir)
    with pytest.raises(SchemaError, match="missing track_id; mistyped event_timestamp"):
        read_with_schema(spark, work_dir, VIEW.schema)


def test_stage_writes_to_shared_dir(spark, rows):
    staged_df = stage(rows(ROWS))
    assert all(
        shared_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert_rows(staged_df, ROWS)


@pytest.mark.parametrize("kind", [Table, DatedTable])
def test_failed_replace_preserves_existing_rows(spark, rows, work_dir, kind):
    table = kind(spark, work_dir, VIEW.schema)
    assert table.read().isEmpty()
    table.replace(rows(ROWS[:1]))
    with pytest.raises(TASK_FAILURE, match="lost the disk"):
        table.replace(inject_task_failure(rows(ROWS)))
    with pytest.raises(SchemaError, match="missing track_id; unexpected song"):
        table.replace(rows(ROWS).withColumnRenamed("track_id", "song"))
    assert_rows(table.read(), ROWS[:1])


def test_replace_from_same_table_preserves_reader_snapshot(spark, rows, work_dir):
    table = Table(spark, work_dir, VIEW.schema)
    table.replace(rows(ROWS))
    snapshot_df = table.read()
    table.replace(snapshot_df.where("track_id = 'a'"))
    assert_rows(snapshot_df, ROWS)
    assert_rows(table.read(), ROWS[:2])
    (unused_folder,) = table.versions.unused_folders()
    assert all(unused_folder in path for path in snapshot_df.inputFiles())


def test_concurrent_appends_preserve_all_rows(spark, rows, work_dir):
    table = Table(spark, work_dir, VIEW.schema)
    map_concurrently(spark, lambda row: table.append(rows([row])), ROWS * 2)
    assert_rows(table.read(), ROWS * 2)


@pytest.mark.parametrize("kind", [Table, AppendOnlyTable])
def test_append_is_idempotent_for_replayed_batches(spark, rows, work_dir, kind):
    table = kind(spark, work_dir, VIEW.schema)
    for stream, batch_id, row_index in [
        ("one", 0, 0),
        ("one", 1, 1),
        ("one", 1, 1),
        ("two", 1, 2),
    ]:
        table.append(rows([ROWS[row_index]]), Batch(stream, batch_id))
    with pytest.raises(TASK_FAILURE):
        table.append(inject_task_failure(rows(ROWS)), Batch("one", 2))
    table.append(rows(ROWS[3:]), Batch("one", 2))
    assert_rows(table.read(), ROWS)


def test_dated_table_reads_and_replaces_only_partitions_in_range(spark, rows, work_dir):
    table = DatedTable(spark, work_dir, VIEW.schema)
    table.replace(rows(ROWS))
    out_of_range_files = {
        path for path in table.read().inputFiles() if "dt=2024-06-02" not in path
    }
    assert len(out_of_range_files) == 2 and out_of_range_files.isdisjoint(
        table.read(NOON, NOON).inputFiles()
    )

    table.replace_range(rows([("c", NOON, 9, 9)]), NOON - HOUR, NOON)
    with pytest.raises(TASK_FAILURE, match="outside the range"):
        table.replace_range(rows(ROWS), NOON - HOUR, NOON)
    assert out_of_range_files < set(table.read().inputFiles())
    assert_rows(table.read(), [ROWS[0], ("c", NOON, 9, 9), *ROWS[2:]])


def test_dated_table_supports_timestamps_beyond_year_9999(spark, rows, work_dir):
    last_hour_df = rows([("a", at("9999-12-31 23:59"), 1, 0), ("b", None, 1, 0)])
    hour_ends_df = last_hour_df.withColumn(
        "event_timestamp", period_end("event_timestamp", HOUR)
    )
    table = DatedTable(spark, work_dir, VIEW.schema)
    for _ in range(2):
        table.merge(
            hour_ends_df, partial(merge_sums, keys=["track_id", "event_timestamp"])
        )
    assert_rows(table.read().drop("event_timestamp"), [("a", 2, 0), ("b", 2, 0)])
    assert_rows(table.read(start=NOON).select("track_id"), [("a",)])


def test_keyed_table_upsert_stays_idempotent_after_compaction(spark, work_dir):
    updates_df = frame(spark, [("a", 1), ("a", 1), ("b", 5)], "key string, n long")
    table = KeyedTable(
        spark,
        work_dir,
        updates_df.schema,
        partial(merge_sums, keys=["key"]),
        max_updates=2,
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(updates_df, Batch("stream", batch_id))
        assert len(table.versions.current().folders) <= 2
    assert_rows(table.read(), [("a", 8), ("b", 20)])


def test_online_store_keeps_entire_latest_row_per_key(spark, rows, work_dir):
    online = OnlineStore(spark, work_dir)
    online.upsert(VIEW, rows([*ROWS, ("c", NOON, 5, 5), ("d", NOON, 5, 5)]))
    older = ("a", NOON - HOUR, 9, 9)
    newer = ("b", NOON + DAY, None, None)
    corrected = ("c", NOON, 1, 1)
    online.upsert(VIEW, rows([older, newer, corrected]))
    for play_count, push_id in [(2, 8), (3, 7)]:
        online.upsert(
            VIEW, frame(spark, [("d", NOON, play_count, 0, push_id)], push_schema(VIEW))
        )
    assert_rows(online.read(VIEW), [ROWS[1], newer, corrected, ("d", NOON, 2, 0)])


def test_failed_incremental_materialization_does_not_record_end_time(
    spark, rows, work_dir, monkeypatch
):
    offline = OfflineStore(spark, f"{work_dir}/offline")
    online = OnlineStore(spark, f"{work_dir}/online")
    offline.table(VIEW).replace(rows(ROWS))
    online.materialize_up_to(VIEW, offline, NOON - HOUR)
    with monkeypatch.context() as patch, pytest.raises(TASK_FAILURE):
        patch.setattr(offline, "read", lambda *_: inject_task_failure(rows(ROWS)))
        online.materialize_up_to(VIEW, offline, NOON + HOUR)
    assert online.published_ends(VIEW) == [NOON - HOUR]
    assert_rows(online.read(VIEW), ROWS[:1])

    OnlineStore(spark, online.path).materialize_up_to(VIEW, offline, NOON + HOUR)
    assert_rows(online.read(VIEW), ROWS[1:3])
    online.evict_expired(VIEW, NOON + HOUR + VIEW.ttl)
    assert online.published_ends(VIEW) == [NOON - HOUR, NOON + HOUR]
    assert_rows(online.read(VIEW), ROWS[2:3])


@pytest.mark.parametrize("zoned", [False, True])
def test_sql_store_round_trips_edge_case_ids_and_filters_by_range(spark, rows, zoned):
    edge_cases = [
        (key, NOON + DAY, 1, 0)
        for key in ("", "a ", " a", "é♪\U0001d11e", "'); --", "x" * 40_000)
    ]
    sql_store = SqlOfflineStore(
        spark, create_embedded_database(spark), zoned_timestamps=zoned
    )
    sql_store.append(VIEW, rows([("old", NOON, 1, 1)]))
    for _ in range(2):
        sql_store.replace(VIEW, rows(ROWS + edge_cases))
    assert_rows(sql_store.read(VIEW), ROWS + edge_cases)
    assert_rows(sql_store.read(VIEW, NOON, NOON + HOUR), ROWS[1:3])


def test_view_can_be_published_from_custom_sql_query(spark, work_dir):
    sql_store = SqlOfflineStore(spark, create_embedded_database(spark))
    epoch_micros = int(NOON.timestamp()) * 1_000_000
    sql_store.transact(
        "CREATE TABLE charts (song VARCHAR(9), counted BIGINT, heard BIGINT, finished BIGINT)",
        f"INSERT INTO charts VALUES ('a', 0, 1, 1), ('a', {epoch_micros}, 5, 3)",
    )
    query = "SELECT song AS {}, counted, heard AS {}, heard - finished AS {} FROM charts".format(
        *[f'"{name}"' for name in (*VIEW.keys, *VIEW.feature_names)]
    )
    online = OnlineStore(spark, work_dir)
    online.upsert(VIEW, sql_store.read_query(VIEW, query, time_column="COUNTED"))
    assert_rows(online.read(VIEW), [("a", NOON, 5, 2)])
    with pytest.raises(SchemaError, match="missing track_id"):
        sql_store.read_query(VIEW, "SELECT * FROM charts", time_column="COUNTED")


@pytest.mark.parametrize("truncates", [True, False])
def test_sql_replace_rolls_back_on_constraint_violation(
    spark, rows, monkeypatch, truncates
):
    if not truncates:
        monkeypatch.setattr("backbeat.sources.jdbc._ROLLS_BACK_TRUNCATE", ())
    sql_store = SqlOfflineStore(spark, create_embedded_database(spark))
    sql_store.replace(VIEW, rows(ROWS[:1]))
    sql_store.transact(f'ALTER TABLE {VIEW.name} ADD CHECK ("track_plays_last_1h" < 4)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        sql_store.replace(VIEW, rows(ROWS))
    assert_rows(sql_store.read(VIEW), ROWS[:1])
