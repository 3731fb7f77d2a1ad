"""Jobs that partition, validate and deduplicate the raw play history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import all_failed_rules
from backbeat.operators.frames import greatest_per_key, union_all
from backbeat.operators.lookup import KeyFilter
from backbeat.plans.workspace import Workspace, filter_accepted, to_quarantine_records
from backbeat.session import run_concurrently, stage
from backbeat.sources.inputs import files_digest
from backbeat.sources.plays import DEVICES, PLAY_SCHEMA, REASON, decode_plays
from backbeat.sources.tables import DatedTable
from backbeat.sources.topic import ARRIVAL_ORDER, MESSAGE_SCHEMA

MERGED_SCHEMA = StructType(
    [*PLAY_SCHEMA, *[MESSAGE_SCHEMA[name] for name in ARRIVAL_ORDER]]
).add("in_history", "boolean")

# Deduplication keeps the version of an event that ranks highest by these columns.
_PRECEDENCE = ["in_history", *ARRIVAL_ORDER]
# Table metadata key for the digest of the history files already merged.
_HISTORY_DIGEST_KEY = "history_files"


def partition_play_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the unordered history partitioned by date, and return stats for each written partition.

    Rows are unchanged, and those with a null timestamp go to the null date partition.
    """
    ws = Workspace(spark, data_dir, work_dir)
    partitioned_table = DatedTable(spark, ws.path("history/by_date"), PLAY_SCHEMA)
    partitioned_table.replace(ws.read("plays"))
    return (
        partitioned_table.read()
        .groupBy(utc.utc_date(EVENT_TIME).alias("dt"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("event_id").alias("n_events"),
            count_if("skipped").alias("n_skips"),
            F.min(EVENT_TIME).alias("first_timestamp"),
            F.max(EVENT_TIME).alias("last_timestamp"),
        )
    )


def validate_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the history into clean and quarantine tables, and return the quarantined events.

    Each event is listed with its row count and all failed rules. A rule that evaluates to null fails.
    """
    ws = Workspace(spark, data_dir, work_dir)
    played_ms = col("played_ms")
    track_len_ms = col("track_len_ms")
    rules = {
        "bad_user": col("user_id").rlike(r"\Au_[0-9]+\z"),
        "bad_track": col("track_id").rlike(r"\At_[0-9]+\z"),
        "no_time": isnotnull(EVENT_TIME),
        "no_label": isnotnull("skipped"),
        "bad_length": track_len_ms > 0,
        "bad_played": (played_ms >= 0)
        & (track_len_ms.isNull() | (played_ms <= track_len_ms)),
        "bad_device": col("device").isin(*DEVICES),
    }
    validated = ws.read("plays").withColumn("reasons", all_failed_rules(rules))
    is_valid = size("reasons") == 0
    _, quarantined = run_concurrently(
        spark,
        lambda: ws.save("history/clean", validated.where(is_valid).drop("reasons")),
        lambda: ws.save("quarantine/plays", validated.where(~is_valid)),
    )
    event_counts = quarantined.groupBy("event_id", "reasons").agg(
        count("*").alias("n_copies")
    )
    return event_counts.select("event_id", "n_copies", "reasons")


def merge_topic_into_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert history and topic events into a deduplicated table, and return each with its ``origin``.

    History rows take precedence. Topic-only events take all values from their latest message. The
    merged table stores that message's arrival order, so events persist beyond topic retention and
    replaying older messages is a no-op. Messages without an event id are also quarantined.

    The history is read only when its files have changed. Otherwise the incoming event ids are looked
    up in the table, and only date partitions with inserts, updates or deletes are rewritten.
    """
    ws = Workspace(spark, data_dir, work_dir)
    reject_reason = coalesce(REASON, when(isnull("event_id"), "no_event_id"))
    decoded = stage(
        decode_plays(ws.read("play_messages")).withColumns(
            {
                REASON: reject_reason,
                "payload": when(reject_reason.isNotNull(), col("payload")),
            }
        )
    )
    incoming = (
        filter_accepted(decoded)
        .withColumn("in_history", lit(False))
        .select(*MERGED_SCHEMA.names)
    )
    merged_table = DatedTable(spark, ws.path("history/merged"), MERGED_SCHEMA)
    history_digest = files_digest(spark, ws.input_path("plays"))

    def upsert_events() -> None:
        if merged_table.notes().get(_HISTORY_DIGEST_KEY) == history_digest:
            merged_table.merge(
                _get_changed_events(merged_table.read(), incoming), _deduplicate_events
            )
        else:
            versions = [
                merged_table.read(),
                ws.read("plays").withColumn("in_history", lit(True)),
                incoming,
            ]
            merged_table.replace(
                _deduplicate_events(union_all(versions)),
                {_HISTORY_DIGEST_KEY: history_digest},
            )

    run_concurrently(
        spark,
        upsert_events,
        lambda: ws.save("quarantine/unmerged_messages", to_quarantine_records(decoded)),
    )
    origin = when(col("in_history"), "history").otherwise("topic")
    return merged_table.read().select(*PLAY_SCHEMA.names, origin.alias("origin"))


def _deduplicate_events(versions: DataFrame) -> DataFrame:
    return greatest_per_key(versions, ["event_id"], _PRECEDENCE)


def _get_changed_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming inserts and updates, together with the existing rows they supersede."""
    keys = ["event_id"]
    matched = stage(
        KeyFilter(incoming, keys)
        .apply(existing, keys)
        .join(incoming.select(keys).distinct(), keys, "semi")
    )
    versions = union_all([matched.withColumn("is_stored", lit(True)), incoming])
    deduplicated = greatest_per_key(versions, keys, [*_PRECEDENCE, "is_stored"])
    upserts = deduplicated.where("is_stored IS NULL").drop("is_stored")
    return stage(upserts.unionByName(matched.join(upserts, keys, "semi")))
