"""Jobs that convert between typed play records and the topic's JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backbeat.plans.workspace import Workspace, filter_accepted, to_quarantine_records
from backbeat.session import stage
from backbeat.sources.plays import PLAY_SCHEMA, REASON, decode_plays, encode_plays
from backbeat.sources.repairs import repair_payloads
from backbeat.sources.topic import MESSAGE_ID, KafkaTopic


def decode_play_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the topic's valid messages into typed plays, without deduplicating producer retries."""
    return (
        Workspace(spark, data_dir, work_dir)
        .live_plays()
        .select(*MESSAGE_ID, *PLAY_SCHEMA.names)
    )


def quarantine_play_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be decoded, with their payload and first failed validation rule.

    The rejection reasons, in evaluation order, are ``bad_json``, ``bad_time``, ``bad_track``,
    ``bad_type``, ``bad_genre`` and ``bad_device``.
    """
    ws = Workspace(spark, data_dir, work_dir)
    return ws.save(
        "quarantine/messages",
        to_quarantine_records(decode_plays(ws.read("play_messages"))),
    )


def repair_play_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair messages rejected only for their formatting and write them to an outbox for republishing.

    Older clients write camelCase field names, timestamps in epoch milliseconds, and quoted numbers or
    booleans. Returns the recovered plays, with the original rejection reason in ``rejected_for``.
    """
    ws = Workspace(spark, data_dir, work_dir)
    invalid = to_quarantine_records(decode_plays(ws.read("play_messages")))
    parseable = invalid.where(col(REASON) != "bad_json").withColumnRenamed(
        REASON, "rejected_for"
    )
    repaired = stage(repair_payloads(parseable))
    recovered = filter_accepted(decode_plays(repaired)).select(
        *MESSAGE_ID, *PLAY_SCHEMA.names, "rejected_for"
    )
    ws.save("outbox/repaired", encode_plays(recovered))
    return recovered


def publish_play_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    brokers: str | None = None,
    topic: str = "plays",
) -> DataFrame:
    """Encode the play history as messages keyed by track, so it can be replayed to consumers.

    The messages are written to an outbox table, and also published to Kafka if ``brokers`` is set.
    """
    ws = Workspace(spark, data_dir, work_dir)
    messages = ws.save(f"outbox/{topic}", encode_plays(ws.read("plays")))
    if brokers:
        KafkaTopic(brokers, topic).publish(messages)
    return messages
