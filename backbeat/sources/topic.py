"""Topics of keyed string messages, backed by Kafka or by Parquet files with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = (
    StructType()
    .add("topic_partition", "integer")
    .add("topic_offset", "long")
    .add("appended_at", "timestamp")
    .add("message_key", "string")
    .add("payload", "string")
)
MESSAGE_ID = ["topic_partition", "topic_offset"]
ARRIVAL_ORDER = ["appended_at", *MESSAGE_ID]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the Spark session."""

    brokers: str
    name: str

    def subscribe(
        self,
        spark: SparkSession,
        starting_offsets: str,
        messages_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream messages from ``starting_offsets``. A restarted query resumes from its checkpoint."""
        options = self.source_options(spark, starting_offsets, messages_per_batch)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def source_options(
        self, spark: SparkSession, starting_offsets: str, messages_per_batch: int | None
    ) -> dict:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Increase read parallelism: topics have few partitions, and the hottest key skews one of them.
            "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
        }
        if messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(messages_per_batch)
        return options

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``message_key`` and ``payload`` at least once. Task retries can produce duplicates."""
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the ``key`` and ``value`` columns expected by the Kafka sink."""
    return messages.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )


def latest_offsets(messages: DataFrame) -> dict[str, int]:
    """Return the maximum offset per topic partition as a JSON-serializable dict."""
    rows = messages.groupBy("topic_partition").agg(F.max("topic_offset")).collect()
    return {str(partition): offset for partition, offset in rows}


def filter_after_offsets(messages: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Return messages after ``offsets``. Partitions without a recorded offset are kept in full."""
    if not offsets:
        return messages
    offset_map = map_from_arrays(
        lit([int(p) for p in offsets]), lit(list(offsets.values()))
    )
    last_offset = try_element_at(offset_map, col("topic_partition"))
    return messages.where(last_offset.isNull() | (col("topic_offset") > last_offset))
