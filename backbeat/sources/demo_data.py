"""Synthetic play history of any size, for demos and load tests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get,
    lit,
    md5,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.sources.plays import DEVICES, MESSAGE_GENRES, PLAY_SCHEMA

# Tracks last two to five minutes, and a skipped play ends within its first 30 seconds.
_TRACK_LENGTH_MS = (120_000, 300_000)
_SKIP_WITHIN_MS = 30_000
# Range of per-track skip probabilities, in thousandths.
_SKIP_CHANCE = (200, 800)


def synthesize_plays(
    spark: SparkSession,
    end: datetime,
    n_plays: int = 2_000_000,
    n_users: int = 20,
    n_tracks: int = 500,
    days: int = 60,
    seed: int = 42,
) -> DataFrame:
    """Generate plays uniformly distributed over users, tracks and the ``days`` up to ``end``.

    Timestamps have second precision. All values are derived by hashing the row ID, so the output
    does not depend on partitioning.
    """

    def random_int(
        salt: str, low: Column | int, high: Column | int, key_col: str = "id"
    ) -> Column:
        return low + pmod(xxhash64(lit(seed), lit(salt), key_col), lit(high - low))

    def random_choice(
        salt: str, options: tuple[str, ...], key_col: str = "id"
    ) -> Column:
        return get(
            lit(list(options)), random_int(salt, 0, len(options), key_col).cast("int")
        )

    age_seconds = random_int("age", 0, days * utc.DAY // utc.SECOND)
    played_ms = when(
        col("skipped"), random_int("played", 0, _SKIP_WITHIN_MS)
    ).otherwise(random_int("played", _SKIP_WITHIN_MS, col("track_len_ms")))
    return (
        spark.range(n_plays)
        .withColumns(
            {
                "event_id": md5(concat_ws("-", lit(seed), "id")),
                "user_id": format_string("u_%04d", random_int("user", 0, n_users)),
                "track_id": format_string("t_%04d", random_int("track", 0, n_tracks)),
                EVENT_TIME: timestamp_seconds(
                    unix_seconds(utc.instant(end)) - age_seconds
                ),
                "track_len_ms": random_int("length", *_TRACK_LENGTH_MS),
                "device": random_choice("device", DEVICES),
            }
        )
        .withColumn("genre", random_choice("genre", MESSAGE_GENRES, key_col="track_id"))
        .withColumn(
            "skipped",
            random_int("skip", 0, 1000)
            < random_int("chance", *_SKIP_CHANCE, key_col="track_id"),
        )
        .withColumn("played_ms", played_ms)
        .select(*PLAY_SCHEMA.names)
    )
