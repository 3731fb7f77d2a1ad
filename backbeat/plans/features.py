"""Feature and label transformations for the skip model, shared by batch and streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    try_divide,
    unix_seconds,
)

from backbeat.definitions import EVENT_TIME, LABEL
from backbeat.functions import utc
from backbeat.functions.encoding import encode_category, hash_feature
from backbeat.functions.logic import present
from backbeat.operators.calendar import Calendar
from backbeat.operators.retrieval import ViewReader, get_historical_features
from backbeat.operators.windows import (
    COUNT,
    MODE,
    cumulative_sums,
    sliding_sums,
    tumbling_sums,
)
from backbeat.plans.service import SKIP_V1, TRACK_REALTIME, TRACK_STATS, USER_STATS
from backbeat.sources.served import REQUEST_EPOCH

USER_LOOKBACK = timedelta(days=7)
REALTIME_WINDOW = timedelta(hours=1)
REALTIME_SLIDE = timedelta(minutes=1)

# The genre encoding that the deployed model was trained on.
GENRE_CODES = {
    "classical": 0,
    "electronic": 1,
    "hip-hop": 2,
    "jazz": 3,
    "pop": 4,
    "rock": 5,
}
DEFAULT_GENRE_CODE = -1

# Plays do not record a tempo, so each track gets a placeholder from 60 to 179 by hashing its id.
MIN_TEMPO = 60
N_TEMPOS = 120

type Builder = Callable[[DataFrame], DataFrame]


def skip_measures() -> dict[str, Column]:
    """Return the skip count measure. A null ``skipped`` counts as a play but not as a skip."""
    return {"n_skips": col("skipped").eqNullSafe(True).cast("long")}


def listening_measures() -> dict[str, Column]:
    """Return skip and play time measures. Play time is a decimal to avoid overflow and precision loss."""
    return skip_measures() | {
        "n_timed": isnotnull("played_ms").cast("long"),
        "total_ms": col("played_ms").cast("decimal(19,0)"),
    }


def skip_rate() -> Column:
    """Return the skip rate of aggregated plays, or null if there are no plays."""
    return try_divide("n_skips", COUNT).cast("float")


def mean_play_ms(otherwise: float | None = 0.0) -> Column:
    """Return the mean play time of aggregated plays, or ``otherwise`` if none has a play time."""
    mean = try_divide(col("total_ms").cast("double"), "n_timed")
    return coalesce(mean, lit(otherwise)).cast("float")


def to_user_stats(window_sums: DataFrame) -> DataFrame:
    """Convert windowed sums of ``listening_measures`` to the user view's schema."""
    return window_sums.select(
        "user_id",
        EVENT_TIME,
        skip_rate().alias("user_skip_rate_7d"),
        col(COUNT).alias("user_plays_7d"),
        mean_play_ms().alias("user_avg_play_ms"),
    )


def to_track_realtime(window_sums: DataFrame) -> DataFrame:
    """Convert windowed sums of ``skip_measures`` to the realtime view's schema."""
    return window_sums.select(
        "track_id",
        EVENT_TIME,
        col(COUNT).alias("track_plays_last_1h"),
        col("n_skips").alias("track_skips_last_1h"),
    )


def user_stats(plays: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Compute trailing 7-day user features at each midnight preceded by seven calendar days of history."""
    calendar = calendar or Calendar.spanning(plays).after(USER_LOOKBACK)
    measures = listening_measures()
    return to_user_stats(
        sliding_sums(plays, ["user_id"], measures, USER_LOOKBACK, utc.DAY, calendar)
    )


def track_stats(
    plays: DataFrame, genre_codes: Mapping[str, int] = GENRE_CODES
) -> DataFrame:
    """Compute each track's lifetime stats and most frequent genre at every midnight after its first play."""
    calendar = Calendar.spanning(plays).after(utc.DAY)
    return cumulative_sums(
        plays, ["track_id"], skip_measures(), calendar, mode_of="genre"
    ).select(
        "track_id",
        EVENT_TIME,
        col(COUNT).alias("track_lifetime_plays"),
        skip_rate().alias("track_lifetime_skip_rate"),
        encode_category(col(MODE), genre_codes, DEFAULT_GENRE_CODE).alias("genre"),
        hash_feature(col("track_id"), MIN_TEMPO, N_TEMPOS).cast("float").alias("tempo"),
    )


def track_hourly(plays: DataFrame) -> DataFrame:
    """Count plays and skips per track in hourly tumbling windows, timestamped at the window end."""
    return to_track_realtime(
        tumbling_sums(plays, ["track_id"], skip_measures(), REALTIME_WINDOW)
    )


VIEW_BUILDERS: dict[str, Builder] = {
    USER_STATS.name: user_stats,
    TRACK_STATS.name: track_stats,
    TRACK_REALTIME.name: track_hourly,
}


def build_labels(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert plays to labelled requests, excluding play time to prevent target leakage."""
    return plays.select(
        *keep,
        "event_id",
        "user_id",
        "track_id",
        EVENT_TIME,
        col("skipped").alias(LABEL),
        unix_seconds(EVENT_TIME).alias(REQUEST_EPOCH),
    )


def get_valid_labels(plays: DataFrame) -> DataFrame:
    """Return the labels usable for training: those with a non-null outcome and timestamp."""
    return build_labels(plays).where(present(LABEL, EVENT_TIME))


def build_training_examples(plays: DataFrame, read_view: ViewReader) -> DataFrame:
    """Join valid labels with the skip model's point-in-time correct features."""
    return get_historical_features(get_valid_labels(plays), SKIP_V1, read_view)
