"""Demo input data for the jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.plans.workspace import Workspace
from backbeat.sources.demo_data import synthesize_plays
from backbeat.sources.served import REQUEST_SCHEMA


def seed_demo_inputs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    end: datetime = datetime(2024, 6, 16, 20, tzinfo=UTC),
    n_plays: int = 2_000_000,
    n_requests: int = 1_000,
    n_users: int = 20,
    n_tracks: int = 500,
) -> DataFrame:
    """Write 60 days of synthetic play history up to ``end``, and requests for the following day.

    This is the only job that writes to ``data_dir``. It fails instead of overwriting an existing
    input. Returns the play history.
    """
    ws = Workspace(spark, data_dir, work_dir)
    synthesize_plays(spark, end, n_plays, n_users, n_tracks).write.parquet(
        ws.input_path("plays")
    )
    next_day_plays = synthesize_plays(
        spark, end + utc.DAY, n_requests, n_users, n_tracks, days=1, seed=1
    )
    requests = next_day_plays.select(
        "event_id", "user_id", "track_id", unix_seconds(EVENT_TIME)
    )
    requests.toDF(*REQUEST_SCHEMA.names).write.parquet(
        ws.input_path("predict_requests")
    )
    return ws.read("plays")
