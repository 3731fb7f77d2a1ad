"""End-to-end pipelines composed of several jobs."""

from pyspark.sql import DataFrame, SparkSession

from backbeat.ml.boosting import BoostingConfig
from backbeat.plans.live.ingest import archive_play_stream
from backbeat.plans.offline.builds import rebuild_views
from backbeat.plans.service import SKIP_V1
from backbeat.plans.serving.publish import read_online_store, publish_views
from backbeat.plans.serving.scoring import serve_requests
from backbeat.plans.training.models import FULL_MODEL, fit_and_save, staged_examples
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import REQUEST_SCHEMA, SCORE, unpack_served
from backbeat.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions


def daily_refresh_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Archive new messages, rebuild all views from the history and archive, and publish them.

    Reruns are idempotent if there are no new messages. Returns the contents of the online store.
    """
    ws = Workspace(spark, data_dir, work_dir)
    archive_play_stream(spark, data_dir, ws.work_dir, stream=stream)
    rebuild_views(ws, SKIP_V1.stored_views)
    publish_views(ws, SKIP_V1.stored_views)
    return read_online_store(ws)


def history_to_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    boosting: BoostingConfig = FULL_MODEL,
) -> DataFrame:
    """Build and publish the views from raw plays, train a model and score the requests.

    Returns each served request with its score and one retrieved feature per view.
    """
    ws = Workspace(spark, data_dir, work_dir)
    rebuild_views(ws, SKIP_V1.stored_views)
    publish_views(ws, SKIP_V1.stored_views)
    model = fit_and_save(
        staged_examples(ws), boosting, ws.path(f"models/{SKIP_V1.name}")
    )
    served = serve_requests(ws, ws.read("predict_requests"), ws.online.read, model)
    output_features = [
        "user_skip_rate_7d",
        "track_lifetime_skip_rate",
        "track_plays_last_1h",
    ]
    return unpack_served(served).select(*REQUEST_SCHEMA.names, *output_features, SCORE)
