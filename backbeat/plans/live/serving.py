"""Streaming jobs that score requests and monitor served predictions."""

from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from backbeat.definitions import EVENT_TIME, LABEL
from backbeat.functions import utc
from backbeat.operators.frames import summarise
from backbeat.operators.retrieval import get_historical_features
from backbeat.operators.windows import merge_sums
from backbeat.plans.live.features import push_realtime_windows
from backbeat.plans.outcomes import OUTCOME_HORIZON, OUTCOME_KEYS
from backbeat.plans.service import SKIP_V1
from backbeat.plans.serving.publish import publish_missing_views
from backbeat.plans.serving.scoring import DEPLOYED_MODEL, ModelConfig, serve_requests
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import REQUEST_SCHEMA, SCORE, request_time, unpack_served
from backbeat.sources.tables import Batch, KeyedTable
from backbeat.streaming.enrich import ViewCache, restrict_to_batch_keys
from backbeat.streaming.operators import interval_join
from backbeat.streaming.runner import DEFAULT_STREAM_OPTIONS, QueryGroup, StreamOptions

RESPONSE_SCHEMA = StructType([*REQUEST_SCHEMA]).add(SCORE, "double")

_RESPONSE_LOG_PATH = "served/stream_responses"
_MISMATCH_COUNTS_SCHEMA = (
    StructType()
    .add("hour_end", "timestamp")
    .add("feature", "string")
    .add("n_rows", "long")
    .add("n_different", "long")
)


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
    model: ModelConfig = DEPLOYED_MODEL,
) -> DataFrame:
    """Score each micro-batch of requests using the latest published state of the online store.

    Appends to the responses, the served log and the rejected requests. Returns all responses.
    """
    ws = Workspace(spark, data_dir, work_dir)
    publish_missing_views(ws)
    with closing(ViewCache(ws.online)) as cache, ws.queries(
        "requests", stream
    ) as queries:
        _start_serving_query(ws, queries, cache, model)
    return ws.log(_RESPONSE_LOG_PATH, RESPONSE_SCHEMA).read()


def live_serving_loop(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
    model: ModelConfig = DEPLOYED_MODEL,
) -> DataFrame:
    """Run the window and request streams concurrently against a shared online store.

    With an ``interval`` both run continuously; without one they stop at the end of their inputs. On Kafka
    the window stream initially subscribes at the latest offset. As in any online service, a request sees
    the windows pushed before it is scored, so results depend on timing. Returns the served log with one
    column per feature.
    """
    ws = Workspace(spark, data_dir, work_dir)
    publish_missing_views(ws)
    with closing(ViewCache(ws.online)) as cache, ws.queries("live", stream) as queries:
        push_realtime_windows(
            ws, queries, ws.timed_stream("play_messages", stream, "live"), "live"
        )
        _start_serving_query(ws, queries, cache, model)
    return unpack_served(ws.served_log().read())


def stream_outcome_join(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Match served predictions to the plays that follow within ten minutes, using a stream-stream join.

    Appends every match to the feedback table and returns that table.
    """
    ws = Workspace(spark, data_dir, work_dir)
    served = ws.timed_stream("served_features", stream, "feedback").select(
        *RESPONSE_SCHEMA.names, request_time().alias("requested_at")
    )
    plays = ws.timed_stream("plays", stream, "feedback").select(
        "user_id",
        "track_id",
        "event_id",
        col(EVENT_TIME).alias("played_at"),
        col("skipped").alias(LABEL),
    )
    joined = interval_join(
        served, plays, OUTCOME_KEYS, "requested_at", "played_at", OUTCOME_HORIZON
    )
    feedback = joined.drop("requested_at")
    with ws.queries("feedback", stream) as queries:
        queries.append_files("pairs", feedback, ws.path("served/feedback"))
    return ws.log("served/feedback", feedback.schema).read()


def stream_skew_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stream: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the mismatch rate between served and offline values per hour and feature.

    Each micro-batch adds its counts to the monitor table, so late records still count towards their request hour.
    """
    ws = Workspace(spark, data_dir, work_dir)
    merge_counts = partial(merge_sums, keys=["hour_end", "feature"])
    monitor = KeyedTable(
        spark, ws.path("monitoring/hourly_skew"), _MISMATCH_COUNTS_SCHEMA, merge_counts
    )

    def build_mismatch_aggs(name: str) -> dict[str, Column]:
        is_mismatch = ~col(f"features.{name}").eqNullSafe(col(name))
        return {
            "feature": lit(name),
            "n_rows": count("*"),
            "n_different": count_if(is_mismatch),
        }

    def update_counts(served: DataFrame, batch: Batch) -> None:
        read_view = restrict_to_batch_keys(
            served, SKIP_V1, ws.offline.reader_for(served, request_time())
        )
        joined = get_historical_features(served, SKIP_V1, read_view, request_time())
        hourly = joined.withColumn("hour_end", utc.period_end(request_time(), utc.HOUR))
        monitor.upsert(
            summarise(
                hourly, map(build_mismatch_aggs, SKIP_V1.feature_names), ["hour_end"]
            ),
            batch,
        )

    with ws.queries("skew_monitor", stream) as queries:
        queries.each_batch(
            "served", ws.stream("served_features", stream), update_counts
        )
    return monitor.read().withColumn(
        "different_share", col("n_different") / col("n_rows")
    )


def _start_serving_query(
    ws: Workspace, queries: QueryGroup, cache: ViewCache, model: ModelConfig
) -> StreamingQuery:
    scorer = model.load(ws)
    responses = ws.log(_RESPONSE_LOG_PATH, RESPONSE_SCHEMA)

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        served = serve_requests(
            ws,
            batch_df,
            restrict_to_batch_keys(batch_df, SKIP_V1, cache.read),
            scorer,
            batch,
        )
        responses.append(served.select(*RESPONSE_SCHEMA.names), batch)

    return queries.each_batch(
        "requests", ws.stream("predict_requests", queries.options), score_batch
    )
