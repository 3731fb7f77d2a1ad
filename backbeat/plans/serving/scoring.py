"""Score requests, logged feature vectors and candidate tracks with the deployed model."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    current_timestamp,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    unix_seconds,
)

from backbeat.functions.encoding import feature_vector, sigmoid
from backbeat.functions.logic import first_failed_rule
from backbeat.ml.boosting import BoostedModel
from backbeat.ml.calibration import Calibration
from backbeat.operators.lookup import lookup_join
from backbeat.operators.retrieval import ViewReader, get_online_features
from backbeat.plans.service import SKIP_V1, TRACK_REALTIME, TRACK_STATS, USER_STATS
from backbeat.plans.serving.publish import publish_missing_views
from backbeat.plans.workspace import (
    SKIP_FEATURES,
    FeatureConfig,
    Workspace,
    filter_accepted,
    filter_rejected,
)
from backbeat.session import run_concurrently
from backbeat.sources.plays import REASON
from backbeat.sources.served import (
    REQUEST_EPOCH,
    REQUEST_SCHEMA,
    SCORE,
    pack_served,
    unpack_served,
)
from backbeat.sources.tables import Batch


class Model(Protocol):
    """Interface for models that add a probability column to a DataFrame of the service's features."""

    def score(self, df: DataFrame, output_col: str) -> DataFrame: ...


@dataclass(frozen=True)
class CalibratedModel:
    """A model whose probabilities are adjusted by a calibration fitted to its past predictions."""

    model: Model
    calibration: Calibration

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.calibration.apply(
            self.model.score(df, output_col), output_col, output_col
        )


@dataclass(frozen=True)
class ModelConfig:
    """Selects the trained model saved in ``model_dir`` if set, otherwise the model file ``model_name``.

    ``calibration_dir`` points to an optional score calibration from ``recalibrate_served_scores``.
    """

    model_name: str = SKIP_V1.name
    model_dir: str | None = None
    calibration_dir: str | None = None

    def load(self, ws: Workspace) -> Model:
        spark = ws.spark
        model = (
            BoostedModel.load(spark, self.model_dir)
            if self.model_dir
            else ws.model_file(self.model_name)
        )
        if self.calibration_dir:
            return CalibratedModel(model, Calibration.load(spark, self.calibration_dir))
        return model


DEPLOYED_MODEL = ModelConfig()


def score_requests_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model: ModelConfig = DEPLOYED_MODEL,
    features: FeatureConfig = SKIP_FEATURES,
) -> DataFrame:
    """Score a table of requests with online features, using the deployed model by default.

    Writes the responses, the served log and the rejected requests. Returns the served records with
    the retrieved feature values.
    """
    ws = Workspace(spark, data_dir, work_dir, features)
    _, scorer = run_concurrently(
        spark, lambda: publish_missing_views(ws), lambda: model.load(ws)
    )
    served = serve_requests(ws, ws.read("predict_requests"), ws.online.read, scorer)
    ws.save("served/responses", served.select("request_id", SCORE))
    return served.select(*REQUEST_SCHEMA.names, "features.*", SCORE)


def rescore_served_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model: ModelConfig = DEPLOYED_MODEL,
) -> DataFrame:
    """Rescore the logged feature vectors with ``model``, returning both the logged and new scores.

    Use this to evaluate a new model on production traffic without deploying it.
    """
    ws = Workspace(spark, data_dir, work_dir)
    logged = unpack_served(ws.read("served_features")).withColumnRenamed(
        SCORE, "logged_p_skip"
    )
    return (
        model.load(ws)
        .score(logged, SCORE)
        .select(*REQUEST_SCHEMA.names, "logged_p_skip", SCORE)
    )


def rank_tracks_for_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_candidates: int = 50,
    n_best: int = 10,
    hour_of_day: int = 20,
    is_weekend: bool = True,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the ``n_best`` candidate tracks with the lowest skip probability for each user.

    The candidates are the ``n_candidates`` most played tracks, sent to each task as one small array
    and scored once per user. Ties are broken by smallest track ID. Set ``model_dir`` to use a
    trained model instead of the deployed one.
    """
    ws = Workspace(spark, data_dir, work_dir)
    publish_missing_views(ws)
    track_stats, track_realtime, user_stats = (
        ws.online.read(view).select(*view.keys, *view.feature_names)
        for view in (TRACK_STATS, TRACK_REALTIME, USER_STATS)
    )
    candidates = (
        lookup_join(track_stats, track_realtime, ["track_id"])
        .orderBy(desc_nulls_last("track_lifetime_plays"), "track_id")
        .limit(n_candidates)
        .agg(collect_list(struct("*")))
    )
    # User rows are small but expensive to score, so set the partition count instead of sizing by bytes.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        user_stats.repartition(n_partitions, "user_id")
        .withColumn("shortlist", candidates.scalar())
        .select(*user_stats.columns, inline("shortlist"))
        .withColumns({"hour_of_day": lit(hour_of_day), "is_weekend": lit(is_weekend)})
    )
    margin = ws.trees(model_dir).margin(
        feature_vector(pairs.schema, SKIP_V1.feature_names)
    )
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy("margin", "track_id")
    )
    return (
        pairs.select("user_id", "track_id", margin.alias("margin"))
        .withColumn("track_rank", rank)
        .where(col("track_rank") <= n_best)
        .select(
            "user_id", "track_rank", "track_id", sigmoid(col("margin")).alias(SCORE)
        )
    )


def serve_requests(
    ws: Workspace,
    requests: DataFrame,
    read_view: ViewReader,
    model: Model,
    batch: Batch | None = None,
) -> DataFrame:
    """Look up features, score and log the requests, and return the records in the served log's format.

    A missing request time defaults to the current time. Requests without a user or track are quarantined.
    """
    rules = {
        f"no_{entity.name}": isnotnull(entity.key) for entity in ws.service.entities
    }
    validated = requests.withColumn(REASON, first_failed_rule(rules))
    epoch = coalesce(REQUEST_EPOCH, unix_seconds(current_timestamp()))
    features = get_online_features(
        filter_accepted(validated).withColumn(REQUEST_EPOCH, epoch),
        ws.service,
        read_view,
    )
    records = pack_served(model.score(features, SCORE), ws.service)
    served, _ = run_concurrently(
        ws.spark,
        lambda: ws.served_log().append(records, batch),
        lambda: ws.log("quarantine/requests", validated.schema).append(
            filter_rejected(validated), batch
        ),
    )
    return served
