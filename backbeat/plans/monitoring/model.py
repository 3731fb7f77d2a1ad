"""Reports on served prediction quality and the deployed model's sensitivity to faulty inputs.

When given ``model_dir``, a job uses the model saved there by a training job instead of the deployed one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, lit

from backbeat.definitions import LABEL
from backbeat.functions import utc
from backbeat.functions.encoding import feature_vector, margin_log_loss, sigmoid
from backbeat.ml.metrics import binary_metrics
from backbeat.ml.trees import TreeEnsemble
from backbeat.operators.frames import (
    alias_columns,
    stack,
    summarise,
    summarise_elements,
)
from backbeat.plans.features import build_training_examples
from backbeat.plans.monitoring.skew import join_served_with_offline_features
from backbeat.plans.outcomes import join_served_with_outcomes
from backbeat.plans.service import SKIP_V1
from backbeat.plans.serving.scoring import DEPLOYED_MODEL, ModelConfig
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import REQUEST_SCHEMA, SCORE, request_time, unpack_served

# Logged scores have four decimals and can be exactly 0 or 1, so clip them to avoid infinite log loss.
_LOGGED_SCORE_CLIP = 0.000001
_METRIC_NAMES = {"positive_rate": "skip_rate", "mean_score": "mean_p_skip"}


def served_outcome_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each served prediction and its features to the play that followed within ten minutes, if any."""
    return join_served_with_outcomes(Workspace(spark, data_dir, work_dir))


def served_daily_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute daily log loss and ROC AUC for served predictions that have an outcome."""
    outcomes = served_outcome_join(spark, data_dir, work_dir)
    dated_outcomes = outcomes.withColumn("request_date", utc.utc_date(request_time()))
    metrics = binary_metrics(
        dated_outcomes, ["request_date"], SCORE, _LOGGED_SCORE_CLIP
    )
    return metrics.withColumnsRenamed({"n_rows": "n_served", **_METRIC_NAMES})


def shadow_model_comparison(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model: ModelConfig = DEPLOYED_MODEL,
) -> DataFrame:
    """Compare a shadow model with the model that served the logged requests.

    Returns one row of metrics for the ``logged`` scores and one for the ``shadow`` scores, both
    evaluated on the requests that have an outcome.
    """
    ws = Workspace(spark, data_dir, work_dir)
    labelled = join_served_with_outcomes(ws).where(isnotnull(LABEL))
    scored = model.load(ws).score(labelled.withColumnRenamed(SCORE, "logged"), "shadow")
    score_rows = [
        {"model": lit(name), SCORE: col(name)} for name in ("logged", "shadow")
    ]
    metrics = binary_metrics(
        scored.select(LABEL, stack(score_rows)), ["model"], SCORE, _LOGGED_SCORE_CLIP
    )
    return metrics.drop("n_rows").withColumnsRenamed(_METRIC_NAMES)


def model_file_parity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    tolerance: float = 0.00001,
) -> DataFrame:
    """Compare scores from the exported model file and its source tree ensemble, per date of logged traffic.

    A file with the wrong feature order or thresholds still loads and scores without error. This report
    detects it by counting requests whose two probabilities differ by more than ``tolerance``.
    """
    ws = Workspace(spark, data_dir, work_dir)
    scored = ws.model_file().score(unpack_served(ws.served()), "from_file")
    vectors = {"from_trees": feature_vector(scored.schema, SKIP_V1.feature_names)}
    request_date = utc.utc_date(request_time()).alias("request_date")
    abs_diff = F.abs(col("from_file") - col("from_trees"))
    return (
        scored.select(request_date, "from_file", *_probabilities(ws.trees(), vectors))
        .groupBy("request_date")
        .agg(
            count("*").alias("n_requests"),
            count_if(abs_diff > tolerance).alias("n_different"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def skew_score_impact(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request with the deployed model, once on served features and once on offline features."""
    ws = Workspace(spark, data_dir, work_dir)
    joined = join_served_with_offline_features(ws)
    vectors = {
        "p_served": feature_vector(
            joined.schema, SKIP_V1.feature_names, inside="features"
        ),
        "p_offline": feature_vector(joined.schema, SKIP_V1.feature_names),
    }
    return joined.select(
        *REQUEST_SCHEMA.names, *_probabilities(ws.trees(model_dir), vectors)
    )


def missing_value_score_gap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score requests with missing features both zero-filled (as in serving) and unfilled (as in training).

    In training, missing values follow their own branch at each split.
    """
    ws = Workspace(spark, data_dir, work_dir)
    feature_names = SKIP_V1.feature_names
    served = unpack_served(ws.served())
    n_missing = sum(isnull(name).cast("int") for name in feature_names)
    vectors = {
        "p_zero_filled": feature_vector(served.schema, feature_names),
        "p_missing_kept": feature_vector(served.schema, feature_names, fill=None),
    }
    return served.where(n_missing > 0).select(
        *REQUEST_SCHEMA.names,
        n_missing.alias("n_missing"),
        *_probabilities(ws.trees(), vectors),
    )


def staged_log_loss(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    every: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the deployed model's log loss on the full history, truncated at each multiple of ``every`` trees.

    All stages are computed from a single evaluation of the trees per example.
    """
    ws = Workspace(spark, data_dir, work_dir)
    trees = ws.trees(model_dir)
    examples = build_training_examples(ws.read("plays"), ws.offline.read)
    stages = range(0, trees.n_trees + 1, every)
    margins = trees.staged_margins(
        feature_vector(examples.schema, SKIP_V1.feature_names), stages
    )
    aggs = {
        "n_examples": count("*"),
        "log_loss": avg(margin_log_loss(col("value"), col(LABEL))),
        "mean_p_skip": avg(sigmoid(col("value"))),
    }
    stage_metrics = summarise_elements(
        examples, margins, stages, aggs
    ).withColumnRenamed("name", "n_trees")
    return stage_metrics.where("n_trees > 0").fillna(0, ["n_examples"])


def view_outage_impact(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure the deployed model's loss and score shift when one view is unavailable and zero-filled."""
    ws = Workspace(spark, data_dir, work_dir)
    feature_names = SKIP_V1.feature_names
    trees, examples = ws.trees(model_dir), build_training_examples(
        ws.read("plays"), ws.offline.read
    )
    outages = {"none": []} | {
        view.name: view.feature_names for view in SKIP_V1.stored_views
    }
    examples = examples.withColumn("lost", lit(0))
    margins = {
        view_name: trees.margin(
            feature_vector(
                examples.schema,
                [
                    "lost" if name in missing_features else name
                    for name in feature_names
                ],
            )
        )
        for view_name, missing_features in outages.items()
    }

    def build_outage_aggs(view_name: str) -> dict[str, Column]:
        margin = col(view_name)
        return {
            "lost_view": lit(view_name),
            "n_examples": count("*"),
            "log_loss": avg(margin_log_loss(margin, col(LABEL))),
            "mean_abs_shift": avg(F.abs(sigmoid(margin) - sigmoid(col("none")))),
        }

    return summarise(
        examples.select(LABEL, *alias_columns(margins)), map(build_outage_aggs, outages)
    )


def _probabilities(trees: TreeEnsemble, vectors: dict[str, Column]) -> list[Column]:
    return alias_columns(
        {name: sigmoid(trees.margin(vector)) for name, vector in vectors.items()}
    )
