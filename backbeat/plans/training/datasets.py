"""Labels and training sets built with point-in-time feature joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
)

from backbeat.definitions import EVENT_TIME, LABEL, OnDemandView
from backbeat.functions.encoding import feature_vector
from backbeat.operators.frames import summarise_elements, union_all
from backbeat.operators.on_demand import apply_on_demand
from backbeat.operators.retrieval import get_historical_features, join_views_as_of
from backbeat.operators.sampling import sample_by_hash
from backbeat.plans.features import (
    build_labels,
    build_training_examples,
    get_valid_labels,
)
from backbeat.plans.service import REQUEST_FEATURES, SKIP_V1, TRACK_REALTIME
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import REQUEST_EPOCH
from backbeat.sources.tables import Table


def historical_training_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return a label for each play, joined with the eleven features as of its event time.

    Each view contributes its latest row at or before the play and within its TTL, or nulls if there
    is none. This prevents future data from leaking into the training set.
    """
    ws = Workspace(spark, data_dir, work_dir)
    return get_historical_features(build_labels(ws.history()), SKIP_V1, ws.offline.read)


def asof_join_track_realtime(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """As-of join each play to the realtime view, returning the matched feature row and its age."""
    ws = Workspace(spark, data_dir, work_dir)
    view = TRACK_REALTIME
    plays = ws.history().select("event_id", "track_id", EVENT_TIME)
    feature_time = col(f"{view.name}.{EVENT_TIME}")
    return join_views_as_of(plays, [view], ws.offline.read).select(
        *plays.columns,
        feature_time.alias("feature_timestamp"),
        (unix_micros(EVENT_TIME) - unix_micros(feature_time)).alias("age_us"),
        *[f"{view.name}.{name}" for name in view.feature_names],
    )


def label_sample(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    size: int = 10_000,
) -> DataFrame:
    """Deterministically sample distinct labels by event ID hash, for quick training runs."""
    labels = get_valid_labels(Workspace(spark, data_dir, work_dir).history())
    return sample_by_hash(labels, "event_id", size)


def on_demand_request_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    view: OnDemandView = REQUEST_FEATURES,
) -> DataFrame:
    """Apply an on-demand view to both the training labels and the serving requests."""
    ws = Workspace(spark, data_dir, work_dir)
    inputs_by_side = {
        "training": build_labels(ws.history()).withColumnRenamed("event_id", "row_id"),
        "serving": ws.read("predict_requests").withColumnRenamed(
            "request_id", "row_id"
        ),
    }
    return union_all(
        apply_on_demand(df, view).select(
            lit(side).alias("side"), "row_id", REQUEST_EPOCH, *view.feature_names
        )
        for side, df in inputs_by_side.items()
    )


def export_training_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export examples as framework-agnostic float vectors in model feature order, with 0/1 labels.

    Null features are filled with 0 to match serving. The feature order is stored in the table's
    ``notes`` and in the vector column's metadata in every file.
    """
    ws = Workspace(spark, data_dir, work_dir)
    examples = build_training_examples(ws.history(), ws.offline.read)
    metadata = {"feature_names": SKIP_V1.feature_names}
    vector = feature_vector(examples.schema, SKIP_V1.feature_names).alias(
        "feature_vector", metadata=metadata
    )
    matrix = examples.select("event_id", col(LABEL).cast("int"), vector)
    table = Table(spark, ws.path("training/matrix"), matrix.schema)
    table.replace(matrix, notes=metadata)
    return table.read()


def training_feature_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each feature's null count, summary statistics and label correlation in a single pass."""
    ws = Workspace(spark, data_dir, work_dir)
    feature_names = SKIP_V1.feature_names
    value = col("value")
    label = when(value.isNotNull(), col(LABEL).cast("double"))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    aggregates = {
        "n_rows": count("*"),
        "n_null": count_if(value.isNull()),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "std_dev": stddev_pop(value),
        "label_correlation": when(F.min(value) < F.max(value), correlation),
    }
    examples = build_training_examples(ws.history(), ws.offline.read)
    feature_values = array(*[col(name).cast("double") for name in feature_names])
    profile = summarise_elements(examples, feature_values, feature_names, aggregates)
    return profile.withColumnRenamed("name", "feature").fillna(0, ["n_rows", "n_null"])
