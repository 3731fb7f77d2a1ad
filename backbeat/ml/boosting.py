"""Gradient-boosted trees as a Spark ML model, stored together with its feature order."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from backbeat.definitions import LABEL
from backbeat.functions.encoding import feature_vector
from backbeat.ml.histograms import Tree, bin_edges, boost
from backbeat.ml.store import ModelStore
from backbeat.session import scratch_dir, shared_dir

_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. Training takes one pass over the data per tree and depth level.

    All examples are used for training unless ``max_fit_rows`` limits it to a seeded sample of about that
    size. Scores and metrics always cover all examples.
    """

    n_trees: int = 200
    max_depth: int = 6
    step_size: float = 0.05
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = 42
    max_fit_rows: int | None = None


@dataclass(frozen=True)
class BoostedModel:
    """A fitted classifier that assembles its own training and scoring vectors, filling nulls with 0."""

    trees: GBTClassificationModel
    feature_names: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_names: Sequence[str],
        config: BoostingConfig,
        core_fraction: float = 1.0,
    ) -> "BoostedModel":
        """Train on ``label`` with log loss. ``train_df`` is read several times, so materialise it first.

        Concurrent fits should each set ``core_fraction``. Otherwise each launches a task on every core
        for every pass, and they queue behind each other. The value does not affect the fitted model.
        """
        spark = train_df.sparkSession
        label = col(LABEL).cast("int")
        shared_dir(spark)
        label = when(label.isin(0, 1), label).otherwise(
            raise_error(lit("labels must be 0 or 1"))
        )
        features = feature_vector(train_df.schema, feature_names)
        matrix_df = train_df.select(features.alias("features"), label.alias("label"))
        n_rows = matrix_df.count()
        if not n_rows:
            raise ValueError("there are no labelled examples to fit a model to")
        if config.max_fit_rows is not None and n_rows > config.max_fit_rows:
            matrix_df = matrix_df.sample(
                fraction=config.max_fit_rows / n_rows, seed=config.seed
            )
            n_rows = config.max_fit_rows
        edges = bin_edges(matrix_df, n_rows, config.max_bins, config.seed)
        weights = [1.0] + [float(config.step_size)] * (config.n_trees - 1)
        trees = boost(
            matrix_df,
            n_rows,
            edges,
            weights,
            config.max_depth,
            config.min_leaf_rows,
            core_fraction,
        )
        return cls(
            _as_spark_model(spark, trees, weights, edges, config), tuple(feature_names)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load the latest model saved at ``path``."""
        model_dir, metadata = ModelStore(spark, path).current()
        return cls(
            GBTClassificationModel.load(model_dir), tuple(metadata["feature_names"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "feature_names": self.feature_names,
            "tree_weights": self.trees.treeWeights,
        }
        ModelStore(spark, path).publish(self.trees.save, metadata)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 as ``output_col``."""
        column_params = {
            self.trees.featuresCol: "_vector",
            self.trees.rawPredictionCol: "",
            self.trees.predictionCol: "",
            self.trees.probabilityCol: "_probabilities",
        }
        scored_df = self.trees.transform(
            _with_feature_vector(df, self.feature_names), column_params
        )
        probability = vector_to_array(col("_probabilities"))[1]
        return scored_df.withColumn(output_col, probability).drop(
            "_vector", "_probabilities"
        )

    def first_trees(self, spark: SparkSession, n_trees: int) -> "BoostedModel":
        """Return the model truncated to its first ``n_trees`` trees, as if training had stopped there."""
        gateway = spark.sparkContext._gateway
        java_model = self.trees._java_obj
        ml = gateway.jvm.org.apache.spark.ml
        n_trees = min(n_trees, self.trees.getNumTrees)

        def copy_prefix(array: JavaArray, element_type: JavaClass) -> JavaArray:
            prefix = gateway.new_array(element_type, n_trees)
            gateway.jvm.java.lang.System.arraycopy(array, 0, prefix, 0, n_trees)
            return prefix

        # PySpark does not expose a model constructor, so call the JVM one directly.
        truncated_model = ml.classification.GBTClassificationModel(
            java_model.uid(),
            copy_prefix(java_model.trees(), ml.regression.DecisionTreeRegressionModel),
            copy_prefix(java_model.treeWeights(), gateway.jvm.double),
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        return BoostedModel(
            GBTClassificationModel._from_java(truncated_model), self.feature_names
        )


def load_trees(
    spark: SparkSession, path: str, feature_order: Sequence[str]
) -> DataFrame:
    """Load the latest model at ``path`` as a ``trees.TREES_SCHEMA`` table for vectors in ``feature_order``."""
    model_dir, metadata = ModelStore(spark, path).current()
    feature_indices = lit(
        [list(feature_order).index(name) for name in metadata["feature_names"]]
    )
    # Spark branches left when value <= threshold, and its log-odds are twice the weighted sum of leaves.
    threshold = get("split.leftCategoriesOrThreshold", 0)
    left = col("leftChild")
    right = col("rightChild")
    split_fields = {
        "feature": get(feature_indices, col("split.featureIndex")),
        "threshold": _next_float_above(threshold),
        "yes_node": left,
        "no_node": right,
        "missing_node": when(threshold >= 0, left).otherwise(right),
    }
    weight = get(lit(metadata["tree_weights"]), "treeID")
    leaf = when(left < 0, 2 * weight * col("prediction")).cast("float").alias("leaf")
    node = struct(
        *[when(left >= 0, value).alias(name) for name, value in split_fields.items()],
        leaf,
    )
    return (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .groupBy(col("treeID").cast("long").alias("tree_id"))
        .agg(
            sort_array(collect_list(struct("id", node.alias("node"))))["node"].alias(
                "nodes"
            )
        )
    )


def _as_spark_model(
    spark: SparkSession,
    trees: list[Tree],
    weights: list[float],
    edges: list[np.ndarray],
    config: BoostingConfig,
) -> GBTClassificationModel:
    """Write the trees in Spark ML's saved format and load them back, as PySpark has no model constructor."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "uid": uuid.uuid4().hex,
            "timestamp": int(time.time() * 1e3),
            "sparkVersion": spark.version,
        }
        fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | fields | extra_fields)

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    tree_params = {
        "impurity": "variance",
        "maxDepth": config.max_depth,
        "minInstancesPerNode": config.min_leaf_rows,
        "maxBins": config.max_bins,
        "seed": config.seed,
    }
    params = tree_params | {
        "maxIter": config.n_trees,
        "stepSize": float(config.step_size),
        "labelCol": LABEL,
    }
    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    metadata = build_metadata(
        "classification.GBTClassificationModel",
        params | {"featuresCol": "_vector"},
        **sizes,
    )
    tree_rows = [
        (
            tree_id,
            build_metadata("regression.DecisionTreeRegressionModel", tree_params),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialise_nodes(tree, edges)
    ]
    model_dir = scratch_dir(spark, "model")
    create_df([(metadata,)], "value string").write.text(f"{model_dir}/metadata")
    create_df(tree_rows, _SAVED_TREES_SCHEMA).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    create_df(node_rows, _SAVED_NODES_SCHEMA).write.parquet(f"{model_dir}/data")
    return GBTClassificationModel.load(model_dir)


def _serialise_nodes(tree: Tree, edges: list[np.ndarray]) -> Iterator[tuple]:
    """Yield node rows in preorder. Impurity is NaN because gains are computed without squared residuals."""
    node_ids = {
        heap_index: node_id for node_id, heap_index in enumerate(sorted(tree, key=bin))
    }
    for heap_index, node_id in node_ids.items():
        node = tree[heap_index]
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node.feature is not None:
            split = node.feature, [float(edges[node.feature][node.bin])], -1
            split_fields = (
                node.gain,
                node_ids[2 * heap_index],
                node_ids[2 * heap_index + 1],
                split,
            )
        yield node_id, node.mean, np.nan, [
            float(node.n_rows),
            node.total,
            np.nan,
        ], node.n_rows, *split_fields


def _next_float_above(threshold: Column) -> Column:
    nearest = threshold.cast("float")
    # The increment is between 0.5 and 1.5 ULP, so the sum rounds to the next float.
    increment = greatest(F.abs(nearest) * 0.7 * 2.0**-23, lit(2.0**-149))
    return when(nearest > threshold, nearest).otherwise(
        (nearest + increment).cast("float")
    )


def _with_feature_vector(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_vector", array_to_vector(feature_vector(df.schema, feature_names))
    )
