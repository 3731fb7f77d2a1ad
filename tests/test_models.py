"""Tests for models and metrics against reference implementations on small arrays."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, inline

from backbeat.functions.encoding import feature_vector, sigmoid
from backbeat.ml import trees
from backbeat.ml.boosting import BoostedModel, BoostingConfig, load_trees
from backbeat.ml.calibration import Calibration
from backbeat.ml.effects import fit_crossed_effects
from backbeat.ml.linear import LogisticModel
from backbeat.ml.trees import TREES_SCHEMA, TreeEnsemble
from backbeat.plans.workspace import Workspace
from backbeat.session import stage
from tests.support import assert_rows, frame, collect_sorted_rows

FEATURES = ["rate", "plays", "weekend", "constant"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([rate, rate, None]),
            rng.randrange(10**6),
            rng.random() < 0.3,
            7,
            rng.random() < rate,
        )
        for rate in np.linspace(0, 1, 400).tolist()
    ]
    schema = "rate float, plays long, weekend boolean, constant int, label boolean"
    return stage(frame(spark, rows, schema).coalesce(2))


def test_saved_and_truncated_boosted_models_match_fitted_scores(
    spark, examples, work_dir
):
    config = BoostingConfig(n_trees=4, max_depth=2)
    model = BoostedModel.fit(examples, FEATURES, config)
    model.save(spark, work_dir)
    reordered_df = examples.select(*reversed(examples.columns)).fillna(0)
    scored_df = BoostedModel.load(spark, work_dir).score(reordered_df, "p")
    assert_rows(
        scored_df.select("plays", "p"),
        collect_sorted_rows(model.score(examples, "p").select("plays", "p")),
    )

    model.first_trees(spark, 2).save(spark, work_dir)
    small_model = BoostedModel.fit(examples, FEATURES, replace(config, n_trees=2))
    assert_rows(
        BoostedModel.load(spark, work_dir).score(examples, "p"),
        collect_sorted_rows(small_model.score(examples, "p")),
    )


def test_loaded_tree_ensemble_matches_boosted_model_scores(spark, examples, work_dir):
    model = BoostedModel.fit(examples, FEATURES, BoostingConfig(n_trees=3, max_depth=3))
    model.save(spark, work_dir)
    features = FEATURES[::-1]
    trees_df = load_trees(spark, work_dir, features)
    assert trees_df.schema.simpleString() == TREES_SCHEMA.simpleString()

    thresholds = (
        trees_df.select(inline("nodes"))
        .where(col("feature") == features.index("rate"))
        .toPandas()
        .threshold
    )
    boundary_rates = [*thresholds, *np.nextafter(thresholds, np.float32(0)), None]
    boundary_df = frame(
        spark, [(rate, 5, True, 7, True) for rate in boundary_rates], examples.schema
    )
    scored_df = model.score(examples.union(boundary_df), "by_spark")
    margin = TreeEnsemble(trees_df, len(features)).margin(
        feature_vector(scored_df.schema, features)
    )
    scores = scored_df.withColumn("by_table", sigmoid(margin)).toPandas()
    np.testing.assert_allclose(scores.by_table, scores.by_spark, atol=1e-6)


def test_missing_model_or_empty_training_set_raises(
    spark, examples, small_dir, work_dir
):
    with pytest.raises(FileNotFoundError, match="no model has been saved"):
        BoostedModel.load(spark, work_dir)
    with pytest.raises(ValueError, match="one model file named skip_v0"):
        Workspace(spark, small_dir).model_file("skip_v0")
    with pytest.raises(ValueError, match="no labelled examples"):
        BoostedModel.fit(examples.limit(0), FEATURES, BoostingConfig())


def test_logistic_regression_matches_newtons_method(spark, examples, work_dir):
    penalty = 0.005
    LogisticModel.fit(examples, FEATURES, penalty).save(spark, work_dir)
    scored_pdf = LogisticModel.load(spark, work_dir).score(examples, "p").toPandas()
    features = scored_pdf[FEATURES[:3]].astype(float).fillna(0).to_numpy()
    design = np.column_stack(
        [
            np.ones(len(features)),
            (features - features.mean(axis=0)) / features.std(axis=0),
        ]
    )
    ridge = np.diag([0, 1, 1, 1]) * 2 * penalty * len(features)
    weights = np.zeros(4)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - scored_pdf["label"]) + ridge @ weights
        weights -= np.linalg.solve(design.T * (p * (1 - p)) @ design + ridge, gradient)
    np.testing.assert_allclose(scored_pdf["p"], p, atol=1e-7)


def test_calibration_matches_isotonic_regression(spark, work_dir):
    rng = np.random.default_rng(1)
    scores = np.linspace(0, 1, 40)
    sizes = rng.integers(1, 9, 40)
    positives = rng.binomial(sizes, scores)

    def compute_isotonic_value(index: int) -> float:
        return max(
            min(
                positives[start:stop].sum() / sizes[start:stop].sum()
                for stop in range(index + 1, 41)
            )
            for start in range(index + 1)
        )

    counts = frame(
        spark, zip(scores, sizes, positives), "score double, n long, positives long"
    )
    Calibration.fit(counts, "score", "n", "positives").save(spark, work_dir)
    calibrated_df = (
        Calibration.load(spark, work_dir)
        .apply(counts, "score", "p")
        .select("score", "p")
    )
    assert_rows(calibrated_df, zip(scores, map(compute_isotonic_value, range(40))))


def test_crossed_effects_solve_the_normal_equations(spark):
    choice = random.Random(1).choice
    users = ["", "same", "u1", "u2", "u3"]
    tracks = ["same", "t1", "t2", "t3"]
    plays = [
        (choice([*users, "u1", "u1"]), choice(tracks), choice([True, False]))
        for _ in range(60)
    ]
    levels = [("user", name) for name in users] + [("track", name) for name in tracks]
    design = 1.0 * np.array(
        [
            [level in (("user", u), ("track", t)) for level in levels]
            for u, t, _ in plays
        ]
    )
    outcomes = np.array([skipped for *_, skipped in plays], float)
    effects = np.linalg.solve(
        design.T @ design + 2 * np.eye(9), design.T @ (outcomes - outcomes.mean())
    )

    observations = frame(spark, plays, "user string, track string, skipped boolean")
    result = fit_crossed_effects(observations, "user", "track", "skipped", penalty=2)
    expected = zip(*zip(*levels), design.sum(axis=0), [outcomes.mean()] * 9, effects)
    assert_rows(result, expected)
    assert fit_crossed_effects(
        observations.limit(0), "user", "track", "skipped", penalty=2
    ).isEmpty()


def random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a random perfect binary tree where node ``n`` has children ``2n + 1`` and ``2n + 2``."""
    splits = [
        {
            "feature": rng.randrange(3),
            "threshold": rng.choice([-1.0, 0.0, 0.5, 2.0]),
            "yes_node": 2 * node_id + 1,
            "no_node": 2 * node_id + 2,
            "missing_node": 2 * node_id + rng.choice([1, 2]),
        }
        for node_id in range(2**depth - 1)
    ]
    return splits + [{"leaf": rng.randrange(-64, 64) / 64} for _ in range(2**depth)]


def predict_tree(nodes: list[dict], vector: list[float | None]) -> float:
    node = nodes[0]
    while "leaf" not in node:
        value = vector[node["feature"]]
        branch = (
            "missing_node"
            if value is None
            else "yes_node" if value < node["threshold"] else "no_node"
        )
        node = nodes[node[branch]]
    return node["leaf"]


def test_staged_margins_match_reference_tree_traversal(spark):
    rng = random.Random(1)
    forest = [random_tree(rng, depth) for depth in (3, 0, 8, 1, 6)]
    vectors = [
        [rng.choice([None, -3.0, -1.0, 0.0, 0.25, 0.5, 2.0]) for _ in range(4)]
        for _ in range(600)
    ]
    model = TreeEnsemble(
        frame(spark, reversed(list(enumerate(forest))), TREES_SCHEMA), n_features=4
    )
    df = frame(spark, zip(vectors), "vector array<float>").coalesce(1)
    result = df.select("vector", model.staged_margins(col("vector"), [0, 2, 5]))
    expected = [
        (v, [sum(predict_tree(nodes, v) for nodes in forest[:n]) for n in (0, 2, 5)])
        for v in vectors
    ]
    assert_rows(result, expected)


def test_rejects_ensemble_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="has 15 nodes"):
        TreeEnsemble(
            frame(spark, [(0, random_tree(random.Random(1), 3))], TREES_SCHEMA),
            n_features=3,
        )
