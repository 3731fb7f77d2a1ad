"""Tests for the toxicity classifier on held-out texts. The toxic terms are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from backbeat.llm.toxicity import TrainingConfig, fit_toxicity, hash_features, toxicity
from tests.llm.corpus import documents
from tests.support import frame

LABEL_SCHEMA = "doc_id long, toxic int"


def test_features_are_unigrams_and_skip_grams_within_each_text():
    texts = ["a b c d e", "A, b; C-d\nE!", "a x c", "c a", None, "É", "é"]
    baseline, punctuated, with_gap, reordered, null, upper, lower = map(
        set, hash_features(pa.array(texts))
    )
    assert len(baseline) == 5 + 4 + 3 + 2 and baseline == punctuated
    assert (len(baseline & with_gap), len(baseline & reordered)) == (3, 2)
    assert not null and upper == lower


def test_sparse_model_learns_toxic_unigram_and_skip_gram(spark, prose):
    def make_example(doc_id: int) -> tuple[str, int]:
        """Build a labelled text. Non-toxic texts contain both phrase words too, so only a skip-gram separates them."""
        middle = [
            "grimble",
            f"go {prose.text(1)} away",
            *[f"away {prose.text(5)} go"] * 6,
        ][doc_id % 8]
        return f"{prose.text(prose.randint(5, 80))} {middle} {prose.text(10)}", int(
            doc_id % 8 < 2
        )

    examples = [(doc_id, *make_example(doc_id)) for doc_id in range(1600)]
    non_toxic_rows = [(*row, 0) for row in prose.odd_rows()]
    docs = documents(
        spark,
        [*examples, *non_toxic_rows, (8000, f"{prose.text(20_000)} GRIMBLE!", 1)],
        "toxic int",
    )
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in examples[:1200]] + [
        (0, 1),
        (None, 1),
        (9001, None),
    ]
    model = fit_toxicity(
        docs,
        frame(spark, label_rows, LABEL_SCHEMA),
        TrainingConfig(examples_per_shard=600, epochs=4),
    )

    scored = docs.where("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 1199")
    scored = scored.select("toxic", toxicity(spark, model).alias("score")).toPandas()
    assert len(scored) == 401 + len(non_toxic_rows) and scored.score.between(0, 1).all()
    assert ((scored.score >= 0.3) == scored.toxic).all()
    assert len(model.features) < 100


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark, [(doc_id, f"w{doc_id} w{doc_id + 1}") for doc_id in range(300)]
    )
    labels = docs.select("doc_id", (col("doc_id") < 150).cast("int").alias("toxic"))
    config = TrainingConfig(max_examples=20, min_toxic_examples=1, epochs=1, l1=0)
    model, repartitioned_model = (
        fit_toxicity(df, labels, config) for df in (docs, docs.repartition(3))
    )
    assert 0 < len(model.features) <= 3 * 20
    np.testing.assert_allclose(model.weights, repartitioned_model.weights)


def test_rare_toxic_feature_gets_weight_despite_many_more_frequent_features(spark):
    neutral_text = " ".join(f"w{i}" for i in range(70_000))
    toxic_texts = [f"{neutral_text} end{i}" for i in range(3)] + [
        "grimble one",
        "grimble two",
    ]
    docs = documents(spark, enumerate(toxic_texts + [f"text {i}" for i in range(20)]))
    labels = docs.select(
        "doc_id", (col("doc_id") < len(toxic_texts)).cast("int").alias("toxic")
    )
    model = fit_toxicity(docs, labels, TrainingConfig(epochs=1))
    (rare_feature,) = hash_features(pa.array(["grimble"])).values
    assert model.weights[model.features == rare_feature].sum() > 0


def test_rejects_nothing_when_trained_without_toxic_examples(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)])
    for label_rows in [], [(doc_id, 0) for doc_id in range(50)]:
        model = fit_toxicity(
            docs, frame(spark, label_rows, LABEL_SCHEMA), TrainingConfig(epochs=1)
        )
        assert docs.where(toxicity(spark, model) >= 0.3).isEmpty()
