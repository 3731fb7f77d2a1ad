"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training
runs in parallel on shards of the examples, and the optimiser states are averaged after every epoch.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from backbeat.llm.arrays import Ragged, mix64, split_batches, text_slices
from backbeat.llm.frames import materialize
from backbeat.llm.words import hash_words

# Word distances for pair features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Number of pseudo-examples at the base rate used to smooth each feature's class ratio.
_PRIOR_EXAMPLES = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` limits the number of labelled documents, which are sampled by a seeded hash of their
    ids. Every feature that occurs in at least ``min_toxic_examples`` distinct toxic texts gets its own
    coordinate, so only the sample limits the model size. ``alpha`` and ``beta`` set the per-coordinate
    learning rates, and ``l1`` is the per-epoch penalty that keeps most weights at exactly zero. Each shard
    of ``examples_per_shard`` examples returns at most one update per coordinate and epoch.
    """

    max_examples: int = 40_000
    min_toxic_examples: int = 2
    examples_per_shard: int = 5_000
    epochs: int = 8
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature hashes, their non-zero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. Identical texts are deduplicated into one example, which is toxic if
    any duplicate is. With no examples, every text scores 0 so that nothing is rejected.
    """
    sample = materialize(_sample_examples(docs, labels, training))
    n_examples, n_toxic = sample.agg(count("*"), F.sum("toxic")).first()
    if not n_examples:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)
    features = _select_features(sample, training)
    n_shards = math.ceil(n_examples / training.examples_per_shard)
    shard_id = pmod("text_hash", lit(n_shards)).cast("int")
    shards = _encode_examples(sample, features).repartitionById(n_shards, shard_id)
    # Unlike a staged table, a checkpoint preserves partitioning and row order across epochs.
    shards = shards.sortWithinPartitions("text_hash").checkpoint()
    scales = _log_odds_ratios(
        shards, len(features), base_rate=(n_toxic + 0.5) / (n_examples + 1)
    )

    state = np.zeros((2, len(scales)))
    for epoch in range(1, training.epochs + 1):
        shared = docs.sparkSession.sparkContext.broadcast((state, scales))
        train_fn = partial(
            _train_shard, shared=shared, l1=training.l1 * epoch, training=training
        )
        updates = shards.mapInArrow(train_fn, "at long, z double, n double").toArrow()
        state += (
            np.array(
                [
                    np.bincount(updates["at"], updates[name], len(scales))
                    for name in "zn"
                ]
            )
            / n_shards
        )
        shared.destroy()

    weights = ftrl_weights(*state, training.l1 * training.epochs, training) * scales
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is toxic. The model is broadcast to avoid a shuffle.

    Each feature counts once regardless of text length, so length alone does not dilute toxic content. Null
    and empty texts are scored using only the bias.
    """
    shared = spark.sparkContext.broadcast((model.features, model.weights))
    bias = model.bias

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = shared.value
        index = pd.Index(features)
        for texts in batches:
            for chunk in text_slices(texts):
                feature_indices = _feature_indices(texts[chunk], index)
                yield pa.array(
                    _sigmoid(
                        bias + feature_indices.sums(weights[feature_indices.values])
                    )
                )

    return score(text)


def hash_features(texts: pa.Array) -> Ragged:
    """Hash each text's words and word pairs, ignoring case and ASCII punctuation."""
    words = hash_words(pc.utf8_lower(texts), string.whitespace + string.punctuation)
    hashes = words.values
    pairs = [
        mix64(hashes * np.uint64(2 * gap + 1) + np.roll(hashes, -gap))
        for gap in PAIR_DISTANCES
    ]
    hash_matrix = np.stack([hashes, *pairs], axis=1)
    words_left = words.per_value(words.bounds[1:]) - np.arange(len(hashes))
    in_bounds = words_left[:, None] > np.array([0, *PAIR_DISTANCES])
    return Ragged(
        hash_matrix.ravel().view(np.int64), words.bounds * hash_matrix.shape[1]
    ).where(in_bounds.ravel())


def ftrl_weights(
    z: np.ndarray, n: np.ndarray, l1: float, training: TrainingConfig
) -> np.ndarray:
    """Compute FTRL weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
    thresholded_z = z - np.clip(z, -l1, l1)
    return -thresholded_z / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    l1: float,
    training: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    """Run one online training pass over a shard and yield the state deltas. The last coordinate is the bias."""
    initial_state, scales = shared.value
    z, n = initial_state.copy()
    for batch in batches:
        for feature_indices, label in zip(
            Ragged.from_arrow(batch["present"]), batch["toxic"].to_numpy()
        ):
            indices = np.append(feature_indices, len(scales) - 1)
            values = scales[indices]
            old_z = z[indices]
            old_n = n[indices]
            weights = ftrl_weights(old_z, old_n, l1, training)
            gradient = (_sigmoid(np.sum(weights * values)) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
            )
    updated = np.flatnonzero(z != initial_state[0])
    yield pa.record_batch(
        {
            "at": updated,
            "z": (z - initial_state[0])[updated],
            "n": (n - initial_state[1])[updated],
        }
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    label = col("toxic").cast("int")
    valid_labels = labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max(label).alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64(lit(training.seed), "doc_id")).limit(
        training.max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    by_text = texts.groupBy(
        xxhash64(lit(training.seed), "text").alias("text_hash"), "text"
    )
    return by_text.agg(F.max("toxic").alias("toxic"))


def _select_features(sample: DataFrame, training: TrainingConfig) -> np.ndarray:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"feature": hash_features(batch["text"]).distinct().values}
            )

    toxic_features = (
        sample.where("toxic = 1")
        .select("text")
        .mapInArrow(extract_features, "feature long")
    )
    counts = (
        toxic_features.groupBy("feature")
        .count()
        .where(col("count") >= training.min_toxic_examples)
    )
    return (
        counts.toArrow()
        .sort_by([("count", "descending"), ("feature", "ascending")])["feature"]
        .to_numpy()
    )


def _encode_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    shared = sample.sparkSession.sparkContext.broadcast(features)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(shared.value)
        for batch in split_batches(batches):
            feature_indices = _feature_indices(batch["text"], index).to_arrow()
            yield batch.select(["text_hash", "toxic"]).append_column(
                "present", feature_indices
            )

    return sample.mapInArrow(encode, "text_hash long, toxic int, present array<int>")


def _log_odds_ratios(
    examples: DataFrame, n_features: int, base_rate: float
) -> np.ndarray:
    """Return the scale of each feature, followed by 1 for the bias.

    Features are scaled by their log odds ratio (Wang and Manning, 2012), which prevents the hundreds of
    neutral words in a text from dominating the gradients of the few informative ones.
    """
    occurrences = examples.select(explode("present").alias("at"), "toxic")
    counts = (
        occurrences.groupBy("at")
        .agg(count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    n = counts["n"].to_numpy()
    n_toxic = counts["toxic"].to_numpy()
    rates = (n_toxic + _PRIOR_EXAMPLES * base_rate) / (n + _PRIOR_EXAMPLES)
    scales = np.ones(n_features + 1)
    scales[counts["at"].to_numpy()] = np.log(
        rates / (1 - rates) * (1 - base_rate) / base_rate
    )
    return scales


def _feature_indices(texts: pa.Array, index: pd.Index) -> Ragged:
    """Return the distinct positions in ``index`` of each text's features."""
    features = hash_features(texts)
    positions = index.get_indexer(features.values).astype(np.int32)
    return Ragged(positions, features.bounds).where(positions >= 0).distinct()


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -margin))
