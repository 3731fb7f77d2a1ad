"""Mix sources to target weights using capped water-filling. Sizes are word counts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from backbeat.llm.frames import left_join, salted_left_join, materialize
from backbeat.llm.words import word_count

MAX_BROADCAST_BYTES = 32 << 20
# Each source's documents are split into 2 ** 8 hash-range buckets, so no task has to sort a whole source.
_STRETCH_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, with each source capped at ``max_epochs``.

    ``weights`` maps sources to weights, or is a function that adds a ``weight`` column to a DataFrame of
    ``source`` and ``source_size``. Sources without a positive weight are excluded.
    """

    weights: Mapping[str | None, float] | Callable[[DataFrame], DataFrame]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add to each row its source's ``source_size`` and ``target``, and its own number of ``copies``.

    A document gets one copy per full epoch of its source. For the remaining partial epoch, documents are
    sampled in a seeded random order as long as that brings the source closer to its target, so the total
    ends within half a document of the target.

    A null ``source`` is treated as a regular source. A null text has no words, and sources without words
    are excluded. Rows with the same id and text all count towards the size and are sampled as a unit. The
    texts are not shuffled unless there are too many sources to broadcast.
    """
    sample_key = xxhash64(lit(config.seed), "doc_id", "text")
    doc_sizes = materialize(
        docs.select("source", sample_key.alias("draw"), word_count().alias("size"))
    )
    sources = _with_source_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    quotas = allocate_targets(materialize(sources), config.budget, config.max_epochs)
    quotas = quotas.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    quotas = left_join(quotas, _sampling_thresholds(doc_sizes, quotas), ["source"])
    quotas = materialize(
        quotas.select("source", struct(*quotas.columns[1:]).alias("copies"))
    )

    estimated_bytes = (
        quotas.agg(F.sum(coalesce(octet_length("source"), lit(0)) + 128)).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        planned = left_join(docs, broadcast(quotas), ["source"])
    else:
        planned = salted_left_join(docs, quotas, ["source"], spread_by=sample_key)
    quota = col("copies")
    copies = quota["epochs"] + when(sample_key <= quota["last_draw"], 1).otherwise(0)
    return planned.withColumns(
        {"source_size": quota.source_size, "target": quota.target, "copies": copies}
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    planned = plan_mix(
        docs.select("doc_id", "text", "source", struct("*").alias("row")), config
    )
    repeated = planned.select(
        "row", explode(array_repeat(lit(True), col("copies").cast("int")))
    )
    return repeated.select("row.*")


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Given rows of ``source``, ``source_size`` and ``weight``, replace each weight with a ``target`` size.

    Sources whose allocation exceeds their cap are clamped, and the excess is redistributed to the others
    by weight until no cap is exceeded. If the budget exceeds the sum of the caps, all end at their caps.
    Each iteration collects only three scalars to the driver, regardless of the number of sources.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = (
            sources.where(weight > 0).agg(*aggregates).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
    target = when(weight > 0, least(weight * words_per_weight, cap)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _with_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if callable(config.weights):
        return config.weights(sources).withColumn(
            "weight", col("weight").cast("double")
        )
    weight_rows = [(source, float(weight)) for source, weight in config.weights.items()]
    weights = sources.sparkSession.createDataFrame(
        weight_rows, "source string, weight double"
    )
    return left_join(sources, weights, ["source"])


def _sampling_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return, per source, the largest sample key (``draw``) included in its partial epoch."""
    size = col("size")
    bucket = shiftright("draw", 64 - _STRETCH_BITS)
    remaining_words = col("target") - col("epochs") * col("source_size")
    buckets = doc_sizes.groupBy("source", bucket.alias("stretch")).agg(
        F.sum(size).alias("size")
    )
    buckets = left_join(
        buckets, quotas.select("source", remaining_words.alias("wanted")), ["source"]
    )
    preceding_words = (
        F.sum(size).over(Window.partitionBy("source").orderBy("stretch")) - size
    )
    buckets = buckets.select(
        "source", "stretch", (col("wanted") - preceding_words).alias("wanted")
    )

    candidates = doc_sizes.groupBy("source", "draw").agg(F.sum(size).alias("size"))
    candidates = left_join(
        candidates, buckets, {"source": col("source"), "stretch": bucket}
    )
    midpoint = (
        F.sum(size).over(Window.partitionBy("source", bucket).orderBy("draw"))
        - size / 2
    )
    sampled = candidates.withColumn("midpoint", midpoint).where("midpoint < wanted")
    return sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
