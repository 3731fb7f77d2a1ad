"""Corpus jobs and their production settings. Each reads Parquet tables from the directory ``data_dir``.

Reports take ``(spark, data_dir)``. Stages take ``(spark, docs, data_dir)`` and return documents, so they
can be chained.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    transform,
    when,
)

from backbeat.llm.decontamination import flag_contamination, drop_contaminated
from backbeat.llm.mixing import MixConfig, mix_sources, plan_mix
from backbeat.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from backbeat.llm.passages import find_passages, remove_passages
from backbeat.llm.secret_scan import with_secrets
from backbeat.llm.sharding import write_shards
from backbeat.llm.suffix_tree import fit_suffix_tree, score_texts
from backbeat.llm.toxicity import fit_toxicity, toxicity
from backbeat.llm.url_filter import UrlRule, classify_urls
from backbeat.llm.words import word_count
from backbeat.session import scratch_dir

N_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
# Weights are assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)
# Secret kinds detected by pattern alone, without checksum validation.
BASE_SECRET_KINDS = ("assign", "access", "hex")
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# A page counts against its host if its visible word count or letter ratio is below these thresholds.
MIN_PAGE_WORDS, MIN_LETTER_SHARE = 50, 0.8
# Markup stripped to get the visible text: scripts, styles, tags and character references.
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>|&#?\w++;"


def _assign_cyclic_weights(sources: DataFrame) -> DataFrame:
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", get(lit(list(WEIGHT_CYCLE)), rank % len(WEIGHT_CYCLE))
    )


MIX_CONFIG = MixConfig(_assign_cyclic_weights, budget=1.5, max_epochs=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that also occur in an earlier document."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return remove_passages(docs, find_passages(docs))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards and return each stored document's location, size and checksum.

    The ``law`` column records that shards are balanced by row count. Assignments do not carry over to a
    different shard count, so ``grown_shard`` is null.
    """
    return shard_stage(spark, read_table(spark, data_dir), data_dir).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 8).alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, counts and a digest for the base secret kinds, and the spans of all secrets."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return with_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            array_size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ],
        sha2(format_spans(filter_secrets(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, its source's size and target, and how many words it contributes to the mix."""
    planned = plan_mix(read_table(spark, data_dir), MIX_CONFIG).withColumn(
        "size", word_count()
    )
    sampled_words = col("size") * col("copies")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir)
    held_out = _fold_id(4) == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity(spark, model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at 0.85 similarity, and whether the document is kept."""
    return cluster_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(percent=85)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items in each document, whether verbatim or with names and numbers changed."""
    return flag_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained with a 10% holdout."""
    docs = read_table(spark, data_dir)
    held_out = _fold_id(10) == 0
    tree = fit_suffix_tree(docs.where(~held_out))
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the curated rules, falling back to its host's rate of low-quality pages."""
    pages = read_table(spark, data_dir, "pages")
    page_texts = pages.select(
        "url", regexp_replace("html", MARKUP_PATTERN, " ").alias("shown")
    )
    outcomes = page_texts.select("url", _is_low_quality(col("shown")).alias("bad"))
    classified = classify_urls(pages.select("page_id", "url"), outcomes, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop the documents it flags. Without labels, all are kept."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(spark, model) < TOXICITY_THRESHOLD)


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster at 0.8 similarity. Empty texts are kept."""
    return drop_near_duplicates(docs)


def decontamination_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the words. Repeated documents keep their id."""
    return mix_sources(docs, MIX_CONFIG)


def shard_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all rows as shuffled shards in the shared directory, and return them with their shard and slot."""
    return write_shards(docs, scratch_dir(spark, "shards"), N_SHARDS)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_low_quality(visible_text: Column) -> Column:
    """Check whether a page's word count or letter ratio is too low. Return null if it was not fetched."""
    n_visible, n_letters = (
        length(regexp_replace(visible_text, pattern, ""))
        for pattern in (r"\s+", r"\P{L}+")
    )
    below_threshold = (word_count(visible_text) < MIN_PAGE_WORDS) | (
        n_letters < MIN_LETTER_SHARE * n_visible
    )
    return when(visible_text.isNotNull(), below_threshold)
