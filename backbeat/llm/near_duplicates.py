"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets ``m`` half keys of a few minhashes each, and every pair of half keys forms the key of one
LSH table (Andoni and Indyk, 2006). This yields ``m * (m - 1) / 2`` tables from only ``m`` half keys.

Buckets are never expanded into candidate pairs. Each bucket is assigned a leader document, and buckets with
the same leader form a cell. Tasks verify each cell against full shingle sets and return its spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from backbeat.llm.arrays import Ragged, random_uint64, mix64, split_batches
from backbeat.llm.components import connected_components
from backbeat.llm.frames import (
    salted_left_join,
    deduplicate_by_id,
    materialize,
    with_group_totals,
    anti_join,
)
from backbeat.llm.words import hash_words, shingles

# Minimum weight of a document, in shingles, when sizing blocks. This also bounds the rows per block.
_MIN_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each half key combines ``half_width`` minhashes. The number of half keys is chosen so that a pair exactly
    at the threshold shares no bucket with probability at most ``miss_rate``; more similar pairs are missed
    far less often. A task verifies at most two blocks of about ``block_shingles`` shingles at a time.
    """

    percent: int = 80
    shingle_words: int = 5
    half_width: int = 3
    miss_rate: float = 1e-6
    block_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.miss_rate <= 0:
            raise ValueError("percent must be from 1 to 100, and miss_rate positive")

    @property
    def n_halves(self) -> int:
        """The minimum number of half keys needed to meet ``miss_rate`` at the similarity threshold."""
        p_match = (self.percent / 100) ** self.half_width
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= self.miss_rate
        )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        return shingles(hash_words(texts), self.shingle_words).distinct()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each id.

    ``component_id`` is the smallest id in the connected component, and that document is marked as kept.
    A text shorter than one shingle counts as a single shingle. Null and empty texts have no shingles and
    never match. Rows with a null id are dropped, and duplicate ids are resolved by ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(docs).select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, config))
    first_doc = F.min(struct("doc_id", "n_shingles", "halves")).alias("first")
    unique_sketches = sketches.where("n_shingles > 0").groupBy("digest").agg(first_doc)
    unique_sketches = materialize(unique_sketches.select("digest", "first.*"))

    cells = materialize(_cells(unique_sketches))
    candidates = unique_sketches.select("doc_id", "n_shingles").join(
        cells, "doc_id", "semi"
    )
    candidates = materialize(candidates.join(texts, "doc_id"))
    linkable = cells.join(
        _find_unlinkable_candidates(candidates, config), "doc_id", "anti"
    ).where("doc_id != leader")
    members = linkable.unionByName(cells.where("doc_id = leader"))
    components = connected_components(_verified_links(members, candidates, config))

    clusters = unique_sketches.join(components, col("doc_id") == col("node"), "left")
    clusters = clusters.select(
        "digest", coalesce("component", "doc_id").alias("component_id")
    )
    clustered = salted_left_join(
        sketches, clusters, ["digest"], spread_by=col("doc_id")
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = component_id == col("doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per ``cluster_near_duplicates`` cluster, plus all rows with a null id."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = materialize(
        cluster_near_duplicates(unique_docs, config).where("NOT kept").select("doc_id")
    )
    return anti_join(unique_docs, duplicate_ids, ["doc_id"]).union(
        docs.where("doc_id IS NULL")
    )


def compute_half_keys(shingle_sets: Ragged, config: SimilarityConfig) -> np.ndarray:
    """Return one row of half keys per shingle set. Keys at different positions never match."""
    non_empty = shingle_sets.sizes > 0
    values = shingle_sets.values.astype(np.uint32)
    starts = shingle_sets.bounds[:-1][non_empty]
    shape = config.n_halves, config.half_width, 2
    permutations = (
        random_uint64(np.prod(shape), config.seed).astype(np.uint32).reshape(shape)
    )
    keys = np.tile(random_uint64(config.n_halves, ~config.seed), (len(shingle_sets), 1))
    for half_idx, coefficients in enumerate(permutations):
        for multiplier, offset in coefficients:
            minhashes = np.minimum.reduceat(values * (multiplier | 1) + offset, starts)
            keys[non_empty, half_idx] = mix64(keys[non_empty, half_idx] + minhashes)
    return keys


def cluster_similar_sets(
    shingle_sets: Ragged, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Merge the cluster ``labels`` of all similar sets, skipping pairs already in the same cluster.

    Intersection sizes are computed from bitmaps of the shingles that occur in more than one set.
    """
    sizes = shingle_sets.sizes
    _, shingle_ids, doc_freq = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    shared = Ragged(
        (np.cumsum(doc_freq > 1) - 1)[shingle_ids], shingle_sets.bounds
    ).where(doc_freq[shingle_ids] > 1)
    candidates = np.flatnonzero(100 * shared.sizes >= percent * sizes)
    bitmaps = np.zeros(
        (len(shingle_sets), np.count_nonzero(doc_freq > 1) // 64 + 1), np.uint64
    )
    positions = (
        shared.per_value(np.arange(len(shingle_sets))) * bitmaps.shape[1]
        + shared.values // 64
    )
    np.add.at(
        bitmaps.reshape(-1),
        positions,
        np.uint64(1) << (shared.values % 64).astype(np.uint64),
    )

    labels = labels.copy()
    for next_idx, current in enumerate(candidates, start=1):
        others = candidates[next_idx:][labels[candidates[next_idx:]] != labels[current]]
        if not len(others):
            break
        n_common = np.bitwise_count(bitmaps[others] & bitmaps[current]).sum(
            axis=1, dtype=np.int64
        )
        matches = others[
            100 * n_common >= percent * (sizes[others] + sizes[current] - n_common)
        ]
        if len(matches):
            merge_mask = np.isin(labels, labels[np.append(matches, current)])
            labels[merge_mask] = labels[merge_mask].min()
    return labels


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = config.sets(batch["text"])
            keys = compute_half_keys(shingle_sets, config)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": [xxh3_128_digest(row) for row in shingle_sets],
                    "halves": Ragged.of_sizes(
                        keys.ravel(), np.full(*keys.shape)
                    ).to_arrow(),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, halves array<long>",
    )


def _cells(sketches: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id)`` rows such that any two documents in the same bucket share a leader.

    A half key unique to one document cannot be part of a shared table key, so it is dropped before
    pairing. The leader is the member with the most frequent half keys, which tends to be the text
    that the others were copied from.
    """
    doc_id = col("doc_id")
    is_shared = col("n") > 1
    half_keys = sketches.select(doc_id, explode("halves").alias("half"))
    half_keys = with_group_totals(
        half_keys, ["half"], {"n": F.count("*")}, doc_id, having=is_shared
    ).groupBy(doc_id)
    per_doc = materialize(
        half_keys.agg(
            collect_list("half").alias("halves"), F.sum("n").alias("popularity")
        )
    )
    pairs = per_doc.withColumn("one", explode("halves")).withColumn(
        "other", explode("halves")
    )
    keys = pairs.where("one < other").select(
        xxhash64("one", "other").alias("key"), doc_id, "popularity"
    )
    leader = F.min(struct(-col("popularity"), doc_id))["doc_id"]
    buckets = with_group_totals(
        keys, ["key"], {"n": F.count("*"), "leader": leader}, doc_id, having=is_shared
    )
    return buckets.select("leader", doc_id).distinct()


def _find_unlinkable_candidates(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidates with too many unshared shingles to reach the similarity threshold.

    Pruning them empties the large buckets of texts that have only boilerplate in common.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = config.sets(batch["text"])
            doc_ids = shingle_sets.per_value(batch["doc_id"].to_numpy())
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": shingle_sets.values.view(np.int64)}
            )

    doc_shingles = candidates.select("doc_id", "text").mapInArrow(
        explode_shingles, "doc_id long, shingle long"
    )
    doc_freq = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    unshared_counts = (
        doc_freq.where("n = 1")
        .groupBy("doc_id")
        .count()
        .join(candidates.drop("text"), "doc_id")
    )
    return unshared_counts.where(
        100 * col("count") > (100 - config.percent) * col("n_shingles")
    ).select("doc_id")


def _verified_links(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges that connect all similar documents within each cell.

    Large cells are split into blocks, and each block is verified together with the leader. This resolves
    a group of duplicates in linear time. Documents still not connected (anchored) to the leader are then
    compared against every block in their cell, so no match is missed.
    """
    is_leader = col("doc_id") == col("leader")
    block = col("block")
    is_anchored = col("anchored")

    def count_blocks(condition: Column) -> Column:
        weight = when(condition, greatest("n_shingles", lit(_MIN_WEIGHT))).otherwise(0)
        return ceil(F.sum(weight) / config.block_shingles)

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("leader", "doc_id"), count_col)

    def block_range(end: Column) -> Column:
        return sequence(lit(0), end - 1)

    def with_block_counts(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        return with_group_totals(
            df, ["leader"], counts, col("doc_id"), having=col("n_blocks") > 0
        )

    texts = candidates.select("doc_id", "text")
    members = materialize(members.join(candidates.drop("text"), "doc_id"))
    tile_ids = when(is_leader, block_range(col("n_blocks"))).otherwise(
        array(assign_block("n_blocks"))
    )
    blocks = with_block_counts(
        members, {"n_blocks": count_blocks(~is_leader)}
    ).withColumn("tile", explode(tile_ids))
    first_pass = materialize(
        _verify_tiles(
            blocks.withColumn("anchored", is_leader).join(texts, "doc_id"), config
        )
    )

    multi_block = first_pass.where("n_blocks > 1").withColumn(
        "anchored", col("root") == col("leader")
    )
    if multi_block.where(~is_anchored).isEmpty():
        return first_pass.select("doc_id", "root")
    counts = {
        "n_blocks": count_blocks(~is_anchored),
        "n_anchored_blocks": count_blocks(is_anchored),
    }
    block_id = when(
        is_anchored, col("n_blocks") + assign_block("n_anchored_blocks")
    ).otherwise(assign_block("n_blocks"))
    partner_ids = block_range(
        col("n_blocks") + when(is_anchored, 0).otherwise(col("n_anchored_blocks"))
    )
    block_pairs = with_block_counts(multi_block.drop("n_blocks"), counts).withColumn(
        "block", block_id
    )
    tile_id = xxhash64(least(block, "partner"), greatest(block, "partner"))
    block_pairs = block_pairs.withColumn("partner", explode(partner_ids)).withColumn(
        "tile", tile_id
    )
    return first_pass.union(
        _verify_tiles(block_pairs.join(texts, "doc_id"), config)
    ).select("doc_id", "root")


def _verify_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster each tile and return the cluster ``root`` of every row not yet anchored to its leader.

    Rows found to be connected to an anchored row get the leader as their root.
    """
    passthrough_cols = ["leader", "doc_id", "n_shingles", "n_blocks"]

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        is_anchored = tile["anchored"].to_numpy()
        labels = np.where(is_anchored, -1, np.arange(len(tile)))
        labels = cluster_similar_sets(config.sets(tile["text"]), labels, config.percent)
        roots = np.where(labels < 0, tile["leader"], tile["doc_id"].to_numpy()[labels])
        return (
            tile.select(passthrough_cols)
            .append_column("root", pa.array(roots))
            .filter(~is_anchored)
        )

    grouped = tiles.select(*passthrough_cols, "tile", "anchored", "text").groupBy(
        "leader", "tile"
    )
    return grouped.applyInArrow(
        verify_tile, ", ".join(f"{name} long" for name in [*passthrough_cols, "root"])
    )
