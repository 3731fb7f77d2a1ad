"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import pyarrow as pa
import pytest

from backbeat.llm.jobs import near_duplicate_report
from backbeat.llm.near_duplicates import (
    SimilarityConfig,
    compute_half_keys,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, read_reference_sql, words_of
from tests.support import assert_rows, run_sql, collect_sorted_rows


def brute_force_clusters(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        if doc_id is not None:
            shingles[doc_id] = {
                tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
            }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


@pytest.mark.parametrize("block_shingles", [1_500, 250_000])
def test_clusters_match_brute_force(spark, prose, block_shingles):
    base, long_text, boilerplate, borderline = (
        prose.words(count) for count in (150, 400, 40, 104)
    )
    variants = [base]
    for _ in range(120):
        variants.append(prose.edited(prose.choice(variants[:15]), prose.randint(0, 4)))
    texts = [
        *variants,
        *[long_text[i : i + 150] for i in range(0, 250, 10)],
        *[boilerplate + prose.words(prose.randint(1, 12)) for _ in range(40)],
        *[borderline, borderline[:89], borderline[16:]],
        *[["few", "words"], ["FEW\n", "words"], ["few"], ["few", "words", "more"]],
    ]
    rows = [
        *zip(prose.sample(range(1000), len(texts)), map(" ".join, texts)),
        *prose.odd_rows(),
    ]
    config = SimilarityConfig(percent=85, block_shingles=block_shingles)
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), config),
        brute_force_clusters(rows, 85),
    )


def test_half_key_collision_rate_matches_miss_rate_assumptions(prose):
    config = SimilarityConfig(percent=85)
    texts = [prose.words(104) for _ in range(2000)]
    full, truncated = (
        pa.array([" ".join(words[:end]) for words in texts]) for end in (104, 89)
    )
    collisions = compute_half_keys(config.sets(full), config) == compute_half_keys(
        config.sets(truncated), config
    )
    n_halves = config.n_halves
    collision_prob = 0.85**3
    assert collisions.mean() == pytest.approx(collision_prob, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        n_halves * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert collisions.sum(axis=1).min() >= 2


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(read_reference_sql("near_duplicate_report"), small_dir)
    assert_rows(near_duplicate_report(spark, small_dir), collect_sorted_rows(expected))
