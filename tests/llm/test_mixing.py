"""Tests for water-filling allocation against a bisection reference, and for sampling accuracy against targets."""

from collections import Counter
from dataclasses import replace

import pytest

from backbeat.llm import mixing
from backbeat.llm.mixing import MixConfig, allocate_targets, mix_sources, plan_mix
from tests.llm.corpus import documents, words_of
from tests.support import assert_rows, frame, collect_sorted_rows


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.99, 5])
def test_allocated_targets_match_bisection_reference(spark, budget):
    sources = [(str(power), 3**power, 1.0 + power % 3) for power in range(7)]
    sources += [
        (None, 500, 0.5),
        ("empty", 0, 9.0),
        ("unwanted", 2, 0.0),
        ("unlisted", 1, None),
    ]
    total_budget, low, high = budget * sum(size for _, size, _ in sources), 0.0, 1e9

    def compute_targets(level: float) -> list[float]:
        return [min(level * (weight or 0), 2.0 * size) for _, size, weight in sources]

    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if sum(compute_targets(mid)) < total_budget else (low, mid)
        )
    allocated = allocate_targets(
        frame(spark, sources, "source string, source_size long, weight double"),
        budget,
        2,
    )
    assert_rows(
        allocated,
        [
            (name, size, target)
            for (name, size, _), target in zip(sources, compute_targets(low))
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, mixing.MAX_BROADCAST_BYTES])
def test_each_source_is_sampled_within_half_a_document_of_target(
    spark, prose, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_limit)
    sources = prose.choices(["hot", "rare", "usual", None], [60, 2, 20, 10], k=900)
    rows = [
        (doc_id, prose.text(prose.randint(0, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, None, "usual"),
        (901, "", "blank"),
        *[(902, "said twice", "usual")] * 2,
    ]
    docs = documents(spark, rows, more="source string")
    config = MixConfig(
        {"hot": 2, "rare": 3, "usual": 2, None: 1, "blank": 1},
        budget=1.0,
        max_epochs=2.5,
    )

    plan = (
        plan_mix(docs, config)
        .select("doc_id", "text", "source", "target", "copies")
        .collect()
    )
    sampled_words = Counter()
    targets = {row.source: row.target for row in plan}
    for row in plan:
        sampled_words[row.source] += row.copies * len(words_of(row.text))
    assert len(plan) == len(rows)
    assert sum(targets.values()) == pytest.approx(
        sum(len(words_of(text)) for _, text, _ in rows)
    )
    assert all(
        abs(sampled_words[source] - target) <= 30 for source, target in targets.items()
    )
    assert {row.copies for row in plan if row.source == "hot"} == {0, 1}
    assert {row.copies for row in plan if row.source == "rare"} == {2, 3}

    mixed = mix_sources(docs.repartition(3), config)
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.select("doc_id", "text"),
        [row[:2] for row in plan for _ in range(row.copies)],
    )


def test_different_seeds_sample_different_documents(spark):
    docs = documents(
        spark, [(doc_id, "a b", "only") for doc_id in range(100)], more="source string"
    )
    config = MixConfig({"only": 1}, budget=0.5)
    first, second = (
        collect_sorted_rows(mix_sources(docs, replace(config, seed=seed)))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 50 and first != second
