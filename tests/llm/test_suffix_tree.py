"""Tests for the suffix tree against a dictionary-based n-gram reference implementation."""

import math
import pickle
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from backbeat.llm import suffix_tree
from backbeat.llm.arrays import unpack_column
from backbeat.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree, score_texts
from tests.llm.corpus import documents, words_of
from tests.support import assert_rows, bytes_shuffled

GROWTH = SuffixTreeConfig(min_count=3)


def tokens_of(text: str | None) -> tuple[str, ...]:
    return *words_of(text), " "


class ReferenceTree:
    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            tokens[pos : pos + size]
            for tokens in map(tokens_of, texts)
            for size in range(1, GROWTH.max_depth + 2)
            for pos in range(len(tokens) - size + 1)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words) + 0.1 * (
            len(self.words) + 1
        )
        self.listed = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= GROWTH.min_count:
                self.listed[ngram[:-1]][ngram[-1]] = count
        divergent_contexts = [
            context for context in self.listed if self.diverges(context)
        ]
        self.states = {
            context[pos:]
            for context in divergent_contexts
            for pos in range(len(context))
        }

    def share(self, context: tuple, word: str) -> float:
        count = self.counts[*context, word]
        return count / self.counts[context] if context else (count + 0.1) / self.total

    def diverges(self, context: tuple) -> bool:
        next_counts = self.listed[context]
        total = self.counts[context]
        bins = [
            (count, self.share(context[1:], word))
            for word, count in next_counts.items()
        ]
        bins.append(
            (
                total - sum(next_counts.values()),
                1 - sum(parent_prob for _, parent_prob in bins),
            )
        )
        divergence = sum(
            count * math.log(count / total / parent_prob)
            for count, parent_prob in bins
            if count
        )
        return divergence >= GROWTH.min_divergence * len(next_counts)

    @cache
    def probability(self, context: tuple, word: str) -> float:
        if context not in self.states:
            return (
                self.probability(context[1:], word) if context else self.share((), word)
            )
        next_counts = self.listed[context]
        if word in next_counts:
            return (next_counts[word] - GROWTH.discount) / self.counts[context]
        backoff_mass, parent_mass = (
            1 - sum(self.probability(c, w) for w in next_counts)
            for c in (context, context[1:])
        )
        return backoff_mass / parent_mass * self.probability(context[1:], word)

    def scores(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        contexts = [
            tokens[max(pos - GROWTH.max_depth, 0) : pos] for pos in range(len(tokens))
        ]
        return (
            len(tokens),
            sum((token,) in self.counts for token in tokens),
            sum(math.log10(self.share((), token)) for token in tokens),
            sum(math.log10(self.probability(*pair)) for pair in zip(contexts, tokens)),
        )


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, prose
):
    phrases = ["a B c d", "x b c e", "y a b c f", "c", "b d"]

    def make_sentence() -> str:
        return " ".join(
            prose.choice([*phrases, prose.text(1)]) for _ in range(prose.randint(1, 20))
        )

    train_rows = [(doc_id, make_sentence()) for doc_id in range(300)] + [
        (300, None),
        (301, ""),
        (301, ""),
    ]
    held_out_rows = [(doc_id, make_sentence()) for doc_id in range(400, 440)]
    rows = (
        train_rows
        + held_out_rows
        + [(400, "another text under one id"), *prose.odd_rows()]
    )
    reference = ReferenceTree([text for _, text in train_rows])
    scored = score_texts(
        documents(spark, rows), fit_suffix_tree(documents(spark, train_rows), GROWTH)
    )
    assert_rows(
        scored.drop("text_hash"),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )

    assert ("x", "b", "c") in reference.states and len(reference.states) < len(
        reference.listed
    )
    for state in reference.states:
        assert sum(
            reference.probability(state, word) for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)
    *_, base_score, score = map(
        sum, zip(*[reference.scores(text) for _, text in held_out_rows])
    )
    assert score > 0.75 * base_score


def test_rare_phrase_is_not_pruned_in_large_corpus(spark):
    phrase_df = documents(spark, [(1, "p q r s")])
    filler_df = spark.range(1100).selectExpr("repeat('a ', 10000) AS text")
    tree = fit_suffix_tree(
        filler_df.union(
            spark.range(SuffixTreeConfig().min_count).selectExpr("'p q r s' AS text")
        )
    )
    scored = score_texts(phrase_df, tree).first()
    assert tree.n_tokens > 11_000_000
    first_word_prob = (5 + 0.1) / (tree.n_tokens + 0.1 * (tree.n_words + 1))
    assert scored.score == pytest.approx(
        math.log10(first_word_prob) + 4 * math.log10((5 - 0.9) / 5)
    )


def test_scores_are_independent_of_broadcast_limit(spark, prose):
    phrases = ["a B c d", "x b c e", "y a b c f", "c", "b d", *prose.words(5)]
    train_rows = [
        (doc_id, " ".join([*prose.choices(phrases, k=9), prose.text(1)]))
        for doc_id in range(200)
    ]
    rows = [*train_rows, train_rows[0], (None, "x b c unseen"), (None, None)]
    reference = ReferenceTree([text for _, text in train_rows])
    tree = fit_suffix_tree(documents(spark, train_rows), GROWTH)
    for max_broadcast in 0, 20:
        scored = score_texts(documents(spark, rows), tree, max_broadcast)
        assert_rows(
            scored.drop("text_hash"),
            [(doc_id, *reference.scores(text)) for doc_id, text in rows],
        )


def test_batched_rare_ngram_lookup_matches_reference_and_leaves_no_corpus_copy(
    spark, monkeypatch, tmp_path
):
    """The vocabulary is large enough that thousands of words have colliding short codes."""
    text = " ".join(f"w{i}" for i in range(20_000))
    rows = [
        (0, text),
        (0, text),
        (1, text),
        (2, text[:9000]),
        (None, "w7 w8 unseen"),
        (3, None),
    ]
    reference = ReferenceTree([text for _, text in rows])
    tree = fit_suffix_tree(documents(spark, rows), GROWTH)
    monkeypatch.setattr("backbeat.session.shared_dir", lambda _: str(tmp_path))
    monkeypatch.setattr(
        suffix_tree, "_TEXT_BYTES_PER_TURN", 2 * len(text), raising=False
    )
    scored = score_texts(documents(spark, rows), tree, max_broadcast=0)
    assert_rows(
        scored.drop("text_hash"),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )
    assert (
        0 < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < len(text)
    )


def test_additional_batches_do_not_reshuffle_rare_ngrams(spark, monkeypatch):
    tree = fit_suffix_tree(
        documents(spark, [(0, " ".join(f"w{i}" for i in range(50_000)))])
    )
    docs = documents(spark, [(doc_id, f"w{doc_id} w7") for doc_id in range(20)])
    shuffle_bytes = []
    for batch_bytes in 1000, 1:
        monkeypatch.setattr(suffix_tree, "_TEXT_BYTES_PER_TURN", batch_bytes)
        bytes_before = bytes_shuffled(spark)
        score_texts(docs, tree, max_broadcast=0)
        shuffle_bytes.append(bytes_shuffled(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


def test_counting_a_million_distinct_ngrams_uses_bounded_task_memory(
    spark, monkeypatch
):
    texts = documents(spark, []).select("text")
    map_funcs = []
    original_map = type(texts).mapInArrow
    monkeypatch.setattr(
        type(texts),
        "mapInArrow",
        lambda *args: map_funcs.append(args[1]) or original_map(*args),
    )
    words = np.random.default_rng(1).integers(0, 5000, (1200, 1000))
    batch = pa.record_batch(
        {"text": [" ".join(map(str, row)) for row in words.tolist()]}
    )
    accept_all_filter = suffix_tree._BitmapFilter(zlib.compress(b"\xff" * 8))
    suffix_tree._count_ngrams(
        texts, 8, np.zeros(1 << 16, np.int64), 3, accept_all_filter
    )
    tracemalloc.start()
    try:
        n_ngrams = sum(
            int(unpack_column(counts["n"], np.uint32).sum())
            for counts in map_funcs[0]([batch])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_ngrams == 1200 * (1001 - 3)
    assert peak_bytes < 70 << 20


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100_000])
def test_sorted_key_index_matches_dict_lookup(n_keys):
    limits = np.iinfo(np.int64)
    random_keys = np.random.default_rng(n_keys).integers(
        limits.min, limits.max, 2 * n_keys + 9
    )
    queries = np.append(random_keys, [limits.min, -1, 0, 1, limits.max])
    for keys in np.sort(queries[:n_keys]), np.sort(queries[::-1][:n_keys]):
        positions = {key: pos for pos, key in enumerate(keys.tolist())}
        assert suffix_tree._SortedKeyIndex(keys).find(queries).tolist() == [
            positions.get(key, -1) for key in queries
        ]


def test_sparse_bitmap_filter_has_small_serialized_size(spark):
    bitmap_filter = suffix_tree._build_bitmap_filter(
        spark.range(1000).selectExpr("xxhash64(id) AS key")
    )
    assert len(pickle.dumps(bitmap_filter)) < 1 << 19


def test_tree_fitted_on_empty_corpus_returns_zero_scores(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert_rows(
        score_texts(documents(spark, [(1, "a b")]), tree).drop("text_hash"),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_texts(documents(spark, []), tree).isEmpty()
