"""Tests for match chaining, alignment, and passage-level deduplication."""

from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backbeat.llm import edited_passages
from backbeat.llm.arrays import Ragged
from backbeat.llm.chaining import Match, chain_scores, chains, extend_alignment
from backbeat.llm.passages import find_passages, minimisers, remove_passages
from tests.llm.corpus import assert_extra_columns_kept, documents
from tests.support import assert_rows


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 200), st.integers(1, 20)),
        max_size=12,
    )
)
def test_fenwick_tree_chaining_matches_brute_force(match_specs):
    matches, expected_scores = [], []
    for gap, source_pos, length in match_specs:
        match = Match(
            gap + (matches[-1].at + matches[-1].length if matches else 0),
            source_pos,
            length,
        )
        candidate_scores = [
            score
            - 0.25
            * (match.at - prev.at + match.source_at - prev.source_at - 2 * prev.length)
            for prev, score in zip(matches, expected_scores)
            if prev.source_at + prev.length <= match.source_at
        ]
        matches.append(match)
        expected_scores.append(length + 8 + max([0, *candidate_scores]))
    assert [score for score, _ in chain_scores(matches, 8, 0.25)] == pytest.approx(
        expected_scores
    )
    assert sorted(sum(chains(matches, 8, 0.25), [])) == matches


@settings(max_examples=300)
@given(st.text("abc", max_size=14), st.text("abc", max_size=14))
def test_alignment_without_early_stopping_matches_edit_distance(left, right):
    (left_end, right_end, edits), total_edits = extend_alignment(
        left, right, penalty=2, patience=1000
    )
    assert total_edits == edit_distance(left, right)
    assert edits == edit_distance(left[:left_end], right[:right_end])


def test_removes_only_exact_and_fuzzy_duplicate_passages(spark, prose):
    passage = prose.words(160)
    short_passage = prose.words(49)
    repeated_text = prose.text(60)
    fuzzy_copy = [
        *passage[:40],
        "new",
        *passage[41:80],
        *passage[83:120],
        "two",
        "more",
        *passage[120:],
    ]
    unchanged_rows = [
        (1, " ".join(["first", *passage, "then", *short_passage, "last"])),
        (4, " ".join(["only", *short_passage, "shared"])),
        (5, f"{repeated_text} {repeated_text}"),
        *prose.odd_rows(),
    ]
    long_prefix = prose.text(30_000)
    mixed_case = [word.replace("b", "B") for word in passage[30:80]]
    duplicate_rows = [
        (2, "  Before\n" + "\t".join(mixed_case) + "\nafter. "),
        (3, " ".join([long_prefix, *fuzzy_copy])),
    ]
    docs = documents(spark, unchanged_rows + duplicate_rows)
    passages = find_passages(docs)
    assert_rows(
        passages.drop("text_hash"),
        [(2, 1, 51, 1, 31, 81, 0), (3, 30_000, 30_159, 1, 1, 161, 6)],
    )

    result = remove_passages(docs, passages)
    expected = [(doc_id, text, 0, doc_id == 1) for doc_id, text in unchanged_rows]
    expected += [(2, "  Before\nafter. ", 50, True), (3, f"{long_prefix} ", 159, True)]
    assert_rows(
        result.select("doc_id", "text", "removed_words", "shares_passage"), expected
    )
    assert_extra_columns_kept(result)


def test_no_exact_duplicate_window_remains_across_documents(spark, prose):
    """Texts are built from a small sentence pool, so a passage's seeds first occur in many different documents."""
    sentences = [prose.words(prose.randint(9, 30)) for _ in range(5)]
    texts = [
        sum(prose.choices(sentences, k=min(2 + i // 25, 7)), []) for i in range(150)
    ]
    full_text = prose.words(70)
    texts += [
        full_text[pos : pos + 30] + prose.words(9) for pos in (0, 10, 20, 30, 40)
    ] + [full_text, full_text]
    texts += [["la"] * 300, ["la"] * 400, sentences[0] * 20, sentences[0] * 20]
    docs = documents(spark, enumerate(map(" ".join, texts)))

    coverage = defaultdict(set)
    for passage in find_passages(docs).collect():
        target = texts[passage.doc_id][passage.start : passage.end]
        source = texts[passage.source_id][passage.source_start : passage.source_end]
        assert passage.source_id < passage.doc_id and len(target) >= 50
        assert (
            (0 if target == source else edit_distance(target, source))
            <= passage.edits
            <= 0.2 * len(target)
        )
        coverage[passage.doc_id].update(range(passage.start, passage.end))

    doc_ids_by_window = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for pos in range(len(words) - 49):
            if not coverage[doc_id].issuperset(range(pos, pos + 50)):
                doc_ids_by_window[tuple(words[pos : pos + 50])].add(doc_id)
    assert max(map(len, doc_ids_by_window.values())) == 1
    assert (len(coverage[155]), len(coverage[156])) == (0, len(full_text))


def verify_passage_coverage(spark, texts: list[list[str]]) -> dict[int, set[int]]:
    """Verify each detected passage by brute force and return the covered word positions per document."""
    coverage = defaultdict(set)
    for passage in find_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect():
        target = texts[passage.doc_id][passage.start : passage.end]
        source = texts[passage.source_id][passage.source_start : passage.source_end]
        assert (
            passage.source_id < passage.doc_id
            and len(target) == passage.end - passage.start >= 50
        )
        assert edit_distance(target, source) <= passage.edits <= 0.2 * len(target)
        coverage[passage.doc_id].update(range(passage.start, passage.end))
    return coverage


def test_finds_all_duplicates_within_max_edit_rate(spark, prose):
    """The originals share one line, and the last duplicate has no intact 4-gram outside it."""
    shared_line = prose.words(13)
    texts = []
    duplicate_ids = []
    for n_words, edit_percent, _ in product(
        (50, 60, 80, 100), (5, 10, 15, 20), range(15)
    ):
        original = prose.words(20) + shared_line + prose.words(n_words - 33)
        duplicate = list(original)
        for pos in sorted(
            prose.sample(range(1, n_words - 1), n_words * edit_percent // 100),
            reverse=True,
        ):
            duplicate[pos : pos + 1] = prose.choice(
                [["new"], ["new"], [], ["new", duplicate[pos]]]
            )
        texts += [
            prose.words(prose.randint(0, 30)) + words + prose.words(5)
            for words in (original, duplicate)
        ]
        if len(duplicate) >= 50 and edit_distance(duplicate, original) <= 0.2 * len(
            duplicate
        ):
            duplicate_ids.append(len(texts) - 1)
    for original, edit_positions in (prose.words(50), range(3, 49, 5)), (
        shared_line + prose.words(37),
        range(13, 49, 4),
    ):
        texts += [
            original,
            [
                "new" if pos in edit_positions else word
                for pos, word in enumerate(original)
            ],
        ]
        duplicate_ids.append(len(texts) - 1)
    texts[-1][48] = "new"

    coverage = verify_passage_coverage(spark, texts)
    missed_ids = [doc_id for doc_id in duplicate_ids if not coverage[doc_id]]
    assert (
        len(duplicate_ids) > 200 and not missed_ids
    ), f"{len(missed_ids)} of {len(duplicate_ids)} copies were missed"


def test_finds_fuzzy_duplicate_when_earlier_documents_contain_its_fragments(
    spark, prose
):
    full_text = prose.words(70)
    texts = [
        full_text[pos : pos + 30] + prose.words(9) for pos in (0, 10, 20, 30, 40) * 200
    ]
    texts += [full_text, [*full_text[:35], "new", *full_text[36:]]]
    assert verify_passage_coverage(spark, texts) == {len(texts) - 1: set(range(70))}


def test_batched_search_preserves_ids_and_leaves_no_corpus_copy(
    spark, prose, configure, monkeypatch, tmp_path
):
    configure("spark.sql.shuffle.partitions", "2")
    for module in "backbeat.session", "backbeat.llm.frames":
        monkeypatch.setattr(
            f"{module}.shared_dir", lambda _: str(tmp_path), raising=False
        )
    monkeypatch.setattr(edited_passages, "_TEXT_BYTES_PER_TURN", 1, raising=False)
    monkeypatch.setattr(edited_passages, "_SEEDS_PER_CELL", 1)
    long_text = prose.text(70_000)
    rows = []
    expected = []
    for exponent in range(1, 9):
        original, source_id, doc_id = prose.words(50), -(200**exponent), 200**exponent
        duplicate = [
            "new" if pos in range(3, 49, 5) else word
            for pos, word in enumerate(original)
        ]
        rows += [(source_id, " ".join(original)), (doc_id, " ".join(duplicate))]
        expected.append((doc_id, 0, 50, source_id, 0, 50, 10))
    passages = find_passages(documents(spark, [*rows, (1, long_text), (2, long_text)]))
    assert_rows(
        passages.drop("text_hash"), [*expected, (2, 0, 70_000, 1, 0, 70_000, 0)]
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < len(long_text) / 4
    )


def test_isolated_seed_matches_produce_no_excerpts(spark, prose, monkeypatch):
    """Composite texts take each 4-gram from a different original to simulate chance matches in a large corpus."""
    texts = [prose.words(200) for _ in range(50)]
    texts += [
        sum((texts[(i + shift) % 50][4 * i : 4 * i + 4] for i in range(50)), [])
        for shift in range(50)
    ]
    original = prose.words(50)
    texts += [
        original,
        [
            "new" if pos in range(3, 49, 5) else word
            for pos, word in enumerate(original)
        ],
    ]
    excerpt_counts = []
    original_excerpts = edited_passages._excerpts

    def excerpts_spy(*args):
        excerpts = original_excerpts(*args)
        excerpt_counts.append(excerpts.count())
        return excerpts

    monkeypatch.setattr(edited_passages, "_excerpts", excerpts_spy)
    assert verify_passage_coverage(spark, texts) == {len(texts) - 1: set(range(50))}
    assert sum(excerpt_counts) == 2


def test_passage_can_use_seeds_from_adjacent_known_passage(spark, prose):
    """Only one seed after the shared prefix matches the source. The other texts make that seed dense."""
    prefix, suffix = prose.words(90), prose.words(30)
    duplicate = [*prefix, *prose.words(20), *suffix[20:24], *prose.words(30)]
    texts = [
        prefix + suffix,
        duplicate[115:124] + prose.words(50),
        prose.words(50) + duplicate[125:134],
        duplicate,
    ]
    texts.append(prose.words(50) + suffix[2:14])
    assert verify_passage_coverage(spark, texts) == {3: set(range(114))}


def test_matches_documents_sharing_a_seed_across_blocks(spark, prose, monkeypatch):
    monkeypatch.setattr(edited_passages, "_HOLDERS_PER_BLOCK", 4)
    monkeypatch.setattr(edited_passages, "_SEEDS_PER_CELL", 16)
    shared_line = prose.words(13)
    edit_positions = {*range(13, 49, 4), 48}
    texts = [shared_line + prose.words(37) for _ in range(12)]
    texts += [
        [
            f"new{i}" if pos in edit_positions else word
            for pos, word in enumerate(texts[i])
        ]
        for i in range(12)
    ]
    assert verify_passage_coverage(spark, texts) == dict.fromkeys(
        range(12, 24), set(range(50))
    )


@pytest.mark.parametrize("spacing", [1, 2, 7, 16, 300])
def test_minimiser_is_leftmost_minimum_of_each_window(spacing):
    kmers = Ragged.of_sizes(
        np.random.default_rng(1).integers(0, 200, 1000, np.uint64), [0, 5, 16, 400, 579]
    )
    window_starts = [
        pos
        for start, end in pairwise(kmers.bounds)
        for pos in range(start, end - spacing + 1)
    ]
    expected = {
        pos + kmers.values[pos : pos + spacing].argmin() for pos in window_starts
    }
    assert minimisers(kmers, spacing).tolist() == sorted(expected)


def test_empty_input_has_no_passages(spark):
    docs = documents(spark, [])
    assert remove_passages(docs, find_passages(docs)).isEmpty()
