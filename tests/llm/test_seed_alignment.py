"""Tests for alignment around a seed shared by many texts."""

import numpy as np
import pytest

from backbeat.llm import seed_alignment
from backbeat.llm.seed_alignment import FIRST_WORD, PADDING, EditTolerance, align_seeds

TOLERANCE = EditTolerance(50, 0.2)
LINE_AT, LINE_WORDS = 60, 13


def make_texts_with_shared_line(
    rng: np.random.Generator, n_texts: int, vocab_size: int
) -> np.ndarray:
    texts = rng.integers(FIRST_WORD, vocab_size, (n_texts, 130), np.uint32)
    texts[:, LINE_AT : LINE_AT + LINE_WORDS] = vocab_size + np.arange(LINE_WORDS)
    return texts


def make_shared_line_seeds(
    texts: np.ndarray,
) -> tuple[np.ndarray, np.recarray, np.recarray]:
    padded = np.pad(texts, ((0, 0), (TOLERANCE.margin,) * 2), constant_values=PADDING)
    doc_ids = np.arange(len(texts))
    field_names = ["seed", "previous", "at", "doc_id", "offset"]
    offsets = doc_ids * padded.shape[1] + TOLERANCE.margin + LINE_AT
    columns_per_side = (
        np.broadcast_arrays(7, previous, LINE_AT, doc_ids, offsets)
        for previous in (-1, -2)
    )
    return padded.ravel(), *(
        np.rec.fromarrays(columns, names=field_names) for columns in columns_per_side
    )


def test_short_shared_line_does_not_trigger_all_pairs_comparison(monkeypatch):
    texts = make_texts_with_shared_line(np.random.default_rng(1), 3000, 500)
    texts[-1, 40:100] = texts[1234, 40:100]
    pair_counts = []
    original_compare = seed_alignment._shares_enough

    def compare_spy(*args):
        candidate_mask = original_compare(*args)
        pair_counts.append(candidate_mask.size)
        return candidate_mask

    monkeypatch.setattr(seed_alignment, "_shares_enough", compare_spy)
    assert list(align_seeds(*make_shared_line_seeds(texts), TOLERANCE)) == [
        (2999, 40, 100, 1234, 40, 100, 0)
    ]
    assert sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("n_words", [12, 40, 5000])
def test_earliest_source_matches_all_pairs_alignment(n_words):
    """Duplicates have the maximum allowed edits or one more, spaced to leave few n-grams intact."""
    rng = np.random.default_rng(n_words)
    texts = make_texts_with_shared_line(rng, 270, n_words)
    for duplicate_id in range(150, len(texts)):
        start = rng.integers(LINE_AT + LINE_WORDS - 50, LINE_AT + 1)
        texts[duplicate_id, start : start + 50] = texts[
            rng.integers(duplicate_id), start : start + 50
        ]
        editable_positions = np.r_[
            start + 1 : LINE_AT, LINE_AT + LINE_WORDS : start + 49
        ]
        texts[
            duplicate_id, editable_positions[2::3][: 10 + (duplicate_id % 4 == 0)]
        ] = (10_000 + duplicate_id)
    words, targets, sources = make_shared_line_seeds(texts)

    target_ids, source_ids = np.tril_indices(len(texts), -1)
    matched = seed_alignment._align(
        words, targets.offset[target_ids], sources.offset[source_ids], TOLERANCE
    )[0][::-1]
    expected = dict(zip(target_ids[matched].tolist(), source_ids[matched].tolist()))
    assert len(expected) >= 90
    assert {
        row[0]: row[3] for row in align_seeds(words, targets, sources, TOLERANCE)
    } == expected


def make_repetitive_texts(
    n_texts: int, tolerance: EditTolerance
) -> tuple[np.ndarray, np.recarray, np.recarray]:
    """Generate synthetic texts of repeated words, plus target and source seeds for the word they share."""
    rng = np.random.default_rng(3)
    words = [PADDING] * tolerance.margin
    seeds = []
    for doc_id in range(n_texts):
        word_ids = rng.integers(FIRST_WORD + 1, 60, 7)
        repeats = rng.integers(5, tolerance.min_words, 7)
        word_ids[3], repeats[3] = FIRST_WORD, max(repeats[3], tolerance.seed_words)
        start = repeats[:3].sum()
        for pos in range(start, start + repeats[3] - tolerance.seed_words + 1):
            seeds.append((7, 7 if pos > start else -1, pos, doc_id, len(words) + pos))
        words += [*word_ids.repeat(repeats), *[PADDING] * tolerance.margin]
    targets = np.rec.fromrecords(
        seeds, names=["seed", "previous", "at", "doc_id", "offset"]
    )
    sources = targets.copy()
    sources.previous[sources.previous < 0] = -2
    return np.array(words, np.uint32), targets, sources


def test_repetitive_texts_cause_few_failed_alignments(monkeypatch):
    pair_counts = []
    original_align = seed_alignment._align

    def align_spy(words, target_offsets, *args):
        pair_counts.append(len(target_offsets))
        return original_align(words, target_offsets, *args)

    monkeypatch.setattr(seed_alignment, "_align", align_spy)
    passages = list(align_seeds(*make_repetitive_texts(60, TOLERANCE), TOLERANCE))
    assert 100 < len(passages) <= sum(pair_counts) < 1.1 * len(passages)


@pytest.mark.parametrize(
    ("min_words", "rate"), [(50, 0.2), (30, 0.01), (24, 0.4), (120, 0.05)]
)
def test_passages_in_repetitive_texts_match_all_pairs_alignment(min_words, rate):
    tolerance = EditTolerance(min_words, rate)
    words, targets, sources = make_repetitive_texts(30, tolerance)
    candidate_mask = (targets.doc_id[:, None] > sources.doc_id) & (
        targets.previous[:, None] != sources.previous
    )
    rows, columns = np.nonzero(candidate_mask)
    matched = seed_alignment._align(
        words, targets.offset[rows], sources.offset[columns], tolerance
    )[0]
    expected = targets.doc_id[np.unique(rows[matched])].tolist()
    assert (
        expected
        and sorted(row[0] for row in align_seeds(words, targets, sources, tolerance))
        == expected
    )


@pytest.mark.parametrize("in_source", [False, True])
@pytest.mark.parametrize(
    ("min_words", "rate"), [(50, 0.2), (30, 0.01), (24, 0.4), (120, 0.05)]
)
def test_minimum_intact_seeds_pass_support_check_for_all_passage_lengths(
    min_words, rate, in_source
):
    tolerance = EditTolerance(min_words, rate)
    for n_words in range(min_words, 2 * tolerance.reach + tolerance.seed_words + 1):
        span = n_words - tolerance.seed_words + in_source * tolerance.edits(n_words)
        positions = np.linspace(
            0, span, max(tolerance.n_intact(n_words, tolerance.seed_words), 1)
        ).astype(int)
        assert tolerance.supported(
            positions, np.full(len(positions), 1 << n_words % 64, np.uint64), in_source
        ).all()
