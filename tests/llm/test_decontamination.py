"""Tests for detecting benchmark contamination in documents. The questions are synthetic."""

import pytest

from backbeat.llm import decontamination
from backbeat.llm.decontamination import (
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import documents
from tests.support import assert_rows, frame, physical_plan

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the lake and {} walks {} {} to the mill. How much farther does {} walk than {}?"
SAMPLE_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 2, "miles", "Tom", "Ann"
)


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.MAX_BROADCAST_BYTES])
def test_finds_verbatim_and_consistently_reparameterised_copies(
    spark, prose, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_limit)
    verbatim = [
        SAMPLE_QUESTION,
        SAMPLE_QUESTION.upper(),
        SAMPLE_QUESTION.lower().replace(" ", " |\n"),
        SAMPLE_QUESTION.title(),
    ]
    reparameterised = [
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Raj", "seven", "km", "Zoë", "Raj"
        ),
        QUESTION_TEMPLATE.format("Ann", 2, "feet", "Tom", 2, "feet", "Ann", "Tom"),
    ]
    non_matches = [
        QUESTION_TEMPLATE.format("Zoë", 9, "km", "Raj", 4, "km", "Raj", "Zoë"),
        QUESTION_TEMPLATE.format("Zoë", 9, "km", "Zoë", 4, "km", "Zoë", "Zoë"),
        QUESTION_TEMPLATE.format("Zoë", 9, "km", "Raj", 4, "hours", "Zoë", "Raj"),
        "9 8 7 6 5 4 3 2 1 0",
        "yes or no",
    ]
    texts = [
        f"{prose.text(20)} {text} {prose.text(5)}"
        for text in verbatim + reparameterised + non_matches
    ]
    benchmark = frame(
        spark,
        [
            (1, SAMPLE_QUESTION),
            (1, SAMPLE_QUESTION),
            (2, "1 1 2 3 5 8 13 21 34"),
            (3, "yes or no"),
        ],
        ITEM_SCHEMA,
    )
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark)
    expected = [
        (doc_id, 1, 23, doc_id >= len(verbatim))
        for doc_id in range(len(verbatim + reparameterised))
    ]
    assert_rows(
        leaks.select("doc_id", "item_id", "matched_tokens", "reparameterised"), expected
    )
    assert "Python" not in physical_plan(leaks) and "Arrow" not in physical_plan(leaks)


def test_matched_tokens_equal_brute_force_ngram_coverage(spark, prose):
    items = [prose.words(size) for size in (5, 8, 14, 30, 60)]
    texts = []
    for _ in range(80):
        item = prose.choice(items)
        excerpt = prose.edited(item, prose.randint(0, 2))[
            prose.choice([0, len(item) // 3, len(item) - 9]) :
        ]
        texts.append(
            prose.words(prose.randint(0, 9))
            + excerpt
            + prose.words(prose.randint(0, 9))
        )

    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            ngram_size = min(8, len(item))
            doc_ngrams = {
                tuple(words[i : i + ngram_size])
                for i in range(len(words) - ngram_size + 1)
            }
            starts = [
                i
                for i in range(len(item) - ngram_size + 1)
                if tuple(item[i : i + ngram_size]) in doc_ngrams
            ]
            n_covered = len(
                {start + offset for start in starts for offset in range(ngram_size)}
            )
            if n_covered >= min(13, len(item) / 2):
                expected.append((doc_id, item_id, n_covered))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(docs, frame(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA))
    assert 20 < len(expected) < 70
    assert_rows(leaks.select("doc_id", "item_id", "matched_tokens"), expected)


def test_checks_full_text_of_each_row_independently(spark, prose):
    clean = [*prose.odd_rows(), (1, "the same id as a leak")]
    leaked = [
        (1, SAMPLE_QUESTION),
        (1, SAMPLE_QUESTION),
        (None, SAMPLE_QUESTION),
        (2, f"{prose.text(30_000)} {SAMPLE_QUESTION}"),
    ]
    docs = documents(spark, clean + leaked)
    benchmark = frame(spark, [(7, SAMPLE_QUESTION), (8, None), (None, "")], ITEM_SCHEMA)
    expected = [(row[0], False, 0, []) for row in clean] + [
        (row[0], True, 23, [7]) for row in leaked
    ]
    assert_rows(flag_contamination(docs, benchmark), expected)
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean)


def test_empty_benchmark_flags_no_documents(spark):
    assert_rows(
        flag_contamination(
            documents(spark, [(1, SAMPLE_QUESTION)]), frame(spark, [], ITEM_SCHEMA)
        ),
        [(1, False, 0, [])],
    )
