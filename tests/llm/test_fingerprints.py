"""Tests for content-defined chunking against a byte-by-byte reference, and for containment after edits."""

import pytest
from xxhash import xxh3_64_intdigest

from backbeat.llm.fingerprints import (
    GEAR_TABLE,
    ChunkingConfig,
    containment,
    fingerprint,
)
from tests.llm.corpus import documents
from tests.support import frame


def reference_chunks(text: str | None, chunking: ChunkingConfig) -> set[int]:
    data = (text or "").encode()
    gear = GEAR_TABLE.tolist()
    limits = chunking.limits
    chunks, start, rolling_hash = set(), 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        size = end - start
        is_boundary = (
            size >= chunking.smallest and rolling_hash < limits[size >= chunking.normal]
        )
        if is_boundary or size == chunking.largest or end == len(data):
            chunks.add(xxh3_64_intdigest(data[start:end]) >> 16 << 16 | size)
            start, rolling_hash = end, 0
    return chunks


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(20, 128, 150, normalisation=2)]
)
def test_chunks_match_reference_implementation(spark, prose, chunking):
    rows = [(size, prose.text(size)) for size in range(60)] + prose.odd_rows()
    result = (
        documents(spark, rows).select("text", fingerprint("text", chunking)).collect()
    )
    assert len(result) == len(rows)
    for text, chunks in result:
        assert [chunk % 2**64 for chunk in chunks] == sorted(
            reference_chunks(text, chunking)
        )
    assert documents(spark, []).select(fingerprint()).isEmpty()


def test_containment_is_shift_resistant_and_length_weighted(spark, prose):
    first, second, unrelated = (prose.text(1000) for _ in range(3))
    cases = [
        (first, first, 1, 1),
        (first, f"x {unrelated} {first} {second}", 0.93, 1),
        (f"{first} {second}", f"{second} {first}", 0.93, 1),
        (f"{first} {second}", f"{first} {unrelated}", 0.45, 0.55),
        (first, unrelated, 0, 0),
        (None, "", 1, 1),
        ("", first, 0, 0),
        (first, None, 0, 0),
    ]
    pairs = frame(spark, cases, "part string, whole string, low double, high double")
    scores = pairs.select(
        containment(fingerprint("part"), fingerprint("whole")), "low", "high"
    ).collect()
    assert all(low <= score <= high for score, low, high in scores)
