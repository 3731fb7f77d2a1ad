"""Vectorised 64-bit hashing of words and word n-grams over batches of texts.

A word is a sequence of characters other than ASCII whitespace, with A-Z folded to a-z.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from backbeat.llm.arrays import Ragged, mix64, concat_ranges, to_utf8_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WHITESPACE = bytes(chr(code) in string.whitespace for code in range(256))
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset of each word in a UTF-8 encoded text."""
    is_whitespace = np.frombuffer((b" " + text).translate(_IS_WHITESPACE), bool)
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def hash_words(
    texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
) -> Ragged:
    """Hash each text's words in order. Null texts produce no hashes."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    encoded_texts = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded_texts, b" " * 8]).translate(translation_table)
    is_separator = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
    return Ragged(
        _hash_bytes(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def hash_spans(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``words[start:end]`` with a polynomial rolling hash, in time independent of span length."""
    powers, inverses = (
        np.cumprod(np.full(len(words), factor, np.uint64))
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words in order. Shorter texts produce one shingle, and empty texts none."""
    sizes = words.sizes
    counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(sizes, width), counts)
    return Ragged.of_sizes(hash_spans(words.values, starts, ends), counts)


def _hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of ``data`` in eight-byte blocks. The data must end with eight bytes of padding."""
    block_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = block_view[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(block + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE))

    hashes = hash_block(starts, lengths)
    multi_block_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multi_block_indices] - 1) // 8
    range_indices = np.repeat(multi_block_indices, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        range_indices,
        hash_block(
            starts[range_indices] + block_offsets,
            lengths[range_indices] - block_offsets,
        ),
    )
    return hashes
