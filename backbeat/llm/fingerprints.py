"""Document fingerprinting with content-defined chunking.

Texts are split where a rolling gear hash falls below a threshold, using the normalised chunk sizes of Xia
et al., "FastCDC" (2016). Boundaries depend on the content, so an edit changes only the nearby chunks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    arrow_udf,
    coalesce,
    lit,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from backbeat.llm.arrays import Ragged, random_uint64, text_slices, to_utf8_bytes

# A byte no longer affects a 16-bit gear hash after 16 shifts.
WINDOW = 16
GEAR_TABLE = random_uint64(256, seed=0).astype(np.uint16)
# A chunk is encoded as one long: its digest in the upper 48 bits and its byte length in the lower 16.
LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes.

    The base probability of a boundary is ``1 / normal``. It is divided by ``2 ** normalisation`` until a
    chunk reaches ``normal`` bytes, and multiplied by that factor afterwards.
    """

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    normalisation: int = 1

    def __post_init__(self):
        if not WINDOW <= self.smallest <= self.normal <= self.largest <= LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must be in order and lie from {WINDOW} to {LENGTH_MASK}"
            )

    @property
    def limits(self) -> tuple[int, int]:
        """The gear hash thresholds for ending a chunk before and after it reaches ``normal`` bytes."""
        base_threshold = (1 << WINDOW) // self.normal
        return (
            base_threshold >> self.normalisation,
            base_threshold << self.normalisation,
        )


def fingerprint(
    text: Column | str = "text", config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the distinct chunks of the full text as an array of longs in a deterministic order.

    Equal texts have equal fingerprints, regardless of other columns or rows. A null or empty text has an
    empty fingerprint.
    """

    @arrow_udf("array<long>")
    def chunk_sets(texts: pa.Array) -> pa.Array:
        parts = [
            _chunk_texts(to_utf8_bytes(texts[rows]), config).distinct().to_arrow()
            for rows in text_slices(texts)
        ]
        return pa.chunked_array(parts, pa.list_(pa.int64())).combine_chunks()

    return chunk_sets(text)


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the fraction of fingerprint ``inner``'s chunks that are also in ``outer``, weighted by bytes.

    An empty fingerprint scores 1 against another empty one and 0 against any other.
    """

    def sum_bytes(chunks: Column | str) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
        )

    ratio = try_divide(sum_bytes(array_intersect(inner, outer)), sum_bytes(inner))
    return coalesce(ratio, (array_size(outer) == 0).cast("double"))


def _chunk_texts(texts: list[bytes], config: ChunkingConfig) -> Ragged:
    data = b"".join(texts)
    hashes = _gear_hashes(data)
    # Entry i indicates whether a chunk may end before byte i.
    strict_mask, loose_mask = (
        b"\0" + (hashes < threshold).tobytes() for threshold in config.limits
    )
    chunks, bounds, start = [], [0], 0
    for text in texts:
        text_end = start + len(text)
        while start < text_end:
            max_end = min(start + config.largest, text_end)
            end = strict_mask.find(1, start + config.smallest, start + config.normal)
            if end < 0:
                end = loose_mask.find(1, start + config.normal, max_end)
            if not 0 < end < max_end:
                end = max_end
            chunks.append(
                xxh3_64_intdigest(data[start:end]) & ~LENGTH_MASK | (end - start)
            )
            start = end
        bounds.append(len(chunks))
    return Ragged(np.array(chunks, np.uint64), np.array(bounds))


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash ``2 * hash + GEAR_TABLE[byte]`` at every byte by repeatedly doubling the window."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    width = 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes
