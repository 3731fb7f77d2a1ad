"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take roughly 20 times the memory of the input text.
SLICE_BYTES = 1 << 19
# Above this many positions per span, assigning one slice per span is faster than a cumulative sum.
_LONG_SPAN = 64


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored as flat values and offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype
    ) -> "Ragged":
        return cls.of_sizes(
            unpack_column(column, dtype),
            pc.binary_length(column).to_numpy() // dtype.itemsize,
        )

    @classmethod
    def of_runs(cls, values: np.ndarray) -> "Ragged":
        """Build a ragged array with one row per run of consecutive equal values."""
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        return cls(values, np.flatnonzero(is_boundary))

    def to_binary(self) -> pa.BinaryArray:
        """Serialise each row as raw bytes, which Spark can transfer without decoding the values."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once per value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def span_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the half-open spans."""
    if len(starts) * _LONG_SPAN < length:
        mask = np.zeros(length, bool)
        for start, end in zip(starts.tolist(), ends.tolist()):
            mask[max(start, 0) : max(end, 0)] = True
        return mask
    n_starts, n_ends = (
        np.bincount(bounds.clip(0, length), minlength=length + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate seeded pseudorandom 64-bit integers that are reproducible across NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64)
        + mix64(np.array([~seed]).view(np.uint64))
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into row slices of about ``SLICE_BYTES``. Individual texts are never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``SLICE_BYTES`` of ``text``."""
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def pack_columns(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column into one binary value per ``bucket``, preserving order within the bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = Ragged.of_runs(buckets[order]).bounds
    packed = {
        name: Ragged(values[order], bounds).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[bounds[:-1]]], **packed})


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode all rows of a packed binary column into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def to_python(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list, with structs as tuples and null lists as empty lists.

    ``to_pylist`` creates an Arrow scalar for every number in a nested column, which is many times slower.
    """
    if pa.types.is_list(column.type):
        values = to_python(column.flatten())
        ends = np.cumsum(column.value_lengths().fill_null(0)).tolist()
        return [values[start:end] for start, end in pairwise([0, *ends])]
    if pa.types.is_struct(column.type):
        return list(zip(*map(to_python, column.flatten())))
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
