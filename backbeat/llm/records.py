"""Helpers for shuffling large numbers of small records, packed into one Spark row per bucket and batch."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from backbeat.llm.arrays import Ragged, mix64

PACKED_SCHEMA = "bucket long, records binary"

_TEXT_BYTES_PER_BUCKET = 1 << 22
_RECORDS_PER_BATCH = 1 << 19


def estimate_bucket_count(n_text_bytes: int) -> int:
    """Return a bucket count at which each bucket fits in task memory, even with one record per word."""
    return n_text_bytes // _TEXT_BYTES_PER_BUCKET + 1


def share(keys: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Hash-partition 64-bit keys into uniformly distributed bucket ids in ``[0, n_buckets)``."""
    return (mix64(keys.view(np.uint64)) >> np.uint64(1)).view(np.int64) % n_buckets


def as_records(kind: np.dtype, **columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from the given columns. Omitted fields default to zero."""
    records = np.zeros(np.broadcast(*columns.values()).shape, kind)
    for name, values in columns.items():
        records[name] = values
    return records


def pack_records(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, transposed into byte planes so the high-order bytes compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = Ragged.of_runs(buckets[order]).bounds
    rows = Ragged(
        records.take(order).view(np.uint8).reshape(-1, records.itemsize), bounds
    )
    byte_planes = pa.array([row.T.tobytes() for row in rows], pa.binary())
    return pa.record_batch(
        {"bucket": buckets[order[bounds[:-1]]], "records": byte_planes}
    )


def unpack_records(packed: pa.Table | pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    """Unpack and concatenate the records from all rows."""
    rows = [b"", *packed["records"].to_pylist()]
    byte_planes = np.hstack(
        [np.frombuffer(row, np.uint8).reshape(kind.itemsize, -1) for row in rows]
    )
    return byte_planes.T.flatten().view(kind)


def pack_record_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Buffer small ``(buckets, records)`` chunks before calling ``pack_records``, to produce fewer rows."""
    buffer, n_records = [], 0

    def flush() -> pa.RecordBatch:
        buckets, records = zip(*buffer)
        buffer.clear()
        combined = np.concatenate([chunk.view(np.uint8) for chunk in records]).view(
            records[0].dtype
        )
        return pack_records(np.concatenate(buckets), combined)

    for buckets, records in chunks:
        buffer.append((buckets, records))
        n_records += len(records)
        if n_records >= _RECORDS_PER_BATCH:
            yield flush()
            n_records = 0
    if buffer:
        yield flush()


def map_buckets(
    packed: DataFrame,
    kind: np.dtype,
    func: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each bucket's id and unpacked records. Record order is not guaranteed."""

    def apply_to_bucket(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(key[0].as_py(), unpack_records(rows, kind))])

    return packed.groupBy("bucket").applyInArrow(apply_to_bucket, schema)


def filter_repeated_seeds(seeds: np.ndarray) -> np.ndarray:
    """Return the records whose ``seed`` occurs more than once, sorted by ``seed`` and ``doc_id``."""
    keys = np.ascontiguousarray(seeds["seed"])
    order = np.argsort(keys)
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = np.diff(keys[order]) != 0
    repeated = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
    seeds = seeds.take(order[repeated])
    return seeds.take(
        np.argsort(
            np.cumsum(is_run_start[repeated]) << 32 | dense_ranks(seeds["doc_id"])
        )
    )


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]
