"""Tests for packing records into rows for shuffling."""

import numpy as np
import pyarrow as pa

from backbeat.llm.records import (
    as_records,
    pack_record_chunks,
    pack_records,
    share,
    filter_repeated_seeds,
    unpack_records,
)

RECORD_DTYPE = np.dtype([("seed", "u4"), ("doc_id", "i8"), ("flag", "?")])
IDS = np.array([-(2**63), 2**63 - 1, 0, -1, 7] * 200)


def test_packed_records_round_trip_with_one_row_per_bucket():
    records = as_records(
        RECORD_DTYPE, seed=np.arange(len(IDS)), doc_id=IDS, flag=IDS > 0
    )
    buckets = share(IDS, 3)
    packed = pa.Table.from_batches(
        pack_record_chunks(zip(np.split(buckets, 10), np.split(records, 10)))
    )
    assert packed["bucket"].to_pylist() == sorted(set(buckets))
    for row_index, bucket in enumerate(packed["bucket"].to_pylist()):
        assert (
            unpack_records(packed.slice(row_index, 1), RECORD_DTYPE).tolist()
            == records[buckets == bucket].tolist()
        )
    assert not len(unpack_records(pack_records(buckets[:0], records[:0]), RECORD_DTYPE))


def test_repeated_seeds_are_sorted_by_seed_and_doc_id():
    records = as_records(
        RECORD_DTYPE, seed=np.array([2**32 - 1, 1, 5, 1, 2**32 - 1]), doc_id=IDS[:5]
    )
    assert filter_repeated_seeds(records).tolist() == records[[3, 1, 0, 4]].tolist()
    assert not len(filter_repeated_seeds(records[:3]))
