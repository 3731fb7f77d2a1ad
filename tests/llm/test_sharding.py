"""Tests for the external shuffle: lossless round trip, balanced shards, and Fisher-Yates correctness."""

from collections import Counter
from itertools import permutations, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from backbeat.llm import sharding
from backbeat.llm.sharding import assign_shards, with_fisher_yates, write_shards
from tests.llm.corpus import assert_extra_columns_kept, documents
from tests.support import assert_rows, frame, physical_plan, collect_sorted_rows


def test_positions_match_in_place_fisher_yates(spark, prose):
    all_swap_sequences = [
        list(swaps) for swaps in product(*[range(i + 1) for i in range(5)])
    ]
    cases = [*all_swap_sequences, [prose.randint(0, i) for i in range(3000)], []]
    results = with_fisher_yates(
        frame(spark, [(swaps,) for swaps in cases], "swaps array<int>")
    ).collect()
    for swaps, positions in results:
        elements = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            elements[i], elements[j] = elements[j], elements[i]
        assert positions == np.argsort(elements).tolist()
    assert {tuple(positions) for _, positions in results} >= set(permutations(range(5)))


def test_written_shards_are_balanced_contiguous_and_complete(
    spark, prose, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_COPIES_AT_ONCE", 30)
    rows = (
        [(doc_id, prose.text(40)) for doc_id in range(200)]
        + [(-1, "again")] * 100
        + prose.odd_rows()
    )
    docs = documents(spark, [(*row, "stale") for row in rows], more="shard string")
    written_df = write_shards(
        docs, str(tmp_path / "shards"), n_shards=7, bucket_bytes=200_000
    )
    assert_rows(written_df.select("doc_id", "text"), rows)
    assert_extra_columns_kept(written_df)

    shard_sizes, duplicate_counts = [], []
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        shard = pq.read_table(sorted(map(str, shard_dir.glob("*.parquet"))))
        assert shard["slot"].to_pylist() == list(range(len(shard)))
        shard_sizes.append(len(shard))
        duplicate_counts.append(shard["doc_id"].to_pylist().count(-1))
    assert len(shard_sizes) == 7 and max(shard_sizes) - min(shard_sizes) <= 1
    assert 4 < min(duplicate_counts) and max(duplicate_counts) < 26


def test_shuffle_order_depends_on_seed_not_input_order(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(2000)])

    def assign(df, seed):
        return assign_shards(df, 4, seed, bucket_bytes=100_000).select(
            "doc_id", "shard", "slot"
        )

    baseline = collect_sorted_rows(assign(docs, seed=1))
    assert (
        baseline
        == collect_sorted_rows(assign(docs.repartition(5), seed=1))
        != collect_sorted_rows(assign(docs, seed=2))
    )
    positions = [500 * shard + slot for _, shard, slot in baseline]
    assert abs(np.corrcoef(positions, range(2000))[0, 1]) < 0.07
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.07
    assert "Python" not in physical_plan(assign(docs, seed=1))


def test_each_row_gets_own_shard_when_fewer_rows_than_shards(spark):
    assignments = assign_shards(
        documents(spark, [(1, "a"), (2, None), (3, "")]), 24
    ).collect()
    assert set(Counter(row.shard for row in assignments).values()) == {1} and {
        row.slot for row in assignments
    } == {0}
