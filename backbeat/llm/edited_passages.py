"""Exhaustive search for edited passages in the text not covered by a known passage.

A seed is a word n-gram. Seeds start at every word and are short enough that several survive the edits in any
passage. Each seed is compared with its earlier occurrences until one aligns or none remain. Candidate pairs
are pruned only by count thresholds that every passage meets. For a frequent line too short to be removed,
the cost is quadratic in its occurrences, so they are split into blocks and distributed across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exists, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backbeat.llm.arrays import (
    Ragged,
    span_mask,
    concat_ranges,
    split_batches,
    text_slices,
)
from backbeat.llm.frames import interim_tables, materialize, prefilter_by_keys
from backbeat.llm.records import (
    PACKED_SCHEMA,
    as_records,
    estimate_bucket_count,
    pack_record_chunks,
    pack_records,
    map_buckets,
    dense_ranks,
    share,
    filter_repeated_seeds,
    unpack_records,
)
from backbeat.llm.seed_alignment import FIRST_WORD, PADDING, EditTolerance, align_seeds
from backbeat.llm.words import hash_spans, hash_words
from backbeat.operators.frames import union_all

PASSAGES_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, source_end int, edits int"

_HOLDERS_PER_BLOCK = 1 << 14
_SEEDS_PER_CELL = 1 << 14
# Excerpts can be larger than the input text, so they are searched in passes, each of which frees its shuffle
# files. A pass has a budget of this many excerpt bytes for each group of this many text buckets.
_TEXT_BYTES_PER_TURN = 1 << 28
_BUCKETS_PER_ALLOWANCE = 48
# Gap in word positions between concatenated documents.
_WORDS_APART = 1 << 16
# Sentinels for a missing previous seed. They differ so that a pair of such seeds is still compared.
_NO_OWN_SEED, _NO_SOURCE_SEED = -1, -2

_WORD_DTYPE = np.dtype("u4")
_POSITION_FIELDS = [("doc_id", "i8"), ("at", "i4")]
# is_open: the seed is outside the known passages. counts: an alignment from an open seed can reach it.
_LISTED_SEED_DTYPE = np.dtype(
    [("seed", "u4"), *_POSITION_FIELDS, ("is_open", "?"), ("counts", "?")]
)
# A seed has one record as a query (is_own), which looks for a source, and one as a source for later documents.
_SEED_FIELDS = [("seed", "i8"), *_POSITION_FIELDS, ("is_own", "?")]
_SHARED_SEED_DTYPE = np.dtype([*_SEED_FIELDS, ("is_paired", "?"), ("partners", "u8")])
_DENSE_SEED_DTYPE = np.dtype([*_SEED_FIELDS, ("previous", "i8"), ("partners", "u4")])
_CELL_SEED_DTYPE = np.dtype([*_SEED_FIELDS, ("previous", "i8"), ("cell", "i8")])
_OFFSET_SEED_DTYPE = np.dtype([*_SEED_FIELDS, ("previous", "i8"), ("offset", "i4")])


def with_edited_passages(
    texts: DataFrame, known: DataFrame, tolerance: EditTolerance, n_bytes: int
) -> DataFrame:
    """Extend the ``known`` passages with edited ones until the uncovered text contains no passage.

    ``texts`` has one ``text`` per ``doc_id`` and a total size of ``n_bytes``. Passages follow
    ``PASSAGES_SCHEMA``.
    """
    n_buckets = estimate_bucket_count(n_bytes)
    seed_words = tolerance.seed_words
    with interim_tables(texts.sparkSession) as stage_temp:
        shared = _find_shared_seeds(
            texts, stage_temp(_collect_spans(known)), n_buckets, tolerance
        )
        seeds = stage_temp(_filter_dense_seeds(shared, tolerance))
        queries, sources = (
            seeds.where(condition).drop("is_own")
            for condition in ("is_own", "NOT is_own")
        )
        successors = _unpack_successor_seeds(queries)
        while not queries.isEmpty():
            new_passages = _search_passages(
                texts, queries.union(sources), n_buckets, tolerance
            )
            known = known.union(new_passages)
            # Retry seeds that extend past a new passage: they deferred candidates to the previous seed,
            # whose search stopped early.
            boundaries = new_passages.select(
                "doc_id", (col("end") - seed_words + 1).alias("at")
            )
            retries = prefilter_by_keys(successors, boundaries, "doc_id", "at").join(
                boundaries, ["doc_id", "at"], "semi"
            )
            is_covered = exists(
                "spans",
                lambda span: col("at").between(span["start"], span["end"] - seed_words),
            )
            queries = stage_temp(
                _repack_as_unlinked_seeds(
                    retries.join(_collect_spans(known), "doc_id")
                    .where(~is_covered)
                    .drop("spans")
                )
            )
    return known


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _find_shared_seeds(
    texts: DataFrame, spans: DataFrame, n_buckets: int, tolerance: EditTolerance
) -> DataFrame:
    """Return reachable seeds that occur in an earlier document, plus those occurrences, packed by document.

    ``partners`` is a bitmask of the documents a seed is matched with. ``is_paired`` is set if the later seed
    of any such pair is open. A collision between truncated hashes only adds a pair that fails to align.
    """
    seed_words = tolerance.seed_words
    reach = tolerance.reach

    def extract_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = hash_words(batch["text"])
        seed_counts = np.maximum(words.sizes - seed_words + 1, 0)
        positions = Ragged.of_sizes(concat_ranges(0, seed_counts), seed_counts)
        starts, ends = (Ragged.from_arrow(batch[name]) for name in ("start", "end"))
        base = starts.per_value(positions.bounds[:-1])
        offsets = positions.per_value(words.bounds[:-1]) + positions.values
        is_covered = span_mask(
            base + starts.values, base + ends.values - seed_words + 1, len(offsets)
        )
        is_open = ~is_covered & positions.per_value(words.sizes >= tolerance.min_words)
        flags = {
            "is_open": is_open,
            "counts": _dilate_mask(Ragged(is_open, positions.bounds), reach),
        }
        hashes = hash_spans(words.values, offsets, offsets + seed_words)
        position_fields = {
            "doc_id": positions.per_value(batch["doc_id"].to_numpy()),
            "at": positions.values,
        }
        buckets = (hashes >> np.uint64(32)).view(np.int64) % n_buckets
        return buckets, as_records(
            _LISTED_SEED_DTYPE, seed=hashes, **position_fields, **flags
        )

    def match_seeds(bucket: int, seeds: np.ndarray) -> pa.RecordBatch:
        seeds = filter_repeated_seeds(seeds)
        doc_bits = np.uint64(1) << share(seeds["doc_id"], 64).view(np.uint64)
        earlier_bits = _preceding_doc_bits(seeds, doc_bits) * seeds["counts"]
        later_bits = _preceding_doc_bits(
            seeds[::-1], (doc_bits * seeds["counts"])[::-1]
        )[::-1]
        seed_groups = Ragged.of_runs(seeds["seed"])
        doc_ids = seeds["doc_id"]
        is_open = seeds["is_open"]
        max_open_id = np.maximum.reduceat(
            np.where(is_open, doc_ids, np.iinfo(doc_ids.dtype).min),
            seed_groups.bounds[:-1],
        )
        query_idx = np.flatnonzero(earlier_bits)
        source_idx = np.flatnonzero(later_bits)
        is_paired = np.append(
            is_open[query_idx],
            (doc_ids < seed_groups.per_value(max_open_id))[source_idx],
        )
        seeds = seeds.take(np.append(query_idx, source_idx))
        partners = np.append(earlier_bits[query_idx], later_bits[source_idx])
        keys = bucket << 32 | seeds["seed"].astype(np.int64)
        is_query = np.arange(len(seeds)) < len(query_idx)
        shared = _cast_records(
            seeds,
            _SHARED_SEED_DTYPE,
            seed=keys,
            is_own=is_query,
            is_paired=is_paired,
            partners=partners,
        )
        return pack_records(share(shared["doc_id"], n_buckets), shared)

    texts_with_spans = texts.join(spans, "doc_id", "left").select(
        "doc_id", "text", "spans.start", "spans.end"
    )
    packed = texts_with_spans.mapInArrow(
        lambda batches: pack_record_chunks(map(extract_seeds, split_batches(batches))),
        PACKED_SCHEMA,
    )
    return map_buckets(packed, _LISTED_SEED_DTYPE, match_seeds)


def _dilate_mask(mask: Ragged, distance: int) -> np.ndarray:
    """Return a mask of the positions within ``distance`` of a true value in the same row."""
    starts, ends = (
        np.flatnonzero(np.diff(mask.values, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    row_starts = mask.bounds[np.searchsorted(mask.bounds, starts, "right") - 1]
    row_ends = mask.bounds[np.searchsorted(mask.bounds, ends)]
    return span_mask(
        np.maximum(starts - distance, row_starts),
        np.minimum(ends + distance, row_ends),
        len(mask.values),
    )


def _preceding_doc_bits(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return, per record, the bitwise OR of ``bits`` over the preceding documents with the same seed.

    Records must be grouped by seed and document.
    """
    seed_groups = Ragged.of_runs(seeds["seed"])
    bits = bits.copy()
    step = 1
    group_offsets = concat_ranges(0, seed_groups.sizes)
    rows = np.arange(len(seeds))
    is_doc_start = (group_offsets == 0) | (
        seeds["doc_id"] != np.roll(seeds["doc_id"], 1)
    )
    doc_starts = np.maximum.accumulate(rows * is_doc_start)
    while len(rows := rows[group_offsets[rows] >= step]):
        bits[rows] |= bits[rows - step]
        step *= 2
    return bits[doc_starts - 1] * (group_offsets[doc_starts] > 0)


def _filter_dense_seeds(shared: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Keep the seeds dense enough to be in a passage, and add the ``previous`` seed, one word earlier.

    In a large corpus most seeds are shared by chance, each with different documents. A seed is therefore
    kept only if enough neighbouring seeds are shared with one of its partner documents.
    """

    def filter_role(seeds: np.ndarray, is_query: bool) -> pa.RecordBatch:
        seeds = seeds.compress(seeds["is_own"] == is_query)
        positions = dense_ranks(seeds["doc_id"]) << 32 | seeds["at"]
        order = np.argsort(positions)
        seeds = seeds.take(order)
        positions = np.cumsum(
            np.minimum(np.diff(positions[order], prepend=0), _WORDS_APART)
        )
        candidate_idx = np.flatnonzero(seeds["is_paired"])
        candidate_idx = candidate_idx[
            tolerance.dense(positions[candidate_idx], in_source=not is_query)
        ]
        support_bits = tolerance.supported(
            positions, seeds["partners"], in_source=not is_query
        )[candidate_idx]
        seeds = seeds.take(candidate_idx)
        has_previous = (
            positions[candidate_idx] - np.roll(positions[candidate_idx], 1) == 1
        )
        previous = np.where(
            has_previous,
            np.roll(seeds["seed"], 1),
            _NO_OWN_SEED if is_query else _NO_SOURCE_SEED,
        )
        folded_bits = support_bits | support_bits >> np.uint64(32)
        packed = _pack_by_seed(
            _cast_records(
                seeds, _DENSE_SEED_DTYPE, previous=previous, partners=folded_bits
            ).compress(support_bits > 0)
        )
        return packed.append_column("is_own", pa.array(np.full(len(packed), is_query)))

    def filter_bucket(_: int, seeds: np.ndarray) -> pa.RecordBatch:
        role_arrays = [
            filter_role(seeds, is_query).to_struct_array() for is_query in (True, False)
        ]
        return pa.RecordBatch.from_struct_array(pa.concat_arrays(role_arrays))

    return map_buckets(
        shared, _SHARED_SEED_DTYPE, filter_bucket, f"{PACKED_SCHEMA}, is_own boolean"
    )


def _unpack_successor_seeds(queries: DataFrame) -> DataFrame:
    """Return one row for each packed query seed that has a previous seed."""
    schema = StructType.fromDDL("seed long, doc_id long, at int")

    def unpack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["records"]):
                seeds = unpack_records(batch[rows], _DENSE_SEED_DTYPE)
                has_previous = seeds["previous"] != _NO_OWN_SEED
                yield pa.record_batch(
                    {name: seeds[name][has_previous] for name in schema.names}
                )

    return queries.mapInArrow(unpack_seeds, schema)


def _repack_as_unlinked_seeds(successors: DataFrame) -> DataFrame:
    """Pack rows from ``_unpack_successor_seeds`` as query seeds that defer no candidates to a previous seed."""

    def pack_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        seeds = as_records(
            _DENSE_SEED_DTYPE,
            is_own=True,
            previous=_NO_OWN_SEED,
            partners=~np.uint32(0),
            **columns,
        )
        return _pack_by_seed(seeds)

    return successors.mapInArrow(
        lambda batches: map(pack_seeds, batches), PACKED_SCHEMA
    )


def _search_passages(
    texts: DataFrame, seeds: DataFrame, n_buckets: int, tolerance: EditTolerance
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(PASSAGES_SCHEMA)))

    def search_cell(cell: pa.Table) -> pa.Table:
        words = Ragged.from_binary(cell["words"], _WORD_DTYPE)
        doc_seeds = Ragged.from_binary(cell["seeds"], _OFFSET_SEED_DTYPE)
        columns = {
            name: doc_seeds.values[name]
            for name in ("seed", "previous", "at", "doc_id")
        }
        columns["offset"] = (
            doc_seeds.per_value(words.bounds[:-1]) + doc_seeds.values["offset"]
        )
        records = np.rec.fromarrays(
            list(columns.values()), [(name, np.int64) for name in columns]
        )
        is_query = doc_seeds.values["is_own"]
        passages = set(
            align_seeds(words.values, records[is_query], records[~is_query], tolerance)
        )
        return pa.Table.from_batches(
            [pa.RecordBatch.from_struct_array(pa.array(list(passages), row_type))]
        )

    def run_pass(turn: int) -> DataFrame:
        pass_seeds = seeds_by_doc.where(
            exists("cells", lambda cell: cell % n_passes == turn)
        ).select("doc_id", "seeds")
        excerpts = _excerpts(
            prefilter_by_keys(texts, pass_seeds, "doc_id").join(pass_seeds, "doc_id"),
            turn,
            n_passes,
            tolerance,
        )
        return materialize(
            excerpts.groupBy("cell").applyInArrow(search_cell, PASSAGES_SCHEMA)
        )

    with interim_tables(texts.sparkSession) as stage_temp:
        seeds_by_doc = stage_temp(
            _group_seeds_by_document(_assign_cells(seeds, n_buckets), tolerance)
        )
        n_passes = _count_passes(
            seeds_by_doc.agg(F.sum("excerpt_bytes")).first()[0] or 0, n_buckets
        )
        return union_all(map(run_pass, range(n_passes)))


def _count_passes(excerpt_bytes: int, n_buckets: int) -> int:
    """Return a pass count that keeps each pass's excerpts from greatly exceeding the text it rereads."""
    bytes_per_pass = (n_buckets // _BUCKETS_PER_ALLOWANCE + 1) * _TEXT_BYTES_PER_TURN
    return min(excerpt_bytes // bytes_per_pass, n_buckets) + 1


def _assign_cells(packed: DataFrame, n_buckets: int) -> DataFrame:
    """Assign seeds to cells so that every candidate pair shares a cell, and pack them by document.

    Cells are keyed by a seed's earliest source, so the seeds of one line mostly share a cell and an excerpt.
    """
    n_seeds = (
        packed.agg(F.sum(octet_length("records"))).first()[0]
        // _DENSE_SEED_DTYPE.itemsize
    )
    n_cells = n_seeds // _SEEDS_PER_CELL + 1
    block_size = _HOLDERS_PER_BLOCK

    def assign_bucket_cells(_: int, seeds: np.ndarray) -> pa.RecordBatch:
        seeds = seeds.take(np.argsort(seeds["seed"]))
        seed_groups = Ragged.of_runs(seeds["seed"])
        doc_ids = seeds["doc_id"]
        is_query = seeds["is_own"]
        id_limits = np.iinfo(doc_ids.dtype)

        def reduce_by_seed(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
            return seed_groups.per_value(
                operation.reduceat(values, seed_groups.bounds[:-1], dtype=np.int64)
            )

        def has_mutual_partners(candidates: np.ndarray) -> np.ndarray:
            """Return a mask of the seeds that have a partner among ``candidates`` and are a partner of one."""
            doc_bits = 1 << share(doc_ids, 32)
            partners = seeds["partners"].astype(np.int64)
            candidate_docs, candidate_partners = (
                reduce_by_seed(np.bitwise_or, values * candidates)
                for values in (doc_bits, partners)
            )
            return (partners & candidate_docs > 0) & (doc_bits & candidate_partners > 0)

        source_mask = ~is_query & has_mutual_partners(is_query)
        query_mask = is_query & has_mutual_partners(source_mask)
        source_mask &= has_mutual_partners(query_mask) & (
            doc_ids
            < reduce_by_seed(np.maximum, np.where(query_mask, doc_ids, id_limits.min))
        )
        min_source_id = reduce_by_seed(
            np.minimum, np.where(source_mask, doc_ids, id_limits.max)
        )
        query_mask &= has_mutual_partners(source_mask) & (doc_ids > min_source_id)
        n_blocks = [
            -(-reduce_by_seed(np.add, mask) // block_size)
            for mask in (query_mask, source_mask)
        ]
        n_copies = query_mask * n_blocks[1] + source_mask * n_blocks[0]
        rows = np.arange(len(seeds)).repeat(n_copies)
        other_block = concat_ranges(0, n_copies)
        block = share(doc_ids[rows], np.where(is_query, *n_blocks)[rows])
        block_pair = np.where(
            is_query[rows], block << 32 | other_block, other_block << 32 | block
        )
        cell_seeds = _cast_records(
            seeds.take(rows),
            _CELL_SEED_DTYPE,
            cell=share(share(min_source_id[rows], 1 << 62) + block_pair, n_cells),
        )
        return pack_records(share(cell_seeds["doc_id"], n_buckets), cell_seeds)

    return map_buckets(packed, _DENSE_SEED_DTYPE, assign_bucket_cells)


def _group_seeds_by_document(dealt: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each document's ``seeds`` sorted by cell and position, their ``cells``, and its ``excerpt_bytes``."""

    def group_bucket(_: int, seeds: np.ndarray) -> pa.RecordBatch:
        keys = dense_ranks(dense_ranks(seeds["doc_id"]) << 32 | seeds["cell"])
        order = np.argsort(keys << 32 | seeds["at"])
        seeds = seeds.take(order)
        group_starts = Ragged.of_runs(keys[order]).bounds[:-1]
        doc_seeds = Ragged(seeds, Ragged.of_runs(seeds["doc_id"]).bounds)
        return pa.record_batch(
            {
                "doc_id": seeds["doc_id"][doc_seeds.bounds[:-1]],
                "seeds": doc_seeds.to_binary(),
                "cells": Ragged(
                    seeds["cell"][group_starts],
                    np.searchsorted(group_starts, doc_seeds.bounds),
                ).to_arrow(),
                "excerpt_bytes": doc_seeds.sums(
                    _count_added_words(seeds["at"], group_starts, tolerance)
                )
                * _WORD_DTYPE.itemsize,
            }
        )

    schema = "doc_id long, seeds binary, cells array<long>, excerpt_bytes long"
    return map_buckets(dealt, _CELL_SEED_DTYPE, group_bucket, schema)


def _count_added_words(
    at: np.ndarray, group_starts: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Count the words in each seed's context window that the preceding seed's window does not cover.

    Seeds at ``group_starts`` begin a new excerpt and add a full window.
    """
    window_size = 2 * tolerance.margin + tolerance.seed_words
    n_added = np.minimum(np.diff(at, prepend=0), window_size)
    n_added[group_starts] = window_size
    return n_added


def _excerpts(
    dealt: DataFrame, turn: int, n_turns: int, tolerance: EditTolerance
) -> DataFrame:
    """Return, per document and cell in pass ``turn``, the context ``words`` and the ``seeds`` with offsets into them."""
    margin = tolerance.margin
    right_extent = tolerance.margin + tolerance.seed_words

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_words(batch["text"])
            doc_seeds = Ragged.from_binary(batch["seeds"], _CELL_SEED_DTYPE)
            doc_starts = words.bounds[:-1] + margin * np.arange(1, len(words) + 1)
            padded = np.full(
                len(words.values) + margin * (len(words) + 1), PADDING, _WORD_DTYPE
            )
            padded[concat_ranges(doc_starts, words.sizes)] = np.maximum(
                words.values.astype(_WORD_DTYPE), FIRST_WORD
            )
            doc_seeds = doc_seeds.where(doc_seeds.values["cell"] % n_turns == turn)
            seeds = doc_seeds.values
            rows = doc_seeds.per_value(np.arange(len(words)))
            groups = Ragged.of_runs(rows << 32 | seeds["cell"])
            group_starts = groups.bounds[:-1]
            n_added = _count_added_words(seeds["at"], group_starts, tolerance)
            added_words = Ragged.of_sizes(
                padded[
                    concat_ranges(
                        doc_starts[rows] + seeds["at"] + right_extent - n_added, n_added
                    )
                ],
                n_added,
            )
            excerpts = Ragged(added_words.values, added_words.bounds[groups.bounds])
            offsets = (
                added_words.bounds[1:]
                - right_extent
                - groups.per_value(excerpts.bounds[:-1])
            )
            yield pa.record_batch(
                {
                    "cell": seeds["cell"][group_starts],
                    "seeds": Ragged(
                        _cast_records(seeds, _OFFSET_SEED_DTYPE, offset=offsets),
                        groups.bounds,
                    ).to_binary(),
                    "words": excerpts.to_binary(),
                }
            )

    return dealt.mapInArrow(extract_excerpts, "cell long, seeds binary, words binary")


def _pack_by_seed(seeds: np.ndarray) -> pa.RecordBatch:
    """Pack seeds by the bucket id stored in the upper 32 bits of their key."""
    return pack_records(seeds["seed"] >> 32, seeds)


def _cast_records(
    seeds: np.ndarray, kind: np.dtype, **columns: np.ndarray
) -> np.ndarray:
    """Convert seeds to the dtype ``kind``, copying the common fields and setting the given ``columns``."""
    common_fields = {
        name: seeds[name] for name in seeds.dtype.names if name in kind.names
    }
    return as_records(kind, **common_fields | columns)
