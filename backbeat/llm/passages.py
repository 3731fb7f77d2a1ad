"""Substring deduplication: find passages that repeat an earlier document, verbatim or with edits.

The first pass uses the minimisers of each text's word k-mers as seeds. Each seed is joined only to the
earliest document containing it, so the number of matches grows linearly with the number of copies rather than
quadratically. Matches are chained, and the chains are aligned on short excerpts of the two documents. Any
text left uncovered is then searched exhaustively by ``edited_passages``.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
)

from backbeat.llm.arrays import (
    Ragged,
    span_mask,
    concat_ranges,
    split_batches,
    text_slices,
)
from backbeat.llm.chaining import Match, align_chain, chains, merge_seeds
from backbeat.llm.edited_passages import PASSAGES_SCHEMA, with_edited_passages
from backbeat.llm.frames import (
    left_join,
    salted_left_join,
    document_key,
    flat_map,
    interim_tables,
    deduplicate_by_id,
    materialize,
    prefilter_by_keys,
)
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
)
from backbeat.llm.seed_alignment import EditTolerance
from backbeat.llm.words import hash_spans, hash_words, shingles, word_starts
from backbeat.operators.frames import alias_columns

_SEED_DTYPE = np.dtype([("seed", "i8"), ("doc_id", "i8"), ("at", "i4")])
_SEED_MATCH_DTYPE = np.dtype(
    [("doc_id", "i8"), ("at", "i4"), ("source_id", "i8"), ("source_at", "i4")]
)
# Number of hash bytes used to compare words during alignment.
_WORD_BYTES = 4


@dataclass(frozen=True)
class PassageConfig:
    """Settings for passages of at least ``min_words`` words with at most ``max_edit_rate`` edits per word.

    A passage starts and ends with the same words as its source. The other settings only tune the first
    pass. Seeds are ``seed_words`` words long, and one is selected from every window of ``spacing``
    positions. Each word between two chained matches costs ``gap_cost``. An alignment stops after
    ``max_edit_run`` edits not offset by matching words, and extends up to ``margin`` words beyond its chain.
    """

    min_words: int = 50
    max_edit_rate: float = 0.2
    seed_words: int = 8
    spacing: int = 16
    gap_cost: float = 0.05
    max_edit_run: int = 8
    margin: int = 100

    def __post_init__(self):
        if (
            self.min_words < self.seed_words + self.spacing - 1
            or not 0 < self.max_edit_rate < 1
        ):
            raise ValueError(
                "every passage must hold a seed, and max_edit_rate must lie between 0 and 1"
            )

    @property
    def min_seed_span(self) -> int:
        """The minimum distance between the first and last seeds of a verbatim passage."""
        return self.min_words - self.seed_words - 2 * (self.spacing - 1)


def find_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document with a smaller id.

    The output has the ``PASSAGES_SCHEMA`` columns plus ``text_hash``. Spans are half-open, zero-based word
    offsets. Passages may overlap. The uncovered text contains no further passage, regardless of where its
    edits fall or which documents contain parts of it. An edited passage ends where its alignment score
    peaks, so heavily edited ends may be excluded. A verbatim run of ``min_words`` words is covered by
    passages in all but at most one of the documents that contain it.

    Repeats within a single document are ignored, as are rows with a null id, a null text or too few
    words. Duplicate ids are resolved by ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(docs).select(*alias_columns(document_key()), "text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    first_pass = _find_minimiser_passages(
        texts.drop("text_hash"), estimate_bucket_count(n_bytes), config
    )
    tolerance = EditTolerance(config.min_words, config.max_edit_rate)
    passages = with_edited_passages(
        texts.drop("text_hash"), first_pass, tolerance, n_bytes
    )
    return materialize(passages.join(texts.drop("text"), "doc_id").distinct())


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from each row's ``text`` and add a ``removed_words`` count.

    ``shares_passage`` flags ids that had a passage removed or are the source of one. Whitespace following
    a passage is removed with it. All other characters are preserved, so a text without passages is
    unchanged and a null stays null. Only the texts that change are sent to the Python UDF.
    """
    duplicates = passages.select(*document_key(), array("start", "end").alias("span"))
    involved = duplicates.unionByName(
        passages.select(col("source_id").alias("doc_id")), allowMissingColumns=True
    )
    removal_agg = struct(
        F.max("text_hash").alias("text_hash"), collect_set("span").alias("spans")
    )
    removals = involved.groupBy("doc_id").agg(removal_agg.alias("shares_passage"))
    result_type = pa.struct({"text": pa.string(), "n": pa.int64()})

    @arrow_udf("struct<text: string, n: long>")
    def strip_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for rows in text_slices(texts):
                yield pa.array(
                    map(
                        _remove_spans, texts[rows].to_pylist(), spans[rows].to_pylist()
                    ),
                    result_type,
                )

    # Store intermediate values in the two output columns to avoid colliding with input column names.
    removal = col("shares_passage")
    result = col("removed_words")
    target_text = when(removal["text_hash"] == xxhash64("text"), col("text"))
    joined = left_join(docs, removals, ["doc_id"]).withColumn(
        "removed_words", strip_spans(target_text, removal["spans"])
    )
    text = coalesce(result["text"], "text")
    return joined.withColumns(
        {
            "text": text,
            "shares_passage": removal.isNotNull(),
            "removed_words": result["n"],
        }
    )


def minimisers(kmers: Ragged, spacing: int) -> np.ndarray:
    """Return the indices in ``kmers.values`` of the leftmost minimum of each window of ``spacing`` k-mers per row."""
    if len(kmers.values) < spacing:
        return np.zeros(0, np.int64)
    minima = kmers.values
    offsets = np.zeros(len(kmers.values), np.min_scalar_type(spacing))
    width = 1
    while step := min(width, spacing - width):
        right_is_smaller = minima[step:] < minima[:-step]
        offsets = np.maximum(
            offsets[:-step], (offsets[step:] + step) * right_is_smaller
        )
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = concat_ranges(kmers.bounds[:-1], np.maximum(kmers.sizes - spacing + 1, 0))
    indices = starts + offsets[starts]
    return indices[np.diff(indices, prepend=-1) > 0]


def _find_minimiser_passages(
    texts: DataFrame, n_buckets: int, config: PassageConfig
) -> DataFrame:
    """Find passages from minimiser seeds. Intermediate tables are nearly as large as the text, so none is kept."""
    with interim_tables(texts.sparkSession) as stage:
        chained = stage(
            _build_chains(
                stage(
                    _find_seed_matches(
                        _extract_seeds(texts, n_buckets, config), n_buckets
                    )
                ),
                config,
            )
        )
        involved_ids = concat(
            array("doc_id"), "chains.source_id", array_distinct("sources")
        )
        involved_ids = chained.select(explode(involved_ids).alias("doc_id"))
        words = stage(_word_hashes(prefilter_by_keys(texts, involved_ids, "doc_id")))
        aligned = stage(_align(chained, words, config))
        windows = _extract_window_seeds(
            _find_unresolved_spans(chained, aligned, config), words, n_buckets, config
        )
        return materialize(
            aligned.union(
                _merge_verbatim_passages(
                    stage(_find_seed_matches(windows, n_buckets)), config
                )
            )
        )


def _extract_seeds(
    texts: DataFrame, n_buckets: int, config: PassageConfig
) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        kmers = shingles(hash_words(batch["text"]), config.seed_words)
        indices = minimisers(kmers, config.spacing)
        rows = np.searchsorted(kmers.bounds, indices, "right") - 1
        seeds = kmers.values[indices].view(np.int64)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        positions = indices - kmers.bounds[rows]
        return share(seeds, n_buckets), as_records(
            _SEED_DTYPE, seed=seeds, doc_id=doc_ids, at=positions
        )

    return texts.mapInArrow(
        lambda batches: pack_record_chunks(map(extract_batch, split_batches(batches))),
        PACKED_SCHEMA,
    )


def _find_seed_matches(packed: DataFrame, n_buckets: int) -> DataFrame:
    """Return each document's seed matches with earlier documents as arrays ``at``, ``sources`` and ``source_at``."""

    def match_to_source(_: int, seeds: np.ndarray) -> pa.RecordBatch:
        seeds = filter_repeated_seeds(seeds)
        seed_groups = Ragged.of_runs(seeds["seed"])
        doc_ids = seeds["doc_id"]
        positions = seeds["at"]
        group_starts = seed_groups.bounds[:-1]
        source_id = seed_groups.per_value(doc_ids[group_starts])
        masked_positions = np.where(
            doc_ids == source_id, positions, np.iinfo(positions.dtype).max
        )
        source_at = seed_groups.per_value(
            np.minimum.reduceat(masked_positions, group_starts)
        )
        matches = as_records(
            _SEED_MATCH_DTYPE,
            doc_id=doc_ids,
            at=positions,
            source_id=source_id,
            source_at=source_at,
        )
        matches = matches.compress(source_id < doc_ids)
        return pack_records(share(matches["doc_id"], n_buckets), matches)

    def group_by_doc(_: int, matches: np.ndarray) -> pa.RecordBatch:
        matches = matches.take(
            np.argsort(dense_ranks(matches["doc_id"]) << 32 | matches["at"])
        )
        bounds = Ragged.of_runs(matches["doc_id"]).bounds
        arrays = (
            Ragged(matches[name].copy(), bounds).to_arrow()
            for name in ("at", "source_id", "source_at")
        )
        doc_ids = matches["doc_id"][bounds[:-1]]
        return pa.record_batch(
            [doc_ids, *arrays], ["doc_id", "at", "sources", "source_at"]
        )

    schema = "doc_id long, at array<int>, sources array<long>, source_at array<int>"
    return map_buckets(
        map_buckets(packed, _SEED_DTYPE, match_to_source),
        _SEED_MATCH_DTYPE,
        group_by_doc,
        schema,
    )


def _build_chains(seed_matches: DataFrame, config: PassageConfig) -> DataFrame:
    """Return each document's candidate passage ``chains``, keeping only the seeds in long, dense runs."""

    def chain_matches(
        doc_id: int, at: list[int], sources: list[int], source_at: list[int]
    ) -> Iterator[tuple]:
        candidates = [
            (source_id, matches)
            for source_id, merged in _matches_by_source(
                at, sources, source_at, config.spacing
            )
            for matches in chains(merged, config.seed_words, config.gap_cost)
            if matches[-1].at + matches[-1].length - matches[0].at
            > config.min_seed_span
        ]
        run_first, run_last = _run_bounds(np.array(at), config.spacing)
        in_dense_run = (run_last - run_first >= config.min_seed_span).tolist()
        if candidates or any(in_dense_run):
            yield doc_id, candidates, *(
                list(compress(values, in_dense_run))
                for values in (at, sources, source_at)
            )

    schema = """doc_id long,
        chains array<struct<source_id: long, matches: array<struct<at: int, source_at: int, length: int>>>>,
        at array<int>, sources array<long>, source_at array<int>"""
    seed_span = element_at("at", -1) - element_at("at", 1)
    return flat_map(
        seed_matches.where(seed_span >= config.min_seed_span), chain_matches, schema
    )


def _word_hashes(texts: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = [
                row.astype(np.uint32).tobytes() for row in hash_words(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "words", pa.array(words, pa.binary())
            )

    return texts.mapInArrow(encode, "doc_id long, words binary")


def _align(chained: DataFrame, words: DataFrame, config: PassageConfig) -> DataFrame:
    """Align all chains and return the alignments that meet the length and edit rate thresholds."""
    penalty = 1 / config.max_edit_rate

    def extract_excerpt(position_field: str) -> Column:
        first = element_at("matches", 1)
        last = element_at("matches", -1)
        start = greatest(first[position_field] - config.margin, lit(0))
        end = last[position_field] + last["length"] + config.seed_words + config.margin
        return substring("words", start * _WORD_BYTES + 1, (end - start) * _WORD_BYTES)

    def align_pair(
        doc_id: int, source_id: int, matches: list, own: bytes, other: bytes
    ) -> Iterator[tuple]:
        offset, source_offset = (
            max(start - config.margin, 0) for start in matches[0][:2]
        )
        chain = [
            Match(at - offset, source_at - source_offset, length)
            for at, source_at, length in matches
        ]
        excerpts = (
            np.frombuffer(buffer, np.uint32).tolist() for buffer in (own, other)
        )
        for alignment in align_chain(
            *excerpts, chain, penalty, penalty * config.max_edit_run
        ):
            n_words = alignment.end - alignment.start
            if (
                n_words >= config.min_words
                and alignment.edits <= config.max_edit_rate * n_words
            ):
                source_span = (
                    source_offset + alignment.source_start,
                    source_offset + alignment.source_end,
                )
                yield doc_id, offset + alignment.start, offset + alignment.end, source_id, *source_span, alignment.edits

    pairs = chained.select("doc_id", inline("chains")).join(words, "doc_id")
    pairs = pairs.withColumn("own", extract_excerpt("at")).drop("words")
    pairs = salted_left_join(
        pairs, words, {"doc_id": col("source_id")}, spread_by=col("doc_id")
    )
    return flat_map(
        pairs.withColumn("other", extract_excerpt("source_at")).drop("words"),
        align_pair,
        PASSAGES_SCHEMA,
    )


def _find_unresolved_spans(
    chained: DataFrame, aligned: DataFrame, config: PassageConfig
) -> DataFrame:
    """Find spans where a verbatim passage may have been missed because its seeds matched different sources.

    These are the windows of ``min_words`` words that could consist of matched seeds and are not yet fully
    covered, plus the corresponding windows in the source documents. Each ``asked`` entry requests windows
    by a seed position and the minimum and maximum distance from the window start to that seed.
    """
    window_size = config.min_words
    max_offset = config.min_words - config.seed_words

    def request_windows(
        doc_id: int, at: list, sources: list, source_at: list, spans: list
    ) -> Iterator[tuple]:
        positions, n_starts = np.array(at), at[-1] + 1
        run_first, run_last = _run_bounds(positions, config.spacing)
        is_covered = span_mask(
            *np.array(spans, int).reshape(-1, 2).T, n_starts + window_size - 1
        )
        n_covered = np.append(0, is_covered.cumsum())
        is_candidate = span_mask(
            run_first - config.spacing + 1,
            run_last + config.spacing - max_offset,
            n_starts,
        )
        starts = np.flatnonzero(
            is_candidate
            & (n_covered[window_size:] - n_covered[:-window_size] < window_size)
        )
        if not len(starts):
            return
        low = np.searchsorted(starts, positions - max_offset)
        high = np.searchsorted(starts, positions, "right")
        selected = np.flatnonzero(low < high)
        min_dists, max_dists = (
            positions[selected] - starts[bound]
            for bound in (high[selected] - 1, low[selected])
        )
        source_requests = set()
        for seed_idx, min_dist, max_dist in zip(
            selected.tolist(), min_dists.tolist(), max_dists.tolist()
        ):
            yield doc_id, at[seed_idx], min_dist, max_dist
            source_requests.add(
                (sources[seed_idx], source_at[seed_idx], min_dist, max_dist)
            )
        yield from source_requests

    spans = aligned.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    dense_runs = (
        chained.drop("chains").where(array_size("at") > 0).join(spans, "doc_id", "left")
    )
    requests = flat_map(
        dense_runs, request_windows, "doc_id long, at int, nearest int, farthest int"
    ).groupBy("doc_id", "at")
    requests = requests.agg(
        array("at", F.min("nearest"), F.max("farthest")).alias("asked")
    )
    return requests.groupBy("doc_id").agg(collect_list("asked").alias("asked"))


def _extract_window_seeds(
    requests: DataFrame, words: DataFrame, n_buckets: int, config: PassageConfig
) -> DataFrame:
    """Hash the requested windows into seeds long enough for a single match to count as a passage."""
    window_size = config.min_words

    def hash_windows(
        doc_id: int, doc_requests: np.ndarray, words: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.frombuffer(words, np.uint32).astype(np.uint64)
        kmer_starts = np.arange(len(hashes) - config.seed_words + 1)
        # A requested k-mer may also occur elsewhere in the text.
        kmers = hash_spans(hashes, kmer_starts, kmer_starts + config.seed_words)
        kmer_ids = np.unique(kmers, return_inverse=True)[1]
        at, requested_min, requested_max = doc_requests.T
        min_dists = np.full(len(kmer_ids), window_size)
        max_dists = np.full(len(kmer_ids), -1)
        np.minimum.at(min_dists, kmer_ids[at], requested_min)
        np.maximum.at(max_dists, kmer_ids[at], requested_max)
        at = np.flatnonzero(max_dists[kmer_ids] >= 0)
        n_starts = max(len(hashes) - window_size + 1, 0)
        starts = np.flatnonzero(
            span_mask(
                at - max_dists[kmer_ids[at]], at - min_dists[kmer_ids[at]] + 1, n_starts
            )
        )
        seeds = hash_spans(hashes, starts, starts + window_size).view(np.int64)
        return share(seeds, n_buckets), as_records(
            _SEED_DTYPE, seed=seeds, doc_id=doc_id, at=starts
        )

    def hash_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["words"])
        ):
            triples = (
                chunk["asked"]
                .flatten()
                .flatten()
                .to_numpy()
                .astype(np.int64)
                .reshape(-1, 3)
            )
            chunk_requests = Ragged.of_sizes(
                triples, chunk["asked"].value_lengths().to_numpy()
            )
            yield from map(
                hash_windows,
                chunk["doc_id"].to_numpy(),
                chunk_requests,
                chunk["words"].to_pylist(),
            )

    return requests.join(words, "doc_id").mapInArrow(
        lambda batches: pack_record_chunks(hash_batches(batches)), PACKED_SCHEMA
    )


def _merge_verbatim_passages(
    window_matches: DataFrame, config: PassageConfig
) -> DataFrame:
    def merge_windows(
        doc_id: int, at: list[int], sources: list[int], source_at: list[int]
    ) -> Iterator[tuple]:
        for source_id, matches in _matches_by_source(
            at, sources, source_at, config.min_words
        ):
            for start, source_start, n_starts in matches:
                length = n_starts + config.min_words - 1
                yield doc_id, start, start + length, source_id, source_start, source_start + length, 0

    return flat_map(window_matches, merge_windows, PASSAGES_SCHEMA)


def _matches_by_source(
    at: list, sources: list, source_at: list, spacing: int
) -> Iterator[tuple[int, list[Match]]]:
    """Group a document's seeds by source and merge them along their alignment diagonals."""
    seeds_by_source = defaultdict(list)
    for source_id, seed in zip(sources, zip(at, source_at)):
        seeds_by_source[source_id].append(seed)
    return (
        (source_id, merge_seeds(seeds, spacing))
        for source_id, seeds in seeds_by_source.items()
    )


def _run_bounds(positions: np.ndarray, spacing: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted position, return the first and last positions of its run. Gaps over ``spacing`` split runs."""
    runs = Ragged(
        positions,
        np.concatenate(
            [[0], np.flatnonzero(np.diff(positions) > spacing) + 1, [len(positions)]]
        ),
    )
    return runs.per_value(positions[runs.bounds[:-1]]), runs.per_value(
        positions[runs.bounds[1:] - 1]
    )


def _remove_spans(
    text: str | None, spans: list[list[int]] | None
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    data = text.encode()
    starts = word_starts(data)
    is_removed = span_mask(*np.array(spans).T, len(starts))
    transitions = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_bounds = [0, *np.append(starts, len(data))[transitions].tolist(), len(data)]
    return b"".join(
        data[start:end] for start, end in batched(byte_bounds, 2)
    ).decode(), int(is_removed.sum())
