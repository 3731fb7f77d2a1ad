"""Vectorized seed-and-extend alignment over batches of excerpt pairs. Positions are word offsets."""

import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise, takewhile

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from backbeat.llm.arrays import span_mask, concat_ranges

# PADDING fills positions beyond either end of a text and never matches. Real word ids are >= FIRST_WORD.
PADDING, FIRST_WORD = 0, 2

_PAIRS_PER_BATCH = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Seeds with more sources than this are prefiltered against whole tiles of sources before alignment.
_FEW_SOURCES = 16
_TILE, _SLOTS, _STRIDE = 384, 1 << 13, 6
# N-grams within these distances of a seed are looked up only as far into a source as the band allows.
_ZONE_ENDS = 18, 40
_INFINITE_COST = np.int16(1 << 13)
# Above this many pairs per occurrence of a seed, an inverted index is cheaper than scanning tiles.
_PAIRS_PER_SOURCE = 128


@dataclass(frozen=True)
class EditTolerance:
    """Search bounds for passages with at least ``min_words`` words and at most ``rate`` edits per word."""

    min_words: int
    rate: float

    @property
    def lengths(self) -> range:
        """Passage lengths to search for. Any longer passage contains a valid passage in one of its halves."""
        return range(self.min_words, 2 * math.ceil(self.min_words / (1 - self.rate)))

    def edits(self, n_words: int) -> int:
        return math.floor(self.rate * n_words)

    def n_intact(self, n_words: int, width: int) -> int:
        """Return a lower bound on the n-grams of ``width`` words left intact by edits (Ukkonen, 1992)."""
        return n_words - width + 1 - width * self.edits(n_words)

    @cached_property
    def seed_words(self) -> int:
        """Length of the longest n-gram that every passage is guaranteed to share with its source."""
        return max(
            takewhile(
                lambda width: all(self.n_intact(n, width) > 0 for n in self.lengths),
                count(1),
            )
        )

    @property
    def run_words(self) -> int:
        """N-gram length used to prefilter pairs. Far more of these n-grams stay intact than seeds."""
        return max(self.seed_words - 1, 1)

    @property
    def reach(self) -> int:
        """Maximum number of words an alignment extends on either side of its seed."""
        return self.lengths[-1] - self.seed_words

    @property
    def band(self) -> int:
        """Maximum deviation of an alignment from its seed's diagonal."""
        return self.edits(self.lengths[-1])

    @property
    def margin(self) -> int:
        """Number of context words an excerpt needs on either side of a seed."""
        return self.reach + max(self.band, _STRIDE)

    @cached_property
    def runs_around(self) -> np.ndarray:
        """Column vector of n-gram start offsets relative to a seed: left flank first, then right flank."""
        distances = np.arange(1, self.reach + 1)
        return np.append(-distances, self.seed_words - self.run_words + distances)[
            :, None
        ]

    def enough_runs(self, shared: np.ndarray) -> np.ndarray:
        """Check, per column, whether enough n-grams at ``runs_around`` are ``shared`` to allow a passage."""
        missing = np.zeros(
            (self.reach + 1, 2, shared.shape[1]), np.min_scalar_type(self.reach)
        )
        missing[1:] = (
            (shared == 0).reshape(2, self.reach, shared.shape[1]).swapaxes(0, 1)
        )
        return self.allows(
            *_accumulate(np.add, missing).swapaxes(0, 1), per_edit=self.run_words
        )

    def allows(
        self, left: np.ndarray, right: np.ndarray, per_edit: int = 1
    ) -> np.ndarray:
        """Check, per column, whether any passage fits the edit budget, given each side's cost by length."""
        budget_per_word = np.float32(per_edit * self.rate)
        lengths = np.arange(self.reach + 1)
        left, right = (
            budget_per_word * lengths[:, None].astype(np.float32) - side
            for side in (left, right)
        )
        min_extension = self.min_words - self.seed_words
        for slack in left, right:
            slack[min_extension] = slack[min_extension:].max(axis=0)
        best = (
            left[: min_extension + 1]
            + _accumulate(np.maximum, right[min_extension::-1])
        ).max(axis=0)
        return best + budget_per_word * self.seed_words > -0.01

    def dense(self, at: np.ndarray, in_source: bool) -> np.ndarray:
        """Return a mask of the sorted seed positions that are clustered densely enough for a passage."""
        mask = np.zeros(len(at), bool)
        min_required = len(at) + 1
        for n_words in reversed(self.lengths):
            required = self.n_intact(n_words, self.seed_words)
            if required < min_required:
                min_required = required
                span = n_words - self.seed_words + in_source * self.edits(n_words)
                starts = np.flatnonzero(
                    at[required - 1 :] - at[: len(at) - required + 1] <= span
                )
                mask |= span_mask(starts, starts + required, len(at))
        return mask

    def supported(
        self, at: np.ndarray, partners: np.ndarray, in_source: bool
    ) -> np.ndarray:
        """Return, per sorted seed, a bitmask of the partners that share enough seeds in a span around it.

        ``partners`` is a bitmask of each seed's candidate documents. Bit collisions between documents only
        cause false positives, so a seed inside a passage of any length is never dropped.
        """
        size = self.seed_words
        slope = max(1 - self.seed_words * self.rate, 0)
        min_seeds = max(math.ceil(slope * self.min_words - size + 0.99), 1)
        slope /= 1 + in_source * self.rate
        masks = np.zeros(len(at), np.uint64)
        for byte_idx, byte in enumerate(
            partners.astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()
        ):
            for bit in range(8):
                hits = np.flatnonzero(byte & (1 << bit) > 0)
                if len(hits) >= min_seeds:
                    scores = np.arange(len(hits)) - slope * at[hits]
                    prefix_min = np.minimum.accumulate(
                        scores[: len(hits) - min_seeds + 1]
                    )
                    suffix_max = np.maximum.accumulate(scores[min_seeds - 1 :][::-1])[
                        ::-1
                    ]
                    starts = np.flatnonzero(
                        suffix_max - prefix_min > (slope - 1) * size - 0.01
                    )
                    masks[
                        hits[span_mask(starts, starts + min_seeds, len(hits))]
                    ] |= np.uint64(1 << 8 * byte_idx + bit)
        return masks


def align_seeds(
    words: np.ndarray, own: np.recarray, sources: np.recarray, tolerance: EditTolerance
) -> Iterator[tuple]:
    """Yield at most one passage per query seed in ``own`` that matches an earlier document in ``sources``.

    Each seed record has a ``seed``, a ``doc_id``, a position ``at`` in that document, and an ``offset`` in
    ``words``. Pairs with the same ``previous`` seed are skipped because that seed covers them. Passages are
    tuples of ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end`` and ``edits``.
    """
    unmatched = np.ones(len(own), bool)
    ngrams = _hash_ngrams(words, tolerance.run_words)
    candidates = _batch_candidates(
        _generate_candidate_pairs(words, ngrams, own, sources, unmatched, tolerance),
        unmatched,
    )
    filtered = _filter_by_shared_ngrams(
        candidates, ngrams, own.offset, sources.offset, tolerance
    )
    filtered = _filter_by_edit_distance(
        _batch_candidates(filtered, unmatched),
        words,
        own.offset,
        sources.offset,
        tolerance,
    )
    for rows, columns in _schedule_pairs_by_seed(
        _batch_candidates(filtered, unmatched, _TILE), unmatched
    ):
        found, *spans = _align(
            words, own.offset[rows], sources.offset[columns], tolerance
        )
        matched, first = np.unique(rows[found], return_index=True)
        unmatched[matched] = False
        query = own[matched]
        source = sources[columns[found[first]]]
        start, end, source_start, source_end, edits = (
            values[first] for values in spans
        )
        source_spans = source.doc_id, source.at + source_start, source.at + source_end
        passages = query.doc_id, query.at + start, query.at + end, *source_spans, edits
        yield from zip(*(values.tolist() for values in passages))


def _generate_candidate_pairs(
    words: np.ndarray,
    ngrams: np.ndarray,
    own: np.recarray,
    sources: np.recarray,
    unmatched: np.ndarray,
    tolerance: EditTolerance,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs of indices into ``own`` and ``sources`` for seeds that are still ``unmatched``."""
    seed = np.unique(np.append(own.seed, sources.seed), return_inverse=True)[1]
    previous = np.unique(
        np.append(own.previous, sources.previous), return_inverse=True
    )[1]
    keys, source_keys = np.split(seed << 32 | previous, [len(own)])
    order = np.lexsort((sources.at, sources.doc_id, source_keys))
    bounds = keys >> 32 << 32, keys, keys + 1, (keys >> 32) + 1 << 32
    first, skip_from, skip_to, last = np.searchsorted(source_keys[order], bounds)
    n_sources = (skip_from - first) + (last - skip_to)
    rare = n_sources <= _FEW_SOURCES

    for starts, ends in (first[rare], skip_from[rare]), (skip_to[rare], last[rare]):
        pairs = np.stack(
            [
                np.flatnonzero(rare).repeat(ends - starts),
                order[concat_ranges(starts, ends - starts)],
            ]
        )
        yield pairs[:, sources.doc_id[pairs[1]] < own.doc_id[pairs[0]]]

    frequent = np.flatnonzero(~rare)
    if not len(frequent):
        return
    frequent = frequent[np.lexsort((own.doc_id[frequent], first[frequent]))]
    widths = [
        width
        for width in (2, 1)
        if width <= tolerance.seed_words and width * tolerance.rate < 1
    ]
    slots = {width: _hash_to_slots(words, width) for width in widths}
    for group in np.split(frequent, np.flatnonzero(np.diff(first[frequent])) + 1):
        postings = order[first[group[0]] : last[group[0]]]
        # Group sources with the dominant previous seed into their own tiles, which most queries can skip.
        dominant = (
            sources.previous[postings] == sources.previous[postings[len(postings) // 2]]
        )
        postings = postings[np.lexsort((sources.doc_id[postings], dominant))]
        # Sources that repeat a single word all pass the n-gram filter, so only unigrams distinguish them.
        repetitive = np.mean(sources.previous[postings] == sources.seed[postings]) > 0.5
        if not repetitive and n_sources[group].sum() > _PAIRS_PER_SOURCE * (
            len(group) + len(postings)
        ):
            group = yield from _lookup_candidate_pairs(
                ngrams, own, sources, group, postings, tolerance
            )
        doc_ids = own.doc_id[group]
        previous_seeds = own.previous[group]
        for columns in _iter_chunks(postings, _TILE):
            tile = sources[columns]
            differs = (previous_seeds != tile.previous.min()) | (
                previous_seeds != tile.previous.max()
            )
            queries = group[unmatched[group] & differs & (doc_ids > tile.doc_id.min())]
            tables = {}
            for rows in _iter_chunks(queries, _TILE):
                is_candidate = (own.doc_id[rows, None] > tile.doc_id) & (
                    own.previous[rows, None] != tile.previous
                )
                for width in [1] if repetitive else widths:
                    if np.count_nonzero(is_candidate) > 2 * _FEW_SOURCES:
                        if width not in tables:
                            tables[width] = _source_slot_counts(
                                slots[width], tile.offset, width, tolerance
                            )
                        active = np.flatnonzero(is_candidate.any(axis=1))
                        offsets = own.offset[rows[active]]
                        is_candidate[active] &= _shares_enough(
                            slots[width], offsets, tables[width], width, tolerance
                        )
                column, row = np.nonzero(is_candidate.T)
                if 1 in tables and len(row) > 2 * _FEW_SOURCES:
                    mask = _shares_enough_words(
                        slots[1], own.offset[rows], tables[1], row, column, tolerance
                    )
                    column, row = column[mask], row[mask]
                yield np.stack([rows[row], columns[column]])


def _lookup_candidate_pairs(
    ngrams: np.ndarray,
    own: np.recarray,
    sources: np.recarray,
    group: np.ndarray,
    postings: np.ndarray,
    tolerance: EditTolerance,
) -> Generator[np.ndarray, None, np.ndarray]:
    """Yield candidate pairs for one seed from an inverted index of the ``ngrams`` around its ``postings``.

    ``postings`` holds the seed's indices in ``sources``. If a query seed has too few common n-grams nearby
    for a passage, its source must also share a rare one, so only sources with those rare n-grams are
    paired. Returns the seeds in ``group`` for which the index is not selective enough.
    """
    by_id = np.argsort(sources.doc_id[postings], kind="stable")
    doc_ids = sources.doc_id[postings[by_id]]
    offsets = sources.offset[postings[by_id]]
    window = np.arange(-tolerance.margin, tolerance.seed_words + tolerance.margin)
    index = (
        ngrams[offsets[:, None] + window] << 32 | np.arange(len(doc_ids))[:, None]
    ).ravel()
    index.sort()
    fallback_rows = []
    for rows in _iter_chunks(group, _TILE):
        keys = ngrams[own.offset[rows] + tolerance.runs_around] << 32
        order, (first, last) = keys.argsort(axis=None), np.empty(
            (2, *keys.shape), np.int64
        )
        first.put(order, np.searchsorted(index, keys.take(order)))
        last.put(
            order,
            np.searchsorted(
                index, (keys | np.searchsorted(doc_ids, own.doc_id[rows])).take(order)
            ),
        )
        n_earlier = (last - first) * (keys > 0)

        rare_cutoff = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(
            pending := pending[
                tolerance.enough_runs(n_earlier[:, pending] > rare_cutoff[pending])
            ]
        ):
            rare_cutoff[pending] = 4 * rare_cutoff[pending] + 1
            pending = pending[rare_cutoff[pending] <= len(doc_ids)]
        n_hits = n_earlier * (n_earlier <= rare_cutoff)
        is_selective = np.maximum(rare_cutoff, n_hits.sum(axis=0)) <= len(doc_ids) // 4
        fallback_rows.append(rows[~is_selective])

        ngram, row = np.nonzero(n_hits * is_selective)
        hits = by_id[
            index[concat_ranges(first[ngram, row], n_hits[ngram, row])] & 0xFFFFFFFF
        ]
        posting_idx, row = np.divmod(
            np.unique(hits * len(rows) + row.repeat(n_hits[ngram, row])), len(rows)
        )
        pairs = np.stack([rows[row], postings[posting_idx]])
        yield pairs[:, own.previous[pairs[0]] != sources.previous[pairs[1]]]
    return np.concatenate(fallback_rows)


def _filter_by_shared_ngrams(
    batches: Iterator[np.ndarray],
    ngrams: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
    tolerance: EditTolerance,
) -> Iterator[np.ndarray]:
    """Keep pairs that share enough ``ngrams`` around their offsets for a passage, preserving pair order."""
    slots = _truncate_hashes(ngrams)
    for pairs in (chunk for batch in batches for chunk in _iter_chunks(batch, _TILE)):
        source_indices, columns = np.unique(pairs[1], return_inverse=True)
        presence = _source_slot_presence(slots, other[source_indices], tolerance)
        shared = presence.take(
            slots.take(own[pairs[0]] + tolerance.runs_around) + columns * _SLOTS
        )
        yield pairs[:, tolerance.enough_runs(shared)]


def _filter_by_edit_distance(
    batches: Iterator[np.ndarray],
    words: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
    tolerance: EditTolerance,
) -> Iterator[np.ndarray]:
    """Keep pairs that fit the edit budget when ``words`` are compared by their low 16 bits.

    A first pass over the half nearest the seed rejects most pairs, as any longer alignment has those edits too.
    """
    codes = np.maximum(words.astype(np.uint16), FIRST_WORD) * (words != PADDING)
    for pairs in batches:
        for n_words in (tolerance.reach + 1) // 2, tolerance.reach:
            if pairs.shape[1]:
                query = np.hstack(
                    _flanking_ngrams(codes, own[pairs[0]], n_words, 1, tolerance)
                )
                source = np.hstack(
                    _flanking_ngrams(
                        codes, other[pairs[1]], n_words + tolerance.band, 1, tolerance
                    )
                )
                edits = _min_edit_distances(query, source)[
                    np.minimum(np.arange(tolerance.reach + 1), n_words + 1)
                ]
                pairs = pairs[:, tolerance.allows(*np.hsplit(edits, 2))]
        yield pairs


def _flanking_ngrams(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    n_ngrams: int,
    width: int,
    tolerance: EditTolerance,
) -> list:
    """Return the left and right flanks: ``n_ngrams`` n-grams each, ordered outward, one column per seed."""
    windows = sliding_window_view(ngrams, n_ngrams)
    sides = (
        windows[offsets - n_ngrams].T[::-1],
        windows[offsets + tolerance.seed_words - width + 1].T,
    )
    return [np.ascontiguousarray(side) for side in sides]


def _accumulate(operation: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Compute ``operation.accumulate`` in place, row by row, which is several times faster for wide rows."""
    for previous_row, row in pairwise(rows):
        operation(previous_row, row, out=row)
    return rows


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` words at each position to 31 bits, reserving 0 for n-grams that contain padding."""
    hashes = np.zeros(len(words), np.uint64)
    is_valid = words != PADDING
    for step in range(width):
        hashes[: len(words) - step] += words[step:]
        hashes *= _HASH_MULTIPLIER
        is_valid[: len(words) - step] &= words[step:] != PADDING
    hashes >>= np.uint64(33)
    np.maximum(hashes, 1, out=hashes)
    hashes *= is_valid
    return hashes.view(np.int64)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        values[..., start : start + size] for start in range(0, values.shape[-1], size)
    )


def _batch_candidates(
    candidates: Iterator[np.ndarray],
    unmatched: np.ndarray,
    size: int = _PAIRS_PER_BATCH,
) -> Iterator[np.ndarray]:
    pending = np.zeros((2, 0), np.int64)
    for pairs in candidates:
        for chunk in _iter_chunks(pairs, _PAIRS_PER_BATCH):
            pending = np.hstack([pending, chunk[:, unmatched[chunk[0]]]])
            if pending.shape[1] >= size:
                yield pending
                pending = pending[:, :0]
    yield pending


def _schedule_pairs_by_seed(
    batches: Iterator[np.ndarray], unmatched: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query seed's first pair, then its remaining pairs only if it is still ``unmatched``."""
    for pairs in batches:
        first = np.unique(pairs[0], return_index=True)[1]
        for subset in pairs[:, first], np.delete(pairs, first, axis=1):
            if unmatched[subset[0]].any():
                yield subset[:, unmatched[subset[0]]]


def _hash_to_slots(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the unigram or bigram at each position to a slot, reserving 0 for those that contain padding."""
    return _truncate_hashes(_hash_ngrams(words, width))


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes.astype(np.uint16) & _SLOTS - 1, hashes > 0)


def _source_slot_presence(
    slots: np.ndarray, offsets: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Build a boolean (source, slot) table of the hash slots that occur near each source's seed."""
    windows = sliding_window_view(slots, tolerance.seed_words + 2 * tolerance.margin)[
        offsets - tolerance.margin
    ]
    table = np.zeros((len(offsets), _SLOTS), bool)
    table.ravel()[(windows + np.arange(len(offsets))[:, None] * _SLOTS).ravel()] = True
    table[:, 0] = False
    return table


def _source_slot_counts(
    slots: np.ndarray, offsets: np.ndarray, width: int, tolerance: EditTolerance
) -> np.ndarray:
    """Count the source n-grams that each zone can align with, indexed by (side, slot, source)."""
    ends = [
        min(end + tolerance.band, tolerance.margin)
        for end in (*_ZONE_ENDS, tolerance.reach)
    ]
    tables = np.zeros((2, _SLOTS, len(offsets)), np.min_scalar_type(sum(ends)))
    for table, side in zip(
        tables, _flanking_ngrams(slots, offsets, tolerance.margin, width, tolerance)
    ):
        for zone, end in enumerate(ends):
            cells = _permute_slots(side[:end], zone).astype(np.int64) * len(
                offsets
            ) + np.arange(len(offsets))
            np.add.at(table.ravel(), cells.ravel(), tables.dtype.type(1))
    tables[:, 0] = 0
    return tables


def _permute_slots(slots: np.ndarray, zone: int) -> np.ndarray:
    """Apply a zone-specific permutation to the hash slots, leaving the padding slot fixed."""
    return slots * (1 + 778 * zone) & _SLOTS - 1


def _permute_slots_by_zone(side: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            _permute_slots(slots, zone)
            for zone, slots in enumerate(np.split(side, _ZONE_ENDS))
        ]
    )


def _count_preceding_repeats(ngrams: np.ndarray) -> np.ndarray:
    """Count the consecutive equal values immediately before each value in its column."""
    steps = np.arange(len(ngrams), dtype=np.min_scalar_type(len(ngrams)))[:, None]
    return steps - _accumulate(
        np.maximum, steps * (ngrams != np.roll(ngrams, 1, axis=0))
    )


def _shares_enough(
    slots: np.ndarray,
    offsets: np.ndarray,
    stocks: np.ndarray,
    width: int,
    tolerance: EditTolerance,
) -> np.ndarray:
    """Check, per seed and source, whether any span around the seed shares enough n-grams for a passage.

    Consecutive repeats of an n-gram are capped at the source's count for that side in ``stocks``. Spans grow
    by whole strides, and rounding always favours keeping the pair, so there are no false negatives.
    """
    size = tolerance.seed_words
    slope = 1 - width * tolerance.rate
    n_strides = math.ceil(tolerance.reach / _STRIDE)
    required_matches = (
        np.diff(np.floor(slope * _STRIDE * np.arange(n_strides + 1)))
        .astype(int)
        .tolist()
    )
    left, right = (
        [np.zeros((len(offsets), stocks.shape[2]), np.int16)] for _ in range(2)
    )
    sides = _flanking_ngrams(slots, offsets, n_strides * _STRIDE, width, tolerance)
    for scores, ngrams, table in zip((left, right), sides, stocks):
        strides = (
            values.reshape(n_strides, _STRIDE, -1)
            for values in (
                _permute_slots_by_zone(ngrams),
                _count_preceding_repeats(ngrams),
            )
        )
        total = scores[0]
        for stride, repeats, required in zip(*strides, required_matches):
            counts = table.take(stride, axis=0)
            total = total + (counts > repeats[..., None]).view(np.int8).sum(
                0, np.int8, initial=-required
            )
            # A passage starts and ends on matching words, so a stride with no matches cannot be an endpoint.
            scores.append(
                total - (counts.max(axis=0) == 0) * _INFINITE_COST
                if width == 1
                else total
            )
    for shorter, longer in zip(right[-2::-1], right[::-1]):
        np.maximum(shorter, longer, out=shorter)
    min_extension = tolerance.min_words - size
    min_strides = min(
        (
            math.ceil(min_extension / _STRIDE)
            if width == 1
            else (min_extension - 2) // _STRIDE + 2
        ),
        n_strides,
    )
    best = left[0] + right[min_strides]
    for n_left, scores in enumerate(left):
        np.maximum(
            best,
            np.add(scores, right[max(min_strides - n_left, 0)], out=scores),
            out=best,
        )
    return best >= math.floor(slope * (size + 2 - 2 * _STRIDE) - size)


def _shares_enough_words(
    slots: np.ndarray,
    offsets: np.ndarray,
    stocks: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    tolerance: EditTolerance,
) -> np.ndarray:
    """Apply the ``_shares_enough`` check to selected (seed, source) pairs, using unigrams and no rounding."""
    queries, rows = np.unique(rows, return_inverse=True)
    unigrams = np.hstack(
        _flanking_ngrams(slots, offsets[queries], tolerance.reach, 1, tolerance)
    )
    cells = _permute_slots_by_zone(unigrams).astype(np.int32)
    repeats = _count_preceding_repeats(unigrams)
    cells[:, len(queries) :] += _SLOTS
    cells = np.ascontiguousarray(cells.T * stocks.shape[2], np.int64)
    repeats = np.ascontiguousarray(repeats.T)
    masks = []
    for row, column in _iter_chunks(np.stack([rows, columns]), _PAIRS_PER_BATCH // 2):
        flank_rows = np.append(row, row + len(queries))
        flat_indices = cells.take(flank_rows, axis=0)
        flat_indices += np.tile(column, 2)[:, None]
        counts = stocks.take(flat_indices)
        missing = np.zeros((tolerance.reach + 1, len(flank_rows)), np.int16)
        missing[1:] = (counts <= repeats.take(flank_rows, axis=0)).T
        _accumulate(np.add, missing)[1:] += (
            np.ascontiguousarray((counts == 0).T) * _INFINITE_COST
        )
        masks.append(tolerance.allows(*np.hsplit(missing, 2)))
    return np.concatenate(masks)


def _align(
    words: np.ndarray, own: np.ndarray, other: np.ndarray, tolerance: EditTolerance
) -> tuple:
    """Return the indices of offset pairs that align, with each best passage's relative spans and edit count."""
    size = tolerance.seed_words
    reach = tolerance.reach
    steps = np.arange(reach + tolerance.band)[:, None]
    seed_steps = np.arange(size)[:, None]
    left, left_shift = _banded_edit_distances(
        words[own - 1 - steps[:reach]], words[other - 1 - steps]
    )
    right, right_shift = _banded_edit_distances(
        words[own + size + steps[:reach]], words[other + size + steps]
    )

    lengths = np.arange(reach + 1)
    left_slack, right_slack = (
        tolerance.rate * lengths[:, None] - edits for edits in (left, right)
    )
    min_right = np.maximum(tolerance.min_words - size - lengths, 0)
    slack = (
        left_slack
        + np.maximum.accumulate(right_slack[::-1])[::-1][min_right]
        + tolerance.rate * size
    )
    equal_seeds = (words[own + seed_steps] == words[other + seed_steps]).all(axis=0)
    found = np.flatnonzero(equal_seeds & (slack.max(axis=0) > -1e-9))
    n_left = slack[:, found].argmax(axis=0)
    n_right = np.where(
        lengths[:, None] >= min_right[n_left], right_slack[:, found], -np.inf
    ).argmax(axis=0)
    source_spans = (
        -n_left - left_shift[n_left, found],
        size + n_right + right_shift[n_right, found],
    )
    return (
        found,
        -n_left,
        size + n_right,
        *source_spans,
        left[n_left, found] + right[n_right, found],
    )


def _min_edit_distances(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute the same distances as ``_banded_edit_distances``, without the shifts.

    An extra last row holds the minimum distance for all of ``own``, whether or not it ends in a match.
    Without the shifts a cost usually fits in a byte, and cells on an antidiagonal are independent.
    """
    (reach, n_pairs), band = own.shape, len(other) - len(own)
    dtype = np.min_scalar_type(len(other) + 2)
    own = np.maximum(own, PADDING + 1)
    inf_cost = np.iinfo(dtype).max
    prev2, prev, current = np.full((3, reach + 2, n_pairs), inf_cost - 1, dtype)
    edits = np.full((reach + 2, n_pairs), inf_cost, dtype)
    prev[0] = edits[0] = 0
    for antidiag in range(1, reach + len(other) + 1):
        low = max((antidiag - band + 1) // 2, 1)
        high = min((antidiag + band) // 2, reach, antidiag - 1) + 1
        mismatch = (
            own[low - 1 : high - 1] != other[antidiag - high : antidiag - low][::-1]
        )
        mismatch = mismatch.view(np.uint8).astype(dtype, copy=False)
        diagonal_costs = prev2[low - 1 : high - 1]
        costs = np.minimum(
            prev[low - 1 : high - 1], prev[low:high], out=current[low:high]
        )
        costs += 1
        np.minimum(costs, diagonal_costs + mismatch, out=costs)
        match_costs = np.bitwise_or(
            diagonal_costs, np.negative(mismatch, out=mismatch), out=mismatch
        )
        np.minimum(edits[low:high], match_costs, out=edits[low:high])
        current[low - 1] = current[high] = (
            antidiag if antidiag <= band else inf_cost - 1
        )
        if high >= reach:
            np.minimum(edits[-1], current[reach], out=edits[-1])
        prev2, prev, current = prev, current, prev2
    return edits


def _banded_edit_distances(
    own: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute banded edit distances for one sequence pair per column. ``other`` is longer by the band.

    For each prefix of ``own``, return the minimum edit count of an alignment that ends in a match, and its
    shift: the number of extra words consumed from ``other``. If there is no such alignment, the edit count
    exceeds any passage's budget.
    """
    (reach, n_pairs), band = own.shape, len(other) - len(own)
    n_shifts = 2 * band + 1
    inf_edits = 2 * len(other) + 1
    # Costs are encoded as edits * n_shifts, so the shift can be packed in before taking the minimum.
    dtype = np.min_scalar_type(-2 * (inf_edits + 1) * n_shifts)
    shifts = np.arange(n_shifts, dtype=dtype)[:, None]
    inf_cost = dtype.type(inf_edits * n_shifts)
    own = np.maximum(own, PADDING + 1)
    other = np.pad(other, ((band, 0), (0, 0)), constant_values=PADDING)
    costs = np.where(shifts >= band, (shifts - band) * n_shifts, inf_cost).repeat(
        n_pairs, axis=1
    )
    end_costs = np.full((reach + 1, n_pairs), band, dtype)
    for i, word in enumerate(own):
        mismatch = (other[i : i + n_shifts] != word).astype(dtype)
        end_costs[i + 1] = np.maximum(costs + shifts, mismatch * inf_cost).min(axis=0)
        insertion_costs = costs[1:] + n_shifts
        costs += mismatch * n_shifts
        np.minimum(costs[:-1], insertion_costs, out=costs[:-1])
        for gap in (1 << power for power in range(band.bit_length())):
            np.minimum(costs[gap:], costs[:-gap] + gap * n_shifts, out=costs[gap:])
    edits = end_costs // n_shifts
    return edits, end_costs - edits * n_shifts - band
