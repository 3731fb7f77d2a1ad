"""Language-model scores from a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Each text is tokenised into words followed by an end token. The root is a unigram model over the full
vocabulary. A longer context becomes a state if it is frequent and its next-token distribution diverges from
that of its suffix. Each token is scored using the longest state that matches the preceding tokens. Every
level is a distributed table, so the tree scales with the corpus. N-gram occurrences far outnumber distinct
n-grams, so they are counted and looked up in packed arrays, one per key bucket.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    log10,
    max_by,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from backbeat.llm.arrays import (
    Ragged,
    mix64,
    pack_columns,
    split_batches,
    text_slices,
    unpack_column,
)
from backbeat.llm.frames import left_join, document_key, materialize
from backbeat.llm.words import hash_words
from backbeat.operators.frames import alias_columns, union_all
from backbeat.session import setting

END_TOKEN = 0
_KEYS_PER_TALLY, _KEYS_AT_ONCE = 1 << 20, 1 << 16
_ARROW_BATCH_BYTES = 1 << 20
_BITMAP_FILTER_LONGS = 1 << 21
_TEXT_BYTES_PER_COUNT = 1 << 22
# Common words are encoded as the low 16 bits of their hash. This code marks a word sent as a full hash.
_ESCAPE_CODE = 0xFFFF
# Size limits per lookup bucket: the number of n-grams, and the bytes of text whose occurrences it handles.
_RUNS_PER_LOOKUP = 1 << 20
_TEXT_BYTES_PER_LOOKUP = 1 << 25
# Large inputs are looked up in several passes, each of which frees its shuffle files before the next.
_TEXT_BYTES_PER_TURN, _MAX_TURNS = 1 << 27, 4


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting a suffix tree.

    Contexts have up to ``max_depth`` words. An n-gram is frequent if it occurs at least ``min_count`` times,
    regardless of corpus size. A context is kept if its count times its Kullback-Leibler divergence from its
    suffix is at least ``min_divergence`` per frequent continuation.

    The root adds ``pseudo_count`` to every word and to one unknown word. Other states subtract ``discount``
    from each frequent continuation and distribute the remaining probability mass over the other words, in
    proportion to the suffix's distribution.
    """

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 2.0
    pseudo_count: float = 0.1
    discount: float = 0.9


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model, in which a text's log10 probability is a sum over its n-grams.

    ``runs`` holds the hash (``key``) and count (``n``) of every word, state and frequent continuation of a
    state. Only words have a ``bonus``, their log10 probability ratio to an unknown word at the root.
    ``gain`` is what an n-gram adds to the root's score: its backoff weight if it is a state and, if it is a
    continuation, its log10 probability ratio to its suffix minus the backoff weight of its context.
    """

    runs: DataFrame
    n_tokens: int
    n_words: int
    growth: SuffixTreeConfig


@dataclass(frozen=True)
class _BitmapFilter:
    """An approximate membership bitmap, compressed because every executor stores broadcasts on disk."""

    compressed: bytes

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(
            zlib.decompress(self.compressed, bufsize=8 * _BITMAP_FILTER_LONGS), np.int64
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return (
            self.bits[(keys >> 6) & (len(self.bits) - 1)] >> (keys & 63) & 1
        ).astype(bool)


class _SortedKeyIndex:
    """An index over sorted keys that stores the start offset of each hash range. Uses 4 bytes per key."""

    def __init__(self, sorted_keys: np.ndarray):
        self._keys = sorted_keys
        self._starts = np.zeros(len(sorted_keys), np.int32)
        for start in range(0, len(sorted_keys), _KEYS_AT_ONCE):
            next_buckets = (
                _range_bucket(
                    sorted_keys[start : start + _KEYS_AT_ONCE], len(sorted_keys)
                )
                + 1
            )
            np.add.at(
                self._starts, next_buckets[next_buckets < len(sorted_keys)], np.int32(1)
            )
        np.minimum(
            self._starts.cumsum(out=self._starts),
            len(sorted_keys) - 1,
            out=self._starts,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        indices = self._starts[_range_bucket(keys, len(self._keys))].astype(np.int64)
        pending = np.flatnonzero(
            (self._keys[indices] < keys) & (keys <= self._keys[-1])
        )
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < keys[pending]]
        return np.where(self._keys[indices] == keys, indices, -1)


@dataclass(frozen=True)
class _BroadcastTree:
    """The broadcast part of a tree: the most frequent n-grams (``head``) and a tail filter (``sieve``)."""

    head: _SortedKeyIndex
    bonuses: np.ndarray
    gains: np.ndarray
    sieve: _BitmapFilter
    max_depth: int

    def follow(self, tokens: Ragged) -> Iterator[tuple[Ragged, Ragged]]:
        """For each depth, yield every text's head n-gram indices and candidate tail n-gram keys.

        The tree contains the suffix of each of its n-grams, so longer n-grams are skipped after a miss.
        """
        ends = Ragged(np.arange(len(tokens.values)), tokens.bounds)
        positions = _token_positions(tokens)
        for depth, all_keys in enumerate(_hash_ngrams(tokens, self.max_depth)):
            keys = Ragged(all_keys[ends.values], ends.bounds)
            indices = self.head.find(keys.values)
            maybe_in_tail = indices < 0
            maybe_in_tail[maybe_in_tail] = self.sieve.may_hold(
                keys.values[maybe_in_tail]
            )
            yield Ragged(indices, ends.bounds).where(indices >= 0), keys.where(
                maybe_in_tail
            )
            ends = ends.where(
                ((indices >= 0) | maybe_in_tail) & (positions[ends.values] > depth)
            )


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree on the full text of every row, using exact counts and one pass per level.

    An n-gram is counted only if both its context and its suffix may be frequent, which never prunes a
    frequent n-gram. Null texts are treated as empty, and duplicate rows are each counted.
    """
    texts = docs.select("text")
    n_buckets = _total_text_bytes(docs) // _TEXT_BYTES_PER_COUNT + 1
    n_buckets = max(n_buckets, docs.sparkSession.sparkContext.defaultParallelism)
    vocabulary = _materialize_small_batches(
        _count_ngrams(texts, n_buckets, np.zeros(_ESCAPE_CODE + 1, np.int64))
    )
    n_tokens, n_words = (
        total or 0 for total in vocabulary.agg(F.sum("n"), count("*")).first()
    )

    root_total = n_tokens + config.pseudo_count * (n_words + 1)
    unigram_columns = {"suffix": lit(None).cast("long"), "suffix_n": lit(root_total)}
    levels = [
        vocabulary.where(col("n") >= config.min_count).withColumns(unigram_columns)
    ]
    codebook = _common_words(vocabulary)
    for depth in range(1, config.max_depth + 1):
        counts = _count_ngrams(
            texts,
            n_buckets,
            codebook,
            depth,
            _build_bitmap_filter(levels[-1]),
            config.min_count,
        )
        levels.append(
            _materialize_small_batches(
                counts.join(
                    levels[-1].selectExpr("key AS suffix", "n AS suffix_n"), "suffix"
                )
            )
        )

    bonus = log10(col("n") / config.pseudo_count + 1)
    ngrams = vocabulary.withColumns({"bonus": bonus, "gain": lit(0.0)})
    states = None
    for depth in range(config.max_depth, 0, -1):
        level = _with_weights(levels[depth], depth, config)
        states = materialize(_select_states(level, levels[depth - 1], states, config))
        ngrams = union_all(
            [
                ngrams,
                states.select("key", "n", "gain"),
                materialize(_state_ngrams(level, states)),
            ]
        )
    ngrams = ngrams.groupBy("key").agg(
        *alias_columns(
            {"n": F.max("n"), "bonus": F.max("bonus"), "gain": F.sum("gain")}
        )
    )
    return SuffixTree(materialize(ngrams), n_tokens, n_words, config)


def score_texts(
    docs: DataFrame, tree: SuffixTree, max_broadcast: int = 1 << 21
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under the unigram
    root alone. Known tokens are those seen in training. A null or empty text consists of only the end token.
    Rows with null or duplicate ids are each scored on their own text. An empty tree scores every text as 0.

    Up to ``max_broadcast`` of the most frequent n-grams are broadcast and the rest are looked up with a
    join, so this limit affects performance but not the scores.
    """
    in_head = col("n") > _count_cutoff(tree.runs, max_broadcast)
    ngrams = tree.runs.fillna(0.0, ["bonus", "gain"])
    head, tail = (
        ngrams.where(condition).select("key", "bonus", "gain")
        for condition in (in_head, ~in_head)
    )
    keys, bonuses, gains = (column.to_numpy() for column in head.toArrow())
    order = np.argsort(keys)
    keys = keys[order]
    bonuses = bonuses[order]
    gains = gains[order]
    broadcast_tree = _BroadcastTree(
        _SortedKeyIndex(keys),
        bonuses,
        gains,
        _build_bitmap_filter(tail),
        tree.growth.max_depth,
    )
    shared = docs.sparkSession.sparkContext.broadcast(broadcast_tree)
    texts = docs.select(*alias_columns(document_key()), "text")
    head_scores = _materialize_small_batches(_score_head(texts, shared))
    # Rows with the same id and text are aggregated together, so their sums are divided by the row count.
    row_key = xxhash64(*document_key())
    partial_scores = _score_tail(
        texts.select(row_key.alias("row"), "text"), tail, shared
    )
    zero_scores = {"n_known": lit(0), "bonus": lit(0.0), "gain": lit(0.0)}
    partial_scores = union_all(
        [
            head_scores.select(
                *alias_columns({"row": row_key, "n_rows": lit(1), **zero_scores})
            ),
            *partial_scores,
        ]
    )
    tail_scores = partial_scores.groupBy("row").agg(
        (F.sum("n_known") / F.sum("n_rows")).cast("long").alias("n_rare_known"),
        *[
            (F.sum(name) / F.sum("n_rows")).alias(f"rare_{name}")
            for name in ("bonus", "gain")
        ],
    )
    unknown_log_prob = -math.log10(
        tree.n_tokens / tree.growth.pseudo_count + tree.n_words + 1
    )
    base_score = col("n_tokens") * unknown_log_prob + col("bonus") + col("rare_bonus")
    return left_join(head_scores, tail_scores, {"row": row_key}).select(
        *document_key(),
        "n_tokens",
        (col("n_frequent") + col("n_rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain") + col("rare_gain")).alias("score"),
    )


def _materialize_small_batches(df: DataFrame) -> DataFrame:
    """Run ``materialize`` with small Arrow batches, since the JVM and Python workers retain batch memory."""
    with setting(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_ARROW_BATCH_BYTES),
    ):
        return materialize(df)


def _count_cutoff(ngrams: DataFrame, room: int) -> int:
    """Return the lowest count exceeded by at most ``room`` n-grams. There are few distinct counts to collect."""
    for n, n_ngrams in sorted(ngrams.groupBy("n").count().collect(), reverse=True):
        room -= n_ngrams
        if room < 0:
            return n
    return 0


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _score_head(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Sum each text's ``bonus`` and ``gain`` over the broadcast n-grams."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broadcast_tree = shared.value
        for batch in split_batches(batches):
            tokens = _tokenise(batch["text"])
            levels = [head_indices for head_indices, _ in broadcast_tree.follow(tokens)]
            bonus = broadcast_tree.bonuses[levels[0].values]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_tokens": tokens.sizes,
                    "n_frequent": levels[0].sums(bonus > 0),
                    "bonus": levels[0].sums(bonus),
                    "gain": sum(
                        head_indices.sums(broadcast_tree.gains[head_indices.values])
                        for head_indices in levels
                    ),
                }
            )

    schema = "doc_id long, text_hash long, n_tokens long, n_frequent long, bonus double, gain double"
    return texts.mapInArrow(score_batches, schema)


def _score_tail(
    texts: DataFrame, tail: DataFrame, shared: Broadcast
) -> Iterator[DataFrame]:
    """For each pass, yield the ``n_known``, ``bonus`` and ``gain`` that ``tail`` contributes per ``row``."""
    if not (n_ngrams := tail.count()):
        return
    n_bytes = _total_text_bytes(texts)
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_passes = min(n_bytes // _TEXT_BYTES_PER_TURN + 1, _MAX_TURNS)
    n_buckets = max(
        n_ngrams // _RUNS_PER_LOOKUP + 1,
        n_bytes // n_passes // _TEXT_BYTES_PER_LOOKUP + 1,
        n_cores,
    )

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            levels = [
                tail_keys
                for _, tail_keys in shared.value.follow(_tokenise(batch["text"]))
            ]
            row_indices = np.concatenate(
                [tail_keys.per_value(np.arange(len(batch))) for tail_keys in levels]
            )
            order = np.argsort(row_indices, kind="stable")
            keys = np.concatenate([tail_keys.values for tail_keys in levels])[order]
            yield pack_columns(
                _range_bucket(keys, n_buckets),
                row=batch["row"].to_numpy()[row_indices[order]],
                key=keys,
            )

    def pack_lookup_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.column_names}
            yield pack_columns(_range_bucket(columns["key"], n_buckets), **columns)

    # Shuffle the lookup table once and persist it, so that every pass reuses the same partitions.
    lookup_table = tail.mapInArrow(
        pack_lookup_table, "bucket long, key binary, bonus binary, gain binary"
    )
    lookup_table = lookup_table.repartition(n_buckets, "bucket").persist()
    try:
        lookup_table.count()
        for pass_index in range(n_passes):
            pass_texts = texts.where(pmod("row", lit(n_passes)) == pass_index)
            queries = pass_texts.mapInArrow(
                pack_queries, "bucket long, row binary, key binary"
            )
            cogrouped = (
                queries.repartition(n_buckets, "bucket")
                .groupBy("bucket")
                .cogroup(lookup_table.groupBy("bucket"))
            )
            scores = cogrouped.applyInArrow(
                _lookup_ngram_scores,
                "row long, n_known long, bonus double, gain double",
            )
            yield _materialize_small_batches(
                scores.groupBy("row").agg(
                    *[F.sum(name).alias(name) for name in scores.columns[1:]]
                )
            )
    finally:
        lookup_table.unpersist()


def _lookup_ngram_scores(asked: pa.Table, offered: pa.Table) -> pa.Table:
    """Look up the ``asked`` keys in ``offered`` and sum scores by row, unpacking one query chunk at a time."""
    keys = unpack_column(offered["key"], np.int64)
    bonuses, gains = (
        unpack_column(offered[name], np.float64) for name in ("bonus", "gain")
    )
    order = np.argsort(keys)
    index, results = _SortedKeyIndex(keys[order]), []
    for chunk in [*text_slices(asked["key"])] or [slice(0)]:
        indices = index.find(unpack_column(asked["key"][chunk], np.int64))
        rows = Ragged.of_runs(
            unpack_column(asked["row"][chunk], np.int64)[indices >= 0]
        )
        indices = order[indices[indices >= 0]]
        bonus = bonuses[indices]
        sums = {
            "n_known": rows.sums(bonus > 0),
            "bonus": rows.sums(bonus),
            "gain": rows.sums(gains[indices]),
        }
        results.append(pa.table({"row": rows.values[rows.bounds[:-1]], **sums}))
    return pa.concat_tables(results)


def _with_weights(level: DataFrame, depth: int, config: SuffixTreeConfig) -> DataFrame:
    """Add discounted n-gram counts and suffix counts before and after discounting. The root is not discounted."""
    suffix_count = col("suffix_n") + (config.pseudo_count if depth == 1 else 0)
    suffix_weight = suffix_count - (0 if depth == 1 else config.discount)
    weights = {
        "weight": col("n") - config.discount,
        "suffix_n": suffix_count,
        "suffix_weight": suffix_weight,
    }
    return level.withColumns(weights)


def _select_states(
    level: DataFrame,
    context_level: DataFrame,
    child_states: DataFrame | None,
    config: SuffixTreeConfig,
) -> DataFrame:
    """Select contexts that pass the divergence test or are a child state's suffix, with their backoff weights."""
    n, suffix_n = col("n"), col("suffix_n")
    aggregates = {
        f"listed_{name}": F.sum(name)
        for name in ("n", "suffix_n", "weight", "suffix_weight")
    }
    aggregates |= {"n_listed": count("*"), "log_ratios": F.sum(n * log(n / suffix_n))}
    contexts = (
        level.groupBy(col("context").alias("key"))
        .agg(*alias_columns(aggregates))
        .join(context_level, "key")
    )

    n_others = n - col("listed_n")
    n_expected = n * (1 - col("listed_suffix_n") / suffix_n)
    others_divergence = n_others * log(
        greatest(n_others, lit(1)) / greatest(n_expected, lit(1e-9))
    )
    divergence = (
        col("log_ratios") + col("listed_n") * log(suffix_n / n) + others_divergence
    )
    is_state = divergence >= config.min_divergence * col("n_listed")
    if child_states is not None:
        required_suffixes = child_states.selectExpr(
            "suffix AS key", "true AS needed"
        ).distinct()
        contexts = contexts.join(required_suffixes, "key", "left")
        is_state = coalesce("needed", is_state)
    gain = log10(
        (1 - col("listed_weight") / n) / (1 - col("listed_suffix_weight") / suffix_n)
    )
    return contexts.where(is_state).select(
        "key", "n", "suffix", "suffix_n", gain.alias("gain")
    )


def _state_ngrams(level: DataFrame, states: DataFrame) -> DataFrame:
    """Return the continuations of ``states``. ``gain`` is the log ratio to the suffix minus the context's backoff."""
    contexts = states.selectExpr(
        "key AS context", "log10(suffix_n / n) - gain AS shift"
    )
    gain = log10(col("weight") / col("suffix_weight")) + col("shift")
    return level.join(contexts, "context").select("key", "n", gain.alias("gain"))


def _count_ngrams(
    texts: DataFrame,
    n_buckets: int,
    codebook: np.ndarray,
    depth: int = 0,
    bitmap_filter: _BitmapFilter | None = None,
    min_count: int = 1,
) -> DataFrame:
    """Count words, or n-grams whose ``context`` and ``suffix`` pass ``bitmap_filter``, as ``key`` and ``n``.

    Tasks pre-aggregate counts before the shuffle and dictionary-encode common words using ``codebook``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((codebook, bitmap_filter))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (codebook, bitmap_filter), pending = shared.value, []
        for batch in split_batches(batches):
            pending.append(
                _extract_ngrams(_tokenise(batch["text"]), depth, bitmap_filter)
            )
            if sum(len(keys) for keys, *_ in pending) >= _KEYS_PER_TALLY:
                yield from _flush_ngram_counts(pending, depth, codebook, n_buckets)
        if pending:
            yield from _flush_ngram_counts(pending, depth, codebook, n_buckets)

    def merge_counts(packed: pa.Table) -> pa.Table:
        counts = unpack_column(packed["n"], np.uint32)
        offset = 0
        columns = [np.empty(len(counts), np.int64) for _ in names[:-1]]
        for chunk in text_slices(packed["codes"]):
            codes = unpack_column(packed["codes"][chunk], np.uint16)
            words = shared.value[0][codes]
            words[codes == _ESCAPE_CODE] = unpack_column(
                packed["spelt"][chunk], np.int64
            )
            parts = list(words.reshape(-1, depth + 1).T)
            while len(parts) > 2:
                parts = list(map(_combine_ngram_keys, parts, parts[1:]))
            for column, values in zip(
                columns, [_combine_ngram_keys(*parts), *parts] if depth else parts
            ):
                column[offset : offset + len(values)] = values
            offset += len(parts[0])
        unique_indices, n = _sum_by_key(columns[0], counts)
        unique_indices, n = unique_indices[n >= min_count], n[n >= min_count]
        return pa.table([*(column[unique_indices] for column in columns), n], names)

    names = ["key", "context", "suffix", "n"] if depth else ["key", "n"]
    packed = texts.mapInArrow(
        compute_partial_counts, "bucket long, codes binary, spelt binary, n binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in names)
    )


def _extract_ngrams(
    tokens: Ragged, depth: int, bitmap_filter: _BitmapFilter | None
) -> tuple[np.ndarray, ...]:
    """Return the candidate n-gram keys, the tokens they cover, and a mask of those tokens that end an n-gram."""
    ngram_keys, is_end = _hash_ngrams(tokens, depth), np.ones(len(tokens.values), bool)
    if depth:
        maybe_frequent = bitmap_filter.may_hold(ngram_keys[-2])
        is_end = (
            maybe_frequent
            & np.roll(maybe_frequent, 1)
            & (_token_positions(tokens) >= depth)
        )
    token_indices = np.flatnonzero(
        np.any([np.roll(is_end, -offset) for offset in range(depth + 1)], axis=0)
    )
    return (
        ngram_keys[-1].compress(is_end),
        tokens.values[token_indices],
        is_end[token_indices],
    )


def _flush_ngram_counts(
    pending: list[tuple], depth: int, codebook: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Clear ``pending`` and yield its distinct n-grams and their counts by bucket, encoding them in chunks."""
    keys, tokens, is_end = map(np.concatenate, zip(*pending))
    pending.clear()
    unique_indices, n = _sum_by_key(keys)
    ends = np.flatnonzero(is_end)
    for start in range(0, len(unique_indices), _KEYS_AT_ONCE):
        chunk = slice(start, start + _KEYS_AT_ONCE)
        buckets = Ragged.of_runs(_range_bucket(keys[unique_indices[chunk]], n_buckets))
        token_indices = ends[unique_indices[chunk], None] + np.arange(-depth, 1)
        words = Ragged(tokens[token_indices.ravel()], buckets.bounds * (depth + 1))
        codes = words.values.astype(np.uint16)
        codes[codebook[codes] != words.values] = _ESCAPE_CODE
        yield pa.record_batch(
            {
                "bucket": buckets.values[buckets.bounds[:-1]],
                "codes": Ragged(codes, words.bounds).to_binary(),
                "spelt": words.where(codes == _ESCAPE_CODE).to_binary(),
                "n": Ragged(n[chunk].astype(np.uint32), buckets.bounds).to_binary(),
            }
        )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the total count for each distinct key, in key order. Counts default to ones."""
    order = np.argsort(keys)
    groups = Ragged(order, Ragged.of_runs(keys[order]).bounds)
    return order[groups.bounds[:-1]], (
        groups.sizes if counts is None else groups.sums(counts[order])
    )


def _range_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each key to one of ``n_buckets`` equal-width ranges."""
    return ((keys >> 32) + (1 << 31)) * n_buckets >> 32


def _common_words(vocabulary: DataFrame) -> np.ndarray:
    """Build a codebook that maps each 16-bit code to the most frequent word hash with those low bits."""
    code = col("key").bitwiseAND(_ESCAPE_CODE).alias("code")
    top_words = vocabulary.groupBy(code).agg(max_by("key", "n").alias("key")).toArrow()
    codebook = np.zeros(_ESCAPE_CODE + 1, np.int64)
    codebook[top_words["code"].to_numpy()] = top_words["key"].to_numpy()
    return codebook


def _build_bitmap_filter(ngrams: DataFrame) -> _BitmapFilter:
    """Set one bit per ``key``. Collisions make the filter less selective but never cause false negatives."""
    slot = pmod(shiftright("key", 6), lit(_BITMAP_FILTER_LONGS)).alias("at")
    slot_bits = (
        ngrams.groupBy(slot)
        .agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_FILTER_LONGS, np.int64)
    bitmap[slot_bits["at"].to_numpy()] = slot_bits["bits"].to_numpy()
    return _BitmapFilter(zlib.compress(bitmap, level=1))


def _tokenise(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    return Ragged.of_sizes(
        np.insert(words.values.view(np.int64), words.bounds[1:], END_TOKEN),
        words.sizes + 1,
    )


def _token_positions(tokens: Ragged) -> np.ndarray:
    return np.arange(len(tokens.values)) - tokens.per_value(tokens.bounds[:-1])


def _hash_ngrams(tokens: Ragged, max_depth: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, per depth. Keys of n-grams that cross a text boundary are invalid."""
    ngram_keys = [tokens.values]
    for _ in range(max_depth):
        ngram_keys.append(
            _combine_ngram_keys(np.roll(ngram_keys[-1], 1), ngram_keys[-1])
        )
    return ngram_keys


def _combine_ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from their context and suffix keys."""
    return mix64(mix64(~contexts.view(np.uint64)) + suffixes.view(np.uint64)).view(
        np.int64
    )
