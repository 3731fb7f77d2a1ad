"""Benchmark decontamination by template canonicalisation, using only DataFrame operations.

Numbers, names and units become typed placeholders (slots), so "Tom walks 3 miles" and "Maria walks 12 km"
share a template. Sliding windows over the templates are joined on their hashes, and a match counts if it
is verbatim or fills the benchmark item's slots consistently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from backbeat.llm.frames import left_join, document_key, materialize, anti_join
from backbeat.operators.frames import alias_columns

MAX_BROADCAST_BYTES = 64 << 20
# N-grams of this length are selective enough to prefilter candidate windows.
ANCHOR_TOKENS = 5

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Matches a word, a number with its separators, or a currency or percent sign. Other characters are skipped.
TOKEN_PATTERN = (
    r"\p{L}[\p{L}\p{M}]*+|\d++(?:[.,]\d++)*+|(?<=\d|\d )[\p{Sc}%]|\p{Sc}(?= ?\d)"
)
# English numerals.
NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()
)
# Common units of length, mass, volume, time, speed, money and proportion.
UNITS = tuple(
    """mm cm m km meter meters metre metres kilometer kilometers inch inches ft foot feet yard yards mile
    miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros % percent degree degrees""".split()
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine when a document matches a benchmark item.

    Windows have ``window`` tokens, and a shorter item forms a single window. A window with fewer than
    ``min_literals`` non-slot tokens must match verbatim, and an item with fewer tokens than that is
    ignored as too generic. Matching windows must cover at least ``min_tokens`` of the item's tokens or
    a ``min_share`` fraction of them.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.5
    units: tuple[str, ...] = UNITS
    number_words: tuple[str, ...] = NUMBER_WORDS


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_tokens``, ``item_tokens`` and
    ``reparameterised``, which is true if any slot value differs from the item's. Verbatim matching
    ignores case and punctuation. Null and empty texts on either side never match.

    If the benchmark's estimated size is within ``MAX_BROADCAST_BYTES``, it is broadcast, so only candidate
    windows are generated and only matches are shuffled. The result is the same either way.
    """
    items = benchmark.select(
        struct("item_id", xxhash64("text")).alias("item"), "text"
    ).distinct()
    items = _with_templates(items, config).withColumn(
        "item_tokens", array_size("words")
    )
    items = items.where(col("item_tokens") >= config.min_literals)
    items = items.withColumn("width", least("item_tokens", lit(config.window)))
    slots = F.slice("template", "at", "width").alias("slots")
    item_windows = _extract_windows(
        _all_window_starts(items), "item", "item_tokens", "width", slots
    )
    item_windows = materialize(
        item_windows.withColumnsRenamed({"at": "item_at", "words": "item_words"})
    )
    row_bytes = 2 * octet_length(array_join("item_words", "")) + 32 * col("width") + 128
    widths, n_bytes = item_windows.agg(collect_set("width"), F.sum(row_bytes)).first()

    doc_templates = _with_templates(
        docs.select(*alias_columns(document_key()), "text"), config
    )
    doc_templates = doc_templates.withColumn(
        "width", explode(lit(widths or [config.window]))
    )
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        starts = _anchored_window_starts(doc_templates, items)
        item_windows = broadcast(item_windows)
    else:
        starts = _all_window_starts(doc_templates)
    matches = _extract_windows(starts, *document_key()).join(item_windows, "key")

    matched_tokens = _consistent_spans(matches, config).withColumn(
        "token", explode("tokens")
    )
    leaks = matched_tokens.groupBy(*document_key(), "item", "item_tokens").agg(
        array_size(collect_set("token")).alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    threshold = least(lit(config.min_tokens), col("item_tokens") * config.min_share)
    leaks = leaks.where(col("matched_tokens") >= threshold)
    return leaks.select(
        *document_key(),
        "item.item_id",
        "matched_tokens",
        "item_tokens",
        "reparameterised",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``matched_tokens`` and the sorted matching ``item_ids`` per row.

    Each row is evaluated on its own full text, even if its id is null or duplicated. An item with a null
    id counts as contamination but is omitted from ``item_ids``.
    """
    leaks = find_leaks(docs, benchmark, config).groupBy(*document_key())
    leaks = leaks.agg(
        F.sum("matched_tokens").alias("matched"), collect_set("item_id").alias("items")
    )
    return left_join(
        docs.select(*alias_columns(document_key())), leaks, list(document_key())
    ).select(
        "doc_id",
        col("matched").isNotNull().alias("contaminated"),
        coalesce("matched", lit(0)).alias("matched_tokens"),
        coalesce(sort_array("items"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving the remaining rows unchanged."""
    leaks = materialize(
        find_leaks(docs, benchmark, config).select(*document_key()).distinct()
    )
    return anti_join(docs, leaks, document_key())


def _with_templates(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: its lowercase ``words`` and its ``template``.

    Any word containing an uppercase letter is treated as a name. This also catches the first word of a
    sentence, but does so in documents and items alike, and avoids the need for a list of names.
    """

    def canonicalize(token: Column, word: Column) -> Column:
        is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(
            *config.number_words
        )
        slot = (
            when(is_number, NUMBER)
            .when(word.isin(*config.units), UNIT)
            .when(token != word, NAME)
        )
        return slot.otherwise(word)

    tokens = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    )
    words = tokens.withColumn("words", transform("tokens", lambda token: lower(token)))
    return words.withColumn("template", zip_with("tokens", "words", canonicalize)).drop(
        "text", "tokens"
    )


def _all_window_starts(templates: DataFrame) -> DataFrame:
    """Explode each text into one row per window of ``width`` tokens, with its 1-based start in ``at``."""
    n_windows = array_size("words") - col("width") + 1
    return templates.withColumn(
        "at", explode(when(n_windows > 0, sequence(lit(1), n_windows)))
    )


def _anchored_window_starts(templates: DataFrame, items: DataFrame) -> DataFrame:
    """Return the subset of ``_all_window_starts`` whose window has an anchor found in the broadcast ``items``.

    Anchors are short n-grams, spaced so that every window fully contains one. If a window matches, so
    does its anchor, so there are no false negatives and most windows are never generated.
    """
    length = least("width", lit(ANCHOR_TOKENS))
    item_keys = _with_join_keys(
        _all_window_starts(items.withColumn("width", length)), "at", length
    ).select("key")
    stride = col("width") - length + 1
    n_tokens = array_size("words")
    anchor = col("anchor")
    anchor_starts = when(
        n_tokens >= col("width"), sequence(stride, n_tokens - length + 1, stride)
    )
    doc_anchors = _with_join_keys(
        templates.withColumn("anchor", explode(anchor_starts)), "anchor", length
    )
    window_starts = sequence(
        anchor - stride + 1, least(anchor, n_tokens - col("width") + 1)
    )
    return doc_anchors.join(broadcast(item_keys), "key", "semi").withColumn(
        "at", explode(window_starts)
    )


def _extract_windows(starts: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Extract the ``words`` of the window at each start position, with one row per join key."""
    words = F.slice("words", "at", "width").alias("words")
    return _with_join_keys(starts, "at", col("width")).select(
        *passthrough_cols, "key", "at", words
    )


def _with_join_keys(templates: DataFrame, start: str, length: Column) -> DataFrame:
    """Explode each row into one row per join ``key`` for the ``length`` tokens beginning at ``start``.

    The first key is the hash of the template. If the template has slots, the hash of the words is a
    second key, which finds copies that differ in case. Otherwise the second key is null.
    """
    hashes = {
        f"of_{name}": xxhash64(F.slice(name, start, length))
        for name in ("template", "words")
    }
    keys = array("of_template", nullif("of_words", "of_template"))
    return templates.withColumns(hashes).withColumn("key", explode(keys))


def _consistent_spans(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the accepted item token positions, as ``tokens``, for each item-document alignment.

    Slot substitutions are consistent if each value in the item always maps to the same replacement and
    distinct names stay distinct. Otherwise only the verbatim windows are accepted.
    """
    aligned_tokens = arrays_zip("slots", "item_words", "words")
    substitutions = F.filter(
        aligned_tokens, lambda token: token["slots"].isin(NUMBER, NAME, UNIT)
    )
    is_verbatim = col("words") == col("item_words")
    matches = matches.where(
        is_verbatim | (col("width") - array_size(substitutions) >= config.min_literals)
    )

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def is_unique(values: Column, field: str) -> Column:
        keys = transform(
            values,
            lambda substitution: concat(substitution["slots"], substitution[field]),
        )
        return array_size(array_distinct(keys)) == array_size(values)

    token_positions = sequence("item_at", col("item_at") + col("width") - 1)
    alignment_keys = *document_key(), "item", "item_tokens", col("at") - col("item_at")
    spans = matches.groupBy(*alignment_keys).agg(
        collect_union(substitutions).alias("fillings"),
        collect_union(token_positions).alias("tokens"),
        collect_union(when(is_verbatim, token_positions)).alias("verbatim_tokens"),
        bool_and(is_verbatim).alias("verbatim"),
    )
    name_substitutions = F.filter(
        "fillings", lambda substitution: substitution["slots"] == NAME
    )
    is_consistent = is_unique(col("fillings"), "item_words") & is_unique(
        name_substitutions, "words"
    )
    return spans.withColumns(
        {
            "tokens": when(is_consistent, col("tokens")).otherwise(
                col("verbatim_tokens")
            ),
            "reparameterised": is_consistent & ~col("verbatim"),
        }
    )
