"""Shuffled training shards by a two-pass external shuffle, in DataFrame operations only.

The first pass scatters the rows into buckets that fit in memory, by a seeded hash. The second loads
each bucket and gives it a Fisher-Yates shuffle. End to end, the buckets are a uniform permutation of all
rows, which is cut into shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    array_sort,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from backbeat.llm.frames import materialize

BUCKET_BYTES = 16 << 20
# This bounds the table of bucket offsets, which is summed up in one task and broadcast.
MAX_BUCKETS = 1 << 20
_ROW_OVERHEAD = 256
_COPIES_AT_ONCE = 10_000
# An element of a million is displaced this often with a probability below 1e-20.
_MAX_DISPLACEMENTS = 64


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, which is gapless from 0.

    The shards' row counts are at most one apart. The result depends on the rows and the arguments, not
    on how the input is partitioned. Rows with null ids or texts are placed like any other, and so is
    each copy of a repeated row, independently of its twins. A task needs about ten times
    ``bucket_bytes`` of memory.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    per_id = docs.groupBy("doc_id").agg(
        count("*").alias("n"), F.sum(octet_length("text")).alias("size")
    )
    totals = per_id.agg(F.sum("n"), F.max("n"), F.sum("size")).first()
    n_rows, most_per_id, n_bytes = (total or 0 for total in totals)
    n_buckets = max(1, math.ceil((n_bytes + n_rows * _ROW_OVERHEAD) / bucket_bytes))
    if n_buckets > MAX_BUCKETS:
        raise ValueError(f"the rows need {n_buckets} buckets; raise bucket_bytes")

    drawn = (
        _with_sort_key_by_id(docs, seed)
        if most_per_id <= 1
        else _with_sort_key_by_copy(docs, seed, most_per_id)
    )
    drawn = drawn.withColumn("bucket", pmod("draw", lit(n_buckets)).cast("int"))
    before = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = drawn.groupBy("bucket").count().select("bucket", before.alias("offset"))

    entries = array_sort(collect_list(struct("draw", "row")), _compare_sort_keys)
    buckets = (
        drawn.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .agg(entries.alias("entries"))
    )
    buckets = buckets.join(broadcast(offsets), "bucket")
    swaps = transform(
        "entries", lambda _, step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    buckets = with_fisher_yates(buckets.withColumn("swaps", swaps.cast("array<int>")))
    placed = buckets.select("offset", inline(arrays_zip("places", "entries")))

    placed = placed.select(
        "entries.row", (col("offset") + col("places")).alias("position")
    )
    shard = _floor_div(col("position") * n_shards, max(n_rows, 1))
    slot = col("position") - _floor_div(shard * n_rows + n_shards - 1, n_shards)
    row = col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    return placed.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows of ``assign_shards`` to a new folder, and return them as read back.

    Each shard is a folder ``shard=N`` whose files, by their numbers, hold its rows in slot order. A shard
    without rows has no folder.
    """
    rows = assign_shards(docs, n_shards, seed, bucket_bytes)
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def with_fisher_yates(buckets: DataFrame) -> DataFrame:
    """Add ``places``: where each element ends if step ``i`` swaps positions ``i`` and ``swaps[i] <= i``.

    Arrays cannot be changed in place, and copying one for every swap would be quadratic. So each element
    is followed instead. Step ``i`` puts element ``i`` at ``swaps[i]``. It stays there until the next
    step that picks that position, which moves it to that step's own position, and so on.
    """
    swaps, picks = col("swaps"), col("picks")

    def pick(position: Column, step: Column, is_marker: bool) -> Column:
        return struct(
            position.alias("position"),
            step.alias("step"),
            lit(is_marker).alias("is_marker"),
        )

    def with_next_pick(entry: Column, at: Column) -> Column:
        following = get(picks, at + 1)
        next_step = when(following["position"] == entry["position"], following["step"])
        return struct(entry["is_marker"], entry["step"], next_step.alias("next"))

    # A marker stands for the element that step i moves to position i. Sorting puts each pick or marker
    # before the next pick of its position.
    made = transform(swaps, lambda position, step: pick(position, step, False))
    markers = transform(swaps, lambda _, step: pick(step, step, True))
    buckets = buckets.withColumn("picks", sort_array(concat(made, markers)))
    buckets = buckets.withColumn(
        "next_picks", sort_array(transform(picks, with_next_pick))["next"]
    )

    def displaced_at(step: Column) -> Column:
        return get("next_picks", array_size(swaps) + step)

    def at_rest(move: Column) -> Column:
        return when(displaced_at(move).isNull(), move).otherwise(
            raise_error("swaps are not random")
        )

    def final_place(position: Column, step: Column) -> Column:
        moves = sequence(lit(1), lit(_MAX_DISPLACEMENTS))
        first = get("next_picks", step)
        last = aggregate(
            moves, first, lambda move, _: coalesce(displaced_at(move), move), at_rest
        )
        return coalesce(last, position)

    return buckets.withColumn("places", transform(swaps, final_place)).drop(
        "picks", "next_picks"
    )


def _with_sort_key_by_id(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        xxhash64(lit(seed), "doc_id").alias("draw"), struct("*").alias("row")
    )


def _with_sort_key_by_copy(docs: DataFrame, seed: int, most_copies: int) -> DataFrame:
    """Draws for rows whose ids repeat: equal rows are counted and numbered, so that they scatter too."""
    counted = (
        docs.select(struct("*").alias("row")).groupBy("row").agg(count("*").alias("n"))
    )
    counted = materialize(
        counted.withColumn("content", xxhash64(col("row").cast("string")))
    )
    runs = counted.withColumn(
        "first", explode(sequence(lit(1), "n", lit(_COPIES_AT_ONCE)))
    )
    if most_copies > _COPIES_AT_ONCE:
        runs = runs.repartition("content", "first")
    last = least("n", col("first") + _COPIES_AT_ONCE - 1)
    copies = runs.withColumn("copy", explode(sequence("first", last)))
    return copies.select(xxhash64(lit(seed), "content", "copy").alias("draw"), "row")


def _compare_sort_keys(left: Column, right: Column) -> Column:
    return (left["draw"] > right["draw"]).cast("int") - (
        left["draw"] < right["draw"]
    ).cast("int")


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
