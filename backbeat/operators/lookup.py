"""Joins against lookup tables with one row per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length, zeroifnull

# Estimated memory overhead per row, excluding its string data.
_ROW_OVERHEAD_BYTES = 32


def lookup_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df`` onto ``df`` by ``keys``.

    Adaptive query execution splits a skewed key of ``df`` across tasks, but only if both sides of the
    join read directly from their own shuffle. Null-safe equality ensures this, even when
    ``lookup_df`` was just grouped by the join keys. A null key in ``lookup_df`` matches null keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def lookup_join_all(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Apply ``lookup_join`` for several ``(table, join keys)`` pairs.

    Tables with the same join keys are merged first, so ``df`` is shuffled once per set of keys.
    """
    tables_by_keys: dict[tuple[str, ...], list[DataFrame]] = {}
    for table, keys in lookups:
        tables_by_keys.setdefault(tuple(keys), []).append(table)
    for keys, tables in tables_by_keys.items():
        merged = reduce(
            lambda left, right: left.join(right, list(keys), "full"), tables
        )
        df = lookup_join(df, merged, keys)
    return df


class KeyFilter:
    """Pre-filters a large table to avoid shuffling all of it for a join with a small ``df``.

    If the estimated size of the string columns ``keys`` in ``df`` is within the session's broadcast
    threshold, a broadcast semi join filters the table as it is read. Otherwise this is a no-op.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        row_bytes = octet_length(concat_ws("", *keys)) + _ROW_OVERHEAD_BYTES
        total_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
        self._rows = df
        self._is_small = (
            total_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
        )

    def apply(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-filter ``table`` on ``keys``, a subset of the filter's keys. Unmatched rows may remain."""
        if not self._is_small:
            return table
        return table.join(broadcast(self._rows.select(*keys)), list(keys), "left_semi")
