"""DataFrame helpers for unions, deduplication and aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    xxhash64,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``first_by``, then by the other columns in order.

    Nulls rank lowest. Using an aggregate instead of a window lets each task reduce a hot key to one
    row before the shuffle.
    """
    order_cols = [
        *first_by,
        *[name for name in rows.columns if name not in (*keys, *first_by)],
    ]
    # The aggregate sorts by its grouping keys. A leading hash speeds that up when ids share a prefix.
    max_per_key = rows.groupBy(xxhash64(*keys), *keys).agg(
        F.max(struct(*order_cols)).alias("_winner")
    )
    return max_per_key.select(*keys, "_winner.*").select(*rows.columns)


def stack(row_specs: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that unpivots each input row into one row per spec."""
    return inline(array(*[struct(*alias_columns(spec)) for spec in row_specs]))


def summarise(
    rows: DataFrame, row_specs: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the aggregates in ``row_specs`` in a single pass, returning one row per group and spec.

    Aggregating before unpivoting avoids multiplying the input by the number of specs.
    Without ``by``, every spec produces a row even if the input is empty.
    """
    report = array(*[struct(*alias_columns(spec)) for spec in row_specs])
    return rows.groupBy(*by).agg(report.alias("_report")).select(*by, inline("_report"))


def summarise_elements(
    rows: DataFrame,
    values: Column,
    names: Sequence[str | int],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Return one row per position of the array ``values``, with its ``name`` and aggregates of ``value``.

    Use this when ``summarise`` would need too many aggregates for whole-stage code generation.
    If the input is empty, all aggregates are null, including counts.
    """
    elements = rows.select("*", posexplode_outer(values).alias("_position", "value"))
    position_names = rows.sparkSession.range(1).select(
        posexplode(lit(list(names))).alias("_position", "name")
    )
    aggregated = elements.groupBy("_position").agg(*alias_columns(aggregates))
    return position_names.join(aggregated, "_position", "left").drop("_position")
