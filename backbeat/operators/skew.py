"""Data skew handling: hot key detection and salting."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from backbeat.operators.frames import stack, union_all

CELL = "_cell"

ROWS_PER_SLICE = 20_000
SAMPLE_FRACTION = 0.005
MAX_SLICES = 10_000
MAX_POSITIONS_PER_CELL = 1_000_000
# Caps the list of hot cells, which is collected and broadcast, at a few megabytes. Any cell beyond
# the cap holds less than 1 / MAX_HOT_CELLS of the rows and is not split.
MAX_HOT_CELLS = 100_000


def sample(df: DataFrame) -> DataFrame:
    """Sample rows for size estimation. The sample affects only partitioning, never results."""
    return df.sample(fraction=SAMPLE_FRACTION, seed=0)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (non-skewed, skewed) rows, depending on whether their key fits in one task."""
    cell = xxhash64(*keys)
    sizes = sample(df).groupBy(cell.alias(CELL)).agg(count("*").alias("_size"))
    return _split_by_cells(
        df,
        cell,
        _collect_largest_cells(sizes.where(col("_size") > _sampled_rows_per_slice())),
    )


class HotCells:
    """Detects and handles window partitions of probe and history rows that are too large for one task.

    A cell is a hash of the window's partition columns. If no cell is hot, the methods leave the
    query plan unchanged.
    """

    def __init__(
        self, probe_sample: DataFrame, history_sample: DataFrame, position: str
    ):
        """Detect hot cells. Both samples need a ``CELL`` column; ``history_sample`` also needs ``position``."""
        n_positions = approx_count_distinct(position, rsd=0.2)
        # A cell's history is replicated to every slice, so give each slice at least as many probe rows
        # as history rows. This keeps the replicated rows from outnumbering the probe rows.
        probes_per_slice = greatest(n_positions, _sampled_rows_per_slice())
        n_slices = least(
            ceil(count_if(isnull(position)) / probes_per_slice), lit(MAX_SLICES)
        )
        self._position = position
        self._cells = _collect_largest_cells(
            union_all([probe_sample, history_sample])
            .groupBy(CELL)
            .agg(
                greatest(n_slices, lit(1)).cast("int").alias("_slices"),
                (count(position) > _sampled_rows_per_slice()).alias("_crowded"),
                (n_positions > MAX_POSITIONS_PER_CELL * SAMPLE_FRACTION).alias(
                    "_too_dense"
                ),
                count("*").alias("_size"),
            )
            .where("_slices > 1 OR _crowded")
        )

    @property
    def too_dense(self) -> bool:
        """Whether any cell's history has so many distinct positions that smaller cells are required."""
        return any(self._cells["_too_dense"].to_pylist())

    def thin_out(
        self, history: DataFrame, cell: Column, reduce: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate with ``reduce`` only the cells that have too many history rows."""
        oversized_cells = self._cells.filter(pc.field("_crowded"))
        if not oversized_cells.num_rows:
            return history
        non_skewed, skewed = _split_by_cells(history, cell, oversized_cells)
        return non_skewed.unionByName(reduce(skewed))

    def salt(self, df: DataFrame, is_probe: Column) -> DataFrame:
        """Salt hot ``CELL`` values, assigning each probe row to one slice and replicating other rows to all.

        Hashing in the input partition id spreads even exact duplicates and, unlike a random salt,
        is deterministic across task retries.
        """
        cells_to_salt = self._cells.filter(pc.field("_slices") > 1).select(
            [CELL, "_slices"]
        )
        if not cells_to_salt.num_rows:
            return df
        n_slices = coalesce("_slices", lit(1))
        probe_salt = pmod(F.hash(self._position, spark_partition_id()), n_slices)
        salts = when(is_probe, array(probe_salt)).otherwise(
            sequence(lit(0), n_slices - 1)
        )
        return (
            df.join(
                broadcast(df.sparkSession.createDataFrame(cells_to_salt)), CELL, "left"
            )
            .withColumn("_salt", explode(salts))
            .withColumn(CELL, col(CELL).bitwiseXOR(col("_salt")))
            .select(*df.columns)
        )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each string column's non-null values with a relative frequency of at least ``min_support``.

    A fixed-size sketch (Karp, Shenker and Papadimitriou, 2003) yields at most ``2 / min_support``
    candidates per column, with no false negatives. Only those candidates are counted exactly.
    Returns ``column``, ``value``, ``n_rows`` and ``total_rows``.
    """
    candidates = df.freqItems(list(columns), support=min_support / 2).first()
    row_specs = [
        {"column": lit(name), "value": when(col(name).isin(values), col(name))}
        for name, values in zip(columns, candidates)
    ]
    total_rows = df.count()
    return (
        df.select(stack(row_specs))
        .where(isnotnull("value"))
        .groupBy("column", "value")
        .agg(
            count("*").alias("n_rows"), lit(total_rows).cast("long").alias("total_rows")
        )
        .where(col("n_rows") / col("total_rows") >= min_support)
    )


def _sampled_rows_per_slice() -> Column:
    return lit(ROWS_PER_SLICE * SAMPLE_FRACTION)


def _collect_largest_cells(cells: DataFrame) -> pa.Table:
    return cells.orderBy(desc("_size")).limit(MAX_HOT_CELLS).toArrow()


def _split_by_cells(
    df: DataFrame, cell: Column, cells: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows against ``cells`` from ``_collect_largest_cells``."""
    if not cells.num_rows:
        return df, df.limit(0)
    cells_df = broadcast(df.sparkSession.createDataFrame(cells.select([CELL])))
    return df.join(cells_df, cell == col(CELL), "anti"), df.join(
        cells_df, cell == col(CELL), "semi"
    )
