"""Join and staging helpers for skewed corpora, where one key may account for a third of the rows."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    getbit,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backbeat.llm.arrays import to_python
from backbeat.operators.frames import alias_columns
from backbeat.session import shared_dir, stage

# Join keys: column names, or a mapping from each right-side key column to its left-side expression.
type Keys = Sequence[str] | Mapping[str, Column]

# One salt per bit of a long. Adaptive execution splits a salted partition further if it is still too large.
_N_SALTS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_BATCH = 256
_PREFILTER_SLOTS = 1 << 21


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Stage ``df`` in the shared directory and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function that writes to a temporary directory, which is deleted on exit."""
    dir_name = f"interim-{uuid.uuid4().hex}"
    temp_dir = spark._jvm.org.apache.hadoop.fs.Path(
        f"{shared_dir(spark)}/backbeat/{dir_name}"
    )
    try:
        yield lambda df: materialize(df, f"{dir_name}/stage")
    finally:
        temp_dir.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(temp_dir, True)


def document_key() -> dict[str, Column]:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the highest text hash.

    The texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    n_rows, n_ids = docs_with_id.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return docs_with_id
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        max_by(struct("*"), xxhash64("text")).alias("row")
    )
    return materialize(deduplicated.select("row.*"))


def left_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Add the non-key columns of ``right`` to ``left`` with a null-safe left join.

    Null keys match each other. The added columns are null for unmatched rows and replace any existing
    columns with the same names.
    """
    joined, struct_name = _join_as_struct(left, right, on, "left")
    new_columns = {
        name: col(struct_name)[name] for name in right.columns if name not in on
    }
    return joined.withColumns(new_columns).drop(struct_name)


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, using null-safe keys as in ``left_join``."""
    return _join_as_struct(left, right, on, "anti")[0]


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose ``keys`` may be in ``keys_df``, so that a later join shuffles less data.

    Only a bounded set of hashes is broadcast. Matching rows are never dropped, but the false positive
    rate grows with the number of keys.
    """
    slot = pmod(xxhash64(*keys), lit(_PREFILTER_SLOTS))
    slots = keys_df.select(slot.alias("wanted_slot")).distinct()
    return df.join(broadcast(slots), slot == col("wanted_slot"), "semi")


def salted_left_join(
    left: DataFrame, right: DataFrame, on: Keys, spread_by: Column
) -> DataFrame:
    """Run ``left_join`` with a salt derived from ``spread_by`` to spread skewed keys across tasks.

    Each row of ``right`` is replicated only for the salts that its key has in ``left``.
    """
    keys = _key_expressions(on)
    salts_by_key = left.groupBy(*alias_columns(keys)).agg(_salt_bitmask(spread_by))
    replicated = _replicate_per_salt(left_join(right, salts_by_key, list(keys)))
    return left_join(left, replicated, {**keys, "salt": _salt(spread_by)})


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping the groups that satisfy ``having``. Keys must not be null.

    Unlike a window function, this avoids shuffling a whole group to one task. It reads ``df`` twice.
    """
    groups = df.groupBy(*keys).agg(*alias_columns(aggregates), _salt_bitmask(spread_by))
    replicated = _replicate_per_salt(groups if having is None else groups.where(having))
    return (
        df.withColumn("salt", _salt(spread_by))
        .join(replicated, [*keys, "salt"])
        .drop("salt")
    )


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and return the yielded tuples as rows."""
    column_names = df.columns
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                input_rows = zip(
                    *map(to_python, batch.slice(start, _ROWS_PER_BATCH).columns)
                )
                output_rows = [
                    result
                    for row in input_rows
                    for result in func(**dict(zip(column_names, row)))
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, output_schema)


def _key_expressions(on: Keys) -> Mapping[str, Column]:
    return on if isinstance(on, Mapping) else {name: col(name) for name in on}


def _join_as_struct(
    left: DataFrame, right: DataFrame, on: Keys, how: str
) -> tuple[DataFrame, str]:
    """Join ``right`` as a single struct column, and return the result and that column's name.

    The name is longer than any column name in ``left`` to avoid collisions.
    """
    struct_name = "found".ljust(max(map(len, left.columns)) + 1, "_")
    conditions = [
        key.eqNullSafe(col(struct_name)[name])
        for name, key in _key_expressions(on).items()
    ]
    return (
        left.join(right.select(struct("*").alias(struct_name)), conditions, how),
        struct_name,
    )


def _salt(spread_by: Column) -> Column:
    return pmod(xxhash64(spread_by), lit(_N_SALTS)).cast("int")


def _salt_bitmask(spread_by: Column) -> Column:
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(spread_by))
    ).alias("salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    used_salts = F.filter(
        sequence(lit(0), lit(_N_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    return (
        df.where("salts IS NOT NULL")
        .withColumn("salt", explode(used_salts))
        .drop("salts")
    )
