"""Stateful streaming operators."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.calendar import count_steps
from backbeat.operators.windows import COUNT, Measures, window_aggregates
from backbeat.streaming.running import running_windows

WATERMARK_DELAY = timedelta(seconds=30)

# Spark's watermark starts in 1970 and would drop older events even in the first batch. Event times are
# therefore shifted forward by exactly 2000 years. Progress reports show the shifted watermark.
_CLOCK_LEAD = date(4000, 1, 1) - date(2000, 1, 1)
# Number of Arrow batches a task aggregates at a time, to bound its memory use.
_BATCHES_PER_SUM = 50
_IS_NEW_KEY = "_is_new_key"


def aggregate_closed_windows(
    events: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    window_size: timedelta,
    slide: timedelta,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Streaming ``windows.sliding_sums``: emit each non-empty window once, when the watermark passes its end.

    Late events count only toward windows that are still open. Each task pre-aggregates by key and slide, so hot
    keys need no special handling. Events with a null key or timestamp are dropped and do not advance the watermark.

    With integer measures and string or integer keys, state is stored only where a key's sums change.
    For other types, state is stored for every open window.
    """
    count_steps(window_size, slide)
    partial_sums = _sum_per_slide(
        events.where(present(*keys, EVENT_TIME)), keys, measures, slide
    )
    partial_sums = _with_shifted_watermark(partial_sums, EVENT_TIME, watermark_delay)
    dtypes = [partial_sums.schema[name].dataType for name in (*keys, *measures)]
    if all(isinstance(dtype, StringType | IntegralType) for dtype in dtypes):
        return running_windows(
            partial_sums, keys, list(measures), window_size, slide, _CLOCK_LEAD
        )
    window = F.window(
        EVENT_TIME, *map(utc.interval_text, (window_size, slide, _CLOCK_LEAD % slide))
    )
    return (
        partial_sums.groupBy(*keys, window)
        .agg(*[F.sum(name).alias(name) for name in (COUNT, *measures)])
        .withColumn(EVENT_TIME, utc.shift("window.end", -_CLOCK_LEAD))
        .drop("window")
    )


def emit_new_key_markers(stream: DataFrame, key: str) -> DataFrame:
    """Add one marker row per key to the stream, in the micro-batch where the key first appears.

    Only the keys are stored in state. Null keys get no marker and use no state.
    """
    keys = _count_duplicates_per_batch(
        stream.select(key).where(present(key)), "_n_copies"
    ).select(key)
    markers = keys.dropDuplicates([key]).withColumn(_IS_NEW_KEY, lit(True))
    return stream.unionByName(markers, allowMissingColumns=True)


def first_of_new_keys(batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate a batch from ``emit_new_key_markers``, keeping each new key's first row and all null-key rows.

    Rows are ranked ascending by ``order``, which must uniquely identify a row. Calling ``dropDuplicates``
    directly would keep an arbitrary one.
    """
    columns = [name for name in batch.columns if name != _IS_NEW_KEY]
    sortable_row = struct(
        *order, *[name for name in columns if name not in (key, *order)]
    )
    return (
        batch.groupBy(key, when(isnull(key), struct(*order)).alias("_own_group"))
        .agg(
            F.min(when(isnull(_IS_NEW_KEY), sortable_row)).alias("_first"),
            F.max(_IS_NEW_KEY).alias(_IS_NEW_KEY),
        )
        .where(col(_IS_NEW_KEY) | isnull(key))
        .select(key, "_first.*")
        .select(*columns)
    )


def interval_join(
    left_stream: DataFrame,
    right_stream: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    horizon: timedelta,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Join two streams on equal keys and ``left_time_col <= right_time_col < left_time_col + horizon``.

    Rows are evicted from state once the other stream's watermark passes them. The join key includes a
    time bucket of width ``horizon``, which spreads hot keys across state partitions and limits
    comparisons to rows that are close in time. Duplicates are collapsed to one row and a count before
    the join, then expanded afterwards to restore the join cardinality. Nested columns are not supported.
    """

    def prepare_join_input(
        stream: DataFrame, time_col: str, count_col: str
    ) -> DataFrame:
        counts = _count_duplicates_per_batch(
            stream.where(present(*keys, time_col)), count_col
        )
        return _with_shifted_watermark(counts, time_col, watermark_delay).withColumn(
            "_period", utc.period_index(time_col, horizon)
        )

    aliases = {name: f"_effect_{name}" for name in (*keys, "_period")}
    candidate_buckets = explode(array("_period", col("_period") + 1))
    left = prepare_join_input(left_stream, left_time_col, "_n_causes").withColumn(
        "_period", candidate_buckets
    )
    right = prepare_join_input(
        right_stream, right_time_col, "_n_effects"
    ).withColumnsRenamed(aliases)
    conditions = [
        *[col(name) == col(alias) for name, alias in aliases.items()],
        col(right_time_col) >= col(left_time_col),
        col(right_time_col) < col(left_time_col) + lit(horizon),
    ]
    joined_df = left.join(right, conditions).drop("_period", *aliases.values())
    for count_col in ("_n_causes", "_n_effects"):
        joined_df = joined_df.withColumn(
            count_col, explode(sequence(lit(1), count_col))
        ).drop(count_col)
    return joined_df.withColumns(
        {
            name: utc.shift(name, -_CLOCK_LEAD)
            for name in (left_time_col, right_time_col)
        }
    )


def _with_shifted_watermark(
    stream: DataFrame, time_col: str, delay: timedelta
) -> DataFrame:
    """Shift ``time_col`` forward by ``_CLOCK_LEAD`` and set a watermark ``delay`` behind the maximum value seen."""
    shifted_df = stream.withColumn(time_col, utc.shift(time_col, _CLOCK_LEAD))
    return shifted_df.withWatermark(time_col, utc.interval_text(delay))


def _sum_per_slide(
    events: DataFrame, keys: Sequence[str], measures: Measures, slide: timedelta
) -> DataFrame:
    """Compute partial sums per key and slide interval, without a shuffle or state.

    Each sum keeps its latest event time, so the watermark advances as it would on the raw events.
    """
    schema = (
        events.groupBy(*keys)
        .agg(F.max(EVENT_TIME).alias(EVENT_TIME), *window_aggregates(measures))
        .schema
    )
    measure_exprs = {COUNT: lit(1), **measures}
    aggregates = [(EVENT_TIME, "max"), *[(name, "sum") for name in measure_exprs]]
    result_cols = [*keys, *map("_".join, aggregates)]
    arrow_schema = to_arrow_schema(schema)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_SUM):
            groups = pa.Table.from_batches(chunk).group_by(
                [*keys, "_slide"], use_threads=False
            )
            sums = (
                groups.aggregate(aggregates)
                .select(result_cols)
                .rename_columns(arrow_schema.names)
            )
            yield from sums.cast(arrow_schema).to_batches()

    widened_cols = [
        expr.cast(schema[name].dataType).alias(name)
        for name, expr in measure_exprs.items()
    ]
    input_df = events.select(
        *keys,
        utc.period_index(EVENT_TIME, slide).alias("_slide"),
        EVENT_TIME,
        *widened_cols,
    )
    return input_df.mapInArrow(sum_batches, schema)


def _count_duplicates_per_batch(stream: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate and count rows within each Arrow batch, avoiding the shuffle and state of a Spark aggregation."""
    columns = stream.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, count_col]
            ).to_batches()

    return stream.mapInArrow(
        count_duplicates, StructType([*stream.schema]).add(count_col, "long")
    )
