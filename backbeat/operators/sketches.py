"""Approximate aggregates with a fixed amount of memory per group."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.calendar import Calendar, snapshot_join
from backbeat.operators.frames import summarise
from backbeat.operators.windows import COUNT


def sliding_distinct(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    size: timedelta,
    calendar: Calendar,
    precision: int = 14,
) -> DataFrame:
    """Compute the exact ``n_events`` and approximate ``n_distinct`` of ``value_col`` per key and snapshot.

    Events are pre-aggregated into one HyperLogLog sketch per key and step, and each window merges
    the sketches of its steps. Small counts are nearly exact; large ones have a standard error of
    ``1.04 / sqrt(2 ** precision)``. Events with a null key, value or timestamp are excluded.
    """
    step_start = utc.floor_time(EVENT_TIME, calendar.step).alias(EVENT_TIME)
    # Hash the value first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value_col), precision)
    step_sketches = (
        events.where(present(*keys, value_col, EVENT_TIME))
        .groupBy(*keys, step_start)
        .agg(count("*").alias(COUNT), sketch.alias("sketch"))
    )
    # Union the sketch with itself: until merged with a populated sketch, its estimate depends on row order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return (
        snapshot_join(step_sketches, calendar, size)
        .groupBy(*keys, col("snapshot").alias(EVENT_TIME))
        .agg(F.sum(COUNT).alias(COUNT), hll_union_agg("sketch").alias("sketch"))
        .select(*keys, EVENT_TIME, COUNT, estimate.alias("n_distinct"))
    )


def approximate_percentiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return ``pct``, the exact ``n_values`` and ``quantile_value`` per group and feature with non-null data.

    Each quantile is an observed value, with a rank error of at most ``relative_error`` times the count.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = int(1 / relative_error)
    row_specs = [
        {
            "feature": lit(name),
            "n_values": count(name),
            "values": percentile_approx(col(name).cast("double"), fractions, accuracy),
        }
        for name in features
    ]
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return (
        summarise(df, row_specs, by)
        .select(
            "feature",
            *by,
            "n_values",
            percentile_entries.alias("pct", "quantile_value")
        )
        .select("feature", *by, "pct", "n_values", "quantile_value")
    )
