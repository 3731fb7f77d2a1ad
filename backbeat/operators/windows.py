"""Batch aggregation of events over tumbling, sliding and cumulative windows.

Each operator first reduces the events to one row per key and step using map-side aggregation, so
later stages are bounded by the calendar regardless of key skew. Results contain the keys, the window
end as ``event_timestamp``, ``n_events`` and one sum per measure. Empty windows produce no row, null
keys form their own group, and events with a null timestamp are ignored.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.operators.calendar import Calendar, count_steps
from backbeat.operators.frames import stack

COUNT = "n_events"
MODE = "mode"
FIRST_STEP = "first_step"
LAST_STEP = "last_step"

_STEP = "_step"
_BLOCK = "_block"
# Limits how many window ends of one key a task scans together: one day of one-minute steps.
_STEPS_PER_BLOCK = 1440

type Measures = Mapping[str, Column]


def window_aggregates(measures: Measures) -> list[Column]:
    """Return the event count and measure sums shared by batch and streaming windows."""
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    return [count("*").alias(COUNT), *sums]


def merge_sums(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by key, summing every non-key column and treating null as 0."""
    sum_cols = [name for name in partials.columns if name not in keys]
    return partials.groupBy(*keys).agg(
        *[coalesce(F.sum(n), lit(0)).alias(n) for n in sum_cols]
    )


def tumbling_sums(
    events: DataFrame, keys: Sequence[str], measures: Measures, size: timedelta
) -> DataFrame:
    """Sum measures over epoch-aligned tumbling windows."""
    window_end = utc.period_end(EVENT_TIME, size).alias(EVENT_TIME)
    return (
        events.where(isnotnull(EVENT_TIME))
        .groupBy(*keys, window_end)
        .agg(*window_aggregates(measures))
    )


def sliding_sums(
    events: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    size: timedelta,
    slide: timedelta,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Sum measures over sliding windows ``[end - size, end)``, limited to ends in ``calendar`` if given."""
    return expand_runs(
        sliding_runs(events, keys, measures, size, slide), slide, calendar
    )


def sliding_runs(
    events: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    size: timedelta,
    slide: timedelta,
) -> DataFrame:
    """Compute run-length encoded sliding sums, each covering window ends ``first_step`` to ``last_step``.

    Each slide's events are added at one window end and subtracted at a later one. Only these two
    deltas are shuffled, instead of one row per overlapping window. The sums are running totals of
    the deltas, so measures must be integers or decimals.
    """
    n_steps = count_steps(size, slide)
    block_size = max(n_steps, _STEPS_PER_BLOCK)
    sum_cols = [COUNT, *measures]
    first_end = col(_STEP) + 1
    last_end = col(_STEP) + n_steps
    blocks = sequence(
        utc.floor_div(first_end, block_size), utc.floor_div(last_end, block_size)
    )
    block_start = col(_BLOCK) * block_size
    addition = {FIRST_STEP: greatest(first_end, block_start)} | {
        n: col(n) for n in sum_cols
    }
    retraction = {FIRST_STEP: least(last_end + 1, block_start + block_size)} | {
        n: -col(n) for n in sum_cols
    }
    window_spec = Window.partitionBy(*keys, _BLOCK).orderBy(FIRST_STEP)
    running_totals = [
        F.sum(name).over(_cumulative_window(window_spec)).alias(name)
        for name in sum_cols
    ]
    return (
        _step_sums(events, keys, measures, slide)
        .withColumn(_BLOCK, explode(blocks))
        .select(*keys, _BLOCK, stack([addition, retraction]))
        .select(
            *keys,
            FIRST_STEP,
            (lead(FIRST_STEP).over(window_spec) - 1).alias(LAST_STEP),
            *running_totals,
        )
        .where((col(FIRST_STEP) <= col(LAST_STEP)) & (col(COUNT) > 0))
    )


def expand_runs(
    runs: DataFrame, step: timedelta, calendar: Calendar | None = None
) -> DataFrame:
    """Explode each run into one row per window end, limited to ``calendar`` if given."""
    first, last = col(FIRST_STEP), col(LAST_STEP)
    if calendar is not None:
        if calendar.step != step:
            raise ValueError(
                f"the calendar steps by {calendar.step} and the windows by {step}"
            )
        first = greatest(first, lit(calendar.first))
        last = least(last, lit(calendar.last))
    return (
        runs.withColumn(_STEP, explode(when(first <= last, sequence(first, last))))
        .withColumn(EVENT_TIME, utc.period_start(col(_STEP), step))
        .drop(FIRST_STEP, LAST_STEP, _STEP)
    )


def cumulative_sums(
    events: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    calendar: Calendar,
    mode_of: str | None = None,
) -> DataFrame:
    """Sum measures over all events before each snapshot, forward-filling totals for inactive keys.

    ``mode_of`` adds ``mode``, that column's most frequent non-null value so far. Ties resolve to
    the smallest value.
    """
    window_spec = Window.partitionBy(*keys).orderBy(_STEP)
    running_aggs = {
        name: F.sum(name).over(_cumulative_window(window_spec))
        for name in [COUNT, *measures]
    }
    if mode_of is None:
        step_sums = _step_sums(events, keys, measures, calendar.step)
    else:
        step_sums = _step_sums_with_mode(events, keys, measures, calendar.step, mode_of)
        running_aggs[MODE] = F.min(MODE).over(_cumulative_window(window_spec))[mode_of]
    run_bounds = {
        FIRST_STEP: col(_STEP) + 1,
        LAST_STEP: lead(_STEP, default=calendar.last).over(window_spec),
    }
    return expand_runs(
        step_sums.withColumns(running_aggs | run_bounds), calendar.step, calendar
    )


def _cumulative_window(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _step_sums(
    events: DataFrame, keys: Sequence[str], measures: Measures, step: timedelta
) -> DataFrame:
    index = utc.period_index(EVENT_TIME, step).alias(_STEP)
    return (
        events.where(isnotnull(EVENT_TIME))
        .groupBy(*keys, index)
        .agg(*window_aggregates(measures))
    )


def _step_sums_with_mode(
    events: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    step: timedelta,
    value_col: str,
) -> DataFrame:
    """Compute per-step sums and the minimum ``(-cumulative count, value)`` among that step's values.

    Counts never decrease, so the running minimum up to a snapshot gives the mode at that snapshot.
    """
    value_window = Window.partitionBy(*keys, value_col).orderBy(_STEP)
    mode_candidate = when(isnotnull(value_col), struct(-col("_seen"), value_col))
    sums = [F.sum(name).alias(name) for name in [COUNT, *measures]]
    return (
        _step_sums(events, [*keys, value_col], measures, step)
        .withColumn("_seen", F.sum(COUNT).over(_cumulative_window(value_window)))
        .groupBy(*keys, _STEP)
        .agg(*sums, F.min(mode_candidate).alias(MODE))
    )
