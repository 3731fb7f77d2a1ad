"""Streaming sliding-window sums, stored in state as deltas between consecutive windows."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.operators.calendar import count_steps
from backbeat.operators.frames import stack
from backbeat.operators.windows import COUNT, FIRST_STEP, LAST_STEP, expand_runs

# Keys are hashed into this many state rows. Changing the value breaks existing checkpoints.
_STATE_GROUPS = 256


def running_windows(
    slides: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    size: timedelta,
    slide: timedelta,
    lead: timedelta,
) -> DataFrame:
    """Aggregate integer sums per key and slide into sliding windows, emitting each window once it closes.

    The watermarked event time of ``slides`` must be shifted forward by ``lead``.

    As in ``windows.sliding_runs``, a slide is added to the sums at one window and subtracted at a later one.
    Only those two deltas are shuffled and stored, and they are expanded into windows after the windows close.
    """
    # The sum of all-null values is null, so also track the number of non-null slides for each measure.
    count_cols = {name: f"_filled_{name}" for name in measures}
    amounts = {name: zeroifnull(name) for name in (COUNT, *measures)}
    amounts |= {
        count: isnotnull(name).cast("long") for name, count in count_cols.items()
    }
    start = utc.period_index(utc.shift(EVENT_TIME, -lead), slide) + 1
    addition = {FIRST_STEP: start} | amounts
    retraction = {FIRST_STEP: start + count_steps(size, slide)} | {
        name: -amount for name, amount in amounts.items()
    }
    # Timeouts require a watermarked column. Keep it null, or Spark would drop late slides from open windows too.
    watermark_col = (
        lit(None)
        .cast("timestamp")
        .alias("_clock", metadata=slides.schema[EVENT_TIME].metadata)
    )
    state_group = pmod(xxhash64(*keys), lit(_STATE_GROUPS)).alias("_group")
    deltas = slides.select(*keys, stack([addition, retraction]))
    arrow_schema = to_arrow_schema(deltas.schema)
    sum_cols = list(amounts)
    slide_us = utc.to_micros(slide)
    lead_us = utc.to_micros(lead)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        first_open = (state.getCurrentWatermarkMs() * 1000 - lead_us) // slide_us + 1
        incoming = (
            [pdf[name] for name in arrow_schema.names] for pdf in batches if len(pdf)
        )
        delta_batches = [
            pa.record_batch(columns, schema=arrow_schema) for columns in incoming
        ]
        if state.exists:
            delta_batches.append(
                pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), arrow_schema)
            )
            if len(
                runs := _compute_closed_runs(
                    delta_batches[-1], keys, sum_cols, first_open
                )
            ):
                yield runs.to_pandas(use_threads=False)
        if len(
            pending := _compact_changes(
                pa.Table.from_batches(delta_batches), keys, sum_cols, first_open
            )
        ):
            state.update(
                (
                    pending.cast(arrow_schema)
                    .combine_chunks()
                    .to_batches()[0]
                    .serialize()
                    .to_pybytes(),
                )
            )
            state.setTimeoutTimestamp(
                (int(pending[FIRST_STEP].to_numpy().min()) * slide_us + lead_us - 1)
                // 1000
            )
        else:
            state.remove()

    output_schema = deltas.withColumn(LAST_STEP, col(FIRST_STEP)).schema.toNullable()
    grouped = deltas.select("*", watermark_col, state_group).groupBy("_group")
    runs = grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "changes binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    runs = runs.withColumns(
        {name: when(col(count) > 0, col(name)) for name, count in count_cols.items()}
    )
    return expand_runs(runs.drop(*count_cols.values()), slide)


def _compute_closed_runs(
    deltas: pa.RecordBatch, keys: Sequence[str], sum_cols: list[str], first_open: int
) -> pa.Table:
    """Return the runs of consecutive windows with equal sums before ``first_open``.

    ``deltas`` must be sorted by key and window, and each key's deltas must sum to zero.
    """
    starts = deltas[FIRST_STEP].to_numpy()
    totals = {name: deltas[name].to_numpy().cumsum() for name in sum_cols}
    ends = np.minimum(np.roll(starts, -1), first_open) - 1
    runs = pa.table(
        {name: deltas[name] for name in keys}
        | {FIRST_STEP: starts, **totals, LAST_STEP: ends}
    )
    return runs.filter((starts < first_open) & (totals[COUNT] > 0))


def _compact_changes(
    deltas: pa.Table, keys: Sequence[str], sum_cols: list[str], first_open: int
) -> pa.Table:
    """Sum and sort the deltas by key and window, rolling those of closed windows into ``first_open``."""
    group_cols = [*keys, FIRST_STEP]
    steps = np.maximum(deltas[FIRST_STEP].to_numpy(), first_open)
    grouped = (
        deltas.drop_columns(FIRST_STEP)
        .append_column(FIRST_STEP, [steps])
        .group_by(group_cols, use_threads=False)
    )
    merged = grouped.aggregate([(name, "sum") for name in sum_cols])
    merged = merged.select(
        [*group_cols, *(f"{name}_sum" for name in sum_cols)]
    ).rename_columns([*group_cols, *sum_cols])
    is_nonzero = np.any([merged[name].to_numpy() for name in sum_cols], axis=0)
    return merged.filter(is_nonzero).sort_by(
        [(name, "ascending") for name in group_cols]
    )
