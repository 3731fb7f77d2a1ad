"""Point-in-time (as-of) join.

Probe (left-side) and history rows are unioned into one timeline per key, and a window forward-fills the
latest history row onto each probe. A probe never matches more than one row, so the cost is that of a sort.

Each key's timeline is partitioned into periods a few TTLs wide. A period that still has too many probes
is salted, and one with too many history rows is first deduplicated to one row per timestamp. If that
still leaves too many, the periods are narrowed. Histories with the same join keys share one shuffle,
which is the only shuffle when there are no hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import all_of, present
from backbeat.operators.frames import greatest_per_key, union_all
from backbeat.operators.skew import CELL, HotCells, sample

# A row whose TTL extends past its period is copied into the next. At this width, that is a quarter of rows.
_TTLS_PER_PERIOD = 4
_PERIOD_WITHOUT_TTL = timedelta(days=4)
# Divisors of the period width, tried in order until each period's history fits in one task.
_NARROWINGS = (1, 100, 10_000, 1_000_000)

_CLOCK = "_clock"
_PERIOD = "_period"


@dataclass(frozen=True)
class History:
    """The right side of an as-of join: rows with ``keys``, ``event_timestamp`` and any value columns.

    A row is valid for ``ttl`` from its timestamp, both ends inclusive, or indefinitely without a TTL.
    """

    name: str
    rows: DataFrame
    keys: Sequence[str]
    ttl: timedelta | None


def asof_join(
    probes_df: DataFrame,
    histories: Sequence[History],
    time_col: Column | str = EVENT_TIME,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each probe to the latest row of each history with the same key, at or before the probe's time.

    The matched row is added as a struct named after the history, with the timestamp first. It is
    null if there is no match within the TTL; null keys and times never match. Ties on key and time
    are broken by the greatest values in column order. Every probe is returned exactly once.

    ``forward`` reverses this: it matches the earliest row at or after the probe, with ties broken by
    the smallest values.

    This call eagerly samples the key and time columns of all inputs, so materialise expensive ones first.
    """
    if not histories:
        return probes_df
    histories_by_keys: dict[tuple[str, ...], list[History]] = {}
    for history in histories:
        histories_by_keys.setdefault(tuple(history.keys), []).append(history)
    for width_divisor in _NARROWINGS:
        timelines = [
            _Timeline(group, time_col, forward, width_divisor)
            for group in histories_by_keys.values()
        ]
        hot_cells = _find_hot_cells(probes_df, timelines)
        if not hot_cells.too_dense:
            break
    joined_df = probes_df
    for timeline in timelines:
        joined_df = timeline.join(joined_df, probes_df, hot_cells)
    return joined_df


def validity_intervals(df: DataFrame, keys: Sequence[str], ttl: timedelta) -> DataFrame:
    """Convert a history to the ``[valid_from, valid_to)`` intervals in which ``asof_join`` matches each row.

    An interval ends at the next row or just after the TTL. The lookahead is therefore only one TTL,
    so rows at the start of each period are also copied into the previous period.
    """
    width = _get_period_width(ttl)
    lookahead = ttl + utc.MICROSECOND
    value_cols = [name for name in df.columns if name not in (*keys, EVENT_TIME)]
    event_period = utc.period_index(EVENT_TIME, width)
    periods = sequence(
        utc.period_index(utc.shift(EVENT_TIME, -lookahead), width), event_period
    )
    next_event_time = lead(EVENT_TIME).over(
        Window.partitionBy(*keys, _PERIOD).orderBy(EVENT_TIME)
    )
    return (
        greatest_per_key(df.where(present(*keys, EVENT_TIME)), [*keys, EVENT_TIME])
        .withColumn(_PERIOD, explode(periods))
        .withColumn(
            "valid_to", least(next_event_time, utc.shift(EVENT_TIME, lookahead))
        )
        .where(col(_PERIOD) == event_period)
        .select(*keys, col(EVENT_TIME).alias("valid_from"), "valid_to", *value_cols)
    )


def _get_period_width(ttl: timedelta | None) -> timedelta:
    return (
        _PERIOD_WITHOUT_TTL if ttl is None else max(ttl * _TTLS_PER_PERIOD, utc.SECOND)
    )


def _find_hot_cells(probes_df: DataFrame, timelines: list["_Timeline"]) -> HotCells:
    probe_cells = explode(
        array(*[timeline.cell(timeline.probe_clock) for timeline in timelines])
    )
    history_samples = [
        sample(history_df).select(timeline.cell(col(_CLOCK)).alias(CELL), _CLOCK)
        for timeline in timelines
        for history_df in timeline.usable_rows.values()
    ]
    return HotCells(
        sample(probes_df).select(probe_cells.alias(CELL)),
        union_all(history_samples),
        _CLOCK,
    )


class _Timeline:
    """Joins histories with the same keys in one shuffle. ``clock`` is epoch microseconds, negated if forward."""

    def __init__(
        self,
        histories: list[History],
        probe_time: Column | str,
        forward: bool,
        width_divisor: int,
    ):
        self.histories = histories
        self.keys = list(histories[0].keys)
        self.width = (
            utc.to_micros(max(_get_period_width(history.ttl) for history in histories))
            // width_divisor
        )
        self.forward = forward
        self.probe_clock = self.clock(probe_time)
        self.best = F.min if forward else F.max
        self.usable_rows = {
            history.name: self._usable_rows(history) for history in histories
        }

    def clock(self, time_col: Column | str) -> Column:
        return -unix_micros(time_col) if self.forward else unix_micros(time_col)

    def period(self, clock_micros: Column) -> Column:
        return utc.floor_div(clock_micros, self.width)

    def cell(self, clock_micros: Column) -> Column:
        return xxhash64(*self.keys, self.period(clock_micros))

    def join(
        self, probes_df: DataFrame, base_df: DataFrame, hot_cells: HotCells
    ) -> DataFrame:
        """Add each history's match. ``base_df`` is ``probes_df`` before earlier joins, so it is cheaper to read."""
        names = [history.name for history in self.histories]
        left_df = probes_df.withColumns(
            {_CLOCK: self.probe_clock, _PERIOD: self.period(self.probe_clock)}
        )
        union_df = union_all(
            [
                left_df,
                *[
                    self._entries(history, base_df, hot_cells)
                    for history in self.histories
                ],
            ]
        )
        is_probe = all_of(isnull(name) for name in names)
        # On equal timestamps, sort the preferred history row after the others, followed by the probes.
        tiebreak_order = desc_nulls_last if self.forward else asc_nulls_last
        fill_window = (
            Window.partitionBy(CELL, *self.keys)
            .orderBy(_CLOCK, *map(tiebreak_order, names))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            hot_cells.salt(
                union_df.withColumn(CELL, xxhash64(*self.keys, _PERIOD)), is_probe
            )
            .withColumns(
                {
                    f"_last_{name}": last(name, ignorenulls=True).over(fill_window)
                    for name in names
                }
            )
            .where(is_probe)
            .select(*probes_df.columns, *map(self._unless_expired, self.histories))
        )

    def _usable_rows(self, history: History) -> DataFrame:
        """Select the join keys, clock and match struct, dropping rows with a null key or timestamp."""
        value_cols = [
            name
            for name in history.rows.columns
            if name not in (*self.keys, EVENT_TIME)
        ]
        return history.rows.where(present(*self.keys, EVENT_TIME)).select(
            *self.keys,
            self.clock(EVENT_TIME).alias(_CLOCK),
            struct(EVENT_TIME, *value_cols).alias(history.name),
        )

    def _entries(
        self, history: History, probes_df: DataFrame, hot_cells: HotCells
    ) -> DataFrame:
        """Replicate each history row into every period where it could match a probe."""
        best_row = self.best(history.name).alias(history.name)
        event_period = self.period(col(_CLOCK))
        history_df = hot_cells.thin_out(
            self.usable_rows[history.name],
            self.cell(col(_CLOCK)),
            lambda skewed_df: skewed_df.groupBy(*self.keys, _CLOCK).agg(best_row),
        )
        if history.ttl is not None and utc.to_micros(history.ttl) <= self.width:
            last_period = self.period(col(_CLOCK) + utc.to_micros(history.ttl))
            return history_df.withColumn(
                _PERIOD, explode(sequence(event_period, last_period))
            )
        history_df = history_df.withColumn(_PERIOD, event_period)
        return history_df.unionByName(
            self._carried_over(history.name, history_df, probes_df)
        )

    def _carried_over(
        self, name: str, history_df: DataFrame, probes_df: DataFrame
    ) -> DataFrame:
        """Return the last history row before each period in use, windowing over one row per key and period."""
        probe_periods_df = probes_df.select(
            *self.keys, self.period(self.probe_clock).alias(_PERIOD)
        )
        prior_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_PERIOD)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            union_all([history_df, probe_periods_df])
            .groupBy(*self.keys, _PERIOD)
            .agg(self.best(name).alias(name))
            .withColumn(name, last(name, ignorenulls=True).over(prior_window))
            .where(isnotnull(name))
            .withColumn(_CLOCK, self.clock(f"{name}.{EVENT_TIME}"))
        )

    def _unless_expired(self, history: History) -> Column:
        matched_row = col(f"_last_{history.name}")
        if history.ttl is not None:
            age = col(_CLOCK) - self.clock(matched_row[EVENT_TIME])
            matched_row = when(age <= utc.to_micros(history.ttl), matched_row)
        return matched_row.alias(history.name)
