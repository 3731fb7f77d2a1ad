"""Fixed-interval snapshot times, and assignment of events to the snapshots whose windows contain them."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc


@dataclass(frozen=True)
class Calendar:
    """The snapshots indexed ``first`` to ``last``. Snapshot ``n`` is ``n`` steps after the epoch."""

    first: int
    last: int
    step: timedelta = utc.DAY

    @classmethod
    def spanning(cls, events_df: DataFrame, step: timedelta = utc.DAY) -> "Calendar":
        """Build a calendar from the earliest to the latest event time, each rounded down to ``step``."""
        span = Span.of(events_df)
        width = utc.to_micros(step)
        return (
            cls(0, -1, step)
            if span.first is None
            else cls(span.first // width, span.last // width, step)
        )

    @classmethod
    def between(
        cls, start: datetime, end: datetime, step: timedelta = utc.DAY
    ) -> "Calendar":
        """Build a calendar of the snapshots from ``start`` to ``end``, inclusive."""
        first_index = -((utc.EPOCH - utc.as_utc(start)) // step)
        return cls(first_index, (utc.as_utc(end) - utc.EPOCH) // step, step)

    def after(self, warmup: timedelta) -> "Calendar":
        """Drop the leading snapshots that have less than ``warmup`` of history."""
        return replace(self, first=self.first + count_steps(warmup, self.step))

    def snapshots(self, spark: SparkSession) -> DataFrame:
        """Return one row per snapshot, with its timestamp in the ``snapshot`` column."""
        indices_df = spark.range(self.first, self.last + 1)
        return indices_df.select(
            utc.period_start(col("id"), self.step).alias("snapshot")
        )


@dataclass(frozen=True)
class Span:
    """A DataFrame's earliest and latest timestamps in epoch microseconds, or ``None`` if it has none."""

    first: int | None
    last: int | None

    @classmethod
    def of(cls, df: DataFrame, time_col: Column | str = EVENT_TIME) -> "Span":
        return cls(
            *df.agg(F.min(unix_micros(time_col)), F.max(unix_micros(time_col))).first()
        )

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> tuple[datetime | None, datetime | None]:
        """Return the padded start and end of the range to read, unbounded if it overflows ``datetime``."""
        if self.first is None:
            return utc.EPOCH, utc.EPOCH
        try:
            start, end = (
                utc.EPOCH + micros * utc.MICROSECOND
                for micros in (self.first, self.last)
            )
            return start - before, end + after
        except OverflowError:
            return None, None


def count_steps(duration: timedelta, step: timedelta) -> int:
    """Return the number of steps in ``duration``, which must be a non-negative multiple of ``step``."""
    n_steps, remainder = divmod(duration, step)
    if remainder or n_steps < 0:
        raise ValueError(f"{duration} is not a whole number of steps of {step}")
    return n_steps


def snapshot_join(
    events_df: DataFrame, calendar: Calendar, lookback: timedelta | None = None
) -> DataFrame:
    """Explode each event into one row per ``snapshot`` with ``snapshot - lookback <= time < snapshot``.

    Without ``lookback``, every later snapshot includes the event. Snapshots are generated from the
    event time, so there is no join or shuffle. Use this for non-invertible aggregates, on events
    pre-aggregated to one row per step; sums are cheaper in ``windows``.
    """
    event_period = utc.period_index(EVENT_TIME, calendar.step)
    first = greatest(event_period + 1, lit(calendar.first))
    last = lit(calendar.last)
    if lookback is not None:
        last = least(event_period + count_steps(lookback, calendar.step), last)
    return (
        events_df.where(isnotnull(EVENT_TIME))
        .withColumn("snapshot", explode(when(first <= last, sequence(first, last))))
        .withColumn("snapshot", utc.period_start(col("snapshot"), calendar.step))
    )
