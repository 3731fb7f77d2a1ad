"""UTC calendar arithmetic on epoch microseconds.

Spark's ``hour``, ``to_date``, ``date_trunc`` and day intervals depend on the session time zone. These
functions do not, so a feature has the same value wherever it is computed.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_SATURDAY = 5


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - EPOCH)))


def in_time_range(
    timestamp_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether ``timestamp_col`` is between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    in_range = lit(True)
    if start is not None:
        in_range &= col(timestamp_col) >= instant(start)
    if end is not None:
        in_range &= col(timestamp_col) <= instant(end)
    return in_range


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index.cast("long") * to_micros(period))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return period_start(period_index(timestamp, period), period)


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    """Return the end of the period containing ``timestamp``. A timestamp on a boundary starts a new period."""
    return period_start(period_index(timestamp, period) + 1, period)


def is_period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return whether ``timestamp`` is exactly the start of a period."""
    return unix_micros(timestamp) % to_micros(period) == 0


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(epoch_seconds: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(floor_div(epoch_seconds, HOUR // SECOND), lit(24)).cast("int")


def is_weekend(epoch_seconds: Column) -> Column:
    """Return whether ``epoch_seconds`` falls on a Saturday or Sunday in UTC."""
    days = floor_div(epoch_seconds, DAY // SECOND)
    return pmod(days + EPOCH.weekday(), lit(7)) >= _SATURDAY
