"""Detection of TTL gaps in feature history and the events they affect."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, sequence

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.functions.logic import present
from backbeat.operators.frames import union_all


def find_ttl_gaps(
    history: DataFrame, events: DataFrame, keys: Sequence[str], ttl: timedelta
) -> DataFrame:
    """Find each key's consecutive timestamps (``last_seen``, ``next_seen``) more than ``ttl`` apart.

    ``n_events`` counts the key's events after the first row expires and before the second row.

    Time is bucketed into periods of one TTL. A gap cannot fit within a period, so only each period's
    min and max timestamps need sorting. A period also overlaps at most one expired interval, so
    each event joins to at most one gap.
    """
    is_valid = present(*keys, EVENT_TIME)
    period = utc.period_index(EVENT_TIME, ttl).alias("_period")
    expiry = utc.shift("last_seen", ttl)
    gaps = (
        history.where(is_valid)
        .groupBy(*keys, period)
        .agg(F.min(EVENT_TIME).alias("next_seen"), F.max(EVENT_TIME).alias("_last"))
        .withColumn(
            "last_seen", lag("_last").over(Window.partitionBy(*keys).orderBy("_period"))
        )
        .where(col("next_seen") > expiry)
        .select(*keys, "last_seen", "next_seen")
    )
    gap_periods = sequence(
        utc.period_index(expiry, ttl), utc.period_index("next_seen", ttl)
    )
    events_in_gaps = (
        events.where(is_valid)
        .select(*keys, period, EVENT_TIME)
        .join(gaps.withColumn("_period", explode(gap_periods)), [*keys, "_period"])
        .where((col(EVENT_TIME) > expiry) & (col(EVENT_TIME) < col("next_seen")))
    )
    return (
        union_all([gaps, events_in_gaps])
        .groupBy(*gaps.columns)
        .agg(count(EVENT_TIME).alias("n_events"))
    )
