"""Join served predictions to their observed play outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backbeat.definitions import EVENT_TIME, LABEL
from backbeat.functions import utc
from backbeat.operators.asof import History, asof_join
from backbeat.operators.calendar import Span
from backbeat.operators.lookup import KeyFilter
from backbeat.plans.workspace import Workspace
from backbeat.sources.served import request_time, unpack_served

OUTCOME_KEYS = ["user_id", "track_id"]
OUTCOME_HORIZON = timedelta(minutes=10)


def join_served_with_outcomes(ws: Workspace) -> DataFrame:
    """Join each served record to the ``event_id``, ``played_at`` and ``label`` of the play that followed.

    Matches the user's earliest play of the track in ``[request time, request time + OUTCOME_HORIZON)``,
    breaking ties by smallest event ID. Request times have second precision, so play times are
    truncated to match. This leaves at most one play per second, even for a hot user-track key.
    """
    served = unpack_served(ws.served())
    start, end = Span.of(served, request_time()).widened(after=OUTCOME_HORIZON)
    plays = KeyFilter(served, OUTCOME_KEYS).apply(
        ws.read("plays", start, end), OUTCOME_KEYS
    )
    candidates = plays.select(
        *OUTCOME_KEYS,
        utc.floor_time(EVENT_TIME, utc.SECOND).alias(EVENT_TIME),
        col(EVENT_TIME).alias("played_at"),
        "event_id",
        col("skipped").alias(LABEL),
    )
    history = History("outcome", candidates, OUTCOME_KEYS, OUTCOME_HORIZON - utc.SECOND)
    matched = asof_join(served, [history], request_time(), forward=True)
    return matched.select(
        *served.columns, "outcome.event_id", "outcome.played_at", f"outcome.{LABEL}"
    )
