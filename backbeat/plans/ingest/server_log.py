"""Backfill served predictions from the text logs that predate the served log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from backbeat.plans.service import SKIP_V1
from backbeat.plans.workspace import Workspace, filter_accepted, filter_rejected
from backbeat.session import run_concurrently, stage
from backbeat.sources.plays import REASON
from backbeat.sources.served import parse_served_lines
from backbeat.sources.tables import Batch, AppendOnlyTable

_SOURCE = "server_log"


def parse_served_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the served records in the server's text log and append them to the served log table.

    Unrelated lines are skipped. Malformed records are quarantined as ``incomplete`` or ``bad_value``.
    Loads are incremental: each run appends only the lines after the last imported line id.
    Returns all valid records in the text log, with their line ids and one column per feature.
    """
    ws = Workspace(spark, data_dir, work_dir)
    line_if_rejected = when(isnotnull(REASON), col("line"))
    parsed = stage(
        parse_served_lines(ws.read(_SOURCE), SKIP_V1).withColumn(
            "line", line_if_rejected
        )
    )
    records = filter_accepted(parsed).drop("line")
    max_line_id = parsed.agg(F.max("line_id")).first()[0]
    if max_line_id is not None:
        packed = records.withColumn("features", struct(*SKIP_V1.feature_names))
        rejected = filter_rejected(parsed).select("line_id", "line", REASON)
        run_concurrently(
            spark,
            lambda: _append_new_lines(ws.served_log(), packed, max_line_id),
            lambda: _append_new_lines(
                ws.log("quarantine/log_lines", rejected.schema), rejected, max_line_id
            ),
        )
    return records


def _append_new_lines(table: AppendOnlyTable, df: DataFrame, max_line_id: int) -> None:
    last_imported_id = table.last_batch(_SOURCE)
    if last_imported_id is not None:
        df = df.where(col("line_id") > last_imported_id)
    table.append(df.select(*table.schema.names), Batch(_SOURCE, max_line_id))
