"""Helpers for building test inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from backbeat.plans.catalog import load_sql


def at(text: str) -> datetime:
    """Parse a timestamp such as "2024-01-08 10:30" as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def add_file(data_dir: Path, dataset_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to the input dataset ``dataset_name``."""
    dataset_dir = data_dir / f"{dataset_name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    temp_path = dataset_dir / "_draft"
    pq.write_table(table, temp_path)
    temp_path.rename(dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet")


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns]))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, list | tuple):
            return 1, [sort_key(item) for item in value]
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order. Doubles may differ by ``tolerance``, float32 values by rounding error."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = collect_sorted_rows(table)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    tolerances = [
        3e-7 if pa.types.is_float32(field.type) else tolerance for field in table.schema
    ]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            for name, left, right, tol in zip(
                table.column_names, actual_row, expected_row, tolerances, strict=True
            ):
                use_tolerance = isinstance(left, float) and right is not None
                is_equal = (
                    math.isclose(left, right, rel_tol=tol, abs_tol=tol)
                    if use_tolerance
                    else left == right
                )
                assert is_equal, f"{name} differs:\n{actual_row}\n{expected_row}"


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: str | Path, tolerance: float = 1e-9
) -> int:
    """Assert the schema and rows match the result of the SQL file ``query_name``, and return the row count."""
    expected = run_sql(load_sql(query_name), data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, collect_sorted_rows(expected), tolerance)
    return expected.num_rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels, scores = np.asarray(labels, dtype=bool), np.asarray(scores)
    negative_scores = np.sort(scores[~labels])
    rank_sum = sum(
        np.searchsorted(negative_scores, scores[labels], side).sum()
        for side in ("left", "right")
    )
    return rank_sum / 2 / labels.sum() / len(negative_scores)


def mean_log_loss(
    labels: Sequence[int], scores: Sequence[float], eps: float = 1e-15
) -> float:
    true_class_probs = np.where(
        np.asarray(labels, dtype=bool), scores, 1 - np.asarray(scores)
    )
    return -np.log(true_class_probs.clip(eps, 1 - eps)).mean()


def make_play_message(offset: int, track: str, time: str, **fields: object) -> tuple:
    """Build a topic row for a play event whose arrival time equals its event time."""
    payload = {"track_id": track, "event_timestamp": at(time).isoformat(), **fields}
    return 0, offset, at(time), track, json.dumps(payload)


def bytes_shuffled(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()
