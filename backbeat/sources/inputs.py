"""Batch and streaming Parquet readers with schema validation."""

import re
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from backbeat.definitions import EVENT_TIME
from backbeat.functions import utc
from backbeat.schema import check_columns


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a Parquet file or directory with ``schema``, optionally from ``start`` to ``end``.

    Columns outside the schema are pruned. Partition pruning also applies if the data is partitioned
    by ``dt``, the UTC date of ``event_timestamp``.
    """
    check_stored_columns(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    if start or end:
        df = df.where(utc.in_time_range(EVENT_TIME, start, end))
        if ("dt", "date") in df.dtypes:
            start_date, end_date = (
                utc.as_utc(ts).date()
                for ts in (start or datetime.min, end or datetime.max)
            )
            df = df.where(
                col("dt").between(start_date.isoformat(), end_date.isoformat())
            )
    return df.select(*schema.names)


def read_stream_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory with ``schema``, picking up new files as they arrive."""
    check_stored_columns(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path)).select(*schema.names)


def files_digest(spark: SparkSession, path: str) -> int:
    """Hash file metadata under ``path`` to detect added, removed or rewritten files without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def check_stored_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail fast on missing or mistyped columns, which would be read as null or cause errors mid-job.

    Timestamps without a time zone are accepted and read as UTC. Empty directories pass validation.
    """
    try:
        stored_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if "Unable to infer schema" in str(error):
            return
        raise
    normalized_fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in stored_schema
    ]
    check_columns(StructType(normalized_fields), schema, path, allow_extra=True)
