"""Schemas, conversions and server log parsing for prediction requests and served records."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    instr,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    substr,
    substring_index,
    timestamp_seconds,
    translate,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StructType,
)

from backbeat.definitions import FeatureService, build_schema
from backbeat.functions.logic import all_of, filter_barrier, first_failed_rule, present
from backbeat.sources.plays import REASON

REQUEST_EPOCH = "request_ts_epoch"
SCORE = "p_skip"

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", "string")
    .add("user_id", "string")
    .add("track_id", "string")
    .add(REQUEST_EPOCH, "long")
)
SERVER_LOG_SCHEMA = StructType().add("line_id", "long").add("line", "string")

# Field prefixes of a served record, in log line order. Each value ends at the next prefix.
_FIELD_PREFIXES = {
    "request_id": "request_id=",
    "user_id": " user_id=",
    "track_id": " track_id=",
    REQUEST_EPOCH: " ts=",
    SCORE: " p_skip=",
    "pairs": " features={",
}
_NAME_WITHOUT_VALUE_PATTERN = r", (?:[^,=]++|,(?! ))*+, "
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def served_schema(service: FeatureService) -> StructType:
    """Return the served record schema: the request, its score and the retrieved features, including nulls."""
    return (
        StructType([*REQUEST_SCHEMA])
        .add(SCORE, "double")
        .add("features", build_schema(service.features))
    )


def pack_served(scored_df: DataFrame, service: FeatureService) -> DataFrame:
    """Convert scored requests to served records by nesting the feature columns in a struct."""
    return scored_df.select(
        *REQUEST_SCHEMA.names, SCORE, struct(*service.feature_names).alias("features")
    )


def unpack_served(served_df: DataFrame) -> DataFrame:
    """Flatten served records to one column per feature."""
    return served_df.select(*REQUEST_SCHEMA.names, SCORE, "features.*")


def request_time() -> Column:
    """Return the time of a request or served record as a timestamp."""
    return timestamp_seconds(REQUEST_EPOCH)


def parse_served_lines(lines: DataFrame, service: FeatureService) -> DataFrame:
    """Parse log lines that start a served record into typed columns, setting ``reason`` for invalid records.

    Missing features and the literal ``null`` become null. Features not in the service are ignored,
    and the score may use a decimal comma.
    """
    # The first match wins, so an appended default applies only if the feature is missing.
    defaults = ", ".join(f"{name}=null" for name in service.feature_names)
    stripped_pairs = nullif(left("pairs", length("pairs") - 1), lit(""))
    pairs = when(
        col("pairs").endswith("}"),
        concat_ws(", ", lit(""), stripped_pairs, lit(defaults)),
    )
    raw_features = {
        f"_{name}_text": regexp_extract(
            "pairs", rf", {re.escape(name)}=((?:[^,]++|,(?! ))*+)", 1
        )
        for name in service.feature_names
    }
    id_cols = {
        name: nullif(name, lit("null"))
        for name in REQUEST_SCHEMA.names
        if name != REQUEST_EPOCH
    }
    numeric_cols = {
        REQUEST_EPOCH: _strict_cast(col(REQUEST_EPOCH), LongType()),
        SCORE: _strict_cast(translate(SCORE, ",", "."), DoubleType()),
    }
    features = {
        field.name: _strict_cast(col(f"_{field.name}_text"), field.dtype)
        for field in service.features
    }
    rules = {
        "incomplete": present(*numeric_cols)
        & ~col("pairs").rlike(_NAME_WITHOUT_VALUE_PATTERN),
        "bad_value": all_of(
            isnotnull(name) | (col(f"_{name}_text") == "null") for name in features
        ),
    }
    return (
        _split_at_prefixes(
            lines.where(col("line").contains(_FIELD_PREFIXES["request_id"]))
        )
        .withColumn("pairs", pairs)
        .withColumns(raw_features)
        .withColumns(id_cols | numeric_cols | features)
        .select(
            *lines.columns,
            *id_cols,
            *numeric_cols,
            *features,
            filter_barrier(first_failed_rule(rules)).alias(REASON),
        )
    )


def _split_at_prefixes(lines: DataFrame) -> DataFrame:
    """Add a column for the text after each prefix. If a prefix is missing, that field and all later ones are null."""
    lines = lines.withColumn("prefix", col("line"))
    prev_col = "prefix"
    for name, prefix in _FIELD_PREFIXES.items():
        remainder = substr(
            col(prev_col), nullif(instr(prev_col, prefix), lit(0)) + len(prefix)
        )
        lines = lines.withColumns(
            {name: remainder, prev_col: substring_index(prev_col, prefix, 1)}
        )
        prev_col = name
    return lines


def _strict_cast(text: Column, dtype: DataType) -> Column:
    """Cast ``text`` to a finite value of ``dtype``, or null. A plain cast would also accept "NaN" or "yes"."""
    value = text.try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return when(text.isin("true", "false"), value)
    if isinstance(dtype, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
