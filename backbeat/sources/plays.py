"""Play event schema, readers and JSON serialization for topic messages."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from backbeat.definitions import EVENT_TIME
from backbeat.functions.logic import all_of, filter_barrier, first_failed_rule
from backbeat.operators.frames import union_all
from backbeat.sources.inputs import read_with_schema

PLAY_SCHEMA = (
    StructType()
    .add("event_id", "string")
    .add("user_id", "string")
    .add("track_id", "string")
    .add("genre", "string")
    .add(EVENT_TIME, "timestamp")
    .add("played_ms", "long")
    .add("track_len_ms", "long")
    .add("skipped", "boolean")
    .add("device", "string")
)

# Allowed values for the two enum fields of a message.
MESSAGE_GENRES = ("synthwave", "jazz", "techno", "ambient", "pop")
DEVICES = ("android", "ios")

REASON = "reason"

_ISO_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)\z"
# The other fields need no type check: only a JSON string can match their allowed values.
_JSON_TYPES = {
    "event_id": "STRING",
    "user_id": "STRING",
    "track_id": "STRING",
    "played_ms": "BIGINT",
    "track_len_ms": "BIGINT",
    "skipped": "BOOLEAN",
}
# A canonical payload has all nine fields in order, with no whitespace, escapes, nulls or numbers that could overflow.
# Characters are listed explicitly because Java matches them with one table lookup, but checks ranges sequentially.
_SIMPLE_STRING_PATTERN = f'"[{string.ascii_letters}{string.digits}_:.+-]*+"'
_SIMPLE_VALUE_PATTERNS = {
    LongType(): r"(?:0|-?[1-9]\d{0,17}+)",
    BooleanType(): "(?:true|false)",
}
_SIMPLE_FIELD_PATTERNS = [
    f'"{field.name}":{_SIMPLE_VALUE_PATTERNS.get(field.dataType, _SIMPLE_STRING_PATTERN)}'
    for field in PLAY_SCHEMA
]
_CANONICAL_PAYLOAD_PATTERN = r"\A\{" + ",".join(_SIMPLE_FIELD_PATTERNS) + r"\}\z"
_VALUE_PATTERN = '":"?+([^",]*+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_plays(
    spark: SparkSession,
    *paths: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read and union history files and date-partitioned archives, optionally from ``start`` to ``end``."""
    return union_all(
        read_with_schema(spark, path, PLAY_SCHEMA, start, end) for path in paths
    )


def encode_plays(plays: DataFrame) -> DataFrame:
    """Serialize each play to a JSON ``payload``, with its track ID as the ``message_key``.

    Timestamps are ISO-8601 in UTC, with the shortest lossless precision of 0, 3 or 6 fractional digits.
    """

    def serialize(fraction_format: str) -> Column:
        options = {
            "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss{fraction_format}'Z'",
            "timeZone": "UTC",
            "ignoreNullFields": "false",
        }
        return to_json(struct(*PLAY_SCHEMA.names), options)

    micros = unix_micros(EVENT_TIME)
    payload = (
        when(micros % 1_000 != 0, serialize(".SSSSSS"))
        .when(micros % 1_000_000 != 0, serialize(".SSS"))
        .otherwise(serialize(""))
    )
    return plays.select(col("track_id").alias("message_key"), payload.alias("payload"))


def decode_plays(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the nine play columns, with the first failed rule, if any, in ``reason``.

    Supports batch and streaming input. Each payload is parsed once, and malformed ones never raise.
    """
    raw_fields = {
        name: col("_texts")[index] for index, name in enumerate(PLAY_SCHEMA.names)
    }
    typed_fields = {
        field.name: raw_fields[field.name].try_cast(field.dataType)
        for field in PLAY_SCHEMA
    }
    typed_fields[EVENT_TIME] = when(
        raw_fields[EVENT_TIME].rlike(_ISO_INSTANT_PATTERN), typed_fields[EVENT_TIME]
    )
    rules = {
        "bad_json": isnotnull("_texts"),
        "bad_time": isnotnull(EVENT_TIME),
        "bad_track": isnotnull("track_id"),
        "bad_type": col("_well_typed"),
        "bad_genre": isnull("genre") | col("genre").isin(*MESSAGE_GENRES),
        "bad_device": isnull("device") | col("device").isin(*DEVICES),
    }
    reason = filter_barrier(first_failed_rule(rules)).alias(REASON)
    return (
        _extract_raw_fields(messages)
        .withColumns(typed_fields)
        .select(*messages.columns, *PLAY_SCHEMA.names, reason)
    )


def _extract_raw_fields(messages: DataFrame) -> DataFrame:
    """Add ``_well_typed`` and ``_texts``, the raw field strings (null unless the payload is one JSON object).

    Nearly all payloads use the canonical format written by ``encode_plays``, so a regex fast path
    validates them and extracts their values. The rest fall back to the much slower JSON parser.
    """
    payload = col("payload")
    regex_values = when(
        payload.rlike(_CANONICAL_PAYLOAD_PATTERN),
        regexp_extract_all(payload, lit(_VALUE_PATTERN)),
    )
    fields = {name: col(f"_object.{name}") for name in PLAY_SCHEMA.names}
    actual_types = {
        name: coalesce(schema_of_variant(fields[name]), lit("VOID"))
        for name in _JSON_TYPES
    }
    for name, json_type in _JSON_TYPES.items():
        fields[name] = when(
            col(f"_{name}_kind") == json_type, fields[name].cast("string")
        )
    json_values = when(isnotnull("_object"), array(*fields.values()))
    has_valid_types = all_of(
        col(f"_{name}_kind").isin(json_type, "VOID")
        for name, json_type in _JSON_TYPES.items()
    )
    return (
        messages.withColumn("_cut_out", regex_values)
        .withColumn("_parsed", _parse_with_sentinels(when(isnull("_cut_out"), payload)))
        .withColumn("_object", _extract_single_object())
        .withColumns(
            {f"_{name}_kind": actual_type for name, actual_type in actual_types.items()}
        )
        .withColumns(
            {
                "_texts": coalesce("_cut_out", json_values),
                "_well_typed": has_valid_types,
            }
        )
    )


def _payload_sentinel() -> Column:
    return xxhash64("payload").cast("string")


def _parse_with_sentinels(payload: Column) -> Column:
    """Parse the payload as the middle element of a JSON array, between two sentinels containing its hash.

    Spark's parser ignores anything after the first value. With this wrapper, truncated or trailing
    content invalidates the array, and a payload cannot forge the sentinels. Type-checked fields are
    parsed as variants, because a typed read silently coerces the number 7 to the string "7".
    """
    sentinel = concat(lit('{"marker":"'), _payload_sentinel(), lit('"}'))
    wrapped = concat(
        lit('{"list":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    fields = [
        f"{name} {'variant' if name in _JSON_TYPES else 'string'}"
        for name in [*PLAY_SCHEMA.names, "marker"]
    ]
    schema = f"list array<struct<{', '.join(fields)}>>, corrupt string"
    return from_json(when(payload.isNotNull(), wrapped), schema, _STRICT_JSON_OPTIONS)


def _extract_single_object() -> Column:
    """Return the middle element of ``_parsed``, or null if the array or its sentinels are invalid."""
    start_sentinel, payload, end_sentinel = (
        get("_parsed.list", index) for index in range(3)
    )
    is_valid = (
        isnull("_parsed.corrupt")
        & (size("_parsed.list") == 3)
        & (start_sentinel["marker"] == _payload_sentinel())
        & (end_sentinel["marker"] == start_sentinel["marker"])
    )
    return when(is_valid, payload)
