"""Normalize payloads from clients that send valid data in a nonstandard format."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    from_json,
    is_variant_null,
    schema_of_variant,
    struct,
    timestamp_millis,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructField

from backbeat.definitions import EVENT_TIME
from backbeat.sources.plays import PLAY_SCHEMA

# 13-digit epoch milliseconds cover the years 2001 to 2286. No other unit gives a plausible timestamp.
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
_QUOTED_VALUE_PATTERNS = {LongType(): r"\A-?\d+\z", BooleanType(): r"\A(true|false)\z"}


def repair_payloads(messages: DataFrame) -> DataFrame:
    """Normalize camelCase keys, epoch milliseconds and quoted numbers or booleans in each JSON ``payload`` object.

    Only top-level fields are read, and a canonical name takes precedence over its camelCase alias.
    Values are neither inferred nor validated: the result must still pass ``decode_plays``.
    """
    json_keys = dict.fromkeys(
        key for name in PLAY_SCHEMA.names for key in (name, _camel_case(name))
    )
    parsed = from_json("payload", ", ".join(f"{key} variant" for key in json_keys))
    repaired = struct(
        *[_repair_field(field).alias(field.name) for field in PLAY_SCHEMA]
    )
    return messages.withColumn("payload", parsed).withColumn(
        "payload", to_json(repaired)
    )


def _repair_field(field: StructField) -> Column:
    """Return a repaired field of the parsed ``payload`` as a variant, or the original if no repair applies."""
    canonical_value, alias_value = (
        col("payload")[name] for name in (field.name, _camel_case(field.name))
    )
    value = coalesce(
        when(~is_variant_null(canonical_value), canonical_value), alias_value
    )
    text = value.try_cast("string")
    if field.name == EVENT_TIME:
        timestamp = timestamp_millis(
            when(text.rlike(_EPOCH_MILLIS_PATTERN), text).cast("long")
        )
        repaired = date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
    elif field.dataType in _QUOTED_VALUE_PATTERNS:
        is_quoted = (schema_of_variant(value) == "STRING") & text.rlike(
            _QUOTED_VALUE_PATTERNS[field.dataType]
        )
        repaired = when(is_quoted, text.try_cast(field.dataType))
    else:
        return value
    return coalesce(repaired.cast("variant"), value)


def _camel_case(name: str) -> str:
    return re.sub(r"_(\w)", lambda match: match[1].upper(), name)
