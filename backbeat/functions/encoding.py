"""Encode columns as numeric model inputs and convert model margins to probabilities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    exp,
    greatest,
    lit,
    log1p,
    md5,
    substring,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructType

from backbeat.schema import SchemaError


def encode_category(
    value: Column, codes: Mapping[str, int], default: int = -1
) -> Column:
    """Map a category to its code by exact match. Unknown categories and nulls map to ``default``."""
    matches = [when(value == category, code) for category, code in codes.items()]
    return coalesce(*matches, lit(default))


def hash_feature(value: Column, offset: int, n_buckets: int) -> Column:
    """Hash a string deterministically to an integer in ``[offset, offset + n_buckets)``.

    Uses MD5 so that systems other than Spark can reproduce the result.
    """
    leading_bits = conv(substring(md5(value), 1, 8), 16, 10).cast("long")
    return offset + leading_bits % n_buckets


def check_model_inputs(schema: StructType, names: Sequence[str]) -> None:
    """Raise ``SchemaError`` unless every named column exists and is numeric or boolean."""
    types = {field.name: field.dataType for field in schema}
    invalid_columns = [
        f"{name} ({types[name].simpleString() if name in types else 'absent'})"
        for name in names
        if not isinstance(types.get(name), NumericType | BooleanType)
    ]
    if invalid_columns:
        raise SchemaError(
            f"model inputs must be numbers or booleans: {', '.join(invalid_columns)}"
        )


def feature_vector(
    schema: StructType,
    names: Sequence[str],
    *,
    fill: float | None = 0.0,
    inside: str | None = None,
) -> Column:
    """Assemble the named columns into a float32 array, casting true to 1 and replacing nulls with ``fill``.

    If ``inside`` is set, read the fields of that struct column instead of top-level columns.
    """
    check_model_inputs(schema[inside].dataType if inside else schema, names)
    prefix = f"{inside}." if inside else ""
    fill_value = lit(fill).cast("float")
    return array(
        *[coalesce(col(prefix + name).cast("float"), fill_value) for name in names]
    )


def sigmoid(margin: Column) -> Column:
    """Convert a margin (log-odds) to a probability."""
    return 1 / (1 + exp(-margin))


def margin_log_loss(margin: Column, label: Column) -> Column:
    """Compute log loss from a margin and a boolean label. Numerically stable for extreme margins."""
    opposite_class_margin = when(label, -margin).otherwise(margin)
    return greatest(opposite_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(opposite_class_margin))
    )
