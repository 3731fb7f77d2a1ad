"""Validation of a table's columns against its expected schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when columns do not match the expected schema."""


def check_columns(
    actual: StructType, expected: StructType, context: str, *, allow_extra: bool = False
) -> None:
    """Raise a single ``SchemaError`` listing any missing, unexpected or mistyped columns.

    Column order and nullability are not compared.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    mismatches = {
        "missing": [name for name in expected_types if name not in actual_types],
        "unexpected": (
            []
            if allow_extra
            else [name for name in actual_types if name not in expected_types]
        ),
        "mistyped": [
            f"{name} ({actual_types[name]}, not {dtype})"
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ],
    }
    details = [
        f"{kind} {', '.join(names)}" for kind, names in mismatches.items() if names
    ]
    if details:
        raise SchemaError(f"{context}: {'; '.join(details)}")


def conform_to_schema(df: DataFrame, expected: StructType, context: str) -> DataFrame:
    """Validate that ``df`` has exactly the expected columns and select them in schema order."""
    check_columns(df.schema, expected, context)
    return df.select(*expected.names)
