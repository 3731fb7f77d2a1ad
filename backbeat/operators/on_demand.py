"""On-demand feature computation, shared by training and serving."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema

from backbeat.definitions import OnDemandView, build_schema
from backbeat.operators.frames import alias_columns
from backbeat.schema import check_columns


def apply_on_demand(df: DataFrame, view: OnDemandView) -> DataFrame:
    """Add the view's features. Fails if inputs or outputs do not match the declared schemas."""
    check_columns(
        df.schema, build_schema(view.inputs), f"inputs of {view.name}", allow_extra=True
    )
    if view.uses_pandas:
        return _apply_pandas(df, view)
    outputs = view.transform(*[col(field.name) for field in view.inputs])
    output_schema = df.select(*alias_columns(outputs)).schema
    check_columns(output_schema, build_schema(view.features), f"outputs of {view.name}")
    return df.withColumns({name: outputs[name] for name in view.feature_names})


def _apply_pandas(df: DataFrame, view: OnDemandView) -> DataFrame:
    """Run the transform as a pandas UDF, sending only the declared inputs to Python in Arrow batches."""
    transform, view_name = view.transform, view.name
    expected_schema = to_arrow_schema(build_schema(view.features))

    @pandas_udf(build_schema(view.features))
    def compute_features(inputs: pd.DataFrame) -> pd.DataFrame:
        outputs = transform(inputs)
        if sorted(outputs.columns) != sorted(expected_schema.names):
            raise ValueError(
                f"{view_name} gave {list(outputs.columns)}, not {expected_schema.names}"
            )
        return outputs.astype(
            {field.name: pd.ArrowDtype(field.type) for field in expected_schema}
        )

    inputs = struct(*[field.name for field in view.inputs])
    return (
        df.withColumn("_features", compute_features(inputs))
        .withColumns({name: col(f"_features.{name}") for name in view.feature_names})
        .drop("_features")
    )
