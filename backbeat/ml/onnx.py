"""Scoring with an externally trained classifier in ONNX format."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, when

from backbeat.functions.encoding import feature_vector

MAX_MODEL_BYTES = 512 * 1024 * 1024


class OnnxModel:
    """An ONNX model with one float input of shape (N, features) and class probabilities as its second output.

    The model is broadcast, each task loads it once, and rows are scored one Arrow batch at a time.
    """

    def __init__(
        self, spark: SparkSession, model_bytes: bytes, feature_names: Sequence[str]
    ):
        if len(model_bytes) > MAX_MODEL_BYTES:
            raise ValueError(f"a model file may have at most {MAX_MODEL_BYTES} bytes")
        self.feature_names = tuple(feature_names)
        self._file = spark.sparkContext.broadcast(bytes(model_bytes))

    @classmethod
    def from_table(
        cls, models_df: DataFrame, name: str, feature_names: Sequence[str]
    ) -> "OnnxModel":
        """Load the model from the row of ``models_df`` whose ``model_name`` is ``name``."""
        bytes_within_limit = when(
            octet_length("model_bytes") <= MAX_MODEL_BYTES, col("model_bytes")
        )
        matches = (
            models_df.where(col("model_name") == name)
            .select(bytes_within_limit)
            .take(2)
        )
        if len(matches) != 1 or matches[0][0] is None:
            raise ValueError(
                f"expected one model file named {name} of at most {MAX_MODEL_BYTES} bytes"
            )
        return cls(models_df.sparkSession, matches[0][0], feature_names)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 as ``output_col``. Null features are treated as 0."""
        broadcast_model = self._file
        n_features = len(self.feature_names)

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            # Spark already runs one task per core.
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                broadcast_model.value, options, ["CPUExecutionProvider"]
            )
            input_name = session.get_inputs()[0].name
            output_name = session.get_outputs()[1].name
            for vectors in batches:
                matrix = vectors.flatten().to_numpy().reshape(-1, n_features)
                yield pa.array(
                    session.run([output_name], {input_name: matrix})[0][:, 1].astype(
                        "float64"
                    )
                )

        return df.withColumn(
            output_col,
            predict_probability(feature_vector(df.schema, self.feature_names)),
        )
