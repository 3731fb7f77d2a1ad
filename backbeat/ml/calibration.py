"""Isotonic calibration: a monotonic mapping from scores to observed positive rates."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backbeat.ml.store import ModelStore


@dataclass(frozen=True)
class Calibration:
    """A fitted isotonic regression. Scores between the training scores are interpolated."""

    steps: IsotonicRegressionModel

    @classmethod
    def fit(
        cls, counts_df: DataFrame, score_col: str, count_col: str, positives_col: str
    ) -> "Calibration":
        """Fit on one weighted row per distinct score, which is equivalent to fitting on every example."""
        train_df = counts_df.select(
            col(score_col).alias("_score"),
            (col(positives_col) / col(count_col)).alias("rate"),
            col(count_col).cast("double").alias("weight"),
        )
        regression = IsotonicRegression(
            featuresCol="_score",
            labelCol="rate",
            weightCol="weight",
            predictionCol="_calibrated",
        )
        return cls(regression.fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        model_dir, _ = ModelStore(spark, path).current()
        return cls(IsotonicRegressionModel.load(model_dir))

    def save(self, spark: SparkSession, path: str) -> None:
        ModelStore(spark, path).publish(self.steps.save)

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the calibrated value of ``score_col`` as ``output_col``."""
        calibrated_df = self.steps.transform(df.withColumn("_score", col(score_col)))
        return calibrated_df.withColumn(output_col, col("_calibrated")).drop(
            "_score", "_calibrated"
        )
