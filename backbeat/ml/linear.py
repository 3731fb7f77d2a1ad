"""Ridge logistic regression on standardised features."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when
from pyspark.sql.types import StructType

from backbeat.definitions import LABEL
from backbeat.functions.encoding import check_model_inputs, sigmoid
from backbeat.operators.frames import summarise_elements
from backbeat.sources.tables import Table

_TERMS_SCHEMA = (
    StructType()
    .add("feature", "string")
    .add("mean", "double")
    .add("deviation", "double")
    .add("weight", "double")
)


@dataclass(frozen=True)
class Term:
    """One feature's scaling statistics and weight. A constant feature has deviation 0 and no effect."""

    feature: str
    mean: float
    deviation: float
    weight: float = 0.0

    def standardised(self) -> Column:
        return (
            (_double_or_zero(self.feature) - self.mean) / self.deviation
            if self.deviation
            else lit(0.0)
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with an intercept and one term per feature. Null features are treated as 0."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_names: Sequence[str], penalty: float
    ) -> "LogisticModel":
        """Minimise the mean log loss plus ``penalty`` times the sum of the squared weights."""
        check_model_inputs(train_df.schema, feature_names)
        terms = _unweighted_terms(train_df, feature_names)
        vector = array_to_vector(array(*[term.standardised() for term in terms]))
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=500
        ).fit(train_df.select(vector.alias("features"), col(LABEL).cast("int")))
        weighted_terms = [
            Term(term.feature, term.mean, term.deviation, float(weight))
            for term, weight in zip(terms, model.coefficients.toArray())
        ]
        return cls(model.intercept, tuple(weighted_terms))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        table = Table(spark, path, _TERMS_SCHEMA)
        metadata = table.notes()
        terms = {row.feature: Term(*row) for row in table.read().collect()}
        return cls(
            metadata["intercept"],
            tuple(terms[name] for name in metadata["feature_names"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per feature, with the intercept and the feature order in the table metadata."""
        terms_df = spark.createDataFrame(
            [astuple(term) for term in self.terms], _TERMS_SCHEMA
        )
        metadata = {
            "intercept": self.intercept,
            "feature_names": [t.feature for t in self.terms],
        }
        Table(spark, path, _TERMS_SCHEMA).replace(terms_df, metadata)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 as ``output_col``."""
        contributions = [term.weight * term.standardised() for term in self.terms]
        return df.withColumn(
            output_col, sigmoid(sum(contributions, lit(self.intercept)))
        )


def _double_or_zero(feature: str) -> Column:
    return coalesce(col(feature).cast("double"), lit(0.0))


def _unweighted_terms(train_df: DataFrame, feature_names: Sequence[str]) -> list[Term]:
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value")).otherwise(0.0)
    moments = {"mean": avg("value"), "deviation": stddev}
    values = array(*map(_double_or_zero, feature_names))
    stats = {
        row.name: row
        for row in summarise_elements(
            train_df, values, feature_names, moments
        ).collect()
    }
    return [Term(*stats[name]) for name in feature_names]
