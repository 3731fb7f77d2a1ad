"""Ridge regression of an outcome on two crossed factors, such as users and tracks.

There is one coefficient per level of each factor, far too many for Spark ML, which keeps all
coefficients on one machine. Here they stay in a DataFrame. The effects of the first factor are
eliminated from the normal equations, and those of the second are solved by preconditioned conjugate
gradients. Each iteration takes two joins with the pairs table and collects four scalars.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from backbeat.operators.frames import union_all
from backbeat.operators.lookup import lookup_join
from backbeat.session import stage


def fit_crossed_effects(
    observations_df: DataFrame,
    first_factor: str,
    second_factor: str,
    outcome_col: str,
    penalty: float,
    tolerance: float = 1e-9,
    max_iter: int = 500,
) -> DataFrame:
    """Minimise ``sum((outcome - mean - a - b) ** 2) + penalty * sum(effect ** 2)``.

    Returns ``factor`` (the name of either column), ``level``, its ``n_rows``, the overall ``mean``
    and the level's ``effect``. Inputs must not be null. Iteration stops once the residual of the
    normal equations has fallen to ``tolerance`` times its initial norm.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only with a positive penalty")
    pairs_df = stage(
        observations_df.groupBy(first_factor, second_factor).agg(
            count("*").alias("n"), F.sum(col(outcome_col).cast("double")).alias("total")
        )
    )
    mean = pairs_df.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    equations = _NormalEquations(
        pairs_df.withColumn("excess", col("total") - col("n") * mean),
        first_factor,
        second_factor,
        penalty,
    )
    second_effects_df = equations.solve(tolerance, max_iter)
    first_effects_df = equations.best_first_effects(second_effects_df.drop("n_rows"))
    return union_all(
        effects_df.select(
            lit(factor).alias("factor"),
            col(factor).alias("level"),
            "n_rows",
            lit(mean).alias("mean"),
            "effect",
        )
        for factor, effects_df in (
            (first_factor, first_effects_df),
            (second_factor, second_effects_df),
        )
    )


@dataclass(frozen=True)
class _NormalEquations:
    """The ridge system. ``pairs`` holds each level pair's count ``n`` and centred outcome sum ``excess``."""

    pairs: DataFrame
    first: str
    second: str
    penalty: float

    def best_first_effects(self, second_effects_df: DataFrame) -> DataFrame:
        residual_sum = F.sum(col("excess") - col("n") * col("effect"))
        return (
            lookup_join(self.pairs, second_effects_df, [self.second])
            .groupBy(self.first)
            .agg(
                F.sum("n").alias("n_rows"),
                (residual_sum / self._damped_count()).alias("effect"),
            )
        )

    def solve(self, tolerance: float, max_iter: int) -> DataFrame:
        """Return the ``effect`` and ``n_rows`` of each level of the second factor."""
        residual = col("residual")
        direction = col("direction")
        product = col("product")
        preconditioner = col("n_rows") + self.penalty
        state_df = stage(
            self._start().withColumn("direction", residual / preconditioner)
        )
        target_norm_sq = None
        for _ in range(max_iter):
            metrics = Observation()
            state_df = stage(
                self._with_product(state_df).observe(
                    metrics,
                    F.sum(residual * residual / preconditioner).alias("size"),
                    F.sum(direction * product).alias("curvature"),
                    F.sum(residual * product / preconditioner).alias("overlap"),
                    F.sum(product * product / preconditioner).alias("product_size"),
                )
            )
            norm_sq, curvature, cross_term, product_norm_sq = (
                metrics.get[name]
                for name in ("size", "curvature", "overlap", "product_size")
            )
            if not norm_sq:
                return state_df.select(self.second, "n_rows", "effect")
            target_norm_sq = target_norm_sq or norm_sq * tolerance**2
            step_size = norm_sq / curvature
            next_norm_sq = (
                norm_sq - 2 * step_size * cross_term + step_size**2 * product_norm_sq
            )
            next_residual = residual - step_size * product
            state_df = state_df.withColumns(
                {
                    "effect": col("effect") + step_size * direction,
                    "residual": next_residual,
                    "direction": next_residual / preconditioner
                    + next_norm_sq / norm_sq * direction,
                }
            )
            if next_norm_sq <= target_norm_sq:
                return state_df.select(self.second, "n_rows", "effect")
        raise RuntimeError(f"the effects did not converge in {max_iter} steps")

    def _start(self) -> DataFrame:
        """Return the initial state: zero effects and the residual from fitting only the first factor."""
        first_effects_df = self.pairs.groupBy(self.first).agg(
            (F.sum("excess") / self._damped_count()).alias("explained")
        )
        return (
            lookup_join(self.pairs, first_effects_df, [self.first])
            .groupBy(self.second)
            .agg(
                F.sum("n").alias("n_rows"),
                lit(0.0).alias("effect"),
                F.sum(col("excess") - col("n") * col("explained")).alias("residual"),
            )
        )

    def _with_product(self, state_df: DataFrame) -> DataFrame:
        """Add ``product``: the reduced matrix (the Schur complement) multiplied by ``direction``."""
        responses_df = (
            lookup_join(
                self.pairs, state_df.select(self.second, "direction"), [self.second]
            )
            .groupBy(self.first)
            .agg(
                (F.sum(col("n") * col("direction")) / self._damped_count()).alias(
                    "response"
                )
            )
        )
        correction_df = (
            lookup_join(self.pairs, responses_df, [self.first])
            .groupBy(self.second)
            .agg(F.sum(col("n") * col("response")).alias("absorbed"))
        )
        product = (col("n_rows") + self.penalty) * col("direction") - col("absorbed")
        return (
            correction_df.join(state_df, self.second)
            .withColumn("product", product)
            .drop("absorbed")
        )

    def _damped_count(self):
        return F.sum("n") + self.penalty
