"""Population stability index (PSI) for many features at once, using exact baseline quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    sequence,
    struct,
    when,
    zeroifnull,
)

from backbeat.functions.logic import any_of
from backbeat.operators.frames import stack
from backbeat.operators.running import magnitude_block, totals_before

# Added to every bin count, so that an empty bin has a finite logarithm.
_SMOOTHING = 0.5


def quantile_cuts(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return each feature's distinct values at ranks ``ceil(k * n / n_bins)`` for ``0 < k < n_bins``.

    Ranks come from a running count over distinct values. Fewer than ``n_bins`` values per feature
    are collected to the driver.
    """
    row_exprs = [
        {"feature": lit(name), "value": col(name).cast("double")} for name in features
    ]
    counts_df = (
        df.select(stack(row_exprs))
        .where(isnotnull("value"))
        .groupBy("feature", "value")
        .count()
    )
    increments_df = counts_df.withColumnRenamed("count", "below")
    ranked_df = totals_before(
        counts_df, increments_df, ["feature"], "value", magnitude_block(col("value"))
    )
    non_null_counts = df.agg(
        struct(*[F.count(name).alias(name) for name in features])
    ).first()[0]
    n_values = coalesce(
        *[when(col("feature") == name, non_null_counts[name]) for name in features]
    )
    low = coalesce("below", lit(0)) * n_bins
    high = low + col("count") * n_bins
    is_cut_point = any_of(
        (col("size") * k > low) & (col("size") * k <= high) for k in range(1, n_bins)
    )
    cut_rows = (
        ranked_df.withColumn("size", n_values.cast("long"))
        .where(is_cut_point)
        .collect()
    )
    return {
        name: sorted(row.value for row in cut_rows if row.feature == name)
        for name in features
    }


def population_stability(
    df: DataFrame,
    features: Sequence[str],
    is_baseline: Column,
    period: Column,
    n_bins: int = 10,
) -> DataFrame:
    """Compute each feature's PSI against the baseline for every non-baseline ``period``.

    Values are binned by the baseline's quantiles, with a separate bin for nulls. ``period`` must
    not be null. Returns ``feature``, ``period``, ``n_rows`` and ``psi``.
    """
    cuts_by_feature = quantile_cuts(df.where(is_baseline), features, n_bins)
    row_exprs = [
        {
            "feature": lit(name),
            "n_used": lit(len(cut_points) + 2),
            "bin": _bin_index(name, cut_points),
        }
        for name, cut_points in cuts_by_feature.items()
    ]
    bin_counts = array(
        *[count_if(col("bin") == bin_index) for bin_index in range(n_bins + 1)]
    )
    histograms_df = (
        df.select(when(~is_baseline, period).alias("period"), stack(row_exprs))
        .groupBy("feature", "n_used", "period")
        .agg(F.count("*").alias("n_rows"), bin_counts.alias("counts"))
    )
    baseline_df = histograms_df.where(isnull("period")).select(
        "feature",
        col("n_rows").alias("n_baseline"),
        col("counts").alias("baseline_counts"),
    )

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        actual = _smoothed_proportion(get("counts", bin_index), col("n_rows"))
        expected = _smoothed_proportion(
            get("baseline_counts", bin_index), col("n_baseline")
        )
        return acc + (actual - expected) * log(actual / expected)

    psi = aggregate(sequence(lit(0), col("n_used") - 1), lit(0.0), add_psi_term)
    return (
        histograms_df.where(isnotnull("period"))
        .join(baseline_df, "feature", "left")
        .select("feature", "period", "n_rows", psi.alias("psi"))
    )


def _bin_index(feature: str, cut_points: list[float]) -> Column:
    """Return 0 for null, otherwise one plus the number of cut points below the value."""
    value = col(feature).cast("double")
    bin_expr = when(value.isNull(), 0)
    for index, cut_point in enumerate(cut_points, start=1):
        bin_expr = bin_expr.when(value <= cut_point, index)
    return bin_expr.otherwise(len(cut_points) + 1)


def _smoothed_proportion(count: Column, total: Column) -> Column:
    return (zeroifnull(count) + _SMOOTHING) / (
        zeroifnull(total) + _SMOOTHING * col("n_used")
    )
