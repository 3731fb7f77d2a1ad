"""Tests for lookup joins with skewed keys and tables too large to broadcast."""

import pytest
from pyspark.sql.functions import col, count, md5, when

from backbeat.operators.lookup import KeyFilter, lookup_join_all
from tests.support import assert_rows, frame, physical_plan


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower the AQE skew thresholds to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.shuffle.partitions", "32")


def test_skew_join_applies_after_aggregating_by_join_key(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 30_000, numPartitions=8).select(
        md5(col("id").cast("string")),
        skewed_key.alias("user"),
        (-skewed_key).alias("track"),
    )
    lookup_tables = [
        (df.groupBy(join_key).agg(count("*").alias(count_col)), [join_key])
        for join_key, count_col in [
            ("user", "of_user"),
            ("track", "of_track"),
            ("track", "of_track_again"),
        ]
    ]
    joined_df = lookup_join_all(df, lookup_tables)
    result = joined_df.toPandas()
    final_plan = physical_plan(joined_df).partition("Initial Plan")[0]
    assert final_plan.count("skew=true") == 2
    assert len(result) == 30_000
    for count_col in ("of_user", "of_track", "of_track_again"):
        assert result[count_col].equals(
            result.groupby("user")["user"].transform("size")
        )


def test_key_filter_applies_only_below_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    lookup_df = frame(spark, [("a", 1), ("b", 2), (None, 3)], "key string, value int")
    small_keys, large_keys = (
        frame(spark, zip(keys), "key string")
        for keys in (["a", "a", None], ["a", "x" * 1000])
    )
    assert_rows(KeyFilter(small_keys, ["key"]).apply(lookup_df, ["key"]), [("a", 1)])
    assert KeyFilter(large_keys, ["key"]).apply(lookup_df, ["key"]) is lookup_df
