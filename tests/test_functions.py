"""Tests for column expressions and feature definitions."""

import hashlib
import math
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_seconds
from pyspark.sql.types import LongType, StructType

from backbeat import FeatureService, Field, SchemaError
from backbeat.functions import utc
from backbeat.functions.encoding import (
    encode_category,
    feature_vector,
    hash_feature,
    margin_log_loss,
)
from backbeat.functions.logic import all_failed_rules, first_failed_rule
from backbeat.operators.frames import summarise, summarise_elements
from backbeat.plans.service import SKIP_V1, USER_STATS
from backbeat.schema import check_columns
from tests.support import assert_rows, at, frame


def test_calendar_functions_ignore_session_time_zone(spark):
    # Boundaries around the Unix epoch, a weekend, and the session time zone's DST gap.
    boundaries = [
        "1969-12-31 23:59:59",
        "2024-06-14 23:59:59",
        "2024-06-16 23:59:59",
        "2024-03-10 05:29:59",
    ]
    epochs = [
        int(at(boundary).timestamp()) + offset
        for boundary in boundaries
        for offset in (0, 1)
    ]
    epoch_col = col("epoch")
    timestamp_col = timestamp_seconds("epoch")
    epoch_exprs = [utc.hour_of_day(epoch_col), utc.is_weekend(epoch_col)]
    timestamp_exprs = [
        utc.utc_date(timestamp_col),
        utc.period_end(timestamp_col, utc.HOUR),
    ]
    result = frame(spark, zip(epochs), "epoch long").select(
        epoch_col, *epoch_exprs, *timestamp_exprs
    )

    def make_expected_row(epoch: int) -> tuple:
        timestamp = datetime.fromtimestamp(epoch, UTC)
        hour_end = timestamp.replace(minute=0, second=0) + utc.HOUR
        return (
            epoch,
            timestamp.hour,
            timestamp.weekday() >= 5,
            timestamp.date(),
            hour_end,
        )

    assert_rows(result, map(make_expected_row, epochs))


def test_encode_category_requires_exact_match(spark):
    expected = [("jazz", 3), ("", 0), ("Jazz", 9), ("jazz ", 9), (None, 9)]
    tags = frame(spark, expected, "tag string")
    assert_rows(
        tags.select("tag", encode_category(col("tag"), {"jazz": 3, "": 0}, default=9)),
        expected,
    )


def test_hashed_features_can_be_recomputed_outside_spark(spark):
    ids = [f"t_{i}" for i in range(1500)] + ["", "t_é♪"]
    expected = [
        (text, 60 + int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 120)
        for text in ids
    ]
    df = frame(spark, expected, "id string")
    assert_rows(df.select("id", hash_feature(col("id"), 60, 120)), expected)
    assert {value for _, value in expected} == set(range(60, 180))


def test_feature_vector_preserves_order_and_encodes_nulls_and_booleans(spark):
    df = frame(
        spark, [(2**24 + 1, None, True)], "plays long, rate float, weekend boolean"
    )
    columns = ["weekend", "rate", "plays"]
    zero_filled = feature_vector(df.schema, columns)
    unfilled = feature_vector(df.schema, columns, fill=None)
    assert tuple(df.select(zero_filled, unfilled).first()) == (
        [1, 0, 2**24],
        [1, None, 2**24],
    )


def test_feature_vector_rejects_unsupported_types_and_missing_columns(spark):
    with pytest.raises(SchemaError, match=r"tag \(string\), tempo \(absent\)"):
        feature_vector(
            StructType.fromDDL("plays long, tag string"), ["plays", "tag", "tempo"]
        )


def test_log_loss_is_finite_for_large_margins(spark):
    expected = [(0.0, True, math.log(2)), (800.0, False, 800.0), (800.0, True, 0.0)]
    df = frame(spark, expected, "margin double, label boolean")
    assert_rows(df.select("*", margin_log_loss(col("margin"), col("label"))), expected)


def test_null_fails_validation_rules(spark):
    expected = [
        (2, None, []),
        (1, "even", ["even"]),
        (None, "positive", ["positive", "even"]),
    ]
    rules = {"positive": col("n") > 0, "even": col("n") % 2 == 0}
    assert_rows(
        frame(spark, expected, "n int").select(
            "n", first_failed_rule(rules), all_failed_rules(rules)
        ),
        expected,
    )


def test_schema_error_lists_all_mismatched_columns(spark):
    actual_schema = StructType.fromDDL(
        "mood string, user_plays_7d int, user_skip_rate_7d float, event_timestamp timestamp, user_id string"
    )
    message = r"missing user_avg_play_ms; unexpected mood; mistyped user_plays_7d \(int, not bigint\)"
    with pytest.raises(SchemaError, match=message):
        check_columns(actual_schema, USER_STATS.schema, "rows")


def test_service_feature_order_matches_deployed_model():
    assert SKIP_V1.feature_names == [
        "user_skip_rate_7d",
        "user_plays_7d",
        "user_avg_play_ms",
        "track_lifetime_plays",
        "track_lifetime_skip_rate",
        "genre",
        "tempo",
        "track_plays_last_1h",
        "track_skips_last_1h",
        "hour_of_day",
        "is_weekend",
    ]


def test_rejects_invalid_feature_definitions():
    with pytest.raises(ValueError, match="positive TTL"):
        replace(USER_STATS, ttl=-utc.DAY)
    with pytest.raises(ValueError, match=r"twice: \['user_id'\]"):
        replace(USER_STATS, features=(Field("user_id", LongType()),))
    with pytest.raises(ValueError, match="user_plays_7d"):
        FeatureService("twice", (USER_STATS, USER_STATS))


def test_summaries_include_all_rows_for_empty_input(spark):
    empty_df = frame(spark, [], "a int, b int")
    row_specs = [{"name": lit(name), "top": F.max(name)} for name in "ab"]
    element_summary = summarise_elements(
        empty_df, array("a", "b"), ["a", "b"], {"top": F.max("value")}
    )
    for summary in (summarise(empty_df, row_specs), element_summary):
        assert_rows(summary, [("a", None), ("b", None)])
