"""Tests for topic message and server log formats. All inputs, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from backbeat.plans.ingest.messages import repair_play_messages
from backbeat.plans.service import SKIP_V1
from backbeat.plans.workspace import filter_accepted
from backbeat.sources.plays import (
    DEVICES,
    MESSAGE_GENRES,
    PLAY_SCHEMA,
    decode_plays,
    encode_plays,
)
from backbeat.sources.served import SERVER_LOG_SCHEMA, parse_served_lines
from backbeat.sources.topic import (
    MESSAGE_SCHEMA,
    filter_after_offsets,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import add_file, arrow_table, assert_rows, at, frame, physical_plan

FIELDS = {
    "event_id": "e1",
    "user_id": "u_2",
    "track_id": "t_3",
    "genre": "jazz",
    "event_timestamp": "2024-06-01T10:00:10.250Z",
    "played_ms": 12000,
    "track_len_ms": 200000,
    "skipped": True,
    "device": "ios",
}


def payload(**overrides: object) -> str:
    return json.dumps(FIELDS | overrides, separators=(",", ":"), ensure_ascii=False)


PAYLOADS_BY_REASON = {
    None: [
        payload(),
        json.dumps(dict(reversed(FIELDS.items())), indent=2) + "\n",
        payload(event_id=None, genre=None, played_ms=None, skipped=None, device=None),
        payload(track_id="", played_ms=-(2**63), track_len_ms=2**63 - 1),
        payload(context={"genre": "polka", "track_id": 7}, marker=[1], corrupt="no"),
    ],
    "bad_json": [
        *[None, "", " ", "null", "7", '"text"', f"[{payload()}]"],
        *[
            payload()[:-1],
            payload() + "}",
            payload() + " x",
            payload() * 2,
            f"{payload()},{payload()}",
        ],
        *[
            payload().replace('"', "'"),
            payload(played_ms=float("nan")),
            payload().replace("12000", "012"),
        ],
    ],
    "bad_time": [
        payload(event_timestamp=timestamp, track_id=None)
        for timestamp in [
            *[None, 1717236010, "2024", "2024-06-01 10:00:10Z", "2024-06-01T10:00:10"],
            *[
                "2024-02-30T10:00:10Z",
                "2024-06-01T24:00:00Z",
                "2024-06-01T10:00:10.1234567890Z",
            ],
            *[
                "2024-06-01T10:00:10Z\n",
                "2024-06-01T10:00:10z",
                "2024-06-01T10:00:10+0200",
            ],
        ]
    ],
    "bad_track": [
        payload(track_id=value, skipped=1) for value in (None, 7, True, ["t_3"])
    ],
    "bad_type": [
        *[
            payload(played_ms=value, genre="polka")
            for value in ("7", 1.5, 7.0, 2**63, True, {})
        ],
        *[
            payload(event_id=7),
            payload(user_id=False),
            payload(skipped="true"),
            payload(skipped=0),
        ],
    ],
    "bad_genre": [
        payload(genre=value, device="tv")
        for value in ("Jazz", "jazz ", "", 3, ["jazz"])
    ],
    "bad_device": [payload(device=value) for value in ("IOS", "", False)],
}


def test_decode_reports_first_matching_rejection_reason(spark):
    expected = [
        (text, reason)
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for text in payloads
    ]
    assert_rows(
        decode_plays(frame(spark, expected, "payload string")).select(
            "payload", "reason"
        ),
        expected,
    )


def test_timestamps_are_converted_to_utc_and_truncated_to_microseconds(spark):
    expected_by_input = {
        "2024-06-01T10:00:10Z": "2024-06-01 10:00:10",
        "2024-06-01T00:00:00.999999999+05:30": "2024-05-31 18:30:00.999999",
        "1969-12-31T20:00:00.5-03:30": "1969-12-31 23:30:00.5",
    }
    messages = frame(
        spark,
        [(payload(event_timestamp=text),) for text in expected_by_input],
        "payload string",
    )
    assert_rows(
        decode_plays(messages).select("event_timestamp"),
        zip(map(at, expected_by_input.values())),
    )


def test_filtering_on_reason_does_not_reparse_json(spark, small_dir):
    messages = spark.read.parquet(f"{small_dir}/play_messages.parquet")
    assert (
        physical_plan(filter_accepted(decode_plays(messages))).count("from_json") == 1
    )


def test_timestamps_are_encoded_with_minimal_lossless_precision(spark):
    timestamps = [
        "2024-06-01T10:00:10Z",
        "2024-06-01T10:00:10.250Z",
        "1969-06-01T10:00:10.000001Z",
        None,
    ]
    cases = [
        {"event_timestamp": text, "user_id": 'é"\\\n/', "device": None}
        for text in timestamps
    ]
    plays = [
        (FIELDS | overrides | {"event_timestamp": text and at(text)}).values()
        for overrides, text in zip(cases, timestamps)
    ]
    assert_rows(
        encode_plays(frame(spark, plays, PLAY_SCHEMA)),
        [("t_3", payload(**overrides)) for overrides in cases],
    )


def optional(strategy: st.SearchStrategy) -> st.SearchStrategy:
    return st.none() | strategy


ANY_PLAY = st.tuples(
    optional(st.text()),
    optional(st.text()),
    st.text(),
    optional(st.sampled_from(MESSAGE_GENRES)),
    st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)),
    optional(st.integers(-(2**63), 2**63 - 1)),
    optional(st.integers(0, 10**6)),
    optional(st.booleans()),
    optional(st.sampled_from(DEVICES)),
)


@given(plays=st.lists(ANY_PLAY, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, plays):
    decoded_df = decode_plays(encode_plays(frame(spark, plays, PLAY_SCHEMA)))
    assert_rows(filter_accepted(decoded_df).select(*PLAY_SCHEMA.names), plays)


def test_repairs_only_recoverable_malformed_messages(spark, tmp_path, work_dir):
    event_time = at(FIELDS["event_timestamp"])
    epoch_ms = int(event_time.timestamp() * 1000)
    camel_case_payload = (
        payload(event_timestamp=epoch_ms)
        .replace("_id", "Id")
        .replace("_timestamp", "Timestamp")
    )
    repairable = {
        camel_case_payload.replace("_ms", "Ms").replace("_len", "Len"): "bad_time",
        json.dumps(
            {
                "about": {"event_timestamp": 10**12},
                **FIELDS,
                "event_timestamp": epoch_ms,
            }
        ): "bad_time",
        payload().replace("track_id", "trackId"): "bad_track",
        payload(played_ms="12000", skipped="true"): "bad_type",
        payload(event_timestamp=str(epoch_ms)): "bad_time",
        json.dumps({**FIELDS, "trackId": "t_other", "skipped": "true"}): "bad_type",
    }
    ignored = [
        payload(),
        payload(event_timestamp=epoch_ms // 1000),
        payload(played_ms="12 s"),
        "{",
        None,
    ]
    messages = [
        (0, offset, event_time, None, text)
        for offset, text in enumerate([*repairable, *ignored])
    ]
    add_file(tmp_path, "play_messages", arrow_table(messages, MESSAGE_SCHEMA))

    play = (FIELDS | {"event_timestamp": event_time}).values()
    expected = [
        (0, offset, *play, reason) for offset, reason in enumerate(repairable.values())
    ]
    assert_rows(repair_play_messages(spark, tmp_path, work_dir), expected)
    assert_rows(
        spark.read.parquet(f"{work_dir}/outbox/repaired/data/*"),
        [("t_3", payload())] * 6,
    )


def test_converts_between_kafka_records_and_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = frame(
        spark, [("t_é".encode(), b"{}", "plays", 4, 17, at("2024-06-01"))], schema
    )
    messages = from_kafka_records(records)
    assert messages.schema == MESSAGE_SCHEMA
    assert_rows(messages, [(4, 17, at("2024-06-01"), "t_é", "{}")])
    assert_rows(to_kafka_records(messages), [("t_é", "{}")])


def test_offsets_are_filtered_per_partition(spark):
    messages = frame(
        spark,
        [(0, 5), (0, 6), (1, 5), (2, 1)],
        "topic_partition int, topic_offset long",
    )
    assert_rows(filter_after_offsets(messages, {"0": 5, "1": 2**40}), [(0, 6), (2, 1)])


def log_line(
    ids: str = "request_id=r user_id=u track_id=t", score: str = "0.25", pairs: str = ""
) -> str:
    return f"12:00:00 INFO served : {ids} ts=1717027208 p_skip={score} features={{{pairs}}}"


def test_served_lines_are_parsed_into_typed_records(spark):
    lines = [
        log_line(pairs="is_weekend=true, user_id=u, tempo=1.2E2, genre=-1"),
        log_line(
            "request_id=a b user_id= track_id=null", "0,5", "sub_genre=4, tempo=null"
        ),
        "health check ok",
    ]
    parsed_df = parse_served_lines(
        frame(spark, enumerate(lines), SERVER_LOG_SCHEMA), SKIP_V1
    )
    columns = [
        "request_id",
        "user_id",
        "track_id",
        "p_skip",
        "genre",
        "tempo",
        "is_weekend",
        "reason",
    ]
    expected = [
        ("r", "u", "t", 0.25, -1, 120, True, None),
        ("a b", "", None, 0.5, None, None, None, None),
    ]
    assert_rows(parsed_df.select(*columns), expected)


def test_malformed_served_lines_get_rejection_reason(spark):
    invalid_pairs = [
        "genre=1.0",
        "genre=3000000000",
        "tempo=NaN",
        "tempo=1e99",
        "tempo=",
        "is_weekend=TRUE",
    ]
    incomplete_lines = [
        log_line()[:-1],
        log_line() + " ",
        log_line(score="high"),
        log_line("request_id=r"),
    ]
    incomplete_lines += [log_line(pairs="genre=1, tempo"), log_line(pairs="genre=1, ")]
    expected = [(log_line(pairs=pair), "bad_value") for pair in invalid_pairs]
    expected += [(line, "incomplete") for line in incomplete_lines]
    lines = frame(spark, expected, "line string").withColumn("line_id", lit(0))
    assert_rows(parse_served_lines(lines, SKIP_V1).select("line", "reason"), expected)
