"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic. Values are drawn from small pools, so ties, duplicates and nulls are
common. A third of the rows share one hot key, and timestamps fall on or just around window
and TTL boundaries.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql.types import BooleanType, FloatType

from backbeat.definitions import Field
from backbeat.functions.utc import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from backbeat.plans.service import SKIP_V1, TRACK_REALTIME
from backbeat.plans.workspace import INPUT_SCHEMAS
from backbeat.sources.plays import MESSAGE_GENRES, PLAY_SCHEMA
from tests.support import add_file, arrow_table, at

HISTORY_START = at("2024-05-10")
HISTORY_DAYS = 38
TOPIC_START = at("2024-06-16 22:00")


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.pick = random.Random(seed).choice

    def write(self, output_dir: Path) -> None:
        plays = self.with_copies([self.play(f"e{n}") for n in range(900)])
        inputs = {
            "plays": plays,
            "play_messages": [self.message(offset) for offset in range(260)],
            "feature_pushes": [self.push(push_id) for push_id in range(150)],
            "predict_requests": self.with_copies([self.request() for _ in range(150)]),
            "served_features": self.with_copies(
                [self.served(self.pick(plays)) for _ in range(400)]
            ),
            "server_log": [(line_id, self.log_line()) for line_id in range(120)],
        }
        for name, rows in inputs.items():
            add_file(output_dir, name, arrow_table(rows, INPUT_SCHEMAS[name]))
        for view in SKIP_V1.stored_views:
            n_rows = 400 if view is TRACK_REALTIME else 130
            row_keys = [
                (self.key(view.keys[0][0]), self.or_null(self.time()))
                for _ in range(n_rows)
            ]
            rows = [
                (*row_key, *map(self.value, view.features))
                for row_key in self.with_copies(row_keys)
            ]
            add_file(
                output_dir,
                f"offline_{view.name}",
                arrow_table(self.with_copies(rows), view.schema),
            )

    def or_null(self, value: object, one_in: int = 12) -> object:
        return value if self.pick(range(one_in)) else None

    def with_copies(self, rows: list) -> list:
        return rows + [self.pick(rows) for _ in range(len(rows) // 3)]

    def key(self, kind: str) -> str | None:
        hot_key = f"{kind}_0"
        other_keys = [
            f"{kind}_1",
            f"{kind}_2",
            f"{kind}_1 ",
            f"{kind}_é♪",
            f'{kind}_"\\\n',
            "",
        ]
        return self.pick([hot_key] * 4 + other_keys + [f"{kind}_\U0001d11e", None])

    def time(self) -> datetime:
        day = HISTORY_START + self.pick(range(HISTORY_DAYS)) * DAY
        return day + self.pick([0, 0, 0, 1, 2, 23]) * HOUR + self.nudge()

    def topic_time(self) -> datetime:
        return (
            TOPIC_START
            + self.pick([0, 1, 30, 60, 61, 120, 150, 179]) * MINUTE
            + self.nudge()
        )

    def nudge(self) -> timedelta:
        return self.pick(
            [timedelta()] * 4
            + [MICROSECOND, -MICROSECOND, 30 * SECOND, SECOND / 4, -MINUTE]
        )

    def value(self, field: Field) -> object:
        values_by_type = {
            BooleanType(): [True, False],
            FloatType(): [0.0, 0.5, 0.5, 75.25],
        }
        return self.or_null(
            self.pick(values_by_type.get(field.dtype, [0, 1, 1, 7])), one_in=4
        )

    def play(self, event_id: str) -> tuple:
        return (
            event_id,
            self.key("u"),
            self.key("t"),
            self.pick(["jazz", "pop", "rock", "Jazz", "", "電子", None]),
            self.or_null(self.time()),
            self.pick([-1, 0, 1_000, 200_000, 200_001, 2**32, None, None]),
            self.pick([200_000, 200_000, 0, None]),
            self.pick([True, False, None]),
            self.pick(["ios", "android", "IOS", None]),
        )

    def message(self, offset: int) -> tuple:
        fields = dict(
            zip(PLAY_SCHEMA.names, self.play(f"e{self.pick(range(880, 1000))}"))
        )
        tz = timezone(self.pick([0, 0, 330, -420]) * MINUTE)
        event_time = self.pick([self.topic_time()] * 8 + [self.time()]).astimezone(tz)
        fields |= {
            "event_timestamp": event_time.isoformat().replace("+00:00", "Z"),
            "genre": self.pick(MESSAGE_GENRES),
            "device": "ios",
        }
        corrupt_field = self.pick(
            [*PLAY_SCHEMA.names, "event_id", "extra"] + ["other"] * 12
        )
        fields[corrupt_field] = self.pick(
            [None, None, 7, 1.5, "7", True, [], {"track_id": "t_9"}, 2**63]
        )
        payload = json.dumps(fields)
        payload = self.pick(
            [payload] * 30
            + [payload[:-1], payload * 2, f"[{payload}]", "null", "", None]
        )
        return (
            self.pick(range(3)),
            offset,
            self.topic_time() + 2 * MINUTE,
            "key",
            payload,
        )

    def push(self, push_id: int) -> tuple:
        event_time = self.or_null(
            self.pick([self.topic_time(), self.topic_time(), self.time()])
        )
        return (
            self.key("t"),
            event_time,
            *map(self.value, TRACK_REALTIME.features),
            push_id,
        )

    def request(self) -> tuple:
        request_time = self.pick(
            [
                self.time(),
                self.topic_time(),
                at("2024-06-16") + self.pick(range(4)) * DAY,
            ]
        )
        user_id, track_id = (
            self.pick([self.key(k)] * 6 + [f"{k}_{k}_1", f"{k}_{k}_8", f"{k}_9"])
            for k in "ut"
        )
        return (
            self.or_null(f"r{self.pick(range(60))}"),
            user_id,
            track_id,
            int(request_time.timestamp()),
        )

    def served(self, play: tuple) -> tuple:
        _, user_id, track_id, _, event_time, *_ = play
        epoch_seconds = int((event_time or self.time()).timestamp()) - self.pick(
            [-1, 0, 0, 1, 599, 600, 601]
        )
        features = {field.name: self.value(field) for field in SKIP_V1.features}
        score = self.pick([0.0, 0.25, 0.5, 0.5001, 0.9, 1.0])
        return (
            self.or_null("r1"),
            user_id or "u_9",
            track_id or "t_9",
            epoch_seconds,
            score,
            features,
        )

    def log_line(self) -> str:
        features = {
            field.name: json.dumps(self.value(field)) for field in SKIP_V1.features
        }
        corrupt_field = self.pick([*features, "user_id"] + ["other"] * 12)
        features[corrupt_field] = self.pick(["1.5E3", "fast", "", "TRUE", "-3"])
        del features[self.pick(list(features))]
        record = (
            f"INFO served : request_id={self.pick(['r1', '', 'null', 'smoke test ♪'])}"
            f" user_id={self.key('u') or 'null'} track_id={self.key('t') or ''}"
            f" ts={self.pick(['1717027208', '1717027208', '-5', '17.5'])}"
            f" p_skip={self.pick(['0.3768', '0,3768', '1', 'NaN'])}"
            f" features={{{', '.join(f'{name}={text}' for name, text in features.items())}}}"
        )
        return self.pick(
            [record] * 8 + [record[:-1], record + " ", record[:50], "health check", ""]
        )
