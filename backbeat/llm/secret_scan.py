"""Detect credentials in text using a keyword prefilter, regexes anchored at each hit, and checksum validation."""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from backbeat.llm.arrays import text_slices

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The prefilter ignores case and maps every hex digit to 0, so that runs of digits can be used as keywords.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code
    for code in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` that ``is_valid`` accepts must begin with one of the ASCII ``keywords``.
    Keyword matching is case-insensitive and treats all hex digits as equal.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def has_crc32(match: re.Match) -> bool:
    """Return whether the ``checksum`` group is the base62-encoded CRC-32 of the ``body`` group."""
    checksum = sum(
        _BASE62.index(digit) * 62**power
        for power, digit in enumerate(match["checksum"][::-1])
    )
    return checksum == zlib.crc32(match["body"].encode())


def has_luhn_digit(match: re.Match) -> bool:
    """Return whether the matched digits pass the Luhn check used for card numbers."""
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
    # The published prefixes of GitHub and npm tokens, which use the same checksum format.
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})(?![0-9A-Za-z])",
        has_crc32,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<![\w.])[2-6]\d{3}(\d{11,12}|( \d{4}){3}|(-\d{4}){3})\b",
        has_luhn_digit,
    ),
)


class SecretScanner:
    """Secret scanner that prefilters text with a single Aho-Corasick automaton over all rule keywords."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalise_text(keyword)].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def scan(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``(kind, start, end)`` for each secret, sorted by start offset and then by rule order."""
        hits = self._automaton.iter(_normalise_text(text))
        candidates = sorted(
            (last + 1 - length, rule_id)
            for last, (length, rule_ids) in hits
            for rule_id in rule_ids
        )
        resume_at = [0] * len(self._rules)
        for start, rule_id in candidates:
            if start >= resume_at[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                resume_at[rule_id] = match.end()
                if self._rules[rule_id].is_valid(match):
                    yield self._rules[rule_id].kind, start, match.end()


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing the ``(kind, start, end)`` of each secret in the row's text.

    Offsets are in code points, and the end is exclusive. Matches of the same kind are leftmost and
    non-overlapping; different kinds may overlap. Matches that fail validation are dropped. A null or empty
    text yields an empty list. Each row is scanned in full and independently, regardless of id, with no shuffle.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            for rows in text_slices(texts):
                findings = [
                    list(scanner.scan(text or "")) for text in texts[rows].to_pylist()
                ]
                yield pa.array(findings, pa.list_(span_type))

    return docs.withColumn("secrets", scan("text"))


def _normalise_text(text: str) -> str:
    """Normalise text for the prefilter, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )
