"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "salt",
    "salts",
    "found",
    "at",
    "key",
    "n",
    "count",
    "draw",
    "bucket",
    "words",
    "a.b",
]


class TextGenerator(random.Random):
    """Generate text from random words, so that documents overlap only where a test intends them to."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices("bcdeéhnoßrz", k=self.randint(3, 12)))
            for _ in range(3000)
        ]

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, k=count)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        edit_positions = set(self.sample(range(len(words)), n_edits))
        return [
            self.choice(self.vocabulary) if i in edit_positions else word
            for i, word in enumerate(words)
        ]

    def odd_rows(self) -> list[tuple]:
        """Return edge-case rows: null, empty, blank and very long texts, a duplicate, and null or extreme IDs."""
        duplicate_row = 9005, self.text(70)
        return [
            (9000, None),
            (9001, ""),
            (9002, " \t\r\n"),
            (9003, "𝔘" * 50_000),
            (9004, self.text(90_000)),
            duplicate_row,
            duplicate_row,
            (None, self.text(70)),
            (None, None),
            (-(2**63), self.text(3)),
            (2**63 - 1, "one word\x00"),
        ]


def documents(spark: SparkSession, rows: Iterable[tuple], more: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any columns declared in ``more``, and ``CONFLICTING_COLUMNS``."""
    docs = frame(spark, rows, f"doc_id long, text string{more and ', '}{more}")
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_kept(result: DataFrame) -> None:
    rows = (
        result.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS])
        .toArrow()
        .to_pylist()
    )
    assert rows and all(list(row.values()) == CONFLICTING_COLUMNS for row in rows)


def words_of(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^ \t-\r]+", lowercased)


def read_reference_sql(name: str) -> str:
    return files("backbeat.llm").joinpath(f"{name}.sql").read_text()
