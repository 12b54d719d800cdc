"""Test helpers for building synthetic documents from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu zé".split()


class TextGenerator:
    """Seeded generator of synthetic text."""

    def __init__(self, seed: int = 0, syllables: list[str] = SYLLABLES):
        self.random = random.Random(seed)
        self.syllables = syllables

    def words(self, count: int) -> list[str]:
        rng = self.random
        return [
            "".join(rng.choices(self.syllables, k=rng.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for i in self.random.sample(range(len(words)), num_edits):
            words[i] = self.words(1)[0] + "x"
        return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and one whose name needs quoting, each holding its own name."""
    return df.select("*", *(lit(name).alias(name) for name in ("a.b c", *names)))


def assert_extra_columns_preserved(rows: list, *names: str) -> None:
    assert rows and all(row[name] == name for row in rows for name in ("a.b c", *names))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
