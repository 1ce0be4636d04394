"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size",
    "key",
    "rank",
    "draw",
    "mix",
    "place",
    "digest",
    "block",
    "leaks",
    "label",
    "before",
    "a.b",
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "?!", "x", "Été 中文 \U0001f600\x00 end")

_SYLLABLES = ("ka", "lo", "mi", "ten", "ra", "su", "vel", "do", "ni", "én", "bar", "o")


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def edited(rng: random.Random, original: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    result = list(original)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        result[position : position + num_removed] = words(rng, num_added)
    return result


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by the DataFrame's first column."""
    table = df.toArrow()
    return table.sort_by(table.column_names[0])[column].to_pylist()
