"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

SYLLABLES = "ba be do fi ga he ju ka lo mi ne po ré sa tu vö wi zy".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r",
    "\x00",
    "é",
    "🍕🍕",
    "a b",
    "日本語のテキスト",
]


def prose(chance: random.Random, words: int) -> str:
    """Generate random words of one to four syllables, so short words recur and long ones are rare."""
    return " ".join(
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(words)
    )


def reworded(chance: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = prose(chance, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with the given number of partitions."""
    return table(spark, "doc_id bigint, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in (*names, "odd.name"))
    )


def to_arrow_strings(texts: Iterable[str | None]) -> pa.Array:
    """Convert the texts to an Arrow string array."""
    return pa.array(list(texts), pa.string())
