"""Fuzzy matching of strings within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join rows whose strings differ by at most one code point insertion, deletion or substitution.

    The inputs must not share any column names. Adds `edit_distance`, which is 0 or 1.

    Each string is expanded into all patterns with one wildcard, either replacing a character or
    inserted between two. Strings share a pattern if and only if they are within one edit, so
    joining on patterns yields only true matches and avoids all-pairs comparison. That join shuffles
    only hashes; a final Levenshtein check filters out hash collisions.
    """
    return (
        _pattern_hashes(left, left_col, "_left")
        .join(_pattern_hashes(right, right_col, "_right"), "_pattern")
        .select("_left", "_right")
        .distinct()
        .join(left, col("_left") == xxhash64(left_col))
        .join(right, col("_right") == xxhash64(right_col))
        .drop("_left", "_right")
        .withColumn("edit_distance", levenshtein(left_col, right_col, 1))
        .filter(col("edit_distance") >= 0)
    )


def _pattern_hashes(df: DataFrame, text_col: str, hash_col: str) -> DataFrame:
    """Return each distinct string's hash paired with the hash of each of its wildcard patterns."""
    offset = col("_at")
    prefix = substr(text_col, lit(1), offset)
    patterns = [
        xxhash64(offset, prefix, substr(text_col, offset + 1 + num_replaced))
        for num_replaced in (0, 1)
    ]
    return (
        df.select(text_col)
        .distinct()
        .withColumn(hash_col, xxhash64(text_col))
        .withColumn("_at", explode(sequence(lit(0), length(text_col))))
        .select(hash_col, explode(array(*patterns)).alias("_pattern"))
    )
