"""Deduplication, top-N selection per key and duplicate reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    dense_rank,
    desc_nulls_last,
    lit,
    row_number,
    struct,
)

from plumbline.operators.rows import count_row_occurrences, repeat_rows
from plumbline.operators.skew import detect_hot_keys


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Null keys compare equal. Ties are broken by the non-key columns, ascending with nulls first, so
    the result doesn't depend on input order. For limits up to 1,000, Spark also applies the limit
    before the shuffle, so a hot key shuffles at most `limit` rows per input partition.
    """
    tiebreakers = [name for name in df.columns if name not in keys]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(order_by, *tiebreakers))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def top_n_distinct_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, limit: int, rank_col: str
) -> DataFrame:
    """Return `top_n_per_key` of the distinct rows, without a full shuffle to deduplicate them.

    The limit is applied first, which retains all duplicates of each key's top rows. Only hot keys
    can have very many of those, so only their rows are deduplicated beforehand.
    """
    if (is_hot_key := detect_hot_keys(df, keys)) is not None:
        df = df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())
    tiebreakers = [name for name in df.columns if name not in keys]
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(order_by, *tiebreakers))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit).distinct()


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], time_col: str, *, latest: bool
) -> DataFrame:
    """Return the latest or earliest row per key, unchanged. Null timestamps count as oldest."""
    order_by = desc_nulls_last(time_col) if latest else asc_nulls_first(time_col)
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def surplus_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows except the one that sorts first for each key, including exact duplicates.

    Rows are counted instead of ranked, so no key has to be processed by a single task.
    """
    row_counts = count_row_occurrences(df)
    first_per_key = row_counts.groupBy(*keys).agg(
        F.min(struct(*row_counts.columns)).alias("_row")
    )
    duplicate_counts = (
        row_counts.unionByName(
            first_per_key.select("_row.*").withColumn("copies", lit(-1))
        )
        .groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(duplicate_counts, "copies")
