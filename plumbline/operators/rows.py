"""Helpers to union, label, count and replicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from plumbline.functions.columns import alias_columns, pack_struct, quote_names
from plumbline.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, with a leading `label_col` holding each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def distinct_wide(df: DataFrame) -> DataFrame:
    """Deduplicate a table with dozens of columns, like `df.distinct()`; see `pack_struct`."""
    return df.select(pack_struct(df.columns).alias("_row")).distinct().select("_row.*")


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator for `select` that emits `rows` of expressions or literals per input row."""
    structs = [
        struct(*alias_columns({name: lit(value) for name, value in row.items()}))
        for row in rows
    ]
    return inline(array(*structs))


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals that can be read without starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def fill_missing_labels(
    summary_df: DataFrame,
    labels: Sequence[Mapping[str, object]],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one row per label. Missing labels get 0 in `count_cols` and null in other columns."""
    labels_df = constant_rows(summary_df.sparkSession, labels)
    join_keys = [name for name in labels[0] if name in summary_df.columns]
    return labels_df.join(summary_df, join_keys, "left").fillna(
        0, subset=list(count_cols)
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in `copies`, treating nulls as equal."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def count_by_key(dfs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key in any input, with a row count column named after each input.

    Null keys are treated as equal. This replaces a full outer join of the inputs with a single
    shuffle, before which duplicate keys are pre-aggregated.
    """
    combined_df = union_all(
        df.selectExpr(*quote_names(keys), f"{index} AS _frame")
        for index, df in enumerate(dfs.values())
    )
    count_aggs = {
        name: count_if(col("_frame") == index) for index, name in enumerate(dfs)
    }
    return combined_df.groupBy(*keys).agg(*alias_columns(count_aggs))


def repeat_rows(df: DataFrame, count_col: str, *, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are split into chunks of size `max(chunk, sqrt(count))`, which are distributed
    across the cluster before being exploded. The partition count is explicit because Spark would
    otherwise coalesce these few small rows into one task.
    """
    last_index = col(count_col) - 1
    chunk_size = greatest(lit(chunk), floor(sqrt(count_col)))
    chunks_df = df.filter(last_index >= 0).withColumn(
        "_first", explode(sequence(lit(0), last_index, chunk_size))
    )
    copy_indices = sequence("_first", least(col("_first") + chunk_size - 1, last_index))
    return (
        chunks_df.repartition(shuffle_partitions(df.sparkSession), *chunks_df.columns)
        .withColumn("_copy", explode(copy_indices))
        .drop(count_col, "_first", "_copy")
    )
