"""Data profiling: column statistics, candidate keys and lossy casts."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    sequence,
    when,
)

from plumbline.functions.casts import text_array
from plumbline.functions.columns import alias_columns, pack_struct, quote_names, total
from plumbline.functions.text import is_blank
from plumbline.operators.rows import inline_rows, fill_missing_labels
from plumbline.operators.skew import aggregate_by_key

# Approximate limit on the values one task aggregates in memory, across all candidate keys.
VALUES_PER_TASK = 500_000


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return null, distinct and blank counts, top value frequency and maximum length per column.

    All statistics come from a single value-count aggregation, so the table is scanned once and
    frequent values are aggregated before the shuffle. Counts are exact.
    """
    unpivoted = posexplode(text_array(quote_names(rows.columns))).alias("_at", "_value")
    value_counts = rows.select(unpivoted).groupBy("_at", "_value").count()
    is_not_null = isnotnull("_value")
    count = col("count")
    summary = value_counts.groupBy("_at").agg(
        F.sum(count).alias("row_count"),
        total(when(~is_not_null, count)).alias("null_count"),
        F.count("_value").alias("distinct_count"),
        F.max(when(is_not_null, count)).alias("top_value_rows"),
        total(when(is_blank("_value"), count)).alias("blank_count"),
        F.max(length("_value")).alias("max_length"),
    )
    labels = [
        {"_at": i, "column_name": name, "_is_text": sql_type == "string"}
        for i, (name, sql_type) in enumerate(rows.dtypes)
    ]
    count_cols = [
        "row_count",
        "null_count",
        "distinct_count",
        "top_value_rows",
        "blank_count",
    ]
    string_metrics = {
        name: when(col("_is_text"), col(name)) for name in ("blank_count", "max_length")
    }
    return (
        fill_missing_labels(summary, labels, count_cols)
        .withColumns(string_metrics)
        .drop("_at", "_is_text")
    )


def profile_candidate_keys(
    rows: DataFrame, base_cols: Sequence[str], optional_cols: Sequence[str]
) -> DataFrame:
    """Measure the uniqueness of `base_cols` plus each subset of `optional_cols` over distinct rows.

    Returns one row per candidate key, identified by `key_columns`. Nulls compare equal. Every
    candidate contains `base_cols`, so a single shuffle on them both deduplicates the rows and
    counts every candidate's values. Each row produces one value per candidate, and the partition
    count scales with the total number of values.
    """
    subsets = [
        subset
        for size in range(len(optional_cols) + 1)
        for subset in combinations(optional_cols, size)
    ]
    subset_indices = {
        name: [i for i, subset in enumerate(subsets) if name in subset]
        for name in optional_cols
    }
    masked_cols = {
        name: when(col("_at").isin(subset_indices[name]), col(name))
        for name in optional_cols
    }
    min_partitions = math.ceil(rows.count() * len(subsets) / VALUES_PER_TASK)
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        non_key_struct = pack_struct(df.drop(*base_cols, *optional_cols).columns)
        return (
            df.select(*base_cols, *optional_cols, non_key_struct)
            .distinct()
            .select(*base_cols, *optional_cols)
        )

    def count_values(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_at", explode(sequence(lit(0), lit(len(subsets) - 1))))
            .groupBy("_at", *base_cols, *alias_columns(masked_cols))
            .count()
        )

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        return count_values(deduplicate(df))

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        return count_values(deduplicate(df).repartition(num_partitions))

    summary = (
        aggregate_by_key(
            rows,
            base_cols,
            aggregate_regular_keys,
            aggregate_hot_keys,
            partitions=num_partitions,
        )
        .groupBy("_at")
        .agg(
            F.count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
            F.sum(col("count") - 1).alias("surplus_rows"),
        )
    )
    labels = [
        {"_at": i, "key_columns": ",".join([*base_cols, *subset])}
        for i, subset in enumerate(subsets)
    ]
    all_candidates = fill_missing_labels(
        summary, labels, ["distinct_keys", "repeated_keys", "surplus_rows"]
    )
    return all_candidates.drop("_at").withColumn("is_unique", col("surplus_rows") == 0)


def count_cast_losses(
    rows: DataFrame, loss_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count each string column's non-null values and those that meet its loss condition.

    Columns with no non-null values are omitted.
    """
    unpivoted = inline_rows(
        {
            "column_name": name,
            "_filled": isnotnull(name),
            "_lost": when(is_lost, col(name)),
        }
        for name, is_lost in loss_conditions.items()
    )
    value_counts = (
        rows.select(unpivoted).filter("_filled").groupBy("column_name", "_lost").count()
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("filled_values"),
        total(when(isnotnull("_lost"), col("count"))).alias("lost_values"),
        F.count("_lost").alias("distinct_lost"),
        F.max(length("_lost")).alias("longest_lost"),
    )
