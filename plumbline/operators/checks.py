"""Data quality checks for keys, referential integrity and join cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from plumbline.functions.columns import any_null, alias_columns, total
from plumbline.operators.rows import count_by_key


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their `row_count`. Nulls are treated as equal."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in which any key column is null."""
    return df.filter(any_null(keys))


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys with no parent and their `orphan_rows` counts. Null keys are ignored."""
    key_not_null = ~any_null(keys)
    inputs = {
        "orphan_rows": children.filter(key_not_null),
        "_parents": parents.filter(key_not_null),
    }
    return count_by_key(inputs, keys).filter(col("_parents") == 0).drop("_parents")


def measure_join_fanout(
    left_df: DataFrame, right_dfs: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Measure unmatched rows and fan-out for joining `left_df` to each of `right_dfs` on `keys`.

    Returns one row per `join_name`. Metrics are derived from per-key row counts without running
    the join, so an exploding join is as cheap to measure as any other. Null keys never match.
    """
    non_null_dfs = {
        name: right_df.filter(~any_null(keys)) for name, right_df in right_dfs.items()
    }
    key_counts = count_by_key({"_left": left_df, **non_null_dfs}, keys).filter(
        col("_left") > 0
    )
    left_count = col("_left")
    join_metrics = [
        {
            "join_name": lit(name),
            "left_rows": total(left_count),
            "unmatched_rows": total(when(col(name) == 0, left_count)),
            "multiplied_rows": total(when(col(name) > 1, left_count)),
            "joined_rows": total(left_count * col(name)),
            "max_matches": coalesce(F.max(name), lit(0)),
        }
        for name in right_dfs
    ]
    metrics_array = array(
        *[struct(*alias_columns(metrics)) for metrics in join_metrics]
    )
    return key_counts.agg(metrics_array.alias("joins")).select(inline("joins"))
