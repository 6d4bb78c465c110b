"""Partition a join into tiles of bounded size to spread skewed groups across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from plumbline.session import shuffle_partitions

# Smaller groups are not worth splitting.
MIN_ROWS_PER_TASK = 64


def task_row_limit(materialized_df: DataFrame, max_rows: int) -> int:
    """Return a group's row limit per task: the average partition size, capped at `max_rows`."""
    rows_per_partition = materialized_df.count() // shuffle_partitions(
        materialized_df.sparkSession
    )
    return min(max(rows_per_partition, MIN_ROWS_PER_TASK), max_rows)


def partition_into_tiles(df: DataFrame, tile_hash: Column, *columns: str) -> DataFrame:
    """Return `task`, `is_left`, `is_right` and `columns`, partitioned and sorted by `task`.

    `df` must contain `region`, the flags `is_left` and `is_right`, and the tile counts for each
    side of the region, `left_tiles` and `right_tiles` (null means 1). `tile_hash` assigns each row
    to a tile. Every left/right pair of rows within a region appears in exactly one task.
    """
    n_rows = col("left_tiles")
    n_cols = col("right_tiles")
    df = df.fillna({"left_tiles": 1, "right_tiles": 1}).filter(n_rows * n_cols > 0)
    assigned_df = df.withColumns(
        {"row_start": pmod(tile_hash, n_rows) * n_cols, "col": pmod(tile_hash, n_cols)}
    )
    row_start = col("row_start")
    is_left = col("is_left")
    is_right = col("is_right")
    cells = array_union(
        when(is_left, sequence(row_start, row_start + n_cols - 1)).otherwise(array()),
        when(is_right, sequence("col", n_rows * n_cols - 1, n_cols)).otherwise(array()),
    )
    tasks_df = assigned_df.withColumn("cell", explode(cells)).select(
        xxhash64("region", "cell").alias("task"),
        (is_left & (col("cell") - row_start).between(0, n_cols - 1)).alias("is_left"),
        (is_right & (col("cell") % n_cols == col("col"))).alias("is_right"),
        *columns,
    )
    return tasks_df.repartition("task").sortWithinPartitions("task")
