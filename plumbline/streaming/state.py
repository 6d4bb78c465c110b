"""Helpers for maintaining state across micro-batches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from plumbline.functions.dates import time_bucket
from plumbline.operators.merge import find_new_rows
from plumbline.sources.warehouse import KeyedTable, LogTable


def append_unseen(table: LogTable, batch: DataFrame, load_id: str) -> None:
    """Append the distinct rows of `batch` that are not already in the table.

    Deduplicating against the table itself avoids unbounded streaming state. Only the partitions
    that the batch maps to are read.
    """
    if not table.has_load(load_id):
        table.append(find_new_rows(table.read(touched_by=batch), batch), load_id)


def add_to_totals(table: KeyedTable, increments: DataFrame, load_id: str) -> None:
    """Add `increments` to the table's running totals. All non-key columns must be sums."""
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema if name not in table.keys
    ]
    combined_df = increments.unionByName(table.read(touched_by=increments))
    table.upsert(combined_df.groupBy(*table.keys).agg(*sum_exprs), load_id)


def extend_sessions(
    sessions_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge new events into the existing sessions and return the updated sessions.

    Session columns are the keys, start time, end time and row count, in that order. A session ends
    after inactivity longer than `gap`. Events are pre-aggregated into time buckets of length `gap`,
    which can't contain a session boundary, so the number of rows sorted per key is bounded by the
    time range, even for hot keys.
    """
    start_col, end_col, count_col = sessions_df.columns[len(keys) :]
    partial_sessions_df = (
        events_df.groupBy(*keys, time_bucket(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias(start_col),
            F.max(time_col).alias(end_col),
            count("*").alias(count_col),
        )
        .drop("_slot")
    )
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.unionByName(sessions_df)
        .withColumn("_after_pause", col(start_col) - max_previous_end > lit(gap))
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.sum(count_col).alias(count_col),
        )
        .drop("_session")
    )
