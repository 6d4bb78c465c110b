"""Skew-aware window operations and joins over each key's rows in time order.

A non-hot key uses a single window. A hot key is split into one-minute blocks that are processed
independently; a second window over one summary row per block computes each block's carry-over.
Both window sizes are bounded by the time range they cover rather than by the size of the table.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from plumbline.functions.columns import any_null, alias_columns
from plumbline.functions.dates import time_bucket
from plumbline.operators.skew import detect_hot_keys, join_many_to_many

BLOCK_DURATION = timedelta(minutes=1)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class WindowScan(NamedTuple):
    """A window calculation that can be evaluated block by block.

    Attributes:
        within: Computes a row's local result, given the window over its block.
        summary: Builds the per-block aggregate, given the time column.
        inherited: Computes a block's carry-over, given the summaries and the window over them.
        combine: Merges the local result and the carry-over into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag_scan(value: Column) -> WindowScan:
    """Build a scan for the previous row's `value`. Nullable values must be wrapped in a struct."""
    return WindowScan(
        within=lag(value).over,
        summary=lambda timestamp: max_by(value, timestamp),
        inherited=lambda summary, window: lag(summary).over(window),
    )


def lead_scan(value: Column) -> WindowScan:
    """Build a scan for the next row's `value`. Nullable values must be wrapped in a struct."""
    return WindowScan(
        within=lead(value).over,
        summary=lambda timestamp: min_by(value, timestamp),
        inherited=lambda summary, window: lead(summary).over(window),
    )


def forward_fill_scan(value: Column) -> WindowScan:
    """Build a scan for the latest non-null `value` up to and including the current row."""
    return WindowScan(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*CUMULATIVE_FRAME)
        ),
        summary=lambda timestamp: max_by(value, when(value.isNotNull(), timestamp)),
        inherited=lambda summary, window: last(summary, True).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
    )


def position() -> WindowScan:
    """Build a scan for the 1-based row number within each key."""
    return WindowScan(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=count,
        inherited=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*PRECEDING_FRAME)
        ),
        combine=lambda row_number, offset: row_number + coalesce(offset, lit(0)),
    )


def apply_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    scans: Mapping[str, WindowScan],
    is_hot: Column | None,
) -> DataFrame:
    """Add one column per scan. `is_hot`, from `detect_hot_keys`, selects keys to split into blocks.

    Keys and timestamps must be non-null, and each key must have at most one row per timestamp.
    """
    if is_hot is None:
        key_window = Window.partitionBy(*keys).orderBy(time_col)
        return df.withColumns(
            {name: scan.within(key_window) for name, scan in scans.items()}
        )

    blocks_df = df.withColumn(
        "_block", when(is_hot, time_bucket(time_col, BLOCK_DURATION)).otherwise(0)
    )
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    local_exprs = {}
    summary_aggs = {}
    carryover_exprs = {}
    result_exprs = {}
    for name, scan in scans.items():
        local_exprs[name] = scan.within(block_window)
        summary_aggs[name] = scan.summary(col(time_col))
        carryover_exprs[f"_inherited_{name}"] = scan.inherited(
            col(name), summary_window
        )
        result_exprs[name] = scan.combine(col(name), col(f"_inherited_{name}"))
    carryover_df = (
        blocks_df.filter(is_hot)
        .groupBy(*keys, "_block")
        .agg(*alias_columns(summary_aggs))
        .select(*keys, "_block", *alias_columns(carryover_exprs))
    )
    return (
        blocks_df.withColumns(local_exprs)
        .join(carryover_df, [*keys, "_block"], "left")
        .select(*df.columns, *alias_columns(result_exprs))
    )


def as_of_join(
    queries_df: DataFrame, states_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest `states_df` row as of each distinct key and timestamp in `queries_df`.

    The match is returned in the `state` struct, which is null if there is none. Ties resolve to the
    smallest row. Rows with a null key or timestamp are ignored. The inputs are unioned into one
    timeline rather than joined, which avoids a many-to-many row explosion.
    """
    query_events_df = queries_df.select(*keys, time_col, lit(True).alias("_asked"))
    state_events_df = states_df.select(
        *keys, time_col, struct(*states_df.drop(*keys).columns).alias("_state")
    )
    events_df = query_events_df.unionByName(
        state_events_df, allowMissingColumns=True
    ).filter(~any_null([*keys, time_col]))
    is_hot = detect_hot_keys(events_df, keys)
    deduped_df = _deduplicate_by_key_and_time(
        events_df, keys, time_col, is_hot, ["_asked", "_state"]
    )
    filled_df = apply_window_scans(
        deduped_df, keys, time_col, {"state": forward_fill_scan(col("_state"))}, is_hot
    )
    return filled_df.filter("_asked").select(*keys, time_col, "state")


def join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: Sequence[str],
    reach: timedelta,
    both: DataFrame | None = None,
) -> DataFrame:
    """Inner range join on `keys`, matching rows whose `times` columns are at most `reach` apart.

    Adding a time bucket to the join key spreads a hot key across tasks and limits comparisons to
    rows close in time. Buckets are `2 * reach` wide, and each left row is replicated into two.
    `both` is the combined input for `join_many_to_many`; its right-side rows have a null left time.
    """
    left_time, right_time = map(col, times)
    lower_bound = left_time - lit(reach)
    upper_bound = left_time + lit(reach)
    left_buckets = array(
        time_bucket(lower_bound, 2 * reach), time_bucket(upper_bound, 2 * reach)
    )
    right_bucket = time_bucket(right_time, 2 * reach)
    left = left.withColumn("_slot", explode(left_buckets))
    right = right.withColumn("_slot", right_bucket)
    if both is not None:
        row_buckets = when(left_time.isNull(), array(right_bucket)).otherwise(
            left_buckets
        )
        both = both.withColumn("_slot", explode(row_buckets))
    candidates_df = join_many_to_many(left, right, [*keys, "_slot"], both)
    return candidates_df.filter(right_time.between(lower_bound, upper_bound)).drop(
        "_slot"
    )


def validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a key's `value_cols` are unchanged.

    Adds `period_no`, `valid_from` and `valid_to` (the next period's start, or null). Change
    detection is null-safe. If rows share a key and timestamp, the smallest is kept. Rows with a
    null key or timestamp are ignored.
    """
    states_df = df.filter(~any_null([*keys, time_col])).select(
        *keys, time_col, struct(*df.drop(*keys, time_col).columns).alias("_state")
    )
    is_hot = detect_hot_keys(states_df, keys)
    deduped_df = _deduplicate_by_key_and_time(
        states_df, keys, time_col, is_hot, ["_state"]
    ).select(
        *keys,
        col(time_col).alias("valid_from"),
        *[f"_state.{name}" for name in value_cols],
    )
    tracked_values = struct(*value_cols)
    lagged_df = apply_window_scans(
        deduped_df, keys, "valid_from", {"_before": lag_scan(tracked_values)}, is_hot
    )
    changes_df = lagged_df.filter(~tracked_values.eqNullSafe(col("_before"))).drop(
        "_before"
    )
    period_scans = {"period_no": position(), "valid_to": lead_scan(col("valid_from"))}
    return apply_window_scans(changes_df, keys, "valid_from", period_scans, is_hot)


def _deduplicate_by_key_and_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_hot: Column | None,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the minimum of each value column per key and timestamp.

    Without hot keys, the downstream window reuses this shuffle.
    """
    if is_hot is None:
        df = df.repartition(*keys)
    return df.groupBy(*keys, time_col).agg(
        *[F.min(name).alias(name) for name in value_cols]
    )
