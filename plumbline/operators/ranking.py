"""Exact ranking within groups that are too large to sort in one task.

Each group is split into ordered blocks. The blocks' row counts give the offset of each block, so
sorting is only needed within individual blocks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from plumbline.functions.columns import any_of, floor_div, alias_columns
from plumbline.operators.skew import detect_hot_keys, lookup_join
from plumbline.sources.scratch import materialize

# Sampling splits each stratum's hash range into 2 ** SAMPLE_BLOCK_BITS blocks.
SAMPLE_BLOCK_BITS = 14


def _block_offsets(
    df: DataFrame, keys: Sequence[str], size_agg: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute `_size`, the row offset `_before` and the key's `_total` per key and `_block`."""
    key_window = Window.partitionBy(*keys)
    running_total = F.sum("_size").over(key_window.orderBy("_block"))
    blocks = df.groupBy(*keys, "_block").agg(size_agg.alias("_size"), *extra_aggs)
    return blocks.withColumns(
        {
            "_before": running_total - col("_size"),
            "_total": F.sum("_size").over(key_window),
        }
    )


def _rank_at_fraction(fraction: Fraction) -> Column:
    """Return `ceil(_total * fraction)` using exact integer arithmetic."""
    return -floor_div(col("_total") * -fraction.numerator, fraction.denominator)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Number each key's rows from 1, ascending by `order_by` with nulls first.

    `order_by` must be unique within a key. Uses `add_row_numbers_by_range` if there are hot keys,
    and a plain window otherwise. If `df` is the result of a shuffle, pass that shuffle's input as
    `probe` so that hot key detection doesn't run the shuffle a second time.
    """
    if detect_hot_keys(df if probe is None else probe, keys) is not None:
        return add_row_numbers_by_range(df, keys, order_by, output_col)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number.cast("bigint"))


def add_row_numbers_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows like `add_row_numbers`, using range partitioning to handle keys of any size.

    With no keys, the whole table is numbered. The blocks are the partitions of a distributed sort.
    They are materialized first, so a task retry can't move rows between counting and numbering.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    offsets = _block_offsets(
        partitioned, keys, count("*"), F.min("_id").alias("_first_id")
    )
    row_number = col("_before") + (col("_id") - col("_first_id")) + 1
    with_offsets = lookup_join(
        partitioned, materialize(offsets), [*keys, "_block"], "inner", nulls_match=True
    )
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    block_width: int,
) -> DataFrame:
    """Compute exact quantiles per key using the nearest-rank method (ranks are rounded up).

    `histogram` is `df.groupBy(*keys, value_col).count()` over non-null integers or decimals. Each
    block covers a value range of `block_width`, ideally about the square root of the full range
    measured in the value's smallest increments. Only blocks containing a target rank are sorted.
    """
    blocked = histogram.withColumn("_block", floor(col(value_col) / block_width))
    target_ranks = {
        name: _rank_at_fraction(fraction) for name, fraction in probabilities.items()
    }
    first_rank = col("_before") + 1
    last_rank = col("_before") + col("_size")
    target_blocks = _block_offsets(blocked, keys, F.sum("count")).filter(
        any_of(rank.between(first_rank, last_rank) for rank in target_ranks.values())
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    quantiles = {
        name: F.min(when(col("_reached") >= rank, col(value_col)))
        for name, rank in target_ranks.items()
    }
    return (
        lookup_join(
            blocked, target_blocks, [*keys, "_block"], "inner", nulls_match=True
        )
        .withColumn("_reached", col("_before") + F.sum("count").over(block_window))
        .groupBy(*keys)
        .agg(*alias_columns(quantiles))
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: Fraction, seed: int
) -> DataFrame:
    """Uniformly sample exactly `fraction` of each stratum's distinct rows, rounded up.

    Adds `stratum_units` and `sample_units`. The sample takes the first rows in seeded hash order,
    so it depends only on the seed and the set of rows. Only the leading blocks are sorted.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), *df.columns)
    blocked = df.withColumn("_block", shiftright(row_hash, 64 - SAMPLE_BLOCK_BITS))
    sample_size = _rank_at_fraction(fraction)
    target_blocks = _block_offsets(blocked.distinct(), strata, count("*")).filter(
        col("_before") < sample_size
    )
    block_window = Window.partitionBy(*strata, "_block").orderBy(row_hash, *df.columns)
    return (
        lookup_join(
            blocked,
            materialize(target_blocks),
            [*strata, "_block"],
            "inner",
            nulls_match=True,
        )
        .distinct()
        .withColumn("_position", col("_before") + F.row_number().over(block_window))
        .filter(col("_position") <= sample_size)
        .select(
            *df.columns,
            col("_total").alias("stratum_units"),
            sample_size.alias("sample_units")
        )
    )
