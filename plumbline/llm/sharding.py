"""Deterministically shuffle a corpus into shards with equal row counts, using only Spark SQL.

Rows are numbered by a distributed sort. A keyed Feistel network then permutes the row numbers, and
cycle walking keeps the permutation within the row count (Black and Rogaway, "Ciphers with
arbitrary finite domains", 2002). Shard and slot are derived from the permuted number by division.
Inverting the network recovers the row in any slot, so no lookup table is needed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from plumbline.functions.columns import floor_div, quote_names
from plumbline.operators.ranking import add_row_numbers_by_range
from plumbline.sources.scratch import materialize


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers 0 to `size - 1`, determined by `seed`."""

    size: int
    seed: int = 0
    rounds: int = 6

    def forward(self, index: Column) -> Column:
        """Return the permuted position of `index`, or null if it is out of range."""
        return self._walk(index, lambda value: self._network(value, backwards=False))

    def backward(self, position: Column) -> Column:
        """Return the original index for `position`, or null if it is out of range."""
        return self._walk(position, lambda value: self._network(value, backwards=True))

    @property
    def _side(self) -> int:
        """Side length of the network's domain, the smallest square that covers the range."""
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _network(self, value: Column, backwards: bool) -> Column:
        side = self._side

        def round_hash(half: Column, round_no: Column) -> Column:
            return pmod(
                xxhash64(lit(self.seed).cast("bigint"), round_no, half), lit(side)
            )

        def apply_round(state: Column, round_no: Column) -> Column:
            left, right = floor_div(state, side), state % side
            if backwards:
                return pmod(right - round_hash(left, round_no), lit(side)) * side + left
            return right * side + (left + round_hash(right, round_no)) % side

        rounds = sequence(lit(1), lit(self.rounds))
        return aggregate(reverse(rounds) if backwards else rounds, value, apply_round)

    def _walk(self, index: Column, step: Callable[[Column], Column]) -> Column:
        """Apply `step` repeatedly until the result is in range (cycle walking).

        A walk visits each out-of-range value at most once, so their count bounds the iterations.
        Only rows that first map out of range need a walk, a fraction of about 2 / sqrt(`size`).
        """
        max_steps = self._side**2 - self.size

        def cycle_walk(value: Column) -> Column:
            walked = aggregate(
                array_repeat(value, max_steps),
                value,
                lambda acc, _: when(acc < self.size, acc).otherwise(step(acc)),
            )
            return when(value < self.size, value).otherwise(walked)

        permuted = transform(array(step(index.cast("bigint"))), cycle_walk)[0]
        return when(index.between(0, self.size - 1), permuted)


def assign_shards(
    df: DataFrame, order_by: Sequence[str], num_shards: int, *, seed: int = 0
) -> DataFrame:
    """Add a zero-based `row_number` and a pseudorandom `shard` and `slot` to each row.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the data and the seed, but not on the input partitioning.

    Rows are numbered by `order_by`, nulls first, with ties broken by a hash of the whole row. Exact
    duplicates each get their own slot, and text length is not considered. Existing columns with the
    three output names are replaced and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    keyed = materialize(
        df.select(
            struct("*").alias("row"),
            *(
                col(name).alias(key)
                for name, key in zip(quote_names(order_by), sort_keys, strict=True)
            ),
            xxhash64(to_json(struct("*"))).alias("content"),
            # Only exact duplicates still tie. Any tiebreaker that spreads them across tasks works.
            monotonically_increasing_id().alias("copy"),
        )
    )
    numbered = add_row_numbers_by_range(
        keyed, [], [*sort_keys, "content", "copy"], "number"
    )
    row_number = col("number") - 1
    position = FeistelPermutation(keyed.count(), seed).forward(row_number)
    new_cols = {
        "row_number": row_number,
        "shard": (col("position") % num_shards).cast("int"),
        "slot": floor_div("position", num_shards),
    }
    return numbered.withColumn("position", position).select(
        *(
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in new_cols
        ),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, *, seed: int = 0
) -> Column:
    """Return the `row_number` that `assign_shards` maps to a slot, or null for an invalid slot."""
    position = when(
        shard.between(0, num_shards - 1), slot.cast("bigint") * num_shards + shard
    )
    return FeistelPermutation(num_rows, seed).backward(position)


def write_shards(df: DataFrame, path: str) -> None:
    """Write one new Parquet partition directory per shard.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written
    by multiple tasks.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
