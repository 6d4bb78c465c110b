"""Table partitioning strategies that let operations on a few keys read only their partitions.

Partitions are standard `partitionBy` directories, so partition pruning works without a catalog.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, xxhash64

from plumbline.functions.dates import to_date_key, week_start
from plumbline.session import shuffle_partitions

# Name of the bigint partition column.
PARTITION_COLUMN = "part"
MAX_HASH_BITS = 12


@dataclass(frozen=True)
class Partitioning(ABC):
    """Strategy for assigning each row to a partition based on its value in `column`."""

    column: str

    @abstractmethod
    def part(self, spark: SparkSession) -> Column:
        """Return an expression for the partition a row is written to."""

    @abstractmethod
    def possible_parts(self, value: Column) -> list[Column]:
        """Return expressions for the partitions that may contain rows with `value`."""

    def touched_by(self, df: DataFrame) -> Column:
        """Build a partition filter for the values in `df`.

        The distinct partition values are few enough to collect, regardless of the row count.
        """
        parts = df.select(explode(array(*self.possible_parts(col(self.column)))))
        return col(PARTITION_COLUMN).isin(
            [part for (part,) in parts.distinct().collect()]
        )


class WeeklyPartitioning(Partitioning):
    """One partition per week, identified by its Monday's date key. Nulls go to partition 0."""

    def part(self, spark: SparkSession) -> Column:
        return self.possible_parts(col(self.column))[0]

    def possible_parts(self, value: Column) -> list[Column]:
        return [coalesce(to_date_key(week_start(value)), lit(0))]


class HashPartitioning(Partitioning):
    """Hash partitioning with roughly one table partition per shuffle partition.

    A write with n partitions, where n is a power of two, numbers them from n to 2n - 1. Readers
    can therefore locate a value without knowing the partition count used by the writer's session.
    """

    def part(self, spark: SparkSession) -> Column:
        bits = min((shuffle_partitions(spark) - 1).bit_length(), MAX_HASH_BITS)
        return self._one_of(1 << bits, col(self.column))

    def possible_parts(self, value: Column) -> list[Column]:
        return [self._one_of(1 << bits, value) for bits in range(MAX_HASH_BITS + 1)]

    @staticmethod
    def _one_of(num_partitions: int, value: Column) -> Column:
        return pmod(xxhash64(value), lit(num_partitions)) + num_partitions
