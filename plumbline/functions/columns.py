"""Helpers for combining conditions and aliasing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, pmod, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_names(names: Iterable[str]) -> list[str]:
    """Quote column names as SQL identifiers.

    For wide tables, passing SQL strings to Spark is much faster than passing `Column` objects.
    """
    return ["`" + name.replace("`", "``") + "`" for name in names]


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the columns into a single struct.

    Grouping by dozens of separate columns makes Spark generate a method too large for the JVM to
    compile, which then runs several times slower than grouping by their struct.
    """
    return expr(f"struct({', '.join(quote_names(names))})")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_null(names: Iterable[str]) -> Column:
    """Return true if any of the columns is null."""
    return expr(
        " OR ".join(f"{name} IS NULL" for name in quote_names(names)) or "false"
    )


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none matches."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def total(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide and round towards negative infinity, without converting to floating point."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
