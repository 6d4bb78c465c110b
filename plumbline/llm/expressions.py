"""Let-binding and prefix-scan helpers for complex array expressions in Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine`, in O(n log n)."""
    n_steps = ceil(log2(greatest(size(values), lit(2)))).cast("int")

    def apply_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)

        def combine_at(x: Column, i: Column) -> Column:
            return when(i < offset, x).otherwise(combine(acc[i - offset], x))

        return transform(acc, combine_at)

    return aggregate(sequence(lit(0), n_steps - 1), values, apply_step)
