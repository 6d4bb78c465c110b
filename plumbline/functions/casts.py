"""Safe casts to target table types. Invalid values never fail the job."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    rpad,
    split_part,
    substring,
    substring_index,
    when,
)

from plumbline.functions.columns import ColumnOrName, as_column

# An optional sign and ASCII digits, with only spaces on either side.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def truncate_text(text: ColumnOrName, length: int) -> Column:
    """Truncate text to `length` code points. Spark's `varchar` cast does not truncate."""
    return substring(text, 1, length)


def parse_int(text: ColumnOrName) -> Column:
    """Parse user-entered text as a 32-bit integer, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def overflows(number: ColumnOrName, sql_type: str) -> Column:
    """Return true if the number overflows `sql_type` after rounding to the type's scale."""
    number = as_column(number)
    return number.isNotNull() & number.try_cast(sql_type).isNull()


def indicator(condition: Column) -> Column:
    """Return '1' if the condition is true, or '0' if it is false or null."""
    return when(condition, "1").otherwise("0")


def text_array(sql_exprs: Iterable[str]) -> Column:
    """Cast SQL expressions of any type to strings and return them as an array, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'CAST({expr} AS string)' for expr in sql_exprs)})"
    )


def pad_microseconds(timestamp_text: ColumnOrName) -> Column:
    """Pad a timestamp string to six fractional digits, since casting drops trailing zeros."""
    seconds = substring_index(timestamp_text, ".", 1)
    fraction = split_part(timestamp_text, lit("."), lit(2))
    return concat(seconds, lit("."), rpad(fraction, 6, "0"))
