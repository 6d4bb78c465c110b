"""Row-level validation of declared table constraints, which Parquet doesn't enforce.

The checks report every violation instead of failing on the first. `validate_rows` applies them
all at once to decide which rows can be loaded.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from plumbline.functions.casts import overflows
from plumbline.functions.columns import any_null, any_of, first_matching_label
from plumbline.operators.checks import duplicate_keys
from plumbline.operators.ranking import add_row_numbers
from plumbline.operators.rows import count_row_occurrences, inline_rows
from plumbline.operators.skew import lookup_join, aggregate_by_key
from plumbline.sources.schemas import Schema

# Reasons for rejecting a row, in order of precedence.
REJECT_REASONS = (
    "duplicate_key",
    "null_required",
    "too_long",
    "out_of_range",
    "orphan",
)


@dataclass(frozen=True)
class Field:
    """A column of a target table. For a foreign key, `parent` names the referenced table."""

    name: str
    sql_type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableRules:
    """The constraints of a target table: its 64-bit primary key and its other columns."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> Schema:
        """All columns with their declared types."""
        return {
            self.key: "bigint",
            **{field.name: field.sql_type for field in self.fields},
        }

    @property
    def required(self) -> list[Field]:
        """The columns that must not be null."""
        return [field for field in self.fields if field.required]

    @property
    def limited_text(self) -> list[Field]:
        """The string columns that have a maximum length."""
        return [field for field in self.fields if field.max_length is not None]

    @property
    def limited_numbers(self) -> list[Field]:
        """The int and decimal columns, whose declared type an input value could overflow."""
        return [
            field
            for field in self.fields
            if field.sql_type.startswith(("int", "decimal"))
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        """The columns that reference a parent table."""
        return [field for field in self.fields if field.parent]


def primary_key_violations(
    rows: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the null or duplicate ids within each group of `keys`.

    `violation` holds the violation type. `row_count` and `distinct_rows` are the total and
    distinct row counts for the id.
    """

    def count_rows_per_id(df: DataFrame) -> DataFrame:
        return (
            count_row_occurrences(df)
            .groupBy(*keys, id_col)
            .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        )

    id_counts = aggregate_by_key(rows, [*keys, id_col], count_rows_per_id)
    violation = first_matching_label(
        {"null": isnull(id_col), "duplicate": col("row_count") > 1}
    )
    return id_counts.filter(violation.isNotNull()).select(
        *keys, id_col, violation.alias("violation"), "row_count", "distinct_rows"
    )


def null_counts(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Compute `row_count` and `null_count` for each required column in a single pass."""
    required_cols = [field.name for field in rules.required]
    counts = rows.agg(
        count("*").alias("_rows"),
        *[count_if(isnull(name)).alias(name) for name in required_cols],
    )
    return counts.select(
        inline_rows(
            {"column_name": name, "row_count": col("_rows"), "null_count": col(name)}
            for name in required_cols
        )
    )


def length_violations(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row per string that exceeds its column's maximum length in code points."""
    checks = [
        {
            "column_name": field.name,
            "max_length": field.max_length,
            "actual_length": length(field.name),
            "_broken": _is_too_long(field),
        }
        for field in rules.limited_text
    ]
    return _broken(rows, rules, checks)


def range_violations(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row per number that overflows its column type, with the unrounded `bad_value`."""
    checks = [
        {
            "column_name": field.name,
            "bad_value": col(field.name).cast("decimal(23,4)"),
            "_broken": overflows(field.name, field.sql_type),
        }
        for field in rules.limited_numbers
    ]
    return _broken(rows, rules, checks)


def foreign_key_violations(
    rows: DataFrame, rules: TableRules, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per non-null foreign key absent from its parent table, as `missing_id`."""
    checks = [
        {
            "column_name": field.name,
            "missing_id": col(field.name),
            "_broken": _is_orphan(field),
        }
        for field in rules.foreign_keys
    ]
    return _broken(_with_parent_flags(rows, rules.foreign_keys, parents), rules, checks)


def assign_serial_ids(
    rows: DataFrame, table_col: str, tables: Sequence[str], id_col: str
) -> DataFrame:
    """Return the distinct rows that have no id, with new sequential ids and their `copies` count.

    `table_col` identifies which of `tables` a row belongs to. Each table's new ids follow its
    maximum id, or 0 if it has none, without gaps. Ids are assigned by sorting on all columns,
    nulls first, so they don't depend on input order.
    """
    rows = rows.filter(col(table_col).isin(*tables))
    max_ids = rows.groupBy(table_col).agg(
        coalesce(F.max(id_col), lit(0)).alias("_greatest")
    )
    order_by = rows.drop(table_col, id_col).columns
    without_id = rows.filter(isnull(id_col))
    numbered = add_row_numbers(
        count_row_occurrences(without_id),
        [table_col],
        order_by,
        "_position",
        probe=without_id,
    )
    return (
        numbered.join(broadcast(max_ids), table_col)
        .withColumn(id_col, col("_greatest") + col("_position"))
        .select(*rows.columns, "copies")
    )


def flag_duplicate_ids(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows that have an id, with their `copies` count.

    `shares_id` is true if a different row has the same id.
    """

    def flag_with_window(df: DataFrame) -> DataFrame:
        rows_per_id = count("*").over(Window.partitionBy(*keys))
        return count_row_occurrences(df).withColumn("shares_id", rows_per_id > 1)

    def flag_with_broadcast_join(df: DataFrame) -> DataFrame:
        # Only hot keys take this path, so at most `MAX_HOT_KEYS` ids are broadcast.
        distinct_rows = count_row_occurrences(df)
        flagged = distinct_rows.join(
            broadcast(duplicate_keys(distinct_rows, keys)), list(keys), "left"
        )
        return flagged.select(
            *distinct_rows.columns, isnotnull("row_count").alias("shares_id")
        )

    return aggregate_by_key(
        rows.filter(~any_null(keys)), keys, flag_with_window, flag_with_broadcast_join
    )


def validate_rows(
    rows: DataFrame,
    rules: TableRules,
    parents: Mapping[str, DataFrame],
    is_duplicate_key: Column | None = None,
) -> DataFrame:
    """Add `reject_reason`: the first of `REJECT_REASONS` that applies, or null for a valid row.

    The primary key is checked only if `is_duplicate_key` is given.
    """
    reason = _reject_reason(
        rules, lit(False) if is_duplicate_key is None else is_duplicate_key
    )
    flagged = _with_parent_flags(rows, rules.foreign_keys, parents)
    return flagged.select(*rows.columns, reason.alias("reject_reason"))


def validate_multi_table_rows(
    rows: DataFrame,
    table_col: str,
    tables: Sequence[TableRules],
    parents: Mapping[str, DataFrame],
    is_duplicate_key: Column,
) -> DataFrame:
    """Validate each row against the table named in `table_col`, as in `validate_rows`.

    Each parent table is joined only once.
    """
    reasons = [
        when(col(table_col) == t.name, _reject_reason(t, is_duplicate_key))
        for t in tables
    ]
    foreign_keys = {
        field.name: field for table in tables for field in table.foreign_keys
    }
    flagged = _with_parent_flags(rows, foreign_keys.values(), parents)
    return flagged.select(*rows.columns, coalesce(*reasons).alias("reject_reason"))


def _reject_reason(rules: TableRules, is_duplicate_key: Column) -> Column:
    conditions = [
        is_duplicate_key,
        any_null(field.name for field in rules.required),
        any_of(_is_too_long(field) for field in rules.limited_text),
        any_of(
            overflows(field.name, field.sql_type) for field in rules.limited_numbers
        ),
        any_of(_is_orphan(field) for field in rules.foreign_keys),
    ]
    return first_matching_label(dict(zip(REJECT_REASONS, conditions, strict=True)))


def _is_too_long(field: Field) -> Column:
    return length(field.name) > field.max_length


def _with_parent_flags(
    rows: DataFrame, foreign_keys: Iterable[Field], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag each foreign key value that exists in its parent table.

    The foreign key column must have the same name as the parent's key column.
    """
    for field in foreign_keys:
        parent_ids = parents[field.parent].select(field.name).distinct()
        rows = lookup_join(
            rows, parent_ids.withColumn(f"_has_{field.name}", lit(True)), [field.name]
        )
    return rows


def _is_orphan(field: Field) -> Column:
    return isnotnull(field.name) & isnull(f"_has_{field.name}")


def _broken(
    rows: DataFrame, rules: TableRules, checks: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Return one row per input row and failed check (`_broken`), filtering out valid rows first."""
    return (
        rows.filter(any_of(check["_broken"] for check in checks))
        .select(col(rules.key).alias("row_id"), inline_rows(checks))
        .filter("_broken")
        .drop("_broken")
    )
