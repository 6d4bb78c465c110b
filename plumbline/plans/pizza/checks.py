"""Pre-load data quality checks on the raw pizza rows, with one report per constraint type."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import constraints
from plumbline.operators.constraints import TableRules
from plumbline.operators.rows import union_all, union_labelled
from plumbline.plans.pizza.tables import (
    ACTIVITY,
    MASTER,
    RAW_TABLES,
    read_raw_rows,
    tables_in,
    with_row_id,
)
from plumbline.registry import job
from plumbline.sources.reader import read_table


def _run_table_checks(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[TableRules],
    check: Callable[[DataFrame, TableRules], DataFrame],
) -> DataFrame:
    results_by_table = {
        t.name: check(read_raw_rows(spark, source_dir, t), t) for t in tables
    }
    return union_labelled(results_by_table, "entity")


@job
def pizza_primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the five pizza tables for null and duplicate primary keys."""
    return union_all(
        constraints.primary_key_violations(
            with_row_id(read_table(spark, source_dir, raw_table), tables_in(raw_table)),
            ["entity"],
            "row_id",
        )
        for raw_table in (MASTER, ACTIVITY)
    )


@job
def pizza_foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List recipes, batches and sales that reference a nonexistent pizza type or ingredient.

    Foreign keys are checked against all raw parent rows, including those the load would reject.
    """
    parents = {
        table.name: read_raw_rows(spark, source_dir, table)
        for table in tables_in(MASTER)
    }
    check = partial(constraints.foreign_key_violations, parents=parents)
    return _run_table_checks(
        spark, source_dir, [t for t in RAW_TABLES if t.foreign_keys], check
    )


@job
def pizza_not_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in every required column of the five pizza tables."""
    return _run_table_checks(spark, source_dir, RAW_TABLES, constraints.null_counts)


@job
def pizza_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the strings in the pizza tables that exceed their column's maximum length."""
    tables = [table for table in RAW_TABLES if table.limited_text]
    return _run_table_checks(spark, source_dir, tables, constraints.length_violations)


@job
def pizza_numeric_overflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the amounts and quantities that overflow their declared numeric type."""
    return _run_table_checks(
        spark, source_dir, RAW_TABLES, constraints.range_violations
    )
