"""Definitions and constraints of the five pizza tables, and helpers for reading their raw rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from plumbline.operators.constraints import Field, TableRules
from plumbline.sources.reader import read_table

AMOUNT_TYPE = "decimal(10,2)"
TYPE_ID = "pizza_type_id"

INGREDIENT = TableRules(
    "ingredient",
    "ingredient_id",
    (
        Field("ingredient_name", "string", required=True, max_length=100),
        Field("unit_cost", AMOUNT_TYPE, required=True),
        Field("unit", "string", required=True, max_length=10),
    ),
)
PIZZA_TYPE = TableRules(
    "pizza_type",
    "pizza_type_id",
    (
        Field("pizza_name", "string", required=True, max_length=100),
        Field("base_price", AMOUNT_TYPE, required=True),
        Field("pizza_size", "string", max_length=20),
        Field("category", "string", max_length=50),
    ),
)
RECIPE = TableRules(
    "pizza_recipe",
    "recipe_id",
    (
        Field("pizza_type_id", "bigint", parent="pizza_type"),
        Field("ingredient_id", "bigint", parent="ingredient"),
        Field("quantity_used", AMOUNT_TYPE, required=True),
    ),
)
BATCH = TableRules(
    "production_batch",
    "batch_id",
    (
        Field("pizza_type_id", "bigint", parent="pizza_type"),
        Field("batch_date", "date", required=True),
        Field("quantity_produced", "int", required=True),
        Field("labor_cost", AMOUNT_TYPE),
        Field("energy_cost", AMOUNT_TYPE),
    ),
)
SALE = TableRules(
    "pizza_sales",
    "sale_id",
    (
        Field("pizza_type_id", "bigint", parent="pizza_type"),
        Field("sale_date", "date", required=True),
        Field("quantity_sold", "int", required=True),
        Field("sale_price", AMOUNT_TYPE),
    ),
)

MASTER = "pizza_master"
ACTIVITY = "pizza_activity"
# Maps each table to its raw source table, in dependency order (parents before children).
RAW_TABLES = {
    INGREDIENT: MASTER,
    PIZZA_TYPE: MASTER,
    RECIPE: MASTER,
    BATCH: ACTIVITY,
    SALE: ACTIVITY,
}


def tables_in(raw_table: str) -> list[TableRules]:
    """Return the tables sourced from `raw_table`."""
    return [table for table, source in RAW_TABLES.items() if source == raw_table]


def read_raw_rows(spark: SparkSession, source_dir: str, table: TableRules) -> DataFrame:
    """Read the raw rows for `table`, keeping all columns of its raw source table."""
    return read_table(spark, source_dir, RAW_TABLES[table]).filter(
        col("entity") == table.name
    )


def with_row_id(raw_df: DataFrame, tables: Iterable[TableRules]) -> DataFrame:
    """Filter the raw rows to `tables` and add each row's primary key as `row_id`."""
    ids = {
        table.name: when(col("entity") == table.name, col(table.key))
        for table in tables
    }
    return raw_df.filter(col("entity").isin(*ids)).withColumn(
        "row_id", coalesce(*ids.values())
    )
