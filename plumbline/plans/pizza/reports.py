"""Cost, margin, consumption and inventory reports built from the validated pizza tables.

Amounts are exact. Spark reduces a decimal's scale when its precision would exceed 38 digits, so
intermediate sums are cast to narrower types that can be multiplied without precision loss.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    lit,
    when,
)

from plumbline.functions.columns import total
from plumbline.functions.dates import month_start, week_start
from plumbline.operators.skew import lookup_join
from plumbline.plans.pizza.load import PizzaSource
from plumbline.plans.pizza.tables import (
    BATCH,
    INGREDIENT,
    PIZZA_TYPE,
    RECIPE,
    SALE,
    TYPE_ID,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

MONEY_SUM_TYPE = "decimal(32,2)"


def _zero_if_null(name: str) -> Column:
    return coalesce(name, lit(0))


def _conversion_cost() -> Column:
    """Return the sum of a batch's labor and energy costs, treating nulls as 0."""
    return _zero_if_null("labor_cost") + _zero_if_null("energy_cost")


def _recipe_costs(source: PizzaSource) -> DataFrame:
    """Compute the per-pizza `recipe_cost` of each pizza type with at least one ingredient."""
    recipe_lines = source.accepted(RECIPE).join(
        source.accepted(INGREDIENT), "ingredient_id"
    )
    cost = F.sum(col("quantity_used") * col("unit_cost")).cast("decimal(24,4)")
    return materialize(recipe_lines.groupBy(TYPE_ID).agg(cost.alias("recipe_cost")))


def _monthly_sales(source: PizzaSource) -> DataFrame:
    """Aggregate `sale_count`, `units_sold` and `revenue` by pizza type and `month`.

    Sales are aggregated before the pizza type's columns are joined in. Sales with a null price
    fall back to `base_price`.
    """
    quantity = col("quantity_sold")
    price = col("sale_price")
    monthly_totals = (
        source.accepted(SALE, with_ids=False)
        .groupBy(TYPE_ID, month_start("sale_date").alias("month"))
        .agg(
            count("*").alias("sale_count"),
            F.sum(quantity).alias("units_sold"),
            total(quantity * price).alias("priced"),
            total(when(price.isNull(), quantity)).alias("unpriced_units"),
        )
    )
    revenue = col("priced") + col("unpriced_units") * _zero_if_null("base_price")
    return (
        monthly_totals.join(source.accepted(PIZZA_TYPE), TYPE_ID, "left")
        .withColumn("revenue", revenue.cast(MONEY_SUM_TYPE))
        .drop("priced", "unpriced_units")
    )


@job
def pizza_batch_cost(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each batch's total and per-pizza cost from its recipe, labor and energy costs.

    Costs are null for a batch whose pizza type has no recipe.
    """
    source = PizzaSource(spark, source_dir, settings)
    quantity = col("quantity_produced")
    ingredient_cost = quantity * col("recipe_cost")
    total_cost = ingredient_cost + _conversion_cost()
    return lookup_join(source.accepted(BATCH), _recipe_costs(source), [TYPE_ID]).select(
        "batch_id",
        TYPE_ID,
        "batch_date",
        quantity,
        ingredient_cost.cast("decimal(38,4)").alias("ingredient_cost"),
        total_cost.cast("decimal(38,4)").alias("total_cost"),
        when(quantity > 0, total_cost.cast("double") / quantity).alias(
            "cost_per_pizza"
        ),
    )


@job
def pizza_monthly_margin(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly margin per pizza type: revenue minus ingredient, labor and energy costs.

    Sales and batches are aggregated separately to avoid join fan-out. The result overwrites the
    matching months in `analytics.pizza_monthly_margin`; other months are preserved.
    """
    source = PizzaSource(spark, source_dir, settings)
    sales = _monthly_sales(source).select(TYPE_ID, "month", "units_sold", "revenue")
    quantity = col("quantity_produced")
    production = (
        lookup_join(
            source.accepted(BATCH, with_ids=False), _recipe_costs(source), [TYPE_ID]
        )
        .groupBy(TYPE_ID, month_start("batch_date").alias("month"))
        .agg(
            F.sum(quantity).alias("units_produced"),
            F.sum(quantity * col("recipe_cost"))
            .cast("decimal(34,4)")
            .alias("ingredient_cost"),
            F.sum(_conversion_cost()).alias("conversion_cost"),
        )
    )
    revenue, ingredient_cost, conversion_cost = map(
        _zero_if_null, ["revenue", "ingredient_cost", "conversion_cost"]
    )
    margins = (
        sales.join(production, [TYPE_ID, "month"], "full")
        .join(source.accepted(PIZZA_TYPE), TYPE_ID)
        .select(
            TYPE_ID,
            col("month").alias("activity_month"),
            "pizza_name",
            _zero_if_null("units_sold").alias("units_sold"),
            _zero_if_null("units_produced").alias("units_produced"),
            revenue.cast("decimal(38,2)").alias("revenue"),
            ingredient_cost.cast("decimal(38,4)").alias("ingredient_cost"),
            conversion_cost.cast("decimal(38,2)").alias("conversion_cost"),
            (revenue - ingredient_cost - conversion_cost)
            .cast("decimal(38,4)")
            .alias("margin"),
        )
    )
    table = Warehouse(spark, settings.warehouse_dir).keyed(
        "analytics.pizza_monthly_margin", dict(margins.dtypes), ["activity_month"]
    )
    table.upsert(margins)
    return table.read()


@job
def ingredient_consumption(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the weekly quantity and cost of each ingredient used in production.

    Batches are aggregated by pizza type and week before the recipe join fans them out.
    """
    source = PizzaSource(spark, source_dir, settings)
    weekly_production = (
        source.accepted(BATCH, with_ids=False)
        .groupBy(TYPE_ID, week_start("batch_date").alias("week_start"))
        .agg(
            count("*").alias("batches"),
            F.sum("quantity_produced").cast("decimal(19,0)").alias("pizzas"),
        )
    )
    portions = (
        source.accepted(RECIPE)
        .groupBy(TYPE_ID, "ingredient_id")
        .agg(F.sum("quantity_used").cast("decimal(18,2)").alias("portion"))
    )
    consumed = col("consumed")
    return (
        weekly_production.join(portions, TYPE_ID)
        .groupBy("ingredient_id", "week_start")
        .agg(
            F.sum(col("pizzas") * col("portion"))
            .cast("decimal(27,2)")
            .alias("consumed"),
            F.sum("batches").alias("batch_count"),
        )
        .join(source.accepted(INGREDIENT), "ingredient_id")
        .select(
            "ingredient_id",
            "week_start",
            "ingredient_name",
            "unit",
            consumed.cast("decimal(38,2)").alias("quantity_consumed"),
            (consumed * col("unit_cost")).cast("decimal(38,4)").alias("consumed_cost"),
            "batch_count",
        )
    )


@job
def pizza_stock_balance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily closing stock and shortfall per pizza type from production and sales.

    Stock is floored at 0 and shortfalls are not carried forward. This needs no day-by-day loop:
    the cumulative shortfall is the negated running minimum of the net balance, floored at 0.
    """
    source = PizzaSource(spark, source_dir, settings)
    batches = source.accepted(BATCH, with_ids=False).withColumnRenamed(
        "batch_date", "activity_date"
    )
    sales = source.accepted(SALE, with_ids=False).withColumnRenamed(
        "sale_date", "activity_date"
    )
    daily = (
        batches.unionByName(sales, allowMissingColumns=True)
        .filter(isnotnull(TYPE_ID))
        .groupBy(TYPE_ID, "activity_date")
        .agg(
            total("quantity_produced").alias("units_produced"),
            total("quantity_sold").alias("units_sold"),
        )
    )
    window = Window.partitionBy(TYPE_ID).orderBy("activity_date")
    cum_shortfall = col("uncovered")
    return (
        daily.withColumn(
            "net", F.sum(col("units_produced") - col("units_sold")).over(window)
        )
        .withColumn("uncovered", greatest(-F.min("net").over(window), lit(0)))
        .select(
            *daily.columns,
            (col("net") + cum_shortfall).alias("closing_stock"),
            (cum_shortfall - lag(cum_shortfall, default=0).over(window)).alias(
                "shortfall"
            ),
        )
    )


@job
def pizza_sales_cube(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate pizza sales by every combination of category, size and month.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for category, 2 for
    size and 1 for month. The cube is built from sales pre-aggregated by pizza type and month.
    """
    monthly_sales = _monthly_sales(PizzaSource(spark, source_dir, settings))
    cube = (
        monthly_sales.withColumnRenamed("month", "sale_month")
        .cube("category", "pizza_size", "sale_month")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            count_distinct(TYPE_ID).alias("type_count"),
            grouping_id().cast("int").alias("rolled_up"),
        )
    )
    return cube.select("rolled_up", *cube.columns[:-1])
