"""Streaming validation of pizza sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from plumbline.functions.columns import total
from plumbline.operators.constraints import validate_rows
from plumbline.plans.pizza.tables import ACTIVITY, PIZZA_TYPE, SALE, read_raw_rows
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.layout import WeeklyPartitioning
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import materialize
from plumbline.streaming.runner import StreamRun
from plumbline.streaming.state import add_to_totals, append_unseen

QUARANTINE_SCHEMA = {**SCHEMAS[ACTIVITY], "reject_reason": "string"}
DAY_KEY = ["sale_date", "pizza_type_id"]
TOTALS_SCHEMA = {
    "sale_date": "date",
    "pizza_type_id": "bigint",
    "passed_rows": "bigint",
    "rejected_rows": "bigint",
    "units_sold": "bigint",
}


@job
def stream_pizza_sales_gate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate streamed sales, quarantine invalid rows, and maintain daily totals.

    Exact duplicates are detected using `live.pizza_sales_offered` and counted once. All sales table
    constraints are enforced except the primary key, which a later row could still violate; any raw
    pizza type satisfies the foreign key. Valid sales are appended to `live.pizza_sales`, and invalid
    ones to `quarantine.pizza_sales` with a reject reason. Returns `live.pizza_daily_sales`.
    """
    run = StreamRun(spark, source_dir, settings, "pizza_sales_gate")
    parent_dfs = {PIZZA_TYPE.name: read_raw_rows(spark, source_dir, PIZZA_TYPE)}
    dedup_table = run.warehouse.log(
        "live.pizza_sales_offered", SCHEMAS[ACTIVITY], WeeklyPartitioning("sale_date")
    )
    valid_table = run.warehouse.log("live.pizza_sales", SALE.schema)
    quarantine_table = run.warehouse.log("quarantine.pizza_sales", QUARANTINE_SCHEMA)
    totals_table = run.warehouse.keyed("live.pizza_daily_sales", TOTALS_SCHEMA, DAY_KEY)
    is_valid = isnull("reject_reason")

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        append_unseen(dedup_table, batch_df, load_id)
        sales_df = materialize(
            validate_rows(dedup_table.read_load(load_id), SALE, parent_dfs)
        )
        increments_df = sales_df.groupBy(*DAY_KEY).agg(
            count_if(is_valid).alias("passed_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            total(when(is_valid, col("quantity_sold"))).alias("units_sold"),
        )
        writes = [
            partial(valid_table.append, sales_df.filter(is_valid), load_id),
            partial(quarantine_table.append, sales_df.filter(~is_valid), load_id),
            partial(add_to_totals, totals_table, increments_df, load_id),
        ]
        run_concurrently(spark, writes)

    raw_sales_df = run.read(ACTIVITY).filter(col("entity") == SALE.name)
    run.drain(raw_sales_df, route_batch, [valid_table, quarantine_table, totals_table])
    return totals_table.read()
