"""Daily in-force insurance exposure."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from plumbline.functions.columns import any_null, total
from plumbline.functions.dates import day_of, timestamp_literal
from plumbline.operators.rows import inline_rows
from plumbline.plans.insurance.tables import ITEM_TYPE, PAIR_KEY, VERSION_TIME
from plumbline.plans.insurance.validation import compare_items
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings

_POLICY = "quote_policy_number"
_EXPIRY = "policy_transaction_expiry_date"
TOTALS_SCHEMA = {
    "policies": "bigint",
    "coverages": "bigint",
    "total_limit": "decimal(38,2)",
}


@job
def insured_limits_in_force(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Aggregate the policies, coverages and limits in force at the start of each day, by item type.

    A coverage in the rebuilt table is in force from its version timestamp until its latest expiry.
    It counts once regardless of its row count, and overlapping versions count separately. Instead
    of being exploded per day, each coverage contributes a start and an end delta, and the running
    sum only needs to sort the daily totals.
    """

    def clamp_and_ceil_to_day(timestamp: Column) -> Column:
        clamped = least(timestamp, timestamp_literal(last_day + timedelta(days=1)))
        clamped = greatest(clamped, timestamp_literal(settings.start_date))
        return date_add(day_of(clamped - lit(timedelta(microseconds=1))), 1)

    coverage_key = [*PAIR_KEY, "limit_amount", ITEM_TYPE, _POLICY]
    coverages = (
        compare_items(spark, source_dir, settings, [*coverage_key, _EXPIRY])
        .qa.filter(~any_null(["quote_line_coverage_id", _EXPIRY]))
        .groupBy(*coverage_key)
        .agg(clamp_and_ceil_to_day(F.max(_EXPIRY)).alias("stop"))
        .withColumn("start", clamp_and_ceil_to_day(col(VERSION_TIME)))
        .filter("start < stop")
    )
    # The number of periods per policy is bounded by the number of (start, stop) date pairs.
    periods = coverages.groupBy(ITEM_TYPE, _POLICY, "start", "stop").agg(
        count("*").alias("coverages"), total("limit_amount").alias("total_limit")
    )
    policy_window = Window.partitionBy(ITEM_TYPE, _POLICY).orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        policy_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_delta(day: Column, policy_delta: int, sign: int) -> dict[str, object]:
        signed_totals = {
            name: col(name) * sign for name in ("coverages", "total_limit")
        }
        return {"day": day, "policies": policy_delta, **signed_totals}

    # Count a policy only for the part of a period that does not overlap its earlier periods.
    deltas = [
        build_delta(col("start"), 0, 1),
        build_delta(col("stop"), 0, -1),
        build_delta(greatest("start", "counted_until"), 1, 0),
        build_delta(greatest("stop", "counted_until"), -1, 0),
    ]
    daily_window = Window.partitionBy(ITEM_TYPE).orderBy("day")
    running_totals = (
        periods.withColumn("counted_until", max_previous_stop)
        .select(ITEM_TYPE, inline_rows(deltas))
        .groupBy(ITEM_TYPE, "day")
        .agg(*(F.sum(name).alias(name) for name in TOTALS_SCHEMA))
        .withColumns(
            {
                name: F.sum(name).over(daily_window).cast(dtype)
                for name, dtype in TOTALS_SCHEMA.items()
            }
        )
        .withColumn("next_step", lead("day").over(daily_window))
    )
    as_of_date = explode(sequence("day", date_sub("next_step", 1)))
    return running_totals.filter(col("coverages") > 0).select(
        as_of_date.alias("as_of_date"),
        col(ITEM_TYPE).alias("item_type"),
        *TOTALS_SCHEMA,
    )
