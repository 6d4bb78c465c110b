"""Root cause analysis that traces the most common delivery mismatches back to staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, floor, lit

from plumbline.functions.columns import any_null, first_matching_label
from plumbline.functions.dates import in_period
from plumbline.operators.rows import count_by_key
from plumbline.operators.skew import lookup_join
from plumbline.plans.insurance import mapping
from plumbline.plans.insurance.staging_audits import item_join_attrition
from plumbline.plans.insurance.tables import (
    MATCH_KEY,
    PAIR_KEY,
    VERSION_TIME,
    read_delivered_items,
)
from plumbline.plans.insurance.validation import compare_items
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table


@job
def limit_difference_causes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the likely cause of each limit mismatch between paired QA and DEV rows.

    `cause` is the first that applies: 'missing'; 'other_send', if a discarded staging record for
    the coverage has the delivered value; 'rounded', if that value is the floor or ceiling of the QA
    limit; otherwise 'unexplained'.
    """
    qa_limit = col("qa.limit_amount")
    dev_limit = col("dev.limit_amount")
    pairs = compare_items(spark, source_dir, settings).pairs(PAIR_KEY)
    mismatches = pairs.filter(~qa_limit.eqNullSafe(dev_limit)).withColumn(
        "limit_amount", dev_limit
    )
    join_key = [VERSION_TIME, "quote_line_coverage_id", "limit_amount"]
    staged_limits = (
        read_table(spark, source_dir, "pol_cov_amts")
        .withColumns({VERSION_TIME: col("pol_ver_dt"), **mapping.coverage_columns()})
        .select(*join_key, lit(True).alias("was_sent"))
        .distinct()
    )
    cause_conditions = {
        "missing": dev_limit.isNull(),
        "other_send": col("was_sent"),
        "rounded": dev_limit.isin(floor(qa_limit), ceil(qa_limit)),
    }
    return lookup_join(mismatches, staged_limits, join_key).select(
        *PAIR_KEY,
        qa_limit.alias("qa_limit"),
        dev_limit.alias("dev_limit"),
        first_matching_label(cause_conditions, "unexplained").alias("cause"),
    )


@job
def surplus_delivery_causes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the delivered item versions missing from the rebuilt table, with the cause of each.

    `cause` is 'null_key', 'before_start_date', 'not_staged', or the rebuild step that drops the
    item. Only keys are compared, so this is much cheaper than a rebuild.
    """
    delivered = read_delivered_items(spark, source_dir, settings.source_system)
    outcomes = (
        item_join_attrition(spark, source_dir, settings)
        .select("pol_item_ins_no", "pol_ver_dt", "outcome")
        .toDF(*MATCH_KEY, "outcome")
    )
    fallback_causes = {
        "null_key": any_null(MATCH_KEY),
        "before_start_date": ~in_period(VERSION_TIME, settings.start_date),
    }
    cause = coalesce("outcome", first_matching_label(fallback_causes, "not_staged"))
    return (
        count_by_key({"dev_rows": delivered}, MATCH_KEY)
        .join(outcomes, MATCH_KEY, "left")
        .select(*MATCH_KEY, "dev_rows", cause.alias("cause"))
        .filter(col("cause") != "built")
    )
