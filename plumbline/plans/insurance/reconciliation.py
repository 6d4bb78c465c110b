"""Reconciliation jobs that report differences between the rebuilt and delivered tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, lit, when

from plumbline.functions.columns import first_matching_label, total
from plumbline.functions.dates import day_of, month_start
from plumbline.functions.text import normalize_for_comparison
from plumbline.operators.reconcile import (
    cell_differences,
    summarize_column_differences,
    build_validation_report,
)
from plumbline.plans.insurance.tables import (
    DELIVERED_TABLE,
    ITEM_TYPE,
    MATCH_KEY,
    PAIR_KEY,
    VERSION_TIME,
)
from plumbline.plans.insurance.validation import compare_items
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.warehouse import Warehouse


@job
def reconcile_business_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each item version is in the rebuilt table, the delivered table or both.

    This includes keys found only in the delivered table, which the validation report ignores.
    """
    return compare_items(spark, source_dir, settings, MATCH_KEY).key_tally()


@job
def reconcile_unmatched_rows(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct rows found in only one table, to help diagnose a failed validation.

    Overwrites `findings.unmatched_rows`.
    """
    unmatched_df = compare_items(spark, source_dir, settings).unmatched_rows()
    table = Warehouse(spark, settings.warehouse_dir).snapshot("findings.unmatched_rows")
    return table.replace(unmatched_df)


@job
def reconcile_cell_differences(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair rows by item, version and coverage, and list every value that differs.

    Keys that are missing or have multiple distinct rows on either side are excluded.
    """
    return cell_differences(compare_items(spark, source_dir, settings).pairs(PAIR_KEY))


@job
def reconcile_column_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the differences between paired rows per column, to identify incorrect mappings."""
    return summarize_column_differences(
        compare_items(spark, source_dir, settings).pairs(PAIR_KEY)
    )


@job
def reconcile_by_day(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the three-step validation for each version day, to find the days to reload."""
    comparison = compare_items(spark, source_dir, settings)
    return build_validation_report(
        comparison.match_counts(by={"version_day": day_of(VERSION_TIME)})
    )


@job
def reconcile_ignoring_case(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the three-step validation while ignoring ASCII case and trailing spaces.

    This emulates a warehouse with a case-insensitive collation. The source system code is also
    normalized, so the delivered table is always read from the source, not the snapshot.
    """

    def normalize_strings(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: normalize_for_comparison(name)
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )

    comparison = compare_items(spark, source_dir, settings)
    delivered_df = normalize_strings(read_table(spark, source_dir, DELIVERED_TABLE))
    dev_df = delivered_df.filter(
        col("source_system_code")
        == normalize_for_comparison(lit(settings.source_system))
    )
    return build_validation_report(
        replace(
            comparison, qa=normalize_strings(comparison.qa), dev=dev_df
        ).match_counts()
    )


@job
def reconcile_limit_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare control totals of insured limits by month and item type, with subtotals.

    `total_level` is 'month_type', 'month' or 'all'. Subtotals are rolled up from the finest-grain
    aggregates rather than from the detail rows.
    """
    columns = [VERSION_TIME, ITEM_TYPE, "limit_amount"]
    combined_df = compare_items(spark, source_dir, settings, columns).stacked(columns)
    is_qa = col("side") == "QA"
    limit = col("limit_amount")
    month_type_totals = combined_df.groupBy(
        month_start(VERSION_TIME).alias("version_month"),
        col(ITEM_TYPE).alias("item_type"),
    ).agg(
        count_if(is_qa).alias("qa_rows"),
        count_if(~is_qa).alias("dev_rows"),
        total(when(is_qa, limit)).alias("qa_limit"),
        total(when(~is_qa, limit)).alias("dev_limit"),
    )
    levels = {
        "all": grouping("version_month") == 1,
        "month": grouping("item_type") == 1,
    }
    totals = month_type_totals.rollup("version_month", "item_type").agg(
        F.sum("qa_rows").alias("qa_rows"),
        F.sum("dev_rows").alias("dev_rows"),
        F.sum("qa_limit").cast("decimal(38,2)").alias("qa_limit"),
        F.sum("dev_limit").cast("decimal(38,2)").alias("dev_limit"),
        (F.sum("dev_limit") - F.sum("qa_limit"))
        .cast("decimal(38,2)")
        .alias("limit_difference"),
        first_matching_label(levels, "month_type").alias("total_level"),
    )
    return totals.select("total_level", *totals.columns[:-1])


@job
def policy_fingerprints(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fingerprint each policy's rebuilt and delivered rows, to compare without exchanging rows.

    Fingerprints are deterministic and independent of row order. Overwrites
    `qa.policy_fingerprints`.
    """
    fingerprints = compare_items(spark, source_dir, settings).fingerprints(
        "quote_policy_number"
    )
    table = Warehouse(spark, settings.warehouse_dir).snapshot("qa.policy_fingerprints")
    return table.replace(fingerprints)
