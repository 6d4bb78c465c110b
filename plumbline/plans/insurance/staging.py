"""Deduplicate staging tables, where a record may be loaded repeatedly, to one row per record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from plumbline.functions.dates import in_period
from plumbline.operators.dedup import deduplicate_by_key
from plumbline.operators.rows import union_labelled
from plumbline.plans.insurance.tables import (
    LOAD_TIME,
    DEDUP_RULES,
    VERSION_KEY,
    read_deduplicated_staging,
    filter_from_start_date,
)
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.warehouse import Warehouse

# Default transaction types used to filter policy versions.
INCLUDED_TRANSACTION_TYPES = ("22", "23", "24")


def store_staging(
    warehouse: Warehouse,
    source_dir: str,
    settings: Settings,
    load_id: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the five deduplicated tables in the `qa` schema and return them by name."""

    def write_table(name: str) -> DataFrame:
        deduplicated_df = read_deduplicated_staging(
            warehouse.spark, source_dir, name, settings.start_date
        )
        return warehouse.snapshot(f"qa.{name}", DEDUP_RULES[name].bucket_by).replace(
            deduplicated_df, load_id
        )

    warehouse.ensure_schema("qa")
    output_tables = run_concurrently(
        warehouse.spark, [partial(write_table, name) for name in DEDUP_RULES]
    )
    return dict(zip(DEDUP_RULES, output_tables, strict=True))


@job
def rebuild_staging_tables(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the five deduplicated staging tables and report their row counts.

    Locations and items keep the earliest row by load time; coverages, amounts and units keep the
    latest. For each table, the report counts rows read, rows on or after the start date, and rows
    and distinct policies written.
    """
    output_tables = store_staging(
        Warehouse(spark, settings.warehouse_dir), source_dir, settings
    )
    in_window = in_period("pol_ver_dt", settings.start_date)
    input_counts = {
        name: read_table(spark, source_dir, name).agg(
            count("*").alias("rows_read"), count_if(in_window).alias("rows_in_window")
        )
        for name in output_tables
    }
    output_counts = {
        name: df.agg(
            count("*").alias("rows_kept"),
            count_distinct("pol_no").alias("policies_kept"),
        )
        for name, df in output_tables.items()
    }
    label_column = "table_name"
    return union_labelled(input_counts, label_column).join(
        union_labelled(output_counts, label_column), label_column
    )


@job
def earliest_items(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest staged row for each insured item and policy version."""
    return read_deduplicated_staging(
        spark, source_dir, "pol_item_ins", settings.start_date
    )


@job
def latest_coverage_amounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest staged limit and deductible for each coverage and policy version."""
    return read_deduplicated_staging(
        spark, source_dir, "pol_cov_amts", settings.start_date
    )


@job
def policy_versions_by_transaction(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    transaction_types: tuple[str, ...] = INCLUDED_TRANSACTION_TYPES,
) -> DataFrame:
    """Return the policy versions whose latest staged row has a type in `transaction_types`.

    The filter runs after deduplication, so a version corrected to another type is excluded.
    """
    staged_df = filter_from_start_date(
        read_table(spark, source_dir, "pol_ver"), settings.start_date
    )
    versions = deduplicate_by_key(staged_df, VERSION_KEY, LOAD_TIME, latest=True)
    return versions.filter(col("pol_tx_typ").isin(list(transaction_types)))
