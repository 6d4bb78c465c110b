"""Keys, deduplication rules and readers for the insurance source tables."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.dates import in_period
from plumbline.operators.dedup import deduplicate_by_key
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS

LOAD_TIME = "audit_stage_insert_time"

# Join keys between staging tables.
VERSION_KEY = ["pol_no", "pol_ver_dt"]
LOCATION_KEY = [*VERSION_KEY, "pol_ver_planloc_no"]
ITEM_KEY = [*VERSION_KEY, "pol_item_ins_no"]
COVERAGE_KEY = [*ITEM_KEY, "pol_cov_no"]

DELIVERED_TABLE = "quote_line_schedule_item"
ITEM_ID = "quote_line_scheduled_item_unique_key"
VERSION_TIME = "record_effective_date"
ITEM_TYPE = "schedule_item_type_source_code"
# The declared business key. It omits the coverage, so it is not unique for multi-coverage items.
BUSINESS_KEY = [ITEM_ID, "policy_transaction_effective_date", VERSION_TIME]
# QA and DEV are matched on MATCH_KEY; individual rows are paired on the finer-grained PAIR_KEY.
MATCH_KEY = [ITEM_ID, VERSION_TIME]
PAIR_KEY = [*MATCH_KEY, "quote_line_coverage_id"]
TARGET_COLUMNS = list(SCHEMAS[DELIVERED_TABLE])
COMPARED_COLUMNS = [name for name in TARGET_COLUMNS if not name.startswith("audit_")]


class DedupRule(NamedTuple):
    """Deduplication key, ordering and bucketing for a staging table."""

    record_no: str
    latest_wins: bool
    bucket_by_policy: bool = False

    @property
    def key(self) -> list[str]:
        """The record key. It omits the policy, so records from different policies can collide."""
        return ["pol_ver_dt", self.record_no]

    @property
    def sort_key(self) -> list[str]:
        """The record key with the more selective column first, which Spark sorts faster."""
        return [self.record_no, "pol_ver_dt"]

    @property
    def bucket_by(self) -> list[str]:
        """The bucketing columns for the deduplicated table."""
        return ["pol_no", *self.key] if self.bucket_by_policy else self.sort_key

    def keep_one(self, df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        """Deduplicate on `key` (default: the record key), keeping the earliest or latest row."""
        return deduplicate_by_key(
            df, key or self.sort_key, LOAD_TIME, latest=self.latest_wins
        )


DEDUP_RULES = {
    "pol_ver_planloc": DedupRule(
        "planloc_no", latest_wins=False, bucket_by_policy=True
    ),
    "pol_item_ins": DedupRule(
        "pol_item_ins_no", latest_wins=False, bucket_by_policy=True
    ),
    "pol_cov_coding": DedupRule("pol_cov_no", latest_wins=True),
    "pol_cov_amts": DedupRule("pol_cov_no", latest_wins=True),
    "ii_rec": DedupRule("rec_serial_no", latest_wins=True),
}
STAGING_TABLES = ["pol_ver", *DEDUP_RULES]


def filter_from_start_date(df: DataFrame, start_date: date) -> DataFrame:
    """Filter to policy versions dated on or after `start_date`. Null dates are dropped."""
    return df.filter(in_period("pol_ver_dt", start_date))


def read_deduplicated_staging(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    start_date: date,
    required_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read a staging table from `start_date` onward, deduplicated to one row per record key.

    Ties are broken in schema order, so columns after the last required column cannot affect the
    required values. They are pruned from the scan.
    """
    rule = DEDUP_RULES[table_name]
    columns = list(SCHEMAS[table_name])
    last_index = max(map(columns.index, [*rule.key, *(required_columns or columns)]))
    pruned_columns = [
        column for column in columns[last_index + 1 :] if column != LOAD_TIME
    ]
    return rule.keep_one(
        filter_from_start_date(
            read_table(spark, source_dir, table_name), start_date
        ).drop(*pruned_columns)
    )


def filter_source_system(df: DataFrame, source_system: str) -> DataFrame:
    """Filter to rows whose source system code exactly matches `source_system`."""
    return df.filter(col("source_system_code") == source_system)


def read_delivered_items(
    spark: SparkSession, source_dir: str, source_system: str
) -> DataFrame:
    """Read the delivered (DEV) table for one source system."""
    return filter_source_system(
        read_table(spark, source_dir, DELIVERED_TABLE), source_system
    )


def read_integration_records(
    spark: SparkSession, source_dir: str, entity: str, source_system: str
) -> DataFrame:
    """Read one entity from the integration zone, renaming its key columns to match staging."""
    records = filter_source_system(
        read_table(spark, source_dir, "intg_record"), source_system
    )
    return records.filter(col("entity") == entity).withColumnsRenamed(
        {
            "quote_policy_number": "pol_no",
            "policy_version_date": "pol_ver_dt",
            "quote_coverable_id": "pol_item_ins_no",
            "geographical_location_id": "loc_no",
        }
    )
