"""Change history of staging records across loads and policy versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from plumbline.functions.casts import indicator
from plumbline.functions.columns import any_null
from plumbline.functions.dates import OPEN_END_DATE, timestamp_literal
from plumbline.operators.skew import detect_hot_keys
from plumbline.operators.timeline import (
    as_of_join,
    lag_scan,
    validity_periods,
    apply_window_scans,
)
from plumbline.plans.insurance.tables import (
    LOAD_TIME,
    DEDUP_RULES,
    VERSION_KEY,
    read_deduplicated_staging,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

AMOUNT_KEY = DEDUP_RULES["pol_cov_amts"].key
# Columns compared to detect item changes between versions.
TRACKED_COLUMNS = ("sch_no", "item_ins_typ", "pol_ver_planloc_no", "pol_item_desc1")


@job
def coverage_amount_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each staged coverage row to its amounts as of the coverage's load time.

    This explains differences caused only by load timing. Amounts loaded later are ignored.
    """
    codings = read_table(spark, source_dir, "pol_cov_coding")
    amounts = read_table(spark, source_dir, "pol_cov_amts")
    return as_of_join(codings, amounts, AMOUNT_KEY, LOAD_TIME).select(
        *AMOUNT_KEY,
        col(LOAD_TIME).alias("coding_loaded"),
        col(f"state.{LOAD_TIME}").alias("amount_loaded"),
        "state.cov_amt",
        "state.deduct_amt",
    )


@job
def coverage_amount_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history of coverage amounts, with the latest period open-ended.

    A row only starts a new period if the limit or deductible changed. Overwrites
    `qa.coverage_amount_history`.
    """
    amounts = read_table(spark, source_dir, "pol_cov_amts")
    history = validity_periods(
        amounts, AMOUNT_KEY, LOAD_TIME, ["cov_amt", "deduct_amt"]
    ).select(
        *AMOUNT_KEY,
        col("period_no").cast("int"),
        "cov_amt",
        "deduct_amt",
        "valid_from",
        coalesce("valid_to", timestamp_literal(OPEN_END_DATE)).alias(
            "record_expiry_date"
        ),
        indicator(isnull("valid_to")).alias("audit_is_active_record"),
    )
    table = Warehouse(spark, settings.warehouse_dir).snapshot(
        "qa.coverage_amount_history"
    )
    return table.replace(history)


@job
def policy_version_changes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the items added, removed and changed between consecutive policy versions.

    Each item is compared with its own previous occurrence, so a large policy never ends up in a
    single partition. Only the per-version counts are then sorted within each policy.
    """
    item_key = ["pol_no", "pol_item_ins_no"]
    items = read_deduplicated_staging(
        spark, source_dir, "pol_item_ins", settings.start_date, TRACKED_COLUMNS
    )
    tracked_values = struct(*TRACKED_COLUMNS)
    lagged_items = apply_window_scans(
        items.filter(~any_null(item_key)),
        item_key,
        "pol_ver_dt",
        {
            "last_seen": lag_scan(col("pol_ver_dt")),
            "last_values": lag_scan(tracked_values),
        },
        detect_hot_keys(read_table(spark, source_dir, "pol_item_ins"), item_key),
    )
    # Within a version, only the items with the latest `last_seen` can be from the previous version.
    versions = materialize(
        lagged_items.groupBy(*VERSION_KEY, "last_seen")
        .agg(
            count("*").alias("items"),
            count_if(tracked_values != col("last_values")).alias("changed"),
        )
        .groupBy(*VERSION_KEY)
        .agg(
            F.sum("items").alias("size"),
            F.max(struct("last_seen", "items", "changed")).alias("recent"),
        )
    )
    lag_scans = {
        "previous_ver_dt": lag_scan(col("pol_ver_dt")),
        "was": lag_scan(col("size")),
    }
    lagged_versions = apply_window_scans(
        versions,
        ["pol_no"],
        "pol_ver_dt",
        lag_scans,
        detect_hot_keys(versions, ["pol_no"]),
    )
    is_carried_over = col("recent.last_seen") == col("previous_ver_dt")
    retained_count = when(is_carried_over, col("recent.items")).otherwise(0)
    changed_count = when(is_carried_over, col("recent.changed")).otherwise(0)
    return lagged_versions.filter(isnotnull("previous_ver_dt")).select(
        *VERSION_KEY,
        "previous_ver_dt",
        (col("size") - retained_count).alias("items_added"),
        (col("was") - retained_count).alias("items_removed"),
        changed_count.alias("items_changed"),
        (retained_count - changed_count).alias("items_unchanged"),
    )
