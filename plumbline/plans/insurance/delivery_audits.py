"""Audits of the delivered table that do not require a rebuild."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from plumbline.operators.profile import profile_candidate_keys, profile_columns
from plumbline.operators.ranking import stratified_sample
from plumbline.operators.rows import fill_missing_labels
from plumbline.plans.insurance import mapping
from plumbline.plans.insurance.tables import (
    ITEM_ID,
    ITEM_TYPE,
    MATCH_KEY,
    read_delivered_items,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings

KEY_CANDIDATE_COLUMNS = (
    "policy_transaction_effective_date",
    "record_effective_date",
    "quote_line_coverage_id",
    "model_name",
)


@job
def profile_delivered_columns(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every column of the delivered table: nulls, blanks, distinct values and lengths."""
    return profile_columns(
        read_delivered_items(spark, source_dir, settings.source_system)
    )


@job
def delivered_rule_violations(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per column, the delivered values that violate the mapping rules.

    A single scan finds populated placeholder columns, untruncated text and incorrect constants. It
    is also the only check of the two audit flags, which the reconciliation excludes.
    """
    rules = mapping.rule_violation_conditions()
    violations = [
        when(condition, name)
        for conditions in rules.values()
        for name, condition in conditions.items()
    ]
    violation_counts = (
        read_delivered_items(spark, source_dir, settings.source_system)
        .select(explode(array_compact(array(*violations))).alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("violating_rows"))
    )
    labels = [
        {"column_name": name, "rule": rule} for rule in rules for name in rules[rule]
    ]
    return fill_missing_labels(violation_counts, labels, ["violating_rows"])


@job
def business_key_candidates(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    columns: tuple[str, ...] = KEY_CANDIDATE_COLUMNS,
) -> DataFrame:
    """Test which columns, combined with the item id, come closest to a unique key of the delivery.

    Exact duplicates count once, since no key could distinguish them.
    """
    delivered = read_delivered_items(spark, source_dir, settings.source_system)
    return profile_candidate_keys(delivered, [ITEM_ID], columns)


@job
def delivered_audit_sample(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    share: Fraction = Fraction(1, 100),
    seed: int = 0,
) -> DataFrame:
    """Draw a seeded random sample of item versions, stratified by item type, for manual review."""
    delivered = read_delivered_items(spark, source_dir, settings.source_system)
    item_versions = delivered.select(col(ITEM_TYPE).alias("item_type"), *MATCH_KEY)
    return stratified_sample(item_versions, ["item_type"], share, seed)
