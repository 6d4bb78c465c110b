"""Rebuild the scheduled item table from the staging and quote tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from plumbline.functions.columns import all_of, any_null, alias_columns
from plumbline.operators.conform import conform_to_schema
from plumbline.operators.rows import distinct_wide, union_all
from plumbline.operators.skew import detect_hot_keys_batch, join_children, lookup_join
from plumbline.plans.insurance import mapping
from plumbline.plans.insurance.tables import (
    COVERAGE_KEY,
    DELIVERED_TABLE,
    ITEM_KEY,
    LOAD_TIME,
    LOCATION_KEY,
    MATCH_KEY,
    DEDUP_RULES,
    STAGING_TABLES,
    TARGET_COLUMNS,
    VERSION_KEY,
    read_integration_records,
    read_deduplicated_staging,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

QA_TABLE = "qa.schedule_items"


class HotKeys(NamedTuple):
    """Predicates that match skewed item, location and policy version join keys."""

    items: Column | None
    locations: Column | None
    versions: Column | None


def rebuild_items(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    columns: Sequence[str] = TARGET_COLUMNS,
    staging: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build the distinct QA scheduled item rows from deduplicated staging and select `columns`.

    `staging` optionally supplies the five deduplicated tables and may also override `pol_ver`.
    Items are unique by key and every table joined to them is distinct, so the wide result needs
    no further deduplication.
    """
    source_columns = [
        mapping.ITEM_COLUMN_MAPPING[name]
        for name in columns
        if name in mapping.ITEM_COLUMN_MAPPING
    ]
    required_columns = {"pol_item_ins": [*LOCATION_KEY, "sch_no", *source_columns]}
    skew_inputs = staging or {
        name: read_table(spark, source_dir, name) for name in DEDUP_RULES
    }
    quotes = _quote_records(spark, source_dir, settings.source_system)
    hot_keys = _detect_staging_hot_keys(
        skew_inputs, quotes, ["pol_cov_coding", "ii_rec"]
    )
    staging = staging or {
        name: read_deduplicated_staging(
            spark, source_dir, name, settings.start_date, required_columns.get(name)
        )
        for name in DEDUP_RULES
    }
    staging = {"pol_ver": read_table(spark, source_dir, "pol_ver"), **staging}
    coverages = _join_coverage_amounts(
        staging["pol_cov_coding"], staging["pol_cov_amts"]
    )

    items = _select_scheduled_items(staging["pol_item_ins"], columns)
    if mapping.DESCRIPTION_MAPPING.keys().isdisjoint(columns):
        df = _place(items, staging, quotes, hot_keys)
    else:
        df = _join_locations_by_key(items, staging, quotes, hot_keys)
    return _conform_to_target_schema(
        _join_item_details(df, coverages, staging, quotes, hot_keys), settings, columns
    )


def build_items_from_staging(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    input_tables: Mapping[str, DataFrame],
    unique_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Build distinct scheduled item rows from five staging tables that may have duplicate keys.

    `unique_keys` maps tables to their known unique keys, which avoids shuffles without changing
    the result. If items are unique by key, the result is eagerly materialized to scratch storage.
    """
    unique_keys = unique_keys or {}

    def is_unique(name: str, key: Sequence[str]) -> bool:
        return name in unique_keys and set(unique_keys[name]) <= set(key)

    raw_tables = {name: read_table(spark, source_dir, name) for name in STAGING_TABLES}
    staging = raw_tables | {
        name: df.drop(LOAD_TIME) for name, df in input_tables.items()
    }
    quotes = _quote_records(spark, source_dir, settings.source_system)
    hot_keys = _detect_staging_hot_keys(
        raw_tables, quotes, ["pol_item_ins", "pol_cov_coding", "pol_cov_amts", "ii_rec"]
    )
    codings = staging["pol_cov_coding"]
    amounts = staging["pol_cov_amts"]
    amount_key = unique_keys.get("pol_cov_amts")
    if is_unique("pol_cov_amts", COVERAGE_KEY) and is_unique(
        "pol_cov_coding", amount_key
    ):
        coverages = _join_coverage_amounts(codings, amounts, amount_key)
    else:
        coverages = join_children(
            codings.distinct(), amounts, COVERAGE_KEY, hot_keys.items
        )

    def build_target_rows(items_with_locations: DataFrame) -> DataFrame:
        df = _join_item_details(
            items_with_locations, coverages, staging, quotes, hot_keys
        )
        return _conform_to_target_schema(df, settings, TARGET_COLUMNS)

    items = _select_scheduled_items(staging["pol_item_ins"], TARGET_COLUMNS)
    if not is_unique("pol_item_ins", ITEM_KEY):
        return distinct_wide(
            build_target_rows(_place(items.distinct(), staging, quotes, hot_keys))
        )
    df = materialize(
        build_target_rows(_join_locations_by_key(items, staging, quotes, hot_keys))
    )
    # Rows are distinct within an item. Only truncated policy numbers cause duplicates across items.
    may_be_duplicate = (
        length("quote_policy_number") >= mapping.COLUMN_WIDTHS["quote_policy_number"]
    )
    return df.filter(~may_be_duplicate).union(
        distinct_wide(df.filter(may_be_duplicate))
    )


@job
def build_schedule_items(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the 50-column scheduled item table, independently of the delivered one.

    A scheduled item must have a matching policy version, quote header and quote line. It produces
    one row per combination of header, location, coverage and unit. Overwrites
    `qa.schedule_items`.
    """
    table = Warehouse(spark, settings.warehouse_dir).snapshot(QA_TABLE)
    return table.replace(rebuild_items(spark, source_dir, settings))


@job
def schedule_items_from_raw(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build scheduled items from raw staging to measure the effect of skipping deduplication.

    Each combination of distinct staged records produces a row, and no start date filter applies.
    Overwrites `qa.schedule_items_from_raw` and returns the row, policy, coverage and limit counts
    per item version.
    """
    raw_tables = {name: read_table(spark, source_dir, name) for name in DEDUP_RULES}
    table = Warehouse(spark, settings.warehouse_dir).snapshot(
        "qa.schedule_items_from_raw"
    )
    return (
        table.replace(build_items_from_staging(spark, source_dir, settings, raw_tables))
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("quote_policy_number").alias("policies"),
            count_distinct("quote_line_coverage_id").alias("coverages"),
            count_distinct("limit_amount").alias("limits"),
            count_if(col("audit_is_active_record") == "1").alias("active_rows"),
        )
    )


def _join_coverage_amounts(
    codings: DataFrame,
    amounts: DataFrame,
    record_key: Sequence[str] = tuple(DEDUP_RULES["pol_cov_coding"].key),
) -> DataFrame:
    """Left join deduplicated coverages to amounts, which are null unless the full key matches.

    Both tables are unique and already partitioned by their shared record key. Joining on that key
    alone and comparing the remaining coverage key columns afterwards avoids another shuffle.
    """
    key_aliases = {
        name: f"amount_{name}" for name in COVERAGE_KEY if name not in record_key
    }
    same_item = all_of(
        col(coding_col) == col(amount_col)
        for coding_col, amount_col in key_aliases.items()
    )
    return codings.join(
        amounts.withColumnsRenamed(key_aliases), list(record_key), "left"
    ).select(
        *COVERAGE_KEY,
        *[when(same_item, col(name)).alias(name) for name in ("cov_amt", "deduct_amt")],
    )


def _quote_records(
    spark: SparkSession, source_dir: str, source_system: str
) -> dict[str, DataFrame]:
    headers = read_integration_records(spark, source_dir, "quote_header", source_system)
    lines = read_integration_records(spark, source_dir, "quote_line", source_system)
    return {
        "headers": headers.select(
            *VERSION_KEY, *alias_columns(mapping.header_columns())
        ),
        "lines": lines.select(*ITEM_KEY),
    }


def _detect_staging_hot_keys(
    staging: Mapping[str, DataFrame],
    quotes: Mapping[str, DataFrame],
    item_tables: Sequence[str],
) -> HotKeys:
    """Detect hot keys in the locations, quote headers and `item_tables` in a single Spark job."""
    skew_inputs = [
        (union_all(staging[name].select(*ITEM_KEY) for name in item_tables), ITEM_KEY),
        (staging["pol_ver_planloc"], LOCATION_KEY),
        (quotes["headers"], VERSION_KEY),
    ]
    hot_keys = HotKeys(
        *detect_hot_keys_batch(
            [(df.filter(~any_null(keys)), keys) for df, keys in skew_inputs]
        )
    )
    if hot_keys.items is None and (
        hot_keys.locations is not None or hot_keys.versions is not None
    ):
        # Address or header fan-out multiplies an item's rows, so item joins need skew handling too.
        return hot_keys._replace(items=lit(False))
    return hot_keys


def _select_scheduled_items(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select scheduled items' keys and target columns, truncating long strings before any join."""
    target_columns = alias_columns(mapping.item_columns(columns))
    return items.filter(col("sch_no") > 0).select(
        *ITEM_KEY, "pol_ver_planloc_no", *target_columns
    )


def _place(
    items: DataFrame,
    staging: Mapping[str, DataFrame],
    quotes: Mapping[str, DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add headers and addresses to items with a matching policy version, using skew-aware joins."""
    versions = staging["pol_ver"].select(*VERSION_KEY).distinct()
    matched_headers = lookup_join(
        quotes["headers"].distinct(), versions, VERSION_KEY, "left_semi"
    )
    addresses = staging["pol_ver_planloc"].select(
        *LOCATION_KEY, *alias_columns(mapping.location_columns())
    )
    df = lookup_join(items, matched_headers, VERSION_KEY, "inner")
    if hot_keys.locations is None:
        return lookup_join(df, addresses.distinct(), LOCATION_KEY)
    return join_children(df, addresses, LOCATION_KEY, hot_keys.locations)


def _join_locations_by_key(
    items: DataFrame,
    staging: Mapping[str, DataFrame],
    quotes: Mapping[str, DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Run `_place` on key columns only, then rejoin the wide columns. Item keys must be unique."""
    keys_with_locations = _place(
        items.select(*ITEM_KEY, "pol_ver_planloc_no"), staging, quotes, hot_keys
    )
    return _join_item_lookup(
        keys_with_locations, items.drop("pol_ver_planloc_no"), hot_keys
    )


def _join_item_lookup(
    df: DataFrame, item_lookup: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    if hot_keys.items is None:
        return df.join(item_lookup, ITEM_KEY)
    return lookup_join(df, item_lookup, ITEM_KEY, "inner")


def _join_item_details(
    df: DataFrame,
    coverages: DataFrame,
    staging: Mapping[str, DataFrame],
    quotes: Mapping[str, DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Filter to items that have a quote line, then join their coverages and units.

    Without hot keys, all joins on the item key share one shuffle, and fan-out occurs only after it.
    The location dimension and crosswalk are skipped because no target column depends on them.
    """
    coverages = coverages.select(*ITEM_KEY, *alias_columns(mapping.coverage_columns()))
    units = staging["ii_rec"].select(*ITEM_KEY, *alias_columns(mapping.unit_columns()))
    df = _join_item_lookup(df, quotes["lines"].distinct(), hot_keys)
    df = join_children(df, coverages, ITEM_KEY, hot_keys.items)
    return join_children(df, units, ITEM_KEY, hot_keys.items)


def _conform_to_target_schema(
    df: DataFrame, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    df = df.withColumns(mapping.constant_columns(settings.source_system))
    return conform_to_schema(
        df,
        {name: SCHEMAS[DELIVERED_TABLE][name] for name in columns},
        mapping.PLACEHOLDER_COLUMNS,
    )
