"""Incremental refresh of scheduled items that rebuilds only those affected by new loads."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, when

from plumbline.functions.dates import in_period, timestamp_literal
from plumbline.operators.reconcile import Comparison
from plumbline.operators.rows import union_all
from plumbline.operators.skew import lookup_join
from plumbline.plans.insurance.incremental import (
    DEFAULT_ZONE,
    INITIAL_WATERMARK,
    JobControl,
)
from plumbline.plans.insurance.schedule_items import rebuild_items
from plumbline.plans.insurance.tables import (
    DELIVERED_TABLE,
    LOAD_TIME,
    LOCATION_KEY,
    MATCH_KEY,
    DEDUP_RULES,
    STAGING_TABLES,
    TARGET_COLUMNS,
    VERSION_KEY,
    VERSION_TIME,
    filter_from_start_date,
)
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.layout import WeeklyPartitioning
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse, make_load_id

# The key of an item version, using staging column names.
ITEM_VERSION_KEY = DEDUP_RULES["pol_item_ins"].sort_key
# Staging tables in which the latest row per key determines the parent item.
ITEM_CHILD_TABLES = ("pol_cov_coding", "pol_cov_amts", "ii_rec")
CHANGES_SCHEMA = {
    **{name: SCHEMAS[DELIVERED_TABLE][name] for name in MATCH_KEY},
    "change_type": "string",
    "rows_added": "bigint",
    "rows_removed": "bigint",
    "rows_after": "bigint",
}

StagingTables = Mapping[str, DataFrame]


@job
def refresh_schedule_items(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    first_mark: datetime = datetime(2024, 10, 3),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Refresh the scheduled items table with the staging rows loaded after the watermark.

    The first run builds `<zone>.schedule_items` from rows loaded up to `first_mark` or with a null
    load time. Every run then rebuilds the item versions that newer rows can affect, upserts those
    that changed, and only then advances the watermark. The changes are appended to
    `<zone>.schedule_item_changes` and returned; the result is empty if there is no new data.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    control = JobControl(warehouse, "refresh_schedule_items", zone)
    partitioning = WeeklyPartitioning(VERSION_TIME)
    table = warehouse.keyed(
        f"{zone}.schedule_items", SCHEMAS[DELIVERED_TABLE], MATCH_KEY, partitioning
    )
    change_log = warehouse.log(f"{zone}.schedule_item_changes", CHANGES_SCHEMA)
    raw_tables = {
        name: filter_from_start_date(
            read_table(spark, source_dir, name), settings.start_date
        )
        for name in STAGING_TABLES
    }

    if control.runs().isEmpty():
        if not table.has_load(initial_load_id := make_load_id(first_mark)):
            initial_tables = {
                name: df.filter(~_is_after_watermark(first_mark))
                for name, df in raw_tables.items()
            }
            table.upsert(
                _rebuild(spark, source_dir, settings, initial_tables), initial_load_id
            )
        control.record(
            table.read_load(initial_load_id), INITIAL_WATERMARK, first_mark, 0
        )

    watermark, rows_written = control.progress()
    load_times = union_all(
        df.select(LOAD_TIME, "pol_ver_dt") for df in raw_tables.values()
    )
    end, min_version_time = (
        load_times.filter(_is_after_watermark(watermark))
        .agg(F.max(LOAD_TIME), F.min("pol_ver_dt"))
        .first()
    )
    if end is None:
        return change_log.read_load()
    load_id = make_load_id(watermark, end)
    if not table.has_load(load_id):
        # Versions are independent, so skip those older than the earliest version with new rows.
        raw_tables = {
            name: df.filter(in_period("pol_ver_dt", min_version_time))
            for name, df in raw_tables.items()
        }
        affected_keys = materialize(_affected_items(raw_tables, watermark))
        rebuilt_df = materialize(
            _rebuild(
                spark,
                source_dir,
                settings,
                _staged_rows_for_items(raw_tables, affected_keys),
            )
        )
        existing_df = table.read(touched_by=affected_keys.toDF(*MATCH_KEY))
        change_log.append(_summarize_changes(existing_df, rebuilt_df), load_id)
        table.upsert(
            lookup_join(
                rebuilt_df, change_log.read_load(load_id), MATCH_KEY, "left_semi"
            ),
            load_id,
        )
    control.record(table.read_load(load_id), watermark, end, rows_written)
    return change_log.read_load(load_id)


def _is_after_watermark(watermark: datetime) -> Column:
    return isnotnull(LOAD_TIME) & (col(LOAD_TIME) > timestamp_literal(watermark))


def _rebuild(
    spark: SparkSession, source_dir: str, settings: Settings, raw_tables: StagingTables
) -> DataFrame:
    def materialize_deduplicated(name: str) -> DataFrame:
        return materialize(DEDUP_RULES[name].keep_one(raw_tables[name]))

    deduplicated_dfs = run_concurrently(
        spark, [partial(materialize_deduplicated, name) for name in DEDUP_RULES]
    )
    staging = dict(raw_tables) | dict(zip(DEDUP_RULES, deduplicated_dfs, strict=True))
    return rebuild_items(spark, source_dir, settings, staging=staging)


def _null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` that match `right` on `keys`, using null-safe equality."""
    return lookup_join(
        left, right.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def _affected_items(raw_tables: StagingTables, watermark: datetime) -> DataFrame:
    """Return the keys of item versions that rows loaded after the watermark may affect.

    A newer coverage, amount or unit row can reassign the record, affecting its previous item too.
    Items, locations and policy versions count only if new, as deduplication keeps their first row.
    """

    def find_new_records(name: str, keys: Sequence[str]) -> DataFrame:
        df = raw_tables[name]
        is_newly_loaded = _is_after_watermark(watermark)
        existing_keys = df.filter(~is_newly_loaded).select(*keys).distinct()
        return lookup_join(
            df.filter(is_newly_loaded),
            existing_keys,
            keys,
            "left_anti",
            nulls_match=True,
        )

    items = raw_tables["pol_item_ins"]
    new_locations = find_new_records(
        "pol_ver_planloc", DEDUP_RULES["pol_ver_planloc"].key
    )
    affected_dfs = [
        find_new_records("pol_item_ins", ITEM_VERSION_KEY),
        _null_safe_semi_join(
            items, find_new_records("pol_ver", VERSION_KEY), VERSION_KEY
        ),
        _null_safe_semi_join(items, new_locations, LOCATION_KEY),
        *(
            _null_safe_semi_join(
                raw_tables[name],
                raw_tables[name].filter(_is_after_watermark(watermark)),
                DEDUP_RULES[name].key,
            )
            for name in ITEM_CHILD_TABLES
        ),
    ]
    return union_all(df.select(*ITEM_VERSION_KEY) for df in affected_dfs).distinct()


def _staged_rows_for_items(
    raw_tables: StagingTables, item_keys: DataFrame
) -> StagingTables:
    """Return all staged rows of every record ever linked to the given items or their locations."""
    items = _null_safe_semi_join(
        raw_tables["pol_item_ins"], item_keys, ITEM_VERSION_KEY
    )
    linked_rows = {
        name: _null_safe_semi_join(raw_tables[name], item_keys, ITEM_VERSION_KEY)
        for name in ITEM_CHILD_TABLES
    }
    linked_rows["pol_ver_planloc"] = _null_safe_semi_join(
        raw_tables["pol_ver_planloc"], items, LOCATION_KEY
    )
    dedup_candidates = {
        name: _null_safe_semi_join(
            raw_tables[name], linked_rows[name], DEDUP_RULES[name].key
        )
        for name in linked_rows
    }
    return {"pol_ver": raw_tables["pol_ver"], "pol_item_ins": items, **dedup_candidates}


def _summarize_changes(existing_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    in_rebuilt = col("qa_rows") > 0
    in_existing = col("dev_rows") > 0
    return (
        Comparison(rebuilt_df, existing_df, MATCH_KEY, TARGET_COLUMNS)
        .row_tally()
        .groupBy(*MATCH_KEY)
        .agg(
            when(bool_or(in_existing), "updated")
            .otherwise("inserted")
            .alias("change_type"),
            count_if(~in_existing).alias("rows_added"),
            count_if(~in_rebuilt).alias("rows_removed"),
            count_if(in_rebuilt).alias("rows_after"),
        )
        .filter(col("rows_added") + col("rows_removed") > 0)
    )
