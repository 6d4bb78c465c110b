"""Repair a copy of the delivered table using the rebuilt rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from plumbline.operators.rows import union_all, fill_missing_labels
from plumbline.operators.skew import detect_hot_keys, lookup_join, salted_lookup_join
from plumbline.plans.insurance.tables import DELIVERED_TABLE, MATCH_KEY
from plumbline.plans.insurance.validation import compare_items
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse

REPAIRED_TABLE = "qa.repaired_items"
REMOVED_TABLE = "qa.removed_items"
MERGE_ACTIONS = ("inserted", "deleted", "unchanged", "replaced", "other_source")


@job
def repair_delivered_items(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the rebuilt rows into a copy of the delivered table, by item version.

    `qa.repaired_items` starts as a copy of the delivered table. If a key's rows differ from QA's in
    any way, they are archived in `qa.removed_items` and then replaced with QA's. Rows from other
    source systems are preserved. Returns key counts and before/after row counts per merge action.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    table = warehouse.snapshot(REPAIRED_TABLE)
    removed_log = warehouse.log(REMOVED_TABLE, SCHEMAS[DELIVERED_TABLE])
    comparison = compare_items(spark, source_dir, settings)
    create_copy = partial(table.create, read_table(spark, source_dir, DELIVERED_TABLE))
    existing_df, qa_df = run_concurrently(
        spark,
        [
            table.read if table.exists() else create_copy,
            partial(materialize, comparison.qa),
        ],
    )
    matches_source = col("source_system_code").eqNullSafe(settings.source_system)
    dev_df = existing_df.filter(matches_source)
    other_source_df = existing_df.filter(~matches_source)

    actions = materialize(replace(comparison, qa=qa_df, dev=dev_df).merge_actions())
    changed_keys = actions.filter(col("merge_action") != "unchanged").select(*MATCH_KEY)
    if not changed_keys.isEmpty():
        hot_keys = detect_hot_keys(dev_df, MATCH_KEY)
        outdated_df, unchanged_df = (
            salted_lookup_join(dev_df, changed_keys, MATCH_KEY, how, hot_keys)
            for how in ("left_semi", "left_anti")
        )
        # Use the current snapshot's token so a failure between the writes causes no duplicates.
        removed_log.append(outdated_df, table.current_load().token)
        table.replace(
            union_all(
                [
                    other_source_df,
                    unchanged_df,
                    lookup_join(qa_df, changed_keys, MATCH_KEY, "left_semi"),
                ]
            )
        )

    other_source_actions = other_source_df.groupBy(*MATCH_KEY).agg(
        count("*").alias("qa_rows"),
        count("*").alias("dev_rows"),
        lit("other_source").alias("merge_action"),
    )
    summary = (
        union_all([actions, other_source_actions])
        .groupBy("merge_action")
        .agg(
            count("*").alias("key_count"),
            F.sum("dev_rows").alias("rows_before"),
            F.sum("qa_rows").alias("rows_after"),
        )
    )
    labels = [{"merge_action": action} for action in MERGE_ACTIONS]
    return fill_missing_labels(
        summary, labels, ["key_count", "rows_before", "rows_after"]
    )
