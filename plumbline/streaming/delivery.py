"""Streaming validation and reconciliation of delivered scheduled items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from plumbline.functions.columns import any_null, pack_struct, total
from plumbline.functions.dates import day_of
from plumbline.operators.skew import detect_hot_keys, salted_lookup_join
from plumbline.plans.insurance.schedule_items import rebuild_items
from plumbline.plans.insurance.tables import (
    BUSINESS_KEY,
    COMPARED_COLUMNS,
    DELIVERED_TABLE,
    MATCH_KEY,
    VERSION_TIME,
    filter_source_system,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.layout import WeeklyPartitioning
from plumbline.sources.schemas import SCHEMAS
from plumbline.streaming.runner import StreamRun
from plumbline.streaming.state import add_to_totals

FINDINGS_SCHEMA = {**SCHEMAS[DELIVERED_TABLE], "finding": "string"}
DAILY_COUNTS_SCHEMA = {
    "version_day": "date",
    "dev_rows": "bigint",
    "identical_rows": "bigint",
    "differing_rows": "bigint",
    "unknown_rows": "bigint",
}


@job
def stream_key_alerts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the duplicate-key and null-key checks on delivered rows as they arrive.

    `live.key_alerts` holds each business key that contains a null or occurs more than once.
    """
    run = StreamRun(spark, source_dir, settings, "key_alerts")
    alerts_df = (
        filter_source_system(run.read(DELIVERED_TABLE), settings.source_system)
        .groupBy(*BUSINESS_KEY)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {"has_null": any_null(BUSINESS_KEY), "is_duplicate": col("row_count") > 1}
        )
        .filter(col("has_null") | col("is_duplicate"))
    )
    table = run.warehouse.keyed("live.key_alerts", dict(alerts_df.dtypes), BUSINESS_KEY)
    run.drain(alerts_df, table.upsert, [table])
    return table.read()


@job
def stream_delivery_reconcile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile delivered rows against the rebuilt table as they arrive and maintain daily counts.

    Each row is identical to a rebuilt row, 'differing' (only the key matches), or 'unknown' (no key
    matches). The last two are appended to `findings.streamed_rows`, and `live.delivery_tallies`
    counts all three. The QA table is built on the first run and never refreshed. It is partitioned
    by version week, so each batch reads only the weeks it needs.
    """
    run = StreamRun(spark, source_dir, settings, "delivery_reconcile")
    expected_schema = {
        name: SCHEMAS[DELIVERED_TABLE][name] for name in COMPARED_COLUMNS
    }
    weekly_layout = WeeklyPartitioning(VERSION_TIME)
    expected_table = run.warehouse.snapshot(
        "live.expected_items", schema=expected_schema, layout=weekly_layout
    )
    if not expected_table.exists():
        expected_table.create(
            rebuild_items(spark, source_dir, settings).select(*COMPARED_COLUMNS)
        )
    findings_table = run.warehouse.log("findings.streamed_rows", FINDINGS_SCHEMA)
    counts_table = run.warehouse.keyed(
        "live.delivery_tallies", DAILY_COUNTS_SCHEMA, ["version_day"]
    )

    def reconcile_batch(batch_df: DataFrame, load_id: str) -> None:
        findings_table.append(
            _find_mismatches(batch_df, expected_table.read(touched_by=batch_df)),
            load_id,
        )
        add_to_totals(
            counts_table,
            _daily_counts(batch_df, findings_table.read_load(load_id)),
            load_id,
        )

    run.drain(
        filter_source_system(run.read(DELIVERED_TABLE), settings.source_system),
        reconcile_batch,
        [findings_table, counts_table],
    )
    return counts_table.read()


def _find_mismatches(delivered_df: DataFrame, qa_df: DataFrame) -> DataFrame:
    """Return delivered rows with no exact match in the rebuilt table, labelled with a `finding`."""
    row_struct = pack_struct(COMPARED_COLUMNS).alias("row")
    passthrough_columns = delivered_df.drop(*COMPARED_COLUMNS).columns
    packed_df = delivered_df.select(row_struct, *passthrough_columns)
    hot_keys = detect_hot_keys(delivered_df, MATCH_KEY)
    hot_rows = None if hot_keys is None else detect_hot_keys(packed_df, ["row"])
    mismatched_df = salted_lookup_join(
        packed_df, qa_df.select(row_struct), ["row"], "left_anti", hot_rows
    )
    qa_keys_df = (
        qa_df.select(*MATCH_KEY).distinct().withColumn("finding", lit("differing"))
    )
    findings_df = salted_lookup_join(
        mismatched_df.select("row.*", *passthrough_columns),
        qa_keys_df,
        MATCH_KEY,
        "left",
        hot_keys,
    )
    return findings_df.fillna({"finding": "unknown"})


def _daily_counts(delivered_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Count delivered, identical, differing and unknown rows per version day."""
    arrivals_df = delivered_df.select(VERSION_TIME, lit("arrived").alias("finding"))
    events_df = arrivals_df.unionByName(findings_df.select(VERSION_TIME, "finding"))
    row_count, differing_count, unknown_count = (
        total(when(col("finding") == label, 1))
        for label in ("arrived", "differing", "unknown")
    )
    return (
        events_df.groupBy(day_of(VERSION_TIME))
        .agg(
            row_count,
            row_count - differing_count - unknown_count,
            differing_count,
            unknown_count,
        )
        .toDF(*DAILY_COUNTS_SCHEMA)
    )
