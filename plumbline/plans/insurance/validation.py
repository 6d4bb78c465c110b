"""The validation run: rebuild, snapshot, check keys, reconcile, and log PASS or FAIL."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from plumbline.functions.columns import total
from plumbline.functions.dates import in_period, timestamp_literal
from plumbline.operators.checks import duplicate_keys, null_keys
from plumbline.operators.conform import conform_to_schema
from plumbline.operators.reconcile import (
    MATCH_COUNTS,
    Comparison,
    build_validation_report,
)
from plumbline.plans.insurance.incremental import DEFAULT_ZONE, JobControl
from plumbline.plans.insurance.schedule_items import QA_TABLE, rebuild_items
from plumbline.plans.insurance.staging import store_staging
from plumbline.plans.insurance.tables import (
    BUSINESS_KEY,
    COMPARED_COLUMNS,
    DELIVERED_TABLE,
    MATCH_KEY,
    TARGET_COLUMNS,
    VERSION_TIME,
    read_delivered_items,
)
from plumbline.registry import job
from plumbline.session import run_concurrently
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.files import qualify_path
from plumbline.sources.reader import check_schema
from plumbline.sources.runs import resumable_run
from plumbline.sources.schemas import TIMESTAMP
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import StoredTable, Warehouse, make_load_id

logger = logging.getLogger(__name__)

DEV_TABLE = "qa.delivered_snapshot"
LOG_TABLE = "qa.validation_log"
# The name under which this validation appears in the shared log.
TEST_NAME = "intg_quote.Quote_Line"
QUARTER_ENDS = (datetime(2024, 7, 1), datetime(2024, 10, 1), datetime(2025, 1, 1))

LOG_SCHEMA = {
    "executed_datetime": TIMESTAMP,
    "test_name": "string",
    "source_system": "string",
    "qa_count": "bigint",
    "dev_count": "bigint",
    "step_1_count_validation": "string",
    "bk_matched_count": "bigint",
    "bk_not_matched_count": "bigint",
    "step_2_bk_validation": "string",
    "matched_records": "bigint",
    "not_matched_records": "bigint",
    "step_3_data_validation": "string",
    "executed_by": "string",
    "remark": "string",
}


def compare_items(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    columns: Sequence[str] = TARGET_COLUMNS,
) -> Comparison:
    """Compare QA with DEV, from the sources or stored tables. Fewer `columns` means less I/O."""
    if settings.reuse_stored:
        warehouse = Warehouse(spark, settings.warehouse_dir)
        qa_df = warehouse.snapshot(QA_TABLE).read()
        dev_df = warehouse.snapshot(DEV_TABLE).read()
    else:
        qa_df = rebuild_items(spark, source_dir, settings, columns)
        dev_df = read_delivered_items(spark, source_dir, settings.source_system)
    return Comparison(
        qa_df, dev_df, MATCH_KEY, [name for name in COMPARED_COLUMNS if name in columns]
    )


@job
def validate_schedule_items(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    zone: str = DEFAULT_ZONE,
    run_time: datetime | None = None,
    user: str | None = None,
    test_name: str = TEST_NAME,
    match_key: tuple[str, ...] = tuple(MATCH_KEY),
) -> DataFrame:
    """Rebuild the scheduled items, reconcile them with the delivered table, and log PASS or FAIL.

    For the start date and source system in `settings`, the run overwrites the five deduplicated
    staging tables, the QA table and the DEV snapshot. Duplicate and null business keys on either
    side are written to the `findings` schema and don't abort the run. The three-step report, whose
    second step matches on `match_key`, is appended to `qa.validation_log` under `test_name` and
    returned.

    `run_time` and `user` default to now and the Spark user. An interrupted run restarted with the
    same parameters reuses its run time and completed tables, and is logged only once.
    """
    check_match_key(match_key)
    user = user or spark.sparkContext.sparkUser()
    warehouse = Warehouse(spark, settings.warehouse_dir)
    log_table = warehouse.log(LOG_TABLE, LOG_SCHEMA)
    parameters = (
        user,
        zone,
        test_name,
        *match_key,
        *run_scope(spark, source_dir, settings),
    )
    with resumable_run(warehouse, settings, parameters, run_time) as run:
        if not log_table.has_load(run.id):
            # Informational only: a validation always covers everything from the start date.
            last_extract_end, _ = JobControl(
                warehouse, "validate_schedule_items", zone
            ).progress()
            logger.info(
                "run of %s; last extract in %s ended %s",
                run.time,
                zone,
                last_extract_end,
            )
            counts_df = _store_and_count(
                warehouse, source_dir, settings, match_key, run.id
            )
            log_table.append(
                report(counts_df, run.time, user, settings.source_system, test_name),
                run.id,
            )
        return log_table.read_load(run.id)


def _store_and_count(
    warehouse: Warehouse,
    source_dir: str,
    settings: Settings,
    match_key: Sequence[str],
    run_id: str,
) -> DataFrame:
    """Overwrite the output tables of a validation run and return its match counts."""
    spark = warehouse.spark

    def write_snapshot(table_name: str, df: DataFrame) -> DataFrame:
        return warehouse.snapshot(table_name).replace(df, run_id)

    def rebuild_qa_table() -> DataFrame:
        staging = store_staging(warehouse, source_dir, settings, run_id)
        return write_snapshot(
            QA_TABLE, rebuild_items(spark, source_dir, settings, staging=staging)
        )

    delivered_df = read_validated_delivery(spark, source_dir, settings)
    qa_df, dev_df = run_concurrently(
        spark, [rebuild_qa_table, partial(write_snapshot, DEV_TABLE, delivered_df)]
    )
    comparison = Comparison(qa_df, dev_df, match_key, COMPARED_COLUMNS)
    counts_df, *_ = run_concurrently(
        spark,
        [
            partial(materialize, comparison.match_counts()),
            partial(
                write_snapshot, "findings.duplicate_keys", _duplicate_keys(comparison)
            ),
            partial(write_snapshot, "findings.null_keys", _null_keys(comparison)),
        ],
    )
    return counts_df


@job
def snapshot_delivered_items(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    replace: bool = False,
) -> DataFrame:
    """Snapshot one source system's delivered rows so that all checks in a run see the same data.

    Fails if the delivery lacks the declared columns and types, or if `qa.delivered_snapshot`
    exists and `replace` is false. Rows are stored unchanged, including invalid ones.
    """
    delivered_df = read_validated_delivery(spark, source_dir, settings)
    table = Warehouse(spark, settings.warehouse_dir).snapshot(DEV_TABLE)
    return table.replace(delivered_df) if replace else table.create(delivered_df)


def refresh_delivered_snapshot(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Snapshot the delivered rows for a scheduled run, overwriting any existing snapshot."""
    return snapshot_delivered_items(spark, source_dir, settings, replace=True)


@job
def validation_report_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    run_times: tuple[datetime, ...] = QUARTER_ENDS,
    user: str = "qa",
) -> DataFrame:
    """Backfill the validation log for each period end and return the history, newest first.

    Each run covers the policy versions before its run time. QA and DEV are reconciled only once,
    grouped by period, and each run sums the periods that it covers. Logged runs are skipped.
    """
    log_table = Warehouse(spark, settings.warehouse_dir).log(LOG_TABLE, LOG_SCHEMA)
    scope = run_scope(spark, source_dir, settings)
    run_ids = {
        end: make_load_id("period", end, user, *scope) for end in sorted(run_times)
    }
    pending_runs = {
        end: run_id for end, run_id in run_ids.items() if not log_table.has_load(run_id)
    }
    if pending_runs:
        first_run = coalesce(
            *[
                when(in_period(VERSION_TIME, end=end), timestamp_literal(end))
                for end in pending_runs
            ]
        )
        comparison = compare_items(spark, source_dir, settings)
        period_counts_df = materialize(
            comparison.match_counts(by={"first_run": first_run})
        )
        for end, run_id in pending_runs.items():
            covered_periods_df = period_counts_df.filter(
                col("first_run") <= timestamp_literal(end)
            )
            counts_df = covered_periods_df.agg(
                *[total(name).alias(name) for name in MATCH_COUNTS]
            )
            log_table.append(
                report(counts_df, end, user, settings.source_system), run_id
            )
    return report_history(log_table)


@job
def show_validation_log(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    test_name: str = TEST_NAME,
) -> DataFrame:
    """Show one test's logged reports, newest first. Reads no source data and writes nothing."""
    location = Warehouse(spark, settings.warehouse_dir).location(LOG_TABLE)
    return report_history(StoredTable(spark, location, LOG_SCHEMA), test_name)


def report_history(log_table: StoredTable, test_name: str = TEST_NAME) -> DataFrame:
    """Return the distinct logged reports for `test_name`, newest first."""
    reports_df = log_table.read().filter(col("test_name") == test_name)
    return reports_df.distinct().orderBy(desc("executed_datetime"))


@job
def duplicate_business_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List business keys that occur more than once in the rebuilt or the delivered table."""
    return _duplicate_keys(compare_items(spark, source_dir, settings, BUSINESS_KEY))


@job
def null_business_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List rows of the rebuilt or the delivered table in which a business key column is null."""
    return _null_keys(compare_items(spark, source_dir, settings, BUSINESS_KEY))


def run_scope(spark: SparkSession, source_dir: str, settings: Settings) -> tuple:
    """Return a run's input scope. Runs with different scopes are distinct, even at one run time."""
    return qualify_path(spark, source_dir), settings.start_date, settings.source_system


def check_match_key(match_key: Sequence[str]) -> None:
    """Raise `ValueError` unless `match_key` is a non-empty subset of the compared columns."""
    if not match_key or not set(match_key) <= set(COMPARED_COLUMNS):
        raise ValueError(
            f"a key has one or more of the compared columns, unlike {list(match_key)}"
        )


def read_validated_delivery(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    """Validate the delivered (DEV) files against the declared schema, then read them."""
    check_schema(spark, source_dir, DELIVERED_TABLE)
    return read_delivered_items(spark, source_dir, settings.source_system)


def _duplicate_keys(comparison: Comparison) -> DataFrame:
    return duplicate_keys(comparison.stacked(BUSINESS_KEY), ["side", *BUSINESS_KEY])


def _null_keys(comparison: Comparison) -> DataFrame:
    return null_keys(comparison.stacked(BUSINESS_KEY), BUSINESS_KEY)


def report(
    counts_df: DataFrame,
    run_time: datetime,
    user: str,
    source_system: str,
    test_name: str = TEST_NAME,
) -> DataFrame:
    """Build the validation log row from a run's match counts."""
    run_metadata = {
        "executed_datetime": timestamp_literal(run_time),
        "test_name": lit(test_name),
        "source_system": lit(source_system),
        "executed_by": lit(user),
    }
    return conform_to_schema(
        build_validation_report(counts_df).withColumns(run_metadata),
        LOG_SCHEMA,
        ["remark"],
    )
