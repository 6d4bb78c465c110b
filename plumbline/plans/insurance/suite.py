"""Run validation with several key configurations to find which fit the delivered data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from plumbline.operators.reconcile import (
    MATCH_COUNTS,
    Comparison,
    build_validation_report,
)
from plumbline.plans.insurance.schedule_items import (
    build_items_from_staging,
    rebuild_items,
)
from plumbline.plans.insurance.tables import (
    COMPARED_COLUMNS,
    MATCH_KEY,
    DEDUP_RULES,
    filter_from_start_date,
)
from plumbline.plans.insurance.validation import (
    LOG_SCHEMA,
    LOG_TABLE,
    TEST_NAME,
    check_match_key,
    read_validated_delivery,
    report,
    run_scope,
)
from plumbline.registry import job
from plumbline.settings import DEFAULTS, Settings
from plumbline.sources.reader import read_table
from plumbline.sources.runs import resumable_run
from plumbline.sources.schemas import SCHEMAS
from plumbline.sources.scratch import materialize
from plumbline.sources.warehouse import Warehouse, make_load_id

SNAPSHOT_TABLE = "qa.suite_delivered_snapshot"
COUNTS_TABLE = "qa.suite_counts"
DUPLICATE_COUNTS = {"qa_duplicate_keys": "qa_rows", "dev_duplicate_keys": "dev_rows"}
COUNTS_SCHEMA = {"test_name": "string"} | dict.fromkeys(
    [*MATCH_COUNTS, *DUPLICATE_COUNTS], "bigint"
)


@dataclass(frozen=True)
class ValidationTest:
    """Configuration for one validation test of the delivered table.

    Attributes:
        name: Test name written to the log.
        business_key: Target columns used to match QA and DEV rows in step 2.
        record_keys: Deduplication key overrides, by staging table name.
    """

    name: str = TEST_NAME
    business_key: Sequence[str] = tuple(MATCH_KEY)
    record_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        check_match_key(self.business_key)
        for table, key in self.record_keys.items():
            if (
                table not in DEDUP_RULES
                or not key
                or not set(key) <= set(SCHEMAS[table])
            ):
                raise ValueError(
                    f"{list(key)} is no record key of a staging table {table}"
                )

    def __str__(self) -> str:
        return self.name


_COVERAGE_MATCH_KEY = (*MATCH_KEY, "quote_line_coverage_id", "model_name")
STANDARD_TESTS = (
    ValidationTest(),
    ValidationTest("by_coverage", _COVERAGE_MATCH_KEY),
    ValidationTest(
        "by_policy",
        (*_COVERAGE_MATCH_KEY, "quote_policy_number"),
        {table: (*rule.sort_key, "pol_no") for table, rule in DEDUP_RULES.items()},
    ),
)


@job
def run_validation_suite(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    tests: tuple[ValidationTest, ...] = STANDARD_TESTS,
    run_time: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Run validation tests, each with its own name and keys, and log the results.

    All tests use one snapshot of the delivered table, and tests with the same record keys share a
    rebuild. Returns each test's three validation steps and its QA and DEV duplicate business key
    counts. Resuming an interrupted run executes only the pending tests.
    """
    if len({test.name for test in tests}) < len(tests):
        raise ValueError("each test needs a name of its own")
    user = user or spark.sparkContext.sparkUser()
    warehouse = Warehouse(spark, settings.warehouse_dir)
    log_table = warehouse.log(LOG_TABLE, LOG_SCHEMA)
    counts_table = warehouse.log(COUNTS_TABLE, COUNTS_SCHEMA)
    parameters = (user, *map(repr, tests), *run_scope(spark, source_dir, settings))
    with resumable_run(warehouse, settings, parameters, run_time) as run:
        delivered_df = read_validated_delivery(spark, source_dir, settings)
        dev_df = warehouse.snapshot(SNAPSHOT_TABLE).replace(delivered_df, run.id)
        load_ids = {test.name: make_load_id(run.id, test.name) for test in tests}
        pending_tests = [
            test for test in tests if not counts_table.has_load(load_ids[test.name])
        ]
        pending_counts = (
            _compute_suite_counts(spark, source_dir, settings, dev_df, pending_tests)
            if pending_tests
            else {}
        )
        for name, load_id in load_ids.items():
            if name in pending_counts:
                counts_table.append(pending_counts[name], load_id)
            test_counts = counts_table.read_load(load_id)
            log_table.append(
                report(test_counts, run.time, user, settings.source_system, name),
                load_id,
            )
        report_df = build_validation_report(counts_table.read_load(*load_ids.values()))
        return report_df.select(
            *report_df.drop(*DUPLICATE_COUNTS).columns, *DUPLICATE_COUNTS
        )


def _compute_suite_counts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    dev_df: DataFrame,
    tests: Sequence[ValidationTest],
) -> dict[str, DataFrame]:
    """Return counts by test name, shuffling the delivered table and each rebuild only once.

    Row equality does not depend on the business key, so full rows are counted once, with one count
    column per rebuild. Each test then aggregates those counts by its own business key.
    """
    column_by_keys = {}
    rebuilds = {}
    column_by_test = {}
    for test in tests:
        dedup_keys = frozenset(
            (name, frozenset(key)) for name, key in test.record_keys.items()
        )
        if dedup_keys not in column_by_keys:
            column_by_keys[dedup_keys] = (
                f"qa_rows_{len(column_by_keys)}" if column_by_keys else "qa_rows"
            )
            rebuilds[column_by_keys[dedup_keys]] = _rebuild(
                spark, source_dir, settings, test
            )
        column_by_test[test.name] = column_by_keys[dedup_keys]

    all_keys = sorted({name for test in tests for name in test.business_key})
    comparison = Comparison(rebuilds["qa_rows"], dev_df, all_keys, COMPARED_COLUMNS)
    row_counts = materialize(
        comparison.row_tally(rebuilds).select(*all_keys, "dev_rows", *rebuilds)
    )
    counts_by_test = {}
    for test in tests:
        count_column = column_by_test[test.name]
        test_row_counts = row_counts.withColumn("qa_rows", col(count_column)).filter(
            "qa_rows + dev_rows > 0"
        )
        counts_by_test[test.name] = _compute_test_counts(
            rebuilds[count_column], dev_df, test, test_row_counts
        )
    return counts_by_test


def _rebuild(
    spark: SparkSession, source_dir: str, settings: Settings, test: ValidationTest
) -> DataFrame:
    if not test.record_keys:
        return materialize(rebuild_items(spark, source_dir, settings))
    deduplicated_tables, dedup_keys = {}, {}
    for name, rule in DEDUP_RULES.items():
        staged_df = filter_from_start_date(
            read_table(spark, source_dir, name), settings.start_date
        )
        # Joins list their keys in schema order and can only reuse a shuffle with the same order.
        key = test.record_keys.get(name, rule.key)
        dedup_keys[name] = [column for column in SCHEMAS[name] if column in key]
        deduplicated_tables[name] = rule.keep_one(staged_df, dedup_keys[name])
    return build_items_from_staging(
        spark, source_dir, settings, deduplicated_tables, dedup_keys
    )


def _compute_test_counts(
    qa_df: DataFrame, dev_df: DataFrame, test: ValidationTest, row_counts: DataFrame
) -> DataFrame:
    duplicate_aggs = {
        name: count_if(col(count_column) > 1)
        for name, count_column in DUPLICATE_COUNTS.items()
    }
    comparison = Comparison(qa_df, dev_df, test.business_key, COMPARED_COLUMNS)
    return comparison.match_counts(more=duplicate_aggs, tally=row_counts).withColumn(
        "test_name", lit(test.name)
    )
