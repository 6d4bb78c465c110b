"""Test the tables written by the insurance jobs, including after interruptions and reruns."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from plumbline.plans.insurance import (
    lookups,
    schedule_items,
    suite,
    validation,
)
from plumbline.sources.runs import JOURNAL_TABLE
from plumbline.sources.warehouse import TableExists
from tests.support import assert_matches_sql, assert_rows, collect_rows, write_sources

RUN_PARAMS = {"run_time": datetime(2025, 3, 9, 2, 30), "user": "tester"}
RUN_COLUMNS = [
    "executed_datetime",
    "test_name",
    "source_system",
    "executed_by",
    "remark",
]
# Maps each table that a validation overwrites to the reference query for its expected contents.
STORED_TABLES = {
    "qa.pol_ver_planloc": "earliest_locations",
    "qa.pol_item_ins": "earliest_items",
    "qa.pol_cov_coding": "latest_codings",
    "qa.pol_cov_amts": "latest_coverage_amounts",
    "qa.ii_rec": "latest_units",
    "qa.schedule_items": "build_schedule_items",
    "qa.delivered_snapshot": "snapshot_delivered_items",
    "findings.duplicate_keys": "duplicate_business_keys",
    "findings.null_keys": "null_business_keys",
}


def test_restart_without_run_time_resumes_interrupted_run(
    spark, tmp_path, settings, warehouse, stopped
):
    source = write_sources(tmp_path / "source")
    for interruption in (stopped(validation.LOG_TABLE), stopped(JOURNAL_TABLE)):
        with interruption:
            validation.validate_schedule_items(spark, source, settings)
    for run_count in (1, 2):
        validation.validate_schedule_items(spark, source, settings)
        assert (
            validation.show_validation_log(spark, source, settings).count() == run_count
        )
        assert all(
            len(warehouse.snapshot(name).loads()) == run_count for name in STORED_TABLES
        )


def test_empty_or_unknown_key_columns_are_rejected():
    for invalid_kwargs in (
        {"business_key": ()},
        {"business_key": ["x"]},
        {"record_keys": {"ii_rec": ["x"]}},
    ):
        with pytest.raises(ValueError):
            suite.ValidationTest(**invalid_kwargs)


def test_matching_delivery_passes_with_custom_source_system_and_period(
    spark, tmp_path, settings
):
    version = datetime(2020, 5, 1)
    staged = {"pol_no": "P", "pol_ver_dt": version}
    quote = {
        "source_system_code": "BRK",
        "quote_policy_number": "P",
        "policy_version_date": version,
    }
    delivered = {
        "quote_line_scheduled_item_unique_key": 1,
        "quote_policy_number": "P",
        "record_effective_date": version,
        "schedule_number": 2,
        "quote_version_id": "-1",
    }
    source = write_sources(
        tmp_path / "source",
        pol_ver=[staged],
        pol_item_ins=[staged | {"pol_item_ins_no": 1, "sch_no": 2}],
        intg_record=[
            quote | {"entity": "quote_header"},
            quote | {"entity": "quote_line", "quote_coverable_id": 1},
        ],
        quote_line_schedule_item=[
            delivered | {"source_system_code": c} for c in ("BRK", "GIS")
        ],
    )
    custom_settings = replace(
        settings, start_date=date(2020, 1, 1), source_system="BRK"
    )
    report_df = validation.validate_schedule_items(
        spark, source, custom_settings, zone="trial"
    )
    assert_rows(
        report_df.drop(*RUN_COLUMNS), [(1, 1, "PASS", 1, 0, "PASS", 1, 0, "PASS")]
    )
    assert report_df.first().source_system == "BRK"


def test_history_deduplicates_filters_by_test_name_and_is_read_only(
    spark, settings, warehouse
):
    assert validation.show_validation_log(spark, "unused", settings).count() == 0
    assert not Path(settings.warehouse_dir).exists()
    log = warehouse.log(validation.LOG_TABLE, validation.LOG_SCHEMA)
    entries = [(1, validation.TEST_NAME), (2, validation.TEST_NAME)] * 2 + [
        (3, "another")
    ]
    reports = [
        (datetime(2024, month, 1), test, *[None] * 12) for month, test in entries
    ]
    log.append(spark.createDataFrame(reports, log.read().schema), "made-up")
    files_before = sorted(Path(settings.warehouse_dir).rglob("*"))
    assert (
        collect_rows(validation.show_validation_log(spark, "unused", settings))
        == reports[1::-1]
    )
    other_test_df = validation.show_validation_log(
        spark, "unused", settings, test_name="another"
    )
    assert collect_rows(other_test_df) == reports[-1:]
    assert sorted(Path(settings.warehouse_dir).rglob("*")) == files_before


def test_snapshot_is_overwritten_only_on_refresh(spark, rough, settings):
    validation.snapshot_delivered_items(spark, rough, settings)
    with pytest.raises(TableExists):
        validation.snapshot_delivered_items(spark, rough, settings)
    refreshed_df = validation.refresh_delivered_snapshot(spark, rough, settings)
    assert_matches_sql(refreshed_df, rough, "snapshot_delivered_items")


def test_ambiguous_crosswalk_entries_are_reported(spark, rough, settings, warehouse):
    lookups.translate_item_codes(spark, rough, settings)
    reported = collect_rows(warehouse.snapshot("findings.ambiguous_codes").read())
    assert ("GIS", "item_ins_typ", "TWO", 2, "A", "a") in reported
    assert all(row[3] > 1 for row in reported)
