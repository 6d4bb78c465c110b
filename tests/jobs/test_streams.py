"""Test that streams resume from their checkpoints after interruptions and handle late data."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumbline.operators.skew import HOT_KEY_ROWS_OPTION
from plumbline.registry import all_jobs
from plumbline.sources.schemas import SCHEMAS
from plumbline.streaming import pizza, staging
from plumbline.streaming.runner import StreamRun
from tests.support import (
    add_source_file,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    run_duckdb_query,
    collect_rows,
    list_table_files,
    unreadable,
    write_sources,
)


def run_with_restart(spark, source, settings, interruption, job_name):
    with interruption:
        all_jobs()[job_name](spark, source, settings)
    result_df = all_jobs()[job_name](spark, source, settings)
    assert_matches_sql(result_df, source, job_name)
    return result_df.collect()


def test_items_are_ingested_or_quarantined_exactly_once(
    spark, rough, settings, warehouse, stopped
):
    run_with_restart(
        spark,
        rough,
        settings,
        stopped("quarantine.items", nth=2),
        "stream_distinct_items",
    )
    _, null_key_rows = run_duckdb_query(
        rough,
        """SELECT DISTINCT * FROM pol_item_ins
        WHERE pol_no IS NULL OR pol_ver_dt IS NULL OR pol_item_ins_no IS NULL""",
    )
    quarantine = warehouse.log("quarantine.items", SCHEMAS["pol_item_ins"])
    assert_rows(quarantine.read(), null_key_rows)
    assert len(quarantine.loads()) >= settings.stream_batches


@pytest.mark.parametrize("name", ["key_alerts", "rolling_likes"])
def test_running_counts_are_correct_after_restart(
    spark, rough, settings, stopped, name
):
    run_with_restart(
        spark, rough, settings, stopped(f"live.{name}", nth=2), f"stream_{name}"
    )


def staged(month, hours=0, **columns):
    load_time = datetime(2024, month, 1) + timedelta(hours=hours)
    keys = {"pol_no": "P", "pol_ver_dt": datetime(2024, 1, 1), "pol_item_ins_no": 1}
    return {**keys, "audit_stage_insert_time": load_time, **columns}


def test_deduplication_across_runs_reads_only_matching_week_partition(
    spark, tmp_path, settings
):
    items = [staged(month) for month in (2, 5, 8)]
    staging.stream_distinct_items(
        spark, add_source_file(tmp_path, "pol_item_ins", "a", items), settings
    )
    source = add_source_file(
        tmp_path, "pol_item_ins", "b", [staged(5), staged(5, sch_no=1)] * 2
    )
    may_filter = "month(audit_stage_insert_time) = 5"
    with unreadable(
        list_table_files(settings.warehouse_dir, "live.items", without=may_filter)
    ):
        ingested_df = staging.stream_distinct_items(spark, source, settings)
    assert_rows(ingested_df.select("sch_no"), [(None,), (None,), (None,), (1,)])
    assert not Path(
        settings.warehouse_dir, "checkpoints", "distinct_items", "state"
    ).exists()


def test_pairing_skips_existing_pairs_and_reads_nothing_when_idle(
    spark, tmp_path, settings
):
    def run_pairing():
        return staging.stream_coverage_pairing(spark, str(tmp_path), settings)

    def list_live_files(*names):
        return [
            f
            for name in names
            for f in list_table_files(settings.warehouse_dir, f"live.{name}")
        ]

    add_source_file(
        tmp_path,
        "pol_cov_coding",
        "a",
        [staged(2, pol_cov_no=code) for code in "ABBCC"],
    )
    add_source_file(tmp_path, "pol_cov_amts", "a", [staged(2, 1, pol_cov_no="A")])
    run_pairing()
    add_source_file(tmp_path, "pol_cov_amts", "b", [staged(2, 2, pol_cov_no="B")])
    with unreadable(list_live_files("coverage_pairs")):
        run_pairing()
    with unreadable(
        list_live_files("coverage_pairs", "coverage_loads", "unpaired_coverages")
    ):
        result_df = run_pairing()
    hours_df = result_df.selectExpr("pol_cov_no", "hour(amount_loaded)")
    assert_rows(hours_df, [("A", 1), ("B", 2), ("B", 2), ("C", None), ("C", None)])


def test_pairing_join_does_not_rescan_earlier_loads(
    spark, tmp_path, settings, monkeypatch, any_skew
):
    add_source_file(
        tmp_path,
        "pol_cov_coding",
        "a",
        [staged(2, n, pol_cov_no="A") for n in range(4)],
    )
    add_source_file(tmp_path, "pol_cov_amts", "a", [])
    staging.stream_coverage_pairing(spark, str(tmp_path), settings)
    earlier_files = list_table_files(settings.warehouse_dir, "live.coverage_loads")
    original_join = staging.join_within

    def join_without_earlier_loads(*args):
        with unreadable(earlier_files):
            joined_df = original_join(*args)
            is_salted = "_left_salt" in get_executed_plan(joined_df)
        assert is_salted == bool(spark.conf.get(HOT_KEY_ROWS_OPTION, None))
        return joined_df

    monkeypatch.setattr(staging, "join_within", join_without_earlier_loads)
    add_source_file(tmp_path, "pol_cov_amts", "b", [staged(2, 9, pol_cov_no="A")])
    result_df = staging.stream_coverage_pairing(spark, str(tmp_path), settings)
    hours_df = result_df.selectExpr("hour(coding_loaded)", "hour(amount_loaded)")
    assert_rows(hours_df, [(n, 9) for n in range(4)])


def test_pairing_skips_batches_without_valid_rows(spark, tmp_path, settings):
    coding = staged(2, pol_cov_no="A")
    amount = staged(2, 23, pol_cov_no="A")
    invalid_rows = [amount | {"pol_cov_no": None}, amount | {staging.LOAD_TIME: None}]
    batches = [
        ([coding] * 2, []),
        (invalid_rows, invalid_rows),
        ([], []),
        ([], [amount] * 2),
    ]
    for file_name, (codings, amounts) in zip("abcd", batches, strict=True):
        add_source_file(tmp_path, "pol_cov_coding", file_name, codings)
        add_source_file(tmp_path, "pol_cov_amts", file_name, amounts)
        result_df = staging.stream_coverage_pairing(spark, str(tmp_path), settings)
    assert_rows(result_df.select("amount_loaded"), [(amount[staging.LOAD_TIME],)] * 4)


def test_coverages_are_paired_exactly_once(spark, rough, settings, stopped):
    interruption = stopped("live.coverage_pairs", nth=2)
    run_with_restart(spark, rough, settings, interruption, "stream_coverage_pairing")


def test_passed_and_rejected_sales_match_daily_totals(
    spark, rough, settings, warehouse, stopped
):
    interruption = stopped("quarantine.pizza_sales", nth=2)
    totals = run_with_restart(
        spark, rough, settings, interruption, "stream_pizza_sales_gate"
    )
    passed_df = warehouse.log("live.pizza_sales", pizza.SALE.schema).read()
    rejected = collect_rows(
        warehouse.log("quarantine.pizza_sales", pizza.QUARANTINE_SCHEMA).read()
    )
    assert passed_df.count() == sum(day.passed_rows for day in totals)
    assert len(rejected) == sum(day.rejected_rows for day in totals)
    assert {row[-1] for row in rejected} == {"null_required", "out_of_range", "orphan"}


def test_modified_single_file_source_raises_error(spark, tmp_path, settings):
    def open_stream(*posts):
        source = write_sources(tmp_path / "source", influencer_instagram=posts)
        return StreamRun(spark, source, settings, "posts").read("influencer_instagram")

    assert open_stream({"user_id": 1}).isStreaming
    with pytest.raises(ValueError, match="not the file first streamed"):
        open_stream({"user_id": 1}, {"user_id": 2})


def test_late_arriving_file_merges_two_sessions(spark, tmp_path, settings):
    table_dir = Path(tmp_path, "source", "pol_item_ins.parquet")
    table_dir.mkdir(parents=True)

    def ts(minutes):
        return datetime(2024, 3, 10, 1, 50) + timedelta(minutes=minutes)

    def ingest_file(name, *minutes):
        loads = [
            {"pol_no": "P", "audit_stage_insert_time": ts(minute)} for minute in minutes
        ]
        pq.write_table(
            make_arrow_table("pol_item_ins", loads), table_dir / f"{name}.parquet"
        )
        return staging.stream_policy_load_sessions(
            spark, str(table_dir.parent), settings
        )

    sessions = [
        ("P", ts(0), ts(0), 2),
        ("P", ts(60), ts(100), 3),
        ("P", ts(131), ts(131), 1),
    ]
    assert_rows(ingest_file("first", 0, 0, 60, 80, 100, 131), sessions)
    assert_rows(ingest_file("late", 30, 61), [("P", ts(0), ts(100), 7), sessions[2]])
