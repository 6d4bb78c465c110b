"""Test that jobs that modify stored tables neither lose nor duplicate rows when rerun."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from plumbline.plans.influencers import accounts, exploration, post_history, post_index
from plumbline.plans.influencers.tables import ACCOUNT_PARTITIONING, POSTS_TABLE
from plumbline.plans.insurance import incremental
from plumbline.plans.pizza import load, reports
from plumbline.plans.pizza.tables import ACTIVITY, MASTER, RAW_TABLES
from plumbline.sources.schemas import SCHEMAS
from tests.support import (
    add_source_file,
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    collect_rows,
    list_table_files,
    unreadable,
    write_sources,
)


def test_extract_recovers_from_failure_before_watermark_update(
    spark, rough, settings, warehouse, stopped
):
    first = datetime(2024, 4, 1)
    second = datetime(2024, 7, 1)
    last = datetime(2030, 1, 1)
    with stopped("job_config.job_last_run", nth=2):
        incremental.incremental_item_extract(
            spark, rough, settings, extract_ends=(first, second)
        )
    for ends in [(last,), (first, last)]:
        runs_df = incremental.incremental_item_extract(
            spark, rough, settings, extract_ends=ends
        )

    _, expected_rows = run_duckdb_query(
        rough, "FROM pol_item_ins WHERE audit_stage_insert_time > '2011-01-01'"
    )
    _, null_load_time_rows = run_duckdb_query(
        rough, "FROM pol_item_ins WHERE audit_stage_insert_time IS NULL"
    )
    target = warehouse.log("integration.extracted_items", SCHEMAS["pol_item_ins"])
    assert_rows(target.read(), expected_rows)
    assert_rows(
        warehouse.snapshot("findings.items_without_load_time").read(),
        null_load_time_rows,
    )
    watermarks = [
        (first, incremental.INITIAL_WATERMARK),
        (second, first),
        (last, second),
    ]
    assert_rows(runs_df.select("extract_end", "extract_start"), watermarks)
    assert max(collect_rows(runs_df))[-1] == len(expected_rows)
    for job_name, zone in [
        ("incremental_item_extract", "elsewhere"),
        ("other", "integration"),
    ]:
        progress = incremental.JobControl(warehouse, job_name, zone).progress()
        assert progress == (incremental.INITIAL_WATERMARK, 0)


def test_upsert_does_not_overwrite_newer_amount_with_older(spark, tmp_path, settings):
    for month in (12, 11):
        amount = {
            "pol_ver_dt": datetime(2024, 6, 1),
            "cov_amt": Decimal(month),
            "audit_stage_insert_time": datetime(2024, month, 1),
        }
        source = write_sources(tmp_path / str(month), pol_cov_amts=[amount])
        merged_df = incremental.upsert_coverage_amounts(spark, source, settings)
    assert_rows(merged_df.select("cov_amt", "merge_action"), [(12, "inserted")])


def test_replayed_post_batch_is_counted_once(spark, rough, settings, stopped):
    with stopped("analytics.account_profiles", nth=3):
        accounts.merge_account_profiles(spark, rough, settings)
    profiles_df = accounts.merge_account_profiles(spark, rough, settings)
    assert_matches_sql(profiles_df, rough, "merge_account_profiles")


def test_restart_with_new_batch_boundaries_does_not_double_count(
    spark, rough, settings, stopped
):
    with stopped("analytics.merged_post_files"):
        accounts.merge_account_profiles(spark, rough, settings)
    profiles_df = accounts.merge_account_profiles(spark, rough, settings, batch_cuts=())
    assert_matches_sql(profiles_df, rough, "merge_account_profiles")


def test_merging_new_post_file_reads_only_affected_partitions(
    spark, tmp_path, settings
):
    def make_post(user_id, month, likes):
        return {
            "user_id": user_id,
            "post_timestamp": datetime(2024, month, 1),
            "like_count": likes,
        }

    source_dir = tmp_path / "with space"
    initial_posts = [make_post(n, 1 + n % 12, 5) for n in range(48)]
    accounts.merge_account_profiles(
        spark,
        add_source_file(source_dir, POSTS_TABLE, "first", initial_posts),
        settings,
    )
    source = add_source_file(
        source_dir,
        POSTS_TABLE,
        "second",
        [make_post(99, 2, 1), make_post(1, 2, 2), initial_posts[1]],
    )
    unrelated_files = [
        *list_table_files(
            settings.warehouse_dir, "analytics.account_profiles", "user_id IN (1, 99)"
        ),
        *list_table_files(
            settings.warehouse_dir,
            "analytics.merged_posts",
            "month(post_timestamp) = 2",
        ),
    ]
    (partition,) = (
        spark.range(99, 100)
        .toDF("user_id")
        .select(ACCOUNT_PARTITIONING.part(spark))
        .first()
    )
    with unreadable(
        file for file in unrelated_files if file.parent.name != f"part={partition}"
    ):
        profiles_df = accounts.merge_account_profiles(spark, source, settings)
    assert_rows(
        profiles_df, collect_rows(accounts.merge_account_profiles(spark, source))
    )
    changed_df = profiles_df.filter("user_id IN (1, 99)").select(
        "user_id", "post_rows", "total_likes"
    )
    assert_rows(changed_df, [(1, 2, 7), (99, 1, 1)])


def test_small_upsert_reads_only_affected_version_week_partitions(
    spark, tmp_path, settings
):
    def make_amount(month, load_month):
        audit = {"audit_stage_insert_time": datetime(2024, load_month, 1)}
        return {
            "pol_ver_dt": datetime(2024, month, 1),
            "cov_amt": Decimal(load_month),
            **audit,
        }

    initial_source = write_sources(
        tmp_path / "first", pol_cov_amts=[make_amount(m, 9) for m in (4, 5, 6)]
    )
    incremental.upsert_coverage_amounts(spark, initial_source, settings)
    update_source = write_sources(
        tmp_path / "second", pol_cov_amts=[make_amount(5, 11)]
    )
    table = "qa.current_coverage_amounts"
    with unreadable(
        list_table_files(settings.warehouse_dir, table, "month(pol_ver_dt) = 5")
    ):
        merged_df = incremental.upsert_coverage_amounts(spark, update_source, settings)
    assert_rows(
        merged_df.select("cov_amt", "merge_action"),
        [(11, "updated"), *[(9, "unchanged")] * 2],
    )


def test_post_lookup_requires_only_table_location(spark, tmp_path, settings, warehouse):
    posts = [{"user_id": user_id, "username": "n"} for user_id in [*range(40), 7, None]]
    source = write_sources(tmp_path / "source", influencer_instagram=posts)
    post_index.lookup_account_posts(spark, source, settings, user_ids=(1,))
    table = post_index.INDEXED_POSTS_TABLE
    files_before = sorted(Path(settings.warehouse_dir).rglob("*"))
    with unreadable(
        list_table_files(settings.warehouse_dir, table, without="user_id = 7")
    ):
        result_df = post_index.find_posts(
            spark.newSession(), warehouse.location(table), [7, 7, None]
        )
        assert_rows(result_df.select("user_id", "username"), [(7, "n")] * 2)
    assert post_index.find_posts(spark, warehouse.location(table), []).count() == 0
    assert sorted(Path(settings.warehouse_dir).rglob("*")) == files_before


def test_collected_posts_without_url_are_quarantined(spark, rough, settings, warehouse):
    post_history.latest_post_counts(spark, rough, settings)
    _, rows = run_duckdb_query(
        rough, "FROM influencer_post_collection WHERE coalesce(post_media_url, '') = ''"
    )
    assert_rows(warehouse.snapshot("quarantine.posts_without_url").read(), rows)


def test_profiles_do_not_depend_on_batch_boundaries(spark, rough):
    profiles_df = accounts.merge_account_profiles(
        spark, rough, batch_cuts=(datetime(2024, 12, 1),)
    )
    assert_matches_sql(profiles_df, rough, "merge_account_profiles")


def test_interrupted_update_preserves_original_posts_until_rerun(
    spark, rough, settings, warehouse, stopped
):
    with stopped("influencers.posts", nth=2):
        exploration.truncate_post_timestamps(spark, rough, settings)
    _, original_rows = run_duckdb_query(rough, "FROM influencer_instagram")
    assert_rows(exploration.working_posts_table(warehouse).read(), original_rows)
    for _ in range(2):
        updated_df = exploration.truncate_post_timestamps(spark, rough, settings)
        assert_matches_sql(updated_df, rough, "truncate_post_timestamps")


def test_exploration_resets_state_and_persists_every_result(
    spark, rough, settings, warehouse
):
    exploration.truncate_post_timestamps(spark, rough, settings)
    for _, step, _ in collect_rows(
        exploration.explore_influencers(spark, rough, settings)
    ):
        table = (
            "influencers.posts"
            if step == "truncate_post_timestamps"
            else f"exploration.{step}"
        )
        assert_matches_sql(warehouse.snapshot(table).read(), rough, step)


def test_pizza_load_either_accepts_or_quarantines_each_distinct_row(
    spark, rough, settings, warehouse, stopped
):
    with stopped("pizza_factory.pizza_type"):
        load.load_pizza_tables(spark, rough, settings)
    assert not warehouse.snapshot("pizza_factory.pizza_sales").exists()
    report = {
        row.entity: row
        for row in load.load_pizza_tables(spark, rough, settings).collect()
    }

    rejected_counts = Counter()
    for raw_table in (MASTER, ACTIVITY):
        quarantined = collect_rows(warehouse.snapshot(f"quarantine.{raw_table}").read())
        assert {row[:-1] for row in quarantined} <= set(
            run_duckdb_query(rough, f"FROM {raw_table}")[1]
        )
        rejected_counts.update(row[0] for row in quarantined)
    for table in RAW_TABLES:
        stored_df = warehouse.snapshot(f"pizza_factory.{table.name}").read()
        ids = [row[0] for row in collect_rows(stored_df)]
        counts = report[table.name]
        assert stored_df.dtypes == list(table.schema.items())
        assert len(ids) == len(set(ids) - {None}) == counts.accepted
        assert (
            counts.repeats + rejected_counts[table.name] + len(ids) == counts.rows_read
        )

    reuse_settings = replace(settings, reuse_stored=True)
    for _ in range(2):
        margins_df = reports.pizza_monthly_margin(spark, "unused", reuse_settings)
        assert_matches_sql(margins_df, rough, "pizza_monthly_margin")
