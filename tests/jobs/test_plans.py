"""Test that physical plans include the optimizations needed for large, skewed tables."""

import re
from datetime import datetime, timedelta

import pytest

from plumbline.plans.influencers import activity, exploration
from plumbline.plans.insurance import reconciliation, schedule_items, staging
from plumbline.plans.pizza import load
from plumbline.settings import DEFAULTS
from tests.support import (
    SKEW_JOIN_CONF,
    configured,
    get_executed_plan,
    get_max_partition_fraction,
    write_sources,
)


def test_deduplication_pushes_down_filter_and_limits_groups_before_shuffle(
    spark, rough
):
    post_shuffle, pre_shuffle = get_executed_plan(
        staging.earliest_items(spark, rough)
    ).split("Exchange")
    assert (
        re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
        and "Final" in post_shuffle
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pol_ver_dt,2024-03-15", pre_shuffle
    )


def test_report_prunes_columns_and_top_n_avoids_shuffle(spark, rough):
    totals_plan = get_executed_plan(exploration.prefix_like_totals(spark, rough))
    assert "ReadSchema: struct<username:string,like_count:bigint>" in totals_plan
    assert "StringStartsWith(username,is)" in totals_plan
    top_n_plan = get_executed_plan(exploration.recent_top_posts(spark, rough))
    assert "TakeOrderedAndProject" in top_n_plan and "Exchange" not in top_n_plan


def test_limit_reconciliation_prunes_description_columns(spark, rough):
    assert "pol_item_desc" not in get_executed_plan(
        reconciliation.reconcile_limit_totals(spark, rough)
    )


def test_reconciliation_avoids_redundant_scans_and_uses_only_equi_joins(spark, rough):
    with configured(
        spark, {**SKEW_JOIN_CONF, "spark.sql.maxMetadataStringLength": 1000}
    ):
        plan = get_executed_plan(reconciliation.reconcile_by_day(spark, rough))
    scanned = re.findall(r"/(\w+)\.parquet\]", plan)
    assert (
        sorted(scanned) == sorted([*set(scanned), "intg_record"]) and len(scanned) == 9
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


def test_skewed_policy_version_is_split_across_partitions(spark, tmp_path):
    version = datetime(2024, 6, 1)
    policies = ["master" if n % 3 == 0 else f"P{n % 300}" for n in range(30_000)]
    staged = [{"pol_no": policy, "pol_ver_dt": version} for policy in policies]
    quotes = [
        {
            "source_system_code": "GIS",
            "quote_policy_number": policy,
            "policy_version_date": version,
        }
        for policy in policies
    ]
    location = {"pol_ver_planloc_no": "001"}
    items = [
        row | location | {"pol_item_ins_no": n, "sch_no": 1}
        for n, row in enumerate(staged)
    ]
    source = write_sources(
        tmp_path,
        pol_item_ins=items,
        pol_ver=staged[:300],
        pol_ver_planloc=[
            row | location | {"planloc_no": n} for n, row in enumerate(staged[:300])
        ],
        intg_record=[row | {"entity": "quote_header"} for row in quotes[:300]]
        + [
            row | {"entity": "quote_line", "quote_coverable_id": n}
            for n, row in enumerate(quotes)
        ],
    )
    with configured(spark, SKEW_JOIN_CONF):
        rebuilt_df = schedule_items.rebuild_items(spark, source, DEFAULTS)
        assert get_executed_plan(rebuilt_df).count("skew=true") == 2
        assert (
            rebuilt_df.count() == len(items)
            and get_max_partition_fraction(rebuilt_df) < 0.2
        )


@pytest.mark.parametrize("addresses, headers", [(30_000, 1), (1, 30_000)])
def test_address_or_header_fan_out_is_split_across_partitions(
    spark, tmp_path, addresses, headers
):
    version = datetime(2024, 6, 1)
    policies = [f"P{n}" for n in range(300)]

    def make_staging_row(policy, **columns):
        return {"pol_no": policy, "pol_ver_dt": version, **columns}

    def make_quote_row(policy, entity, **columns):
        keys = {"quote_policy_number": policy, "policy_version_date": version}
        return {"source_system_code": "GIS", "entity": entity, **keys, **columns}

    location = {"pol_ver_planloc_no": "001"}
    source = write_sources(
        tmp_path,
        pol_ver=map(make_staging_row, policies),
        pol_item_ins=[
            make_staging_row(p, pol_item_ins_no=n, sch_no=1, **location)
            for n, p in enumerate(policies)
        ],
        pol_ver_planloc=[
            make_staging_row(policy, planloc_no=n, loc_no=f"L{n}", **location)
            for n, policy in enumerate(policies[1:] + policies[:1] * addresses)
        ],
        intg_record=[
            make_quote_row(p, "quote_line", quote_coverable_id=n)
            for n, p in enumerate(policies)
        ]
        + [
            make_quote_row(
                policy, "quote_header", record_expiry_date=version + timedelta(hours=n)
            )
            for n, policy in enumerate(policies[1:] + policies[:1] * headers)
        ],
    )
    with configured(spark, SKEW_JOIN_CONF):
        rebuilt_df = schedule_items.rebuild_items(spark, source, DEFAULTS)
        assert (
            rebuilt_df.count() == 299 + 30_000
            and get_max_partition_fraction(rebuilt_df) < 0.2
        )


def test_rebuild_shuffles_full_and_truncated_descriptions_once_each(spark, rough):
    with configured(spark, {**SKEW_JOIN_CONF, "spark.sql.adaptive.enabled": "false"}):
        query_execution = schedule_items.rebuild_items(
            spark, rough, DEFAULTS
        )._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    for description in ("pol_item_desc1", "schedule_item_description1"):
        assert sum(description in columns for columns in shuffle_inputs) == 1


def test_last_two_posts_limits_groups_before_single_shuffle(spark, rough):
    _, pre_shuffle = get_executed_plan(
        activity.keep_last_two_posts(spark, rough)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)


def test_batches_and_sales_share_one_parent_table_join(spark, rough, monkeypatch):
    captured_dfs, materialize = [], load.materialize
    monkeypatch.setattr(
        load, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    report_df = load.load_pizza_tables(spark, rough)
    (activity_df,) = [df for df in captured_dfs if "sale_id" in df.columns]
    assert (
        len(re.findall(r"Join .*_other_pizza_type_id", get_executed_plan(activity_df)))
        == 1
    )
    assert "_other_pizza_type_id" not in get_executed_plan(report_df)
