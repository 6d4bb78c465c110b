"""Test that validations in a suite share wide shuffles without affecting each other's counts."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from plumbline.plans.insurance import schedule_items, suite
from plumbline.plans.insurance.tables import (
    COVERAGE_KEY,
    ITEM_KEY,
    DEDUP_RULES,
    VERSION_KEY,
)
from plumbline.settings import DEFAULTS
from plumbline.sources.reader import read_table
from tests.support import assert_rows, collect_rows, write_sources


@pytest.mark.parametrize(
    "coverage_key", [[*VERSION_KEY, "pol_cov_no"], ITEM_KEY, COVERAGE_KEY]
)
def test_known_unique_keys_preserve_results_with_nulls_duplicates_and_truncated_policy_numbers(
    spark, tmp_path, coverage_key
):
    # Synthetic edge case: the first two policy numbers collide after truncation.
    version = datetime(2024, 6, 1)
    policies = ["P" * 256, "P" * 257, "Q", None] * 2
    staged = [{"pol_no": policy, "pol_ver_dt": version} for policy in policies]
    items = [row | {"pol_item_ins_no": item} for row in staged for item in (1, 2, None)]
    codings = [
        row | {"pol_cov_no": "A" if row["pol_item_ins_no"] == 1 else None}
        for row in items
    ]
    quote = {"source_system_code": "GIS", "policy_version_date": version}
    source = write_sources(
        tmp_path,
        pol_ver=staged,
        pol_item_ins=[row | {"sch_no": 1} for row in items],
        pol_cov_coding=codings,
        pol_cov_amts=[row | {"cov_amt": Decimal(5)} for row in codings],
        intg_record=[
            quote
            | {
                "entity": entity,
                "quote_policy_number": policy,
                "quote_coverable_id": item,
            }
            for policy in policies
            for entity, item in [
                ("quote_header", None),
                ("quote_line", 1),
                ("quote_line", 2),
            ]
        ],
    )
    keys = {
        "pol_item_ins": ITEM_KEY,
        "pol_cov_coding": coverage_key,
        "pol_cov_amts": coverage_key,
    }
    deduped_tables = {
        name: DEDUP_RULES[name].keep_one(read_table(spark, source, name), key)
        for name, key in keys.items()
    }
    result_df = schedule_items.build_items_from_staging(
        spark, source, DEFAULTS, deduped_tables, keys
    )
    assert_rows(
        result_df.select(
            "quote_policy_number", "quote_line_coverage_id", "limit_amount"
        ),
        [
            (policy, *limit)
            for policy in ("P" * 256, "Q")
            for limit in [("A", 5), (None, None)]
        ],
    )
    assert_rows(
        result_df,
        collect_rows(
            schedule_items.build_items_from_staging(
                spark, source, DEFAULTS, deduped_tables
            )
        ),
    )


def test_empty_suite_returns_no_rows(spark, rough):
    assert collect_rows(suite.run_validation_suite(spark, rough, tests=())) == []
