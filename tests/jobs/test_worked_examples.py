"""Tests of jobs on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from plumbline.plans.influencers import activity, exploration, post_history
from plumbline.plans.insurance import (
    causes,
    delivery_audits,
    exposure,
    history,
    lookups,
    refresh,
    staging_audits,
)
from plumbline.plans.pizza import models, reports
from tests.support import assert_rows, write_sources

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))
NOVEMBER = datetime(2024, 11, 1)


def staged(policy="P", version=MAY, loaded=None, **columns):
    return {
        "pol_no": policy,
        "pol_ver_dt": version,
        "audit_stage_insert_time": loaded,
        **columns,
    }


def item_row(number, *staged_args, **columns):
    return staged(*staged_args, pol_item_ins_no=number, **{"sch_no": 1, **columns})


def quote_row(entity, policy="P", system="GIS", **columns):
    keys = {"quote_policy_number": policy, "policy_version_date": MAY}
    return {"entity": entity, "source_system_code": system, **keys, **columns}


def delivered(number, version=MAY, **columns):
    keys = {
        "quote_line_scheduled_item_unique_key": number,
        "record_effective_date": version,
    }
    return {"source_system_code": "GIS", **keys, **columns}


def tables_with_coverages(limits, expiries=(None,)):
    """Build tables for one policy version where each item has a coverage with the given limit."""
    coverages = [
        staged(loaded=MAY, pol_item_ins_no=n, pol_cov_no=f"C{n}") for n in limits
    ]
    return {
        "pol_ver": [staged()],
        "pol_item_ins": [item_row(number) for number in limits],
        "pol_cov_coding": coverages,
        "pol_cov_amts": [
            c | {"cov_amt": Decimal(limits[c["pol_item_ins_no"]])} for c in coverages
        ],
        "intg_record": [
            quote_row("quote_header", record_expiry_date=expiry) for expiry in expiries
        ]
        + [quote_row("quote_line", quote_coverable_id=number) for number in limits],
    }


def post(user_id=1, posted=MAY, **columns):
    return {"user_id": user_id, "post_timestamp": posted, **columns}


def test_version_changes_count_added_removed_and_changed_items(spark, tmp_path):
    items = [
        *[item_row(number) for number in (1, 2, 3)],
        item_row(1, "P", JUNE, pol_item_desc2="not tracked"),
        item_row(2, "P", JUNE, pol_item_desc1="reworded"),
        item_row(4, "P", JUNE),
        item_row(3, "P", JULY),
        item_row(9, "only one version"),
    ]
    changes_df = history.policy_version_changes(
        spark, write_sources(tmp_path, pol_item_ins=items)
    )
    assert_rows(
        changes_df, [("P", JUNE, MAY, 1, 1, 1, 1), ("P", JULY, JUNE, 1, 3, 0, 0)]
    )


def test_reports_lost_correction_only_when_last_load_differs_from_first(
    spark, tmp_path
):
    corrected = item_row(1, "Q", MAY, JULY, sch_no=2)
    reverted = [
        item_row(2, "P", MAY, MAY),
        item_row(2, "P", MAY, JUNE, sch_no=5),
        item_row(2, "P", MAY, JULY),
    ]
    items = [item_row(1), item_row(1, "P", MAY, JUNE), corrected, corrected, *reverted]
    lost_df = staging_audits.item_corrections_lost(
        spark, write_sources(tmp_path, pol_item_ins=items)
    )
    assert_rows(lost_df, [(MAY, 1, None, JULY, "pol_no,sch_no", 3)])


def test_attributes_dropped_items_to_first_failing_step(spark, tmp_path):
    source = write_sources(
        tmp_path,
        pol_item_ins=[
            item_row(1, "X", sch_no=0),
            item_row(2, "X"),
            item_row(3, "Q"),
            item_row(4),
            item_row(5),
        ],
        pol_ver=[staged(), staged(), staged("Q")],
        intg_record=[
            quote_row("quote_header"),
            quote_row("quote_header", "Q", "gis"),
            *[quote_row("quote_line", quote_coverable_id=5)] * 2,
        ],
        quote_line_schedule_item=[
            *map(delivered, [3, 3, 5, 6, None]),
            delivered(5, datetime(2024, 3, 14)),
        ],
    )
    outcomes_df = staging_audits.item_join_attrition(spark, source).select(
        "pol_item_ins_no", "outcome"
    )
    assert_rows(
        outcomes_df,
        enumerate(["not_scheduled", "no_version", "no_header", "no_line", "built"], 1),
    )
    surplus_df = causes.surplus_delivery_causes(spark, source).drop(
        "record_effective_date"
    )
    reasons = [(3, 2, "no_header"), (6, 1, "not_staged"), (None, 1, "null_key")]
    assert_rows(surplus_df, [*reasons, (5, 1, "before_start_date")])


def test_classifies_limit_mismatches_by_cause(spark, tmp_path):
    tables = tables_with_coverages(dict.fromkeys(range(5), "10.40"))
    earlier_load = {"cov_amt": Decimal(11), "audit_stage_insert_time": None}
    tables["pol_cov_amts"].append(tables["pol_cov_amts"][2] | earlier_load)
    rows = [
        delivered(
            n, quote_line_coverage_id=f"C{n}", limit_amount=limit and Decimal(limit)
        )
        for n, limit in enumerate(["10.40", None, "11", "11", "12"])
    ]
    source = write_sources(tmp_path, **tables, quote_line_schedule_item=rows)
    actual = [
        (row[0], row.cause)
        for row in causes.limit_difference_causes(spark, source).collect()
    ]
    assert_rows(
        actual, enumerate(["missing", "other_send", "rounded", "unexplained"], 1)
    )


def test_counts_mapping_rule_violations(spark, tmp_path):
    flags = {
        "audit_is_active_record": "0",
        "audit_is_delete_record": "0",
        "quote_version_id": "-1",
    }
    overrides = [
        {"model_name": "é" * 256},
        {"model_name": "é" * 257, "condition_id": ""},
        {"condition_id": "x", "quote_version_id": None},
        {"policy_transaction_expiry_date": datetime(9999, 12, 31, 8)},
        {"condition_id": "x", "source_system_code": "gis"},
    ]
    rows = [delivered(1, **flags) | override for override in overrides]
    source = write_sources(tmp_path, quote_line_schedule_item=rows)
    result_df = delivery_audits.delivered_rule_violations(spark, source).filter(
        "violating_rows > 0"
    )
    expected = [
        ("model_name", "too_long", 1),
        ("condition_id", "filled_placeholder", 2),
        ("quote_version_id", "wrong_constant", 1),
        ("audit_is_active_record", "flag_against_expiry", 1),
    ]
    assert_rows(result_df, expected)


def test_classifies_used_codes_as_mapped_ambiguous_or_unmapped(spark, tmp_path):
    mappings = [("A", "x"), ("A", "x"), ("B", "x"), ("B", "y")]
    cross_walk = quote_row("reference_cross_walk", attribute_name="item_ins_typ")
    source = write_sources(
        tmp_path,
        pol_item_ins=[
            item_row(1, item_ins_typ=code) for code in ("A", "A", "a", "B", None)
        ],
        pol_ver=[staged(pol_tx_typ="A")],
        intg_record=[
            cross_walk | {"source_code": code, "target_code": target}
            for code, target in mappings
        ],
    )
    expected = [
        ("item_ins_typ", "A", 2, "x", "mapped"),
        ("item_ins_typ", "a", 1, None, "unmapped"),
        ("item_ins_typ", "B", 1, None, "ambiguous"),
        ("pol_tx_typ", "A", 1, None, "unmapped"),
    ]
    assert_rows(lookups.cross_walk_coverage(spark, source), expected)


def test_counts_in_force_coverage_once_until_latest_expiry(spark, tmp_path):
    tables = tables_with_coverages(
        {1: "100", 2: "-30"}, [datetime(2024, 5, 2), datetime(2024, 5, 3), None]
    )
    result_df = exposure.insured_limits_in_force(
        spark, write_sources(tmp_path, **tables)
    )
    assert_rows(result_df, [(date(2024, 5, day), None, 1, 2, 70) for day in (1, 2)])


def test_reassigned_coverage_updates_old_and_new_items(spark, tmp_path):
    tables = tables_with_coverages({1: "10", 2: "20", 3: "30", 4: "40"})
    later_load = {"audit_stage_insert_time": NOVEMBER}
    tables["pol_cov_coding"].append(
        tables["pol_cov_coding"][0] | later_load | {"pol_item_ins_no": 2}
    )
    tables["pol_cov_amts"].append(tables["pol_cov_amts"][2] | later_load)
    tables["pol_item_ins"][3] |= later_load
    changes_df = refresh.refresh_schedule_items(
        spark, write_sources(tmp_path, **tables)
    )
    expected = [
        (1, "updated", 1, 1, 1),
        (2, "updated", 1, 0, 2),
        (4, "inserted", 1, 0, 1),
    ]
    assert_rows(changes_df.drop("record_effective_date"), expected)


def test_join_fan_out_counts_likes_per_channel_and_subscribers_per_post(
    spark, tmp_path
):
    common_fields = {"username": "ann", "comments_count": 1, "follower_count": 1}
    source = write_sources(
        tmp_path,
        influencer_instagram=[
            post(like_count=likes, **common_fields) for likes in (5, 7, 0)
        ],
        influencer_youtube=[
            {"username": "ann", "subscriber_count": count} for count in (100, 50)
        ],
    )
    assert_rows(exploration.cross_platform_totals(spark, source), [("ann", 24, 300, 0)])


def test_top_posts_are_eligible_on_post_date_and_next_thirty_days(spark, tmp_path):
    posts = [
        post(posted=datetime(2024, 5, 1, 23, 59), like_count=likes)
        for likes in range(1, 7)
    ]
    posts += [
        posts[-1],
        post(posted=datetime(2024, 5, 31), like_count=9),
        post(like_count=None),
    ]
    source = write_sources(tmp_path, influencer_instagram=posts)
    rankings = {date(2024, 5, day): [6, 5, 4, 3, 2] for day in range(1, 31)}
    rankings |= {date(2024, 5, 31): [9, 6, 5, 4, 3]} | {
        date(2024, 6, day): [9] for day in range(1, 31)
    }
    result_df = activity.daily_top_posts_backfill(spark, source).select(
        "as_of_date", "place", "like_count"
    )
    assert_rows(
        result_df,
        [(day, *entry) for day in rankings for entry in enumerate(rankings[day], 1)],
    )


def test_follower_growth_uses_latest_monthly_count_and_overall_peak(spark, tmp_path):
    end_of_may = datetime(2024, 5, 31)
    counts = [(MAY, 90), (end_of_may, 40), (end_of_may, 50), (JUNE, 0), (JULY, 45)]
    posts = [
        post(posted=posted, follower_count=followers) for posted, followers in counts
    ]
    result_df = activity.follower_growth(
        spark, write_sources(tmp_path, influencer_instagram=posts)
    )
    assert_rows(
        result_df, [(1, MAY.date(), 50, None, 90), (1, JULY.date(), 45, -5, 90)]
    )


def test_keeps_latest_post_counts_and_interpolates_likes_between_snapshots(
    spark, tmp_path
):
    snapshots = [(2, 10), (2, 20), (6, 0), (7, -1), (7, None)]
    rows = [
        post(like_count=likes, collected_at=datetime(2024, 5, day))
        for day, likes in snapshots
    ]
    rows = [row | {"post_media_url": "u"} for row in [*rows, post(like_count=99)]]
    source = write_sources(tmp_path, influencer_post_collection=rows)
    latest_df = post_history.latest_post_counts(spark, source)
    result_df = latest_df.selectExpr(
        "like_count", "day(collected_at)", "times_collected"
    )
    assert_rows(result_df, [(None, 7, 3)])
    assert_rows(
        post_history.post_likes_at_age(spark, source), [("u", 1, 20.0), ("u", 3, 10.0)]
    )


@pytest.fixture(scope="module")
def pizzeria(tmp_path_factory):
    """Write the pizza source tables.

    Type 1 uses 0.5 + 0.25 units of flour at 2.00 per unit (1.50 per pizza). Type 2 has no recipe.
    """

    def make_batch(batch_id, type_id, day, quantity, labor, energy):
        row = {
            "entity": "production_batch",
            "batch_id": batch_id,
            "pizza_type_id": type_id,
        }
        costs = {
            "labor_cost": Decimal(labor),
            "energy_cost": energy and Decimal(energy),
        }
        return (
            row
            | costs
            | {"batch_date": date(2024, 5, day), "quantity_produced": quantity}
        )

    def make_sale(sale_id, sale_date, quantity, price):
        row = {
            "entity": "pizza_sales",
            "sale_id": sale_id,
            "pizza_type_id": 1,
            "sale_date": sale_date,
        }
        return row | {"quantity_sold": quantity, "sale_price": price and Decimal(price)}

    pizza_type = {
        "entity": "pizza_type",
        "pizza_name": "plain",
        "base_price": Decimal(9),
        "category": "veg",
    }
    flour = {"ingredient_id": 1, "ingredient_name": "flour", "unit": "kg"}
    recipe = {"entity": "pizza_recipe", "pizza_type_id": 1, "ingredient_id": 1}
    return write_sources(
        tmp_path_factory.mktemp("pizzeria"),
        pizza_master=[
            *[pizza_type | {"pizza_type_id": type_id} for type_id in (1, 2)],
            {"entity": "ingredient", "unit_cost": Decimal("1.995"), **flour},
            recipe | {"recipe_id": 1, "quantity_used": Decimal("0.5")},
            recipe | {"recipe_id": 2, "quantity_used": Decimal("0.25")},
        ],
        pizza_activity=[
            make_batch(1, 1, 5, 10, "20", "5"),
            make_batch(2, 1, 6, 20, "40", "5"),
            make_batch(3, 1, 12, 4, "2", None),
            make_batch(4, 2, 5, 8, "1", "1"),
            make_sale(1, date(2024, 5, 5), 13, "10"),
            make_sale(2, date(2024, 5, 7), 5, None),
            make_sale(3, date(2024, 6, 1), -1, "10"),
        ],
    )


def test_batch_cost_sums_ingredients_labor_and_energy(spark, pizzeria):
    costs_df = reports.pizza_batch_cost(spark, pizzeria)
    result_df = costs_df.select(
        "batch_id", "ingredient_cost", "total_cost", "cost_per_pizza"
    )
    assert_rows(
        result_df,
        [(1, 15, 40, 4.0), (2, 30, 75, 3.75), (3, 6, 8, 2.0), (4, None, None, None)],
    )


def test_ingredient_consumption_groups_by_week_starting_monday(spark, pizzeria):
    weeks = [(date(2024, 4, 29), Decimal("7.5"), 15, 1), (date(2024, 5, 6), 18, 36, 2)]
    result_df = reports.ingredient_consumption(spark, pizzeria)
    assert_rows(result_df, [(1, week, "flour", "kg", *usage) for week, *usage in weeks])


def test_stock_balance_carries_forward_stock_but_not_shortfall(spark, pizzeria):
    balance_df = reports.pizza_stock_balance(spark, pizzeria).filter(
        "pizza_type_id = 1"
    )
    actual = [tuple(row[2:]) for row in balance_df.orderBy("activity_date").collect()]
    assert actual == [
        (10, 13, 0, 3),
        (20, 0, 20, 0),
        (0, 5, 15, 0),
        (4, 0, 19, 0),
        (0, -1, 20, 0),
    ]


def test_sales_cube_distinguishes_null_size_from_rollup(spark, pizzeria):
    months = [
        (0, MAY.date(), 2, 18, 175),
        (0, JUNE.date(), 1, -1, -10),
        (1, None, 3, 17, 165),
    ]
    expected = [
        (grouping_bits + month_flag, category, None, *sums, 1)
        for grouping_bits, category in [(0, "veg"), (2, "veg"), (4, None), (6, None)]
        for month_flag, *sums in months
    ]
    assert_rows(reports.pizza_sales_cube(spark, pizzeria), expected)


def test_batch_cost_regression_requires_two_distinct_quantities(spark, pizzeria):
    regression_df = models.fit_batch_costs(spark, pizzeria)
    assert_rows(regression_df, [(1, 2, 5.0, 2.0, 1.0), (2, 1, None, None, None)])
