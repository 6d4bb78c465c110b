"""Test that models beat simple baselines on holdout data without leaking it into training."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from plumbline.expected import expected_sql
from plumbline.plans.influencers import models as influencers
from plumbline.plans.insurance import triage
from plumbline.plans.insurance.tables import (
    DELIVERED_TABLE,
)
from plumbline.plans.pizza import models as pizza
from plumbline.sources.reader import read_table
from plumbline.sources.schemas import SCHEMAS
from tests.support import (
    assert_rows,
    get_generated_source_dir,
    run_duckdb_query,
    read_source_records,
    collect_rows,
    write_sources,
)


def mean_squared_error(predicted, actual):
    return float(np.mean((np.array(predicted, float) - np.array(actual, float)) ** 2))


def test_tiers_are_converged_ordered_and_beat_equal_size_bins(
    spark, settings, warehouse
):
    source = get_generated_source_dir("sf0.01")
    rows = collect_rows(influencers.segment_accounts(spark, source, settings))
    _, accounts = run_duckdb_query(
        source,
        """SELECT user_id, ln(max(follower_count)), ln(avg(like_count)) FROM influencer_instagram
        WHERE user_id IS NOT NULL AND follower_count > 0 AND like_count > 0 GROUP BY ALL""",
    )
    assert_rows([row[:3] for row in rows], accounts)

    rows.sort(key=lambda row: (row[1], row[0]))
    points = np.array([row[1:3] for row in rows])
    tiers = np.array([row[3] for row in rows]) - 1
    centroids = np.array([points[tiers == tier].mean(0) for tier in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    baseline_sse = sum(
        ((group - group.mean(0)) ** 2).sum() for group in np.array_split(points, 4)
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.mean(squared_distances.argmin(1) == tiers) >= 0.98
    assert ((points - centroids[tiers]) ** 2).sum() <= baseline_sse
    centroids_df = warehouse.snapshot("models.segment_centres").read().drop("accounts")
    assert_rows(
        centroids_df, [(tier + 1, *centroids[tier].tolist()) for tier in range(4)]
    )


def test_like_predictions_beat_follower_only_baseline(
    spark, tmp_path, settings, warehouse
):
    cutoff = datetime(2024, 11, 1)
    posts = read_source_records(
        get_generated_source_dir("sf0.01"), "influencer_instagram"
    )
    outlier = {"follower_count": 2**62, "like_count": 2**50}
    posts.append({"user_id": -1, "post_timestamp": cutoff, **outlier})
    source = write_sources(tmp_path / "source", influencer_instagram=posts)
    scored_df = influencers.predict_post_likes(spark, source, settings)
    rows = collect_rows(scored_df)

    _, valid_posts = run_duckdb_query(
        source,
        """SELECT user_id, post_timestamp, follower_count, like_count
        FROM (SELECT DISTINCT * FROM influencer_instagram)
        WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
            AND follower_count > 0 AND like_count > 0""",
    )
    assert_rows(
        [row[:4] for row in rows], [row for row in valid_posts if row[1] >= cutoff]
    )
    baseline_coeffs = np.polyfit(
        *np.log([row[2:] for row in valid_posts if row[1] < cutoff]).T, 1
    )
    log_followers, log_likes, log_predicted = np.log(
        np.array([row[2:] for row in rows], float)
    ).T
    mse = mean_squared_error(log_predicted, log_likes)
    assert mse < 0.8 * mean_squared_error(
        np.polyval(baseline_coeffs, log_followers), log_likes
    )
    assert_rows(
        warehouse.snapshot("models.post_likes_error").read(), [(len(rows), mse)]
    )

    def perturb_holdout_label(post):
        is_holdout = (
            post["post_timestamp"]
            and post["post_timestamp"] >= cutoff
            and post["like_count"]
        )
        return post | {"like_count": post["like_count"] * 7} if is_holdout else post

    perturbed_source = write_sources(
        tmp_path / "other", influencer_instagram=map(perturb_holdout_label, posts)
    )
    rescored_df = influencers.predict_post_likes(spark, perturbed_source)
    assert_rows(
        rescored_df.drop("like_count"), collect_rows(scored_df.drop("like_count"))
    )


def test_likes_are_predicted_without_training_data(spark, tmp_path):
    posted_at = datetime(2025, 1, 1)
    post = {
        "user_id": 1,
        "post_timestamp": posted_at,
        "follower_count": 9,
        "like_count": 3,
    }
    source = write_sources(tmp_path, influencer_instagram=[post])
    assert_rows(influencers.predict_post_likes(spark, source), [(*post.values(), 1.0)])


def test_demand_forecast_beats_weekday_mean_baseline(spark, settings, warehouse):
    source = get_generated_source_dir("sf0.1")
    rows = collect_rows(pizza.forecast_pizza_demand(spark, source, settings))
    accepted_sql = f"FROM ({expected_sql('accepted_pizza_rows')}) WHERE entity ="
    _, types = run_duckdb_query(source, f"SELECT id {accepted_sql} 'pizza_type'")
    _, sales = run_duckdb_query(
        source,
        f"SELECT pizza_type_id, sale_date, quantity_sold {accepted_sql} 'pizza_sales'",
    )
    units_sold = Counter()
    for type_id, day, units in sales:
        units_sold[type_id, day] += units
    dates = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    train_dates = dates[:-28]
    holdout_dates = dates[-28:]
    assert_rows(
        [r[:3] for r in rows],
        [(t, day, units_sold[t, day]) for (t,) in types for day in holdout_dates],
    )

    _, _, actual, forecast = zip(*rows, strict=True)
    baseline = [
        max(
            mean(
                units_sold[type_id, past_day]
                for past_day in train_dates[day.weekday() :: 7]
            ),
            0,
        )
        for type_id, day, *_ in rows
    ]
    mse = mean_squared_error(forecast, actual)
    assert min(forecast) >= 0 and mse < mean_squared_error(baseline, actual)
    metrics = warehouse.snapshot("analytics.pizza_demand_forecast_error").read().first()
    assert metrics.mean_squared_error == pytest.approx(mse)


def test_forecast_fits_weekly_seasonality_per_type_and_ignores_holdout_sales(
    spark, tmp_path
):
    dates = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    base_type = {
        "entity": "pizza_type",
        "pizza_name": "plain",
        "base_price": Decimal(9),
    }
    sales = [
        {
            "entity": "pizza_sales",
            "pizza_type_id": 1 if day.weekday() < 5 else 2,
            "sale_date": day,
            "quantity_sold": 10 if day <= date(2024, 12, 3) else 9_999,
        }
        for day in dates
    ]
    types = [base_type | {"pizza_type_id": type_id} for type_id in (1, 2, 3)]
    source = write_sources(tmp_path, pizza_master=types, pizza_activity=sales)
    rows = collect_rows(pizza.forecast_pizza_demand(spark, source))
    assert len(rows) == 3 * 28
    for *_, actual, forecast in rows:
        assert forecast == pytest.approx(10 if actual else 0, abs=1e-6)


def test_outlier_sale_does_not_affect_forecast_for_other_types(spark, tmp_path):
    base_type = {
        "entity": "pizza_type",
        "pizza_name": "plain",
        "base_price": Decimal(9),
    }
    daily_sales = [(1, date(2024, 1, 1) + timedelta(n), 100 + n) for n in range(366)]
    sales = [
        {
            "entity": "pizza_sales",
            "pizza_type_id": n,
            "sale_date": day,
            "quantity_sold": units,
        }
        for n, day, units in [*daily_sales, (2, date(2024, 11, 30), 10**9)]
    ]
    types = [base_type | {"pizza_type_id": type_id} for type_id in (1, 2)]
    source = write_sources(tmp_path, pizza_master=types, pizza_activity=sales)
    rows = (
        pizza.forecast_pizza_demand(spark, source).filter("pizza_type_id = 1").collect()
    )
    assert all(
        row.forecast_units == pytest.approx(row.actual_units, rel=0.01) for row in rows
    )


def fault_free_delivery():
    """Return the generated tables and an error-free delivery made of the rebuilt rows."""
    source = get_generated_source_dir("sf0.01")
    _, rows = run_duckdb_query(
        source, f"FROM ({expected_sql('build_schedule_items')}) ORDER BY ALL"
    )
    tables = {
        name: read_source_records(source, name)
        for name in SCHEMAS
        if name != DELIVERED_TABLE
    }
    return tables, [
        dict(zip(SCHEMAS[DELIVERED_TABLE], row, strict=True)) for row in rows
    ]


def test_mismatch_risks_do_not_depend_on_rebuilt_holdout_rows(spark, tmp_path):
    source = get_generated_source_dir("sf0.01")
    cutoff = datetime(2024, 10, 1)
    tables = {name: read_source_records(source, name) for name in SCHEMAS}
    for item in tables["pol_item_ins"]:
        if item["pol_ver_dt"] and item["pol_ver_dt"] >= cutoff:
            item["pol_item_desc1"] = "changed"
    original_df, perturbed_df = (
        triage.predict_delivery_mismatch(spark, source_dir)
        for source_dir in (source, write_sources(tmp_path, **tables))
    )
    assert_rows(perturbed_df.select("is_mismatch").distinct(), [(True,)])
    assert_rows(
        perturbed_df.drop("is_mismatch"), collect_rows(original_df.drop("is_mismatch"))
    )
