"""Test estimates, samples and clusters against exact results computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from plumbline.plans.influencers import accounts, activity
from plumbline.plans.insurance import assets, delivery_audits, estimates
from plumbline.plans.insurance.tables import (
    DELIVERED_TABLE,
    DEDUP_RULES,
    STAGING_TABLES,
)
from tests.support import (
    assert_rows,
    find_connected_components,
    group_by_first_column,
    run_duckdb_query,
    collect_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write synthetic tables with more distinct keys than the sketches can represent exactly."""
    version = datetime(2024, 5, 2)
    policies = {0: "heavy", 1: "light"}

    def make_item(n):
        policy = policies.get(n % 100 if n % 100 == 0 else n % 204, f"P{n}")
        return {
            "pol_no": policy,
            "pol_ver_dt": version,
            "pol_item_ins_no": n,
            "sch_no": 1,
        }

    delivered = {"source_system_code": "GIS", "record_effective_date": version}
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        pol_item_ins=map(make_item, range(120_000)),
        ii_rec=[{"pol_ver_dt": version}],
        quote_line_schedule_item=[
            delivered | {"quote_line_scheduled_item_unique_key": n}
            for n in range(80_000, 140_000)
        ],
        influencer_instagram=[
            {"user_id": 1, "like_count": n * n % 99_991} for n in range(90_000)
        ],
    )


@pytest.fixture(params=["rough", "crowded"])
def source(request):
    return request.getfixturevalue(request.param)


def month_start(timestamp):
    return date(timestamp.year, timestamp.month, 1)


def is_within_tolerance(estimate, exact, scale):
    return estimate >= 0 and abs(estimate - exact) <= max(2, 0.05 * scale)


def test_key_counts_are_within_five_percent(spark, source):
    groups = defaultdict(list)
    for name, rule in DEDUP_RULES.items():
        for row in run_duckdb_query(
            source, f"SELECT pol_no, pol_ver_dt, {rule.record_no} FROM {name}"
        )[1]:
            for month in [None, month_start(row[1])] if row[1] else []:
                groups[name, month].append(row)
    results = collect_rows(estimates.approx_staging_key_counts(spark, source))
    assert_rows(
        [row[:3] for row in results],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for name, month, _, approx_policies, approx_keys in results:
        exact_policies = len({row[0] for row in groups[name, month]} - {None})
        exact_keys = len({row[1:] for row in groups[name, month]})
        assert is_within_tolerance(
            approx_policies, exact_policies, exact_policies
        ) and is_within_tolerance(approx_keys, exact_keys, exact_keys)


def test_key_overlap_is_within_five_percent(spark, source):
    key_queries = [
        "SELECT pol_item_ins_no, pol_ver_dt FROM pol_item_ins WHERE sch_no > 0",
        f"""SELECT quote_line_scheduled_item_unique_key, record_effective_date FROM {DELIVERED_TABLE}
        WHERE source_system_code = 'GIS'""",
    ]
    keys_by_month = defaultdict(lambda: (set(), set()))
    for side, sql in enumerate(key_queries):
        for key in run_duckdb_query(source, sql)[1]:
            if None not in key and key[1] >= datetime(2024, 3, 15):
                keys_by_month[month_start(key[1])][side].add(key)
    results = collect_rows(estimates.approx_key_overlap(spark, source))
    assert sorted(row[0] for row in results) == sorted(keys_by_month)
    for month, *counts in results:
        staged, delivered = keys_by_month[month]
        for estimate, keys in zip(
            counts, (staged, delivered, staged & delivered), strict=True
        ):
            assert is_within_tolerance(estimate, len(keys), len(staged | delivered))
        assert counts[2] == min(counts)


def test_heavy_policies_include_all_heavy_hitters_and_no_infrequent_keys(spark, source):
    results = group_by_first_column(
        collect_rows(estimates.heavy_policies(spark, source))
    )
    for name in STAGING_TABLES:
        _, staged = run_duckdb_query(
            source, f"SELECT pol_no FROM {name} WHERE pol_no IS NOT NULL"
        )
        counts = Counter(policy for (policy,) in staged)
        total, reported = counts.total(), {
            row[1]: row[2:] for row in results.get(name, [])
        }
        assert {
            policy for policy, count in counts.items() if count * 100 >= total
        } <= set(reported)
        for policy, (estimate, table_rows) in reported.items():
            assert table_rows == total and counts[policy] * 200 >= total
            assert abs(estimate - counts[policy]) * 200 <= total


def test_like_quantiles_are_within_one_percent_rank_error(spark, source):
    _, posts = run_duckdb_query(
        source, "SELECT user_id, like_count FROM influencer_instagram"
    )
    likes = group_by_first_column(sorted(post for post in posts if None not in post))
    results = collect_rows(activity.approx_like_quantiles(spark, source))
    assert_rows(
        [row[:2] for row in results],
        [(user, len(rows)) for user, rows in likes.items()],
    )
    for user, count, *quantiles in results:
        assert quantiles == sorted(quantiles)
        for pct, value in zip((50, 90, 99), quantiles, strict=True):
            min_rank = max((pct - 1) * count // 100, 1)
            max_rank = -(-(pct + 1) * count // 100)
            assert (user, value) in likes[user][min_rank - 1 : max_rank]


def test_audit_sample_selects_one_percent_of_each_item_type(spark, source):
    _, population = run_duckdb_query(
        source,
        f"""SELECT DISTINCT schedule_item_type_source_code, quote_line_scheduled_item_unique_key,
        record_effective_date FROM {DELIVERED_TABLE} WHERE source_system_code = 'GIS'""",
    )
    sample = collect_rows(delivery_audits.delivered_audit_sample(spark, source))
    assert len({row[:3] for row in sample} & set(population)) == len(sample)
    strata = [
        (item_type, len(rows), math.ceil(len(rows) / 100))
        for item_type, rows in group_by_first_column(population).items()
    ]
    assert Counter((row[0], *row[3:]) for row in sample) == {
        stratum: stratum[2] for stratum in strata
    }


def reference_clusters(pairs):
    """Map each member to the smallest member of its connected component.

    `pairs` holds (value, member) rows. Members are linked when they share a non-null value.
    """
    edges = [(member, member) for _, member in pairs]
    for value, group in group_by_first_column(pairs).items():
        edges += [(a, b) for _, a in group for _, b in group if value is not None]
    return find_connected_components(edges)


def test_accounts_are_linked_transitively_by_username(spark, rough):
    sql = "SELECT DISTINCT username, user_id FROM influencer_instagram WHERE user_id IS NOT NULL"
    pairs = run_duckdb_query(rough, sql)[1]
    clusters = reference_clusters(pairs)
    sizes = Counter(clusters.values())
    name_counts = Counter(
        c for c, _ in {(clusters[u], name) for name, u in pairs if name is not None}
    )
    assert max(sizes.values()) > 2
    expected = [
        (user, label, sizes[label], name_counts[label])
        for user, label in clusters.items()
    ]
    assert_rows(accounts.link_renamed_accounts(spark, rough), expected)


def test_policies_are_linked_transitively_by_asset(spark, rough):
    _, pairs = run_duckdb_query(
        rough,
        """SELECT DISTINCT if(asset IN ('', 'UNKNOWN'), NULL, kind || asset), pol_no
        FROM (
            SELECT pol_no, 'address ' AS kind, loc_no AS asset FROM pol_ver_planloc
            UNION ALL SELECT pol_no, 'serial ', rec_serial_no FROM ii_rec
        )
        WHERE pol_no IS NOT NULL""",
    )
    clusters = reference_clusters(pairs)
    sizes = Counter(clusters.values())
    assert max(sizes.values()) > 2
    expected = [(policy, label, sizes[label]) for policy, label in clusters.items()]
    assert_rows(assets.link_policies_by_assets(spark, rough), expected)
