import random
from functools import cache
from itertools import pairwise, product

import pytest

from plumbline.operators.clusters import connected_components, cluster_members
from plumbline.operators.spelling import join_within_one_edit
from tests.support import assert_rows, find_connected_components, table


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_join_within_one_edit_matches_brute_force(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🍕", repeat=length)
    ]
    words.append("aa")
    words_df = table(spark, "a string", [(word,) for word in [*words, None]])
    expected = [
        (a, b, edit_distance(a, b))
        for a in words
        for b in words
        if edit_distance(a, b) < 2
    ]
    assert_rows(join_within_one_edit(words_df, words_df.toDF("b"), "a", "b"), expected)


def test_join_within_one_edit_compares_long_strings_in_full(spark):
    prefix = "xy" * 2_000
    left_df = table(spark, "a string", [(prefix + "abc",)])
    right_df = table(
        spark,
        "b string, end string",
        [(prefix + suffix, suffix) for suffix in ("abd", "acb")],
    )
    assert_rows(
        join_within_one_edit(left_df, right_df, "a", "b").select("end"), [("abd",)]
    )


@pytest.mark.parametrize("edges_in_memory", [60, 10_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, edges_in_memory
):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1_000, leaf) for leaf in range(900, 1_100) if leaf != 1_000]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1), (-2, -1), (2**62, 2**62 + 1)]
    rng.shuffle(edges)
    edges_df = table(
        spark, "a bigint, b bigint", [*edges, (5_000, 5_000), (5_001, None)]
    )
    components_df = connected_components(edges_df, edges_in_memory=edges_in_memory)
    assert_rows(components_df, find_connected_components(edges).items())


def test_members_without_shared_values_form_singleton_clusters(spark):
    members_df = table(
        spark, "m string, v int", [("a", 1), ("b", None), ("c", None), (None, 1)]
    )
    assert_rows(
        cluster_members(members_df, "m", ["v"]), [(member, member) for member in "abc"]
    )
