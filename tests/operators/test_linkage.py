import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, struct, xxhash64

from plumbline.operators import linkage
from plumbline.operators.linkage import NEIGHBOURS, Linker, Similarity
from tests.support import assert_rows, configured, table

LINKER = Linker(["model", "year", "power", "cover"], [["model"]])
# Three matching columns are enough for a match probability above 0.5.
SIMILARITY = Similarity(-5.0, [2.0, 2.0, 2.0, 1.5])


def records(spark, side, rows):
    df = table(spark, "key int, model string, year int, power int, cover int", rows)
    record = struct(struct("key").alias("id"), LINKER.cells().alias("cells"))
    return df.select(record.alias(side))


def linked(spark, left, right):
    input_dfs = records(spark, "left", left), records(spark, "right", right)
    return LINKER.link(*input_dfs, SIMILARITY, 0.5).select(
        "left.id.key", "right.id.key"
    )


def find_expected_matches(left, right, similarity, min_probability):
    def match_probability(a, b):
        matched_weights = [
            w
            for w, x, y in zip(similarity.weights, a[1:], b[1:], strict=True)
            if x == y
        ]
        return 1 / (1 + math.exp(-similarity.bias - sum(matched_weights)))

    same_block_pairs = [(a, b) for a, b in product(left, right) if a[1] == b[1]]
    return {
        (a[0], b[0])
        for a, b in same_block_pairs
        if match_probability(a, b) >= min_probability
    }


def test_link_distinguishes_same_model_records_by_other_columns(spark):
    left = [(1, "skiff", 2001, 40, 5), (2, "skiff", 2015, 90, 5)]
    right = [
        (-2, "skiff", 2015, 90, 6),
        (-1, "skiff", 2001, 40, 6),
        (-3, "skiff", 1999, 9, 6),
    ]
    assert_rows(linked(spark, left, right), [(1, -1), (2, -2)])


def test_link_uses_next_best_match_when_best_is_already_linked(spark):
    left = [(1, "skiff", 2001, 40, 5), (2, "skiff", 2001, 90, 6)]
    right = [(-1, "skiff", 2001, 40, 5), (-2, "skiff", 2001, 40, 6)]
    assert_rows(linked(spark, left, right), [(1, -1), (2, -2)])


def test_large_block_is_split_instead_of_dropped(spark):
    left = [(n, "skiff", n, n, n) for n in range(1, 1001)]
    right = [
        (-n, "skiff", *((0, n, n) if n % 2 else (n, n, 0))) for n in range(1, 1001)
    ]
    assert_rows(linked(spark, left, right), [(n, -n) for n in range(1, 1001)])
    input_dfs = records(spark, "left", left), records(spark, "right", right)
    candidates_df = LINKER._candidates(*input_dfs, SIMILARITY, 0.5)
    assert candidates_df.count() <= 4 * NEIGHBOURS * len(left)


def test_identical_records_are_linked_one_to_one(spark):
    left, right = (
        [(sign * n, "skiff", 1, 1, 1) for n in range(1, 201)] for sign in (1, -1)
    )
    links = linked(spark, left, right).collect()
    assert len({a for a, _ in links}) == len({b for _, b in links}) == len(links) == 200


def test_large_block_links_records_when_first_and_last_columns_differ(spark):
    similarity = Similarity(-5.0, [2.0, 1.0, 4.0, 1.0])
    left = [(n, "skiff", n, n, n) for n in range(1, 201)]
    # Synthetic errors: year and cover are null in every right-side record.
    right = [(-n, "skiff", None, n, None) for n in range(1, 201)]
    input_dfs = records(spark, "left", left), records(spark, "right", right)
    links_df = LINKER.link(*input_dfs, similarity, 0.5).select(
        "left.id.key", "right.id.key"
    )
    expected = find_expected_matches(left, right, similarity, 0.5)
    assert len(expected) == 200
    assert_rows(links_df, expected)


@pytest.mark.parametrize("min_probability", [0.0, 0.5, 0.9])
def test_candidates_include_all_same_block_pairs_meeting_threshold(
    spark, min_probability
):
    rng = random.Random(1)
    similarity = Similarity(-1.0, [0.0, 1.0, 3.0, -1.0])
    models = ["skiff"] * 9 + [None] * 9 + ["yawl"]
    values = [None, *range(8)]
    left, right = (
        [(n, rng.choice(models), *rng.choices(values, k=3)) for n in range(100)]
        for _ in range(2)
    )
    input_dfs = records(spark, "left", left), records(spark, "right", right)
    candidates_df = LINKER._candidates(*input_dfs, similarity, min_probability)
    candidate_pairs = set(
        map(tuple, candidates_df.select("left.id.key", "right.id.key").collect())
    )
    assert (
        candidate_pairs
        >= find_expected_matches(left, right, similarity, min_probability)
        > set()
    )


def test_materialized_row_count_is_linear_when_all_pairs_meet_threshold(
    spark, monkeypatch
):
    row_counts, materialize = [], linkage.materialize

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(linkage, "materialize", materialize_spy)
    # All 40,000 pairs meet the threshold, and every left record's best match has power = 0.
    left = [(n, "skiff", n, 0, 5) for n in range(1, 201)]
    right = [(-n, "skiff", n, n - 1, 5) for n in range(1, 201)]
    input_dfs = records(spark, "left", left), records(spark, "right", right)
    links_df = LINKER.link(*input_dfs, Similarity(-1.0, [1.0, 1.0, 2.0, 1.0]), 0.5)
    assert_rows(
        links_df.select("left.id.key", "right.id.key"), [(n, -n) for n in range(1, 201)]
    )
    assert max(row_counts) <= (len(LINKER.columns) + 1) * len(left + right)


def test_required_match_column_narrows_blocks(spark):
    linker = Linker(LINKER.columns, [["model"], ["model", "year"]])
    rows = [(n, "skiff", n, 1, 1) for n in range(10)]
    input_dfs = records(spark, "left", rows), records(spark, "right", rows)
    candidates_df = linker._candidates(
        *input_dfs, Similarity(-5.0, [1.0, 5.0, 1.0, 1.0]), 0.5
    )
    assert_rows(
        candidates_df.select("left.id.key", "right.id.key"), [(n, n) for n in range(10)]
    )


def test_link_is_equivalent_to_greedy_matching(spark, monkeypatch):
    monkeypatch.setattr(linkage, "PENDING_PAIRS", 10)
    rng = random.Random(2)
    similarity = Similarity(-2.0, [0.5, 1.0, 2.0, 4.0])
    combinations = list(product(range(6), range(6), [None, *range(5)]))
    left, right = (
        [
            (sign * n, "skiff", *values)
            for n, values in enumerate(rng.sample(combinations, size), 1)
        ]
        for sign, size in ((1, 40), (-1, 25))
    )
    input_dfs = records(spark, "left", left + left[:3]), records(spark, "right", right)
    column_matches = [col("left.cells")[i] == col("right.cells")[i] for i in range(4)]
    pairs_df = (
        input_dfs[0]
        .crossJoin(input_dfs[1])
        .withColumn("probability", similarity.probability(column_matches))
    )
    scored_df = pairs_df.select(
        "probability", xxhash64("left", "right"), "left.id.key", "right.id.key"
    )
    expected = {}
    for probability, _, left_key, right_key in sorted(
        scored_df.collect(), reverse=True
    ):
        if (
            probability >= 0.5
            and left_key not in expected
            and right_key not in expected.values()
        ):
            expected[left_key] = right_key
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        links_df = LINKER.link(*input_dfs, similarity, 0.5)
    assert_rows(links_df.select("left.id.key", "right.id.key"), expected.items())
