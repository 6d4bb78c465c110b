import random
from itertools import product

from pyspark.sql.functions import col, lit, when

from plumbline.operators.segments import refine_segments
from plumbline.operators.subgroups import REMAINDER_LABEL, explain_failures
from tests.support import assert_rows, collect_rows, table

FAILURE_COUNTS_SCHEMA = (
    "kind string, week int, symptom string, row_count bigint, failed_rows bigint"
)


def test_refine_segments_recovers_clusters_from_poor_initializations(spark):
    rng = random.Random(1)
    cluster_sizes = {1: 60, 2: 25, 3: 35}
    points = [
        (cluster_id, rng.gauss(10 * cluster_id, 1), rng.gauss(-5 * cluster_id, 1))
        for cluster_id, size in cluster_sizes.items()
        for _ in range(size)
    ]
    df = table(spark, "blob int, x double, y double", points)
    initial_split = when(col("x") < 10.5, 9).when(col("x") < 29.5, 4).otherwise(7)
    segments_df = refine_segments(df, ["x", "y"], [lit(0), initial_split])
    assert_rows(
        segments_df.select("blob", "segment").distinct(), [(1, 1), (2, 2), (3, 3)]
    )


def test_refine_segments_handles_identical_points_and_empty_input(spark):
    df = table(spark, "id int, x double", [(n, 2.5) for n in range(4)])
    assert_rows(refine_segments(df, ["x"], [col("id")]).select("segment"), [(1,)] * 4)
    assert_rows(refine_segments(df.limit(0), ["x"], [col("id")]), [])


def test_explain_failures_finds_only_injected_causes_ordered_by_impact(spark):
    def make_counts_row(kind, week):
        if kind is None:
            return kind, week, "untyped", 100, 90
        if (kind, week) == ("b", 3):
            return kind, week, "late", 100, 80
        return kind, week, "-", 100, 5

    counts_df = table(
        spark,
        FAILURE_COUNTS_SCHEMA,
        [make_counts_row(*values) for values in product([None, *"abc"], range(6))],
    )
    rules_df = explain_failures(counts_df, ["kind", "week"], max_rules=5)
    assert collect_rows(
        rules_df.select("condition", "row_count", "failed_rows", "main_symptom")
    ) == [
        ("kind is null", 600, 540, "untyped"),
        ("kind = 'b' and week = '3'", 100, 80, "late"),
        (REMAINDER_LABEL, 1700, 85, "-"),
    ]


def test_explain_failures_returns_only_remainder_when_no_rows_fail(spark):
    rules_df = explain_failures(
        table(spark, FAILURE_COUNTS_SCHEMA, [("a", 1, "-", 9, 0)]), ["kind", "week"], 5
    )
    assert_rows(rules_df, [(1, REMAINDER_LABEL, 9, 0, 0.0, None, None, None)])
