import pytest

from plumbline.operators.reconcile import (
    Comparison,
    cell_differences,
    summarize_column_differences,
    build_validation_report,
)
from tests.support import assert_rows, table

A, B, NULLS = (1, "a"), (2, "b"), (None, None)


def compare(spark, qa, dev):
    input_dfs = [table(spark, "k int, v string", rows) for rows in (qa, dev)]
    return Comparison(*input_dfs, ["k"], ["k", "v"])


@pytest.mark.parametrize(
    ("qa", "dev", "report"),
    [
        ([], [], (0, 0, "PASS", 0, 0, "PASS", 0, 0, "PASS")),
        ([A, NULLS], [NULLS, A], (2, 2, "PASS", 2, 0, "PASS", 2, 0, "PASS")),
        ([A], [A, B], (1, 2, "FAIL", 1, 0, "PASS", 1, 0, "FAIL")),
        ([A], [A, A], (1, 2, "FAIL", 1, 0, "PASS", 1, 0, "FAIL")),
        ([A], [(1, "a ")], (1, 1, "PASS", 1, 0, "PASS", 0, 1, "FAIL")),
        ([A, (1, "z")], [A, (1, "z")], (2, 2, "PASS", 1, 1, "FAIL", 2, 0, "PASS")),
    ],
    ids=[
        "empty",
        "equal",
        "extra key",
        "repeated row",
        "other value",
        "key repeated in QA",
    ],
)
def test_validation_report_checks_row_counts_duplicates_and_values(
    spark, qa, dev, report
):
    assert_rows(
        build_validation_report(compare(spark, qa, dev).match_counts()), [report]
    )


def test_duplicates_affect_merge_actions_but_not_unmatched_rows(spark):
    comparison = compare(spark, [A, B, (3, None), (4, "d")], [A, B, B, (3, ""), NULLS])
    expected_unmatched = [
        ("QA", 3, None),
        ("QA", 4, "d"),
        ("DEV", 3, ""),
        ("DEV", None, None),
    ]
    expected_actions = {
        1: "unchanged",
        2: "replaced",
        3: "replaced",
        4: "inserted",
        None: "deleted",
    }
    assert_rows(comparison.unmatched_rows(), expected_unmatched)
    assert_rows(
        comparison.merge_actions().select("k", "merge_action"), expected_actions.items()
    )


def test_pairs_only_keys_with_one_distinct_row_per_side(spark):
    qa = [
        A,
        (2, None),
        (3, "c"),
        (None, "Word"),
        (5, "É"),
        (6, "x"),
        (6, "y"),
        (7, "alone"),
    ]
    dev = [A, A, (2, ""), (3, None), (None, "wORD  "), (5, "é"), (6, "z")]
    pairs_df = compare(spark, qa, dev).pairs(["k"])
    differences = [
        (2, None, ""),
        (3, "c", None),
        (None, "Word", "wORD  "),
        (5, "É", "é"),
    ]
    assert_rows(
        cell_differences(pairs_df),
        [(key, "v", *values) for key, *values in differences],
    )
    assert_rows(summarize_column_differences(pairs_df), [("v", 5, 1, 1, 1, 1, 1)])
    assert_rows(
        summarize_column_differences(pairs_df.limit(0)), [("v", 0, 0, 0, 0, 0, 0)]
    )
