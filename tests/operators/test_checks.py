import re
from decimal import Decimal

from pyspark.sql.functions import col, when

from plumbline.operators import constraints, profile
from plumbline.operators.checks import (
    duplicate_keys,
    measure_join_fanout,
    null_keys,
    find_orphan_keys,
)
from plumbline.operators.conform import (
    summarize_crosswalk,
    conform_to_schema,
    translate_codes,
)
from plumbline.operators.constraints import Field, TableRules
from plumbline.operators.profile import profile_candidate_keys, profile_columns
from tests.support import assert_rows, get_executed_plan, table

PART_RULES = TableRules(
    "part",
    "id",
    (
        Field("name", "string", required=True, max_length=3),
        Field("price", "decimal(4,2)"),
        Field("maker_id", "bigint", parent="maker"),
    ),
)


def test_null_keys_count_as_duplicates_but_not_as_orphans(spark):
    child_df = table(
        spark, "a int, b int", [(1, 1), (1, None), (1, None), (2, 2), (2, 2), (3, 3)]
    )
    parent_df = table(spark, "a int, b int", [(1, 1), (1, 1), (3, None)])
    assert_rows(duplicate_keys(child_df, ["a", "b"]), [(1, None, 2), (2, 2, 2)])
    assert_rows(null_keys(child_df, ["a", "b"]), [(1, None), (1, None)])
    assert_rows(
        find_orphan_keys(child_df, parent_df, ["a", "b"]), [(2, 2, 2), (3, 3, 1)]
    )


def test_measures_join_fanout_without_executing_join(spark):
    left_df = spark.range(1_000_001).select(when(col("id") > 0, 1).alias("k"))
    fanout_df = measure_join_fanout(
        left_df, {"self": left_df, "nothing": left_df.limit(0)}, ["k"]
    )
    expected_self_join = ("self", 1_000_001, 1, 1_000_000, 10**12, 1_000_000)
    assert_rows(
        fanout_df, [expected_self_join, ("nothing", 1_000_001, 1_000_001, 0, 0, 0)]
    )


def test_rejects_row_on_first_violation_and_reports_all_violations(spark):
    overflow_price = Decimal("99.995")
    parts = [
        (0, None, overflow_price, 9),
        (1, None, overflow_price, 9),
        (2, "abc ", overflow_price, 9),
        (3, "🍕🍕🍕", overflow_price, 9),
        (4, "", Decimal("99.9949"), 9),
        (5, "", None, None),
        (6, "", None, 1),
    ]
    parts_df = table(
        spark, "id bigint, name string, price decimal(18,4), maker_id bigint", parts
    )
    parent_tables = {"maker": table(spark, "maker_id bigint", [(1,), (1,), (None,)])}
    validated_df = constraints.validate_rows(
        parts_df, PART_RULES, parent_tables, col("id") == 0
    )
    expected_reasons = [*constraints.REJECT_REASONS, None, None]
    assert_rows(validated_df.select("id", "reject_reason"), enumerate(expected_reasons))
    assert_rows(constraints.null_counts(parts_df, PART_RULES), [("name", 7, 2)])
    assert_rows(
        constraints.length_violations(parts_df, PART_RULES), [(2, "name", 3, 4)]
    )
    assert_rows(
        constraints.range_violations(parts_df, PART_RULES),
        [(n, "price", overflow_price) for n in range(4)],
    )
    orphans_df = constraints.foreign_key_violations(parts_df, PART_RULES, parent_tables)
    assert_rows(orphans_df, [(n, "maker_id", 9) for n in range(5)])


def test_flags_distinct_rows_sharing_an_id_but_not_exact_duplicates(spark, any_skew):
    rows = [(1, "a")] * 5 + [(2, v) for v in "abbc"]
    rows += [(3, "a"), (3, None), (4, "a"), (None, "a")]
    flagged_df = constraints.flag_duplicate_ids(
        table(spark, "id int, v string", rows), ["id"]
    )
    conflicting_rows = [
        (2, "a", 1),
        (2, "b", 2),
        (2, "c", 1),
        (3, "a", 1),
        (3, None, 1),
    ]
    assert_rows(
        flagged_df,
        [
            (1, "a", 5, False),
            (4, "a", 1, False),
            *[(*r, True) for r in conflicting_rows],
        ],
    )


def test_serial_ids_continue_from_max_id_or_start_at_one(spark):
    rows = [("x", -7, "q"), *[("x", None, "b")] * 2, ("x", None, None), ("y", None, "")]
    df = table(spark, "g string, id bigint, v string", rows)
    assigned_df = constraints.assign_serial_ids(df, "g", ["x", "y"], "id")
    assert_rows(assigned_df, [("x", -6, None, 1), ("x", -5, "b", 2), ("y", 1, "", 1)])


def test_conform_to_schema_reorders_casts_and_adds_placeholder_columns(spark):
    schema = {"b": "string", "later": "date", "a": "bigint"}
    conformed_df = conform_to_schema(
        table(spark, "a int, b int, c int", [(1, 2, 3)]), schema, ["later"]
    )
    assert dict(conformed_df.dtypes) == schema
    assert_rows(conformed_df, [("2", None, 1)])


def test_flags_ambiguous_codes_without_join_fanout(spark):
    entries = [
        *[("a", "A")] * 2,
        ("a", None),
        ("b", "B"),
        ("b", "b"),
        ("c", None),
        (None, "N"),
    ]
    crosswalk_df = table(spark, "source_code string, target_code string", entries)
    df = table(spark, "code string", [("a",), ("b",), ("c",), ("a ",), (None,)])
    translated_df = translate_codes(
        df, "code", summarize_crosswalk(crosswalk_df, ["source_code"])
    )
    unmapped = [(code, None, "unmapped") for code in ("c", "a ", None)]
    assert_rows(
        translated_df, [("a", "A", "mapped"), ("b", None, "ambiguous"), *unmapped]
    )


def test_profiles_every_column_even_for_empty_input(spark):
    df = table(
        spark, "n int, s string", [(1, ""), (1, "  "), (None, "\t🍕🍕"), (None, None)]
    )
    assert_rows(
        profile_columns(df), [("n", 4, 2, 1, 2, None, None), ("s", 4, 1, 3, 1, 2, 3)]
    )
    empty_profile = [("n", 0, 0, 0, 0, None, None), ("s", 0, 0, 0, 0, 0, None)]
    assert_rows(profile_columns(df.limit(0)), empty_profile)


def test_profiles_candidate_keys_on_distinct_rows(spark, any_skew):
    rows = [
        (None, 1, "x"),
        (None, 1, "x"),
        (None, None, "x"),
        (None, 2, "x"),
        (1, 1, "y"),
    ]
    candidates_df = profile_candidate_keys(
        table(spark, "a int, b int, v string", rows), ["a"], ["b"]
    )
    assert_rows(candidates_df, [("a", 2, 1, 2, False), ("a,b", 4, 0, 0, True)])


def test_candidate_key_profiling_scales_partitions_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUES_PER_TASK", 100, raising=False)
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * parallelism, 6 * parallelism):
        num_rows = 50 * num_partitions
        df = spark.range(num_rows).selectExpr(
            "id div 2 AS a", "id % 2 AS b", "'x' AS v"
        )
        candidates_df = profile_candidate_keys(df, ["a"], ["b"])
        plan = get_executed_plan(candidates_df)
        assert re.search(
            rf"hashpartitioning\(a#\w+, {num_partitions}\), REPARTITION_BY_NUM", plan
        )
        assert_rows(
            candidates_df,
            [("a", *[num_rows // 2] * 3, False), ("a,b", num_rows, 0, 0, True)],
        )
