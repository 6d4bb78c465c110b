from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from plumbline.operators.skew import (
    detect_hot_keys,
    join_children,
    join_many_to_many,
    lookup_join,
    aggregate_by_key,
    salted_lookup_join,
)
from tests.support import (
    SKEW_JOIN_CONF,
    assert_rows,
    configured,
    get_executed_plan,
    get_max_partition_fraction,
    table,
)


def make_skewed_df(spark, num_rows=90_000):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 9_000)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("k"), F.hash("id").alias("v")
    )


def test_detect_hot_keys_flags_only_keys_that_cause_stragglers(spark):
    df = make_skewed_df(spark)
    assert_rows(df.filter(detect_hot_keys(df, ["k"])).select("k").distinct(), [(-1,)])
    assert detect_hot_keys(df, ["k", "v"]) is None
    assert detect_hot_keys(df.limit(0), ["k"]) is None
    uniform_df = spark.range(2_000_000).select((col("id") % 100).alias("k"))
    assert detect_hot_keys(uniform_df, ["k"]) is None


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = table(spark, "k int", [(1,), (2,), (None,)])
    lookup_df = table(spark, "k int, name string", [(1, "one"), (None, "none")])
    assert_rows(
        lookup_join(df, lookup_df, ["k"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows(
        lookup_join(df, lookup_df, ["k"], "inner", nulls_match=True),
        [(1, "one"), (None, "none")],
    )
    assert_rows(lookup_join(df, lookup_df, ["k"], "left_anti"), [(2,), (None,)])


def test_lookup_join_on_unmaterialized_aggregate_splits_skewed_partition(spark):
    df = make_skewed_df(spark)
    with configured(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("k").count(), ["k"])
        )


def test_salted_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    df = make_skewed_df(spark).select(nullif("k", lit(-1)).alias("k")).repartition(32)
    lookup_df = table(spark, "k bigint, name string", [(None, "hot"), (1, "one")])
    with configured(
        spark, {**SKEW_JOIN_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = salted_lookup_join(
            df, lookup_df, ["k"], "left", detect_hot_keys(df, ["k"])
        )
        assert_rows(
            joined_df.groupBy("name").count(),
            [("hot", 30_000), ("one", 10), (None, 59_990)],
        )
        assert get_max_partition_fraction(joined_df) < 0.2


def test_join_children_left_joins_distinct_children(spark, any_skew):
    parents = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    children = (
        [(1, n // 2) for n in range(20)]
        + [(2, None), (2, None), (None, 1)]
        + [(9, 9)] * 5
    )
    children_df = table(spark, "k int, child int", children)
    is_hot_key = detect_hot_keys(children_df, ["k"])
    joined_df = join_children(
        table(spark, "k int, p string", parents), children_df, ["k"], is_hot_key
    )
    fanout_rows = [(1, parent, n) for parent in "ab" for n in range(10)]
    assert_rows(
        joined_df, [*fanout_rows, (2, "c", None), (3, "d", None), (None, "e", None)]
    )


def test_false_positive_hot_key_does_not_duplicate_parent(spark):
    parents_df = table(spark, "k int", [(1,)])
    children_df = table(spark, "k int, child int", [])
    assert_rows(
        join_children(parents_df, children_df, ["k"], col("k") == 1), [(1, None)]
    )


def test_join_children_spreads_hot_key_across_partitions(spark):
    children_df = make_skewed_df(spark)
    parents_df = spark.range(-1, 9_000).toDF("k")
    with configured(spark, SKEW_JOIN_CONF):
        joined_df = join_children(
            parents_df, children_df, ["k"], detect_hot_keys(children_df, ["k"])
        )
        assert get_max_partition_fraction(joined_df) < 0.2


def test_join_many_to_many_spreads_hot_key_across_partitions(spark):
    left_df = make_skewed_df(spark)
    right_df = table(
        spark, "k bigint, w int", [(-1, 1), (-1, 2), (-1, 2), (1, 3), (None, 4)]
    )
    with configured(
        spark, {**SKEW_JOIN_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = join_many_to_many(left_df, right_df, ["k"])
        assert_rows(joined_df.groupBy("w").count(), [(1, 30_000), (2, 60_000), (3, 10)])
        assert (
            joined_df.columns == ["k", "v", "w"]
            and get_max_partition_fraction(joined_df) < 0.2
        )


def test_aggregate_by_key_matches_direct_aggregation(spark, any_skew):
    null_key_rows = [(None, n % 3) for n in range(9)]
    df = table(spark, "k int, v int", [*null_key_rows, (1, 1), (1, 1), (2, 5)])
    counts_df = aggregate_by_key(
        df, ["k"], lambda subset_df: subset_df.distinct().groupBy("k").count()
    )
    assert_rows(counts_df, [(None, 3), (1, 1), (2, 1)])


def test_aggregate_by_key_shuffles_once_without_hot_keys(spark):
    df = make_skewed_df(spark, 900)
    counts_df = aggregate_by_key(
        df, ["k"], lambda subset_df: subset_df.distinct().groupBy("k").count()
    )
    assert get_executed_plan(counts_df).count("Exchange hashpartitioning") == 1
