import math
import random
from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col, desc, when

from plumbline.operators.ranking import (
    exact_quantiles,
    add_row_numbers_by_range,
    add_row_numbers,
    stratified_sample,
)
from tests.support import (
    SKEW_JOIN_CONF,
    assert_rows,
    configured,
    group_by_first_column,
    nulls_first,
    collect_rows,
    table,
)


def test_row_numbers_are_consecutive_across_partitions(spark, any_skew):
    rows = [(key, v) for key in (None, "a") for v in (None, *range(-50, 150))] + [
        ("b", 3)
    ]
    random.Random(1).shuffle(rows)
    expected = [
        (*row, row_number)
        for group in group_by_first_column(rows).values()
        for row_number, row in enumerate(sorted(group, key=nulls_first), start=1)
    ]
    with configured(spark, SKEW_JOIN_CONF):
        assert_rows(
            add_row_numbers(table(spark, "k string, v int", rows), ["k"], ["v"], "n"),
            expected,
        )


def test_row_numbering_handles_no_partition_keys_and_empty_input(spark):
    with configured(spark, SKEW_JOIN_CONF):
        numbered_df = add_row_numbers_by_range(spark.range(100, 0, -1), [], ["id"], "n")
        assert_rows(numbered_df, [(n, n) for n in range(1, 101)])
        assert_rows(add_row_numbers_by_range(spark.range(0), [], ["id"], "n"), [])


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(2)
    group_sizes = {None: 100, "one": 1, "two": 2, "twenty": 20, "many": 777}
    rows = [
        (key, rng.randint(-90, 90))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    rows += [("many", 5)] * 400
    quantiles = {
        "a": Fraction(7, 100),
        "b": Fraction(1, 2),
        "c": Fraction(95, 100),
        "d": Fraction(1),
    }
    expected = [
        (
            key,
            *[
                sorted(group)[math.ceil(len(group) * q) - 1][1]
                for q in quantiles.values()
            ],
        )
        for key, group in group_by_first_column(rows).items()
    ]
    histogram_df = table(spark, "k string, v int", rows).groupBy("k", "v").count()
    assert_rows(
        exact_quantiles(histogram_df, ["k"], "v", quantiles, block_width=7), expected
    )


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    stratum = when(col("id") < 1, "one").when(col("id") < 102, "101").alias("stratum")
    population_df = spark.range(50_102).select(stratum, "id")

    def collect_sample(df, seed):
        return set(
            collect_rows(stratified_sample(df, ["stratum"], Fraction(1, 100), seed))
        )

    sample = collect_sample(population_df, 1)
    stratum_counts = Counter(
        (name, size, sample_size) for name, _, size, sample_size in sample
    )
    assert stratum_counts == {
        ("one", 1, 1): 1,
        ("101", 101, 2): 2,
        (None, 50_000, 500): 500,
    }
    assert (
        sample
        == collect_sample(population_df.orderBy(desc("id")), 1)
        != collect_sample(population_df, 2)
    )

    ids = [row_id - 102 for name, row_id, *_ in sample if name is None]
    for bucket_counts in (
        Counter(row_id // 5_000 for row_id in ids),
        Counter(row_id % 10 for row_id in ids),
    ):
        assert all(
            abs(bucket_counts[bucket] - 50) < 4 * math.sqrt(45) for bucket in range(10)
        )
