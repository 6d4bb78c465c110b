import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from plumbline.operators.dedup import deduplicate_by_key, surplus_rows, top_n_per_key
from plumbline.operators.merge import find_upserts
from plumbline.operators.rows import repeat_rows
from tests.support import (
    assert_rows,
    group_by_first_column,
    make_timestamp,
    nulls_first,
    collect_rows,
    table,
)

RECORD_SCHEMA = "k int, v string, t timestamp_ntz"


def generate_random_records(seed, size=200):
    rng = random.Random(seed)
    timestamps = [None, make_timestamp(0), make_timestamp(1), make_timestamp(2)]
    values = [None, "", "a", "a ", "B", "￿", "🍕"]
    keys = [None, *range(40)]
    return [tuple(map(rng.choice, (keys, values, timestamps))) for _ in range(size)]


def select_expected_record(records, latest):
    agg_fn = max if latest else min
    timestamp_key = agg_fn(nulls_first(record[2:]) for record in records)
    return min(
        (record for record in records if nulls_first(record[2:]) == timestamp_key),
        key=nulls_first,
    )


@pytest.mark.parametrize("latest", [True, False])
def test_deduplicates_by_key_with_deterministic_tie_breaking(spark, latest):
    records = generate_random_records(1)
    deduplicated_df = deduplicate_by_key(
        table(spark, RECORD_SCHEMA, records).repartition(5), ["k"], "t", latest=latest
    )
    assert_rows(
        deduplicated_df,
        [
            select_expected_record(group, latest)
            for group in group_by_first_column(records).values()
        ],
    )


def test_top_n_per_key_returns_ranked_rows(spark):
    df = table(spark, "k int, v int", [(1, 5), (1, 9), (1, 7), (None, 2)])
    top_df = top_n_per_key(df, ["k"], desc("v"), 2, "place")
    assert_rows(top_df, [(1, 9, 1), (1, 7, 2), (None, 2, 1)])


def test_surplus_rows_returns_all_but_minimum_row_per_key(spark):
    rows = [record[:2] for record in generate_random_records(2)] + [(99, "alone")]
    retained_rows = Counter(
        min(group, key=nulls_first) for group in group_by_first_column(rows).values()
    )
    duplicates_df = surplus_rows(table(spark, "k int, v string", rows), ["k"])
    assert_rows(duplicates_df, (Counter(rows) - retained_rows).elements())


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = table(
        spark, "v string, n bigint", [("many", 103), ("five", 5), ("one", 1), ("no", 0)]
    )
    repeated_rows = collect_rows(
        repeat_rows(counts_df, "n", chunk=5).select("v", spark_partition_id())
    )
    assert Counter(value for value, _ in repeated_rows) == {
        "many": 103,
        "five": 5,
        "one": 1,
    }
    assert (
        len({partition_id for value, partition_id in repeated_rows if value == "many"})
        > 3
    )


def test_upserts_only_new_keys_and_rows_that_supersede_existing_ones(spark):
    existing = {
        key: select_expected_record(group, True)
        for key, group in group_by_first_column(generate_random_records(3, 50)).items()
    }
    incoming = generate_random_records(4, 50) + list(existing.values())[:10]
    expected = []
    for key, group in group_by_first_column(incoming).items():
        latest_record = select_expected_record(
            group + ([existing[key]] if key in existing else []), True
        )
        if latest_record != existing.get(key):
            expected.append((*latest_record, key in existing))
    target_df = table(spark, RECORD_SCHEMA, existing.values())
    assert_rows(
        find_upserts(target_df, table(spark, RECORD_SCHEMA, incoming), ["k"], "t"),
        expected,
    )
