import itertools
import random
from operator import add

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from plumbline.llm import tasks
from plumbline.llm.arrays import (
    HashIndex,
    Ragged,
    label_components,
    lengths_to_offsets,
    chunk_row_ranges,
)
from plumbline.llm.expressions import prefix_scan
from plumbline.llm.learning import bounded_sample, fit_logistic, sigmoid
from plumbline.llm.tiles import partition_into_tiles
from tests.llm.corpus import to_arrow_strings
from tests.support import (
    assert_rows,
    find_connected_components,
    group_by_first_column,
    collect_rows,
)

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@given(st.lists(LONGS, unique=True), st.lists(LONGS))
def test_hash_index_finds_only_indexed_keys(keys, extra_keys):
    queries = keys + extra_keys
    actual = HashIndex(np.array(keys, np.int64)).find(np.array(queries, np.int64))
    assert actual.tolist() == [
        keys.index(key) if key in keys else len(keys) for key in queries
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_labels_components_with_minimum_node_id(edges):
    component_ids = find_connected_components(edges)
    actual = label_components(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert actual.tolist() == [component_ids.get(node, node) for node in range(20)]


def test_converts_sliced_strings_with_nulls_to_byte_rows():
    rows = Ragged.of_bytes(
        to_arrow_strings(["skipped", "é", None, "", "ab", "skipped"])[1:5]
    )
    assert rows.to_binary().to_pylist() == ["é".encode(), b"", b"", b"ab"]


def test_oversized_row_gets_its_own_chunk():
    offsets = lengths_to_offsets(np.array([2, 2, 9, 0, 4, 1]))
    assert list(chunk_row_ranges(offsets, 4)) == [(0, 2), (2, 3), (3, 5), (5, 6)]


@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_rebatching_keeps_groups_intact(keys, batch_size):
    arrow_table = pa.table({"k": pa.array(sorted(keys), pa.int64())})
    actual = [
        batch["k"][start:stop].to_pylist()
        for batch, offsets in tasks.rebatch_by_group(
            filter(len, arrow_table.to_batches(batch_size)), "k"
        )
        for start, stop in itertools.pairwise(offsets)
    ]
    assert actual == [list(group) for _, group in itertools.groupby(sorted(keys))]


def test_logistic_regression_recovers_coefficients_from_soft_targets():
    features = np.column_stack([np.linspace(-3, 3, 50), np.ones(50)])
    coefficients = fit_logistic(
        features, sigmoid(features @ [2, -1]), np.ones(50), np.zeros(2), 1e-9
    )
    assert np.allclose(coefficients, [2, -1], atol=1e-3)


def test_prefix_scan_computes_running_sums_for_varied_lengths(spark):
    arrays = [
        random.Random(size).choices(range(9), k=size)
        for size in (0, 1, 2, 3, 8, 9, 100)
    ]
    sums_df = spark.createDataFrame(pa.table({"v": arrays})).select(
        prefix_scan(col("v"), add)
    )
    assert [sums for (sums,) in sums_df.collect()] == [
        list(itertools.accumulate(v)) for v in arrays
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        collect_rows(bounded_sample(spark.range(5000, numPartitions=n), 30, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 30
    assert bounded_sample(spark.range(5), 30, "id").count() == 5


def test_each_left_right_pair_in_a_region_shares_exactly_one_tile(spark):
    members_df = spark.range(40).selectExpr(
        "id",
        "id % 2 AS region",
        "id % 3 > 0 AS is_left",
        "id % 5 > 0 AS is_right",
        "if(id % 2 = 0, 3L, NULL) AS left_tiles",
        "if(id % 2 = 0, 4L, NULL) AS right_tiles",
    )
    tiles = group_by_first_column(
        collect_rows(partition_into_tiles(members_df, xxhash64("id"), "id"))
    )
    pairs = [
        (a[3], b[3])
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a[1] and b[2]
    ]
    ids = range(40)
    assert_rows(
        pairs, [(a, b) for a in ids for b in ids if a % 3 and b % 5 and a % 2 == b % 2]
    )


def test_store_restores_session_config(spark):
    assert tasks.store(spark.range(9).repartition(2)).count() == 9
    assert all(spark.conf.get(name, None) is None for name in tasks.STEP_OPTIONS)


def test_ships_library_to_executors_only_once(spark):
    tasks.ship_library(spark)
    tasks.ship_library(spark)
    assert (
        len([name for name in spark.sparkContext.listFiles if name.endswith(".zip")])
        == 1
    )
