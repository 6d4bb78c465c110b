from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm.embedding_dedup import (
    CosineSearch,
    group_near_vectors,
    measure_recall,
)
from plumbline.llm.quantizer import ProductQuantizer
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, find_connected_components, collect_rows


def make_embeddings_df(spark, rows):
    ids, embeddings = zip(*rows, strict=True) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(embeddings, pa.list_(pa.float32()))]
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(3)


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def points():
    """Generate random vector pairs near the threshold, a dense cluster, and exact duplicates."""
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(1200, 64)))
    cluster = centres[0] + rng.normal(scale=0.028, size=(400, 64))
    vectors = np.vstack(
        [centres, centres + rng.normal(scale=0.04, size=centres.shape), cluster]
    )
    vectors = (vectors * rng.uniform(0.01, 100, (len(vectors), 1))).astype(np.float32)
    return np.vstack([vectors, vectors[[5] * 200]])


def reference_groups(points):
    unit_vectors = unit(points.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    component_ids = find_connected_components(np.argwhere(np.triu(adjacency)).tolist())
    return [
        (n, int(row.sum()), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, row in enumerate(adjacency)
    ]


def test_asymmetric_distances_are_within_quantization_error(points):
    unit_vectors = unit(points)
    quantizer = ProductQuantizer.fit(unit_vectors, lists=5, subspace_width=8)
    list_ids = quantizer.probes(unit_vectors, 2)[:, 0]
    list_vectors = unit_vectors[list_ids == 1]
    codes, errors = quantizer.encode(list_vectors, list_ids[list_ids == 1])
    estimated = np.sqrt(
        np.maximum(quantizer.asymmetric_distances(unit_vectors[:50], 1, codes), 0)
    )
    exact = np.linalg.norm(list_vectors[:, None] - unit_vectors[:50], axis=2)
    assert codes.shape == (len(list_vectors), 8) and errors.mean() < 0.6
    assert (np.abs(estimated - exact) <= errors[:, None] + 1e-4).all()


def test_probing_all_lists_in_small_tiles_matches_brute_force(spark, points):
    search = CosineSearch(lists=6, probes=6, sample_size=500, tile_size=300)
    groups_df = group_near_vectors(
        make_embeddings_df(spark, list(enumerate(points))), search
    )
    assert_rows(groups_df, reference_groups(points))


def test_default_probes_have_high_recall_and_no_false_positives(spark, points):
    paired = points[:2400]
    embeddings_df = make_embeddings_df(spark, list(enumerate(paired)))
    groups_df = group_near_vectors(embeddings_df)
    actual, expected = (
        np.array(sorted(rows))[:, 1]
        for rows in (collect_rows(groups_df), reference_groups(paired))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 1000
    assert (
        measure_recall(embeddings_df, groups_df)
        == actual[::20].sum() / expected[::20].sum()
    )


@pytest.mark.parametrize("spread", [0.005, 0.028], ids=["tight", "at the threshold"])
def test_recall_stays_high_with_a_third_of_vectors_in_one_cluster(spark, spread):
    rng = np.random.default_rng(2)
    vectors = unit(rng.normal(size=(9000, 64)))
    vectors[:3000] = unit(vectors[0] + rng.normal(scale=spread, size=(3000, 64)))
    embeddings_df = make_embeddings_df(
        spark, list(enumerate(vectors.astype(np.float32)))
    )
    assert 0.99 <= measure_recall(embeddings_df, group_near_vectors(embeddings_df)) <= 1


def test_probes_more_lists_when_default_probes_have_low_recall(spark):
    rng = np.random.default_rng(3)
    centres = unit(rng.normal(size=(6000, 64)))
    paired = np.vstack([centres, centres + rng.normal(scale=0.11, size=centres.shape)])
    df = make_embeddings_df(spark, list(enumerate(paired.astype(np.float32))))
    # Simulate a large table: fit the index on a small sample and use many inverted lists.
    search = CosineSearch(0.7, lists=1000, sample_size=1200)
    searches = [replace(search, recall=0), search]
    baseline_recall, tuned_recall = (
        measure_recall(df, group_near_vectors(df, s), s) for s in searches
    )
    assert baseline_recall < 0.9 and tuned_recall >= 0.96


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [nan, 1], [inf, 1], [None, 1]] * 2
    valid_rows = [
        (20, [1, 0]),
        (21, [3e38, 0]),
        (21, [3e38, 0]),
        (22, [1, 0, 0]),
        (23, [-1, 0]),
    ]
    valid_rows += [(24, [1.0] * 3000), (25, [2.0] * 3000), (None, [1, 0])]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows]),
        "digest",
        "copies",
        "list",
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 22, 23, None]]
    matched = [
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert_rows(group_near_vectors(df), singletons + matched)


def test_empty_input_returns_no_groups(spark):
    groups_df = group_near_vectors(make_embeddings_df(spark, []))
    assert (
        groups_df.collect() == []
        and measure_recall(make_embeddings_df(spark, []), groups_df) == 1
    )
