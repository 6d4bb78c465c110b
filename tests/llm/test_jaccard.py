import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import jaccard, shingle_regions
from plumbline.llm.arrays import Ragged
from plumbline.llm.jaccard import JaccardJoin
from plumbline.llm.voronoi import JaccardSpace, Region
from plumbline.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reworded,
    to_arrow_strings,
    with_conflicting_columns,
)
from tests.support import assert_rows, find_connected_components, collect_rows

THRESHOLD = Fraction(3, 4)


def reference_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(rows, threshold=THRESHOLD, width=5):
    doc_shingles = [
        (doc_id, reference_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    pairs = combinations(doc_shingles, 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    ]


def reference_groups(rows, threshold=THRESHOLD, width=5):
    component_ids = find_connected_components(
        reference_similar_pairs(rows, threshold, width)
    )
    return [
        (n, len(reference_shingles(text, width)), component_ids.get(n, n))
        for n, text in rows
    ]


def generate_near_duplicates(rng, count):
    """Generate tight and loose near-duplicate clusters, a chain of edits, and templated pages."""
    originals = [prose(rng, 100) for _ in range(3)]
    template = prose(rng, 80)
    texts = [
        reworded(rng, rng.choice(originals), rng.randint(0, 4)) for _ in range(count)
    ]
    for _ in range(count // 3):
        texts.append(reworded(rng, texts[-1], 2))
    texts += [f"{template} {prose(rng, rng.randint(5, 40))}" for _ in range(count // 3)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_jaccard_space(rows, threshold):
    return JaccardSpace(
        shingle_sets(Ragged.of_bytes(to_arrow_strings(t for _, t in rows)), 5),
        threshold,
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAÉé\x00 \n\x0b\x1c\xa0", max_size=40) | st.none(), max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = list(
        map(
            set,
            shingle_sets(Ragged.of_bytes(to_arrow_strings(texts)), width)
            .to_lists()
            .to_pylist(),
        )
    )
    unhashed = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), THRESHOLD, Fraction(9, 10)])
@pytest.mark.parametrize("seed", range(3))
def test_voronoi_join_preserves_all_edges_and_components(seed, threshold):
    rows = generate_near_duplicates(random.Random(seed), 120)
    doc_ids = np.arange(len(rows))
    expected_pairs = reference_similar_pairs(rows, threshold)

    def find_edges(all_edges):
        batches = make_jaccard_space(rows, threshold).join(
            Region(doc_ids, doc_ids), all_edges
        )
        return [
            (a, b)
            for batch in batches
            for a, b in np.transpose(batch).tolist()
            if a != b
        ]

    assert_rows(
        find_edges(all_edges=True), expected_pairs + [(b, a) for a, b in expected_pairs]
    )
    assert find_connected_components(
        find_edges(all_edges=False)
    ) == find_connected_components(expected_pairs)


def test_pivots_prune_pairs_across_clusters_and_among_near_duplicates():
    rng = random.Random(4)
    originals = [prose(rng, 200) for _ in range(4)]
    space = make_jaccard_space(
        [(n, reworded(rng, originals[n % 4], 1)) for n in range(400)], THRESHOLD
    )
    region = Region(np.arange(400), np.arange(400))
    remaining_pairs = [
        sum(r.pairs for r in space.split(region, np.arange(8), all_edges)[0])
        for all_edges in (True, False)
    ]
    assert remaining_pairs == [region.pairs // 4, 0]


def test_groups_edge_case_rows_and_borderline_pairs_exactly(spark):
    rng = random.Random(5)
    words, other_words, long_doc_words = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("vwx", (20, 20, 10**5))
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["A  B", "ÉCOLE", "école", "one two three four", "one two three four five"],
        *map(
            " ".join,
            [
                words,
                words[:16],
                other_words,
                other_words[:15],
                long_doc_words,
                long_doc_words[5000:],
            ],
        ),
    ]
    shared_text = prose(rng, 30)
    rows = [
        *enumerate(texts, -3),
        (None, shared_text),
        *[(100, shared_text)] * 2,
        (100, "a b"),
        (101, shared_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "region", "hub", "_place", "component_id"
    )
    expected_groups = reference_groups(rows)
    assert_rows(jaccard.group_near_duplicates(docs_df), expected_groups)

    deduped_df = jaccard.drop_near_duplicates(docs_df)
    canonical_ids = {
        doc_id for doc_id, _, component in expected_groups if doc_id == component
    }
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in rows if row[0] in canonical_ids},
    )


@pytest.mark.parametrize("prefix_filter", [True, False])
def test_splitting_regions_across_tasks_preserves_groups(
    spark, monkeypatch, prefix_filter
):
    monkeypatch.setattr(shingle_regions, "PROBE_EVERY", 5)
    rows = generate_near_duplicates(random.Random(6), 300)
    join = JaccardJoin(tile_documents=10, prefix_filter=prefix_filter)
    assert_rows(
        jaccard.group_near_duplicates(documents(spark, rows), join),
        reference_groups(rows),
    )


def test_lists_each_similar_pair_of_distinct_texts_once(spark):
    rows = generate_near_duplicates(random.Random(7), 90)
    rows += [(-1, ""), (-2, "")]
    join = JaccardJoin(threshold=0.6, shingle_words=3, tile_documents=10)
    membership_df, pairs_df = jaccard.similar_pairs(documents(spark, rows), join)

    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    edges = reference_similar_pairs(sorted(rows), Fraction(3, 5), 3)
    degrees = Counter(node for edge in edges for node in edge)
    assert_rows(
        membership_df,
        [(doc_id, min_id_by_text[text], degrees[doc_id]) for doc_id, text in rows],
    )
    assert_rows(
        pairs_df, [edge for edge in edges if set(edge) <= set(min_id_by_text.values())]
    )


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    rng = random.Random(8)
    boilerplate = prose(rng, 60)
    docs_df = documents(
        spark, [(n, f"{boilerplate} {prose(rng, 40)}") for n in range(600)]
    )
    counts_df = shingle_regions.count_shared_shingles(docs_df, 5)
    assert (
        collect_rows(shingle_regions.assign_initial_regions(counts_df, THRESHOLD)) == []
    )


def test_bucket_count_scales_with_text_size(spark, monkeypatch):
    rows = [(n, prose(random.Random(n), 50)) for n in range(300)]
    text_bytes = sum(len(text.encode()) for _, text in rows)
    monkeypatch.setattr(shingle_regions, "PROBE_EVERY", 1)
    monkeypatch.setattr(shingle_regions, "BUCKET_TEXT_BYTES", text_bytes // 10 + 1)
    assert (
        len(
            shingle_regions.count_shared_shingles(
                documents(spark, rows), 5
            ).inputFiles()
        )
        == 10
    )


def test_concatenated_document_is_not_assigned_to_regions_of_its_parts(spark):
    parts = [prose(random.Random(seed), 100) for seed in range(40)]
    docs_df = documents(spark, enumerate([*parts, " ".join(parts)]))
    counts_df = shingle_regions.count_shared_shingles(docs_df, 5)
    assert (
        collect_rows(shingle_regions.assign_initial_regions(counts_df, THRESHOLD)) == []
    )


def test_groups_small_vocabulary_texts_of_varied_lengths_exactly(spark):
    rng = random.Random(9)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(1, 24)))) for n in range(400)
    ]
    groups_df = jaccard.group_near_duplicates(
        documents(spark, rows), JaccardJoin(shingle_words=2)
    )
    assert_rows(groups_df, reference_groups(rows, width=2))


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard.group_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
