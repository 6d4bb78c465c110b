import random
import re
import string
from itertools import combinations
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit

from plumbline.llm import jobs, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reworded,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    get_executed_plan,
    get_generated_source_dir,
    collect_rows,
    table,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_simhash(text, weight_fn=lambda term: min(len(term.encode()), 16)):
    terms = set(
        re.split(
            f"[{re.escape(string.whitespace + string.punctuation)}]",
            (text or "").lower(),
        )
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), seed=42), weight_fn(term))
        for term in terms - {""}
    ]
    bit_sums = [
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "Tie, tip!", "?!", prose(random.Random(1), 50_000)]
    rows = [*enumerate(texts), (None, "no id"), (0, "same id"), (0, "same id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "term", "votes", "hash", "text_key"
    )
    weighted_df = simhash.fingerprint_documents(docs_df).drop("text_key")
    assert_rows(
        weighted_df,
        {(doc_id, compute_reference_simhash(text)) for doc_id, text in rows},
    )
    assert "Python" not in get_executed_plan(weighted_df)
    unweighted_df = simhash.fingerprint_documents(docs_df, lambda _: lit(1)).drop(
        "text_key"
    )
    assert_rows(
        unweighted_df,
        {
            (doc_id, compute_reference_simhash(text, lambda _: 1))
            for doc_id, text in rows
        },
    )


def test_similarity_decreases_as_more_words_are_edited(spark):
    rng = random.Random(2)
    edit_counts = (0, 3, 75, 300)
    originals = [prose(rng, 300) for _ in range(30)]
    texts = [reworded(rng, text, count) for count in edit_counts for text in originals]
    fingerprints_df = simhash.fingerprint_documents(documents(spark, enumerate(texts)))
    pairs_df = fingerprints_df.alias("a").join(
        fingerprints_df.alias("b"), expr("a.doc_id % 30 = b.doc_id")
    )
    similarity = simhash.hamming_similarity(col("a.fingerprint"), col("b.fingerprint"))
    scores = collect_rows(pairs_df.select("a.doc_id", similarity))
    identical, lightly_edited, heavily_edited, rewritten = (
        mean(v for n, v in scores if n // 30 == i) for i in range(4)
    )
    assert (
        identical == 1 > lightly_edited > 0.93 > heavily_edited > 0.7 > rewritten > 0.45
    )


@pytest.mark.parametrize(
    "radius, blocks, tile_size", [(3, 6, 1024), (6, 8, 7), (0, 1, 5)]
)
def test_block_tables_find_every_pair_within_the_radius_once(
    spark, radius, blocks, tile_size
):
    rng = random.Random(radius)
    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(4))]
    bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(400))
    fingerprints = [
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    df = table(
        spark, "fingerprint bigint", [(value,) for value in [*fingerprints, None]]
    )
    df = with_conflicting_columns(df, "key", "copies")
    search_options = {"blocks": blocks, "tile_size": tile_size}

    pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    assert_rows(
        simhash.find_near_pairs(df, radius, **search_options),
        [p for p in pairs if p[2] <= radius],
    )
    expected_counts = {
        (a, sum(distance(a, b) <= radius for b in fingerprints) - 1)
        for a in fingerprints
    }
    assert_rows(simhash.count_neighbours(df, radius, **search_options), expected_counts)


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    empty_df = simhash.fingerprint_documents(documents(spark, []))
    assert simhash.count_neighbours(empty_df).count() == 0
    with pytest.raises(ValueError):
        simhash.find_near_pairs(empty_df, 6, blocks=6)


def test_job_counts_near_duplicates_per_document(spark):
    results = collect_rows(
        jobs.fingerprint_corpus(spark, get_generated_source_dir("sf0.001"))
    )
    assert len(results) == 200 and any(
        neighbour_count for *_, neighbour_count in results
    )
    assert all(
        neighbour_count
        == sum(distance(fingerprint, row[1]) <= 3 for row in results) - 1
        for _, fingerprint, neighbour_count in results
    )
