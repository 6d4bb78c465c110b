"""SimHash fingerprinting and near-duplicate search, using only Spark SQL.

For each bit, a term's weight is added or subtracted according to its hash, and the fingerprint
keeps the sign of each sum (Charikar, "Similarity estimation techniques from rounding algorithms",
2002). Fingerprints within a Hamming radius are found using permuted block tables (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007).
"""

from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from plumbline.operators.skew import lookup_join
from plumbline.sources.scratch import materialize

BITS = 64
TERM_SEPARATORS = r"[\s\p{Punct}]+"


def weight_by_length(term: Column) -> Column:
    """Weight a term by its byte length, capped at 16.

    Length is a proxy for rarity that, unlike document frequency, does not depend on the corpus.
    """
    return least(octet_length(term), lit(16))


def text_key(text: Column) -> Column:
    """Hash `text` to distinguish texts that share an ID. Null is treated as an empty string."""
    return xxhash64(coalesce(text.cast("string"), lit("")))


def fingerprint_documents(
    docs: DataFrame, weight_fn: Callable[[Column], Column] = weight_by_length
) -> DataFrame:
    """Return the 64-bit `fingerprint` of each full `text`, with its `doc_id` and `text_key`.

    Terms are a text's distinct lowercased words, and `weight_fn` assigns each an integer weight.
    Tied bits are 0, so a null, empty or wordless text has fingerprint 0. Duplicate rows produce one
    result, a null ID is treated like any other ID, and other columns are ignored. Weights are
    aggregated map-side, so only one row per document is shuffled.
    """
    words = split(lower(coalesce(col("text").cast("string"), lit(""))), TERM_SEPARATORS)
    keyed = docs.select("doc_id", text_key(col("text")).alias("text_key"), "text")
    terms = keyed.select(
        "doc_id", "text_key", explode(array_distinct(words)).alias("term")
    )
    weight = when(col("term") == "", 0).otherwise(weight_fn(col("term"))).cast("bigint")
    bit_weight_sums = [
        f"sum((hash >>> {bit} & 1) * votes) AS for_{bit}" for bit in range(BITS)
    ]
    majority_bits = [
        f"shiftleft(cast(for_{bit} > votes - for_{bit} AS bigint), {bit})"
        for bit in range(BITS)
    ]
    return (
        terms.withColumns({"hash": xxhash64("term"), "votes": weight})
        .groupBy("doc_id", "text_key")
        .agg(F.sum("votes").alias("votes"), *map(expr, bit_weight_sums))
        .select(
            "doc_id", "text_key", expr(" | ".join(majority_bits)).alias("fingerprint")
        )
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def find_near_pairs(
    rows: DataFrame, radius: int = 3, *, blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """Find all pairs of distinct `fingerprint` values within Hamming distance `radius`.

    Each pair is returned once, with the smaller value as `first`, the larger as `second`, and their
    `distance`. Null fingerprints are ignored.
    """
    matches = _find_neighbours(
        _deduplicate_fingerprints(rows), radius, blocks, tile_size
    )
    pairs = matches.select("fingerprint", explode("neighbours.fingerprint")).toDF(
        "first", "second"
    )
    return pairs.filter("first < second").withColumn(
        "distance", expr("bit_count(first ^ second)")
    )


def count_neighbours(
    rows: DataFrame, radius: int = 3, *, blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """For each distinct `fingerprint`, count the other rows within `radius` bits as `n_near`.

    Pairs are never exploded into rows, so large clusters of exact and near duplicates stay cheap.
    Null fingerprints are ignored.
    """
    fingerprints = _deduplicate_fingerprints(rows)
    neighbour_count = aggregate(
        "neighbours.copies", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    near_counts = _find_neighbours(fingerprints, radius, blocks, tile_size).select(
        "fingerprint", neighbour_count.alias("n")
    )
    exact_counts = fingerprints.select("fingerprint", (col("copies") - 1).alias("n"))
    return (
        near_counts.union(exact_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n").alias("n_near"))
    )


def _deduplicate_fingerprints(rows: DataFrame) -> DataFrame:
    non_null = rows.filter(isnotnull("fingerprint"))
    return materialize(non_null.groupBy("fingerprint").agg(count("*").alias("copies")))


def _find_neighbours(
    fingerprints: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    """Return the `neighbours` of each distinct `fingerprint`, split across rows without duplicates.

    The bits are divided into `blocks` blocks, and neighbours differ in at most `radius` of them.
    Each combination of `blocks - radius` blocks has a table keyed by those bits, where masking is
    equivalent to permuting them to the front. More blocks mean more tables but smaller buckets. A
    pair is emitted only by the first table it matches in. Buckets are compared in tiles of about
    `tile_size` entries to spread skewed buckets across tasks.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"radius must be below blocks, and blocks at most {BITS}")
    masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    tables = list(combinations(range(blocks), blocks - radius))
    key_masks = _bigint_array_literal(
        sum(masks[block] for block in table) for table in tables
    )
    skipped_masks = array(
        *(
            _bigint_array_literal(masks[b] for b in range(table[-1]) if b not in table)
            for table in tables
        )
    )

    bucket_keys = ["table", "key"]
    entries = fingerprints.select(
        "*", posexplode(key_masks).alias("table", "mask")
    ).select(
        "table",
        expr("fingerprint & mask AS key"),
        struct(*fingerprints.columns).alias("entry"),
    )
    bucket_sizes = materialize(
        entries.groupBy(*bucket_keys).count().filter(col("count") > 1)
    )
    tile_count = ceil(col("count") / tile_size)
    tile_id = pmod(xxhash64("entry.fingerprint"), tile_count)
    tiles = materialize(
        lookup_join(entries, bucket_sizes, bucket_keys, "inner")
        .groupBy(*bucket_keys, tile_count.alias("tiles"), tile_id.alias("tile"))
        .agg(collect_list("entry").alias("entries"))
    )
    other_tile_id = explode(sequence(lit(0), col("tiles") - 1))
    paired = tiles.select(*bucket_keys, "tile", other_tile_id, "entries")
    left = paired.toDF(*bucket_keys, "a", "b", "own")
    right = paired.toDF(*bucket_keys, "b", "a", "others")

    def is_neighbour(other: Column) -> Column:
        diff_bits = other["fingerprint"].bitwiseXOR(col("fingerprint"))
        is_first_table = forall(
            get(skipped_masks, "table"), lambda mask: diff_bits.bitwiseAND(mask) != 0
        )
        return (bit_count(diff_bits) <= radius) & (diff_bits != 0) & is_first_table

    return (
        left.join(right.hint("merge"), [*bucket_keys, "a", "b"])
        .select("table", "others", explode("own.fingerprint").alias("fingerprint"))
        .select("fingerprint", F.filter("others", is_neighbour).alias("neighbours"))
    )


def _bigint_array_literal(masks: Iterable[int]) -> Column:
    signed = (mask - (mask >> (BITS - 1) << BITS) for mask in masks)
    return array(*map(lit, signed)).cast("array<bigint>")
