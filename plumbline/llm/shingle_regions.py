"""Build the initial candidate regions for the Jaccard similarity join, with no false negatives.

Nearly all texts in a corpus are at distance 1 from each other, so the triangle inequality prunes
nothing. The initial regions use prefix filtering instead (Bayardo et al., "Scaling up all pairs
similarity search", 2007): under any global shingle ordering, the prefixes of two matching documents
share a shingle. With the rarest shingles first, most documents share no prefix shingle, and the
rest are grouped by the shared shingle's `hub`, the smallest ID of any document containing it.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from plumbline.llm.arrays import HashIndex, Ragged, mix64, run_offsets
from plumbline.llm.tasks import Batches, map_batches, chunk_batches, store
from plumbline.llm.words import shingle_sets
from plumbline.operators.skew import lookup_join
from plumbline.session import shuffle_partitions

TALLY_SCHEMA = "doc_id bigint, spread bigint, hub bigint, shingles bigint"
# Sentinel `spread` value for the row that holds a document's shingle set size.
SET_SIZE_MARKER = 0
# Approximate bytes of text per shingle-counting task.
BUCKET_TEXT_BYTES = 10 << 20
# Shingles shared by many documents would skew their buckets, so they are detected in a small sample
# and ranked by their sample counts. Any ranking finds the same pairs, so errors only cost time.
PROBE_EVERY = 100
MIN_SAMPLE_HITS = 3
MAX_HOT_SHINGLES = 250_000
# Ratio between the lower bounds of consecutive set size classes.
SIZE_CLASS_RATIO = 4


class HotShingles(NamedTuple):
    """Up to `MAX_HOT_SHINGLES` shingles, with the document frequency and hub used to rank each."""

    index: HashIndex
    spreads: np.ndarray
    hubs: np.ndarray


def count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count each document's shared shingles. `texts` needs `doc_id` and binary `text` columns.

    Each output row counts a document's `shingles` with a given `spread` (document frequency) and
    `hub`. These are partial counts to be summed. Each input row also gets a `SET_SIZE_MARKER` row.
    """
    spark = texts.sparkSession
    text_bytes, hot_shingles = _estimate_corpus_stats(texts, width)
    num_buckets = max(
        math.ceil(text_bytes / BUCKET_TEXT_BYTES), shuffle_partitions(spark)
    )
    hot_broadcast = spark.sparkContext.broadcast(hot_shingles)

    def bucketize(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            yield from _bucket_shingles(
                batch, width, hot_broadcast.value, num_buckets
            ).to_batches()

    bucketed = map_batches(
        texts, bucketize, f"{TALLY_SCHEMA}, bucket int, marks binary, holders binary"
    )
    return store(
        map_batches(
            bucketed.repartitionById(num_buckets, "bucket"),
            _count_bucket_shingles,
            TALLY_SCHEMA,
        )
    )


def assign_initial_regions(shingle_counts: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign documents to regions, returning rows of `region`, `doc_id` and `is_left`.

    Every matching pair shares a region in which at least one of the two is a left row. Matching
    sets share at least `threshold` of each set's shingles, and 2t / (1 + t) of the smaller set's,
    so at least that many must rank at or after their first shared shingle. They also have similar
    sizes, so each hub has one region per size class, with the smaller set on the left.
    """
    is_size_row = col("spread") == SET_SIZE_MARKER
    counts = (
        shingle_counts.filter(isnotnull("doc_id"))
        .groupBy("doc_id", "spread", "hub")
        .agg(
            when(is_size_row, F.min("shingles"))
            .otherwise(F.sum("shingles"))
            .alias("shingles"),
            F.max("shingles").alias("most"),
        )
    )
    doc_window = Window.partitionBy("doc_id")
    ranked = counts.withColumns(
        {
            "size": F.min(when(is_size_row, col("shingles"))).over(doc_window),
            # Equal to `size` unless multiple texts share this ID.
            "largest": F.max(when(is_size_row, col("most"))).over(doc_window),
            "from_here": F.sum("shingles").over(
                doc_window.orderBy(desc("spread"), desc("hub"))
            ),
        }
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            col("from_here") * min_overlap.denominator
            >= col("size") * min_overlap.numerator
        )

    def size_class(size: Column) -> Column:
        return floor(log(float(SIZE_CLASS_RATIO), greatest(size, lit(1))))

    min_match_size = floor(col("size") * threshold.numerator / threshold.denominator)
    classes = sequence(size_class(min_match_size), size_class(col("largest")))
    is_own_class = col("class") >= size_class(col("size"))
    is_left = is_own_class & is_in_prefix(2 * threshold / (1 + threshold))
    members = store(
        ranked.filter(~is_size_row & is_in_prefix(threshold))
        .withColumn("class", explode(classes))
        .groupBy("doc_id", xxhash64("hub", "class").alias("region"))
        .agg(F.max(is_left).alias("is_left"))
    )
    has_pairs = ((count("*") > 1) & F.max("is_left")).alias("has_pairs")
    joinable_regions = members.groupBy("region").agg(has_pairs).filter("has_pairs")
    return lookup_join(members, joinable_regions, ["region"], "left_semi")


def _estimate_corpus_stats(texts: DataFrame, width: int) -> tuple[int, HotShingles]:
    """Estimate the corpus size in bytes and its hot shingles from a sample, in a single job."""
    sampled_bytes = texts.sparkSession.sparkContext.accumulator(0)

    def emit_postings(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            data = Ragged.of_bytes(batch["text"])
            sampled_bytes.add(len(data.values))
            sets = shingle_sets(data, width)
            doc_ids = batch["doc_id"].fill_null(0).take(sets.row_of_values())
            yield pa.record_batch(
                {"shingle": sets.values.view(np.int64), "doc_id": doc_ids}
            )

    sample = texts.sample(1 / PROBE_EVERY, seed=0)
    top_shingles = (
        map_batches(sample, emit_postings, "shingle bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(count("*").alias("hits"), F.min("doc_id").alias("hub"))
        .filter(col("hits") >= MIN_SAMPLE_HITS)
        .orderBy(desc("hits"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles, hits, hubs = (column.to_numpy() for column in top_shingles.columns)
    hot = HotShingles(HashIndex(shingles), hits * PROBE_EVERY, hubs)
    return sampled_bytes.value * PROBE_EVERY, hot


def _bucket_shingles(
    batch: pa.RecordBatch, width: int, hot: HotShingles, num_buckets: int
) -> pa.Table:
    """Return set sizes, hot shingle counts and one packed row of the remaining shingles per bucket.

    Within a bucket, shingles are identified by a 32-bit hash. Colliding shingles just share a rank.
    """
    ids = batch["doc_id"]
    sets = shingle_sets(Ragged.of_bytes(batch["text"]), width)
    markers = np.full(len(batch), SET_SIZE_MARKER)
    sizes = pa.table(
        {"doc_id": ids, "spread": markers, "hub": markers, "shingles": sets.lengths}
    )

    has_id = np.repeat(ids.is_valid().to_numpy(zero_copy_only=False), sets.lengths)
    shingles = sets.values
    doc_ids = np.repeat(ids.fill_null(0).to_numpy(), sets.lengths)
    hot_idx = hot.index.find(shingles)
    is_hot = has_id & (hot_idx < hot.index.size)
    counts = pa.concat_tables(
        [
            sizes,
            _aggregate_postings(
                doc_ids[is_hot], hot.spreads[hot_idx[is_hot]], hot.hubs[hot_idx[is_hot]]
            ),
        ]
    )
    # These rows can go to any bucket, but the choice must be deterministic across task retries.
    row_hashes = sum(mix64(column.fill_null(0).to_numpy()) for column in counts.columns)
    counts = counts.append_column(
        "bucket", pa.array((row_hashes % num_buckets).astype(np.int32))
    )

    cold_idx = np.flatnonzero(has_id & ~is_hot)
    by_bucket = np.sort(
        ((shingles[cold_idx] >> 32) * num_buckets >> 32).view(np.int64) << 32 | cold_idx
    )
    bucket = by_bucket >> 32
    cold_idx = by_bucket & 0xFFFFFFFF
    offsets = run_offsets(bucket)
    packed = {
        "bucket": bucket[offsets[:-1]].astype(np.int32),
        "marks": Ragged(shingles[cold_idx].astype(np.uint32), offsets).to_binary(),
        "holders": Ragged(doc_ids[cold_idx], offsets).to_binary(),
    }
    return pa.concat_tables([counts, pa.table(packed)], promote_options="default")


def _count_bucket_shingles(batches: Batches) -> Batches:
    """Count one bucket's shared shingles, passing precomputed counts through unchanged."""
    hashes, doc_ids = [], []
    for batch in batches:
        yield batch.filter(pc.is_null(batch["marks"])).select(range(4))
        hashes.append(Ragged.of_bytes(batch["marks"]).values.view(np.uint32))
        doc_ids.append(Ragged.of_bytes(batch["holders"]).values.view(np.int64))
    if not any(map(len, hashes)):
        return
    by_hash = np.concatenate(hashes).astype(np.int64) << 32
    by_hash |= np.arange(len(by_hash))
    by_hash.sort()
    postings = Ragged(by_hash, run_offsets(by_hash >> 32))
    shared = postings.take(np.flatnonzero(postings.lengths > 1))
    ids = np.concatenate(doc_ids)[shared.values & 0xFFFFFFFF]
    doc_freqs = shared.lengths
    hubs = np.minimum.reduceat(ids, shared.offsets[:-1])
    yield from _aggregate_postings(
        ids, np.repeat(doc_freqs, doc_freqs), np.repeat(hubs, doc_freqs)
    ).to_batches()


def _aggregate_postings(
    ids: np.ndarray, doc_freqs: np.ndarray, hubs: np.ndarray
) -> pa.Table:
    postings = pa.table({"doc_id": ids, "spread": doc_freqs, "hub": hubs})
    counts = postings.group_by(postings.column_names, use_threads=False)
    counts = counts.aggregate([([], "count_all")])
    return pa.table(counts.columns, [*postings.column_names, "shingles"])
