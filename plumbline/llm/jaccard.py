"""Exact Jaccard self-join on word shingles, implemented as a metric-space similarity join.

`shingle_regions` provides the initial regions. Regions too large for one task are recursively
partitioned around pivots into Voronoi cells and their boundary windows, in parallel. Regions that
pivots cannot shrink are split into tiles. Partitioning continues within each task, and the
remaining candidate pairs are verified exactly. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from plumbline.llm.arrays import Ragged, label_components, mix64, chunk_row_ranges
from plumbline.llm.shingle_regions import (
    SET_SIZE_MARKER,
    assign_initial_regions,
    count_shared_shingles,
)
from plumbline.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    unused_column_name,
    store,
    utf8,
    rebatch_by_group,
)
from plumbline.llm.tiles import partition_into_tiles, task_row_limit
from plumbline.llm.voronoi import MAX_SPLIT_WORK_RATIO, SAMPLES, JaccardSpace, Region
from plumbline.llm.words import shingle_sets
from plumbline.operators.clusters import connected_components
from plumbline.operators.skew import lookup_join
from plumbline.sources.scratch import passing_results

# A row is a region member, or an edge if `partner` is set. `parent_work` is the parent's join cost.
STEP_SCHEMA = (
    "region bigint, doc_id bigint, text binary, parent_work double, is_left boolean, "
    "is_right boolean, partner bigint"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Match criteria and per-task size limits for the Jaccard self-join.

    Attributes:
        threshold: Minimum Jaccard similarity of two documents' shingle sets for them to match.
        shingle_words: Number of words per shingle.
        tile_documents: Approximate maximum number of documents on one side of a task's join.
        tile_bytes: Approximate maximum text size on one side of a task's join.
        prefix_filter: Whether to start from the regions of `shingle_regions`. If False, the whole
            corpus is one initial region, which only suits corpora made of a few tight clusters.
            Like the tile sizes, this does not affect the result.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    tile_documents: int = 512
    tile_bytes: int = 4 << 20
    prefix_filter: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def group_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than one shingle forms
    a single shingle. A null or blank text has no shingles and matches nothing. Texts are never
    truncated, and the similarity threshold is inclusive.

    Rows with the same `doc_id` each produce an output row and share their matches. A row with a
    null id matches nothing. Other columns are ignored, and empty input gives empty output.
    """
    shingle_counts, components = _find_components(docs, config)
    set_sizes = shingle_counts.filter(col("spread") == SET_SIZE_MARKER)
    return lookup_join(set_sizes, components, ["doc_id"]).select(
        "doc_id",
        col("shingles").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the rows with the minimum `doc_id` in each near-duplicate group, with all columns.

    Groups are as in `group_near_duplicates`. Rows with the same id and text are deduplicated.
    """
    shingle_counts, components = _find_components(docs, config)
    dup_id_col = unused_column_name(docs, "surplus_id")
    rank_col = unused_column_name(docs, "place")
    duplicates = components.filter("doc_id != component_id").select(
        col("doc_id").alias(dup_id_col)
    )
    is_duplicate = col("doc_id") == col(dup_id_col)
    deduped = docs.join(
        store(duplicates).hint("shuffle_hash"), is_duplicate, "left_anti"
    )
    if not _has_duplicate_ids(shingle_counts):
        return deduped
    window = Window.partitionBy("doc_id", xxhash64("text"))
    row_number = F.row_number().over(window.orderBy(xxhash64(to_json(struct("*")))))
    return (
        deduped.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def similar_pairs(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs after collapsing exact duplicates, and return (membership, pairs).

    Membership has one row per distinct id and text: `doc_id`, `representative` (the minimum id with
    the same text) and `n_links` (the number of other documents it matches). Pairs has one row per
    matching pair of representatives, with `first` < `second`. Rows with a null id are dropped;
    otherwise the behaviour is that of `group_near_duplicates`.
    """
    texts = (
        _select_texts(docs)
        .filter(isnotnull("doc_id"))
        .withColumn("digest", sha2("text", 256))
    )
    members = store(
        texts.select("doc_id", "digest", _has_words().alias("has_words")).distinct()
    )
    text_groups = store(
        members.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
    )
    representatives = text_groups.select(
        "digest", col("representative").alias("doc_id")
    )
    deduped = store(
        lookup_join(texts, representatives, ["doc_id", "digest"], "left_semi").drop(
            "digest"
        )
    )
    edges = _find_edges(
        deduped,
        count_shared_shingles(deduped, config.shingle_words),
        config,
        every_link=True,
    )
    edge_cols = ["doc_id", "partner"]
    ordered = edges.select(
        least(*edge_cols).alias("first"), greatest(*edge_cols).alias("second")
    )
    pairs = store(ordered.filter("first != second").distinct())

    symmetric_pairs = pairs.union(pairs.select("second", "first")).toDF(
        "linked", "representative"
    )
    match_counts = (
        lookup_join(symmetric_pairs, text_groups, ["representative"], "inner")
        .groupBy(col("linked").alias("representative"))
        .agg(F.sum("copies").alias("partners"))
    )
    degree = col("copies") - 1 + coalesce("partners", lit(0))
    membership = lookup_join(
        lookup_join(members, text_groups, ["digest"]), match_counts, ["representative"]
    )
    n_links = when(col("has_words"), degree).otherwise(0).alias("n_links")
    return membership.select("doc_id", "representative", n_links), pairs


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))


def _has_words() -> Column:
    return col("text").cast("string").rlike(r"[^\x20\x09-\x0D]")


def _has_duplicate_ids(shingle_counts: DataFrame) -> bool:
    rows_per_id = (
        shingle_counts.filter(col("spread") == SET_SIZE_MARKER)
        .groupBy("doc_id")
        .count()
    )
    return not rows_per_id.filter(col("count") > 1).isEmpty()


def _find_components(
    docs: DataFrame, config: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle counts and the `component_id` of each `doc_id` that has a match."""
    texts = _select_texts(docs)
    shingle_counts = count_shared_shingles(texts, config.shingle_words)
    with passing_results() as retained:
        retained.append(
            edges := store(_find_edges(texts, shingle_counts, config, every_link=False))
        )
    return shingle_counts, connected_components(edges).toDF("doc_id", "component_id")


def _find_edges(
    texts: DataFrame, shingle_counts: DataFrame, config: JaccardJoin, every_link: bool
) -> DataFrame:
    """Return (`doc_id`, `partner`) edges: all if `every_link`, else enough to keep connectivity."""
    initial_cols = {"is_right": lit(True), "parent_work": lit(float("inf"))}
    members = store(
        _initial_region_members(texts, shingle_counts, config).withColumns(initial_cols)
    )
    config = replace(
        config, tile_documents=task_row_limit(members, config.tile_documents)
    )
    leaf_members, edges = [], []
    while True:
        large_regions = store(_find_large_regions(members, config))
        with_sizes = lookup_join(members, large_regions, ["region"])
        leaf_members.append(with_sizes.filter(~col("splits").eqNullSafe(True)))
        if large_regions.filter("splits").isEmpty():
            break
        split_result = store(
            _split_regions(with_sizes.filter("splits"), config, every_link)
        )
        edges.append(
            split_result.filter(isnotnull("partner")).select("doc_id", "partner")
        )
        members = split_result.filter(isnull("partner")).drop("partner")
    edges.append(
        _join_tiles(reduce(DataFrame.unionByName, leaf_members), config, every_link)
    )
    return reduce(DataFrame.union, edges)


def _initial_region_members(
    texts: DataFrame, shingle_counts: DataFrame, config: JaccardJoin
) -> DataFrame:
    texts = texts.filter(isnotnull("doc_id"))
    if _has_duplicate_ids(shingle_counts):
        # Deduplicate, since hash partitioning cannot spread identical rows across tasks.
        texts = texts.distinct()
    if not config.prefix_filter:
        return texts.filter(_has_words()).selectExpr(
            "*", "0L AS region", "true AS is_left"
        )
    regions = assign_initial_regions(shingle_counts, config.threshold).hint(
        "shuffle_hash"
    )
    return lookup_join(texts, regions, ["doc_id"], "inner")


def _find_large_regions(members: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return regions larger than a tile, with per-side tile counts and whether to split by pivots.

    A region is not split if one side fits in a tile, which makes tiling linear, or if the previous
    split did not reduce the work enough.
    """
    tile_fraction = greatest(
        lit(1 / config.tile_documents), length("text") / config.tile_bytes
    )
    left_size, right_size = (
        F.sum(when(col(side), least(tile_fraction, lit(1))).otherwise(0))
        for side in ("is_left", "is_right")
    )
    is_work_reduced = left_size * right_size <= MAX_SPLIT_WORK_RATIO * F.min(
        "parent_work"
    )
    region_sizes = members.groupBy("region").agg(
        ceil(left_size).alias("left_tiles"),
        ceil(right_size).alias("right_tiles"),
        count_if("is_left").alias("left_rows"),
        (left_size * right_size).alias("work"),
        ((left_size > 1) & (right_size > 1) & is_work_reduced).alias("splits"),
    )
    return region_sizes.filter(greatest("left_tiles", "right_tiles") > 1)


def _lot() -> Column:
    """Return a member's partitioning hash, which differs from region to region."""
    return xxhash64("region", "doc_id", "text")


def _split_regions(
    members: DataFrame, config: JaccardJoin, every_link: bool
) -> DataFrame:
    """Split large regions by partition, replicating samples so all choose the same pivots."""
    n_partitions = greatest("left_tiles", "right_tiles")
    sample_hash = xxhash64("text", "doc_id", "region")
    rank = F.row_number().over(Window.partitionBy("region").orderBy(sample_hash))
    is_candidate = col("is_left") & (pmod(sample_hash, "left_rows") < 2 * SAMPLES)
    samples = (
        members.filter(is_candidate)
        .withColumn("draw", rank)
        .filter(col("draw") <= SAMPLES)
    )
    assigned = members.withColumns(
        {"draw": lit(0), "part": pmod(_lot(), n_partitions)}
    ).unionByName(
        samples.withColumn("part", explode(sequence(lit(0), n_partitions - 1)))
    )
    columns = ["region", "doc_id", "text", "work", "is_left", "is_right", "draw"]
    tasks = assigned.select(xxhash64("region", "part").alias("task"), *columns)

    def split_partitions(batches: Batches) -> Batches:
        for rows, space in _iter_task_spaces(batches, config):
            is_sample = rows["draw"].to_numpy() > 0
            region = Region(*(side[~is_sample[side]] for side in _build_region(rows)))
            subregions, (matched, pivots) = space.split(
                region, np.flatnonzero(is_sample), every_link
            )
            ids = rows["doc_id"]
            tables = [
                _subregion_members(child, n, rows)
                for n, child in enumerate(subregions, 1)
            ]
            tables.append(
                pa.table({"doc_id": ids.take(matched), "partner": ids.take(pivots)})
            )
            split_result = pa.concat_tables(tables, promote_options="default")
            yield from split_result.combine_chunks().to_batches()

    ordered = tasks.repartition("task").sortWithinPartitions("task", "draw")
    return map_batches(ordered, split_partitions, STEP_SCHEMA)


def _subregion_members(
    region: Region, subregion_number: int, parent: pa.RecordBatch
) -> pa.Table:
    indices = np.union1d(*region)
    rows = parent.take(indices)
    return pa.table(
        {
            "region": mix64(mix64(rows["region"].to_numpy()) + subregion_number).view(
                np.int64
            ),
            "doc_id": rows["doc_id"],
            "text": rows["text"],
            "parent_work": rows["work"],
            "is_left": np.isin(indices, region.left),
            "is_right": np.isin(indices, region.right),
        }
    )


def _join_tiles(members: DataFrame, config: JaccardJoin, every_link: bool) -> DataFrame:
    """Join each left tile of a region with each right tile. Most regions are a single tile."""

    def join_batches(batches: Batches) -> Batches:
        edge_buffer, count = [], 0
        for tile, space in _iter_task_spaces(batches, config):
            ids = tile["doc_id"].to_numpy()
            for src, dst in space.join(_build_region(tile), every_link):
                if not every_link:
                    src, dst = np.arange(len(ids)), label_components(len(ids), src, dst)
                edge_buffer.append(np.stack([ids[src], ids[dst]])[:, src != dst])
                count += len(src)
            if count > CHUNK_BYTES // 16:
                yield pa.record_batch(
                    list(np.hstack(edge_buffer)), ["doc_id", "partner"]
                )
                edge_buffer, count = [], 0
        if edge_buffer:
            yield pa.record_batch(list(np.hstack(edge_buffer)), ["doc_id", "partner"])

    tiles = partition_into_tiles(members, _lot(), "doc_id", "text")
    return map_batches(tiles, join_batches, "doc_id bigint, partner bigint")


def _iter_task_spaces(
    batches: Batches, config: JaccardJoin
) -> Iterator[tuple[pa.RecordBatch, JaccardSpace]]:
    """Yield the rows and `JaccardSpace` of each `task`, shingling many tasks at a time."""
    for batch, group_offsets in rebatch_by_group(batches, "task"):
        byte_offsets = Ragged.of_bytes(batch["text"]).offsets[group_offsets]
        for first, last in chunk_row_ranges(byte_offsets, CHUNK_BYTES):
            chunk = batch[group_offsets[first] : group_offsets[last]]
            shingles = shingle_sets(
                Ragged.of_bytes(chunk["text"]), config.shingle_words
            )
            for start, stop in pairwise(
                group_offsets[first : last + 1] - group_offsets[first]
            ):
                task_shingles = shingles.take(np.arange(start, stop))
                yield chunk[start:stop], JaccardSpace(task_shingles, config.threshold)


def _build_region(rows: pa.RecordBatch) -> Region:
    masks = (
        rows[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    return Region(*map(np.flatnonzero, masks))
