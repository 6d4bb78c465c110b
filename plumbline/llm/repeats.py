"""Exact substring deduplication of a corpus using sharded suffix arrays.

The goal follows Lee et al., "Deduplicating training data makes language models better" (2022).
Sharding by content avoids building a suffix array over the whole corpus. A window is a substring of
the minimum match length. Texts are split into segments of windows that share an anchor (see
`anchors`), and segments are sharded by anchor. All occurrences of a window therefore land in the
same shard, and a segment whose anchor is unique in the corpus does not need to be shuffled.

Each segment is shuffled once, with its offset in the text, and deduplicated within its shard. A hot
anchor, such as one in a common passage, is salted across several shards. Each of those shards emits
its unresolved windows, deduplicated, as residuals. The residuals are searched recursively as a new
corpus with longer anchors. Once the anchor spans the whole window, a shard emits just one.

Documents are also shuffled only once, when they are materialized and bucketed by key. Later joins
against them shuffle only offsets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plumbline.functions.columns import total
from plumbline.llm.anchors import split_into_segments
from plumbline.llm.arrays import Ragged
from plumbline.llm.expressions import let, prefix_scan
from plumbline.llm.external import Workspace
from plumbline.llm.shard_search import FINDINGS_SCHEMA, KEY, KEY_SCHEMA, search_shards
from plumbline.llm.tasks import (
    Batches,
    map_batches,
    chunk_batches,
    unused_column_name,
    store,
    store_bucketed,
    utf8,
)
from plumbline.llm.tiles import MIN_ROWS_PER_TASK, task_row_limit
from plumbline.operators.skew import lookup_join
from plumbline.session import partitions_for_size
from plumbline.sources.scratch import passing_results

# Initial anchor length relative to the window. Longer anchors are more often unique but produce
# more segments.
ANCHOR_LENGTH_RATIO = 0.36
# Each recursion level divides the number of anchor positions per window by this factor.
NARROWING_FACTOR = 16


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for the repeated substring search. Only `min_bytes` affects the results.

    Attributes:
        min_bytes: Window length, i.e. the minimum length of a match.
        shard_bytes: Approximate maximum bytes per suffix array. A shard need not fit in memory, but
            a task spills about 25 times this size to disk, and smaller shards sort faster.
        crowded_segments: Approximate maximum number of segments per anchor sent to one task.
        workspace: Memory available to each task for sorting.
    """

    min_bytes: int = 400
    shard_bytes: int = 2 << 20
    crowded_segments: int = 10_000
    workspace: Workspace = Workspace()

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be at least 1")


def find_repeats(docs: DataFrame, config: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Add `repeats`: the maximal runs of UTF-8 bytes in `text` covered by repeated windows.

    Each run has a `start` and an exclusive `stop`. A window is repeated if it also occurs at any
    other position in any document, including overlapping positions. Windows never cross document
    boundaries. Every occurrence is reported, including the first.

    Null, empty and short texts have no runs, and long texts are never truncated. Duplicate rows
    count as repeats of each other, and `doc_id` may be null or non-unique. An existing `repeats`
    column is replaced and other columns are preserved. Empty input produces empty output.
    """
    keyed = _bucket_by_text_key(docs)
    return _with_runs(
        keyed, _find_runs(_texts_by_key(keyed), config).toDF(*KEY, "repeats")
    )


def find_repeats_and_passages(
    docs: DataFrame, config: RepeatSearch = RepeatSearch(), min_words: int = 51
) -> DataFrame:
    """Like `find_repeats`, but also add `passages`: the runs that `remove_passages` removes.

    A passage has at least `min_words` words or `config.min_bytes` bytes, so a passage of short
    words is found even if it is shorter than a window. Every occurrence of a repeated window lies
    within a single passage, so only the passages are searched for `repeats`.
    """
    passage_config = replace(
        config, min_bytes=_passage_window(min_words, config.min_bytes)
    )
    keyed = _bucket_by_text_key(docs)
    with passing_results() as results:
        runs = _find_runs(_texts_by_key(keyed), passage_config)
        repeats = _find_runs_within(_texts_by_key(keyed), runs, config).toDF(
            *KEY, "repeats"
        )
        results.append(store(repeats.join(runs.toDF(*KEY, "passages"), KEY, "right")))

    def filter_passages(data: Column) -> Column:
        return F.filter(
            "passages", lambda run: _is_passage(data, run, min_words, config.min_bytes)
        )

    return _with_runs(keyed, results[0]).withColumn(
        "passages", let(utf8("text"), filter_passages)
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove `spans` from binary `data`. Both `start` and `stop` must be in ascending order."""

    def slice_gaps(data: Column, spans: Column) -> Column:
        starts = concat(array(lit(0)), spans["stop"])
        stops = concat(spans["start"], array(length(data)))
        return zip_with(starts, stops, lambda a, b: substring(data, a + 1, b - a))

    parts = let(
        data, lambda data_: let(spans, lambda spans_: slice_gaps(data_, spans_))
    )
    return array_join(parts.cast("array<string>"), "").cast("binary")


def remove_repeats(docs: DataFrame, config: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Remove the runs found by `find_repeats` from `text`, leaving other columns unchanged.

    Partially covered characters are removed entirely so the text remains valid UTF-8. A fully
    repeated text becomes empty, and a null text stays null.
    """
    return _remove_runs(docs, config, lambda data, run: lit(True))


def remove_passages(
    docs: DataFrame, min_words: int = 51, min_bytes: int = 400
) -> DataFrame:
    """Like `remove_repeats`, but only for runs of at least `min_words` words or `min_bytes` bytes.

    Words are separated by ASCII whitespace. The window is no longer than `min_words` one-letter
    words, so no passage is too short to detect. Adjacent or overlapping repeats count as one run.
    """
    is_passage = partial(_is_passage, min_words=min_words, min_bytes=min_bytes)
    return _remove_runs(
        docs, RepeatSearch(_passage_window(min_words, min_bytes)), is_passage
    )


def _passage_window(min_words: int, min_bytes: int) -> int:
    return min(2 * min_words - 1, min_bytes)


def _is_passage(data: Column, run: Column, min_words: int, min_bytes: int) -> Column:
    return (run["stop"] - run["start"] >= min_bytes) | (
        _count_whole_words(data, run) >= min_words
    )


def _remove_runs(
    docs: DataFrame, config: RepeatSearch, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Remove the runs that match `predicate`, which receives the text's bytes and the run."""

    def select_runs(data: Column) -> Column:
        return _expand_to_char_boundaries(
            data, F.filter("repeats", lambda run: predicate(data, run))
        )

    backup_col = unused_column_name(docs, "own_repeats")
    with_repeats = find_repeats(docs.withColumnRenamed("repeats", backup_col), config)
    with_repeats = with_repeats.withColumn("repeats", let(utf8("text"), select_runs))
    cleaned_text = remove_byte_spans(utf8("text"), col("repeats")).cast("string")
    text = when(size("repeats") > 0, cleaned_text).otherwise(col("text"))
    return with_repeats.withColumn("text", text).drop("repeats").toDF(*docs.columns)


def _count_whole_words(data: Column, run: Column) -> Column:
    """Count the words in a run, excluding partial words at either end."""
    start, stop = run["start"], run["stop"]

    def decode(begin: Column, end: Column) -> Column:
        begin = greatest(begin, lit(0))
        return make_valid_utf8(substring(data, begin + 1, end - begin).cast("string"))

    # A UTF-8 character has up to four bytes, and a truncated one decodes as U+FFFD.
    letter = r"[\p{L}\p{M}\p{N}\uFFFD]"
    partial_first = decode(start - 4, start).rlike(rf"{letter}\z") & decode(
        start, start + 1
    ).rlike(r"\S")
    partial_last = decode(stop, stop + 4).rlike(rf"\A{letter}") & decode(
        stop - 1, stop
    ).rlike(r"\S")
    token_count = regexp_count(decode(start, stop), lit(r"\S+"))
    return token_count - partial_first.cast("int") - partial_last.cast("int")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to start and end on UTF-8 character boundaries in `data`."""

    def to_boundary(position: Column, step: int) -> Column:
        def advance(pos: Column, _: Column) -> Column:
            is_continuation = substring(data, pos + 1, lit(1)).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return when(is_continuation & (pos > 0), pos + step).otherwise(pos)

        return aggregate(sequence(lit(1), lit(3)), position, advance)

    def expand_span(span: Column) -> Column:
        start = to_boundary(span["start"], -1)
        stop = to_boundary(span["stop"], 1)
        return struct(start.alias("start"), stop.alias("stop"))

    return transform(spans, expand_span)


def _text_key() -> list[Column]:
    """Build the text key. The input partition ID spreads duplicate rows and is stable on retry."""
    return [xxhash64("doc_id", spark_partition_id()), xxhash64(utf8("text"))]


def _bucket_by_text_key(docs: DataFrame) -> DataFrame:
    """Append the two `KEY` columns under unused names and materialize the rows bucketed by them."""
    key_cols = {
        unused_column_name(docs, name): expr
        for name, expr in zip(KEY, _text_key(), strict=True)
    }
    return store_bucketed(docs.withColumns(key_cols), list(key_cols))


def _texts_by_key(keyed: DataFrame) -> DataFrame:
    texts = keyed.select(*keyed.columns[-2:], utf8("text"), lit(False))
    return texts.toDF(*KEY, "data", "is_copied")


def _with_runs(keyed: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join the arrays in `runs` on `KEY` and drop the key. Unmatched rows get empty arrays."""
    join_keys = keyed.columns[-2:]
    aliases = {
        name: unused_column_name(keyed, name)
        for name in runs.columns
        if name not in KEY
    }
    joined = keyed.join(
        runs.toDF(*join_keys, *aliases.values()).hint("shuffle_hash"), join_keys, "left"
    )
    run_cols = {name: coalesce(aliases[name], array()) for name in aliases}
    return joined.withColumns(run_cols).drop(*join_keys, *aliases.values())


def _find_runs(texts: DataFrame, config: RepeatSearch) -> DataFrame:
    """Run a full search with `_find_repeated_spans` and release its intermediate results."""
    anchor_positions = math.ceil(config.min_bytes * (1 - ANCHOR_LENGTH_RATIO))
    with passing_results() as results:
        results.append(_find_repeated_spans(texts, config, anchor_positions))
    return results[0]


def _find_runs_within(
    texts: DataFrame, runs: DataFrame, config: RepeatSearch
) -> DataFrame:
    """Like `_find_runs`, but search only within `runs` found with an equal or shorter window."""

    def to_slice(run: Column) -> Column:
        return struct(
            run["start"].alias("offset"), (run["stop"] - run["start"]).alias("size")
        )

    slices = F.filter(
        transform("spans", to_slice), lambda s: s["size"] >= config.min_bytes
    )
    slices_by_key = runs.select(*KEY, slices.alias("cuts")).where(size("cuts") > 0)
    parts = store(_extract_slices(texts, slices_by_key, config.min_bytes))
    by_content = parts.select(*_data_key(), "data").groupBy(*KEY)
    distinct = by_content.agg(
        first("data").alias("data"), (count("*") > 1).alias("is_copied")
    )
    part_runs = _find_runs(store_bucketed(distinct, KEY), config)
    by_text = _to_absolute_offsets(
        parts, part_runs.select(*KEY, inline("spans"))
    ).groupBy(*KEY)
    return by_text.agg(sort_array(collect_set(struct("start", "stop"))).alias("spans"))


def _find_repeated_spans(
    texts: DataFrame, config: RepeatSearch, anchor_positions: int
) -> DataFrame:
    """Materialize the byte `spans` covered by repeated windows, for each `KEY` that has any.

    In `texts`, `data` holds the bytes and `is_copied` flags rows representing multiple occurrences.
    """
    slices = store(_find_shared_segments(texts, config.min_bytes, anchor_positions))
    slices_by_key = slices.groupBy(*KEY).agg(
        collect_set(struct("anchor", "offset", "size")).alias("cuts")
    )
    # Once the anchor is at its maximum length, only large groups reduce the number of residuals.
    max_rows = task_row_limit(
        slices,
        max(config.crowded_segments, MIN_ROWS_PER_TASK if anchor_positions == 1 else 1),
    )
    findings = store(
        map_batches(
            _assign_salted_groups(
                _extract_slices(texts, slices_by_key, config.min_bytes),
                slices,
                max_rows,
            ),
            lambda batches: search_shards(
                batches, config.min_bytes, config.shard_bytes, config.workspace
            ),
            FINDINGS_SCHEMA,
        )
    )
    runs = findings.where(isnull("data")).drop("data")
    residuals = findings.where(isnotnull("data")).withColumnRenamed("start", "offset")
    if not residuals.isEmpty():
        residual_texts = residuals.select(
            *_data_key(), "data", lit(False).alias("is_copied")
        )
        spans = _find_repeated_spans(
            residual_texts, config, math.ceil(anchor_positions / NARROWING_FACTOR)
        )
        runs = runs.union(
            _to_absolute_offsets(residuals, spans.select(*KEY, inline("spans")))
        )

    sorted_spans = sort_array(collect_set(struct("start", "stop")))
    return store(runs.groupBy(*KEY).agg(let(sorted_spans, _merge_spans).alias("spans")))


def _data_key() -> list[Column]:
    return [xxhash64(lit(seed), "data").alias(name) for seed, name in enumerate(KEY)]


def _to_absolute_offsets(parts: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert run offsets within each part's `data` to offsets within the full text."""
    part_offsets = parts.select(struct(*KEY).alias("whole"), "offset", *_data_key())
    bounds = [(col("offset") + col(name)).alias(name) for name in ("start", "stop")]
    return lookup_join(part_offsets, runs, KEY, "inner").select("whole.*", *bounds)


def _assign_salted_groups(
    segments: DataFrame, slices: DataFrame, max_rows: int
) -> DataFrame:
    """Partition and sort segments by `group`: the anchor, salted if it has over `max_rows` rows."""
    num_salts = ceil(F.max("seen") / max_rows).alias("parts")
    hot_anchors = store(
        slices.where(col("seen") > max_rows).groupBy("anchor").agg(num_salts)
    )
    grouped = lookup_join(segments, hot_anchors, ["anchor"]).select(
        xxhash64("anchor", pmod(xxhash64(*KEY, "offset"), "parts")).alias("group"),
        isnotnull("parts").alias("is_salted"),
        "is_copied",
        "data",
        *KEY,
        "offset",
    )
    # Suffix sorting is expensive per byte, so fix the partition count to prevent coalescing.
    num_partitions = partitions_for_size(
        slices.sparkSession, slices.agg(total("size")).first()[0]
    )
    return grouped.repartition(num_partitions, "group").sortWithinPartitions("group")


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_positions: int
) -> DataFrame:
    """Return the `offset` and `size` of each segment whose `anchor` occurs more than once.

    Within a chunk, an anchor's first segment carries the count (`seen`) for all of them. The rest
    are already known to be shared and are salted to avoid skew, so each anchor's unsalted partition
    receives at most one row per chunk.
    """

    def segment_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "data"):
            data = Ragged.of_bytes(batch["data"])
            rows, starts, window_counts, anchors, recurs = split_into_segments(
                data, window, anchor_positions
            )
            is_repeated = (
                recurs | batch["is_copied"].to_numpy(zero_copy_only=False)[rows]
            )
            codes, _ = pd.factorize(anchors)
            int_cols = {
                "offset": starts,
                "size": window_counts + window - 1,
                "seen": np.bincount(codes)[codes] + is_repeated,
                "salt": np.where(
                    pd.Index(codes).duplicated(), np.arange(len(codes)), 0
                ),
            }
            columns = {name: batch[name].take(rows) for name in KEY} | {
                "anchor": anchors
            }
            yield pa.record_batch(
                columns | {k: v.astype(np.int32) for k, v in int_cols.items()}
            )

    schema = f"{KEY_SCHEMA}, anchor bigint, offset int, size int, seen int, salt int"
    anchor_count = F.sum("seen").over(Window.partitionBy("anchor", "salt"))
    return (
        map_batches(texts, segment_batches, schema)
        .withColumn("seen", anchor_count)
        .where("seen > 1")
        .drop("salt")
    )


def _extract_slices(
    texts: DataFrame, slices_by_key: DataFrame, window: int
) -> DataFrame:
    """Return one row per slice listed in `cuts`, with its `data`. Slices span at least a window."""
    eligible_texts = texts.where(length("data") >= window)
    return (
        eligible_texts.join(slices_by_key.hint("shuffle_hash"), KEY)
        .select(*KEY, "is_copied", inline(let(col("data"), _slices_with_bytes)))
        .drop("size")
    )


def _slices_with_bytes(data: Column) -> Column:
    return transform(
        "cuts",
        lambda s: s.withField("data", substring(data, s["offset"] + 1, s["size"])),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted by `start`."""

    def merge(starts: Column, max_stops: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(max_stops, i - 1) < get(starts, i), lit(True))

        merged_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        merged_stops = F.filter(max_stops, lambda _, i: has_gap_before(i + 1))
        return zip_with(
            merged_starts,
            merged_stops,
            lambda a, b: struct(a.alias("start"), b.alias("stop")),
        )

    running_max = prefix_scan(spans["stop"], greatest)
    return let(
        spans["start"],
        lambda starts: let(running_max, lambda max_stops: merge(starts, max_stops)),
    )
