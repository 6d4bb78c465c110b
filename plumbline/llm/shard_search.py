"""Find repeated windows in a task's segments, using one suffix array per shard."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from plumbline.llm.anchors import find_candidate_spans
from plumbline.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from plumbline.llm.external import Workspace
from plumbline.llm.induced_sort import build_suffix_array
from plumbline.llm.tasks import Batches, chunk_batches, rebatch_by_group

# Composite key of two hashes that identifies a text or a segment.
KEY = ["key_1", "key_2"]
KEY_SCHEMA = "key_1 bigint, key_2 bigint"
# A byte range of a text: a confirmed repeat if `data` is null, otherwise an unresolved residual.
FINDINGS_SCHEMA = f"{KEY_SCHEMA}, start int, stop int, data binary"
# Shard alphabet: 0 terminates the text, 1 terminates a segment, and byte values start at 2.
END_OF_SEGMENT, FIRST_BYTE = 1, 2
# State of the window starting at each position.
NO_WINDOW, SINGLE, FIRST_OF_SEVERAL, LATER_COPY = range(4)


def search_shards(
    batches: Batches, window: int, shard_bytes: int, workspace: Workspace
) -> Batches:
    """Split segments sorted by `group` into shards at group boundaries, and search each shard.

    Each segment has its text's `KEY`, its `offset` in that text, its `data`, `is_copied` if it
    represents multiple occurrences, and `is_salted` if its anchor is split across groups. Identical
    segments are deduplicated. An unsalted anchor whose segments all have duplicates is already
    resolved and skips suffix sorting. For other unsalted anchors, windows known to be unique are
    trimmed, and the remaining parts are treated as segments.
    """
    resolved, bytes_processed = [], 0

    def buffer_resolved(segments: pa.RecordBatch) -> None:
        nonlocal bytes_processed
        sizes = Ragged.of_bytes(segments["data"]).lengths
        resolved.append(_build_findings_batch(segments, np.zeros_like(sizes), sizes))
        # Count each row as one byte of the shard to bound the buffer, which is flushed per shard.
        bytes_processed += len(segments)

    def deduplicate(segments: pa.RecordBatch) -> pa.RecordBatch:
        codes = segments["data"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        has_duplicate = counts[codes] > 1
        buffer_resolved(
            segments.filter(has_duplicate & ~_is_already_reported(segments))
        )
        segments = _with_columns(
            segments, is_copied=has_duplicate | _column_to_mask(segments, "is_copied")
        )
        return _filter_unresolved_groups(segments.take(np.sort(first_indices)))

    def iter_unresolved() -> Batches:
        for segments, _ in rebatch_by_group(chunk_batches(batches, "data"), "group"):
            buffer_resolved(segments.filter(_is_already_reported(segments)))
            distinct = deduplicate(segments)
            blocks = rebatch_by_group(
                chunk_batches([distinct], "data", workspace.block), "group"
            )
            # Yield an empty block if nothing remains, so the shard can end and flush the buffer.
            for block in [block for block, _ in blocks] or [distinct]:
                yield deduplicate(_trim_segments(block, window))

    def assign_shard(batch: pa.RecordBatch) -> int:
        nonlocal bytes_processed
        bytes_processed += batch["data"].nbytes
        return bytes_processed // shard_bytes

    for _, shard in groupby(iter_unresolved(), assign_shard):
        yield from _search_shard(shard, window, workspace)
        if resolved:
            yield pa.concat_batches(resolved)
            resolved.clear()


def _is_already_reported(segments: pa.RecordBatch) -> np.ndarray:
    """Flag segments already reported in full. They are sorted only so others can match them."""
    return _column_to_mask(segments, "is_copied") & ~_column_to_mask(
        segments, "is_salted"
    )


def _filter_unresolved_groups(segments: pa.RecordBatch) -> pa.RecordBatch:
    group_offsets = run_offsets(segments["group"].to_numpy())
    is_resolved = np.logical_and.reduceat(
        _is_already_reported(segments), group_offsets[:-1]
    )
    return segments.filter(~np.repeat(is_resolved, np.diff(group_offsets)))


def _trim_segments(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Trim segments to the spans that could contain a match, adjusting each `offset`."""
    data = Ragged.of_bytes(segments["data"])
    rows, starts, sizes = find_candidate_spans(
        data, window, _column_to_mask(segments, "is_salted")
    )
    parts = Ragged(
        data.values[concat_ranges(data.offsets[rows] + starts, sizes)],
        lengths_to_offsets(sizes),
    )
    metadata = segments.drop_columns("data").take(rows)
    offsets = metadata["offset"].to_numpy() + starts
    return _with_columns(metadata, data=parts.to_binary(), offset=offsets)


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name] for name in batch.schema.names} | columns)


def _search_shard(batches: Batches, window: int, workspace: Workspace) -> Batches:
    metadata = []

    def encode_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            data = Ragged.of_bytes(batch["data"])
            metadata.append(
                batch.drop_columns("data").append_column("size", data.lengths)
            )
            shifted = data.values.astype(np.uint16) + FIRST_BYTE
            yield np.insert(shifted, data.offsets[1:], END_OF_SEGMENT)
        yield np.zeros(1, np.uint16)

    text = workspace.spill(encode_symbols(), np.uint16)
    segments = pa.concat_batches(metadata)
    starts = lengths_to_offsets(segments["size"].to_numpy() + 1)
    is_salted = _column_to_mask(segments, "is_salted")
    states = workspace.zeros(len(text), np.uint8)
    for start, stop, is_copied in zip(
        starts[:-1],
        starts[1:] - window,
        _column_to_mask(segments, "is_copied"),
        strict=True,
    ):
        states[start:stop] = FIRST_OF_SEVERAL if is_copied else SINGLE
    _mark_equal_windows(text, states, window, workspace)

    def find_runs(
        block: slice, *target_states: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment, position and byte length of each window run in `target_states`."""
        edges = np.flatnonzero(
            np.diff(np.isin(states[block], target_states), prepend=False, append=False)
        )
        run_starts = edges[::2] + block.start
        return (
            starts.searchsorted(run_starts, "right") - 1,
            run_starts,
            edges[1::2] - edges[::2] + window - 1,
        )

    is_unreported = ~_is_already_reported(segments)
    for block in workspace.blocks(len(text)):
        repeated = find_runs(block, FIRST_OF_SEVERAL, LATER_COPY)
        rows, run_starts, sizes = (
            values[is_unreported[repeated[0]]] for values in repeated
        )
        yield _build_findings_batch(
            segments.take(rows), run_starts - starts[rows], sizes
        )

        # Emit residuals, since these windows may also occur in other groups of a salted anchor.
        distinct = find_runs(block, SINGLE, FIRST_OF_SEVERAL)
        rows, run_starts, sizes = (
            values[is_salted[distinct[0]]] for values in distinct
        )
        data = Ragged(
            (text[concat_ranges(run_starts, sizes)] - FIRST_BYTE).astype(np.uint8),
            lengths_to_offsets(sizes),
        )
        yield _build_findings_batch(
            segments.take(rows), run_starts - starts[rows], sizes, data.to_binary()
        )


def _mark_equal_windows(
    text: np.ndarray, states: np.ndarray, window: int, workspace: Workspace
) -> None:
    """Mark duplicate windows in `states`, in place.

    Equal windows form a suffix array interval with a longest common prefix (LCP) >= `window`.
    """
    last_interval = 0
    carryover = np.zeros((2, 0), np.int64)
    for positions, lcp in build_suffix_array(text, FIRST_BYTE + 256, window, workspace):
        intervals = last_interval + np.cumsum(lcp < window)
        last_interval = intervals[-1]
        is_window = states[positions] != NO_WINDOW
        windows, intervals = np.hstack(
            [carryover, [positions[is_window], intervals[is_window]]]
        )
        offsets = run_offsets(intervals)
        first_positions = np.minimum.reduceat(windows, offsets[:-1])
        counts = np.diff(offsets)
        states[windows[np.repeat(counts > 1, counts)]] = LATER_COPY
        states[first_positions[counts > 1]] = FIRST_OF_SEVERAL
        carryover = np.stack([first_positions[-1:], intervals[-1:]])


def _build_findings_batch(
    segments: pa.RecordBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
    data: pa.Array | None = None,
) -> pa.RecordBatch:
    starts = starts + segments["offset"].to_numpy()
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + sizes).astype(np.int32),
    }
    data = pa.nulls(len(segments), pa.binary()) if data is None else data
    return pa.record_batch(
        {name: segments[name] for name in KEY} | bounds | {"data": data}
    )


def _column_to_mask(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)
