"""Content-defined text segmentation that places identical strings in segments with the same anchor.

A window is a fixed-length substring, and its anchor (minimizer) is the minimum hash of its k-grams
(Schleimer et al., "Winnowing", 2003). Consecutive windows with the same anchor form a segment.
"""

import numpy as np
import pandas as pd

from plumbline.llm.arrays import (
    Ragged,
    run_start_mask,
    sliding_uint64,
    mix64,
    concat_ranges,
    run_offsets,
)
from plumbline.llm.words import PREFIX_BYTE_MASKS

# Number of windows hashed per batch, chosen so the arrays fit in the CPU cache.
CACHED_WINDOWS = 1 << 15
# Maximum windows per segment. Periodic text never changes its anchor, and splitting it at this
# size produces identical segments.
SEGMENT_WINDOWS = 840


def split_into_segments(
    texts: Ragged, window_size: int, num_kgrams: int
) -> tuple[np.ndarray, ...]:
    """Split texts into segments of consecutive windows that share an anchor.

    Returns each segment's row, start offset, window count, anchor, and whether the anchor repeats.
    An anchor is the minimum hash of a window's `num_kgrams` k-grams. A segment can only contain
    duplicate windows if its anchor repeats within it.
    """
    bounds, anchors, anchor_repeats = _anchor_runs(
        texts.values, window_size, num_kgrams
    )
    rows = np.flatnonzero(texts.lengths >= window_size)
    row_starts = texts.offsets[rows]
    row_stops = texts.offsets[rows + 1] - window_size + 1
    first_run = bounds.searchsorted(row_starts, "right") - 1
    run_counts = bounds.searchsorted(row_stops) - first_run
    text_idx = np.repeat(np.arange(len(rows)), run_counts)
    run_idx = concat_ranges(first_run, run_counts)
    starts = np.maximum(bounds[run_idx], row_starts[text_idx])
    window_counts = np.minimum(bounds[run_idx + 1], row_stops[text_idx]) - starts

    num_splits = -(-window_counts // SEGMENT_WINDOWS)
    parent_idx = np.repeat(np.arange(len(num_splits)), num_splits)
    split_offsets = concat_ranges(0, num_splits) * SEGMENT_WINDOWS
    return (
        rows[text_idx][parent_idx],
        (starts - row_starts[text_idx])[parent_idx] + split_offsets,
        np.minimum(window_counts[parent_idx] - split_offsets, SEGMENT_WINDOWS),
        anchors[run_idx][parent_idx].view(np.int64),
        anchor_repeats[run_idx][parent_idx],
    )


def find_candidate_spans(
    texts: Ragged, window_size: int, keep_all: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, start offset and byte length of each span of potentially duplicate windows.

    Windows with a unique hash are excluded, unless their text is flagged in `keep_all`. Every text
    must be at least `window_size` bytes long.
    """
    counts = texts.lengths - window_size + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(texts.offsets[:-1], counts)
    hashes = np.zeros(len(positions), np.uint64)
    for start in range(0, len(texts.values) - window_size + 1, CACHED_WINDOWS):
        batch = slice(*positions.searchsorted([start, start + CACHED_WINDOWS]))
        data = texts.values[start : start + CACHED_WINDOWS + window_size - 1]
        hashes[batch] = _substring_hashes(data, window_size)[positions[batch] - start]
    is_candidate = pd.Index(hashes).duplicated(keep=False) | keep_all[rows]
    rows = rows[is_candidate]
    positions = positions[is_candidate]
    span_offsets = run_offsets(positions + rows - np.arange(len(rows)))
    rows = rows[span_offsets[:-1]]
    span_starts = positions[span_offsets[:-1]]
    return (
        rows,
        span_starts - texts.offsets[rows],
        np.diff(span_offsets) + window_size - 1,
    )


def _anchor_runs(
    data: np.ndarray, window_size: int, num_kgrams: int
) -> tuple[np.ndarray, ...]:
    """Return offsets, anchors and anchor-repeat flags for runs of windows that share an anchor."""
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window_size + 1, CACHED_WINDOWS):
        # Overlap by one window to detect anchor changes at batch boundaries.
        overlap = min(start, 1)
        hashes = _substring_hashes(
            data[start - overlap : start + CACHED_WINDOWS + window_size - 1],
            window_size - num_kgrams + 1,
        )
        minima = _sliding_minima(hashes, num_kgrams)
        entry_idx = np.flatnonzero(
            run_start_mask(minima) | (minima == hashes[num_kgrams - 1 :])
        )[overlap:]
        positions.append(entry_idx + start - overlap)
        anchors.append(minima[entry_idx])
    positions = np.concatenate([*positions, [len(data)]])
    anchors = np.concatenate(anchors)
    runs = run_offsets(anchors)
    return positions[runs], anchors[runs[:-1]], np.diff(runs) > 1


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly doubling the hashed length."""
    hashed_len = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - hashed_len + 1]
        & PREFIX_BYTE_MASKS[hashed_len]
    )
    while hashed_len < length:
        step = min(hashed_len, length - hashed_len)
        hashes = hashes[:-step] * (mix64(np.array([hashed_len])) | 1) + hashes[step:]
        hashed_len += step
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
