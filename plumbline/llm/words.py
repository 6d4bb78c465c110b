"""Vectorized hashing of words and word shingles."""

from itertools import pairwise

import numpy as np

from plumbline.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_spans(texts: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each text's word start offsets and lengths. Words are runs of True in `word_mask`."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    blocks = sliding_uint64(data)
    hashes = (blocks[starts] & PREFIX_BYTE_MASKS.take(lengths, mode="clip")) + mix64(
        lengths
    )
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    span_indices = np.repeat(long_indices, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = blocks[starts[span_indices] + byte_offsets] & PREFIX_BYTE_MASKS.take(
        lengths[span_indices] - byte_offsets, mode="clip"
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(tail_blocks + mix64(byte_offsets)), lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `width` words produces a single shingle, and a text with no words produces none.
    """
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    starts, lengths = word_spans(
        texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    word_counts = starts.lengths

    # Zero-pad each text so that short texts need no special handling.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts.values, lengths
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(distinct_mask)
    return Ragged(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )
