"""Suffix and longest-common-prefix (LCP) arrays, by induced sorting with external priority queues.

This follows SA-IS (Nong, Zhang and Chan, 2009) in its external-memory form (Bingmann, Fischer and
Osipov, "Inducing suffix and LCP arrays in external memory", 2013). A suffix is S-type if it is
smaller than the next one and L-type if larger. An S-type suffix after an L-type one is an LMS
(leftmost S-type) suffix. Given the sorted LMS suffixes, an ascending scan induces the order of all
L-type suffixes, and a descending scan that of all S-type ones. The LMS suffixes are sorted by
recursing on a reduced text at most half as long.

A scan pops (key, position, LCP) tuples from a queue and pushes tuples for the suffixes one position
to the left. It processes a block of adjacent buckets at a time, so NumPy can vectorize the work.
The text is a randomly accessed memory-mapped file, which needs no process memory but benefits from
the page cache.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from plumbline.llm.arrays import run_start_mask
from plumbline.llm.external import ExternalPriorityQueue, Workspace

# These low bits of a key hold the rank of the suffix to the right; the high bits hold the bucket.
RANK_BITS = 32
MAX_SYMBOLS = 2**31 - 1
# Three ranks within a block are packed into one integer.
BLOCK_RANK_BITS = 21
MAX_BLOCK = 1 << 19
# Placeholder LCP for a tuple whose predecessor was not known when it was pushed.
UNKNOWN = -1

# Suffix positions, and the LCP of each suffix with the previous one.
Block = tuple[np.ndarray, np.ndarray]


def build_suffix_array(
    symbols: np.ndarray, alphabet_size: int, limit: int, space: Workspace = Workspace()
) -> Iterator[Block]:
    """Build the suffix and LCP arrays as blocks in descending lexicographic order.

    `symbols` must be less than `alphabet_size` and end with a unique 0 sentinel. LCP values are
    capped at `limit`.
    """
    if len(symbols) > MAX_SYMBOLS or space.block > MAX_BLOCK:
        raise ValueError(
            f"at most {MAX_SYMBOLS} symbols can be sorted, {MAX_BLOCK} at a time"
        )
    if len(symbols) == 1:
        return iter([(np.zeros(1, np.int64), np.zeros(1, np.int64))])
    text = _Text(symbols, alphabet_size, space)
    sorted_lms = _expand_reduced_order(
        text, build_suffix_array(*_name_lms_substrings(text), limit, space), limit
    )
    return _induce(text, sorted_lms, limit)


class _Text:
    """A text with its LMS positions (`seeds`). `codes` holds 2 * symbol, plus 1 if S-type."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, space: Workspace):
        self.space = space
        self.size = len(symbols)
        self.buckets = 2 * alphabet_size
        padded = space.zeros(self.size + 4, "<u2" if self.buckets <= 1 << 16 else "<u4")
        self.codes = padded[: self.size]
        self._words = np.ndarray(self.size, "<u8", padded, strides=padded.strides)
        self._symbol_mask = ~np.ones(4, padded.dtype).view("<u8")[0]
        self._bucket_ends = space.zeros(self.buckets, np.int64)

        next_is_s = True
        for block in reversed(space.blocks(self.size)):
            chunk = symbols[block].astype(np.int64)
            diff = np.diff(chunk, append=symbols[min(block.stop, self.size - 1)])
            change_idx = np.where(diff != 0, np.arange(len(chunk)), len(chunk))
            is_s = np.append(diff > 0, next_is_s)[
                np.minimum.accumulate(change_idx[::-1])[::-1]
            ]
            self.codes[block] = codes = 2 * chunk + is_s
            np.add.at(self._bucket_ends, codes, 1)
            next_is_s = is_s[0]
        for block in space.blocks(self.buckets):
            with_previous = slice(max(block.start - 1, 0), block.stop)
            self._bucket_ends[with_previous] = self._bucket_ends[with_previous].cumsum()

        lms = space.zeros(self.size // 2, np.int32)
        count = 0
        for block in space.blocks(self.size - 1):
            is_s = self.codes[block.start : block.stop + 1] & 1
            block_lms = np.flatnonzero(is_s[1:] > is_s[:-1]) + block.start + 1
            lms[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        self.seeds = lms[:count]

    def bucket_of(self, positions: np.ndarray, ascending: bool) -> np.ndarray:
        """Return bucket ids in scan order. Odd buckets are scan input; even ones are induced."""
        codes = self.codes[positions].astype(np.int64)
        return codes if ascending else self.buckets - 1 - codes

    def bucket_ranges(self, ascending: bool) -> list[tuple[int, int, bool]]:
        """Return (low, high, fits) ranges that each fit in a block or are one oversized bucket."""
        ends, ranges, low, offset = self._bucket_ends, [], 0, 0
        while low < self.buckets:
            high = max(
                int(ends.searchsorted(offset + self.space.block, "right")), low + 1
            )
            ranges.append((low, high, ends[high - 1] - offset <= self.space.block))
            low, offset = high, ends[high - 1]
        if ascending:
            return ranges
        return [
            (self.buckets - high, self.buckets - low, fits)
            for low, high, fits in ranges[::-1]
        ]

    def match(
        self, a: np.ndarray, b: np.ndarray, max_length: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of the suffixes at distinct positions `a` and `b`, up to `max_length`."""
        symbol_bits = 8 * self.codes.itemsize
        max_length = np.broadcast_to(max_length, a.shape)
        matched = np.zeros(len(a), np.int64)
        active = np.flatnonzero(max_length > 0)
        offset = 0
        while len(active):
            diff_bits = (
                self._words[a[active] + offset] ^ self._words[b[active] + offset]
            )
            diff_bits &= self._symbol_mask
            matched[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) // symbol_bits
            )
            offset += 64 // symbol_bits
            active = active[diff_bits == 0]
            active = active[max_length[active] > offset]
        return np.minimum(matched, max_length)


def _name_lms_substrings(text: _Text) -> tuple[np.ndarray, int]:
    """Name each LMS substring by its rank, and return the reduced text and its alphabet size."""
    space, lms = text.space, text.seeds
    # LMS positions are never adjacent, so position // 2 is a unique slot. It holds the substring's
    # length, and later its name.
    slots = space.zeros(text.size // 2 + 1, np.int32)
    for block in space.blocks(len(lms)):
        next_lms = lms[min(block.stop, len(lms) - 1)]
        slots[lms[block] // 2] = np.diff(lms[block], append=next_lms) + 1

    def sort_by_bucket(block: slice) -> Block:
        keys = np.sort(text.bucket_of(lms[block], False) << RANK_BITS | lms[block])
        return keys & ((1 << RANK_BITS) - 1), np.zeros(len(keys), np.int64)

    n_names, last_position, last_length = 0, 0, 0
    for positions, _ in _induce(
        text, map(sort_by_bucket, space.blocks(len(lms))), limit=0
    ):
        positions = positions[
            text.codes[positions] & ~text.codes[positions - 1] & 1 == 1
        ]
        if len(positions):
            lengths = slots[positions // 2]
            max_lengths = lengths * (lengths == np.append(last_length, lengths[:-1]))
            matched = text.match(
                np.append(last_position, positions[:-1]), positions, max_lengths
            )
            slots[positions // 2] = names = n_names + np.cumsum(matched < lengths)
            n_names = int(names[-1])
            last_position = positions[-1]
            last_length = lengths[-1]

    reduced = space.zeros(len(lms), np.int32)
    for block in space.blocks(len(lms)):
        reduced[block] = n_names - slots[lms[block] // 2]
    return reduced, n_names


def _expand_reduced_order(
    text: _Text, reduced_order: Iterable[Block], limit: int
) -> Iterator[Block]:
    """Map the reduced text's suffix and LCP arrays to LMS positions and LCPs in the original."""
    for indices, reduced_lcp in reduced_order:
        positions = text.seeds[indices].astype(np.int64)
        lcp = np.minimum(text.seeds[indices + reduced_lcp] - positions, limit)
        matched = lcp[1:]
        matched += text.match(
            positions[:-1] + matched, positions[1:] + matched, limit - matched
        )
        yield positions, lcp


def _induce(
    text: _Text, descending_lms: Iterable[Block], limit: int
) -> Iterator[Block]:
    """Run the L-type and S-type induction scans, returning all suffixes in descending order."""

    def induce_l_suffixes() -> Iterator[Block]:
        for positions, lcp in _induction_scan(text, descending_lms, True, limit):
            l_indices = np.flatnonzero(text.codes[positions] & 1 == 0)
            if len(l_indices):
                yield positions[l_indices], lcp[l_indices]

    return _induction_scan(text, induce_l_suffixes(), False, limit)


def _induction_scan(
    text: _Text, blocks: Iterable[Block], ascending: bool, limit: int
) -> Iterator[Block]:
    """Merge the suffixes in `blocks`, given in reverse scan order, with all those they induce."""
    queue = ExternalPriorityQueue(text.space)
    rank = text.size
    for positions, lcp in blocks:
        rank -= len(positions)
        positions, ranks = positions[::-1], rank + np.arange(len(positions))
        keys = text.bucket_of(positions, ascending) << RANK_BITS | ranks
        queue.push(np.stack([keys, positions, np.append(UNKNOWN, lcp[:0:-1])]))

    rank, last_position = 0, None
    for low, high, fits in text.bucket_ranges(ascending):
        while (popped := queue.pop(high << RANK_BITS)) is not None:
            buckets = popped[0] >> RANK_BITS
            positions = popped[1]
            lcp = popped[2]
            unknown = np.flatnonzero((lcp == UNKNOWN) | run_start_mask(buckets))[1:]
            lcp[unknown] = text.match(positions[unknown - 1], positions[unknown], limit)
            lcp[:1] = (
                0
                if last_position is None
                else text.match(last_position, positions[:1], limit)
            )
            if fits:
                positions, lcp = _sort_bucket_range(
                    text, popped, ascending, low, high, limit
                )
            yield positions, lcp
            first_bucket = high if fits else low
            queue.push(
                _induced_tuples(
                    text, (positions, lcp), ascending, first_bucket, rank, limit
                )
            )
            rank = rank + len(positions)
            last_position = positions[-1:]


def _induced_tuples(
    text: _Text,
    block: Block,
    ascending: bool,
    first_bucket: int,
    first_rank: int,
    limit: int,
) -> np.ndarray:
    """Return the queue tuples that a sorted block induces into `first_bucket` and later buckets.

    The LCP of two adjacent induced suffixes is one more than the minimum LCP over the range between
    the suffixes that induced them. The text is treated as circular, which induces the sentinel.
    """
    positions, lcp = block
    buckets = text.bucket_of(positions - 1, ascending)
    indices = np.flatnonzero((buckets & 1 == 0) & (buckets >= first_bucket))
    keys = np.sort(buckets[indices] << RANK_BITS | indices)
    indices = keys & ((1 << RANK_BITS) - 1)
    tuples = np.full((3, len(keys)), UNKNOWN if limit else 0)
    tuples[0], tuples[1] = keys + first_rank, positions[indices] - 1
    tuples[1, tuples[1] < 0] = text.size - 1
    if limit:
        same_bucket = np.flatnonzero(~run_start_mask(keys >> RANK_BITS))
        min_lcp = _range_min_lcp(
            lcp, indices[same_bucket - 1], indices[same_bucket], limit
        )
        tuples[2, same_bucket] = np.minimum(min_lcp + 1, limit)
    return tuples


def _sort_bucket_range(
    text: _Text, popped: np.ndarray, ascending: bool, low: int, high: int, limit: int
) -> Block:
    """Sort all suffixes in a bucket range, including those induced from within the range.

    Each induced suffix starts at some offset (its depth) left of a popped suffix (its origin).
    """
    count = popped.shape[1]
    buckets = (popped[0] >> RANK_BITS) - low
    indices = np.arange(count)
    end_ranks = np.bincount(buckets, minlength=high - low).cumsum() + np.arange(
        high - low
    )
    layers = [(popped[1], indices + buckets, indices, indices)]
    offset = 0
    while len(layers[-1][0]):
        positions, _, _, origins = layers[-1]
        buckets = text.bucket_of(positions - 1, ascending)
        active = np.flatnonzero((buckets & 1 == 0) & (buckets < high))
        induced = positions[active] - 1
        induced[induced < 0] = text.size - 1
        layers.append(
            (
                induced,
                end_ranks[buckets[active] - low],
                offset + active,
                origins[active],
            )
        )
        offset += len(positions)
    if offset == count:
        return popped[1], popped[2]

    positions, ranks, inducers, origins = map(np.concatenate, zip(*layers, strict=True))
    order = _argsort_chains(ranks, inducers)
    positions = positions[order]
    lcp = np.full(len(order), popped[2, 0])
    if limit:
        depths = np.repeat(np.arange(len(layers)), [len(layer[0]) for layer in layers])[
            order
        ]
        origins = origins[order]
        same_depth = depths[1:] == depths[:-1]
        matched = text.match(
            positions[:-1], positions[1:], np.where(same_depth, depths[1:], limit)
        )
        tied = np.flatnonzero(same_depth & (matched == depths[1:]))
        matched[tied] += _range_min_lcp(
            popped[2], origins[tied], origins[tied + 1], limit
        )
        lcp[1:] = np.minimum(matched, limit)
    return positions, lcp


def _argsort_chains(ranks: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort items by rank, breaking ties along their successor chains by prefix tripling."""
    order = np.arange(len(ranks))
    tied = np.arange(len(ranks))
    while True:
        items = order[tied]
        next_items = successors[items]
        keys = (ranks[items] << BLOCK_RANK_BITS | ranks[next_items]) << BLOCK_RANK_BITS
        keys |= ranks[successors[next_items]]
        key_order = keys.argsort()
        order[tied] = items = items[key_order]
        is_run_start = run_start_mask(keys[key_order])
        if is_run_start.all():
            return order
        ranks[items] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        successors = successors[successors[successors]]


def _range_min_lcp(
    lcp: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP of the suffixes at indices a < b, using sparse-table range minimum queries."""
    levels = np.frexp(b - a)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(lcp)), np.min_scalar_type(limit))
    table[0] = lcp
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_starts = levels * np.int64(len(lcp)) + 1
    flat = table.ravel()
    return np.minimum(
        flat[row_starts + a], flat[row_starts + b - (1 << levels)]
    ).astype(np.int64)
