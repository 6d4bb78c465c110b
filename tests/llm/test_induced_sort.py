import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.external import ExternalPriorityQueue, Workspace
from plumbline.llm.induced_sort import build_suffix_array

# Generate runs and periodic patterns to exercise deep recursion and long common prefixes.
TEXTS = st.lists(
    st.tuples(st.lists(st.integers(1, 4), min_size=1, max_size=6), st.integers(1, 8)),
    max_size=8,
).map(
    lambda parts: [symbol for pattern, repeats in parts for symbol in pattern * repeats]
    + [0]
)


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.sampled_from([1, 5, 400]), st.sampled_from([3, 16, 1000]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp, block_size):
    blocks = build_suffix_array(
        np.array(text, np.uint16), 5, max_lcp, Workspace(block_size, resident_blocks=2)
    )
    positions, lcp = (
        np.concatenate(parts).tolist() for parts in zip(*blocks, strict=True)
    )
    assert positions == sorted(
        range(len(text)), key=lambda pos: text[pos:], reverse=True
    )
    prefixes = (
        os.path.commonprefix([text[a:], text[b:]]) for a, b in pairwise(positions)
    )
    assert lcp == [0, *(min(len(prefix), max_lcp) for prefix in prefixes)]


def test_sorts_text_larger_than_workspace_with_bounded_memory():
    text = np.random.default_rng(0).integers(1, 200, 1_000_000).astype(np.uint8)
    text[500_000:600_000], text[-1] = text[:100_000], 0
    data = text.tobytes()
    seen = np.zeros(len(text), bool)
    last_sample = b"\xff"
    tracemalloc.start()
    for positions, _ in build_suffix_array(
        text, 200, 50, Workspace(block=4096, resident_blocks=4)
    ):
        seen[positions] = True
        samples = [
            last_sample,
            *(data[pos : pos + 60] for pos in positions[::97].tolist()),
        ]
        assert samples == sorted(samples, reverse=True)
        last_sample = samples[-1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # An in-memory suffix array alone would need four bytes per symbol.
    assert seen.all() and peak_bytes < 4 * len(text)


def test_external_priority_queue_pops_sorted_tuples_in_blocks():
    queue, keys = (
        ExternalPriorityQueue(Workspace(block=10, resident_blocks=2)),
        np.arange(500) * 7,
    )
    for run in np.array_split(np.random.default_rng(1).permutation(keys), 40):
        queue.push(np.stack([np.sort(run), -np.sort(run)]))
    for bound in (0, 1000, 10**6):
        popped = []
        while (block := queue.pop(bound)) is not None:
            assert 0 < block.shape[1] <= 10
            popped += block.T.tolist()
        assert popped == [[key, -key] for key in keys[keys < bound]]
        keys = keys[keys >= bound]


def test_rejects_block_size_too_large_to_rank():
    with pytest.raises(ValueError):
        build_suffix_array(np.array([1, 0]), 2, 5, Workspace(block=1 << 22))
