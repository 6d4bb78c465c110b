import math
import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import bpe, jobs
from plumbline.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_generated_source_dir,
    group_by_first_column,
    read_source_records,
    collect_rows,
)

EOD_ID = jobs.END_OF_DOCUMENT_ID


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(jobs.TRAINING_VOCABULARY)


def expected_pieces(rows, max_length):
    path = Path(os.environ["TOKENIZER_DIR"]) / jobs.TRAINING_VOCABULARY
    reference_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    for doc_id, text in rows:
        ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOD_ID,
        ]
        for piece, stop in enumerate(
            range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        ):
            piece_ids = ids[max(stop - max_length, 0) : stop]
            crc = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            yield doc_id, piece, stop - len(piece_ids), len(piece_ids), crc


def sequence_lengths(packed_df):
    """Return the piece lengths of each sequence, asserting that the offsets are contiguous."""
    lengths_per_sequence = []
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    for pieces in group_by_first_column(sorted(placements)).values():
        _, offsets, lengths = zip(*pieces, strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        lengths_per_sequence.append(lengths)
    return lengths_per_sequence


def reference_packing(lengths, capacity):
    limits, weights, residuals = capacity.limits, np.array(capacity.weights), []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        if capacity.rule == "residual_norm":
            scores = [
                weights @ ((residual - demand) / limits) ** 2 for residual in residuals
            ]
        else:
            scores = [
                -weights @ (demand / limits * (limits - residual) / limits)
                for residual in residuals
            ]
        feasible_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        best_bin = min(feasible_bins, key=scores.__getitem__, default=len(residuals))
        residuals += [limits] * (best_bin == len(residuals))
        yield best_bin, limits[0] - residuals[best_bin][0]
        residuals[best_bin] = residuals[best_bin] - demand


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 16), max_size=60),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_batched_best_fit_matches_sequential_reference(lengths, rule):
    # Powers of two keep the scores exact, so both implementations see the same ties.
    capacity = Capacity(
        tokens=32, documents=4, attention=256, weights=(1, 0.5, 2), rule=rule
    )
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    actual = list(zip(*pack_best_fit(lengths, capacity), strict=True))
    assert actual == list(reference_packing(lengths, capacity))


def test_packs_edge_case_rows_losslessly_within_capacity_limits(spark, tokenizer):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, size % 40) for size in range(300)),
    ]
    rows = [*enumerate(texts), *[(None, "again"), (1, "again")] * 20]
    capacity = Capacity(tokens=64, documents=5, attention=50**2)
    docs_df = with_conflicting_columns(
        documents(spark, rows), "length", "group", "repeat", "ids"
    )
    packed_df = pack_documents(
        docs_df, tokenizer, EOD_ID, capacity, keep_ids=True, group_size=400
    )

    pieces_df = packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    assert_rows(pieces_df, expected_pieces(rows, 50))
    for lengths in sequence_lengths(packed_df):
        assert (
            sum(lengths) <= 64
            and len(lengths) <= 5
            and sum(n * n for n in lengths) <= 50**2
        )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == p.ids
        for p in packed_df.collect()
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(
    spark, tokenizer
):
    rows = [(n, prose(random.Random(n), n % 7 * 50)) for n in range(100)]
    first_df, second_df = (
        pack_documents(documents(spark, rows, n), tokenizer, EOD_ID) for n in (1, 4)
    )
    assert_rows(first_df, collect_rows(second_df))
    assert pack_documents(documents(spark, []), tokenizer, EOD_ID).count() == 0


def test_rejects_invalid_capacity():
    for invalid_kwargs in (
        {"tokens": 0},
        {"attention": 0},
        {"weights": (1, -1, 0)},
        {"rule": "first_fit"},
    ):
        with pytest.raises(ValueError):
            Capacity(**invalid_kwargs)


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark):
    source_dir = get_generated_source_dir("sf0.01")
    packed_df = jobs.pack_sequences(spark, source_dir)
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_source_records(source_dir, "documents")
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 1024))
    token_counts = list(map(sum, sequence_lengths(packed_df)))
    assert max(token_counts) <= 1024 and len(token_counts) <= 1.01 * math.ceil(
        sum(token_counts) / 1024
    )
