"""Pack documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which is the sum
of its pieces' squared lengths. Pieces are placed longest first, each into the best bin that meets
all three limits (Panigrahy et al., "Heuristics for vector bin packing", 2011). Only documents that
exceed a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces are hash-partitioned into groups that are packed independently. Each group has the corpus's
length distribution, so the overhead is about one sequence per group, and only lengths are shuffled.
"""

import math
import zlib
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from plumbline.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from plumbline.llm.bpe import Tokenizer
from plumbline.llm.tasks import (
    Batches,
    map_batches,
    chunk_batches,
    ship_library,
    store,
    utf8,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic for ranking candidate bins.

    Attributes:
        tokens: Maximum number of tokens.
        documents: Maximum number of pieces.
        attention: Maximum sum of squared piece lengths. Defaults to `tokens` squared.
        weights: Weights of tokens, documents and attention cost, each normalized by its capacity.
        rule: "residual_norm" picks the bin with the least remaining capacity after placement.
            "dot_product" picks the bin that maximizes the dot product of load and piece demand.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown rule {self.rule!r}")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: Capacity = Capacity(),
    *,
    keep_ids: bool = False,
    group_size: int = 32_768,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and assign its pieces to sequences.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length`, `ids_crc32` (of its little-endian 32-bit ids), `ids` if `keep_ids` is set,
    `sequence_id` and `offset` in the sequence. Oversized documents are split so that all pieces but
    the first have the maximum length. Pieces are packed in groups of about `group_size`.

    A null or empty text becomes the single token `eos_id`. Every row is packed, including those
    with null or duplicate ids, and ties are broken by `doc_id` and `piece`. Other columns are
    ignored, and empty input gives empty output.
    """
    pieces = store(
        _split_into_pieces(docs, tokenizer, eos_id, capacity.longest_piece, keep_ids)
    )
    n_groups = max(math.ceil(pieces.count() / group_size), 1)
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")]

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.drop_columns("group").sort_by(
            [("length", "descending"), *tie_breakers]
        )
        bins, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        packed = group.append_column(
            "sequence_id", pa.array(bins * n_groups + key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets))

    ship_library(docs.sparkSession)
    piece_hash = xxhash64("doc_id", "piece", "ids_crc32", "salt")
    bucketed = pieces.withColumn("group", pmod(piece_hash, lit(n_groups))).drop("salt")
    schema = f"{_piece_schema(keep_ids)}, sequence_id bigint, offset bigint"
    return bucketed.groupBy("group").applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `ids` and piece `lengths` from pieces packed with `keep_ids`."""
    pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"), pieces["length"].alias("lengths")
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order, and return each one's bin and offset within it.

    Under both rules, the best bin remains the best for the next piece of the same length as long as
    the piece fits, so bins are ranked only once per run of equal lengths.
    """
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    remaining = np.tile(limits, (len(lengths), 1))
    n_bins = 0
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for start, stop in pairwise(run_offsets(lengths)):
        length, count = int(lengths[start]), stop - start
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(remaining[:n_bins, 0] >= length)
        candidates = candidates[(remaining[candidates] >= demand).all(axis=1)]
        residual = remaining[candidates] - demand
        slack = (
            residual * (residual if capacity.rule == "residual_norm" else demand)
        ) @ scale
        ranked = candidates[np.argsort(slack, kind="stable")]
        ranked = np.concatenate([ranked, n_bins + np.arange(count)])[:count]

        n_per_bin = np.diff(
            np.minimum(
                lengths_to_offsets((remaining[ranked] // demand).min(axis=1)), count
            )
        )
        bins[start:stop] = assigned = np.repeat(ranked, n_per_bin)
        offsets[start:stop] = (
            limits[0] - remaining[assigned, 0] + concat_ranges(0, n_per_bin) * length
        )
        remaining[ranked] -= n_per_bin[:, None] * demand
        n_bins = max(n_bins, assigned.max() + 1)
    return bins, offsets


def _piece_schema(keep_ids: bool) -> str:
    return f"{PIECE_SCHEMA}, ids array<int>" if keep_ids else PIECE_SCHEMA


def _split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, max_length: int, keep_ids: bool
) -> DataFrame:
    """Tokenize and split documents, adding a `salt` to spread duplicate rows across groups."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            encoded = broadcast_tokenizer.value.encode(Ragged.of_bytes(batch["text"]))
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            n_full_pieces, remainder = np.divmod(encoded.lengths, max_length)
            row = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
            piece = concat_ranges(0, n_full_pieces + 1)
            length = np.where(piece == 0, remainder[row] + 1, max_length)
            offsets = lengths_to_offsets(length)
            unique_doc_ids = np.unique_all(batch["doc_id"].fill_null(0).to_numpy())
            columns = {
                "is_repeated": unique_doc_ids.counts[unique_doc_ids.inverse_indices][
                    row
                ]
                > 1,
                "doc_id": batch["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": remainder[row] + 1 + piece * max_length - length,
                "length": length,
                "ids_crc32": [
                    zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
                ],
            }
            if keep_ids:
                columns["ids"] = Ragged(ids, offsets).to_lists()
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))
    pieces = map_batches(
        texts, tokenize_and_split, f"is_repeated boolean, {_piece_schema(keep_ids)}"
    )
    salt = when(col("is_repeated"), monotonically_increasing_id()).otherwise(0)
    return pieces.withColumn("salt", salt).drop("is_repeated")
