"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

`pretokenize` splits texts into pieces. Each distinct piece in a batch is looked up in a bounded
cache that persists for the lifetime of the Python worker. Cache misses are encoded together,
merging one pair per piece in each vectorized step.
"""

import base64
import heapq
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, size

from plumbline.llm.arrays import HashIndex, Ragged, lengths_to_offsets
from plumbline.llm.pretokenize import piece_starts
from plumbline.llm.tasks import utf8, with_computed

CACHED_PIECES = 400_000
# Longer pieces are too rare to cache or vectorize, so each is merged individually using a heap.
SHORT_PIECE_BYTES = 64


class Tokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and merge rules.

    Args:
        tokens: The bytes of each token, indexed by token id.
        merges: Merge rules as `(left id, right id, rank, merged id)`. The lowest rank is applied
            first, with ties going to the leftmost pair.
        whole_pieces: Whether to skip merging for pieces that are already in the vocabulary.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, ...]],
        whole_pieces: bool,
    ):
        self.tokens = pa.array(tokens, pa.binary())
        self.whole_pieces = whole_pieces
        byte_to_id = {
            token: token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[bytes([byte])] for byte in range(256)])
        left, right, ranks, merged_ids = np.array(merges, np.int64).reshape(-1, 4).T
        self._never = int(ranks.max(initial=0)) + 1
        self._pairs = HashIndex(left << 32 | right)
        self._rank_of_pair = np.append(ranks, self._never)
        self._merged_by_rank = np.zeros(self._never, np.int64)
        self._merged_by_rank[ranks] = merged_ids
        self._rank_by_key = dict(
            zip((left << 32 | right).tolist(), ranks.tolist(), strict=True)
        )
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Tokenizer":
        """Load a `.tiktoken` file. Any two tokens can merge if their concatenation is a token."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(_tokens_by_id(ranks), merges, whole_pieces=True)

    @classmethod
    def from_json_file(cls, path: str | Path) -> "Tokenizer":
        """Load a byte-level BPE model in the JSON format of the `tokenizers` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if spec.get("normalizer") or not is_byte_level:
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        vocab = model["vocab"]
        char_to_byte = _unicode_to_byte_map()
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = [
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        ]
        token_to_id = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
        }
        return cls(
            _tokens_by_id(token_to_id),
            merges,
            whole_pieces=bool(model.get("ignore_merges")),
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as 32-bit token ids. Special tokens are treated as ordinary text."""
        starts = piece_starts(texts)
        pieces = Ragged(texts.values, np.append(starts, len(texts.values))).to_binary()
        pieces = pieces.dictionary_encode()
        ids = Ragged.of_bytes(
            self._encode_distinct(pieces.dictionary).take(pieces.indices)
        )
        piece_offsets = np.searchsorted(starts, texts.offsets)
        return Ragged(ids.values.view("<i4"), ids.offsets[piece_offsets] // 4)

    def byte_offsets(self, ids: Ragged) -> Ragged:
        """Return each token's starting byte offset within its text."""
        offsets = lengths_to_offsets(
            pc.binary_length(self.tokens).to_numpy()[ids.values]
        )
        relative_offsets = offsets[:-1] - np.repeat(
            offsets[ids.offsets[:-1]], ids.lengths
        )
        return Ragged(relative_offsets.astype(np.int32), ids.offsets)

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces using the cache, packing each piece's ids into a binary value."""
        keys = pieces.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._cache.get, keys), object, len(keys))
        cache_misses = np.flatnonzero(np.equal(packed, None))
        uncached = pieces.take(cache_misses)
        packed[cache_misses] = self._merge(Ragged.of_bytes(uncached))
        if self.whole_pieces:
            vocab_ids = (
                pc.index_in(uncached, value_set=self.tokens).fill_null(-1).to_numpy()
            )
            packed[cache_misses[vocab_ids >= 0]] = _pack_id_rows(
                vocab_ids[vocab_ids >= 0, None]
            )
        to_cache = cache_misses[
            pc.binary_length(uncached).to_numpy() <= SHORT_PIECE_BYTES
        ][:CACHED_PIECES]
        if len(self._cache) + len(to_cache) > CACHED_PIECES:
            self._cache.clear()
        self._cache.update(zip(keys[to_cache], packed[to_cache], strict=True))
        return pa.array(packed, pa.binary())

    def _merge(self, pieces: Ragged) -> np.ndarray:
        """Apply BPE merges to each piece until no rule matches.

        Pieces with the same token count form the rows of a matrix. After one merge per row, they
        are batched with the pieces whose initial length equals the reduced width.
        """
        lengths = pieces.lengths
        packed = np.empty(len(lengths), object)
        for row in np.flatnonzero(lengths > SHORT_PIECE_BYTES):
            piece = pieces.values[pieces.offsets[row] : pieces.offsets[row + 1]]
            packed[row] = self._merge_long(self._byte_ids[piece])

        max_width = min(int(lengths.max(initial=1)), SHORT_PIECE_BYTES)
        rows = np.empty(0, np.int64)
        ids, ranks = np.empty((2, 0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = self._byte_ids[
                pieces.values[pieces.offsets[new_rows, None] + np.arange(width)]
            ]
            new_ranks = np.full(new_ids.shape, self._never)
            new_ranks[:, :-1] = self._ranks(new_ids[:, :-1], new_ids[:, 1:])
            rows = np.concatenate([rows, new_rows])
            ids, ranks = np.concatenate([ids, new_ids]), np.concatenate(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            can_merge = min_ranks < self._never
            packed[rows[~can_merge]] = _pack_id_rows(ids[~can_merge])
            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            rows, merge_pos, min_ranks = (
                rows[can_merge],
                merge_pos[can_merge],
                min_ranks[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (ids, ranks)
            )

            ids[np.arange(len(rows)), merge_pos] = self._merged_by_rank[min_ranks]
            ranks[:, width - 2 :] = self._never
            for left in (merge_pos - 1, merge_pos):
                pair_rows = np.flatnonzero((left >= 0) & (left < width - 2))
                left = left[pair_rows]
                ranks[pair_rows, left] = self._ranks(
                    ids[pair_rows, left], ids[pair_rows, left + 1]
                )
        return packed

    def _merge_long(self, byte_ids: np.ndarray) -> bytes:
        """Apply BPE merges to one piece in O(n log n), using a linked list and a heap of pairs."""
        ids, end = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), self._never]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right] = int(self._merged_by_rank[rank]), None
            ranks[pos] = ranks[right] = self._never
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    key = ids[left] << 32 | ids[next_pos[left]]
                    ranks[left] = self._rank_by_key.get(key, self._never)
                    if ranks[left] < self._never:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([token for token in ids if token is not None], "<i4").tobytes()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.find((left << 32 | right).ravel())
        return self._rank_of_pair[pair_idx].reshape(left.shape)


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a `.tiktoken` or `.json` tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    path = Path(folder) / name
    return (
        Tokenizer.from_json_file if path.suffix == ".json" else Tokenizer.from_rank_file
    )(path)


def encode(docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text") -> DataFrame:
    """Tokenize each text, adding its token `ids` and their starting UTF-8 byte `offsets`.

    Rows are encoded independently without a shuffle, so document ids, duplicates and other columns
    have no effect. Null or empty text yields no tokens, and long text is never truncated. Existing
    `ids` and `offsets` columns are replaced.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer_bc.value.encode(Ragged.of_bytes(texts))
        return {
            "ids": ids.to_lists(),
            "offsets": tokenizer_bc.value.byte_offsets(ids).to_lists(),
        }

    return with_computed(
        docs, utf8(text), encode_batch, {"ids": "array<int>", "offsets": "array<int>"}
    )


def decode(rows: DataFrame, tokenizer: Tokenizer, *, ids: str = "ids") -> DataFrame:
    """Decode each row's token ids into a binary `decoded` column, replacing any existing one.

    The output is binary because a slice of the ids may end in the middle of a character. Null
    arrays and null ids decode to empty bytes, and out-of-vocabulary ids raise an error.
    """
    tokens_bc = rows.sparkSession.sparkContext.broadcast(tokenizer.tokens)

    def decode_batch(lists: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": _concat_token_bytes(tokens_bc.value, lists)}

    return with_computed(rows, col(ids), decode_batch, {"decoded": "binary"})


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Add `ids` as `encode` does and `decoded` as `decode` does, in a single Python worker."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer_bc.value.encode(Ragged.of_bytes(texts)).to_lists()
        return {
            "ids": ids,
            "decoded": _concat_token_bytes(tokenizer_bc.value.tokens, ids),
        }

    return with_computed(
        docs, utf8(text), round_trip_batch, {"ids": "array<int>", "decoded": "binary"}
    )


def slice_ids_for_byte_range(start: Column, stop: Column) -> Column:
    """Return the token ids in a row from `encode` that cover the byte range `[start, stop)`."""
    first = greatest(size(F.filter("offsets", lambda offset: offset <= start)), lit(1))
    last = size(F.filter("offsets", lambda offset: offset < stop))
    return F.slice("ids", first, greatest(last - first + 1, lit(0)))


def _concat_token_bytes(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    token_bytes = Ragged.of_bytes(tokens.take(lists.flatten()))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return Ragged(token_bytes.values, token_bytes.offsets[row_offsets]).to_binary()


def _pack_id_rows(ids: np.ndarray) -> np.ndarray:
    rows = Ragged(ids.astype("<i4").ravel(), np.arange(len(ids) + 1) * ids.shape[1])
    return rows.to_binary().to_numpy(zero_copy_only=False)


def _tokens_by_id(ids: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        tokens[token_id] = token
    return tokens


def _unicode_to_byte_map() -> dict[str, int]:
    """Map the characters of a JSON vocabulary back to bytes.

    Visible Latin-1 bytes represent themselves. The rest are assigned code points from U+0100 up.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }
