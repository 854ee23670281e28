"""Byte-level BPE driven by a merge rank table, vectorized with NumPy across all pieces in a batch.

Pieces of similar length are bucketed into the rows of a padded matrix. At each step, every row merges its leftmost
lowest-rank pair and shifts the remaining tokens left. Rows with no merges left are removed from the matrix.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from diurnal.llm.batches import Columns, map_text_features, map_batches
from diurnal.llm.chunks import SPLIT_PATTERN, encode_by_chunks, pack_ids
from diurnal.llm.ragged import (
    flat_bytes,
    join_lists,
    list_offsets,
    lengths_to_offsets,
    expand_ranges,
    to_binaries,
    to_lists,
)
from diurnal.llm.words import positions_in

# Maximum piece length in bytes for each matrix. The cost per row is quadratic in the width, so the rare pieces
# that exceed the largest width use a heap instead, with the same merge order.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel rank for a pair that cannot be merged. Also used to pad matrix rows.
NO_MERGE_RANK = np.iinfo(np.int32).max

FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Linear-probing hash table that maps a pair of token ids to the rank (also the id) of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        self._bits = len(merges).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, dtype=np.int64)
        self._ranks = np.full(1 << self._bits, NO_MERGE_RANK, dtype=np.int32)
        keys = left << 32 | right
        for key, slot, rank in zip(
            keys.tolist(), self._home(keys).tolist(), merged.tolist(), strict=True
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `NO_MERGE_RANK` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * FIBONACCI_HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


class BytePairEncoding:
    """Byte-level BPE vocabulary in which a token's rank is both its id and its merge order. Has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "ranks must count from 0 without gaps and include all 256 single bytes"
            )
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], dtype=np.int32
        )
        self._pairs = PairTable(ranks)

    @classmethod
    def from_file(cls, path: str) -> "BytePairEncoding":
        """Load a local `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each match of `SPLIT_PATTERN` is encoded independently."""
        return encode_by_chunks(texts, self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Nulls decode to empty bytes; an out-of-vocabulary id raises an error."""
        data, token_offsets = flat_bytes(
            self._tokens.take(ids.flatten()).fill_null(b"")
        )
        return to_binaries(data, token_offsets[list_offsets(ids)])

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pieces = pa.array(
            [pretokenize(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)],
            pa.list_(pa.binary()),
        )
        distinct = pieces.flatten().dictionary_encode()
        return join_lists(
            self._encode_pieces(distinct.dictionary).take(distinct.indices),
            list_offsets(pieces),
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = flat_bytes(pieces)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        # A piece already in the vocabulary is emitted as one token, even if the merges would not produce it.
        token_ids = positions_in(pieces, self._tokens)
        buckets = np.where(token_ids >= 0, -1, np.searchsorted(MATRIX_WIDTHS, lengths))

        matched_ids = token_ids[token_ids >= 0]
        encoded = [to_lists(matched_ids, np.arange(len(matched_ids) + 1))]
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width + 1), NO_MERGE_RANK, dtype=np.int32)
            matrix[np.arange(width + 1) < lengths[rows, None]] = byte_ids[
                expand_ranges(offsets[rows], lengths[rows])
            ]
            encoded.append(self._merge_matrix(matrix))
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            merged = self._merge_by_heap(byte_ids[offsets[row] : offsets[row + 1]])
            encoded.append(to_lists(merged, np.array([0, len(merged)])))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _merge_matrix(self, tokens: np.ndarray) -> pa.ListArray:
        """Apply all merges to every row. The last column is padding and acts as a sentinel for both ends of a row."""
        result = np.full_like(tokens, NO_MERGE_RANK)
        row_ids = np.arange(len(tokens))
        ranks = self._pairs.rank(tokens, np.roll(tokens, -1, axis=1))
        while len(row_ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged != NO_MERGE_RANK
            if not can_merge.all():
                result[row_ids[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
                row_ids, tokens, ranks, merge_pos, merged = (
                    arr[can_merge]
                    for arr in (row_ids, tokens, ranks, merge_pos, merged)
                )
            shift_mask = np.arange(tokens.shape[1] - 1) > merge_pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(merge_pos))
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.rank(
                tokens[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.rank(
                merged, tokens[rows, merge_pos + 1]
            )
        is_token = result != NO_MERGE_RANK
        return to_lists(result[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def _merge_by_heap(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply all merges to one long piece in O(n log n), using a heap and a doubly linked list."""
        rank_cache: dict[tuple[int, int], int] = {}
        tokens = [NO_MERGE_RANK, *byte_ids.tolist(), NO_MERGE_RANK]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int:
            pair = tokens[pos], tokens[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = self._pairs.rank(
                    np.array(pair[:1]), np.array(pair[1:])
                ).item()
            return rank_cache[pair]

        heap = sorted((get_pair_rank(pos), pos) for pos in range(1, len(tokens) - 1))
        while heap and heap[0][0] != NO_MERGE_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = rank, NO_MERGE_RANK
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        return np.array(
            [token for token in tokens if token != NO_MERGE_RANK], dtype=np.int32
        )


def encode_documents(docs: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Tokenize each document and return `doc_id, ids`, without a shuffle.

    Null or empty text produces an empty `ids` array, and long texts are never truncated. Rows with a null `doc_id`
    and duplicate rows are preserved, empty input returns an empty result, and extra columns are ignored.
    """
    return map_text_features(
        docs, lambda texts: {"ids": encoding.encode(texts)}, "ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Decode `doc_id, ids` rows to `doc_id, decoded`. The output is binary because `ids` may end mid-character."""
    return map_batches(
        encoded_df.select(col("doc_id").cast("bigint"), "ids"),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "decoded": encoding.decode(batch["ids"]),
        },
        "doc_id bigint, decoded binary",
        row_bytes=lambda batch: 4 * np.diff(list_offsets(batch["ids"])),
    )


def encode_and_decode(
    docs: DataFrame, encoding: BytePairEncoding, packed: bool = False
) -> DataFrame:
    """Return `doc_id, ids, decoded` in one pass, for verifying a lossless round trip.

    `ids` is an array, or a binary of little-endian uint32 values if `packed`. Edge cases match `encode_documents`.
    """

    def round_trip(texts: pa.Array) -> Columns:
        ids = encoding.encode(texts)
        return {
            "ids": pack_ids(ids) if packed else ids,
            "decoded": encoding.decode(ids),
        }

    return map_text_features(
        docs, round_trip, f"ids {'binary' if packed else 'array<int>'}, decoded binary"
    )
