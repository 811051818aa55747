"""Vectorised byte-pair encoding (BPE) merges over padded matrices of text pieces.

A token's id is also its merge rank. Two adjacent tokens can merge if their concatenated bytes are in the
vocabulary. The pair with the lowest merged id merges first, and the leftmost pair wins ties.
"""

import array
import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gustline.llm.batches import to_list_array, get_lengths, lengths_to_offsets

# Matrix width of each length bucket. The cost per row is quadratic in the width, so longer pieces use a heap.
WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

# Larger buckets are split across several matrices, so matrix size is bounded regardless of the input.
MAX_CELLS = 2**18

# Sentinel for row padding and for the rank of a pair that cannot merge.
NONE = np.iinfo(np.int32).max

_FREE = -1


class PairHashTable:
    """An open-addressing hash table that maps a pair of token ids to their merged id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = (3 * len(pairs) + 1).bit_length()
        self.keys = np.full(1 << self.bits, _FREE, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        keys = _pack_pair_keys(left, right)
        for key, slot, token in zip(
            keys.tolist(), self._home(keys).tolist(), merged.tolist(), strict=True
        ):
            while self.keys[slot] != _FREE:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.merged[slot] = key, token

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged id of each pair, or `NONE` if the pair cannot merge."""
        keys = _pack_pair_keys(left, right).ravel()
        slots = self._home(keys)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != _FREE))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & (len(self.keys) - 1)
            stored_keys = self.keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != _FREE)]
        return self.merged[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)


class BpeMerger:
    """Encodes text pieces as token ids using the BPE merges derived from a vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = PairHashTable(ranks)

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each byte string."""
        lengths = get_lengths(pieces)
        offsets = lengths_to_offsets(lengths)
        data = b"".join(pieces.to_numpy(zero_copy_only=False))
        unmerged = self.byte_ids[np.frombuffer(data, np.uint8)]
        # A piece never has more tokens than bytes, so its output fits within its byte range.
        merged = np.full(len(data), NONE, np.int32)
        for bucket, width in _bucket_by_length(lengths):
            positions = offsets[bucket, None] + np.arange(width)
            tokens = np.where(
                np.arange(width) < lengths[bucket, None],
                unmerged.take(positions, mode="clip"),
                NONE,
            )
            for rows, finished in _merge_rows(tokens, self.pairs):
                is_token = finished != NONE
                merged[positions[rows, : finished.shape[1]][is_token]] = finished[
                    is_token
                ]
        for piece_idx in np.flatnonzero(lengths > WIDTHS[-1]):
            token_ids = _merge_long_piece(
                data[offsets[piece_idx] : offsets[piece_idx + 1]], self.ranks
            )
            merged[offsets[piece_idx] : offsets[piece_idx] + len(token_ids)] = token_ids
        is_token = merged != NONE
        return to_list_array(merged[is_token], lengths_to_offsets(is_token)[offsets])


def _bucket_by_length(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Group pieces by length, yielding the piece indices and width of each matrix."""
    for prev_width, width in pairwise((0, *WIDTHS)):
        piece_idx = np.flatnonzero((prev_width < lengths) & (lengths <= width))
        max_rows = MAX_CELLS // width
        for start in range(0, len(piece_idx), max_rows):
            yield piece_idx[start : start + max_rows], width


def _merge_rows(
    tokens: np.ndarray, pair_table: PairHashTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge one pair per row at each step, yielding the indices and tokens of rows as they finish."""
    rows = np.arange(len(tokens))
    # Pad both ends so that every real token has two neighbours.
    tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=NONE)
    ranks = pair_table.find(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        best = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), best]
        active = merged != NONE
        if not active.all():
            yield rows[~active], tokens[~active, 1:-1]
            rows = rows[active]
            tokens = tokens[active]
            ranks = ranks[active]
            best = best[active]
            merged = merged[active]
        before_merge = np.arange(ranks.shape[1]) < best[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        tokens[row_idx, best] = merged
        ranks[row_idx, best - 1] = pair_table.find(tokens[row_idx, best - 1], merged)
        ranks[row_idx, best] = pair_table.find(merged, tokens[row_idx, best + 1])


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge one long piece in O(n log n) using a heap, in the same merge order as `_merge_rows`."""
    size = len(piece)
    # Tokens are indexed by their start offset. A token that has been merged into its predecessor has an end of 0.
    ends = array.array("i", range(1, size + 1))
    prev_starts = array.array("i", range(-1, size))
    rank_with_next = array.array("i", [NONE]) * size
    # Each entry packs (rank, start) into one integer, which sorts like the tuple but uses far less memory.
    heap: list[int] = []

    def push_candidate(start: int) -> None:
        middle = ends[start]
        rank = rank_with_next[start] = (
            ranks.get(piece[start : ends[middle]], NONE) if middle < size else NONE
        )
        if rank != NONE:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if rank_with_next[start] == rank:
            middle, stop = ends[start], ends[ends[start]]
            ends[start], ends[middle], prev_starts[stop], rank_with_next[middle] = (
                stop,
                0,
                start,
                NONE,
            )
            push_candidate(start)
            if start:
                push_candidate(prev_starts[start])
    return [ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
