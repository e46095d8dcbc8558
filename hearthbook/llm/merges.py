"""Apply byte-pair encoding (BPE) merge rules and compute the lookahead they require."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from hearthbook.llm.arrays import to_bytes_and_offsets, list_array, sizes_to_offsets

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]


def parse_merge_rules(model: dict) -> list[tuple[int, int, int]]:
    """Parse the merges in a tokenizer file's ``model`` section into (left, right, merged) token ids."""
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]


def sufficient_lookahead(
    rules: Sequence[tuple[int, int, int]], sizes: Sequence[int]
) -> int:
    """Return the number of bytes past a token's end after which further input cannot change the token.

    ``rules`` holds (left, right, merged) token ids in priority order, and ``sizes`` the token lengths.
    Later input affects earlier tokens through a chain of merges of decreasing priority (Berglund and
    van der Merwe, 2023). Each merge consumes the last unaffected token, which requires its right part
    to start with the token the previous merge consumed. The result is the most bytes any chain consumes.
    """
    prefixes = {token: (token,) for token, size in enumerate(sizes) if size == 1}
    chain_bytes = [0] * len(sizes)
    for left, right, merged in rules:
        if left not in prefixes or right not in prefixes or merged in prefixes:
            raise ValueError(
                "every token must be made by one merge, from parts that better merges made"
            )
        chain_bytes[left] = max(
            chain_bytes[left],
            sizes[left] + max(chain_bytes[token] for token in prefixes[right]),
        )
        prefixes[merged] = (*prefixes[left], merged)
    return max(chain_bytes)


class MergeList:
    """Tokenizes pieces of text by repeatedly merging the highest-priority adjacent pair, leftmost first.

    Bytes are first mapped to ``byte_ids``. If ``last_byte_ids`` is given, it is used for each piece's last byte.
    """

    def __init__(
        self,
        rules: Sequence[tuple[int, int, int]],
        byte_ids: Sequence[int],
        sizes: Sequence[int],
        last_byte_ids: Sequence[int] | None = None,
    ) -> None:
        self.lookahead = sufficient_lookahead(rules, sizes)
        self.sizes = np.array(sizes)
        self._byte_ids, self._last_byte_ids = np.array(
            [byte_ids, last_byte_ids or byte_ids], np.int32
        )
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair_keys(left, right))
        self._no_rule = len(rules)

    def merge_one(self, piece: bytes) -> np.ndarray:
        """Tokenize a single piece in O(n log n) time."""
        symbols = self._symbols(piece, slice(-1, None))
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), self._no_rule]
        tokens, end = symbols.tolist(), len(piece)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(zip(ranks, range(end)))
        while heap and heap[0][0] != self._no_rule:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), None
            ranks[pos] = ranks[right] = self._no_rule
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    key = tokens[left] * len(self.sizes) + tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(key)
                        if key in self._pairs
                        else self._no_rule
                    )
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([token for token in tokens if token is not None], np.int32)

    def merge_many(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize a batch of short pieces.

        Pieces with the same symbol count form the rows of a matrix, starting with the longest. Each
        step merges one pair per row, then appends the pieces whose length matches the reduced width.
        """
        data, offsets = to_bytes_and_offsets(pieces)
        symbols = self._symbols(data, offsets[1:] - 1)
        sizes = np.diff(offsets)
        result = np.full(len(symbols), -1, np.int32)
        max_width = int(sizes.max(initial=0))
        starts = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = offsets[:-1][sizes == width]
            new_tokens = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, self._no_rule, np.int32)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            starts = np.concatenate([starts, new_starts])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])
            positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(positions)), positions] != self._no_rule
            result[starts[~can_merge, None] + np.arange(width)] = tokens[~can_merge]
            starts = starts[can_merge]
            tokens, ranks = self._merge_at(
                tokens[can_merge], ranks[can_merge], positions[can_merge]
            )
        return list_array(result[result >= 0], sizes_to_offsets(result >= 0)[offsets])

    def _symbols(self, data: bytes, last_positions: np.ndarray | slice) -> np.ndarray:
        values = np.frombuffer(data, np.uint8)
        symbols = self._byte_ids[values]
        symbols[last_positions] = self._last_byte_ids[values[last_positions]]
        return symbols

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_rows, width = tokens.shape
        tokens, ranks = tokens.ravel(), ranks.ravel()
        flat_indices = np.arange(num_rows) * width + positions
        tokens[flat_indices] = self._merged[ranks[flat_indices]]
        ranks[flat_indices] = self._no_rule
        with_prev = flat_indices[positions > 0]
        with_next = flat_indices[positions < width - 2]
        ranks[with_prev - 1] = self._ranks(tokens[with_prev - 1], tokens[with_prev])
        ranks[with_next] = self._ranks(tokens[with_next], tokens[with_next + 2])
        keep_mask = np.ones(num_rows * width, bool)
        keep_mask[flat_indices + 1] = False
        return tokens[keep_mask].reshape(num_rows, width - 1), ranks[keep_mask].reshape(
            num_rows, width - 1
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair_keys(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._no_rule, ranks)

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.sizes) + right
