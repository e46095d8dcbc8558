"""Vectorized word splitting and hashing for a batch of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    hash_pairs,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

_SPACE = ord(" ")
_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Byte translation tables that map every separator to a space. Whitespace is U+0020 and U+0009 to U+000D.
AS_WRITTEN = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)


def concat_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[bytes, np.ndarray]:
    """Return the bytes of ``texts``, each followed by ``terminator``, and their offsets. Nulls are treated as empty."""
    suffix, empty = (pa.scalar(value, pa.large_binary()) for value in (terminator, b""))
    return to_bytes_and_offsets(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), suffix, empty
        )
    )


class Words:
    """The words in a batch of texts, indexed consecutively from 0 across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = AS_WRITTEN) -> None:
        data, self.text_starts = concat_with_terminator(texts, b" ")
        self.data = np.frombuffer(
            data.translate(translation_table) + b" " * _LANE, np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self.data != _SPACE, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        """Every word as a byte string."""
        words_and_gaps = binary_array(self.data, np.append(self._edges, len(self.data)))
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def joined(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join each range of consecutive words, given by start index and size, with single spaces."""
        word_lists = list_array(
            self.strings.take(concat_ranges(start_indices, sizes)),
            sizes_to_offsets(sizes),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def stems(self, prefix_bytes: int) -> np.ndarray:
        """Return the first ``prefix_bytes`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(
            self.starts, np.minimum(self.ends - self.starts, prefix_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading eight bytes at a time."""
        lane_counts = (self.ends - self.starts + _LANE - 1) // _LANE
        offsets = sizes_to_offsets(lane_counts)
        positions = np.repeat(
            self.starts - _LANE * offsets[:-1], lane_counts
        ) + np.arange(0, _LANE * offsets[-1], _LANE)
        remaining = np.repeat(self.ends, lane_counts) - positions
        prefix_sums = np.cumsum(
            hash_pairs(
                remaining.view(np.uint64),
                self._read(positions, np.minimum(remaining, _LANE)),
            )
        )
        return np.diff(prefix_sums[offsets[1:] - 1], prepend=np.uint64(0))

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,)
        )
        return unaligned[positions] & _LANE_MASKS[sizes]
