"""A compressed word-level FM-index for computing matching statistics against earlier documents.

The index does not store the text. Its Burrows-Wheeler transform is stored in a frequency-balanced
wavelet tree, whose size in bits is close to the entropy of the words. Matching statistics follow
Ohlebusch, Gog and Kügel (2010): extend a match to the left by backward search and, on a mismatch,
shorten it from the right by moving to the parent longest-common-prefix (LCP) interval.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.llm.arrays import sizes_to_offsets

NO_DOCUMENT = np.iinfo(np.int64).max


class WaveletTree:
    """A wavelet tree for rank queries. The sequence must contain every symbol from 0 to its maximum.

    Each node splits its symbol range in half by occurrence count, so frequent symbols have short paths.
    The node bit vectors are concatenated, and ``_shifts`` maps a bit rank in a node to a position
    in its child or, at a leaf, to a position in the sorted sequence.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        cum_counts = sizes_to_offsets(np.bincount(sequence, minlength=2))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, splits, children, shifts = [], [], [], []
        num_nodes = num_bits = num_ones = 0
        while len(low):
            split = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            ).clip(low + 1, high - 1)
            sizes = cum_counts[high] - cum_counts[low]
            goes_right = sequence >= np.repeat(split, sizes)
            starts = num_bits + sizes_to_offsets(sizes)
            ones_before = num_ones + sizes_to_offsets(
                cum_counts[high] - cum_counts[split]
            )
            num_nodes = num_nodes + len(low)
            num_bits = starts[-1]
            num_ones = ones_before[-1]

            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            sizes = cum_counts[high] - cum_counts[low]
            child_starts = np.where(
                is_internal,
                num_bits + sizes_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            base_ranks = np.concatenate([(starts - ones_before)[:-1], ones_before[:-1]])
            bits.append(goes_right)
            splits.append(split)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            shifts.append((child_starts - base_ranks).reshape(2, -1).T.ravel())
            sequence = np.concatenate([sequence[~goes_right], sequence[goes_right]])[
                np.repeat(is_internal, sizes)
            ]
            low, high = low[is_internal], high[is_internal]
        self._splits, self._children, self._shifts = map(
            np.concatenate, (splits, children, shifts)
        )
        padding = np.zeros(64 - num_bits % 64, bool)
        self.bits = np.packbits(
            np.concatenate([*bits, padding]), bitorder="little"
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self.bits))

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the LF mapping (count of smaller symbols plus rank) for each symbol's column of ``positions``."""
        result = np.empty_like(positions)
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(queries):
            blocks = positions >> 6
            prefix_masks = ~(-1 << (positions & 63))
            ones = self._ones_before[blocks] + np.bitwise_count(
                self.bits[blocks] & prefix_masks.view(np.uint64)
            )
            goes_right = symbols >= self._splits[nodes]
            branches = 2 * nodes + goes_right
            positions = (
                np.where(goes_right, ones, positions - ones) + self._shifts[branches]
            )
            nodes = self._children[branches]
            if len(finished := np.flatnonzero(nodes < 0)):
                result[:, queries[finished]] = positions.take(finished, axis=1)
                active = np.flatnonzero(nodes >= 0)
                queries = queries[active]
                nodes = nodes[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return result


class FmIndex:
    """An FM-index over document passages that finds matches of up to ``depth`` words.

    ``words`` holds the concatenated words of all passages and ``sizes`` the word count of each passage.
    """

    def __init__(
        self, words: pa.Array, sizes: np.ndarray, doc_ids: np.ndarray, depth: int
    ) -> None:
        encoded = words.dictionary_encode()
        self.depth = depth
        self._vocabulary = encoded.dictionary
        # Terminate each passage with symbol 0 so that matches cannot cross passage boundaries.
        text = np.insert(np.asarray(encoded.indices) + 1, np.cumsum(sizes), 0)
        rotations, self._common = _sort_rotations(text, depth)
        self.transform = WaveletTree(text[rotations - 1])
        self._earliest = _RangeMinimum(np.repeat(doc_ids, sizes + 1)[rotations])
        self._enclosing = np.stack(
            [_nearest_smaller(self._common, direction) for direction in (-1, 1)]
        )

    def matching_statistics(
        self, words: pa.Array, sizes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics by backward search, vectorized across passages.

        For each word, return the length (at most ``depth``) of the longest match starting there that
        occurs in an indexed document earlier than the passage's own, and the earliest such document.
        """
        symbols = np.asarray(pc.index_in(words, self._vocabulary).fill_null(-1)) + 1
        lengths = np.zeros(len(words), np.int64)
        source_ids = np.full(len(words), NO_DOCUMENT)
        offsets = sizes_to_offsets(sizes)
        root_interval = np.array([[0], [len(self._common) - 1]])
        positions = offsets[1:] - 1
        match_lengths = np.zeros(len(sizes), np.int64)
        intervals = np.repeat(root_interval, len(sizes), axis=1)
        while len(active := np.flatnonzero(positions >= offsets[:-1])):
            next_symbols = symbols[positions[active]]
            new_intervals = self.transform.sorted_positions(
                next_symbols, intervals[:, active]
            )
            new_lengths = np.minimum(match_lengths[active] + 1, self.depth)
            found = (next_symbols > 0) & (new_intervals[0] < new_intervals[1])
            earliest_ids = np.full(len(active), NO_DOCUMENT)
            earliest_ids[found] = self._earliest.between(*new_intervals[:, found])
            found = earliest_ids < doc_ids[active]

            extended = active[found]
            intervals[:, extended], match_lengths[extended] = (
                new_intervals[:, found],
                new_lengths[found],
            )
            lengths[positions[extended]], source_ids[positions[extended]] = (
                new_lengths[found],
                earliest_ids[found],
            )
            retry = ~found & (match_lengths[active] > 0)
            positions[active[~retry]] -= 1

            # Drop the last word of matches at maximum depth. Shorten failed matches until their interval widens.
            at_max_depth = extended[match_lengths[extended] == self.depth]
            match_lengths[at_max_depth] -= 1
            parent_lcp, parents = self._parents(intervals[:, at_max_depth])
            intervals[:, at_max_depth] = np.where(
                parent_lcp == self.depth - 1, parents, intervals[:, at_max_depth]
            )
            match_lengths[active[retry]], intervals[:, active[retry]] = self._parents(
                intervals[:, active[retry]]
            )
        return lengths, source_ids

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix lengths and bounds of the parent LCP intervals."""
        boundary = np.where(
            self._common[intervals[0]] >= self._common[intervals[1]], *intervals
        )
        return self._common[boundary], self._enclosing[:, boundary]


class _RangeMinimum:
    """A segment tree for range minimum queries, traversed bottom-up so that narrow ranges take few steps."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        minima = np.full(len(low), NO_DOCUMENT)
        queries = np.arange(len(low))
        for values in self._levels:
            minima[queries] = np.minimum(
                minima[queries], np.minimum(values[low], values[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
            if not len(active := np.flatnonzero(low < high)):
                break
            queries = queries[active]
            low = low[active]
            high = high[active]
        return minima


def _sort_rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by prefix doubling, stopping once the prefix is longer than the search limit ``depth``.

    Return the sort order and the LCP of each rotation with its predecessor, capped at ``depth``, plus a trailing 0.
    """
    ranks = [text.astype(np.int32)]
    while (prefix_length := 1 << len(ranks) - 1) <= depth:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -prefix_length)
        order = np.argsort(keys)
        keys = keys[order]
        ranks.append(np.empty_like(ranks[0]))
        ranks[-1][order] = sizes_to_offsets(keys[1:] != keys[:-1])
    lcp = np.zeros(len(text) - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (
            rank.take(order[:-1] + lcp, mode="wrap")
            == rank.take(order[1:] + lcp, mode="wrap")
        ) << power
    return order, np.pad(np.minimum(lcp, depth), 1).astype(np.min_scalar_type(depth))


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in ``direction``.

    ``values`` must start and end with zero. Zeros map to the array boundary in that direction.
    """
    nearest = np.where(
        values > 0,
        np.arange(len(values)) + direction,
        0 if direction < 0 else len(values) - 1,
    )
    active = np.flatnonzero(values)
    while len(active := active[values[nearest[active]] >= values[active]]):
        nearest[active] = nearest[nearest[active]]
    return nearest.astype(np.int32)
