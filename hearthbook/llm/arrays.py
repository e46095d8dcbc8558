"""NumPy and Arrow helpers for the ragged data that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of the part that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of every range ``start`` to ``start + size``, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that are equal in all ``columns``."""
    edge = np.zeros(len(columns[0]) + 1, bool)
    edge[[0, -1]] = True
    for column in columns:
        edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edge)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. On large integer arrays this is much faster than ``np.unique``, which hashes."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def chunks(count: int, size: int) -> Iterator[slice]:
    """Slices of at most ``size`` that cover ``count`` rows."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * _INCREMENT + right
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to the union-find forest ``roots``, in which every node points at the smallest of its set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The byte strings of ``data`` between consecutive ``offsets``, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of ``strings`` laid end to end, and their offsets."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(
        strings.buffers()[1], np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        strings.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def to_numpy_columns(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The named numeric columns, which must hold no nulls."""
    return [np.asarray(rows[name]) for name in names]
