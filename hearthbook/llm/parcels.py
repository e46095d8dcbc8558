"""Shuffle columns of counts as compressed messages.

One Spark row per n-gram would take several times the space of the text. Instead, a single row (a
message) holds all of a task's data for one shard as integer columns, and ``groupBy`` collects each
shard's messages. Keys are 63-bit hashes, range-partitioned evenly across shards. Tasks pre-aggregate
by key, so even the most frequent key takes only one entry per message.

Messages shrink as the shard count grows. Those too small to be worth compressing are sliced from a
single buffer and read back in bulk, so the per-entry cost stays bounded for any number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    run_offsets,
)
from hearthbook.llm.frames import materialize
from hearthbook.operators.joins import union_by_name
from hearthbook.session import session_settings

MESSAGE_SCHEMA = "kind string, shard long, source long, packed boolean, data binary, sums array<long>"
Columns = Sequence[np.ndarray]

_COMPRESSION_THRESHOLD = 512
_COLUMN_HEADER_DTYPE = np.dtype(
    [("length", "<u4"), ("width", "u1"), ("ascending", "?")]
)
# Messages are large and already compressed. Parquet's defaults would buffer and copy a hundred at a time.
_STORAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def compress_columns(columns: Columns) -> bytes:
    """Compress integer columns one byte plane at a time, delta-encoding those in ascending order."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    headers = []
    parts = []
    for column in columns:
        values = column.astype("<i8").view("<u8")
        if ascending := bool((values[1:] >= values[:-1]).all()):
            values[1:] = np.diff(values)
        width = -(-int(values.max(initial=0)).bit_length() // 8)
        headers.append((len(values), width, ascending))
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += stream.compress(np.ascontiguousarray(plane)), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join(
        [
            bytes([len(headers)]),
            np.array(headers, _COLUMN_HEADER_DTYPE).tobytes(),
            *parts,
            stream.flush(),
        ]
    )


def decompress_columns(data: bytes) -> list[np.ndarray]:
    """Decode the output of :func:`compress_columns` into int64 columns."""
    headers = np.frombuffer(data, _COLUMN_HEADER_DTYPE, count=data[0], offset=1)
    stream = zstandard.ZstdDecompressor().stream_reader(data[1 + headers.nbytes :])
    columns = []
    for length, width, ascending in headers.tolist():
        values = np.zeros(length, "<i8")
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:] = np.frombuffer(stream.read(length), np.uint8)
        columns.append(np.cumsum(values) if ascending else values)
    return columns


def build_message(
    kind: str, shard: int, source: int, columns: Columns, sums: Sequence[int] = ()
) -> pa.RecordBatch:
    """Build one compressed message for ``shard``. ``sums`` holds partial sums for :func:`aggregate_sums`."""
    return _rows(
        kind,
        np.array([shard]),
        source,
        True,
        pa.array([compress_columns(columns)]),
        sums,
    )


def deal(
    kind: str, shards: np.ndarray, source: int, columns: Columns
) -> pa.RecordBatch:
    """Partition the entries of ``columns`` by ``shards`` into one message per shard, preserving entry order."""
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    if should_compress := len(order) >= _COMPRESSION_THRESHOLD * (len(offsets) - 1):
        data = pa.array(
            [
                compress_columns([column[order[start:end]] for column in columns])
                for start, end in pairwise(offsets)
            ]
        )
    else:
        data = binary_array(
            np.column_stack(columns)[order].astype("<i8").ravel(),
            offsets * 8 * len(columns),
        )
    return _rows(kind, shards[order[offsets[:-1]]], source, should_compress, data)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each key, using a narrow dtype for fast sorting."""
    return (keys.view(np.uint64) // np.uint64(-(-(1 << 63) // shards))).astype(
        np.min_scalar_type(shards)
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by each column's per-key sums."""
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    return [
        keys[order[group_starts]],
        *(np.add.reduceat(column[order], group_starts) for column in columns),
    ]


def lookup_values(
    lookup_keys: np.ndarray, keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Find ``lookup_keys`` in the sorted ``keys`` and return each column's values, with 0 for missing keys."""
    if not len(keys):
        return [np.zeros(len(lookup_keys), np.int64) for _ in columns]
    indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
    present = keys[indices] == lookup_keys
    return [column[indices] * present for column in columns]


class ShardMessages:
    """The messages received by one shard."""

    def __init__(self, rows: pa.Table) -> None:
        self.shard = rows["shard"][0].as_py()
        self._rows = rows

    def joined(self, kind: str, width: int) -> list[np.ndarray]:
        """Return the ``width`` columns of all messages of the given kind, concatenated in source order."""
        return self.with_sources(kind, width)[1:]

    def with_sources(self, kind: str, width: int) -> list[np.ndarray]:
        """Return the source of each entry, followed by the columns from :meth:`joined`."""
        sources = np.asarray(self._rows["source"])
        is_compressed = np.asarray(self._rows["packed"])
        indices = np.flatnonzero(pc.equal(self._rows["kind"], kind))
        indices = indices[np.argsort(sources[indices])]
        raw_indices = indices[~is_compressed[indices]]
        data, offsets = to_bytes_and_offsets(
            self._rows["data"].take(raw_indices).combine_chunks()
        )
        entries = np.frombuffer(data, "<i8").reshape(-1, width)
        parts = [
            [
                np.repeat(sources[raw_indices], np.diff(offsets) // (8 * width)),
                *entries.T,
            ]
        ]
        for i in indices[is_compressed[indices]]:
            columns = decompress_columns(self._rows["data"][i].as_py())
            parts.append([np.broadcast_to(sources[i], len(columns[0])), *columns])
        columns = [
            np.concatenate(column_chunks) for column_chunks in zip(*parts, strict=True)
        ]
        order = (
            np.argsort(columns[0], kind="stable")
            if 0 < len(raw_indices) < len(indices)
            else slice(None)
        )
        return [column[order] for column in columns]


def materialize_messages(messages: DataFrame) -> DataFrame:
    """Materialize ``messages`` to shared storage."""
    with session_settings(messages.sparkSession, _STORAGE_SETTINGS):
        return materialize(messages)


def write_messages(messages: DataFrame, path: str) -> None:
    """Write ``messages`` as Parquet to the new directory ``path``, so they persist after the session ends."""
    with session_settings(messages.sparkSession, _STORAGE_SETTINGS):
        messages.write.parquet(path)


def filter_by_kind(messages: DataFrame, kind: str) -> DataFrame:
    """Return the messages of the given kind."""
    return messages.filter(F.col("kind") == kind)


def map_shards(
    handler: Callable[[ShardMessages], Iterable[pa.RecordBatch]], *messages: DataFrame
) -> DataFrame:
    """Group ``messages`` by shard, apply ``handler`` to each group, and return the messages it produces."""

    def process_shard(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(handler(ShardMessages(rows))))

    return (
        union_by_name(messages)
        .groupBy("shard")
        .applyInArrow(process_shard, MESSAGE_SCHEMA)
    )


def aggregate_sums(messages: DataFrame, num_sums: int) -> tuple[int, ...]:
    """Sum each of the first ``num_sums`` elements of the ``sums`` column across all messages."""
    totals = (F.coalesce(F.sum(F.get("sums", i)), F.lit(0)) for i in range(num_sums))
    return tuple(messages.agg(*totals).first())


def _rows(
    kind: str,
    shards: np.ndarray,
    source: int,
    is_compressed: bool,
    data: pa.Array,
    sums: Sequence[int] = (),
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(shards)),
            "shard": shards.astype(np.int64),
            "source": pa.repeat(int(source), len(shards)),
            "packed": pa.repeat(is_compressed, len(shards)),
            "data": data.cast(pa.binary()),
            "sums": list_array(
                np.tile(np.int64(sums), len(shards)),
                np.arange(len(shards) + 1) * len(sums),
            ),
        }
    )
