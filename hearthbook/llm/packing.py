"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each input partition is packed online by the task that reads it, so texts are tokenised once and no
shuffle is needed. Token ids are stored as little-endian uint32, the format that trainers load.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import chunks
from hearthbook.llm.frames import select_id_and_text, iter_text_blocks
from hearthbook.llm.word_ids import WordTokenizer
from hearthbook.llm.words import Words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_METADATA_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
# A sequence id holds the partition id in its high bits and a per-partition counter in this many low bits.
_SEQUENCE_BITS = 33
_BLOCKS_PER_BATCH = 64


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, span: slice) -> Piece:
        """Slice the piece to ``span``, copying the ids so a buffered piece doesn't keep the source array in memory."""
        return self._replace(start=self.start + span.start, ids=self.ids[span].copy())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 2048,
    top_up: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Documents
    longer than ``capacity`` are split into full sequences and a remainder. With ``top_up``, partially
    filled windows are filled by splitting up the emptiest ones; otherwise they are emitted unchanged.

    The tokenizer must discard whitespace, as those with end-of-word markers do. Rows with a null id are
    dropped, rows are not deduplicated, and other columns are ignored. Empty input gives an empty result.
    """
    tokenizer = WordTokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenise_documents(batches, tokenizer, end_id)
        windows = SumOfSquaresPacker(capacity, top_up).windows(documents)
        windows_with_ids = enumerate(
            windows, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        return map(_windows_to_record_batch, batched(windows_with_ids, 512))

    # Sort within partitions so that a retried task produces the same sequences.
    sorted_docs = select_id_and_text(docs, id_column, text_column).sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_docs = sorted_docs.withColumn("text", F.make_valid_utf8("text"))
    return sorted_docs.mapInArrow(
        pack_partition,
        ", ".join(f"{name} long" for name in _PIECE_METADATA_COLUMNS) + ", ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens`` and ``ids``.

    The ids are padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    piece_tokens = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(piece_tokens, F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("ids")
    )
    padded = F.rpad(
        "ids",
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


class SumOfSquaresPacker:
    """An online bin packer that keeps the number of open windows small and balanced across fill levels.

    ``counts[level]`` is the number of open (partially filled) windows holding ``level`` tokens. All open
    windows are flushed once there are ``max_open`` of them, which bounds memory use on any input.
    """

    def __init__(
        self, capacity: int, top_up: bool = True, max_open: int = 8192
    ) -> None:
        self.capacity = capacity
        self.top_up = top_up
        self.max_open = max_open
        self.counts = np.zeros(capacity + 1, np.int32)
        self._open: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def windows(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack ``documents`` in input order, and yield each window as it is closed."""
        for document in documents:
            for span in chunks(len(document.ids), self.capacity):
                yield from self._place(document.part(span))
            if self.counts.sum() >= self.max_open:
                yield from self._close_all()
        yield from self._close_all()

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimises the sum of squared counts.

        Level 0 means a new window. Ties go to the fullest window.
        """
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - size + 1] > 0)[::-1], 0
        )
        old_level_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        new_level_delta = np.where(
            levels + size < self.capacity, 1 + 2 * self.counts[levels + size], 0
        )
        return int(levels[np.argmin(old_level_delta + new_level_delta)])

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._open[level].append(window)
            self.counts[level] += 1

    def _close_all(self) -> Iterator[list[Piece]]:
        pending = deque(window for windows in self._open for window in windows)
        self._open = [[] for _ in range(self.capacity)]
        self.counts[:] = 0
        while pending:
            fullest = pending.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in fullest)
            while self.top_up and free_space and pending:
                emptiest = pending[0]
                piece = emptiest.pop()
                if len(piece.ids) > free_space:
                    emptiest.append(piece.part(slice(free_space, None)))
                    piece = piece.part(slice(0, free_space))
                elif not emptiest:
                    pending.popleft()
                fullest.append(piece)
                free_space -= len(piece.ids)
            yield fullest


def _tokenise_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer, end_id: int
) -> Iterator[Piece]:
    """Yield one piece per document, tokenising only the distinct words (about 10%) in each batch of blocks."""
    encoded_blocks = (
        (block["doc_id"].to_pylist(), *_dictionary_encode_words(block["text"]))
        for block in iter_text_blocks(batches)
    )
    for blocks in batched(encoded_blocks, _BLOCKS_PER_BATCH):
        doc_ids, word_offsets, words = zip(*blocks)
        words = pa.chunked_array(words).unify_dictionaries().chunks
        dictionary_tokens = tokenizer.ids_of(words[0].dictionary)
        for block_doc_ids, offsets, encoded_words in zip(doc_ids, word_offsets, words):
            word_tokens = dictionary_tokens.take(encoded_words.indices)
            doc_bounds = np.asarray(word_tokens.offsets)[offsets[1:-1]]
            for doc_id, ids in zip(
                block_doc_ids,
                np.split(np.asarray(word_tokens.values, _TOKEN_ID_DTYPE), doc_bounds),
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(ids) + 1,
                    np.append(ids, _TOKEN_ID_DTYPE.type(end_id)),
                )


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    words = Words(texts)
    return words.offsets, words.strings.dictionary_encode()


def _windows_to_record_batch(
    windows: Iterable[tuple[int, list[Piece]]],
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(
        list(map(pa.array, zip(*rows))), [*_PIECE_METADATA_COLUMNS, "ids"]
    )
