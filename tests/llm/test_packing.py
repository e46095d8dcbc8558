"""Tests for sum-of-squares bin packing: the placement heuristic, and that every token is packed exactly once."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthbook.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    assemble_sequences,
)
from hearthbook.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from hearthbook.llm.word_ids import WordTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def get_packed_lengths(packer, sizes):
    pieces = (
        Piece(doc_id, 0, size, np.zeros(size, "<u4"))
        for doc_id, size in enumerate(sizes)
    )
    return [[len(piece.ids) for piece in window] for window in packer.windows(pieces)]


def test_word_tokenizer_matches_reference_tokenizer():
    rng = random.Random(0)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    fragments = [
        *map(chr, range(0x21, 0x3C0)),
        *["'s", "'LL", "the", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"] * 40,
    ]
    words = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(20_000)),
        "ab" * 500,
    ]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        words, add_special_tokens=False
    )
    assert WordTokenizer(path).ids_of(pa.array(words)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_best_level_minimises_sum_of_squares():
    rng = np.random.default_rng(1)
    packer = SumOfSquaresPacker(12)

    def compute_placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum(), -level

    for size in rng.integers(1, 13, 500):
        packer.counts[1:-1] = rng.integers(0, 4, 11)
        feasible_levels = [
            level for level in range(13 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            feasible_levels, key=lambda level: compute_placement_cost(level, size)
        )


def test_documents_are_split_only_when_top_up_is_enabled():
    sizes = np.random.default_rng(2).integers(1, 60, 3000)
    without_top_up = get_packed_lengths(SumOfSquaresPacker(100, top_up=False), sizes)
    with_top_up = get_packed_lengths(SumOfSquaresPacker(100), sizes)
    assert sorted(size for window in without_top_up for size in window) == sorted(sizes)
    assert sum(sizes) / (100 * len(without_top_up)) > 0.98
    assert len(with_top_up) == -(-sum(sizes) // 100) and sum(
        map(len, with_top_up)
    ) < 1.02 * len(sizes)


def test_open_windows_are_bounded_by_max_open():
    packer = SumOfSquaresPacker(100, max_open=10)
    for _ in packer.windows(
        Piece(doc_id, 0, 60, np.zeros(60)) for doc_id in range(100)
    ):
        assert packer.counts.sum() <= 10
    assert set(map(sum, get_packed_lengths(packer, [60] * 100))) == {100}


def test_every_token_is_packed_exactly_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>é ́ΟΔΟΣ İ",
        generate_text(0, 120_000),
    ]
    texts += [generate_text(seed, seed) for seed in range(200)]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces = pack_documents(
        documents(spark, [*enumerate(texts), (None, "no id")]),
        path,
        end_id=1,
        capacity=128,
    )
    rows = pieces.collect()

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (
            row.start == len(by_document[row.doc_id])
            and 4 * row.length == len(row.ids) > 0
        )
        by_document[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(
            by_sequence[row.sequence_id]
        ) and row.doc_tokens == len(by_document[row.doc_id])
        by_sequence[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert by_document == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    assert sum(len(ids) != 128 for ids in by_sequence.values()) <= 3

    for row in assemble_sequences(pieces, pad_id=7, capacity=128).collect():
        ids = by_sequence.pop(row.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else 128 - len(ids)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [7] * padding
    assert not by_sequence


def test_duplicate_rows_empty_input_and_unsupported_tokenizer(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    sequences = assemble_sequences(
        pack_documents(
            documents(spark, [(1, None), (1, None)]).coalesce(1), path, end_id=1
        ),
        pad_id=0,
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences.collect()] == [
        [1, 1]
    ]
    assert pack_documents(documents(spark, []), path, end_id=1).collect() == []
    with pytest.raises(ValueError, match="each word by itself"):
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1
        )
