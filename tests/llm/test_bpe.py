"""Tests for the streaming BPE encoder and decoder against the tokenizers library and a naive merge implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthbook.llm import bpe
from hearthbook.llm.merges import MergeList, sufficient_lookahead
from hearthbook.llm.pieces import END_OF_TEXT
from hearthbook.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    "'s",
    "'",
    "re",
    "ll",
    "t",
    " ",
    "  ",
    "\n",
    "　",
    "\x85",
    "é",
    "1",
    "²",
    "!",
    "😀",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def random_merges(rng):
    tokens, rules = [b"\0", b"\1", b"\2"], []
    while len(rules) < 8:
        left = rng.randrange(len(tokens))
        right = rng.randrange(len(tokens))
        if tokens[left] + tokens[right] not in tokens:
            rules.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    return rules, MergeList(rules, [0, 1, 2], list(map(len, tokens)))


def apply_merges_sequentially(rules, piece):
    for left, right, merged in rules:
        piece = piece.replace(bytes([left, right]), bytes([merged]))
    return list(piece)


def test_chained_merge_rules_determine_lookahead():
    # With d+e at the highest priority and a+b at the lowest, reading e undoes c+d, which allows b+c, which undoes a+b.
    assert (
        sufficient_lookahead(
            [(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)], [1] * 5 + [2] * 4
        )
        == 4
    )
    assert (
        sufficient_lookahead(
            [(0, 1, 5), (1, 2, 6), (2, 3, 7), (3, 4, 8)], [1] * 5 + [2] * 4
        )
        == 1
    )


def test_tokens_before_lookahead_window_are_stable():
    rng = random.Random(1)
    for _ in range(100):
        rules, merges = random_merges(rng)
        pieces = [bytes(rng.choices(range(3), k=rng.randint(1, 40))) for _ in range(5)]
        expected = [apply_merges_sequentially(rules, piece) for piece in pieces]
        assert merges.merge_many(pa.array(pieces)).to_pylist() == expected
        for piece, expected_ids in zip(pieces, expected):
            assert merges.merge_one(piece).tolist() == expected_ids
            for prefix_length in range(1, len(piece)):
                prefix_ids = apply_merges_sequentially(rules, piece[:prefix_length])
                num_stable = (
                    np.cumsum(merges.sizes[prefix_ids])
                    <= prefix_length - merges.lookahead
                ).sum()
                assert prefix_ids[:num_stable] == expected_ids[:num_stable]


def test_token_ids_match_reference_tokenizer(vocabulary, library):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [
        " a".join(map(chr, range(start, start + 0xD000, 3)))
        for start in (0, 0x10000, 0x1D000, 0x2A000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 9000,
        " " * 9000 + "x",
        generate_text(1, 3000).replace(" ", ""),
    ]
    assert vocabulary.encode_all(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_streaming_encoder_handles_any_chunk_size_with_bounded_buffer(
    vocabulary, library, step
):
    text = (
        "".join(random.Random(step).choices(FRAGMENTS, k=300))
        + generate_text(step, 1000).replace(" ", "é")
        + " end "
    )
    stream = text.encode() + END_OF_TEXT
    encoder = bpe.Encoder(vocabulary)
    ids = []
    for start in range(0, len(stream), step):
        ids += encoder.feed(stream[start : start + step]).tolist()
        assert len(encoder.unstable) < encoder.window
    assert ids == [*encode_with_library(library, [text])[0], bpe.END_ID]


def test_incremental_decoding_matches_reference_tokenizer(vocabulary, library):
    rng = np.random.default_rng(3)
    decoder = bpe.Decoder(vocabulary)
    for ids in [
        *rng.integers(90, 190, (300, 8)),
        np.array([*encode_with_library(library, ["😀中é"])[0], 50256, 99999]),
    ]:
        text = (
            "".join(decoder.feed(ids[i : i + 1]) for i in range(len(ids)))
            + decoder.finish()
        )
        assert text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))


def test_columns_round_trip_edge_case_duplicate_and_long_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "one", (generate_text(4, 1000) + "\n") * 800]
    docs_df = documents(spark, [(None, text) for text in texts])
    round_trip_df = docs_df.select(
        "text", bpe.decode(bpe.encode("text", vocabulary), vocabulary).alias("back")
    )
    comparison_df = round_trip_df.select(F.coalesce("text", F.lit("")) == F.col("back"))
    assert [row[0] for row in comparison_df.collect()] == [True] * len(texts)
    assert (
        documents(spark, []).select(bpe.round_trip("text", vocabulary)).collect() == []
    )
    assert vocabulary.decode_all(
        pa.array([None, [None, 64]], pa.list_(pa.int32()))
    ).to_pylist() == ["", "a"]
