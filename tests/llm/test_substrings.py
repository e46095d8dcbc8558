"""Tests for the FM-index and substring deduplication against brute-force references."""

import random

import numpy as np
import pyarrow as pa

from hearthbook.llm.fm_index import NO_DOCUMENT, FmIndex, WaveletTree
from hearthbook.llm.substrings import remove_repeats, find_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of


def compute_reference_sources(texts, window):
    """Map the (document ID, word offset) of each repeated window to the earliest document that contains it."""
    first_seen, sources = {}, {}
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - window + 1):
            if (
                source_id := first_seen.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
            ) < doc_id:
                sources[doc_id, start] = source_id
    return sources


def to_word_arrays(passages):
    return pa.array(list("".join(passages)), pa.string()), np.array(
        list(map(len, passages))
    )


def test_wavelet_tree_ranks_are_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    sequence = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, len(sequence) + 1, (1, 300))
    tree = WaveletTree(sequence)
    frequencies = np.bincount(sequence) / len(sequence)
    expected = [
        (sequence < symbol).sum() + (sequence[:end] == symbol).sum()
        for symbol, end in zip(symbols, positions[0])
    ]
    assert tree.sorted_positions(symbols, positions).tolist() == [expected]
    assert 8 * tree.bits.nbytes / len(sequence) < 1 - frequencies @ np.log2(frequencies)


def test_matching_statistics_return_longest_matches_in_earlier_documents():
    rng = random.Random(2)
    for _ in range(150):
        alphabet, depth = rng.choice(["a", "ab", "abcdefg"]), rng.randint(1, 9)
        indexed_passages = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 14)))
            for _ in range(rng.randint(1, 6))
        ]
        query_passages = indexed_passages + [
            "".join(rng.choices(4 * alphabet + "z", k=14)) for _ in range(3)
        ]
        indexed_ids, query_ids = (
            np.array([rng.randint(-2, 3) for _ in passages])
            for passages in (indexed_passages, query_passages)
        )
        expected = []
        for query_passage, query_id in zip(query_passages, query_ids):
            for start in range(len(query_passage)):
                matches = [
                    (length, indexed_id)
                    for length in range(1, min(depth, len(query_passage) - start) + 1)
                    for indexed_passage, indexed_id in zip(
                        indexed_passages, indexed_ids
                    )
                    if indexed_id < query_id
                    and query_passage[start : start + length] in indexed_passage
                ]
                expected.append(
                    min(
                        matches,
                        key=lambda match: (-match[0], match[1]),
                        default=(0, NO_DOCUMENT),
                    )
                )
        index = FmIndex(*to_word_arrays(indexed_passages), indexed_ids, depth)
        assert (
            list(
                zip(
                    *index.matching_statistics(
                        *to_word_arrays(query_passages), query_ids
                    )
                )
            )
            == expected
        )


def test_removes_fifty_word_repeats_from_later_documents_only(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    long_text = generate_text(3, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {passage} b {passage} {short_passage} c",
        f"x\n{passage.replace(' ', '\t ')}\ny {short_passage} z\n",
    ]
    texts += [
        passage.upper(),
        f" {passage} ",
        long_text,
        long_text,
        "la " * 300,
        "la " * 49,
        "la " * 70,
    ]
    docs = documents(spark, [*enumerate(texts), (9, passage.upper()), (None, passage)])
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == [*docs.columns, "n_removed"]

    rows = deduplicated_df.collect()
    expected_changes = {8: f"x\ny {short_passage} z\n", 10: "", 12: "", 15: ""}
    assert len(rows) == len(texts) + 2
    for row in rows:
        original = passage if row.doc_id is None else texts[row.doc_id]
        assert (
            row.text == expected_changes.get(row.doc_id, original)
            and row.spans == "extra"
        )
        assert (row.n_words, row.n_removed) == (
            len(words_of(original)),
            len(words_of(original)) - len(words_of(row.text)),
        )


def test_finds_all_windows_and_sources_with_skewed_anchors(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["a", "b", "c", "the common line"], k=rng.randint(0, 40)))
        for _ in range(150)
    ]
    spans = find_repeated_spans(
        documents(spark, enumerate(texts)), window=8, shard_words=600
    ).collect()
    actual = {
        (span.doc_id, start): span.source_id
        for span in spans
        for start in range(span.start, span.end - 7)
    }
    assert actual == compute_reference_sources(texts, 8)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
