"""Tests for SimHash fingerprints and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from hearthbook.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import create_df


def plain_fingerprint(text):
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance=2):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    component_ids = np.arange(len(values))
    while (
        (
            min_neighbour_ids := np.where(
                adjacency, component_ids, len(component_ids)
            ).min(axis=1)
        )
        != component_ids
    ).any():
        component_ids = min_neighbour_ids
    return component_ids.tolist()


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_near_duplicate_pair_has_a_chain_within_distance_thresholds(distance):
    ring = Ring(2 * distance + 1, distance)
    bit_flips = itertools.combinations(range(64), distance)
    xor_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    chain_masks = ring.chain_masks(
        np.full(ring.segments, 2**64 - 1, np.uint64), np.arange(ring.segments)
    )
    thresholds = np.array(
        [[ring.budget(length)] for length in range(1, ring.segments + 1)]
    )
    assert (
        (np.bitwise_count(xor_masks[:, None, None] & chain_masks) <= thresholds)
        .all(axis=1)
        .any(axis=1)
        .all()
    )


def test_fingerprints_and_components_for_edge_case_and_duplicate_texts(spark):
    long_text = generate_text(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text.upper(),
        long_text + " more",
        generate_text(2, 500),
        "a b " * 70_000,
    ]
    rows = [*enumerate(texts), (8, long_text), (None, long_text)]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(range(len(texts)), fingerprints, compute_reference_components(fingerprints))
    )
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in find_near_duplicates(documents(spark, rows)).collect()
    ]
    assert sorted(actual) == sorted([*expected, expected[8]])
    assert [component for _, _, component in expected[7:12]] == [4, 8, 8, 8, 11]


def test_splitting_skewed_buckets_preserves_components(spark):
    rng = random.Random(5)
    base_fingerprint = 0x1234_5678_9ABC_DEF0
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(3, 6)))
        for _ in range(600)
    ]
    fingerprints_df = create_df(
        spark, enumerate(fingerprints), doc_id="bigint", fingerprint="bigint"
    )
    actual = (
        fingerprint_components(fingerprints_df, bucket_rows=24)
        .orderBy("doc_id")
        .collect()
    )
    expected = compute_reference_components(fingerprints)
    assert [row.component_id for row in actual] == expected
    assert 20 < len(set(expected)) < 500


def test_deduplication_preserves_columns_and_handles_empty_input(spark):
    docs = documents(
        spark, [(2, "same text here"), (1, "Same text here"), (None, "same text here")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and {
        row.doc_id for row in deduplicated_df.collect()
    } == {1, None}
    assert find_near_duplicates(documents(spark, [])).collect() == []
