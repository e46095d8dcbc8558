"""Tests for the Pitman-Yor language model: table count sampling, shard messages, and scores against direct counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm.parcels import (
    ShardMessages,
    deal,
    compress_columns,
    decompress_columns,
)
from hearthbook.llm.pitman_yor import Sampler, fit_pitman_yor
from hearthbook.llm.seating import Restaurants
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of


def tokenize(text):
    return [*words_of(text, lower=True), None]


def generate_markov_text(seed, length):
    """Generate text from a Markov chain in which each word has only two possible successors."""
    rng, word = random.Random(seed), 0
    return " ".join(
        f"W{(word := (2 * word + rng.randint(0, 1)) % 31)}" for _ in range(length)
    )


def test_column_compression_round_trips():
    columns = [
        np.array(values, np.int64)
        for values in ([], [0, 0], [3, 9, 2**63 - 1], [5, -1, -(2**63)], [1, -1])
    ]
    columns.append(np.random.default_rng(0).integers(0, 2**40, 200_000))
    assert [
        column.tolist() for column in decompress_columns(compress_columns(columns))
    ] == [column.tolist() for column in columns]


def test_compressed_and_uncompressed_messages_are_ordered_by_source():
    sent = {
        4: np.arange(6),
        1: np.arange(2000),
        3: np.arange(0),
        9: np.arange(1900),
        0: np.arange(40),
    }
    rows = pa.Table.from_batches(
        [
            deal("k", values % 2, source, [values, -values])
            for source, values in sent.items()
        ]
    )
    assert set(rows["packed"].to_pylist()) == {True, False}
    received = ShardMessages(rows.filter(np.asarray(rows["shard"]) == 1)).with_sources(
        "k", 2
    )
    assert list(zip(*received)) == [
        (source, value, -value)
        for source in sorted(sent)
        for value in sent[source][1::2]
    ]


def test_sampled_table_counts_match_sequential_gibbs_sampler():
    restaurants = Restaurants(0.6, 1)
    weight = 1.5
    rng = random.Random(1)
    assignments, frequencies = [0] * 6, Counter()
    for step in range(1, 60_001):
        sizes = Counter(assignments[: step % 6] + assignments[step % 6 + 1 :])
        assignments[step % 6] = rng.choices(
            [*sizes, step], [*(size - 0.6 for size in sizes.values()), weight]
        )[0]
        frequencies[len(set(assignments))] += 1 / 60_000
    samples = restaurants.draw_tables(
        np.full(60_000, 6), np.full(60_000, weight), np.random.default_rng(1)
    )
    assert np.bincount(samples) / 60_000 == pytest.approx(
        [frequencies[n_tables] for n_tables in range(7)], abs=0.02
    )


@pytest.mark.parametrize("discount", [0.5, 0.9])
@pytest.mark.parametrize("weight", [0.01, 3, 100, 1000, 1e5])
def test_sampled_table_counts_for_frequent_words_approximate_exact_distribution(
    discount, weight
):
    restaurants = Restaurants(discount, 1)
    table_counts = np.arange(601)
    logits = restaurants.log_stirling(600)[600] + table_counts * np.log(weight)
    pmf = np.exp(logits - np.logaddexp.reduce(logits))
    mean = pmf @ table_counts
    std = np.sqrt(pmf @ (table_counts - pmf @ table_counts) ** 2)
    samples = restaurants.draw_tables(
        np.full(5000, 600), np.full(5000, weight), np.random.default_rng(2)
    )
    assert abs(samples.mean() - mean) < 0.5 * std and samples.std() == pytest.approx(
        std, rel=0.25
    )


def test_counts_are_exact_and_model_learns_bigrams(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed, 80) for seed in range(60)),
        "one",
        generate_markov_text(99, 150_000),
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    rows = [(min(i, 66), text) for i, text in enumerate(train_texts)] + [
        (None, "left out")
    ]
    model = fit_pitman_yor(
        documents(spark, rows), Sampler(burn_in=1, samples=2), shard_bytes=150_000
    )
    assert model.shards > 2 and model.totals[:2] == (counts.total(), len(counts))

    texts = [*train_texts, generate_markov_text(1000, 200), "never seen before"]
    scored = model.score(
        documents(spark, [*enumerate(texts), (0, None), (None, "left out")])
    ).collect()
    assert sorted(row.doc_id for row in scored) == [0, *range(len(texts))]
    for row in scored:
        tokens = tokenize(texts[row.doc_id])
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-9)
            and -math.inf < row.score < 0
        )
    perplexity = {row.doc_id: row.perplexity for row in scored}
    assert 2 < perplexity[len(train_texts)] < 2.3 and perplexity[
        len(train_texts) + 1
    ] > len(counts)


def test_predictions_sum_to_one():
    restaurants = Restaurants(0.8, 3)
    parent_probs = np.array([0.5, 0.3, 0.2])
    word_stats = np.array([7, 1, 0]), np.array([3, 1, 0])
    assert restaurants.predict(word_stats, (8, 4), parent_probs).sum() == pytest.approx(
        1
    )
    assert restaurants.predict((0, 0), (0, 0), parent_probs) == pytest.approx(
        parent_probs
    )


def test_scores_match_manual_calculation_when_table_counts_are_deterministic(spark):
    # 'a b' adds one observation to each of three bigram contexts and three to the unigram parent (base probability 1/4).
    sampler = Sampler(Restaurants(0.5, 1), Restaurants(0.5, 2), burn_in=0, samples=1)
    model = fit_pitman_yor(documents(spark, [(1, "a b")]), sampler)
    p_unknown = (2 + 0.5 * 3) / 4 / 5
    p_known = 0.5 / 5 + p_unknown
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    scores = dict(
        model.score(documents(spark, [(1, "A b"), (-2, "b z")]))
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {
            1: 3 * math.log10(p_seen_bigram),
            -2: math.log10(0.75**2 * p_known * p_unknown * p_known),
        }
    )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_pitman_yor(documents(spark, []), Sampler(burn_in=0, samples=1))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0, 0, 1)]
    assert model.score(documents(spark, [])).collect() == []
