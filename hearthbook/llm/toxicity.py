"""Toxicity classifier using FTRL-Proximal logistic regression (McMahan et al., 2013).

Each text is represented as a set of hashed words, stems, word bigrams and skip-grams.
Per-coordinate learning rates let the model learn a rare insult from a few examples, and the L1
penalty leaves nearly all other weights at exactly zero, which keeps the broadcast model small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthbook.llm.frames import select_id_and_text
from hearthbook.llm.linear import (
    Indicators,
    LinearModel,
    binary_labels,
    extract_feature_lists,
    hash_ngram_features,
    logistic,
)
from hearthbook.llm.sampling import draw_sample
from hearthbook.llm.words import WITHOUT_PUNCTUATION, Words

_HASH_BITS = 22
_GAPS = (0, 1, 2)
_NUM_FEATURES = (1 + len(_GAPS)) << _HASH_BITS
# Truncation is a language-agnostic stemmer that lets inflected forms share a weight.
_STEM_BYTES = 5


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.5
    l2: float = 0.01
    epochs: int = 5

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Train on shuffled examples and return the non-zero weights' indices and values, and the bias (no L1 penalty)."""
        z_accum, n_accum = np.zeros((2, num_features + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                features = np.append(examples[example_index], num_features)
                z, n = z_accum[features], n_accum[features]
                sqrt_n = np.sqrt(n)
                weights = self._weights(z, sqrt_n)
                gradient = logistic(weights.sum()) - labels[example_index]
                n += gradient * gradient
                z_accum[features] = (
                    z + gradient - (np.sqrt(n) - sqrt_n) / self.alpha * weights
                )
                n_accum[features] = n
        features = np.append(
            np.flatnonzero((z_accum[:-1] > self.l1) | (z_accum[:-1] < -self.l1)),
            num_features,
        )
        weights = self._weights(z_accum[features], np.sqrt(n_accum[features]))
        return features[:-1], weights[:-1], float(weights[-1])

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        soft_thresholded[-1] = -z[-1]
        return soft_thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    learner: Ftrl = Ftrl(),
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearModel:
    """Train a classifier on 0/1 ``labels``. The model's score is the probability of label 1.

    Training uses at most ``max_rows`` labelled documents and ``max_bytes`` in total; see
    :func:`draw_sample` for null and duplicate handling. The sample favours the minority class, so
    the bias is corrected to the class prior over all labels. With no training data, every text
    scores 0.5.
    """
    targets = binary_labels(labels, id_column, label_column)
    sample = draw_sample(
        select_id_and_text(docs, id_column, text_column), targets, max_rows, max_bytes
    )
    is_positive = np.array(sample.labels, bool)
    features, weights, bias = learner.fit(
        extract_feature_lists(sample.texts, word_and_skip_grams),
        is_positive,
        _NUM_FEATURES,
    )
    if len(sample.population) == 2:
        bias += np.log(sample.population[True] / sample.population[False]) - np.log(
            is_positive.sum() / (~is_positive).sum()
        )
    return LinearModel(word_and_skip_grams, _NUM_FEATURES, features, weights, bias)


def load_toxicity(spark: SparkSession, path: str) -> LinearModel:
    """Load a model trained by :func:`fit_toxicity` from ``path``."""
    return LinearModel.load(spark, path, word_and_skip_grams)


def word_and_skip_grams(texts: pa.Array) -> Indicators:
    """Extract hashed stem, word, bigram and skip-gram features.

    Texts are lowercased and split on whitespace and ASCII punctuation.
    """
    words = Words(texts, WITHOUT_PUNCTUATION)
    hashes = words.hashes()
    feature_groups = [(words.stems(_STEM_BYTES), 0), *((hashes, gap) for gap in _GAPS)]
    return hash_ngram_features(words.owners(), feature_groups, _HASH_BITS)
