"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators for unigrams and bigrams of words and of word shapes. Shapes capture
all-caps text, symbol noise and repeated words, even for out-of-vocabulary words. Each indicator is
scaled by its naive Bayes log-count ratio, and a linear hinge-loss model is fitted to the scaled
vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import string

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
)
from hearthbook.llm.sampling import draw_sample
from hearthbook.llm.words import Words

_HASH_BITS = 20
_NUM_FEATURES = 4 << _HASH_BITS
# Byte classes for word shapes. All other bytes (lowercase and non-ASCII letters) are class 0.
_SHAPE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
_SHAPE_OF_BYTE = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_SHAPE_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
# A text has few shape features but hundreds of word n-grams, so upweight shapes to avoid overfitting to words.
_SHAPE_WEIGHT = 8
# Maps a margin of 1, where the hinge loss reaches zero, to a score of about 0.95.
_LOGIT_PER_MARGIN = 3.0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    cost: float = 1.0,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearModel:
    """Fit a quality classifier on 0/1 ``labels``. A score of 0.5 or more predicts label 1.

    Training uses at most ``max_rows`` labelled documents totalling at most ``max_bytes``; see
    :func:`draw_sample` for null and duplicate handling. With no training data, every text scores 0.5.
    ``cost`` is the SVM's C parameter, which weights the hinge loss against L2 regularisation.
    """
    labels_df = binary_labels(labels, id_column, label_column)
    sample = draw_sample(
        select_id_and_text(docs, id_column, text_column), labels_df, max_rows, max_bytes
    )
    examples = extract_feature_lists(sample.texts, word_and_shape_grams)
    is_positive = np.array(sample.labels, bool)
    ratios = log_count_ratios(examples, is_positive, _NUM_FEATURES)
    ratios[_NUM_FEATURES // 2 :] *= _SHAPE_WEIGHT
    weights, bias = dual_coordinate_descent(examples, is_positive, ratios, cost)
    features = np.flatnonzero(weights).astype(np.int32)
    logits = _LOGIT_PER_MARGIN * weights[features] * ratios[features]
    return LinearModel(
        word_and_shape_grams, _NUM_FEATURES, features, logits, _LOGIT_PER_MARGIN * bias
    )


def load_quality(spark: SparkSession, path: str) -> LinearModel:
    """Load a saved :func:`fit_quality` model from ``path``."""
    return LinearModel.load(spark, path, word_and_shape_grams)


def word_and_shape_grams(texts: pa.Array) -> Indicators:
    """Extract hashed unigram and bigram features for words and word shapes.

    A shape encodes the classes of a word's first byte and last two bytes, and whether the word
    repeats the previous one.
    """
    words = Words(texts)
    hashes = words.hashes()
    doc_indices = words.owners()
    shapes = np.zeros(len(words), np.int64)
    shapes[1:] = (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    for byte_offsets in (
        words.starts,
        np.maximum(words.starts, words.ends - 2),
        words.ends - 1,
    ):
        shapes = shapes * 8 + _SHAPE_OF_BYTE[words.data[byte_offsets]]
    shapes = shapes.view(np.uint64)
    return hash_ngram_features(
        doc_indices, [(hashes, 0), (hashes, 1), (shapes, 0), (shapes, 1)], _HASH_BITS
    )


def log_count_ratios(
    examples: list[np.ndarray],
    is_positive: np.ndarray,
    num_features: int,
    smoothing: float = 1.0,
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in positive versus negative examples."""
    counts = np.full((2, num_features), smoothing, np.float32)
    for features, label in zip(examples, is_positive):
        counts[int(label), features] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(
    examples: list[np.ndarray],
    is_positive: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 15,
) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss SVM on binary features multiplied by ``scales`` and return its weights and bias.

    Each step optimises one example's dual variable, bounded between 0 and ``cost``. Training stops
    early when no projected gradient in an epoch exceeds ``tolerance``.
    """
    weights = np.zeros(len(scales), np.float32)
    bias = 0.0
    alphas = np.zeros(len(examples))
    signs = np.where(is_positive, 1.0, -1.0)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            old_alpha = alphas[i]
            values = scales[features]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            if (old_alpha == 0 and gradient >= 0) or (
                old_alpha == cost and gradient <= 0
            ):
                continue
            max_gradient = max(max_gradient, abs(gradient))
            alphas[i] = min(
                max(old_alpha - gradient / (values @ values + 1), 0.0), cost
            )
            step = (alphas[i] - old_alpha) * signs[i]
            weights[features] += step * values
            bias += step
        if max_gradient <= tolerance:
            break
    return weights, bias
