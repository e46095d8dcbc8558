"""Hashed binary n-gram features and sparse linear models for scoring text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.arrays import distinct, hash_pairs
from hearthbook.llm.frames import make_text_udf, iter_text_slices
from hearthbook.llm.model_files import load_arrays, save_arrays


class Indicators(NamedTuple):
    """Binary features in COO format: text ``rows[i]`` has feature ``features[i]``. Pairs are distinct and sorted."""

    rows: np.ndarray
    features: np.ndarray


def hash_ngram_features(
    doc_indices: np.ndarray, ngram_specs: Sequence[tuple[np.ndarray, int]], bits: int
) -> Indicators:
    """Hash each text's n-grams into binary features. ``doc_indices`` maps each token to its text.

    Each spec is a pair of token hashes and a gap: 0 for unigrams, 1 for bigrams, more for
    skip-grams. Each spec gets its own ``2 ** bits`` hash buckets, so that the many rare
    pairs cannot collide with the unigrams.
    """
    keys = []
    for spec_index, (tokens, gap) in enumerate(ngram_specs):
        stop = max(len(tokens) - gap, 0)
        features = (hash_pairs(tokens[:stop], tokens[gap:]) >> 64 - bits).view(
            np.int64
        ) + (spec_index << bits)
        keys.append(
            (doc_indices[gap:] << 32 | features)[
                doc_indices[:stop] == doc_indices[gap:]
            ]
        )
    keys = distinct(np.concatenate(keys))
    return Indicators(keys >> 32, keys & 0xFFFFFFFF)


def binary_labels(labels_df: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Select ``doc_id`` and a boolean ``label`` that is true for 1, null for null and false otherwise."""
    return labels_df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.col(label_column) == 1).alias("label"),
    )


def extract_feature_lists(
    texts: pa.Array, extract: Callable[[pa.Array], Indicators]
) -> list[np.ndarray]:
    """Return an array of feature indices for each text in a training sample."""
    feature_lists = []
    for block in iter_text_slices(texts):
        rows, features = extract(texts[block])
        feature_lists += np.split(
            features.astype(np.int32),
            np.searchsorted(rows, np.arange(1, block.stop - block.start)),
        )
    return feature_lists


def logistic(logit: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A sparse linear model over ``size`` features from ``extract``, stored as non-zero ``weights`` and a ``bias``."""

    extract: Callable[[pa.Array], Indicators]
    size: int
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to ``path``, which must not already exist."""
        arrays = {
            "size": self.size,
            "features": self.features,
            "weights": self.weights,
            "bias": self.bias,
        }
        save_arrays(spark, path, self.extract.__name__, **arrays)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, extract: Callable[[pa.Array], Indicators]
    ) -> LinearModel:
        """Load a model from ``path``. It must have been fitted with the feature extractor ``extract``."""
        arrays = load_arrays(spark, path, extract.__name__)
        return cls(
            extract,
            int(arrays["size"]),
            arrays["features"],
            arrays["weights"],
            float(arrays["bias"]),
        )

    def score(self, text: Column | str) -> Column:
        """Score each full text as the sigmoid of the bias plus its feature weights.

        Null or empty texts are scored by the bias alone. Only the text column is read, so other
        columns, duplicate rows and empty DataFrames pass through unchanged. Feature hashing limits
        the broadcast to ``size`` weights, regardless of the training data.
        """
        extract = self.extract
        size = self.size
        bias = self.bias
        broadcast_weights = SparkContext.getOrCreate().broadcast(
            (self.features, self.weights)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(size, np.float32)
            logits = np.full(len(texts), bias, np.float64)
            np.put(dense_weights, *broadcast_weights.value)
            for block in iter_text_slices(texts):
                rows, features = extract(texts[block])
                logits[block] += np.bincount(
                    rows, dense_weights[features], block.stop - block.start
                )
            return pa.array(logistic(logits))

        return make_text_udf(score_batch, "double", block_bytes=1 << 26)(text)
