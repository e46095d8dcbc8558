"""Language identification with a byte-level bidirectional GRU.

Text is normalized (ASCII letters lowercased, whitespace replaced by spaces) and split into consecutive
windows, which the network reads in both directions. Each byte gets a probability for each language,
plus one for foreign scripts, meaning those that no known language uses. Document probabilities are
the confidence-weighted mean over all bytes, so that numbers and addresses don't dilute a short text.
Only the text column is read, so other columns, duplicate rows and empty DataFrames pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    to_bytes_and_offsets,
    chunks,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from hearthbook.llm.frames import select_id_and_text, make_text_udf
from hearthbook.llm.gru import PAD, BiGru, train
from hearthbook.llm.model_files import load_arrays, save_arrays
from hearthbook.llm.sampling import draw_sample
from hearthbook.llm.words import LOWER_CASE

UNDETERMINED = "und"

_MODEL_KIND = "languages"
_WINDOW = 128
_TRAINING_WINDOW = 48
_TRAINING_BATCH_SIZE = 128
_FOREIGN_WINDOWS_PER_BATCH = 16
# A script is treated as foreign if it makes up roughly this fraction of the training bytes or less.
_RARE_BYTE_THRESHOLD = 1e-5
# Small enough for the arrays of one time step to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_BLOCK_BYTES = 1 << 22


def fit_languages(
    docs: DataFrame,
    label_column: str = "lang",
    units: int = 12,
    steps: int = 300,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train a classifier for the languages in ``label_column``, with ``units`` hidden units per direction.

    The training sample is limited to ``max_rows`` labelled documents and ``max_bytes`` in total. See
    :func:`draw_sample` for null and duplicate handling. Increase ``units`` and ``steps`` for dozens of languages.
    """
    labels_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(label_column).alias("label"),
    )
    sample = draw_sample(
        select_id_and_text(docs, id_column, text_column), labels_df, max_rows, max_bytes
    )
    return LanguageModel.learn(sample.texts, sample.labels, units, steps)


def load_languages(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model trained by :func:`fit_languages` from ``path``."""
    arrays = load_arrays(spark, path, _MODEL_KIND)
    return LanguageModel(
        arrays["languages"].tolist(), BiGru(*(arrays[name] for name in BiGru._fields))
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained ``network`` whose classes are the sorted ``languages``, plus a final class for foreign scripts."""

    languages: list[str]
    network: BiGru

    @classmethod
    def learn(
        cls, texts: pa.Array, labels: list[str], units: int, steps: int
    ) -> LanguageModel:
        """Train on class-balanced random windows of ``texts`` and on synthetic foreign-script windows."""
        languages, label_ids, counts = np.unique(
            np.array(labels, str), return_inverse=True, return_counts=True
        )
        docs_by_label = np.argsort(label_ids, kind="stable")
        label_offsets = sizes_to_offsets(counts)
        data, offsets = _symbols(texts)
        rng = np.random.default_rng(0)
        byte_freqs = np.histogram(data, 256, (0, 256))[0] / len(data)

        def next_batch() -> tuple[np.ndarray, np.ndarray]:
            batch_labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
            doc_indices = docs_by_label[
                label_offsets[batch_labels] + rng.integers(counts[batch_labels])
            ]
            starts = rng.integers(offsets[doc_indices], offsets[doc_indices + 1])
            windows = _extract_windows(
                data, starts, offsets[doc_indices + 1], _TRAINING_WINDOW
            ), _generate_foreign_windows(byte_freqs, rng)
            return np.hstack(windows), np.append(
                batch_labels, np.full(_FOREIGN_WINDOWS_PER_BATCH, len(languages))
            )

        network = BiGru.random(len(languages) + 1, units, rng)
        # Zero the embeddings of bytes absent from the training data so that they carry no signal.
        network.embedding[byte_freqs == 0] = 0
        train(network, next_batch, steps if len(languages) else 0, rate=0.04)
        return cls(languages.tolist(), network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the languages and weights to ``path``, which must not already exist."""
        save_arrays(
            spark,
            path,
            _MODEL_KIND,
            languages=np.array(self.languages, str),
            **self.network._asdict(),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely language ``lang`` of the full text and its probability ``score``.

        Ties resolve to the first language in sorted order. The result is ``und`` with score 0 if the text
        is null or has no letters, or if the model has no languages. Text in a foreign script scores near 0.
        """
        return make_text_udf(self._verdicts, "lang string, score double", _BLOCK_BYTES)(
            F.make_valid_utf8(text)
        )

    def spans(self, text: Column | str) -> Column:
        """Segment each text into byte spans (``start``, ``end``, ``lang``) by most likely language.

        Spans in a foreign script are labelled ``und``. The result is empty if the text is null or
        empty, or if the model has no languages.
        """
        schema = "array<struct<start long, end long, lang string>>"
        return make_text_udf(self._runs, schema, _BLOCK_BYTES)(F.make_valid_utf8(text))

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        doc_probs = self._pooled(texts) * has_letters[:, None]
        doc_probs[:, -1] = 0
        label_ids = np.where(has_letters, doc_probs.argmax(axis=1), len(self.languages))
        return pa.StructArray.from_arrays(
            [self._names(label_ids), doc_probs.max(axis=1)], ["lang", "score"]
        )

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.languages) + 1))
        uniform_prob = 1 / sums.shape[1]
        for doc_indices, valid_mask, byte_probs in self._read(*_symbols(texts)):
            weights = (
                np.einsum("slw,slw->sw", byte_probs, byte_probs) - uniform_prob
            ).clip(min=0) * valid_mask
            np.add.at(sums, doc_indices, np.einsum("slw,sw->wl", byte_probs, weights))
        return sums / sums.sum(axis=1, keepdims=True).clip(min=np.finfo(float).tiny)

    def _names(self, label_ids: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(label_ids)

    def _runs(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = _symbols(texts)
        label_batches = [
            byte_probs.argmax(axis=1).T[valid_mask.T]
            for _, valid_mask, byte_probs in self._read(data, offsets)
        ]
        label_ids = np.concatenate([np.empty(0, np.int64), *label_batches])
        bounds = np.union1d(run_offsets(label_ids), offsets[offsets < len(label_ids)])
        doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        span_fields = [
            bounds[:-1] - offsets[doc_indices],
            bounds[1:] - offsets[doc_indices],
            self._names(label_ids[bounds[:-1]]),
        ]
        counts = np.bincount(doc_indices, minlength=len(texts))
        return list_array(
            pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"]),
            sizes_to_offsets(counts),
        )

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document indices, non-padding mask and per-byte probabilities for each batch of windows."""
        window_counts = -(-np.diff(offsets) // _WINDOW)
        doc_indices = sizes_to_segment_ids(window_counts)
        starts = offsets[doc_indices] + _WINDOW * concat_ranges(0, window_counts)
        for batch in chunks(
            len(doc_indices) if self.languages else 0, _INFERENCE_BATCH_SIZE
        ):
            windows = _extract_windows(
                data, starts[batch], offsets[doc_indices[batch] + 1], _WINDOW
            )
            yield doc_indices[batch], windows != PAD, self.network.probabilities(
                windows
            )


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts.fill_null(""))
    return np.frombuffer(data.translate(LOWER_CASE) + bytes(_WINDOW), np.uint8), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Extract ``size`` bytes from each start into a (step, batch) array, padding past the end of each text."""
    windows = np.lib.stride_tricks.sliding_window_view(data, size)[starts].T.copy()
    windows[np.arange(size)[:, None] >= ends - starts] = PAD
    return windows


def _generate_foreign_windows(
    byte_freqs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate windows of random words, each using one UTF-8 lead byte sampled by inverse frequency."""
    lead_bytes = np.arange(0xC2, 0xF5)
    weights = 1 / (_RARE_BYTE_THRESHOLD + byte_freqs[lead_bytes])
    sampled_leads = rng.choice(
        lead_bytes, _FOREIGN_WINDOWS_PER_BATCH, p=weights / weights.sum()
    )
    char_widths = 2 + (sampled_leads >= 0xE0) + (sampled_leads >= 0xF0)
    word_sizes = char_widths * rng.integers(2, 16, _FOREIGN_WINDOWS_PER_BATCH)
    positions = (np.arange(_TRAINING_WINDOW)[:, None] + rng.integers(word_sizes)) % (
        word_sizes + 1
    )
    char_bytes = np.where(
        positions % char_widths == 0,
        sampled_leads,
        rng.integers(0x80, 0xC0, positions.shape),
    )
    return np.where(positions == word_sizes, ord(" "), char_bytes).astype(np.uint8)
