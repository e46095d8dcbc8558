"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it and whose dishes are the distinct words among them. Each table adds a customer
to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word. Tokens are ASCII-lowercased words plus an end token after each text, which also serves
as the context of a text's first word.

Counts and seating arrangements cover the whole corpus and are hash-sharded by bigram and by word,
so no restaurant has to fit in a single task. A Gibbs sweep resamples the context-level table counts
in the bigram shards, then the parent's in the word shards. Only global totals are collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    chunks,
    to_numpy_columns,
    distinct,
    hash_pairs,
    sizes_to_segment_ids,
    run_offsets,
)
from hearthbook.llm.frames import BLOCK_BYTES, select_id_and_text, iter_text_blocks
from hearthbook.llm.model_files import load_arrays, save_arrays
from hearthbook.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardMessages,
    map_shards,
    deal,
    aggregate_sums,
    filter_by_kind,
    build_message,
    assign_shards,
    materialize_messages,
    sum_by_key,
    decompress_columns,
    lookup_values,
    write_messages,
)
from hearthbook.llm.seating import Restaurants
from hearthbook.llm.words import LOWER_CASE, Words
from hearthbook.operators.joins import union_by_name
from hearthbook.sources.storage import ScratchFolder

_MODEL_KIND = "pitman_yor"
_END_TOKEN = 0
_TOKENS_PER_BATCH = 1 << 15
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler settings: priors for both levels and the numbers of burn-in and sampling sweeps."""

    contexts: Restaurants = Restaurants(discount=0.9, concentration=10.0)
    parent: Restaurants = Restaurants(discount=0.7, concentration=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0


class Totals(NamedTuple):
    """Training token count, vocabulary size, and the parent's (customers, tables) counts for each sample."""

    tokens: int
    vocabulary: int
    parents: list[tuple[int, int]]


def fit_pitman_yor(
    docs: DataFrame,
    sampler: Sampler = Sampler(),
    shard_bytes: int = 6 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PitmanYorModel:
    """Fit the model on all rows with a non-null id, using one shard per ``shard_bytes`` of text.

    Each task needs about 20 times ``shard_bytes`` of memory; larger shards compress better.
    Null texts are treated as empty and duplicate rows are counted each time. A model fitted on
    empty input assigns probability 1 to every token.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    shards = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    scratch = ScratchFolder.of(docs.sparkSession)
    with scratch.in_use():
        partial_counts = _map_document_batches(
            texts, shard_bytes, partial(_count_pairs, shards=shards)
        )
        counts = materialize_messages(
            map_shards(partial(_merge_pairs, shards=shards), partial_counts)
        )
        vocabulary = materialize_messages(
            map_shards(_merge_words, filter_by_kind(counts, "word counts"))
        )
        totals = Totals(*aggregate_sums(vocabulary, 2), parents=[])

        repeated_pairs, weights, parent_totals = (
            filter_by_kind(counts, "dishes"),
            [],
            (totals.vocabulary, totals.vocabulary),
        )
        sampled_weights, sampled_seatings = [], []
        for sweep_index in range(1 + sampler.burn_in + sampler.samples):
            sweep = _GibbsSweep(
                sampler, sweep_index, shards, totals.vocabulary, *parent_totals
            )
            state = materialize_messages(
                map_shards(
                    sweep.seat_parent,
                    vocabulary,
                    map_shards(sweep.seat_contexts, repeated_pairs, *weights),
                )
            )
            parent_totals = aggregate_sums(state, 2)
            if sweep_index > sampler.burn_in:
                totals.parents.append(parent_totals)
                sampled_weights.append((sweep, *weights))
                sampled_seatings.append(filter_by_kind(state, "seating"))
            weights = [filter_by_kind(state, f"weights {sweep_index + 1}")]

    sweeps, weights = zip(*sampled_weights)
    pairs = materialize_messages(
        map_shards(
            partial(_store_pairs, sweeps=sweeps),
            filter_by_kind(counts, "pairs"),
            repeated_pairs,
            *weights,
        )
    )
    words = materialize_messages(
        map_shards(
            partial(_store_words, samples=sampler.samples),
            vocabulary,
            *sampled_seatings,
        )
    )
    scratch.remove()
    return PitmanYorModel(sampler, totals, shards, shard_bytes, words, pairs)


def load_pitman_yor(spark: SparkSession, path: str) -> PitmanYorModel:
    """Load a saved :func:`fit_pitman_yor` model. Its Parquet tables are read lazily from ``path``."""
    settings = {
        name: values.tolist()
        for name, values in load_arrays(spark, f"{path}/settings", _MODEL_KIND).items()
    }
    sampler = Sampler(
        Restaurants(*settings["contexts"]),
        Restaurants(*settings["parent"]),
        *settings["schedule"],
    )
    totals = Totals(
        settings["tokens"],
        settings["vocabulary"],
        list(map(tuple, settings["parents"])),
    )
    words, pairs = (
        spark.read.schema(MESSAGE_SCHEMA).parquet(f"{path}/{table}")
        for table in ("words", "pairs")
    )
    return PitmanYorModel(
        sampler, totals, settings["shards"], settings["shard_bytes"], words, pairs
    )


@dataclass(frozen=True, eq=False)
class PitmanYorModel:
    """A fitted model. ``words`` and ``pairs`` store the counts and sampled seatings as shard messages."""

    sampler: Sampler
    totals: Totals
    shards: int
    shard_bytes: int
    words: DataFrame
    pairs: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path``. Settings are written last so that a partial save cannot be loaded."""
        write_messages(self.words, f"{path}/words")
        write_messages(self.pairs, f"{path}/pairs")
        context_prior, parent_prior, *schedule = astuple(self.sampler)
        sampler = {
            "contexts": context_prior,
            "parent": parent_prior,
            "schedule": schedule,
        }
        layout = {"shards": self.shards, "shard_bytes": self.shard_bytes}
        save_arrays(
            spark,
            f"{path}/settings",
            _MODEL_KIND,
            **sampler,
            **layout,
            **self.totals._asdict(),
        )

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score the full text of each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
        ``score`` is the sum of log10 token probabilities, each averaged over the Gibbs samples before
        taking the log. ``base_score`` is the same sum under an add-one smoothed unigram model. Null
        texts are treated as empty and contain only the end token. Rows with a null id are dropped,
        duplicate rows are scored separately, and other columns are ignored.
        """
        doc_batches = materialize_messages(
            _map_document_batches(
                select_id_and_text(docs, id_column, text_column),
                self.shard_bytes,
                _serialize_document_batch,
            )
        )
        responses = []
        for kind, table, width in (
            ("pairs", self.pairs, 2),
            ("words", self.words, 1 + 3 * self.sampler.samples),
        ):
            requests = doc_batches.mapInArrow(
                partial(_emit_lookup_requests, kind=kind, shards=self.shards),
                MESSAGE_SCHEMA,
            )
            responses.append(
                materialize_messages(
                    map_shards(
                        partial(_serve_lookup_requests, kind=kind, width=width),
                        table,
                        requests,
                    )
                )
            )
        sampler, totals = self.sampler, self.totals
        grouped_messages = union_by_name([doc_batches, *responses]).groupBy("shard")
        scores = grouped_messages.applyInArrow(
            lambda rows: _score_document_batch(ShardMessages(rows), sampler, totals),
            _SCORES_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


class _DocumentBatch(NamedTuple):
    """Dictionary-encoded documents: ``tokens`` indexes into ``words``, the sorted distinct word hashes."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def pair_codes(self) -> np.ndarray:
        """Pack each (context, token) pair into one integer. The final end token is the first token's context."""
        return np.roll(self.tokens, 1) << 32 | self.tokens

    def pair_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode packed pairs into context hashes and word hashes."""
        return self.words[codes >> 32], self.words[codes & 0xFFFFFFFF]

    def pair_keys(self) -> np.ndarray:
        """Return the hash key of each (context, token) pair."""
        hashes = self.words[self.tokens]
        return _pair_keys(np.roll(hashes, 1), hashes)


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (hash_pairs(contexts.view(np.uint64), words.view(np.uint64)) >> 1).view(
        np.int64
    )


def _tokenise(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(block["text"], LOWER_CASE)
    hashes = np.insert(
        (words.hashes() >> 1).view(np.int64), words.offsets[1:], _END_TOKEN
    )
    return np.array(block["doc_id"]), words.counts + 1, hashes


def _build_document_batch(blocks: tuple) -> _DocumentBatch:
    doc_ids, sizes, hashes = map(np.concatenate, zip(*blocks))
    tokens, words = pd.factorize(hashes, sort=True, size_hint=len(hashes) // 8)
    return _DocumentBatch(doc_ids, sizes, words, tokens)


def _map_document_batches(
    texts: DataFrame,
    batch_bytes: int,
    func: Callable[[int, _DocumentBatch], pa.RecordBatch],
) -> DataFrame:
    """Stream batches of about ``batch_bytes`` of text through ``func(batch_id, batch)`` and return its messages."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_batches = map(
            _build_document_batch,
            batched(
                map(_tokenise, iter_text_blocks(batches)),
                batch_bytes // BLOCK_BYTES + 1,
            ),
        )
        return map(func, count(TaskContext.get().partitionId() << 32), doc_batches)

    return texts.mapInArrow(process_partition, MESSAGE_SCHEMA)


def _count_pairs(number: int, bundle: _DocumentBatch, shards: int) -> pa.RecordBatch:
    codes, counts = np.unique(bundle.pair_codes(), return_counts=True)
    pair = bundle.pair_words(codes)
    return deal(
        "pair counts", assign_shards(_pair_keys(*pair), shards), number, [*pair, counts]
    )


def _merge_pairs(delivery: ShardMessages, shards: int) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial bigram counts.

    Emits the merged counts, the repeated bigrams (the only ones whose table counts can vary), and
    partial aggregates for each word.
    """
    contexts, words, counts = delivery.joined("pair counts", 3)
    keys = _pair_keys(contexts, words)
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    keys, contexts, words = (
        column[order[group_starts]] for column in (keys, contexts, words)
    )
    counts, shard = np.add.reduceat(counts[order], group_starts), delivery.shard
    yield build_message("pairs", shard, shard, [keys, counts])
    yield build_message(
        "dishes",
        shard,
        shard,
        [column[counts > 1] for column in (contexts, words, counts)],
    )
    word_stats = _aggregate_by_word(contexts, words, np.ones_like(counts), counts)
    yield deal("word counts", assign_shards(word_stats[0], shards), shard, word_stats)


def _aggregate_by_word(
    contexts: np.ndarray,
    words: np.ndarray,
    table_counts: np.ndarray,
    *extra_columns: np.ndarray,
) -> list[np.ndarray]:
    """Return word keys, ``table_counts`` summed by context and by word, and ``extra_columns`` summed by word."""
    context_keys, context_tables = sum_by_key(contexts, table_counts)
    word_sums = sum_by_key(words, table_counts, *extra_columns)
    keys = distinct(np.append(context_keys, word_sums[0]))
    return [
        keys,
        *lookup_values(keys, context_keys, context_tables),
        *lookup_values(keys, *word_sums),
    ]


def _merge_words(delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
    """Emit each word's minimum table counts (one per bigram) as context and as target, and its frequency."""
    columns = sum_by_key(*delivery.joined("word counts", 4))
    yield build_message(
        "vocabulary",
        delivery.shard,
        delivery.shard,
        columns,
        sums=[columns[-1].sum(), len(columns[0])],
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep, given the parent totals from the previous sweep. Sweep 0 initialises the state.

    Random draws are seeded by sweep and shard, so task retries are deterministic.
    """

    sampler: Sampler
    number: int
    shards: int
    vocabulary: int
    parent_customers: int
    parent_tables: int

    def further_tables(
        self, delivery: ShardMessages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context, word and number of tables beyond the first for each repeated bigram in a shard."""
        contexts, words, pair_counts = delivery.joined("dishes", 3)
        if not self.number:
            return contexts, words, self.sampler.contexts.first_tables(pair_counts) - 1
        (packed_weights,) = delivery.joined(f"weights {self.number}", 1)
        context_weights, word_weights = (
            packed_weights.view(np.float32).reshape(-1, 2).T.astype(float)
        )
        context_indices, word_indices = np.split(
            pd.factorize(np.append(contexts, words), sort=True)[0], 2
        )
        weights = context_weights[context_indices] * word_weights[word_indices]
        weights /= self.sampler.parent.concentration + self.parent_customers
        table_counts = self.sampler.contexts.draw_tables(
            pair_counts, weights, self._random(1, delivery.shard)
        )
        return contexts, words, table_counts - 1

    def seat_contexts(self, delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
        """Resample a bigram shard's table counts and send the per-word sums to the word shards."""
        word_stats = _aggregate_by_word(*self.further_tables(delivery))
        yield deal(
            "tables",
            assign_shards(word_stats[0], self.shards),
            delivery.shard,
            word_stats,
        )

    def seat_parent(self, delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
        """Resample a word shard's parent table counts and send the next sweep's weights to the bigram shards."""
        keys, context_tables, parent_customers, _ = delivery.joined("vocabulary", 4)
        source_shards, words, extra_tables, extra_customers = delivery.with_sources(
            "tables", 3
        )
        word_indices = np.searchsorted(keys, words)
        np.add.at(context_tables, word_indices, extra_tables)
        np.add.at(parent_customers, word_indices, extra_customers)

        parent_prior = self.sampler.parent
        rng = self._random(2, delivery.shard)
        base_weight = parent_prior.draw_openness(
            self.parent_tables, self._random(3, 0)
        ) / (self.vocabulary + 1)
        table_counts = parent_prior.draw_tables(
            parent_customers, np.full(len(keys), base_weight), rng
        )
        sums = parent_customers.sum(), table_counts.sum()
        yield build_message(
            "seating",
            delivery.shard,
            self.number,
            [context_tables, parent_customers, table_counts],
            sums,
        )

        context_weights = self.sampler.contexts.draw_openness(context_tables, rng)
        word_weights = rng.gamma(
            parent_customers - parent_prior.discount * table_counts + base_weight
        )
        # Messages store int64 values, so pack both float32 weights into one.
        packed_weights = (
            np.column_stack([context_weights, word_weights])
            .astype(np.float32)
            .view(np.int64)
            .ravel()
        )
        yield deal(
            f"weights {self.number + 1}",
            source_shards,
            delivery.shard,
            [packed_weights[word_indices]],
        )

    def _random(self, step: int, shard: int) -> np.random.Generator:
        return np.random.default_rng([self.sampler.seed, self.number, step, shard])


def _store_pairs(
    delivery: ShardMessages, sweeps: tuple[_GibbsSweep, ...]
) -> Iterator[pa.RecordBatch]:
    """Emit each bigram's count and its tables beyond the first, summed over the samples by replaying their draws."""
    keys, counts = delivery.joined("pairs", 2)
    extra_tables = np.zeros_like(counts)
    extra_tables[counts > 1] = sum(
        sweep.further_tables(delivery)[2] for sweep in sweeps
    )
    yield build_message(
        "pairs", delivery.shard, delivery.shard, [keys, counts, extra_tables]
    )


def _store_words(delivery: ShardMessages, samples: int) -> Iterator[pa.RecordBatch]:
    """Emit each word's frequency and its per-sample context table, parent customer and parent table counts."""
    keys, *_, counts = delivery.joined("vocabulary", 4)
    seatings = np.hstack(
        [
            column.reshape(samples, 1, len(keys))
            for column in delivery.joined("seating", 3)
        ]
    )
    yield build_message(
        "words", delivery.shard, delivery.shard, [keys, counts, *np.vstack(seatings)]
    )


def _serialize_document_batch(number: int, bundle: _DocumentBatch) -> pa.RecordBatch:
    return build_message("bundle", number, number, bundle)


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], kind: str, shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each document batch's distinct word or bigram keys to the shards that own them."""
    for batch in batches:
        for batch_id, payload in zip(*to_numpy_columns(batch, "shard"), batch["data"]):
            doc_batch = _DocumentBatch(*decompress_columns(payload.as_py()))
            keys = (
                doc_batch.words if kind == "words" else distinct(doc_batch.pair_keys())
            )
            yield deal("questions", assign_shards(keys, shards), batch_id, [keys])


def _serve_lookup_requests(
    delivery: ShardMessages, kind: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Look up the requested keys. Responses preserve request order, so they omit the keys."""
    requester_ids, keys = delivery.with_sources("questions", 1)
    yield deal(
        kind,
        requester_ids,
        delivery.shard,
        lookup_values(keys, *delivery.joined(kind, 1 + width)),
    )


def _score_document_batch(
    delivery: ShardMessages, sampler: Sampler, totals: Totals
) -> pa.Table:
    doc_batch = _DocumentBatch(*delivery.joined("bundle", 4))
    pair_counts, extra_tables = delivery.joined("pairs", 2)
    word_counts, *seatings = delivery.joined("words", 1 + 3 * sampler.samples)
    seatings = [
        (
            context_tables,
            sampler.parent.predict(
                parent_dish_counts, parent_totals, 1 / (totals.vocabulary + 1)
            ),
        )
        for (context_tables, *parent_dish_counts), parent_totals in zip(
            batched(seatings, 3), totals.parents
        )
    ]
    base_scores = np.log10((word_counts + 1) / (totals.tokens + totals.vocabulary + 1))

    pair_indices = np.unique(doc_batch.pair_keys(), return_inverse=True)[1]
    context_indices = np.roll(doc_batch.tokens, 1)
    doc_indices = sizes_to_segment_ids(doc_batch.sizes)
    sums = np.zeros((3, len(doc_batch.sizes)))
    for chunk in chunks(len(doc_indices), _TOKENS_PER_BATCH):
        contexts, words, pairs = (
            context_indices[chunk],
            doc_batch.tokens[chunk],
            pair_indices[chunk],
        )
        dish_customers, context_customers = pair_counts[pairs], word_counts[contexts]
        # The predictive probability is linear in the bigram's table count, so its mean can be used for every sample.
        dish_counts = (
            dish_customers,
            (dish_customers > 0) + extra_tables[pairs] / sampler.samples,
        )
        prob_sums = sum(
            sampler.contexts.predict(
                dish_counts,
                (context_customers, context_tables[contexts]),
                parent_probs[words],
            )
            for context_tables, parent_probs in seatings
        )
        token_metrics = (
            word_counts[words] > 0,
            base_scores[words],
            np.log10(prob_sums / sampler.samples),
        )
        sums += [
            np.bincount(doc_indices[chunk], metric, len(doc_batch.sizes))
            for metric in token_metrics
        ]
    columns = [doc_batch.doc_ids, doc_batch.sizes, sums[0].astype(np.int64), *sums[1:]]
    return pa.table(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])
