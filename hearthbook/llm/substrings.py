"""Exact substring deduplication of long passages, using one compressed FM-index per shard.

Querying every document against every shard would be quadratic, so data is sharded by content.
Each window of words has an anchor (minimizer), the minimum hash of its shorter n-grams, so equal
windows have equal anchors. Consecutive windows with the same anchor form a passage, and each
passage is sent only to its anchor's shard:

1. Split documents into passages, shuffling only positions and hashes. Anchors that occur in a
   single document can't produce a match, so their passages are filtered out.
2. Fetch the text of each distinct remaining passage once, however many documents contain it.
3. Index each shard's passages and query them against that index. Where the matching statistic
   covers a full window, emit the interval with the earliest document that contains it.

A skewed anchor with too many distinct passages for one shard, such as a boilerplate line in many
different contexts, is split by repeating the same three steps with full windows as anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    to_numpy_columns,
    hash_pairs,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from hearthbook.llm.fm_index import FmIndex
from hearthbook.llm.frames import (
    select_id_and_text,
    might_be_in,
    materialize,
    iter_text_blocks,
    iter_text_slices,
)
from hearthbook.llm.words import Words
from hearthbook.operators.joins import lookup, union_by_name

_PASSAGES_SCHEMA = "unit long, earliest long, latest long, start long, size long, anchor long, passage long"
_MATCHES_SCHEMA = "unit long, start long, end long, source_id long"


def find_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``, ``source_id``) covering every repeated window.

    A window is ``window`` consecutive words, compared verbatim. It is repeated if it also occurs in
    a document with a smaller id; the smallest such id is its source. Spans are zero-based,
    end-exclusive word ranges and may overlap. Each shard holds about ``shard_words`` words, with no
    anchor contributing more than half. Null texts, short texts and rows with a null id have no
    windows. Rows that share an id are treated as one document and are not matched against each
    other. Other columns are ignored, and empty input returns no spans.
    """
    doc_id = F.col("doc_id")
    units = select_id_and_text(docs, id_column, text_column).select(
        doc_id.alias("unit"), doc_id.alias("earliest"), doc_id.alias("latest"), "text"
    )
    return _find_repeats(units, window, -(-window // 3), shard_words).withColumnRenamed(
        "unit", "doc_id"
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of ``docs`` with the words found by :func:`find_repeated_spans` removed.

    The remaining words keep their whitespace. Null texts and texts without repeats are unchanged.
    Adds ``n_words`` (the count before removal) and ``n_removed``, overwriting them if they exist.
    """
    spans = find_repeated_spans(docs, window, shard_words, id_column, text_column)
    spans_by_doc = materialize(
        spans.groupBy("doc_id").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    keyed_docs = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    may_have_spans = might_be_in(F.col("doc_id"), spans_by_doc.select("doc_id"))
    joined = union_by_name(
        [
            keyed_docs.filter(may_have_spans).join(spans_by_doc, "doc_id", "left"),
            keyed_docs.filter(~may_have_spans),
        ]
    )
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for filters on the counts.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    deduplicated = joined.select(
        "row", remove_spans_udf(F.col("row")[text_column], "spans").alias("cut")
    )
    row = F.col("row").withField(
        text_column, F.coalesce("cut.text", F.col("row")[text_column])
    )
    row = row.withField("n_words", F.col("cut.n_words")).withField(
        "n_removed", F.col("cut.n_removed")
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_repeats(
    units: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return each unit's repeated spans whose source id is less than its ``latest``.

    A unit is a text that occurs in documents with ids from ``earliest`` to ``latest``.
    """
    doc_range_aggs = [
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
    passages = materialize(
        units.mapInArrow(
            partial(_split_passages, window=window, anchor_words=anchor_words),
            _PASSAGES_SCHEMA,
        )
    )
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(*doc_range_aggs)
        .filter(F.col("earliest") < F.col("latest"))
        .select("anchor")
    )
    passages = materialize(lookup(passages, shared_anchors, "anchor", "inner"))

    distinct_passages = passages.groupBy("anchor", "passage", "size").agg(
        *doc_range_aggs, F.min(F.struct("unit", "start")).alias("at")
    )
    anchor_loads = distinct_passages.groupBy("anchor").agg(F.sum("size").alias("load"))
    is_skewed = (F.col("load") > shard_words // 2) & F.lit(anchor_words < window)
    request_struct = F.struct(
        "anchor",
        "passage",
        "earliest",
        "latest",
        is_skewed.alias("crowded"),
        "at.start",
        "size",
    )
    requests = materialize(
        lookup(distinct_passages, anchor_loads, "anchor")
        .groupBy("at.unit")
        .agg(F.collect_list(request_struct).alias("wanted"))
    )
    schema = f"{requests.schema['wanted'].dataType.elementType.toDDL()}, text binary"
    candidate_units = units.select("unit", "text").filter(
        might_be_in(F.col("unit"), requests.select("unit"))
    )
    passage_texts = materialize(
        candidate_units.join(requests, "unit").mapInArrow(_fetch_passages, schema)
    )
    passage_texts = passage_texts.withColumnRenamed("passage", "unit")

    word_counts_by_skew = dict(
        passage_texts.groupBy("crowded").agg(F.sum("size")).collect()
    )
    num_shards = max(
        units.sparkSession.sparkContext.defaultParallelism,
        word_counts_by_skew.get(False, 0) // shard_words + 1,
    )
    sharded = passage_texts.filter(~F.col("crowded")).withColumn(
        "shard", F.pmod("anchor", F.lit(num_shards))
    )
    matches = sharded.groupBy("shard").applyInArrow(
        lambda shard: _match_shard(shard, window), _MATCHES_SCHEMA
    )
    if True in word_counts_by_skew:
        skewed_units = passage_texts.filter("crowded").select(*units.columns)
        matches = matches.unionByName(
            _find_repeats(skewed_units, window, window, shard_words)
        )

    matches = materialize(matches).toDF("passage", "from_word", "to_word", "source_id")
    spans = lookup(passages, matches, "passage", "inner").filter(
        F.col("source_id") < F.col("latest")
    )
    return spans.selectExpr(
        "unit", "start + from_word AS start", "start + to_word AS end", "source_id"
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter, possibly overlapping windows."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    ngrams_per_window = window - anchor_words + 1
    for block in iter_text_blocks(batches):
        words = Words(block["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        text_indices, positions = sizes_to_segment_ids(window_counts), concat_ranges(
            words.offsets[:-1], window_counts
        )
        ngram_hashes = _sliding_reduce(words.hashes(), anchor_words, hash_pairs)
        anchors = _sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
            positions
        ]
        window_hashes = _sliding_reduce(ngram_hashes, ngrams_per_window, hash_pairs)[
            positions
        ]

        # Cap the passage length. Only periodic text keeps the same anchor for longer than a window.
        offsets = run_offsets(text_indices, anchors)
        passage_starts = np.flatnonzero(
            concat_ranges(0, np.diff(offsets)) % ngrams_per_window == 0
        )
        passage_columns = {
            "start": positions[passage_starts]
            - words.offsets[text_indices[passage_starts]],
            "size": np.diff(passage_starts, append=len(positions)) + window - 1,
            "anchor": anchors[passage_starts].view(np.int64),
            "passage": hash_pairs(
                window_hashes[passage_starts],
                np.add.reduceat(window_hashes, passage_starts),
            ).view(np.int64),
        }
        unit_columns = {
            name: block[name].take(text_indices[passage_starts])
            for name in ("unit", "earliest", "latest")
        }
        yield pa.record_batch(unit_columns | passage_columns)


def _fetch_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words(block["text"])
        requests = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
        text_indices = sizes_to_segment_ids(
            np.asarray(pc.list_value_length(block["wanted"]))
        )
        starts, sizes = to_numpy_columns(requests, "start", "size")
        sizes = np.clip(words.counts[text_indices] - starts, 0, sizes)
        yield requests.append_column(
            "text",
            words.joined(words.offsets[text_indices] + starts, sizes).cast(pa.binary()),
        )


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the intervals of the shard's passages in which every window has the same earliest source."""
    unit_ids, earliest, latest = to_numpy_columns(shard, "unit", "earliest", "latest")
    words = Words(shard["text"].combine_chunks())
    index = FmIndex(words.strings, words.counts, earliest, window)
    match_lengths, source_ids = index.matching_statistics(
        words.strings, words.counts, latest
    )

    positions = np.flatnonzero(match_lengths >= window)
    text_indices = words.owners()[positions]
    source_ids = source_ids[positions]
    offsets = run_offsets(
        text_indices, source_ids, positions - np.arange(len(positions))
    )
    run_starts = offsets[:-1]
    starts = positions[run_starts] - words.offsets[text_indices[run_starts]]
    ends = starts + np.diff(offsets) + window - 1
    return pa.table(
        {
            "unit": unit_ids[text_indices[run_starts]],
            "start": starts,
            "end": ends,
            "source_id": source_ids[run_starts],
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, plus its original and removed word counts.

    Texts without spans are returned as null to avoid serializing them back to the JVM.
    """
    cleaned_texts, (word_counts, removed_counts) = [None] * len(texts), np.zeros(
        (2, len(texts)), np.int64
    )
    for block in iter_text_slices(texts):
        words = Words(texts[block])
        word_counts[block] = words.counts
        for text_index in np.flatnonzero(spans[block].is_valid()):
            row, num_words = block.start + text_index, words.counts[text_index]
            start_counts, end_counts = (
                np.bincount(bounds, minlength=num_words)[:num_words]
                for bounds in spans[row].values.flatten()
            )
            in_span = np.cumsum(start_counts - end_counts) > 0
            # Remove each word together with its leading whitespace.
            ends = (
                words.ends[words.offsets[text_index] : words.offsets[text_index + 1]]
                - words.text_starts[text_index]
            )
            data = np.frombuffer(texts[row].as_buffer() or b"", np.uint8)
            drop_mask = np.repeat(
                np.append(in_span, in_span.all()),
                np.diff(ends, prepend=0, append=len(data)),
            )
            cleaned_texts[row], removed_counts[row] = (
                data[~drop_mask].tobytes(),
                in_span.sum(),
            )
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        word_counts,
        removed_counts,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
