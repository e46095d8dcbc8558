"""Near-duplicate text detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Fingerprint bits are assigned round-robin to ``m`` segments that form a ring. If two fingerprints
differ in at most ``d`` bits, there is a starting segment from which every chain of ``l`` consecutive
segments differs in at most ``l * d / m`` bits. The chain prefix whose threshold is below one bit
must match exactly and serves as the bucket key. Longer chains prune the candidate pairs in each
bucket, and the full Hamming distance is computed only for the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    chunks,
    to_numpy_columns,
    hash_pairs,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    union_components,
)
from hearthbook.llm.frames import select_id_and_text, materialize, make_text_udf
from hearthbook.llm.words import LOWER_CASE, Words
from hearthbook.operators.graphs import connected_components
from hearthbook.operators.joins import lookup, union_by_name

_BITS = 64
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_SHINGLES_PER_BATCH = 1 << 17
# Buckets are keyed by the ring's bit mask, the chain's starting segment and a hash of the bits that must match.
_BUCKET_KEY = ["ring_bits", "start", "anchor"]
_MEMBERS_SCHEMA = "fingerprint long, ring_bits long, start long, anchor long"


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each full text as a signed long.

    A bit is set if it is set in the XXH64 hash (seed 42) of more than half of the ASCII-lowercased
    word shingles. Texts shorter than ``shingle_words`` form one shingle; null or blank texts hash to zero.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row with a non-null id.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is labelled
    with its minimum id. Null and blank texts are duplicates of each other. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    doc_fingerprints = materialize(
        texts.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return fingerprint_components(doc_fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the minimum id in each component.

    All columns are preserved, as are rows with a null id. Rows that share an id are treated as one
    document and are kept or dropped together.
    """
    components = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_ids = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs[id_column] == duplicate_ids["doc_id"], "left_anti"
    )


def fingerprint_components(
    doc_fingerprints: DataFrame, max_distance: int = 2, bucket_rows: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. Buckets larger than ``bucket_rows`` are split
    with a new ring over their varying bits, without losing any matches. Each task returns a spanning
    forest of its edges, so no stage has more rows than there are bucket assignments.
    """
    ring = Ring(segments=2 * max_distance + 1, max_distance=max_distance)
    min_ids = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    members = _assign_buckets(min_ids.select("fingerprint"), ring, bucket_rows)
    edges = (
        members.repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(ring.link, "a long, b long")
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    matched_df = materialize(components.join(min_ids, "fingerprint"))
    component_ids = matched_df.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    component_lookup = min_ids.join(
        lookup(matched_df, component_ids, "component").select(
            "fingerprint", "linked_id"
        ),
        "fingerprint",
        "left",
    )
    return lookup(doc_fingerprints, component_lookup, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.coalesce("linked_id", "first_id").alias("component_id"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - sizes + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    sizes = np.repeat(sizes, shingle_counts)
    bin_offsets = sizes_to_segment_ids(shingle_counts) * 256
    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk in chunks(len(starts), _SHINGLES_PER_BATCH):
        shingles = words.joined(starts[chunk], sizes[chunk]).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles)
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets[chunk] + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BYTE_BITS
    majority_bits = 2 * bit_counts.reshape(-1, _BITS) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _assign_buckets(fingerprints: DataFrame, ring: Ring, bucket_rows: int) -> DataFrame:
    """Assign each fingerprint to one bucket per chain, repeatedly splitting oversized buckets."""
    pending = fingerprints.withColumns(
        {"ring_bits": F.lit(-1).cast("long"), "anchor": F.lit(0).cast("long")}
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    # A bucket with fewer varying bits than segments cannot be split, but it has few members anyway.
    is_oversized = (F.col("rows") > bucket_rows) & (
        F.bit_count("varying") >= ring.segments
    )
    assigned_dfs = []
    while True:
        members = pending.mapInArrow(ring.deal, _MEMBERS_SCHEMA)
        oversized_buckets = materialize(
            members.groupBy(*_BUCKET_KEY)
            .agg(F.count("*").alias("rows"), varying_bits)
            .filter(is_oversized)
        )
        if oversized_buckets.isEmpty():
            return union_by_name([*assigned_dfs, members])
        members = materialize(
            lookup(members, oversized_buckets.drop("rows"), _BUCKET_KEY)
        )
        assigned_dfs.append(members.filter(F.col("varying").isNull()).drop("varying"))
        pending = members.dropna(subset="varying").select(
            "fingerprint", F.col("varying").alias("ring_bits"), "anchor"
        )


@dataclass(frozen=True)
class Ring:
    """Pigeonring filter that defines chains and distance thresholds over any subset of fingerprint bits."""

    segments: int
    max_distance: int

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    @property
    def equal_length(self) -> int:
        """Length of the longest chain that must match exactly."""
        return max(
            length for length in range(1, self.segments + 1) if self.budget(length) == 0
        )

    def chain_masks(self, ring_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bit masks for each row's chains of 1 to ``segments`` segments, indexed by (length - 1, row)."""
        rings, ring_indices = np.unique(ring_bits, return_inverse=True)
        bits = rings[:, None] & (np.uint64(1) << np.arange(_BITS, dtype=np.uint64))
        segment_ids = np.cumsum(bits != 0, axis=1) % self.segments
        masks = np.stack(
            [
                (bits * (segment_ids == segment)).sum(axis=1)
                for segment in range(self.segments)
            ]
        )
        order = (
            starts.astype(np.int64) + np.arange(self.segments)[:, None]
        ) % self.segments
        return np.bitwise_or.accumulate(masks[order, ring_indices], axis=0)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one bucket per starting segment."""
        for batch in batches:
            fingerprints, ring_bits, parent_hashes = _to_uint64_columns(
                batch, "fingerprint", "ring_bits", "anchor"
            )
            for start in range(self.segments):
                starts = np.full(len(fingerprints), start, np.uint64)
                prefix_bits = (
                    fingerprints
                    & self.chain_masks(ring_bits, starts)[self.equal_length - 1]
                )
                bucket_hashes = hash_pairs(
                    hash_pairs(parent_hashes, starts), prefix_bits
                )
                columns = [
                    column.view(np.int64)
                    for column in (fingerprints, ring_bits, starts, bucket_hashes)
                ]
                yield pa.record_batch(columns, ["fingerprint", *_BUCKET_KEY])

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges (``a``, ``b``) connecting each bucket's near-duplicates. Input must be sorted by bucket."""
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            last_bucket_start = run_offsets(*to_numpy_columns(rows, *_BUCKET_KEY))[-2]
            carryover = [rows[last_bucket_start:]]
            yield self._forest(rows[:last_bucket_start])
        yield from map(self._forest, carryover)

    def _forest(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints, ring_bits, starts, bucket_hashes = _to_uint64_columns(
            rows, "fingerprint", *_BUCKET_KEY
        )
        offsets = run_offsets(ring_bits, starts, bucket_hashes)
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        masks = self.chain_masks(ring_bits, starts)
        roots = np.arange(len(rows))
        active = np.arange(len(rows))
        pair_offset = 1
        while len(active := active[active + pair_offset < bucket_ends[active]]):
            candidates = active
            diff_bits = fingerprints[active] ^ fingerprints[active + pair_offset]
            for length in range(self.equal_length + 1, self.segments):
                within_threshold = np.bitwise_count(
                    diff_bits & masks[length - 1][candidates]
                ) <= self.budget(length)
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            matches = candidates[np.bitwise_count(diff_bits) <= self.max_distance]
            union_components(roots, matches, matches + pair_offset)
            pair_offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        return pa.record_batch(
            {
                "a": fingerprints[non_roots].view(np.int64),
                "b": fingerprints[roots[non_roots]].view(np.int64),
            }
        )


def _to_uint64_columns(rows: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [column.view(np.uint64) for column in to_numpy_columns(rows, *names)]
