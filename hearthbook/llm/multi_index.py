"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of every vector are quantised separately, and each pair of centroids defines a cell.
A query probes cells in order of summed distance (the negated inner product with each half's centroid)
until it reaches a budget of candidates, which are then reranked using the original vectors.

Consecutive cells are grouped into shards of bounded size, and a query is routed only to the shards
whose cells it probes. The search budget is calibrated against a brute-force search on a sample of
queries, and the resulting recall is measured on a held-out sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    chunks,
    to_numpy_columns,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from hearthbook.llm.frames import materialize
from hearthbook.llm.vectors import is_valid_vector, to_padded_matrix, rowwise_dot
from hearthbook.operators.ordered import top_n_per_group

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_BATCH = 2048


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    target_recall: float = 0.96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_centroids: int = 1024,
    sample_rows: int = 20_000,
    audit_queries: int = 256,
    block_rows: int = 32_768,
) -> DataFrame:
    """Find the approximate top ``count`` neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id``, ``score`` and ``audit_recall``. Scores are exact inner
    products, ties are broken by the smaller id, and rows with the query's own id are excluded. Rows with
    a null id or an invalid vector are dropped, ids are deduplicated, shorter vectors are zero-padded,
    and other columns are ignored. The result is empty if either input is empty.

    Each half uses at most ``max_centroids`` centroids, fitted on at most ``sample_rows`` rows; every row
    is indexed. Up to ``audit_queries`` queries are sampled: half calibrate the search budget for
    ``target_recall`` and half measure ``audit_recall``. Each task holds at most roughly ``block_rows``
    index entries and the same number of queries.
    """
    corpus, queries = (
        materialize(_prepare_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    (row_count, row_width), (query_count, query_width) = (
        df.agg(*shape_aggs).first() for df in (corpus, queries)
    )
    if not row_count or not query_count:
        return _rank_top_k(
            corpus.sparkSession.createDataFrame([], _SCORES_SCHEMA), count, 1.0
        )

    sample = to_padded_matrix(
        _collect_sample(corpus, sample_rows)["vector"], max(row_width, query_width)
    )
    index = MultiIndex.fit(sample, min(max_centroids, int(np.sqrt(row_count / 16)) + 1))
    entries = materialize(
        corpus.withColumn("cell", F.arrow_udf(index.cell_column, "long")("vector"))
    )
    index = index.with_sizes(
        *to_numpy_columns(entries.groupBy("cell").count().toArrow(), "cell", "count")
    )
    budget, recall = _calibrate_search_budget(
        index, entries, _collect_sample(queries, audit_queries), count, target_recall
    )

    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(block_rows, -(-row_count // parallelism))
    num_blocks = -(-query_count // _queries_per_block(index, shard_rows, block_rows))
    # Query rows are small but index traversal is expensive, so size-based partitioning would create too few tasks.
    probes = queries.repartition(
        max(parallelism, query_count // _ROWS_PER_BATCH), "vec_id"
    ).mapInArrow(
        partial(_generate_probes, index=index, budget=budget, shard_rows=shard_rows),
        f"{queries.schema.toDDL()}, shard long, cells array<int>",
    )
    probes = probes.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    entries = entries.withColumn("shard", _shard_column(index, shard_rows))
    entries = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    cogrouped = entries.groupBy("shard", "block").cogroup(
        probes.groupBy("shard", "block")
    )
    scores = cogrouped.applyInArrow(
        lambda left, right: _rerank(left, right, index.width, count), _SCORES_SCHEMA
    )
    return _rank_top_k(scores, count, recall)


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """Centroids for both vector halves, and entry counts indexed by cell id (``first * num_centroids + second``)."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> MultiIndex:
        """Run k-means on each half of the vectors in ``sample``."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def with_sizes(self, cells: np.ndarray, counts: np.ndarray) -> MultiIndex:
        """Return a copy of the index with the given per-cell entry counts."""
        return replace(
            self,
            sizes=np.bincount(cells, counts, len(self.first) * len(self.second)).astype(
                np.int64
            ),
        )

    def cell_column(self, vectors: pa.Array) -> pa.Array:
        """Return the cell id of each vector."""
        left, right = np.array_split(to_padded_matrix(vectors, self.width), 2, axis=1)
        return pa.array(
            _nearest_centroids(left, self.first) * len(self.second)
            + _nearest_centroids(right, self.second)
        )

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells by ascending summed distance, each with the number of entries in earlier cells.

        Each half's centroids are sorted by distance to form a grid, and a heap holds the search frontier.
        A pair is pushed when its left neighbour is popped or, in the first column, when the pair above it is.
        """
        left, right = np.array_split(query, 2)
        row_dists, column_dists = -(self.first @ left), -(self.second @ right)
        rows, columns = (
            np.argsort(distances, kind="stable").tolist()
            for distances in (row_dists, column_dists)
        )
        row_dists, column_dists = (
            row_dists[rows].tolist(),
            column_dists[columns].tolist(),
        )
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        entries_seen = 0
        while frontier:
            _, row, column = heapq.heappop(frontier)
            cell = rows[row] * len(columns) + columns[column]
            if size := self.sizes.item(cell):
                yield cell, entries_seen
                entries_seen += size
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


class _TopKAccumulator:
    """Tracks the top-k entries for each query across comparisons.

    Rounding in a matrix product varies with position, so the product is only used as a prefilter,
    with an error margin. The remaining candidates are rescored exactly for ranking.
    """

    def __init__(
        self,
        queries: pa.Table,
        entries: pa.Table | pa.RecordBatch,
        width: int,
        count: int,
    ) -> None:
        self._query_ids = np.asarray(queries["vec_id"])
        self._queries = to_padded_matrix(queries["vector"], width)
        self._ids = np.asarray(entries["vec_id"])
        self._entries = to_padded_matrix(entries["vector"], width)
        self._count = count
        self._margins = (
            4
            * width
            * np.finfo(float).eps
            * (np.abs(self._queries) @ np.abs(self._entries).max(axis=0))
        )
        self._floors = np.full(len(self._queries), -np.inf)
        self._held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def compare(self, query_idx: np.ndarray, entry_idx: np.ndarray) -> None:
        """Score every query in ``query_idx`` against every entry in ``entry_idx``."""
        for entry_slice in chunks(len(entry_idx), 256):
            for query_slice in chunks(
                len(query_idx),
                _ROWS_PER_BATCH // 8 if len(entry_idx) > 32 else _ROWS_PER_BATCH,
            ):
                self._screen(query_idx[query_slice], entry_idx[entry_slice])

    def result(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the top-k rows (``query_id``, ``vec_id``, ``score``) and their entry indices."""
        query_idx, entry_idx, scores = self._prune()
        columns = {
            "query_id": self._query_ids[query_idx],
            "vec_id": self._ids[entry_idx],
            "score": scores,
        }
        return pa.record_batch(columns), entry_idx

    def _screen(self, query_idx: np.ndarray, entry_idx: np.ndarray) -> None:
        rows, cols = np.nonzero(
            self._queries[query_idx] @ self._entries[entry_idx].T
            >= self._floors[query_idx, None]
        )
        not_self_match = self._query_ids[query_idx[rows]] != self._ids[entry_idx[cols]]
        query_idx = query_idx[rows[not_self_match]]
        entry_idx = entry_idx[cols[not_self_match]]
        self._held.append(
            (
                query_idx,
                entry_idx,
                rowwise_dot(self._queries[query_idx], self._entries[entry_idx]).copy(),
            )
        )
        self._unsorted += len(query_idx)
        if self._unsorted > self._count * len(self._queries):
            self._prune()

    def _prune(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, entry_idx, scores = map(np.concatenate, zip(*self._held))
        order = np.lexsort((self._ids[entry_idx], -scores, query_idx))
        ranks = concat_ranges(0, np.diff(run_offsets(query_idx[order])))
        kth = order[ranks == self._count - 1]
        top_k = order[ranks < self._count]
        self._floors[query_idx[kth]] = scores[kth] - self._margins[query_idx[kth]]
        self._held, self._unsorted = [
            (query_idx[top_k], entry_idx[top_k], scores[top_k])
        ], 0
        return self._held[0]


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    valid_df = df.dropna(subset="vec_id").filter(is_valid_vector("vector"))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    return df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_rows).toArrow()


def _rank_top_k(scores: DataFrame, count: int, recall: float) -> DataFrame:
    top_k = top_n_per_group(
        scores, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return top_k.select(
        "query_id", "rank", "vec_id", "score", F.lit(recall).alias("audit_recall")
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    offsets = (centroids * centroids).sum(axis=1) / 2
    labels = [
        (points[span] @ centroids.T - offsets).argmax(axis=1)
        for span in chunks(len(points), _ROWS_PER_BATCH)
    ]
    return np.concatenate(labels)


def _k_means(points: np.ndarray, count: int, iterations: int = 12) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first ``count`` distinct points.

    The points are already in random order. Duplicate centroids would leave cells empty.
    """
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(iterations):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _calibrate_search_budget(
    index: MultiIndex,
    entries: DataFrame,
    queries: pa.Table,
    count: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the budget that reaches ``target_recall`` on half the queries, and its recall on the held-out half.

    If held-out recall is well below the target, the budget is raised until that half reaches it too.
    """

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(queries, batch, index.width, count)
            top_k.compare(np.arange(len(queries)), np.arange(len(batch)))
            scores, entry_idx = top_k.result()
            yield scores.append_column("cell", batch["cell"].take(entry_idx))

    exact_scores = entries.mapInArrow(
        brute_force_search, f"{_SCORES_SCHEMA}, cell long"
    )
    ground_truth = top_n_per_group(
        exact_scores, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    ).toArrow()
    query_ids, cells = to_numpy_columns(ground_truth, "query_id", "cell")
    depths_by_split = [], []
    for i, query in enumerate(to_padded_matrix(queries["vector"], index.width)):
        neighbour_cells = cells[query_ids == queries["vec_id"][i].as_py()].tolist()
        unvisited, depths = set(neighbour_cells), {}
        for cell, entries_seen in index.traverse(query):
            depths[cell] = entries_seen
            unvisited.discard(cell)
            if not unvisited:
                break
        depths_by_split[i % 2].extend(depths[cell] for cell in neighbour_cells)

    tuning, held_out = (np.array(split or [0]) for split in depths_by_split)
    budget = max(count, int(np.quantile(tuning, target_recall, method="higher"))) + 1
    if np.mean(held_out >= budget) > 1.5 * (1 - target_recall):
        budget = int(np.quantile(held_out, target_recall, method="higher")) + 1
    return budget, float(np.mean(held_out < budget))


def _shard_column(index: MultiIndex, shard_rows: int) -> Column:
    """Range-partition entries into shards by cell, hashing ids within each cell so large cells can span shards."""

    def compute_shard_ids(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        positions = (
            sizes_to_offsets(index.sizes)[cells]
            + np.asarray(hashes) % index.sizes[cells]
        )
        return pa.array(positions // shard_rows)

    return F.arrow_udf(compute_shard_ids, "long")("cell", F.xxhash64("vec_id", "cell"))


def _queries_per_block(index: MultiIndex, shard_rows: int, block_rows: int) -> int:
    """Return the query limit per task, reduced when a shard has many cells because each probe carries a cell list."""
    max_shard_cells = np.bincount(
        sizes_to_offsets(index.sizes)[:-1][index.sizes > 0] // shard_rows
    ).max()
    return max(1, min(block_rows, 128 * block_rows // int(max_shard_cells)))


def _generate_probes(
    batches: Iterator[pa.RecordBatch], index: MultiIndex, budget: int, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed shard, listing the cells to search in that shard."""
    offsets = sizes_to_offsets(index.sizes)
    for queries in (
        batch[span] for batch in batches for span in chunks(len(batch), 16)
    ):
        cell_lists = [
            _visited_cells(index, query, budget)
            for query in to_padded_matrix(queries["vector"], index.width)
        ]
        query_idx = sizes_to_segment_ids(list(map(len, cell_lists)))
        cells = np.concatenate(cell_lists)
        first_shards = offsets[cells] // shard_rows
        fanout = (offsets[cells + 1] - 1) // shard_rows - first_shards + 1
        query_idx = np.repeat(query_idx, fanout)
        cells = np.repeat(cells, fanout)
        shards = concat_ranges(first_shards, fanout)
        bounds = run_offsets(query_idx, shards)
        probes = queries.take(query_idx[bounds[:-1]]).append_column(
            "shard", pa.array(shards[bounds[:-1]])
        )
        yield probes.append_column("cells", list_array(cells, bounds))


def _visited_cells(index: MultiIndex, query: np.ndarray, budget: int) -> np.ndarray:
    cells = []
    for cell, entries_seen in index.traverse(query):
        if entries_seen >= budget:
            break
        cells.append(cell)
    return np.sort(np.array(cells, np.int32))


def _rerank(entries: pa.Table, probes: pa.Table, width: int, count: int) -> pa.Table:
    """Score each cell's entries against the queries that probe it, and return the top ``count`` per query."""
    if not len(entries) or not len(probes):
        return pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
        )
    entry_cells = np.asarray(entries["cell"])
    probe_cells = np.asarray(pc.list_flatten(probes["cells"]))
    entry_order = np.argsort(entry_cells)
    probe_order = np.argsort(probe_cells)
    query_idx = sizes_to_segment_ids(np.asarray(pc.list_value_length(probes["cells"])))[
        probe_order
    ]
    probe_cells = probe_cells[probe_order]
    offsets = run_offsets(entry_cells[entry_order])
    cells = entry_cells[entry_order[offsets[:-1]]].astype(probe_cells.dtype)
    top_k = _TopKAccumulator(probes, entries, width, count)
    spans = zip(
        offsets,
        offsets[1:],
        np.searchsorted(probe_cells, cells),
        np.searchsorted(probe_cells, cells, "right"),
    )
    for entry_start, entry_end, probe_start, probe_end in spans:
        top_k.compare(
            query_idx[probe_start:probe_end], entry_order[entry_start:entry_end]
        )
    return pa.Table.from_batches([top_k.result()[0]])
