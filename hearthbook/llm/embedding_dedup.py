"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated first. The distinct vectors of each label are hash-partitioned
into shards of bounded size, each shard's graph is built once, and every vector queries every shard
of its label. The beam width grows until a recall audit passes, and each candidate is verified by
cosine similarity in double precision. Tasks emit link counts and a spanning forest rather than
pairs, and the forests are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import (
    chunks,
    to_numpy_columns,
    distinct,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    union_components,
)
from hearthbook.llm.frames import materialize
from hearthbook.llm.hnsw import Hnsw
from hearthbook.llm.vectors import is_valid_vector, to_padded_matrix
from hearthbook.operators.graphs import connected_components
from hearthbook.operators.joins import lookup

# The graph uses single precision, so candidates up to this far below the threshold are also verified.
_ROUNDING_TOLERANCE = 1e-4
_SCAN_ROWS = 32


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    shard_rows: int = 32_768,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` for each id.

    Two vectors are linked if they share a label and their cosine similarity is at least ``threshold``.
    Rows with a null label or an invalid vector have no links, and rows with a null id are dropped.
    Duplicate ids count once, shorter vectors are zero-padded, other columns are ignored, and empty
    input produces an empty result.
    """
    content = F.struct(
        F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    rows = vectors.groupBy(F.col(id_column).cast("long").alias("vec_id")).agg(
        F.max(content).alias("content")
    )
    rows = materialize(rows.dropna(subset="vec_id").select("vec_id", "content.*"))
    valid_rows = rows.dropna(subset="label").filter(is_valid_vector("vector"))
    nodes = valid_rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )

    shard_counts = nodes.groupBy("label").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    nodes = lookup(nodes, shard_counts, "label").withColumn("draw", F.xxhash64("node"))
    nodes = nodes.withColumn("shard", F.pmod("draw", "shards"))
    schema = f"{nodes.schema.toDDL()}, neighbours array<array<int>>"
    graphs = materialize(
        nodes.groupBy("label", "shard").applyInArrow(_build_graph, schema)
    )

    partner_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    shard_pairs = graphs.withColumn("partner", partner_shard).withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    search = AuditedSearch(threshold, target_recall)
    matches = materialize(
        shard_pairs.groupBy("label", "low", "high").applyInArrow(
            lambda shard_pair: search.link(shard_pair),
            "node long, links long, root long",
        )
    )

    components = connected_components(
        matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = graphs.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    component_id = F.coalesce("component", "node", "vec_id")
    return lookup(rows, node_results, ["label", "vector"]).select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


class _Shard:
    """A shard's HNSW graph and unit vectors, reconstructed from its stored rows."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.units = _to_unit_vectors(rows, width)
        levels = concat_ranges(0, np.asarray(pc.list_value_length(rows["neighbours"])))
        adjacency = np.asarray(
            pc.list_flatten(rows["neighbours"], recursive=True)
        ).reshape(len(levels), -1)
        self.graph = Hnsw(
            self.units,
            [adjacency[levels == level] for level in range(levels.max() + 1)],
        )


@dataclass(frozen=True)
class AuditedSearch:
    """Finds links within a shard or between two shards by querying each index with the other's vectors."""

    threshold: float
    target_recall: float
    first_beam: int = 32
    audit_queries: int = 256

    def link(self, rows: pa.Table) -> pa.Table:
        """Return the number of linked rows and the component ``root`` for each node in ``rows`` that has links."""
        rows = rows.sort_by([("shard", "ascending"), ("draw", "ascending")])
        nodes, copies, shards = to_numpy_columns(rows, "node", "copies", "shard")
        right_offset = int(np.searchsorted(shards, shards[0], "right")) % len(rows)
        width = pc.max(pc.list_value_length(rows["vector"])).as_py()
        right_shard = _Shard(rows[right_offset:], width)
        left_shard = _Shard(rows[:right_offset], width) if right_offset else right_shard

        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in self._pairs(left_shard, right_shard):
            is_ordered = left < right + right_offset
            left = left[is_ordered]
            right = right[is_ordered] + right_offset
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_components(roots, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    def audited_beam(
        self, queries: np.ndarray, graph: Hnsw, unit_vectors: np.ndarray
    ) -> int:
        """Double the beam width until recall against brute-force search meets the target on two samples.

        One sample is drawn from the queries. Since few of those may have any match, the other is
        synthetic: indexed vectors perturbed almost as far as the threshold allows.
        """
        rng = np.random.default_rng(0)
        sampled_queries, base_vectors = (
            points[rng.permutation(len(points))[: self.audit_queries]]
            for points in (queries, unit_vectors)
        )
        noise = rng.standard_normal(base_vectors.shape)
        perturbed = (
            base_vectors
            + 0.99
            * np.sqrt(1 - self.threshold**2)
            * noise
            / np.linalg.norm(noise, axis=1)[:, None]
        )
        samples = (
            perturbed / np.linalg.norm(perturbed, axis=1)[:, None],
            sampled_queries,
        )
        beam_width = self.first_beam
        for sample in samples:
            exact_counts = np.bincount(
                np.concatenate(
                    [query_idx for query_idx, _ in self._scan(sample, unit_vectors)]
                ),
                minlength=len(sample),
            )
            sample, exact_counts = (
                sample[exact_counts > 0],
                exact_counts[exact_counts > 0],
            )
            while len(sample) and beam_width < len(unit_vectors):
                hits, _, is_saturated = self._hits(
                    sample, graph, unit_vectors, beam_width
                )
                if (
                    np.where(
                        is_saturated,
                        1,
                        np.bincount(hits, minlength=len(sample)) / exact_counts,
                    ).mean()
                    >= self.target_recall
                ):
                    break
                beam_width *= 2
        return beam_width

    def _pairs(
        self, left_shard: _Shard, right_shard: _Shard
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each matching pair of nodes found across the two shards once, in batches of bounded size.

        A saturated query, whose hits fill much of its beam, may have more matches than any beam can
        hold, so it falls back to a brute-force scan of the shard.
        """
        forward = self._search(left_shard.units, right_shard)
        backward = (
            forward
            if left_shard is right_shard
            else self._search(right_shard.units, left_shard)
        )
        right_size = len(right_shard.units)
        saturated_left = forward[2]
        saturated_right = backward[2]
        left, right = np.divmod(
            distinct(
                np.append(
                    forward[0] * right_size + forward[1],
                    backward[1] * right_size + backward[0],
                )
            ),
            right_size,
        )
        is_unsaturated = ~saturated_left[left] & ~saturated_right[right]
        yield left[is_unsaturated], right[is_unsaturated]
        for rows, columns in (
            (saturated_left, np.ones(right_size, bool)),
            (~saturated_left, saturated_right),
        ):
            rows = np.flatnonzero(rows)
            columns = np.flatnonzero(columns)
            for left, right in self._scan(
                left_shard.units[rows], right_shard.units[columns]
            ):
                yield rows[left], columns[right]

    def _search(
        self, queries: np.ndarray, shard: _Shard
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._hits(
            queries,
            shard.graph,
            shard.units,
            self.audited_beam(queries, shard.graph, shard.units),
        )

    def _hits(
        self,
        queries: np.ndarray,
        graph: Hnsw,
        unit_vectors: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and node indices of verified hits, and a mask of the saturated queries they exclude."""
        pairs = []
        is_saturated = np.zeros(len(queries), bool)
        for chunk in chunks(len(queries), max(1, 16_384 // beam_width)):
            node_idx, similarities = graph.search(queries[chunk], beam_width)
            is_candidate = similarities >= self.threshold - _ROUNDING_TOLERANCE
            is_saturated[chunk] = is_candidate.sum(axis=1) >= self.first_beam // 2
            query_idx, beam_idx = np.nonzero(is_candidate & ~is_saturated[chunk, None])
            query_idx, node_idx = query_idx + chunk.start, node_idx[query_idx, beam_idx]
            is_match = (
                np.vecdot(queries[query_idx], unit_vectors[node_idx]) >= self.threshold
            )
            pairs.append((query_idx[is_match], node_idx[is_match]))
        return *map(np.concatenate, zip(*pairs)), is_saturated

    def _scan(
        self, queries: np.ndarray, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chunks(len(queries), _SCAN_ROWS):
            query_idx, node_idx = np.nonzero(
                queries[chunk] @ unit_vectors.T >= self.threshold
            )
            yield query_idx + chunk.start, node_idx


def _to_unit_vectors(rows: pa.Table, width: int | None = None) -> np.ndarray:
    matrix = to_padded_matrix(rows["vector"], width)
    # Scale first to avoid overflow or underflow when the components are squared.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_graph(shard: pa.Table) -> pa.Table:
    """Build the shard's HNSW graph and append per-layer ``neighbours`` as row indices in ``draw`` order."""
    shard = shard.sort_by("draw")
    layers = Hnsw.build(_to_unit_vectors(shard)).layers
    node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.concatenate(layers)[np.argsort(node_idx, kind="stable")]
    layer_neighbours = list_array(
        adjacency.ravel(), np.arange(len(adjacency) + 1) * adjacency.shape[1]
    )
    return shard.append_column(
        "neighbours",
        list_array(layer_neighbours, sizes_to_offsets(np.bincount(node_idx))),
    )
