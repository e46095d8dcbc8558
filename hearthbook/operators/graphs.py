"""Find connected components and tree roots, each in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.sources.storage import materialise


def build_shared_token_edges(
    df: DataFrame, node_column: str, token_column: str
) -> DataFrame:
    """Build edges ``a``, ``b`` connecting nodes that share a value in ``token_column``.

    Each node is linked only to the smallest node with the same token. This gives the same connectivity
    as linking all pairs, with one edge per node and token.
    """
    node_tokens = df.select(F.col(node_column).alias("a"), token_column).dropna()
    node_ranges = node_tokens.groupBy(token_column).agg(
        F.min("a").alias("b"), F.max("a").alias("largest")
    )
    shared_tokens = node_ranges.filter(F.col("b") < F.col("largest"))
    return lookup(node_tokens, shared_tokens, token_column, "inner").select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node) and ``size`` for undirected edges ``a``, ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the member of its neighbourhood with the lowest hash. The hash changes between
    iterations, so the graph shrinks by a steady fraction even if it is one long path, and finished
    components drop out. The first iteration uses the raw ids, which immediately collapses the star
    graphs from :func:`build_shared_token_edges`. Nodes without an edge to another node are excluded.
    """
    edges = materialise(_simplify_edges(edges))
    mappings = [materialise(_merge_targets(edges, F.col("neighbour")))]
    while not (edges := materialise(_contract_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(
            materialise(
                _merge_targets(edges, F.xxhash64(F.lit(len(mappings)), "neighbour"))
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(mapping, labels.toDF("target", "final"), "target")
        labels = joined.select("node", F.coalesce("final", "target").alias("target"))
    if mappings:
        labels = materialise(labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, "target", "inner").select(
        "node", "component", "size"
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``node`` to ``parent`` edges, which must be acyclic.

    Returns ``node``, its ``root`` and the distance in ``steps``. Uses pointer jumping: each iteration
    doubles the distance covered, and nodes whose root is resolved are not looked up again.
    """
    pending = materialise(
        edges.select("node", F.col("parent").alias("root"), F.lit(1).alias("steps"))
        .dropna(subset="root")
        .withColumn("arrived", F.lit(False))
    )
    resolved = [pending.limit(0)]
    while not pending.isEmpty():
        ancestors = union_by_name([pending, *resolved]).toDF(
            "root", "next_root", "next_steps", "next_arrived"
        )
        updated = materialise(
            lookup(pending, ancestors, "root").select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
                F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter(~F.col("arrived"))
    return union_by_name(resolved).drop("arrived")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and remove self-loops."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _merge_targets(edges: DataFrame, priority: Column) -> DataFrame:
    endpoints = F.array("a", "b")
    neighbourhoods = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "neighbour", F.explode(endpoints)
    )
    return neighbourhoods.groupBy("node").agg(
        F.min_by("neighbour", priority).alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup(
            edges, mapping.withColumnRenamed("node", endpoint), endpoint, "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _simplify_edges(edges)
