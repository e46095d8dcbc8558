"""Exact nearest neighbours within groups of any size, for rows with integer coordinates.

Rows with identical coordinates share one query point. Each point searches a radius based on its
group's size, using a grid sized to that radius, and is resolved if it finds enough neighbours.
Unresolved points retry with a larger radius. Because they lie in sparse regions, each grid cell
contains few of them at any radius, so every row is compared with a bounded number of query points.
Once a group has only a few unresolved points, they fall back to a brute-force search of the group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.operators.ordered import top_n_per_group
from hearthbook.sources.storage import materialise

# These constants affect performance only, not results. The initial radius is divided by the
# square root of the number of distinct points in the group.
_INITIAL_RADIUS = 20.0
_RADIUS_GROWTH_FACTOR = 2.5
_BRUTE_FORCE_THRESHOLD = 48


def nearest_neighbours(
    df: DataFrame,
    id_column: str,
    group_column: str,
    scales: Mapping[str, int],
    count: int,
) -> DataFrame:
    """Find each row's ``count`` nearest neighbours within its group, or all of them if there are fewer.

    Distance is Euclidean over the columns in ``scales``, each divided by its scale. Returns
    ``id_column``, ``neighbour_rank``, ``neighbour_id`` and ``distance``; ties go to the lower id.
    Rows with a null group or coordinate are excluded.
    """
    num_candidates = count + 1
    df = materialise(
        df.dropna(subset=[group_column, *scales]).select(
            F.col(id_column).alias("id"), F.col(group_column).alias("group"), *scales
        )
    )
    # A search can return at most ``num_candidates`` rows with the same coordinates, so drop the rest.
    candidates = materialise(
        top_n_per_group(df, ["group", *scales], ["id"], num_candidates, "copy")
    )
    points = candidates.filter(F.col("copy") == 1).select(
        F.col("id").alias("place"), "group", *scales
    )

    unresolved, results = points, []
    groups = (
        points.groupBy("group")
        .count()
        .withColumn("radius", _INITIAL_RADIUS / F.sqrt("count"))
    )
    while not results or not groups.isEmpty():
        resolved = materialise(
            _search(unresolved, candidates, groups, scales, num_candidates)
        )
        results.append(resolved)
        unresolved = materialise(unresolved.join(resolved, "place", "left_anti"))
        expanded_radii = groups.select(
            "group", (F.col("radius") * _RADIUS_GROWTH_FACTOR).alias("radius")
        )
        groups = materialise(
            unresolved.groupBy("group").count().join(expanded_radii, "group")
        )

    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != F.col("id")
    )
    return (
        lookup(
            df,
            points.join(union_by_name(results), "place"),
            ["group", *scales],
            "inner",
        )
        .select(
            "id", F.posexplode(F.slice(neighbours, 1, count)).alias("rank", "other")
        )
        .select("id", F.col("rank") + 1, "other.neighbour_id", "other.distance")
        .toDF(id_column, "neighbour_rank", "neighbour_id", "distance")
    )


def _search(
    query_points: DataFrame,
    candidates: DataFrame,
    groups: DataFrame,
    scales: Mapping[str, int],
    num_candidates: int,
) -> DataFrame:
    """Return the ``nearest`` candidates for each query point resolved at its group's current ``radius``."""
    groups = groups.select(
        "group",
        "radius",
        (F.col("count") <= max(_BRUTE_FORCE_THRESHOLD, num_candidates)).alias(
            "whole_group"
        ),
    )
    cell_columns = {
        f"{axis}_cell": _cell(axis, scale, 0) for axis, scale in scales.items()
    }
    candidate_cells = lookup(candidates, groups, "group", "inner").withColumns(
        cell_columns
    )
    candidate_cells = candidate_cells.select(
        "group",
        *cell_columns,
        F.col("id").alias("neighbour_id"),
        F.struct(*scales).alias("at"),
    )

    query_cells = lookup(query_points, groups, "group", "inner")
    for cell_column, (axis, scale) in zip(cell_columns, scales.items()):
        overlapping_cells = F.array_distinct(
            F.array(_cell(axis, scale, -1), _cell(axis, scale, 1))
        )
        query_cells = query_cells.withColumn(cell_column, F.explode(overlapping_cells))

    deltas = [
        (F.col(axis).cast("bigint") - F.col("at")[axis]) / scale
        for axis, scale in scales.items()
    ]
    candidate_pairs = (
        # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
        lookup(
            candidate_cells,
            query_cells.hint("merge"),
            ["group", *cell_columns],
            "inner",
        )
        .withColumn("distance", F.sqrt(sum(delta * delta for delta in deltas)))
        .filter(F.col("whole_group") | (F.col("distance") <= F.col("radius")))
    )
    return (
        top_n_per_group(
            candidate_pairs,
            ["place"],
            ["distance", "neighbour_id"],
            num_candidates,
            "rank",
        )
        .groupBy("place", "whole_group")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
        .filter(F.col("whole_group") | (F.size("nearest") == num_candidates))
    )


def _cell(axis: str, scale: int, direction: int) -> Column:
    """Return the grid cell of the row or of one end of its search range, which spans at most two cells per axis."""
    axis_radius = F.floor(F.col("radius") * scale + 1e-6)
    position = F.col(axis) + direction * axis_radius
    return F.when(F.col("whole_group"), 0).otherwise(
        position - F.pmod(position, 2 * axis_radius + 1)
    )
