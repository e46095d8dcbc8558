"""What-if analysis: compute the same aggregates for every combination in a small parameter grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.joins import union_by_name


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a grouped aggregation still returns a result for empty input."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def aggregate_scenarios(
    df: DataFrame, param_grid: Mapping[str, Sequence[object]], *aggregates: Column
) -> DataFrame:
    """Return one row of ``aggregates`` per combination in ``param_grid``, exposing the parameters as columns.

    ``df`` is read once and only partial aggregates are shuffled. Every combination produces a row
    even if ``df`` is empty; this requires the aggregates to ignore an appended all-null row.
    """
    scenarios = append_null_row(df)
    for name, values in param_grid.items():
        scenarios = scenarios.withColumn(
            name, F.explode(F.array_distinct(F.lit(list(values))))
        )
    return scenarios.groupBy(*param_grid).agg(*aggregates)
