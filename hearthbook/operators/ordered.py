"""Running totals, row numbers and lagged rows within groups of any size.

A standard window processes each group in a single task. These operators instead range-partition
the rows by group and sort order into slices of roughly equal size, so a large group spans many
slices. The window runs within each slice, and a group that started in an earlier slice receives a
carry value with its state so far. Only the first group in a slice can have started earlier, so there
is at most one carry value per shuffle partition, which makes them safe to broadcast.

``order`` must uniquely identify the rows of a group. With no ``keys``, all rows form one group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthbook.sources.storage import materialise

_GROUP = "_group"
_SLICE = "_slice"
_SUMMARY = "_summary"
_HANDED = "_handed"


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` within each group. Nulls count as 0."""
    return with_running_aggregates(rows, keys, order, totals={name: value}, maxima={})


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Add per-group running ``totals`` and ``maxima``, keyed by output column name, in a single pass."""
    addends = {name: F.coalesce(value, F.lit(0)) for name, value in totals.items()}
    partitioned = _range_partition(rows.withColumns({**addends, **maxima}), keys, order)
    agg_funcs = {**dict.fromkeys(totals, F.sum), **dict.fromkeys(maxima, F.max)}
    prior_slices_window = _across_slices_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_window = _within_slice_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = _repartition_by_slice(partitioned).withColumns(
        {
            name: agg_func(name).over(cumulative_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    for name, agg_func in agg_funcs.items():
        carry_values = _broadcast_carry_values(
            partitioned, agg_func(name), agg_func(_SUMMARY).over(prior_slices_window)
        )
        combined = (
            F.col(name) + F.coalesce(_HANDED, F.lit(0))
            if name in totals
            else F.greatest(name, _HANDED)
        )
        rows = (
            rows.join(carry_values, [_GROUP, _SLICE], "left")
            .withColumn(name, combined)
            .drop(_HANDED)
        )
    return rows.drop(_GROUP, _SLICE)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers within each group, starting at 1."""
    return running_total(rows, keys, order, F.lit(1), name)


def with_ntile(
    rows: DataFrame, order: Sequence[str], num_buckets: int, name: str
) -> DataFrame:
    """Split the ordered rows into ``num_buckets`` buckets and add the 1-based bucket number as ``name``.

    As with ``ntile``, bucket sizes differ by at most one and the larger buckets come first.
    """
    row_count = rows.agg(F.count("*")).scalar()
    bucket_size = F.call_function("div", row_count, F.lit(num_buckets))
    remainder = row_count % num_buckets
    offset = F.col(name) - 1
    bucket = F.when(
        offset < remainder * (bucket_size + 1),
        F.call_function("div", offset, bucket_size + 1),
    ).otherwise(F.call_function("div", offset - remainder, bucket_size))
    return number_rows(rows, [], order, name).withColumn(name, (bucket + 1).cast("int"))


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add struct ``name`` with the non-key columns of the group's previous row, or null for its first row."""
    value_columns = [column for column in rows.columns if column not in (*keys, *order)]
    row_struct = F.struct(*order, *value_columns)
    partitioned = _range_partition(rows, keys, order)
    carry_values = _broadcast_carry_values(
        partitioned, F.max(row_struct), F.lag(_SUMMARY).over(_across_slices_window())
    )
    return (
        _repartition_by_slice(partitioned)
        .withColumn(name, F.lag(row_struct).over(_within_slice_window(keys, order)))
        .join(carry_values, [_GROUP, _SLICE], "left")
        .withColumn(name, F.coalesce(name, _HANDED))
        .drop(_GROUP, _SLICE, _HANDED)
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``name``.

    Spark also applies the rank filter before the shuffle, so each task emits at most ``n`` rows
    per group regardless of group size. Range partitioning is therefore unnecessary here.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= n)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into slices, materialising them so the sampled boundaries stay fixed.

    The keys are also packed into a struct so that joins on them are null-safe.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumns(
        {_SLICE: F.spark_partition_id(), _GROUP: F.lit(0)}
    )
    partitioned = materialise(partitioned)
    return partitioned.withColumn(_GROUP, F.struct(*keys)) if keys else partitioned


def _repartition_by_slice(partitioned: DataFrame) -> DataFrame:
    """Repartition by slice id, as hashing would spread slices unevenly. Each slice was stored as one file."""
    num_partitions = max(
        len(partitioned.inputFiles()),
        partitioned.sparkSession.sparkContext.defaultParallelism,
    )
    return partitioned.repartitionById(num_partitions, _SLICE)


def _broadcast_carry_values(
    partitioned: DataFrame, summary_expr: Column, carry_expr: Column
) -> DataFrame:
    summaries = partitioned.groupBy(_GROUP, _SLICE).agg(summary_expr.alias(_SUMMARY))
    # Cast back: a sum of sums would widen decimal precision until further additions lose scale.
    carry_expr = carry_expr.cast(summaries.schema[_SUMMARY].dataType)
    return F.broadcast(
        summaries.select(_GROUP, _SLICE, carry_expr.alias(_HANDED)).dropna(
            subset=_HANDED
        )
    )


def _within_slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(*order)


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)
