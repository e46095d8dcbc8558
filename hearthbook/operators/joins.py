"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUTE = "_route"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``table`` with few rows per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions of ``rows`` across tasks, but only when both sides come directly from a shuffle
    and no later step relies on the join's partitioning. A table just aggregated on the join key is
    not reshuffled, so the hot key would end up in a single task. Adding a hash of the key to the
    join keys forces a dedicated shuffle, which keeps the join eligible for skew optimisation.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(
        rows.schema[key].simpleString() != table.schema[key].simpleString()
        for key in keys
    ):
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    key_hash = F.hash(*keys)
    joined = rows.withColumn(_ROUTE, key_hash).join(
        table.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how
    )
    return joined.drop(_ROUTE)


def lookup_value(
    rows: DataFrame, table: DataFrame, on: str, value_column: str
) -> DataFrame:
    """Add ``value_column`` from the matching row of ``table``, or null if there is no match.

    If a key has multiple matches, the query fails instead of duplicating the row.
    """
    values = table.groupBy(on).agg(
        F.max(value_column).alias(value_column), F.count("*").alias("_matches")
    )
    duplicate_key_error = F.raise_error(
        F.concat(F.lit(f"several rows have {on} "), F.col(on).cast("string"))
    )
    value = F.when(F.col("_matches") > 1, duplicate_key_error).otherwise(
        F.col(value_column)
    )
    return lookup(rows, values, on).withColumn(value_column, value).drop("_matches")


def mark_matches(rows: DataFrame, keys_df: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows with a match in ``keys_df``, which must be distinct."""
    flagged = lookup(
        rows, keys_df.withColumn(flag_column, F.lit(True)), keys_df.columns
    )
    return flagged.withColumn(flag_column, F.col(flag_column).isNotNull())


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that have a match in ``keys_df``.

    Prefiltering avoids shuffling a large lookup table when only a few of its keys are needed.
    """
    return lookup(table, keys_df.distinct(), keys_df.columns, "left_semi")


def build_key_range_filter(
    keys_df: DataFrame, key: str, max_ranges: int = 32
) -> Column:
    """Build a predicate covering every integer ``key`` in ``keys_df`` with at most ``max_ranges`` tight ranges.

    Unlike a join, it is pushed down to the scan, which can then skip most of a table sorted by the key.
    """
    bounds = F.min(key), F.max(key)
    min_key, max_key = keys_df.agg(*bounds).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.floor(
        (F.col(key).cast("double") - min_key) / (max_key - min_key + 1.0) * max_ranges
    )
    ranges = (
        keys_df.dropna(subset=key)
        .groupBy(F.least(bucket, F.lit(max_ranges - 1)))
        .agg(*bounds)
        .collect()
    )
    return reduce(or_, (F.col(key).between(lower, upper) for _, lower, upper in ranges))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return keys with more rows than the average shuffle partition; there are fewer such keys than partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_rows = rows.agg(F.count("*") / num_partitions).scalar()
    counts = rows.dropna(subset=key).groupBy(key).count()
    return [
        row[key] for row in counts.filter(F.col("count") > avg_partition_rows).collect()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
