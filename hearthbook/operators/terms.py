"""Interval operations on terms and event dates that avoid range joins.

A term runs from ``start_date`` to ``end_date``, inclusive. A term with a null key, a null date or
an end before its start covers no days. Joining terms to claims by house would pair every case on
a block of flats with every claim on it. These operators first reduce both sides to distinct dates
and terms, then run a sweep-line algorithm. The work per key is therefore bounded by its distinct
(start, end) pairs, at worst quadratic in the number of calendar days, rather than by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthbook.functions.dates import has_valid_term
from hearthbook.functions.money import coalesce_zero
from hearthbook.operators.joins import lookup, union_by_name

TERM_COLUMNS = ("start_date", "end_date")

_BLOCK_DAYS = 64


def count_before(
    df: DataFrame,
    date_column: str,
    events: DataFrame,
    event_date_column: str,
    keys: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, counting ``events`` with the same key dated strictly before ``date_column``.

    The count is null for rows with a null key or date.
    """
    query_dates = df.select(*keys, date_column, F.lit(0).alias(output_column))
    event_dates = events.select(
        *keys,
        F.col(event_date_column).alias(date_column),
        F.lit(1).alias(output_column),
    )
    counts = (
        union_by_name([query_dates, event_dates])
        .dropna()
        .groupBy(*keys, date_column)
        .agg(F.sum(output_column).alias(output_column))
        .withColumn(
            output_column,
            F.sum(output_column).over(_cumulative_window(keys, date_column))
            - F.col(output_column),
        )
    )
    return lookup(df, counts, [*keys, date_column])


def count_in_terms(
    terms: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` to ``terms``, counting ``events`` with the same key dated within the term.

    Computed as the running event count at the term's end minus the count before its start.
    """
    boundaries = F.array(
        _interval_boundary(F.col("start_date"), -1),
        _interval_boundary(F.col("end_date"), 1),
    )
    term_boundaries = _filter_valid_terms(terms, keys).select(
        *keys, *TERM_COLUMNS, F.inline(boundaries)
    )
    event_dates = events.select(
        *keys, F.col(date_column).alias("day"), F.lit(0).alias("side")
    ).dropna()
    counts = (
        union_by_name([term_boundaries, event_dates])
        .groupBy(*keys, *TERM_COLUMNS, "day", "side")
        .agg(F.count_if(F.col("side") == 0).alias("events"))
        .withColumn(
            "seen", F.sum("events").over(_cumulative_window(keys, "day", "side"))
        )
        .filter(F.col("side") != 0)
        .groupBy(*keys, *TERM_COLUMNS)
        .agg(F.sum(F.col("side") * F.col("seen")).alias(output_column))
        .filter(F.col(output_column) > 0)
    )
    return lookup(terms, counts, [*keys, *TERM_COLUMNS]).withColumn(
        output_column, coalesce_zero(output_column)
    )


def overlaps(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``terms`` that overlap another term with the same key.

    Adds ``overlap_count``, the number of other overlapping terms, and ``shared_days``, the number
    of days in the term covered by at least one of them.
    """
    is_start = F.col("side") == 1
    is_end = F.col("side") == -1
    boundaries = F.array(
        _interval_boundary(F.unix_date("start_date"), 1),
        _interval_boundary(F.unix_date("end_date") + 1, -1),
    )
    cumulative_window = _cumulative_window(keys, "day", "side")
    prior_active_count = (
        F.col("opened") - F.col("closed") - F.col("side") * F.col("copies")
    )
    previous_day = F.lag("day").over(Window.partitionBy(*keys).orderBy("day", "side"))
    running_counts = (
        _filter_valid_terms(terms, keys)
        .groupBy(*keys, *TERM_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .select("*", F.inline(boundaries))
        .withColumns(
            {
                "opened": F.sum(F.when(is_start, F.col("copies")).otherwise(0)).over(
                    cumulative_window
                ),
                "closed": F.sum(F.when(is_end, F.col("copies")).otherwise(0)).over(
                    cumulative_window
                ),
                "elapsed": F.col("day") - previous_day,
            }
        )
        .withColumn(
            "newly_shared",
            F.when(prior_active_count > 1, F.col("elapsed")).otherwise(0),
        )
        .withColumn(
            "shared",
            F.sum("newly_shared").over(Window.partitionBy(*keys).orderBy("day")),
        )
    )
    started_by_term_end = F.max(F.when(is_end, F.col("opened")))
    ended_before_term_start = F.max(F.when(is_start, F.col("closed")))
    overlap_stats = running_counts.groupBy(*keys, *TERM_COLUMNS).agg(
        (started_by_term_end - ended_before_term_start - 1).alias("overlap_count"),
        (F.max("shared") - F.min("shared")).cast("int").alias("shared_days"),
    )
    return lookup(
        terms,
        overlap_stats.filter(F.col("overlap_count") > 0),
        [*keys, *TERM_COLUMNS],
        "inner",
    )


def disjoint_terms(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping terms that cover exactly the same days as ``terms`` for each key.

    ``covered_until`` is the last day covered by the key's earlier terms, or null for its first term.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _filter_valid_terms(terms, keys)
        .groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("covered_until", F.max("end_date").over(preceding_window))
        .withColumn(
            "start_date", F.greatest("start_date", F.date_add("covered_until", 1))
        )
        .filter(has_valid_term())
    )


def find_term_gaps(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the uncovered date ranges between each key's terms as ``start_date`` and ``end_date``."""
    gaps = disjoint_terms(terms, keys).select(
        *keys,
        F.date_add("covered_until", 1).alias("start_date"),
        F.date_sub("start_date", 1).alias("end_date"),
    )
    return gaps.filter(has_valid_term())


def covering_terms(
    events: DataFrame,
    date_column: str,
    terms: DataFrame,
    keys: Sequence[str],
    value_expr: Column | None = None,
) -> DataFrame:
    """Return one row per key and date in ``events`` that is covered by a term with the same key.

    ``term_count`` is the number of covering terms and ``best`` is the maximum of ``value_expr``
    across them.

    A running maximum can't be retracted when a term ends, so a single sweep is not enough. Dates are
    bucketed into fixed-size blocks instead. Within a block, a forward sweep finds terms that extend
    to the block's end, and a backward sweep finds terms that have been active since its start.
    """
    query_days = (
        events.select(*keys, F.unix_date(date_column).alias("day")).dropna().distinct()
    )
    segments = _split_terms_by_block(
        terms, query_days, keys, F.lit(0) if value_expr is None else value_expr
    )
    partition_keys = [*keys, "block"]
    sweep_windows = {
        "onward": _cumulative_window(partition_keys, F.asc("day")),
        "backward": _cumulative_window(partition_keys, F.desc("day")),
        "alone": Window.partitionBy(*partition_keys)
        .orderBy(F.desc("day"))
        .rowsBetween(0, 0),
    }

    def mask_by_direction(direction: str, column: str) -> Column:
        return F.when(F.col("reach") == direction, F.col(column))

    daily_stats = (
        union_by_name([segments, query_days])
        .withColumn("block", _block_start("day"))
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "day")
        .agg(
            F.bool_or(F.col("reach").isNull()).alias("asked"),
            *(
                coalesce_zero(F.sum(mask_by_direction(direction, "copies"))).alias(
                    f"{direction}_terms"
                )
                for direction in sweep_windows
            ),
            *(
                F.max(mask_by_direction(direction, "best")).alias(direction)
                for direction in sweep_windows
            ),
        )
    )
    result_columns = {
        "term_count": sum(
            F.sum(f"{direction}_terms").over(window)
            for direction, window in sweep_windows.items()
        ),
        "best": F.greatest(
            *(
                F.max(direction).over(window)
                for direction, window in sweep_windows.items()
            )
        ),
    }
    return (
        daily_stats.withColumns(result_columns)
        .filter(F.col("asked") & (F.col("term_count") > 0))
        .select(*keys, F.date_from_unix_date("day").alias(date_column), *result_columns)
    )


def _split_terms_by_block(
    terms: DataFrame, query_days: DataFrame, keys: Sequence[str], value_expr: Column
) -> DataFrame:
    """Split terms into a segment per queried block, each with a ``day`` and a sweep direction (``reach``).

    A short term that touches neither block boundary is exploded into one row per day.
    """
    queried_blocks = query_days.groupBy(*keys).agg(
        F.collect_set(_block_start("day")).alias("blocks")
    )
    intervals = (
        _filter_valid_terms(terms, keys)
        .groupBy(
            *keys,
            F.unix_date("start_date").alias("first"),
            F.unix_date("end_date").alias("last"),
        )
        .agg(F.count("*").alias("copies"), F.max(value_expr).alias("best"))
    )
    overlapping_blocks = F.filter(
        "blocks", lambda block: block.between(_block_start("first"), F.col("last"))
    )
    covers_block_end = F.col("last") >= F.col("block") + (_BLOCK_DAYS - 1)
    covers_block_start = F.col("first") <= F.col("block")
    direction = (
        F.when(covers_block_end, "onward")
        .when(covers_block_start, "backward")
        .otherwise("alone")
    )
    days = (
        F.when(covers_block_end, F.array(F.greatest("first", "block")))
        .when(covers_block_start, F.array("last"))
        .otherwise(F.sequence("first", "last"))
    )
    return (
        intervals.join(queried_blocks, list(keys))
        .withColumn("block", F.explode(overlapping_blocks))
        .select(
            *keys,
            "copies",
            "best",
            direction.alias("reach"),
            F.explode(days).alias("day"),
        )
    )


def _block_start(day_column: str) -> Column:
    """Return the first day of the block containing ``day_column``; both are days since the Unix epoch."""
    return F.col(day_column) - F.pmod(day_column, F.lit(_BLOCK_DAYS))


def _filter_valid_terms(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    return terms.dropna(subset=list(keys)).filter(has_valid_term())


def _interval_boundary(day: Column, side: int) -> Column:
    return F.struct(day.alias("day"), F.lit(side).alias("side"))


def _cumulative_window(
    keys: Sequence[str | Column], *order: str | Column
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
