"""Primary key, foreign key, length and business rule checks for DataFrames.

Parquet enforces none of these constraints, so loaders and writers check them before writing. Every
check keeps all rows and records each row's first violation in the ``fault`` column; a null
``fault`` means the row has passed so far. Key comparisons ignore trailing spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import is_too_long
from hearthbook.operators.id_sets import IdSet
from hearthbook.operators.joins import mark_matches
from hearthbook.rules import has_too_many_claims, is_high_crime, is_zero_payment
from hearthbook.schema import ADDRESS, CASE, EMBEDDED_TABLES, PAYMENT, TEXT, Table
from hearthbook.sources.book import SourceCatalog
from hearthbook.sources.storage import materialise

FAULT = "fault"

# Keys compress so well that a shuffle partition of the usual size in bytes holds many millions.
KEYS_PER_TASK = 500_000


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def normalise_key(table: Table, column: str) -> Column:
    """Normalise a primary or foreign key column for comparison by trimming trailing spaces from text."""
    return (F.rtrim(column) if table.columns[column] == TEXT else F.col(column)).alias(
        column
    )


def stored_keys(catalog: SourceCatalog, table: Table) -> DataFrame:
    """Return the distinct keys of a stored table."""
    if not table.may_repeat:
        return catalog[table.name].select(*table.key)
    return (
        catalog[table.name]
        .select(*(normalise_key(table, column) for column in table.key))
        .distinct()
    )


def find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Return the duplicate keys in ``rows`` with their count in ``copies``, ignoring keys that contain nulls."""
    keys = rows.select(*(normalise_key(table, column) for column in table.key)).dropna()
    keys = keys.repartition(_estimate_partition_count(rows), *table.key)
    return (
        keys.groupBy(*table.key)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def split_duplicate_candidates(
    rows: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique key and those that may be duplicates or conflicts.

    Only a numeric id or key hash per row is shuffled to find candidates. Hash collisions just add
    false positives to the candidates. ``rows`` is read more than once.
    """
    key_columns = [normalise_key(table, column) for column in table.key]
    rows = rows.withColumn(
        "_number",
        (
            F.coalesce(*key_columns, F.lit(0))
            if table.numbered
            else F.xxhash64(*key_columns)
        ),
    )
    duplicate_hashes = materialise(
        rows.groupBy("_number").count().filter(F.col("count") > 1).select("_number")
    )
    unique_rows, candidates = (
        rows.join(duplicate_hashes, "_number", how).drop("_number")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, candidates


def flag_violation(rows: DataFrame, condition: Column, fault: str) -> DataFrame:
    """Set ``fault`` on rows that match ``condition`` and have no earlier violation."""
    violation = F.when(condition, fault)
    return rows.withColumn(
        FAULT, F.coalesce(FAULT, violation) if FAULT in rows.columns else violation
    )


def check_not_null(rows: DataFrame, table: Table) -> DataFrame:
    """Flag rows with a null in any key column as 'null_key'."""
    return flag_violation(
        rows, any_of(F.col(column).isNull() for column in table.key), "null_key"
    )


def check_lengths(rows: DataFrame, table: Table) -> DataFrame:
    """Flag rows with a text value over its column's length limit as 'too_long'."""
    return flag_violation(
        rows, any_of(is_too_long(column) for column in table.text_columns), "too_long"
    )


def check_unique(rows: DataFrame, table: Table) -> DataFrame:
    """Flag all otherwise valid rows that share a key as 'repeated_key'."""
    valid_rows = rows.filter(F.col(FAULT).isNull()) if FAULT in rows.columns else rows
    return _flag_matching_keys(
        rows,
        table,
        find_duplicate_keys(valid_rows, table).drop("copies"),
        "repeated_key",
    )


def check_key_not_exists(
    rows: DataFrame, table: Table, catalog: SourceCatalog
) -> DataFrame:
    """Flag rows whose key already exists in the stored table as 'stored_key'."""
    rows, existing_rows = materialise(rows), catalog[table.name]
    key_columns = [normalise_key(table, column) for column in table.key]
    num_partitions = _estimate_partition_count(rows, existing_rows)
    existing_keys, incoming_keys = (
        keys.repartition(num_partitions, *table.key)
        for keys in (
            existing_rows.select(*key_columns),
            rows.select(*key_columns).distinct(),
        )
    )
    return _flag_matching_keys(
        rows,
        table,
        existing_keys.distinct().join(incoming_keys, list(table.key)),
        "stored_key",
    )


def check_foreign_keys(
    rows: DataFrame,
    table: Table,
    catalog: SourceCatalog,
    parents: Sequence[Table] | None = None,
    ids: Mapping[Table, IdSet] | None = None,
) -> DataFrame:
    """Flag rows with an unmatched, non-null foreign key to any of ``parents`` (default: all) as 'reference'.

    Pass precomputed ``ids`` to avoid reading a parent table again.
    """
    for parent in table.parents if parents is None else parents:
        if parent.numbered and parent not in EMBEDDED_TABLES:
            parent_ids = (
                ids[parent]
                if ids and parent in ids
                else IdSet.of(catalog[parent.name], parent.id_column)
            )
            marked = parent_ids.mark(rows, parent.id_column, "_listed")
        else:
            marked = _mark_matching_keys(rows, table, stored_keys(catalog, parent))
        is_orphan = F.col(parent.id_column).isNotNull() & ~F.col("_listed")
        rows = flag_violation(marked, is_orphan, "reference").drop("_listed")
    return rows


def check_high_crime(addresses: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Flag addresses in zip codes with a disqualifying crime rate as 'high_crime'."""
    high_crime_zipcodes = (
        catalog["community_environment"].filter(is_high_crime()).select("zipcode")
    )
    return _flag_matching_keys(addresses, ADDRESS, high_crime_zipcodes, "high_crime")


def check_claim_history(cases: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Flag cases on houses with too many claims as 'claim_history'."""
    claim_counts = (
        catalog.claims("house_id")
        .groupBy("house_id")
        .agg(F.count("*").alias("claim_count"))
    )
    ineligible_houses = claim_counts.filter(has_too_many_claims()).select("house_id")
    return _flag_matching_keys(cases, CASE, ineligible_houses, "claim_history")


def check_zero_amount(payments: DataFrame) -> DataFrame:
    """Flag payments of exactly zero as 'zero_amount'."""
    return flag_violation(payments, is_zero_payment(), "zero_amount")


def check_business_rule(
    rows: DataFrame, table: Table, catalog: SourceCatalog
) -> DataFrame:
    """Apply the business rule for ``table``, if it has one."""
    if table is ADDRESS:
        return check_high_crime(rows, catalog)
    if table is CASE:
        return check_claim_history(rows, catalog)
    if table is PAYMENT:
        return check_zero_amount(rows)
    return rows


def mark_accepted_batches(rows: DataFrame, spoiled: Column | None = None) -> DataFrame:
    """Add ``accepted``, which is false for an entire ``batch_id`` if any of its rows matches ``spoiled``.

    By default, any violation rejects the batch.
    """
    spoiled = F.col(FAULT).isNotNull() if spoiled is None else spoiled
    marked = mark_matches(
        rows, rows.filter(spoiled).select("batch_id").distinct(), "refused"
    )
    return marked.withColumn("accepted", ~F.col("refused")).drop("refused")


def _estimate_partition_count(*dfs: DataFrame) -> int:
    """Return a partition count that limits each task to about ``KEYS_PER_TASK`` distinct keys of ``dfs``."""
    min_partitions = sum(df.count() for df in dfs) // KEYS_PER_TASK + 1
    return max(min_partitions, dfs[0].sparkSession.sparkContext.defaultParallelism)


def _mark_matching_keys(rows: DataFrame, table: Table, keys: DataFrame) -> DataFrame:
    """Add ``_listed``, true where the normalised key is in ``keys``. The original columns are unchanged."""
    join_keys = {f"_{column}": normalise_key(table, column) for column in keys.columns}
    return mark_matches(
        rows.withColumns(join_keys), keys.toDF(*join_keys), "_listed"
    ).drop(*join_keys)


def _flag_matching_keys(
    rows: DataFrame, table: Table, keys: DataFrame, fault: str
) -> DataFrame:
    return flag_violation(
        _mark_matching_keys(rows, table, keys), F.col("_listed"), fault
    ).drop("_listed")
