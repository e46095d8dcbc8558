"""Delete jobs that preserve referential integrity. Deletes never cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import coalesce_zero
from hearthbook.maintenance.statements import delete
from hearthbook.operators.constraints import mark_accepted_batches, stored_keys
from hearthbook.operators.feed import filter_entries
from hearthbook.operators.id_sets import IdSet
from hearthbook.operators.joins import (
    lookup,
    mark_matches,
    prefilter_by_keys,
    union_by_name,
)
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CLAIM,
    CUSTOMER,
    HOUSE,
    Table,
    get_child_tables,
)
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise

DELETABLE = (CUSTOMER, HOUSE, CASE, CLAIM)

_ROW_KEY_COLUMNS = ("target_table", "row_id")


def _with_row_key(df: DataFrame, table: Table) -> DataFrame:
    """Add ``target_table`` and ``row_id``, which together identify a row across tables."""
    return df.withColumns(
        {"target_table": F.lit(table.name), "row_id": F.col(table.id_column)}
    )


def _ids_for_table(row_keys: DataFrame, table: Table) -> DataFrame:
    """Return the ids in ``row_keys`` that belong to ``table``."""
    return row_keys.filter(F.col("target_table") == table.name).select(
        F.col("row_id").alias(table.id_column)
    )


def find_dependants(catalog: SourceCatalog, parent_keys: DataFrame) -> DataFrame:
    """Return the ``child_rows`` count and ``blocked_by`` tables for each referenced row in ``parent_keys``.

    Child rows are prefiltered to the requested parents before deduplication.
    """

    def get_references(child: Table, parent: Table) -> DataFrame:
        dedup_columns = (
            [*child.key, parent.id_column] if child.numbered else child.columns
        )
        children = prefilter_by_keys(
            catalog[child.name].select(*dedup_columns),
            _ids_for_table(parent_keys, parent),
        )
        children = children.distinct() if child.may_repeat else children
        return _with_row_key(children, parent).select(
            *_ROW_KEY_COLUMNS, F.lit(child.name).alias("child_table")
        )

    return (
        union_by_name(
            get_references(child, parent)
            for parent in DELETABLE
            for child in get_child_tables(parent)
        )
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.count("*").alias("child_rows"),
            F.sort_array(F.collect_set("child_table")).alias("blocked_by"),
        )
    )


def remove_deleted_rows(
    df: DataFrame, table: Table, deleted_keys: DataFrame
) -> DataFrame:
    """Return ``df`` without the rows that ``deleted_keys`` identifies by ``target_table`` and ``row_id``."""
    return IdSet.of(_ids_for_table(deleted_keys, table), table.id_column).outside(
        df, table.id_column
    )


def restricted_delete(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete customers, houses, cases and claims, rejecting any batch with a row that is still referenced.

    Each entry is validated against the tables before any deletes. Its ``outcome`` is 'missing' (row
    not found, which doesn't fail the batch), 'blocked', 'rolled_back' (another entry in the batch
    is blocked) or 'deleted'. Writes new versions of the four tables, plus ``delete_verdicts``,
    which also lists the tables that block each entry.
    """
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, "restricted_delete", source)
    requests = union_by_name(
        _with_row_key(filter_entries(catalog["entry_feed"], table, "delete"), table)
        for table in DELETABLE
    )
    existing_keys = union_by_name(
        _with_row_key(stored_keys(catalog, table), table).select(*_ROW_KEY_COLUMNS)
        for table in DELETABLE
    )
    requests = materialise(
        mark_matches(
            requests.select("entry_id", "batch_id", *_ROW_KEY_COLUMNS).distinct(),
            existing_keys,
            "found",
        )
    )
    matched_requests = requests.filter("found")

    is_blocked = F.col("child_rows") > 0
    with_child_counts = lookup(
        requests, find_dependants(catalog, matched_requests), _ROW_KEY_COLUMNS
    ).withColumn("child_rows", coalesce_zero("child_rows"))
    outcome = (
        F.when(~F.col("found"), "missing")
        .when(is_blocked, "blocked")
        .when(~F.col("accepted"), "rolled_back")
        .otherwise("deleted")
    )
    validated = mark_accepted_batches(
        materialise(with_child_counts), spoiled=is_blocked
    )
    results = folder.write(
        "delete_verdicts",
        validated.select(
            "entry_id",
            "batch_id",
            *_ROW_KEY_COLUMNS,
            "child_rows",
            outcome.alias("outcome"),
            "blocked_by",
        ),
    )
    deleted = results.filter(F.col("outcome") == "deleted")
    folder.write_all(
        {
            table.name: remove_deleted_rows(catalog[table.name], table, deleted)
            for table in DELETABLE
        }
    )
    return results.drop("blocked_by")


def unused_address_purge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete addresses that no house or customer references, to avoid retaining unneeded personal data.

    Addresses referenced by a feed entry are also kept, since that entry may still be applied. Writes
    the new ``address`` table and returns ``purged_addresses``, which holds only the deleted ids.
    """
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, "unused_address_purge", source)
    referencing_tables = [child.name for child in get_child_tables(ADDRESS)] + (
        ["entry_feed"] if "entry_feed" in catalog else []
    )
    referenced_ids = union_by_name(
        catalog[name].select(ADDRESS.id_column) for name in referencing_tables
    ).distinct()
    purged_ids = folder.write(
        "purged_addresses",
        stored_keys(catalog, ADDRESS).join(
            referenced_ids, ADDRESS.id_column, "left_anti"
        ),
    )
    folder.write(ADDRESS.name, delete(catalog, ADDRESS, purged_ids))
    return purged_ids
