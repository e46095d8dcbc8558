"""Constraint violation reports that run each loader check independently against the stored tables.

Unlike the audits, which add context, these identify the violating rows using a common schema:
``table_name``, ``row_key`` (the key values joined by '/'), ``rule`` and ``row_count``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.fields import entry_field_text, is_malformed, try_parse_as
from hearthbook.operators import constraints
from hearthbook.operators.constraints import FAULT, normalise_key
from hearthbook.operators.feed import parse_entries
from hearthbook.operators.joins import union_by_name
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CODE_LIST,
    EXTRACT_TABLES,
    PAYMENT,
    SECURITY_SYSTEM,
    TEXT,
    Table,
)
from hearthbook.sources.book import SourceCatalog, Source

_TABLES = (*EXTRACT_TABLES, SECURITY_SYSTEM)


def _select_violation_keys(check_results: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows with a non-null ``fault`` by table, key and rule, weighted by ``copies`` if present."""

    def select_violations(table: Table, df: DataFrame) -> DataFrame:
        key_parts = (
            F.coalesce(normalise_key(table, column).cast("string"), F.lit(""))
            for column in table.key
        )
        return df.filter(F.col(FAULT).isNotNull()).select(
            F.lit(table.name).alias("table_name"),
            F.concat_ws("/", *key_parts).alias("row_key"),
            F.col(FAULT).alias("rule"),
            "copies" if "copies" in df.columns else F.lit(1).alias("copies"),
        )

    violations = union_by_name(
        select_violations(table, df) for table, df in check_results.items()
    )
    return violations.groupBy("table_name", "row_key", "rule").agg(
        F.sum("copies").alias("row_count")
    )


def _find_key_conflicts(catalog: SourceCatalog, key_length: int) -> DataFrame:
    """Find duplicate keys in stored tables, and feed inserts or upserts whose key already exists.

    The feed check is skipped for auto-numbered tables because their new rows don't supply a key.
    """
    new_rows = catalog["entry_feed"].filter(
        F.col("change_kind").isin("insert", "upsert")
    )

    def find_table_conflicts(table: Table) -> DataFrame:
        dupes = constraints.find_duplicate_keys(catalog[table.name], table).withColumn(
            FAULT, F.lit("repeated_key")
        )
        if table.numbered:
            return dupes
        entries = parse_entries(
            new_rows.filter(F.col("target_table") == table.name), table
        )
        incoming_keys = entries.groupBy(*table.key).agg(F.count("*").alias("copies"))
        return union_by_name(
            [dupes, constraints.check_key_not_exists(incoming_keys, table, catalog)]
        )

    return _select_violation_keys(
        {
            table: find_table_conflicts(table)
            for table in _TABLES
            if len(table.key) == key_length
        }
    )


def null_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with a null key column, and null elements in security system lists."""
    catalog = SourceCatalog(spark, source)
    return _select_violation_keys(
        {
            table: constraints.check_not_null(catalog.as_extracted(table), table)
            for table in _TABLES
        }
    )


def duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate single-column keys, including feed inserts or upserts whose key already exists."""
    return _find_key_conflicts(SourceCatalog(spark, source), key_length=1)


def duplicate_composite_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate two-column keys, including feed inserts or upserts whose key already exists."""
    return _find_key_conflicts(SourceCatalog(spark, source), key_length=2)


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with a foreign key that has no matching parent row."""
    catalog = SourceCatalog(spark, source)

    def check_table(table: Table) -> DataFrame:
        df = catalog[table.name]
        if table.may_repeat:
            key_columns = dict.fromkeys(
                [*table.key, *(parent.id_column for parent in table.parents)]
            )
            df = df.groupBy(*key_columns).agg(F.count("*").alias("copies"))
        return constraints.check_foreign_keys(df, table, catalog)

    return _select_violation_keys(
        {table: check_table(table) for table in _TABLES if table.parents}
    )


def high_crime_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find addresses that violate the high-crime rule."""
    catalog = SourceCatalog(spark, source)
    return _select_violation_keys(
        {ADDRESS: constraints.check_high_crime(catalog[ADDRESS.name], catalog)}
    )


def claim_history_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find cases that currently violate the claim-history rule."""
    catalog = SourceCatalog(spark, source)
    return _select_violation_keys(
        {CASE: constraints.check_claim_history(catalog[CASE.name], catalog)}
    )


def zero_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments that violate the non-zero amount rule."""
    return _select_violation_keys(
        {
            PAYMENT: constraints.check_zero_amount(
                SourceCatalog(spark, source)[PAYMENT.name]
            )
        }
    )


def invalid_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find feed values that fail type or length validation, so that clerks can correct them."""
    write_entries = SourceCatalog(spark, source)["entry_feed"].filter(
        F.col("change_kind") != "delete"
    )

    def validate_fields(table: Table) -> DataFrame:
        field_checks = (
            F.struct(
                F.lit(field).alias("field_name"),
                F.lit(field_type).alias("field_type"),
                entry_field_text(table, field).alias("field_value"),
                F.lit("too_long" if field_type == TEXT else "domain").alias("rule"),
                try_parse_as(entry_field_text(table, field), field_type)
                .isNotNull()
                .alias("fits"),
            )
            for field, field_type in table.fields.items()
        )
        well_formed_entries = write_entries.filter(
            (F.col("target_table") == table.name) & ~is_malformed(table)
        )
        return well_formed_entries.select(
            "entry_id", "target_table", F.inline(F.array(*field_checks))
        )

    results = union_by_name(
        validate_fields(table)
        for table in _TABLES
        if table.fields and table is not CODE_LIST
    )
    return (
        results.filter(F.col("field_value").isNotNull() & ~F.col("fits"))
        .drop("fits")
        .distinct()
    )
