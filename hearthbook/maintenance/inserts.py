"""Validated inserts: each batch is accepted or rejected atomically, and new rows get sequential ids.

Every job writes the updated target table, ``accepted_entries`` and ``refused_entries`` to its output
folder. ``refused_entries`` holds each rejected entry as submitted, along with its ``fault``, so
that it can be corrected and resubmitted. Each job returns a validation result for every entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import coalesce_zero
from hearthbook.operators.constraints import (
    FAULT,
    mark_accepted_batches,
    check_business_rule,
    check_foreign_keys,
    check_not_null,
    check_key_not_exists,
    check_unique,
)
from hearthbook.operators.feed import filter_entries, parse_entries
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.operators.ordered import number_rows
from hearthbook.plans.measures import claim_counts
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CASE_COVERAGE,
    CLAIM,
    CODE_LIST,
    CUSTOMER,
    ENTRY_FEED,
    FOLLOWUP_FEED,
    HOUSE,
    PAYMENT,
    POSSESSION,
    SECURITY_SYSTEM,
    Table,
)
from hearthbook.sources.book import SourceCatalog, Source, conform_to_schema
from hearthbook.sources.storage import prepare_job_folder, materialise

VALIDATION_RESULT_COLUMNS = ("entry_id", "batch_id", FAULT, "accepted")


def validate_new_rows(df: DataFrame, table: Table, catalog: SourceCatalog) -> DataFrame:
    """Validate rows for insertion into ``table``, recording each row's first violation in ``fault``."""
    if table.numbered:
        df = check_foreign_keys(df, table, catalog)
    else:
        df = check_foreign_keys(check_not_null(df, table), table, catalog)
        df = check_unique(materialise(check_key_not_exists(df, table, catalog)), table)
    return check_business_rule(df, table, catalog)


def assign_ids(
    df: DataFrame, table: Table, catalog: SourceCatalog, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential ids ordered by ``order_by``, starting at the table's maximum id plus one."""
    max_id = catalog[table.name].agg(coalesce_zero(F.max(table.id_column))).scalar()
    numbered = number_rows(df, [], order_by, table.id_column)
    return numbered.withColumn(table.id_column, F.col(table.id_column) + max_id)


def as_table_rows(entries: DataFrame, table: Table) -> DataFrame:
    """Conform accepted entries to the schema of ``table``, setting ``recorded_at`` to ``entered_at``."""
    return conform_to_schema(
        entries.withColumn("recorded_at", F.col("entered_at")), table
    )


def validate_inserts(
    catalog: SourceCatalog, tables: Sequence[Table], feed: Table
) -> DataFrame:
    """Return the feed's deduplicated inserts into ``tables``, with typed fields, ``fault`` and ``accepted``."""

    def validate_entries(table: Table) -> DataFrame:
        entries = filter_entries(catalog[feed.name], table, "insert").distinct()
        return validate_new_rows(parse_entries(entries, table), table, catalog)

    return mark_accepted_batches(
        materialise(union_by_name(validate_entries(table) for table in tables))
    )


def insert_entries(
    spark: SparkSession,
    source: Source,
    output: str | None,
    tables: Sequence[Table],
    feed: Table = ENTRY_FEED,
) -> DataFrame:
    """Apply the feed's inserts to ``tables`` and return both the accepted and the rejected entries."""
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, f"{tables[0].name}_insert", source)
    validated = validate_inserts(catalog, tables, feed)

    def build_new_rows(table: Table) -> DataFrame:
        entries = filter_entries(validated.filter("accepted"), table, "insert").drop(
            "field_names", "field_values"
        )
        return (
            assign_ids(entries, table, catalog, ["entry_id"])
            if table.numbered
            else entries
        )

    accepted = folder.write(
        "accepted_entries", union_by_name(build_new_rows(table) for table in tables)
    )
    output_tables = {
        table.name: catalog[table.name].union(
            as_table_rows(filter_entries(accepted, table, "insert"), table)
        )
        for table in tables
    }
    output_tables["refused_entries"] = validated.filter(~F.col("accepted")).select(
        *feed.columns, FAULT
    )
    rejected = folder.write_all(output_tables)["refused_entries"].withColumn(
        "accepted", F.lit(False)
    )
    return union_by_name(
        [accepted, rejected.select(*VALIDATION_RESULT_COLUMNS, "target_table")]
    )


def _insert(
    spark: SparkSession,
    source: Source,
    output: str | None,
    table: Table,
    feed: Table = ENTRY_FEED,
) -> DataFrame:
    """Insert into one table and return the validation results with each new row's id, foreign keys and fields."""
    id_columns = [table.id_column] if table.numbered else []
    foreign_keys = [
        parent.id_column
        for parent in table.parents
        if parent.id_column not in table.fields
    ]
    return insert_entries(spark, source, output, [table], feed).select(
        *VALIDATION_RESULT_COLUMNS, *id_columns, *foreign_keys, *table.fields
    )


def address_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert addresses, rejecting any batch with an unknown or high-crime zip code."""
    return _insert(spark, source, output, ADDRESS)


def house_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert houses that reference an existing address. Fields arrive as strings in any order."""
    return _insert(spark, source, output, HOUSE)


def customer_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert customers that reference an existing address and acquisition channel."""
    return _insert(spark, source, output, CUSTOMER)


def case_enrolment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Enrol cases, rejecting any batch with a house that has more than five existing claims."""
    return _insert(spark, source, output, CASE)


def claim_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert claims and report each house's running claim count, including existing claims, in ``house_claims``."""
    results = _insert(spark, source, output, CLAIM)
    has_house_id = F.col("house_id").isNotNull()
    with_claim_counts = (
        number_rows(results.filter(has_house_id), ["house_id"], ["entry_id"], "filed")
        .transform(lookup, claim_counts(SourceCatalog(spark, source)), "house_id")
        .select(
            *results.columns,
            (F.col("filed") + coalesce_zero("claim_count")).alias("house_claims"),
        )
    )
    return union_by_name([with_claim_counts, results.filter(~has_house_id)])


def payment_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert payments, rejecting any batch with a zero amount or an unknown claim or coverage."""
    return _insert(spark, source, output, PAYMENT)


def possession_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert possessions, enforcing unique item names per house."""
    return _insert(spark, source, output, POSSESSION)


def link_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Link coverages to cases and security systems to houses, rejecting duplicate links."""
    results = insert_entries(spark, source, output, [CASE_COVERAGE, SECURITY_SYSTEM])
    return results.select("entry_id", "batch_id", "target_table", FAULT, "accepted")


def code_insert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add the follow-up feed's new coverages and acquisition channels, which share one run of ids."""
    return _insert(spark, source, output, CODE_LIST, FOLLOWUP_FEED)
