"""Columns computed at read time and the lookups that support them."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import age
from hearthbook.functions.text import truncate_to_limit
from hearthbook.operators.joins import lookup
from hearthbook.plans.measures import (
    claim_counts,
    possession_values,
    with_address,
    with_claim_count,
    with_possession_value,
)
from hearthbook.plans.reports import customer_source_report, replacement_cost_pivot
from hearthbook.rules import VALUATION_DATE, has_too_many_claims
from hearthbook.schema import (
    EMAIL_DIRECTORY,
    EMBEDDED_TABLES,
    EXTRACT_TABLES,
    ID,
    MONEY,
    TEXT,
)
from hearthbook.sources.book import (
    SourceCatalog,
    Source,
    conform_to_schema,
    create_empty_df,
    register_temp_view,
)

# An external email directory, given as a DataFrame, a Parquet path or a catalog table name.
DirectorySource = DataFrame | str | None


def resolve_email_directory(
    catalog: SourceCatalog, directory: DirectorySource
) -> DataFrame:
    """Return the supplied email directory, falling back to the one in the source catalog.

    The table comes from an external system, so the catalog may not have it. If neither is
    available, return an empty DataFrame.
    """
    if isinstance(directory, str):
        directory = (
            catalog.spark.read.parquet(directory)
            if "/" in directory
            else catalog.spark.table(directory)
        )
    if directory is not None:
        return conform_to_schema(directory, EMAIL_DIRECTORY)
    if EMAIL_DIRECTORY.name in catalog:
        return catalog[EMAIL_DIRECTORY.name]
    logging.getLogger(__name__).warning(
        "no e-mail directory was given; all addresses will be empty"
    )
    return create_empty_df(catalog.spark, EMAIL_DIRECTORY)


def directory_emails(directory: DataFrame) -> DataFrame:
    """Deduplicate the directory to one ``email_address`` per ``customer_id``.

    If a customer's rows disagree, the address is null and ``email_conflict`` is true.
    """
    min_email = F.min("email_address")
    max_email = F.max("email_address")
    has_conflict = max_email.isNotNull() & (
        (min_email != max_email) | (F.count("email_address") < F.count("*"))
    )
    emails = directory.groupBy(F.col("entity_id").alias("customer_id")).agg(
        max_email.alias("email_address"), has_conflict.alias("email_conflict")
    )
    address = F.coalesce(truncate_to_limit("email_address"), F.lit(""))
    return emails.withColumn("email_address", F.when(~F.col("email_conflict"), address))


def with_email(customers: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``email_address`` and ``email_conflict``. Customers missing from the directory get an empty address."""
    is_unmatched = F.col("email_conflict").isNull()
    return customers.join(
        directory_emails(directory), "customer_id", "left"
    ).withColumns(
        {
            "email_address": F.when(is_unmatched, "").otherwise(F.col("email_address")),
            "email_conflict": F.coalesce("email_conflict", F.lit(False)),
        }
    )


def customer_computed_columns(
    spark: SparkSession,
    source: Source,
    *,
    directory: DirectorySource = None,
    as_of: date | datetime | None = VALUATION_DATE,
) -> DataFrame:
    """Enrich each customer with their age and an email address from an external directory.

    Registers the ``customers`` view, with both stored and computed columns, and the
    ``email_conflicts`` view, with each customer's conflicting directory rows. With
    ``as_of=None``, ages are computed at query time.
    """
    catalog = SourceCatalog(spark, source)
    directory = resolve_email_directory(catalog, directory)
    enriched = with_email(catalog["customer_info"], directory).withColumn(
        "age", age("birth_date", as_of)
    )
    customers = register_temp_view(enriched, "customers")
    conflicting_ids = customers.filter("email_conflict").select(
        F.col("customer_id").alias("entity_id")
    )
    register_temp_view(
        lookup(directory, conflicting_ids, "entity_id", "left_semi").distinct(),
        "email_conflicts",
    )
    return customers.select("customer_id", "email_address", "email_conflict", "age")


def house_possession_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total possession value per house and register the ``houses`` view."""
    catalog = SourceCatalog(spark, source)
    houses = register_temp_view(
        with_possession_value(catalog["house_info"], catalog), "houses"
    )
    return houses.select("house_id", "internal_possession_value")


def house_claim_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the claims on each house and flag whether it is eligible to enrol a new case."""
    catalog = SourceCatalog(spark, source)
    return with_claim_count(catalog["house_info"], catalog).select(
        "house_id", "claim_count", (~has_too_many_claims()).alias("may_enrol")
    )


def register_lookups(
    catalog: SourceCatalog,
    directory: DirectorySource = None,
    as_of: date | datetime | None = VALUATION_DATE,
) -> None:
    """Register five SQL lookup functions in the Spark session.

    The functions are ``customer_email(customer_id)``, ``customer_age(customer_id)``,
    ``possession_value(house_id)``, ``zip_crime_rate(zipcode)`` and ``claim_count(house_id)``.
    They are SQL UDFs, so Spark rewrites a per-row call as a single join.
    """
    emails = directory_emails(resolve_email_directory(catalog, directory)).select(
        "customer_id", "email_address"
    )
    ages = catalog["customer_info"].select("customer_id", age("birth_date", as_of))
    crime_rates = catalog["community_environment"].select("zipcode", "crime_rate")
    _register_lookup("customer_email", emails, ID, TEXT, missing="''")
    _register_lookup("customer_age", ages, ID, "int")
    _register_lookup(
        "possession_value", possession_values(catalog).dropna(), ID, MONEY, missing="0"
    )
    _register_lookup("zip_crime_rate", crime_rates, TEXT, "int")
    _register_lookup("claim_count", claim_counts(catalog), ID, "bigint", missing="0")


def _register_lookup(
    name: str,
    lookup_df: DataFrame,
    key_type: str,
    return_type: str,
    missing: str = "NULL",
) -> None:
    """Create the SQL function ``name`` over ``lookup_df``, a key-value table with one row per key.

    Null keys are filtered out, so ``<=>`` is equivalent to ``=`` here. It gives the join a separate
    shuffle, which lets Spark split skewed keys, as in :func:`hearthbook.operators.joins.lookup`.
    """
    lookup_df = lookup_df.toDF("lookup_key", "answer").filter(
        F.col("lookup_key").isNotNull()
    )
    lookup_df.createOrReplaceTempView(f"{name}_answers")
    key_expr = "rtrim(wanted)" if key_type == TEXT else "wanted"
    lookup_df.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted {key_type}) RETURNS {return_type}
        RETURN (
            SELECT CASE WHEN count(*) = 0 THEN {missing} ELSE max(answer) END
            FROM {name}_answers
            WHERE lookup_key <=> {key_expr}
        )
        """)


def publish_views(
    spark: SparkSession,
    source: Source,
    directory: DirectorySource = None,
    as_of: date | datetime | None = VALUATION_DATE,
) -> None:
    """Register ``customers``, ``houses`` and both reports as temporary views over ``source``."""
    customer_computed_columns(spark, source, directory=directory, as_of=as_of)
    for publish in (
        house_possession_value,
        customer_source_report,
        replacement_cost_pivot,
    ):
        publish(spark, source)


def register_sql_objects(
    spark: SparkSession,
    source: Source,
    directory: DirectorySource = None,
    as_of: date | datetime | None = VALUATION_DATE,
) -> None:
    """Register the insurer's tables, the views and the five lookup functions for use in ``spark.sql``."""
    catalog = SourceCatalog(spark, source)
    directory = resolve_email_directory(catalog, directory)
    for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES):
        catalog[table.name].createOrReplaceTempView(table.name)
    publish_views(spark, source, directory, as_of)
    register_lookups(catalog, directory, as_of)


def sql_lookup_functions(
    spark: SparkSession,
    source: Source,
    *,
    directory: DirectorySource = None,
    as_of: date | datetime | None = VALUATION_DATE,
) -> DataFrame:
    """Register the five SQL lookup functions and evaluate them for every case."""
    catalog = SourceCatalog(spark, source)
    register_lookups(catalog, directory, as_of)
    return spark.sql(
        """
        SELECT case_id,
               customer_email(customer_id) AS email_address,
               customer_age(customer_id) AS age,
               possession_value(house_id) AS possession_value,
               zip_crime_rate(zipcode) AS crime_rate,
               claim_count(house_id) AS claim_count
        FROM {cases}
        """,
        cases=lookup(
            catalog["case_portal"],
            with_address(catalog["house_info"], catalog),
            "house_id",
        ),
    )
