"""Case-level and policyholder-level reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import has_valid_term, in_force
from hearthbook.functions.money import MONEY_TOTAL, coalesce_zero
from hearthbook.operators.feed import (
    filter_credit_score_updates,
    filter_entries,
    parse_entries,
)
from hearthbook.operators.graphs import find_roots
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.operators.terms import count_in_terms
from hearthbook.plans.computed import (
    DirectorySource,
    resolve_email_directory,
    with_email,
)
from hearthbook.plans.measures import aggregate_losses
from hearthbook.rules import VALUATION_DATE
from hearthbook.schema import CUSTOMER
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise


def case_detail_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Write the ``case_details`` table: every case with its customer, address, coverages and claim count.

    Claims have no case ID, so each counts towards every case on the same house whose term includes the claim date.
    """
    catalog = SourceCatalog(spark, source)
    named_coverages = catalog["coverage_options"].filter(
        F.col("coverage_name").isNotNull()
    )
    sorted_coverages = F.sort_array(
        F.collect_set(F.struct("coverage_id", "coverage_name"))
    )
    coverages = (
        lookup(catalog["case_coverage"], named_coverages, "coverage_id", "inner")
        .groupBy("case_id")
        .agg(
            F.array_join(sorted_coverages["coverage_name"], "|").alias("coverage_names")
        )
    )
    claims = catalog.claims("house_id", "claim_date")
    report = (
        count_in_terms(
            catalog["case_portal"], claims, ["house_id"], "claim_date", "claim_count"
        )
        .transform(lookup, catalog["customer_info"].drop("address_id"), "customer_id")
        .transform(
            lookup,
            lookup(catalog["house_info"], catalog["address"], "address_id"),
            "house_id",
        )
        .join(coverages, "case_id", "left")
        .select(
            "case_id",
            "customer_id",
            "house_id",
            "first_name",
            "last_name",
            "address_line1",
            "city",
            "zipcode",
            F.coalesce("coverage_names", F.lit("")).alias("coverage_names"),
            "claim_count",
            F.coalesce(in_force(as_of), F.lit(False)).alias("in_force"),
        )
    )
    return prepare_job_folder(spark, output, "case_detail_report", source, as_of).write(
        "case_details", report
    )


def policyholder_profile(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Write the ``profiles`` table: case, house, coverage, claim and payout totals per customer.

    ``standing`` is 'active' if any case is in force, 'inactive' if the customer has cases but none
    in force, and 'prospect' if they have no cases.
    """
    catalog = SourceCatalog(spark, source)
    case_summary = (
        catalog["case_portal"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("case_count"),
            F.count_distinct("house_id").alias("house_count"),
            F.min("start_date").alias("first_start"),
            F.sum(F.when(in_force(as_of), F.col("coverage_limit"))).alias(
                "limit_in_force"
            ),
            F.when(F.bool_or(in_force(as_of)), "active")
            .otherwise("inactive")
            .alias("standing"),
        )
    )
    profiles = (
        catalog["customer_info"]
        .join(case_summary, "customer_id", "left")
        .join(aggregate_losses(catalog, "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce_zero("case_count").alias("case_count"),
            coalesce_zero("house_count").alias("house_count"),
            "first_start",
            coalesce_zero("limit_in_force").alias("limit_in_force"),
            coalesce_zero("claim_count").alias("claim_count"),
            coalesce_zero("total_paid", MONEY_TOTAL).alias("total_paid"),
            F.coalesce("standing", F.lit("prospect")).alias("standing"),
        )
    )
    return prepare_job_folder(
        spark, output, "policyholder_profile", source, as_of
    ).write("profiles", profiles)


def credit_score_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ``credit_history`` table: each customer's scores with their validity periods (SCD Type 2).

    The stored score and feed updates are ordered by ``credit_date``, so backdated updates apply
    retroactively. If a customer has several scores for one date, the latest entry is kept.
    """
    catalog = SourceCatalog(spark, source)
    customers = catalog["customer_info"]
    updates = parse_entries(
        filter_entries(catalog["entry_feed"], CUSTOMER, "update"), CUSTOMER
    )
    score_updates = lookup(
        filter_credit_score_updates(updates), customers, "customer_id", "left_semi"
    )
    stored_scores = customers.select(
        "customer_id", "credit_date", "credit_score"
    ).dropna()
    # Stored scores have a null entered_at, which sorts first, so feed updates take precedence.
    latest_score = F.max(F.struct("entered_at", "entry_id", "credit_score"))[
        "credit_score"
    ]
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    history = (
        union_by_name([stored_scores, score_updates])
        .groupBy("customer_id", F.col("credit_date").alias("valid_from"))
        .agg(latest_score.alias("credit_score"))
        .withColumn("previous_score", F.lag("credit_score").over(customer_window))
        .filter(~F.col("credit_score").eqNullSafe(F.col("previous_score")))
        .withColumn(
            "valid_to", F.date_sub(F.lead("valid_from").over(customer_window), 1)
        )
        .select("customer_id", "valid_from", "valid_to", "credit_score")
    )
    return prepare_job_folder(spark, output, "credit_score_history", source).write(
        "credit_history", history
    )


def renewal_notices(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    notice_days: int = 60,
    directory: DirectorySource = None,
) -> DataFrame:
    """Write the ``notices`` table: contact details for expiring cases that have not been renewed.

    The notice period covers ``notice_days`` days starting on ``as_of`` (inclusive). A case counts
    as renewed if its customer has a case on the same house with a later end date.
    """
    catalog = SourceCatalog(spark, source)
    policy_keys = ["customer_id", "house_id"]
    unexpired = catalog["case_portal"].filter(F.col("end_date") >= F.lit(as_of))
    expiring = unexpired.filter(
        in_force(as_of) & (F.col("end_date") < F.lit(as_of + timedelta(notice_days)))
    )
    latest_end_dates = unexpired.groupBy(*policy_keys).agg(
        F.max("end_date").alias("last_end")
    )
    emails = resolve_email_directory(catalog, directory)
    notices = (
        lookup(expiring, latest_end_dates, policy_keys)
        .filter(F.col("last_end").isNull() | (F.col("last_end") == F.col("end_date")))
        .transform(
            lookup, with_email(catalog["customer_info"], emails), "customer_id", "inner"
        )
        .select("case_id", "customer_id", "end_date", "phone", "email_address")
    )
    folder = prepare_job_folder(
        spark,
        output,
        "renewal_notices",
        source,
        as_of,
        notice_days,
        directory and emails,
    )
    return folder.write("notices", notices)


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Link each case to the case it renews, and trace the chain back to the original case.

    A case renews the case with the same customer and house that ends the day before it starts.
    If several match, the lowest case ID is used.
    """
    cases = SourceCatalog(spark, source)["case_portal"]
    policy_keys = ["customer_id", "house_id"]
    valid_cases = cases.filter(has_valid_term())
    predecessors = valid_cases.groupBy(
        *policy_keys, F.date_add("end_date", 1).alias("start_date")
    ).agg(F.min("case_id").alias("previous_case_id"))
    renewals = lookup(valid_cases, predecessors, [*policy_keys, "start_date"], "inner")
    renewals = materialise(renewals.select("case_id", "previous_case_id"))
    roots = find_roots(renewals.toDF("node", "parent")).withColumnRenamed(
        "node", "case_id"
    )
    return (
        cases.join(renewals, "case_id", "left")
        .join(roots, "case_id", "left")
        .select(
            "case_id",
            "previous_case_id",
            F.coalesce("root", "case_id").alias("first_case_id"),
            coalesce_zero("steps", "int").alias("renewal_count"),
        )
    )
