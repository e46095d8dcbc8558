"""Shared metrics and lookups, each aggregated to one row per join key before joining."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import days_inclusive, has_valid_term
from hearthbook.functions.money import MONEY_TOTAL, coalesce_zero, total
from hearthbook.operators.constraints import stored_keys
from hearthbook.operators.joins import lookup
from hearthbook.operators.terms import count_in_terms
from hearthbook.schema import MONEY, POSSESSION, SECURITY_SYSTEM
from hearthbook.sources.book import SourceCatalog


def claim_counts(catalog: SourceCatalog, key: str = "house_id") -> DataFrame:
    """Return ``claim_count`` for each house or customer that has claims."""
    return (
        catalog.claims(key).dropna().groupBy(key).agg(F.count("*").alias("claim_count"))
    )


def claim_totals(catalog: SourceCatalog) -> DataFrame:
    """Return ``total_paid`` for each ``claim_id`` with a non-null payment amount, regardless of payment status."""
    has_claim_and_amount = (
        F.col("claim_id").isNotNull() & F.col("amount_paid").isNotNull()
    )
    payments = catalog.payments("claim_id", "amount_paid", where=has_claim_and_amount)
    return payments.groupBy("claim_id").agg(total("amount_paid").alias("total_paid"))


def with_total_paid(claims: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add ``total_paid`` to claims, defaulting to 0. Expects one row per ``claim_id``."""
    claims_with_totals = claims.join(claim_totals(catalog), "claim_id", "left")
    return claims_with_totals.withColumn(
        "total_paid", coalesce_zero("total_paid", MONEY_TOTAL)
    )


def aggregate_losses(catalog: SourceCatalog, key: str) -> DataFrame:
    """Return ``claim_count`` and ``total_paid`` for each house or customer that has claims."""
    return (
        with_total_paid(catalog.claims(key).dropna(), catalog)
        .groupBy(key)
        .agg(F.count("*").alias("claim_count"), total("total_paid").alias("total_paid"))
    )


def possession_values(catalog: SourceCatalog) -> DataFrame:
    """Return ``internal_possession_value`` for each house with possessions, summed after deduplication."""
    possessions = catalog.without_copies(POSSESSION)
    return possessions.groupBy("house_id").agg(
        F.sum("item_value").alias("internal_possession_value")
    )


def with_possession_value(houses: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add ``internal_possession_value`` to houses, defaulting to 0 for those without possessions."""
    houses_with_values = houses.join(possession_values(catalog), "house_id", "left")
    return houses_with_values.withColumn(
        "internal_possession_value", coalesce_zero("internal_possession_value", MONEY)
    )


def with_insured_value(houses: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add ``insured_value``: replacement cost plus possession value, or null if the cost is null."""
    insured_value = F.col("replacement_cost") + F.col("internal_possession_value")
    return with_possession_value(houses, catalog).withColumn(
        "insured_value", insured_value.cast(MONEY)
    )


def with_claim_count(houses: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add ``claim_count`` to houses, defaulting to 0 for those without claims."""
    houses_with_counts = houses.join(claim_counts(catalog), "house_id", "left")
    return houses_with_counts.withColumn("claim_count", coalesce_zero("claim_count"))


def with_address(df: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Join the address columns on ``address_id``, trimming trailing spaces from ``zipcode``."""
    return lookup(
        df, catalog["address"].withColumn("zipcode", F.rtrim("zipcode")), "address_id"
    )


def with_hazards(df: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add the address columns and community hazard metrics; null where a lookup has no match."""
    return lookup(
        with_address(df, catalog), catalog["community_environment"], "zipcode"
    )


def with_security_count(houses: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add ``security_count``: the number of distinct security systems per house, ignoring trailing spaces."""
    if SECURITY_SYSTEM.name in catalog:
        system_counts = (
            stored_keys(catalog, SECURITY_SYSTEM).groupBy("house_id").count()
        )
        houses = houses.join(
            system_counts.toDF("house_id", "security_count"), "house_id", "left"
        )
    else:
        trimmed_systems = F.transform(
            F.array_compact("security_systems"), lambda system: F.rtrim(system)
        )
        houses = houses.withColumn(
            "security_count", F.array_size(F.array_distinct(trimmed_systems))
        )
    return houses.withColumn("security_count", coalesce_zero("security_count", "int"))


def offered_coverages(catalog: SourceCatalog) -> Column:
    """Return all offered coverage IDs as an array, whose size is independent of the portfolio size."""
    return (
        catalog["coverage_options"]
        .agg(F.sort_array(F.collect_set("coverage_id")))
        .scalar()
    )


def coverage_baskets(catalog: SourceCatalog) -> DataFrame:
    """Return a ``basket`` per ``case_id``: its distinct coverage IDs that exist in ``coverage_options``."""
    valid_coverages = lookup(
        catalog["case_coverage"],
        catalog["coverage_options"],
        "coverage_id",
        "left_semi",
    )
    return valid_coverages.groupBy("case_id").agg(
        F.collect_set("coverage_id").alias("basket")
    )


def covered_cases(catalog: SourceCatalog) -> DataFrame:
    """Explode each case into one row per ``coverage_id`` in its basket of offered coverages."""
    cases = catalog["case_portal"].join(coverage_baskets(catalog), "case_id")
    return cases.withColumn("coverage_id", F.explode("basket")).drop("basket")


def holdings(catalog: SourceCatalog) -> DataFrame:
    """Return the distinct ``customer_id`` and ``coverage_id`` pairs across all cases."""
    return covered_cases(catalog).select("customer_id", "coverage_id").distinct()


def channels(catalog: SourceCatalog) -> DataFrame:
    """Acquisition channels, named without trailing spaces so that retyped ones merge."""
    return catalog["customer_source"].withColumn("source_name", F.rtrim("source_name"))


def earned_terms(cases: DataFrame, as_of: date) -> DataFrame:
    """Return valid terms that start before ``as_of``, with ``exposure_days``; cap ``end_date`` at the prior day."""
    cutoff_date = F.lit(as_of - timedelta(days=1))
    return (
        cases.filter(has_valid_term() & (F.col("start_date") <= cutoff_date))
        .withColumn("end_date", F.least("end_date", cutoff_date))
        .withColumn("exposure_days", days_inclusive("start_date", "end_date"))
    )


def case_experience(catalog: SourceCatalog, as_of: date) -> DataFrame:
    """Return :func:`earned_terms` with ``claim_count``, the number of claims on the house within each term."""
    claims = catalog.claims("house_id", "claim_date")
    terms = earned_terms(catalog["case_portal"], as_of)
    return count_in_terms(terms, claims, ["house_id"], "claim_date", "claim_count")


def house_experience(catalog: SourceCatalog, as_of: date) -> DataFrame:
    """Return the houses insured before ``as_of``, with :func:`case_experience` aggregated per house."""
    house_totals = (
        case_experience(catalog, as_of)
        .groupBy("house_id")
        .agg(
            F.count("*").alias("case_count"),
            F.sum("exposure_days").alias("exposure_days"),
            F.sum("claim_count").alias("claim_count"),
        )
    )
    return catalog["house_info"].join(house_totals, "house_id")
