"""Underwriting reports: overlapping coverage, coverage gaps, underinsurance and rule evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import DAYS_PER_YEAR, days_inclusive, in_force
from hearthbook.functions.money import coalesce_zero, safe_divide, total
from hearthbook.operators.constraints import stored_keys
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.operators.neighbours import nearest_neighbours
from hearthbook.operators.scenarios import aggregate_scenarios
from hearthbook.operators.terms import count_in_terms, find_term_gaps, overlaps
from hearthbook.plans.measures import (
    house_experience,
    aggregate_losses,
    with_address,
    with_hazards,
    with_insured_value,
)
from hearthbook.rules import VALUATION_DATE
from hearthbook.schema import MONEY, SECURITY_SYSTEM
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import materialise

RATING_FACTORS = (
    "condition_level",
    "construction_type",
    "fire_rate",
    "flood_freq",
    "earthquake_rate",
)

# The difference in each feature that corresponds to one unit of distance between houses.
SIMILARITY_FEATURE_SCALES = {
    "house_area": 500,
    "build_year": 20,
    "floors": 1,
    "condition_level": 1,
}


def overlapping_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Find double insurance: cases that overlap another case on the same house by at least one day."""
    overlapping = overlaps(SourceCatalog(spark, source)["case_portal"], ["house_id"])
    return overlapping.select("case_id", "house_id", "overlap_count", "shared_days")


def cover_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the coverage gaps for each insured house and count the claims dated within each gap."""
    catalog = SourceCatalog(spark, source)
    gaps = find_term_gaps(catalog["case_portal"], ["house_id"])
    claims = catalog.claims("house_id", "claim_date")
    return count_in_terms(
        gaps, claims, ["house_id"], "claim_date", "claim_count"
    ).select(
        "house_id",
        F.col("start_date").alias("gap_start"),
        F.col("end_date").alias("gap_end"),
        days_inclusive("start_date", "end_date").alias("gap_days"),
        "claim_count",
    )


def underinsured_cases(
    spark: SparkSession, source: Source, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Find in-force cases whose coverage limit is below the value of the house and its valuables."""
    catalog = SourceCatalog(spark, source)
    cases = catalog["case_portal"].filter(in_force(as_of))
    shortfall = F.col("insured_value") - F.col("coverage_limit")
    return (
        lookup(
            cases,
            with_insured_value(catalog["house_info"], catalog),
            "house_id",
            "inner",
        )
        .filter(shortfall > 0)
        .select(
            "case_id",
            "customer_id",
            "house_id",
            "coverage_limit",
            "insured_value",
            shortfall.cast(MONEY).alias("shortfall"),
        )
    )


def claim_frequency_by_factor(
    spark: SparkSession, source: Source, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Calculate claims per exposure year for each level of each rating factor.

    A house counts under each of its security systems, or under null if it has none.
    """
    catalog = SourceCatalog(spark, source)
    metrics = ("case_count", "exposure_days", "claim_count")
    houses = materialise(
        with_hazards(house_experience(catalog, as_of), catalog).select(
            "house_id",
            *metrics,
            *(
                F.rtrim(F.col(name).cast("string")).alias(name)
                for name in RATING_FACTORS
            ),
        )
    )
    systems = stored_keys(catalog, SECURITY_SYSTEM).toDF("house_id", "factor_level")
    with_security = lookup(systems, houses, "house_id", "inner")
    without_security = houses.join(
        systems.select("house_id").distinct(), "house_id", "left_anti"
    )
    by_system = union_by_name([with_security, without_security]).withColumn(
        "factor", F.lit("security_system")
    )
    return (
        union_by_name(
            [
                houses.unpivot(metrics, RATING_FACTORS, "factor", "factor_level"),
                by_system,
            ]
        )
        .groupBy("factor", "factor_level")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .withColumn(
            "claims_per_year",
            safe_divide(DAYS_PER_YEAR * F.col("claim_count"), F.col("exposure_days")),
        )
    )


def rule_threshold_what_if(
    spark: SparkSession,
    source: Source,
    *,
    crime_limits: Sequence[int] = (55, 60, 65, 70, 75),
    claim_limits: Sequence[int] = (3, 4, 5, 6, 7),
) -> DataFrame:
    """Count the houses each pair of crime and claim thresholds would reject, and sum their past payouts."""
    catalog = SourceCatalog(spark, source)
    risk_profiles = (
        with_hazards(catalog["house_info"], catalog)
        .join(aggregate_losses(catalog, "house_id"), "house_id", "left")
        .groupBy("crime_rate", coalesce_zero("claim_count").alias("claim_count"))
        .agg(F.count("*").alias("houses"), total("total_paid").alias("total_paid"))
    )
    is_rejected = (F.col("crime_rate") >= F.col("crime_limit")) | (
        F.col("claim_count") > F.col("claim_limit")
    )
    rejected_count = coalesce_zero(F.sum(F.when(is_rejected, F.col("houses"))))
    return aggregate_scenarios(
        risk_profiles,
        {"crime_limit": crime_limits, "claim_limit": claim_limits},
        rejected_count.alias("houses_refused"),
        safe_divide(rejected_count, F.sum("houses")).alias("refused_share"),
        total(F.when(is_rejected, F.col("total_paid"))).alias("payout_refused"),
    )


def comparable_houses(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Find each house's most similar houses in the same zip code, for replacement cost comparison."""
    catalog = SourceCatalog(spark, source)
    houses = with_address(catalog["house_info"], catalog)
    neighbours = nearest_neighbours(
        houses, "house_id", "zipcode", SIMILARITY_FEATURE_SCALES, count
    )
    costs = (
        catalog["house_info"]
        .select("house_id", "replacement_cost")
        .toDF("neighbour_id", "neighbour_cost")
    )
    return lookup(neighbours, costs, "neighbour_id").select(
        "house_id", "neighbour_rank", "neighbour_id", "neighbour_cost", "distance"
    )
