"""Summary reports: counts, totals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import (
    MONEY_TOTAL,
    STATUS_CLASSES,
    mean_money,
    coalesce_zero,
    safe_divide,
    status_class,
)
from hearthbook.operators.joins import union_by_name
from hearthbook.plans.marketing import segmented_customers
from hearthbook.plans.measures import claim_totals, aggregate_losses
from hearthbook.schema import EMBEDDED_TABLES, EXTRACT_TABLES
from hearthbook.sources.book import SourceCatalog, Source, create_literal_df

# Display name for each house condition level.
CONDITION_NAMES = ((1, "excellent"), (2, "good"), (3, "fair"), (4, "worn"), (5, "poor"))


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each extract table and embedded table."""
    catalog = SourceCatalog(spark, source)
    return union_by_name(
        catalog[table.name].agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in (*EXTRACT_TABLES, *EMBEDDED_TABLES)
    )


def houses_by_construction(spark: SparkSession, source: Source) -> DataFrame:
    """Count houses by construction type, ignoring trailing spaces. Null types form one group."""
    houses = SourceCatalog(spark, source)["house_info"]
    by_type = houses.groupBy(F.rtrim("construction_type").alias("construction_type"))
    return by_type.agg(F.count("*").alias("house_count"))


def houses_by_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Count houses by condition level, with the level's name if it has one."""
    condition_names = create_literal_df(
        spark, CONDITION_NAMES, "condition_level int, condition_name string"
    )
    counts = (
        SourceCatalog(spark, source)["house_info"]
        .groupBy("condition_level")
        .agg(F.count("*").alias("house_count"))
    )
    return counts.join(condition_names, "condition_level", "left")


def mean_cost_by_build_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean replacement cost per build year, truncated to four decimal places."""
    houses = SourceCatalog(spark, source)["house_info"]
    return houses.groupBy("build_year").agg(
        mean_money("replacement_cost").alias("mean_cost")
    )


def house_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total claim payout for every house, defaulting to zero."""
    catalog = SourceCatalog(spark, source)
    houses = catalog["house_info"].join(
        aggregate_losses(catalog, "house_id"), "house_id", "left"
    )
    return houses.select(
        "house_id", coalesce_zero("total_paid", MONEY_TOTAL).alias("total_paid")
    )


def claimants_by_house(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct claimants per house."""
    claims = SourceCatalog(spark, source)["claim_history"].filter(
        F.col("house_id").isNotNull()
    )
    return claims.groupBy("house_id").agg(
        F.count_distinct("customer_id").alias("claimant_count")
    )


def claim_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paid claim's share of the total claim payout."""
    totals = claim_totals(SourceCatalog(spark, source))
    return totals.withColumn(
        "share",
        safe_divide(F.col("total_paid"), totals.agg(F.sum("total_paid")).scalar()),
    )


def paid_by_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments by coverage. The total is null if all amounts for a coverage are null."""
    payments = SourceCatalog(spark, source).payments("coverage_id", "amount_paid")
    return payments.groupBy("coverage_id").agg(
        F.sum("amount_paid").cast(MONEY_TOTAL).alias("total_paid")
    )


def paid_by_year_and_status(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments by the year they were recorded, pivoted on status."""
    return (
        SourceCatalog(spark, source)
        .payments(
            F.year("recorded_at").alias("pay_year"), status_class(), "amount_paid"
        )
        .groupBy("pay_year")
        .pivot("status", list(STATUS_CLASSES))
        .agg(F.sum("amount_paid").cast(MONEY_TOTAL))
    )


def customers_by_case_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of policyholders by number of cases."""
    cases = SourceCatalog(spark, source)["case_portal"].filter(
        F.col("customer_id").isNotNull()
    )
    case_counts = cases.groupBy("customer_id").agg(F.count("*").alias("case_count"))
    return case_counts.groupBy("case_count").agg(F.count("*").alias("customer_count"))


def education_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of customers at each education level, as a decimal exact to 16 places."""
    customers = segmented_customers(SourceCatalog(spark, source), ["highest_education"])
    total_customers = customers.agg(F.count("*").cast("decimal(18,0)")).scalar()
    percentage = 100 * F.col("customer_count").cast("decimal(18,0)") / total_customers
    counts = customers.groupBy("highest_education").agg(
        F.count("*").alias("customer_count")
    )
    return counts.withColumn("percentage", percentage.cast("decimal(38,16)"))


def states_by_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by state of residence, sorted by descending count."""
    return (
        segmented_customers(SourceCatalog(spark, source), ["state_name"])
        .groupBy("state_name")
        .agg(F.count("*").alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last("state_name"))
    )


def largest_policyholders(
    spark: SparkSession, source: Source, *, top: int = 1000
) -> DataFrame:
    """Return the customers with the most cases, breaking ties by lowest customer ID."""
    return (
        SourceCatalog(spark, source)["case_portal"]
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("case_count"))
        .orderBy(F.desc("case_count"), "customer_id")
        .limit(top)
    )
