"""Marketing reports on customer segments, coverage take-up, acquisition channels and retention."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import age, band, has_valid_term, in_force
from hearthbook.functions.money import coalesce_zero, safe_divide, total
from hearthbook.functions.text import normalize_text
from hearthbook.operators.joins import lookup
from hearthbook.operators.ordered import with_ntile
from hearthbook.operators.scenarios import append_null_row
from hearthbook.plans.measures import (
    channels,
    claim_counts,
    coverage_baskets,
    holdings,
    aggregate_losses,
    offered_coverages,
)
from hearthbook.rules import FIRST_YEAR, LAST_YEAR, VALUATION_DATE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise

AGE_BAND_YEARS = 10
CREDIT_BAND_POINTS = 50


def segmented_customers(
    catalog: SourceCatalog, by: Sequence[str], as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return ``customer_id`` and the segmentation dimensions listed in ``by``.

    Supports ``age_band``, ``credit_band``, ``customer_source_id`` and these lowercased, trimmed
    columns: ``sex``, ``smoking``, ``highest_education``, ``city``, ``state_name``, ``zipcode``.
    """
    address_columns = ("city", "state_name", "zipcode")
    dimensions = {
        "age_band": band(age("birth_date", as_of), AGE_BAND_YEARS),
        "credit_band": band(F.col("credit_score"), CREDIT_BAND_POINTS),
        "customer_source_id": F.col("customer_source_id"),
        **{
            column: normalize_text(column)
            for column in ("sex", "smoking", "highest_education", *address_columns)
        },
    }
    if unknown := set(by) - set(dimensions):
        raise ValueError(
            f"cannot group customers by {sorted(unknown)}; choose from {list(dimensions)}"
        )
    customers = catalog["customer_info"]
    if set(by) & set(address_columns):
        customers = lookup(customers, catalog["address"], "address_id")
    return customers.select(
        "customer_id", *(dimensions[name].alias(name) for name in by)
    )


def coverage_popularity(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("age_band", "sex"),
    ranks: int = 3,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Return the top coverages by customer count in each demographic segment, including ties."""
    catalog = SourceCatalog(spark, source)
    popularity_window = Window.partitionBy(*by).orderBy(F.desc("customer_count"))
    return (
        holdings(catalog)
        .join(segmented_customers(catalog, by, as_of), "customer_id")
        .groupBy(*by, "coverage_id")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("popularity_rank", F.dense_rank().over(popularity_window))
        .filter(F.col("popularity_rank") <= ranks)
        .join(catalog["coverage_options"], "coverage_id")
        .select(
            *by, "coverage_id", "coverage_name", "customer_count", "popularity_rank"
        )
    )


def channel_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute conversion rate, sales volume and claim costs for each acquisition channel."""
    catalog = SourceCatalog(spark, source)
    case_totals = (
        catalog["case_portal"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("case_count"),
            F.sum("coverage_limit").alias("total_limit"),
        )
    )
    channel_totals = (
        catalog["customer_info"]
        .join(case_totals, "customer_id", "left")
        .join(aggregate_losses(catalog, "customer_id"), "customer_id", "left")
        .groupBy("customer_source_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("case_count").alias("buyer_count"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("case_count", "total_limit", "total_paid")
            ),
        )
    )
    return (
        channels(catalog)
        .join(channel_totals, "customer_source_id", "left")
        .groupBy("source_name")
        .agg(
            coalesce_zero(F.sum("customer_count")).alias("customer_count"),
            coalesce_zero(F.sum("buyer_count")).alias("buyer_count"),
            safe_divide(F.sum("buyer_count"), F.sum("customer_count")).alias(
                "conversion_rate"
            ),
            coalesce_zero(F.sum("case_count")).alias("case_count"),
            coalesce_zero(F.sum("total_limit")).alias("total_limit"),
            total("total_paid").alias("total_paid"),
        )
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("city", "age_band", "highest_education", "credit_band"),
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Aggregate purchased coverage over a cube of the dimensions in ``by``.

    ``rolled_up`` is the grouping ID: a bit is set for each omitted dimension, most significant first.
    The cube is built from the finest-grained segments, so customers are not double-counted.
    """
    catalog = SourceCatalog(spark, source)
    agg_exprs = {
        "cases": F.count("*"),
        "deductible_sum": F.sum("deductible_amount"),
        "deductibles": F.count("deductible_amount"),
        "limit_sum": F.sum("coverage_limit"),
        "limits": F.count("coverage_limit"),
    }
    case_totals = (
        catalog["case_portal"]
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        segmented_customers(catalog, by, as_of)
        .join(case_totals, "customer_id", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("customers"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .cube(*by)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("customers").alias("customer_count"),
            coalesce_zero(F.sum("cases")).alias("case_count"),
            safe_divide(F.sum("deductible_sum"), F.sum("deductibles")).alias(
                "mean_deductible"
            ),
            safe_divide(F.sum("limit_sum"), F.sum("limits")).alias("mean_limit"),
        )
        .select(
            "rolled_up",
            *by,
            "customer_count",
            "case_count",
            "mean_deductible",
            "mean_limit",
        )
    )


def coverage_take_up(
    catalog: SourceCatalog, by: Sequence[str], as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return ``buyer_count`` and ``holder_count`` per coverage for each ``segment`` that has buyers.

    ``segment`` is a struct of the ``by`` columns, which makes it a null-safe join key.
    """
    customers = segmented_customers(catalog, by, as_of).select(
        "customer_id", F.struct(*by).alias("segment")
    )
    buyer_counts = (
        customers.join(
            catalog["case_portal"].select("customer_id").distinct(), "customer_id"
        )
        .groupBy("segment")
        .agg(F.count("*").alias("buyer_count"))
    )
    holder_counts = (
        customers.join(holdings(catalog), "customer_id")
        .groupBy("segment", "coverage_id")
        .agg(F.count("*").alias("holder_count"))
    )
    return (
        buyer_counts.withColumn("coverage_id", F.explode(offered_coverages(catalog)))
        .join(holder_counts, ["segment", "coverage_id"], "left")
        .withColumn("holder_count", coalesce_zero("holder_count"))
    )


def segment_coverage_preference(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("highest_education", "credit_band"),
) -> DataFrame:
    """Compute coverage take-up per segment; ``lift`` above 1 means it exceeds the rate across all buyers."""
    segments = materialise(coverage_take_up(SourceCatalog(spark, source), by))
    overall_take_up = segments.groupBy("coverage_id").agg(
        safe_divide(F.sum("holder_count"), F.sum("buyer_count")).alias("usual_take_up")
    )
    take_up = safe_divide(F.col("holder_count"), F.col("buyer_count"))
    return lookup(segments, overall_take_up, "coverage_id").select(
        "segment.*",
        "coverage_id",
        "buyer_count",
        "holder_count",
        take_up.alias("take_up"),
        safe_divide(take_up, F.col("usual_take_up")).alias("lift"),
    )


def retention_cohorts(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute year-end retention for each channel's annual cohorts of new policyholders."""
    catalog = SourceCatalog(spark, source)
    year_ends = {
        f"insured_{year}": date(year, 12, 31)
        for year in range(first_year, last_year + 1)
    }
    customer_histories = (
        catalog["case_portal"]
        .filter(has_valid_term())
        .groupBy("customer_id")
        .agg(
            F.year(F.min("start_date")).alias("cohort_year"),
            *(
                F.bool_or(in_force(year_end)).alias(name)
                for name, year_end in year_ends.items()
            ),
        )
        .filter(F.col("cohort_year").between(first_year, last_year))
    )
    return (
        customer_histories.join(catalog["customer_info"], "customer_id")
        .groupBy("customer_source_id", "cohort_year")
        .agg(
            F.count("*").alias("cohort_size"),
            F.array(*map(F.count_if, year_ends)).alias("retained"),
        )
        .select("*", F.posexplode("retained").alias("offset", "retained_count"))
        .withColumn("report_year", F.col("offset") + first_year)
        .filter(F.col("report_year") >= F.col("cohort_year"))
        .select(
            "customer_source_id",
            "cohort_year",
            "report_year",
            "cohort_size",
            "retained_count",
            safe_divide(F.col("retained_count"), F.col("cohort_size")).alias(
                "retention_rate"
            ),
        )
    )


def credit_decile_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate purchases and claims by credit score decile, excluding customers without a score."""
    catalog = SourceCatalog(spark, source)
    scored_customers = (
        catalog["customer_info"].select("credit_score", "customer_id").dropna()
    )
    case_counts = (
        catalog["case_portal"]
        .groupBy("customer_id")
        .agg(F.count("*").alias("case_count"))
    )
    total_cases = coalesce_zero(F.sum("case_count"))
    total_claims = coalesce_zero(F.sum("claim_count"))
    return (
        with_ntile(scored_customers, ["credit_score", "customer_id"], 10, "decile")
        .join(case_counts, "customer_id", "left")
        .join(claim_counts(catalog, "customer_id"), "customer_id", "left")
        .groupBy("decile")
        .agg(
            F.count("*").alias("customer_count"),
            F.min("credit_score").alias("min_score"),
            F.max("credit_score").alias("max_score"),
            F.count("case_count").alias("buyer_count"),
            total_cases.alias("case_count"),
            total_claims.alias("claim_count"),
            safe_divide(total_claims, total_cases).alias("claims_per_case"),
        )
    )


def frequent_coverage_bundles(
    spark: SparkSession, source: Source, *, min_support: float = 0.01
) -> DataFrame:
    """Mine the coverage itemsets that occur in at least ``min_support`` of the cases with coverage.

    ``lift`` is the ratio of observed support to the support expected if coverages were independent.
    """
    catalog = SourceCatalog(spark, source)
    baskets = materialise(
        coverage_baskets(catalog)
        .join(catalog["case_portal"], "case_id")
        .select("basket")
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(math.ceil(Fraction(str(min_support)) * basket_count), 1)
    # FP-growth converts minSupport back to a count in floating point; subtract 0.5 to absorb rounding error.
    fp_growth = FPGrowth(itemsCol="basket", minSupport=(min_count - 0.5) / basket_count)
    frequent_itemsets = materialise(fp_growth.fit(baskets).freqItemsets).select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("case_count"),
        (F.col("freq") / basket_count).alias("support"),
    )
    item_supports = frequent_itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("item"), F.col("support").alias("single_support")
    )
    return (
        frequent_itemsets.filter(F.size("items") > 1)
        .withColumn("item", F.explode("items"))
        .join(item_supports, "item")
        .groupBy("items", "case_count", "support")
        .agg(F.product("single_support").alias("by_chance"))
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias("bundle"),
            F.size("items").alias("bundle_size"),
            "case_count",
            "support",
            (F.col("support") / F.col("by_chance")).alias("lift"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from HLL sketches per coverage and year, per coverage, per year and overall.

    Filter the stored sketches first to estimate any other combination of coverages and years.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        append_null_row(sketches)
        .cube("coverage_id", "start_year")
        .agg(estimate.alias("approx_customers"), F.grouping_id().alias("rolled_up"))
        .filter((F.col("approx_customers") > 0) | (F.col("rolled_up") == 0b11))
        .drop("rolled_up")
    )


def approx_customer_reach(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate the distinct customer count for each coverage, per year and across all years.

    Writes the table ``reach_sketches`` with one HyperLogLog sketch per coverage and year. At the
    default precision a sketch takes up to 16 kB and has a relative error of about 0.8%.
    """
    catalog = SourceCatalog(spark, source)
    cases = catalog["case_portal"].select(
        "case_id", "customer_id", F.year("start_date").alias("start_year")
    )
    sketches = (
        lookup(catalog["case_coverage"].dropna(), cases.dropna(), "case_id", "inner")
        .groupBy("coverage_id", "start_year")
        .agg(F.hll_sketch_agg("customer_id", precision_bits).alias("customers"))
    )
    job_folder = prepare_job_folder(
        spark, output, "approx_customer_reach", source, precision_bits
    )
    return estimate_reach(job_folder.write("reach_sketches", sketches))
