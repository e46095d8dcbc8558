"""In-force exposure reports by location, peril and month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import days_inclusive, has_valid_term, in_force
from hearthbook.functions.money import coalesce_zero, safe_divide
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.operators.ordered import running_total
from hearthbook.operators.terms import TERM_COLUMNS, disjoint_terms
from hearthbook.plans.measures import with_address, with_hazards
from hearthbook.rules import FIRST_YEAR, LAST_YEAR, VALUATION_DATE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import materialise

# Maps each peril to its (community hazard rate column, coverage name).
PERILS = {
    "fire": ("fire_rate", "Blaze and soot"),
    "flood": ("flood_freq", "Rising water"),
    "earthquake": ("earthquake_rate", "Ground movement"),
}


def exposure_concentration(
    spark: SparkSession, source: Source, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate and rank in-force coverage limits by zip code to assess diversification."""
    catalog = SourceCatalog(spark, source)
    cases = catalog["case_portal"].filter(in_force(as_of))
    zipcode_totals = materialise(
        lookup(cases, with_address(catalog["house_info"], catalog), "house_id")
        .groupBy("zipcode")
        .agg(
            F.count("*").alias("case_count"),
            F.count_distinct("house_id").alias("house_count"),
            coalesce_zero(F.sum("coverage_limit")).alias("total_limit"),
        )
    )
    # Zip codes are free text with unbounded cardinality, so avoid ranking them in a single partition.
    limit_counts = (
        zipcode_totals.groupBy("total_limit")
        .count()
        .withColumn("falling", -F.col("total_limit"))
    )
    ranks = running_total(
        limit_counts, [], ["falling"], F.col("count"), "at_or_above"
    ).select(
        "total_limit",
        (F.col("at_or_above") - F.col("count") + 1).cast("int").alias("limit_rank"),
    )
    book_share = safe_divide(
        F.col("total_limit"), zipcode_totals.agg(F.sum("total_limit")).scalar()
    )
    return lookup(zipcode_totals, ranks, "total_limit").select(
        "zipcode",
        "case_count",
        "house_count",
        "total_limit",
        book_share.alias("book_share"),
        "limit_rank",
    )


def peril_exposure(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = VALUATION_DATE,
    perils: Mapping[str, tuple[str, str]] = PERILS,
) -> DataFrame:
    """Aggregate covered and uncovered in-force cases by peril and hazard rate."""
    catalog = SourceCatalog(spark, source)
    coverages = catalog["coverage_options"].filter(
        F.col("coverage_name").isin([name for _, name in perils.values()])
    )
    coverage_flags = (
        lookup(catalog["case_coverage"], coverages, "coverage_id", "inner")
        .groupBy("case_id")
        .agg(
            *(
                F.bool_or(F.col("coverage_name") == name).alias(peril)
                for peril, (_, name) in perils.items()
            )
        )
    )
    peril_structs = (
        F.struct(
            F.lit(peril).alias("peril"),
            F.col(rate_col).alias("hazard_rate"),
            F.coalesce(peril, F.lit(False)).alias("covered"),
        )
        for peril, (rate_col, _) in perils.items()
    )
    is_covered = F.col("covered")
    limit = F.col("coverage_limit")
    return (
        catalog["case_portal"]
        .filter(in_force(as_of))
        .join(coverage_flags, "case_id", "left")
        .transform(lookup, with_hazards(catalog["house_info"], catalog), "house_id")
        .select("coverage_limit", F.inline(F.array(*peril_structs)))
        .groupBy("peril", "hazard_rate")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(is_covered).alias("covered_count"),
            coalesce_zero(F.sum(F.when(is_covered, limit))).alias("covered_limit"),
            coalesce_zero(F.sum(F.when(~is_covered, limit))).alias("uncovered_limit"),
        )
    )


def monthly_exposure(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute new cases, month-end in-force totals and exposure days for each month.

    Cases are pre-aggregated by term before being exploded into months. Each customer's terms are
    first made disjoint, so distinct customer counts can be summed in the same way.
    """
    cases = SourceCatalog(spark, source)["case_portal"].filter(has_valid_term())
    first_day = F.lit(date(first_year, 1, 1))
    last_day = F.lit(date(last_year, 12, 31))

    def explode_months(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))
        )

    case_terms = cases.select(
        *TERM_COLUMNS, F.lit(1).alias("cases"), F.col("coverage_limit").alias("limit")
    )
    customer_terms = disjoint_terms(cases, ["customer_id"]).select(
        *TERM_COLUMNS, F.lit(1).alias("customers")
    )
    term_months = (
        union_by_name([case_terms, customer_terms])
        .filter((F.col("start_date") <= last_day) & (F.col("end_date") >= first_day))
        .groupBy(*TERM_COLUMNS)
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("cases", "customers", "limit"))
        )
        .withColumn(
            "month_start",
            explode_months(
                F.greatest("start_date", first_day), F.least("end_date", last_day)
            ),
        )
    )
    calendar = spark.range(1, numPartitions=1).select(
        explode_months(first_day, last_day).alias("month_start")
    )

    month_end = F.last_day("month_start")
    is_new = F.col("start_date") >= F.col("month_start")
    in_force_at_month_end = F.col("end_date") >= month_end
    days = days_inclusive(
        F.greatest("start_date", "month_start"), F.least("end_date", month_end)
    )
    metrics = {
        "cases_started": F.when(is_new, F.col("cases")),
        "cases_in_force": F.when(in_force_at_month_end, F.col("cases")),
        "customers_in_force": F.when(in_force_at_month_end, F.col("customers")),
        "limit_in_force": F.when(in_force_at_month_end, F.col("limit")),
        "exposure_days": days * F.col("cases"),
    }
    return (
        union_by_name([term_months, calendar])
        .groupBy("month_start")
        .agg(
            *(
                coalesce_zero(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
