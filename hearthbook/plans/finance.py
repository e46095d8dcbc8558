"""Finance reports: margins, reserves, claim severity and losses by region."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import DAYS_PER_YEAR, days_inclusive
from hearthbook.functions.money import (
    MONEY_TOTAL,
    equal_share,
    coalesce_zero,
    safe_divide,
    status_class,
    total,
    total_with_status,
)
from hearthbook.functions.text import normalize_text
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.operators.ordered import running_total
from hearthbook.operators.scenarios import aggregate_scenarios, append_null_row
from hearthbook.operators.terms import covering_terms
from hearthbook.plans.measures import (
    claim_totals,
    coverage_baskets,
    aggregate_losses,
    with_total_paid,
)
from hearthbook.plans.rating import (
    BASE_RATE,
    DEFAULT_WEIGHTS,
    RiskWeights,
    priced_houses,
    priced_terms,
)
from hearthbook.rules import FIRST_YEAR, LAST_YEAR
from hearthbook.schema import MONEY
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import materialise

PERCENTILES = (50, 90, 99)


def allocated_premiums(cases: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Return one row per case and coverage, with ``premium`` split equally and truncated to cents."""
    return (
        cases.join(coverage_baskets(catalog), "case_id")
        .withColumn(
            "premium",
            equal_share(F.col("premium"), F.size("basket"), 2).cast("decimal(19,2)"),
        )
        .withColumn("coverage_id", F.explode("basket"))
        .drop("basket")
    )


def coverage_profitability(
    spark: SparkSession,
    source: Source,
    *,
    rate: Decimal = BASE_RATE,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each coverage's share of cases and its gross margin from current quotes and completed payouts."""
    catalog = SourceCatalog(spark, source)
    quotes = priced_houses(catalog, rate, weights).select("house_id", "premium")
    premium_totals = (
        allocated_premiums(lookup(catalog["case_portal"], quotes, "house_id"), catalog)
        .groupBy("coverage_id")
        .agg(F.count("*").alias("cases"), F.sum("premium").alias("premium"))
    )
    payment_totals = (
        catalog.payments("coverage_id", "amount_paid", status_class())
        .groupBy("coverage_id")
        .agg(
            *(
                total_with_status(status).alias(status)
                for status in ("completed", "pending")
            )
        )
    )
    total_case_count = catalog["case_portal"].agg(F.count("*")).scalar()
    premium = coalesce_zero("premium", "decimal(38,2)")
    completed_paid = coalesce_zero("completed", MONEY_TOTAL)
    return (
        catalog["coverage_options"]
        .join(premium_totals, "coverage_id", "left")
        .join(payment_totals, "coverage_id", "left")
        .select(
            "coverage_id",
            safe_divide(coalesce_zero("cases"), total_case_count).alias("case_share"),
            premium.alias("premium"),
            completed_paid.alias("completed_paid"),
            coalesce_zero("pending", MONEY_TOTAL).alias("pending_paid"),
            safe_divide(premium - completed_paid, premium).alias("margin"),
        )
    )


def yearly_loss_ratio(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    rate: Decimal = BASE_RATE,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute each calendar year's loss ratio: payments for that year's losses divided by earned premium.

    A case earns its annual premium (see :func:`priced_terms`) pro rata by day, so a term spanning
    two years contributes to both. Losses on dates when no priced case covered the house have no
    matching premium; they are excluded from the ratio and reported as ``uninsured_paid``.
    """
    catalog = SourceCatalog(spark, source)
    cases = materialise(
        priced_terms(catalog, rate, weights).select(
            "house_id", "start_date", "end_date", "premium"
        )
    )
    term_premiums = cases.groupBy("start_date", "end_date").agg(
        F.sum("premium").alias("premium")
    )
    coverage = covering_terms(
        catalog["claim_history"], "claim_date", cases, ["house_id"]
    )
    yearly_losses = (
        lookup(
            with_total_paid(catalog.claims("house_id", "claim_date"), catalog),
            coverage,
            ["house_id", "claim_date"],
        )
        .groupBy(
            F.year("claim_date").alias("loss_year"),
            F.col("term_count").isNotNull().alias("insured"),
        )
        .agg(total("total_paid").alias("total_paid"))
    )

    year_start, year_end = (
        F.make_date("year", F.lit(month), F.lit(day))
        for month, day in ((1, 1), (12, 31))
    )
    days = days_inclusive(
        F.greatest("start_date", year_start), F.least("end_date", year_end)
    )
    earned_premium = (
        coalesce_zero(F.sum(F.when(days > 0, F.col("premium") * days)), "double")
        / DAYS_PER_YEAR
    )
    insured_paid, uninsured_paid = (
        total(
            F.when(
                (F.col("loss_year") == F.col("year")) & condition, F.col("total_paid")
            )
        )
        for condition in (F.col("insured"), ~F.col("insured"))
    )
    return aggregate_scenarios(
        union_by_name([term_premiums, yearly_losses]),
        {"year": range(first_year, last_year + 1)},
        earned_premium.alias("earned_premium"),
        insured_paid.alias("total_paid"),
        safe_divide(insured_paid, earned_premium).alias("loss_ratio"),
        uninsured_paid.alias("uninsured_paid"),
    )


def payout_development(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the paid loss triangle by loss year and development lag, with chain-ladder projections.

    ``cumulative_paid`` is null for cells after ``last_year``; ``projected_paid`` fills those
    cells using the development factors observed for earlier loss years at the same lag.
    """
    catalog = SourceCatalog(spark, source)
    num_years = last_year - first_year + 1
    claims = catalog.claims(F.year("claim_date").alias("claim_year"))
    yearly_payments = (
        catalog.payments(
            "claim_id", "amount_paid", F.year("recorded_at").alias("pay_year")
        )
        .filter(F.col("pay_year") <= last_year)
        .groupBy("claim_id", "pay_year")
        .agg(total("amount_paid").alias("paid"))
    )
    incremental_paid = (
        lookup(
            yearly_payments,
            claims.filter(F.col("claim_year").between(first_year, last_year)),
            "claim_id",
            "inner",
        )
        .withColumn(
            "lag_years", F.greatest(F.col("pay_year") - F.col("claim_year"), F.lit(0))
        )
        .groupBy("claim_year", "lag_years")
        .agg(total("paid").alias("paid"))
    )
    year_lag_grid = spark.range(first_year, last_year + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("claim_year"),
        F.explode(F.lit(list(range(num_years)))).alias("lag_years"),
    )

    is_observed = F.col("claim_year") + F.col("lag_years") <= last_year
    year_window = Window.partitionBy("claim_year").orderBy("lag_years")
    lag_window = Window.partitionBy("lag_years")
    cumulative = F.col("cumulative_paid")
    link_ratio = safe_divide(
        F.sum(cumulative).over(lag_window),
        F.sum(cumulative - F.col("paid")).over(lag_window),
    )
    latest_cumulative = (
        F.last(cumulative, ignorenulls=True).over(year_window).cast("double")
    )
    return (
        year_lag_grid.join(incremental_paid, ["claim_year", "lag_years"], "left")
        .withColumn("paid", coalesce_zero("paid", MONEY_TOTAL))
        .withColumn(
            "cumulative_paid", F.when(is_observed, F.sum("paid").over(year_window))
        )
        .withColumn("factor", F.coalesce(F.when(~is_observed, link_ratio), F.lit(1.0)))
        .withColumn(
            "projected_paid", latest_cumulative * F.product("factor").over(year_window)
        )
        .select("claim_year", "lag_years", "cumulative_paid", "projected_paid")
    )


def payout_percentiles(
    spark: SparkSession, source: Source, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact claim size percentiles for each coverage.

    Uses the nearest-rank method (rank rounded up), so each result is an observed claim size.
    """
    size_counts = materialise(
        SourceCatalog(spark, source)
        .payments("claim_id", "coverage_id", "amount_paid")
        .dropna()
        .groupBy("coverage_id", "claim_id")
        .agg(total("amount_paid").alias("size"))
        .groupBy("coverage_id", "size")
        .count()
    )
    claim_counts = size_counts.groupBy("coverage_id").agg(
        F.sum("count").alias("claim_count")
    )
    ranked = running_total(
        size_counts, ["coverage_id"], ["size"], F.col("count"), "position"
    )
    rank_conditions = {
        pct: 100 * F.col("position") >= pct * F.col("claim_count")
        for pct in percentiles
    }
    return (
        lookup(ranked, claim_counts, "coverage_id", "inner")
        .groupBy("coverage_id", "claim_count")
        .agg(
            *(
                F.min(F.when(condition, F.col("size"))).alias(f"p{pct}")
                for pct, condition in rank_conditions.items()
            ),
            F.max("size").alias("max_paid"),
        )
    )


def approx_payout_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles of individual payments by coverage and year using KLL sketches.

    Each estimate is an observed payment amount. The rank error is about 0.04% at the default sketch size.
    """
    # Doubles lose precision on large amounts. Offsetting by this midpoint fits all positive scaled amounts in a bigint.
    midpoint = F.lit(Decimal(5 * 10**14))
    scaled_amount = ((F.col("amount_paid") - midpoint) * 10_000).cast("bigint")

    def estimate_percentile(pct: int) -> Column:
        scaled_quantile = F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100))
        return (
            (scaled_quantile * F.lit(Decimal("0.0001")) + midpoint)
            .cast(MONEY)
            .alias(f"p{pct}")
        )

    return (
        SourceCatalog(spark, source)
        .payments("coverage_id", "amount_paid", F.year("recorded_at").alias("pay_year"))
        .filter(F.col("amount_paid") > 0)
        .groupBy("coverage_id", "pay_year")
        .agg(
            F.count("*").alias("payment_count"),
            F.kll_sketch_agg_bigint(scaled_amount, sketch_size).alias("sketch"),
        )
        .select(
            "coverage_id",
            "pay_year",
            "payment_count",
            *map(estimate_percentile, percentiles),
        )
    )


def deductible_what_if(
    spark: SparkSession,
    source: Source,
    *,
    deductibles: Sequence[int] = (0, 500, 1000, 1500, 2000),
    limits: Sequence[int] = (100_000, 200_000, 300_000, 400_000, 500_000),
) -> DataFrame:
    """Compute the cost of historical claims under each combination of deductible and limit."""
    catalog = SourceCatalog(spark, source)
    paid_claims = (
        claim_totals(catalog)
        .filter(F.col("total_paid") > 0)
        .join(catalog.claims(), "claim_id")
    )
    excess = F.col("total_paid") - F.col("deductible_amount")
    total_cost = total(F.when(excess > 0, F.least(excess, F.col("coverage_limit"))))
    return aggregate_scenarios(
        paid_claims,
        {"deductible_amount": deductibles, "coverage_limit": limits},
        F.count_if(excess > 0).alias("claims_paid"),
        F.count_if(excess > F.col("coverage_limit")).alias("claims_capped"),
        total_cost.alias("total_cost"),
        safe_divide(total("total_paid") - total_cost, total("total_paid")).alias(
            "saved_share"
        ),
    )


def regional_loss_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up house counts, claim counts and payouts by zip code, city and state, with a grand total."""
    catalog = SourceCatalog(spark, source)
    region_cols = ("state_name", "city", "zipcode")
    addresses = catalog["address"].select(
        "address_id", *(normalize_text(name).alias(name) for name in region_cols)
    )
    zipcode_totals = (
        catalog["house_info"]
        .join(aggregate_losses(catalog, "house_id"), "house_id", "left")
        .transform(lookup, addresses, "address_id")
        .groupBy(*region_cols)
        .agg(
            F.count("*").alias("houses"),
            F.sum("claim_count").alias("claims"),
            F.sum("total_paid").alias("paid"),
        )
    )
    level = F.get(
        F.lit(["zipcode", "city", "state", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        append_null_row(zipcode_totals)
        .rollup(*region_cols)
        .agg(
            level.alias("region_level"),
            coalesce_zero(F.sum("houses")).alias("house_count"),
            coalesce_zero(F.sum("claims")).alias("claim_count"),
            total("paid").alias("total_paid"),
        )
        .filter((F.col("house_count") > 0) | (F.col("region_level") == "total"))
        .select(
            "region_level", *region_cols, "house_count", "claim_count", "total_paid"
        )
    )
