"""Reports for the claims department: claim-to-case matching and claim payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.money import (
    MONEY_TOTAL,
    STATUS_CLASSES,
    coalesce_zero,
    status_class,
    total,
    total_with_status,
)
from hearthbook.functions.text import normalize_text
from hearthbook.operators.joins import find_hot_keys, lookup
from hearthbook.operators.ordered import (
    with_previous_row,
    running_total,
    top_n_per_group,
)
from hearthbook.operators.terms import covering_terms
from hearthbook.plans.measures import claim_totals, with_total_paid
from hearthbook.rules import VALUATION_DATE
from hearthbook.schema import CASE_COVERAGE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import materialise


def claim_case_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each claim to the case that covered its house on the date of loss.

    Prefers the claimant's own cases, then the latest start date, then the highest case id.
    """
    catalog = SourceCatalog(spark, source)
    cases = catalog["case_portal"]
    claims = catalog["claim_history"]
    case_priority = F.struct("start_date", "case_id")
    house_matches = covering_terms(
        claims, "claim_date", cases, ["house_id"], case_priority
    )
    customer_matches = covering_terms(
        claims, "claim_date", cases, ["house_id", "customer_id"], case_priority
    )
    customer_matches = customer_matches.drop("term_count").withColumnRenamed(
        "best", "own"
    )
    match_kind = (
        F.when(F.col("own").isNotNull(), "same_customer")
        .when(F.col("best").isNotNull(), "other_customer")
        .otherwise("none")
    )
    return (
        catalog.claims("house_id", "customer_id", "claim_date")
        .transform(lookup, house_matches, ["house_id", "claim_date"])
        .transform(lookup, customer_matches, ["house_id", "customer_id", "claim_date"])
        .select(
            "claim_id",
            F.coalesce("own.case_id", "best.case_id").alias("case_id"),
            coalesce_zero("term_count").alias("candidate_count"),
            match_kind.alias("match_kind"),
        )
    )


def claim_payment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each claim's payments by status and report whether the claim is settled."""
    catalog = SourceCatalog(spark, source)
    amount_columns = {status: f"{status}_amount" for status in STATUS_CLASSES}
    payment_summary = (
        catalog.payments(
            "claim_id", "coverage_id", "amount_paid", "recorded_at", status_class()
        )
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("coverage_id").alias("coverage_count"),
            *(
                total_with_status(status).alias(name)
                for status, name in amount_columns.items()
            ),
            F.max("recorded_at").alias("last_payment_at"),
            F.bool_and(F.col("status") == "completed").alias("settled"),
        )
    )
    settlement = (
        F.when(F.col("settled"), "settled")
        .when(~F.col("settled"), "open")
        .otherwise("unpaid")
    )
    return (
        catalog.claims()
        .join(payment_summary, "claim_id", "left")
        .select(
            "claim_id",
            coalesce_zero("payment_count").alias("payment_count"),
            coalesce_zero("coverage_count").alias("coverage_count"),
            *(
                coalesce_zero(name, MONEY_TOTAL).alias(name)
                for name in amount_columns.values()
            ),
            "last_payment_at",
            settlement.alias("settlement"),
        )
    )


def duplicate_claims(
    spark: SparkSession, source: Source, *, within_days: int = 7
) -> DataFrame:
    """Find likely duplicates: claims at most ``within_days`` after the previous one for the same customer and house."""
    catalog = SourceCatalog(spark, source)
    claims = catalog.claims("house_id", "customer_id", "claim_date").dropna()
    duplicates = (
        with_previous_row(
            claims, ["house_id", "customer_id"], ["claim_date", "claim_id"], "previous"
        )
        .select(
            "claim_id",
            F.col("previous.claim_id").alias("previous_claim_id"),
            F.datediff("claim_date", "previous.claim_date").alias("days_apart"),
        )
        .filter(F.col("days_apart") <= within_days)
    )
    return with_total_paid(duplicates, catalog)


def uncovered_payouts(catalog: SourceCatalog) -> DataFrame:
    """Aggregate payments by claim and coverage where no case on the house had that coverage on the date of loss."""
    cases = catalog["case_portal"]
    claims = catalog.claims("house_id", "claim_date")
    payouts = (
        catalog.payments("claim_id", "coverage_id", "amount_paid")
        .filter(F.col("coverage_id").isNotNull())
        .groupBy("claim_id", "coverage_id")
        .agg(
            F.count("*").alias("payment_count"),
            total("amount_paid").alias("total_paid"),
        )
    )
    payouts = materialise(lookup(payouts, claims, "claim_id", "inner"))
    coverage_terms = lookup(
        catalog.without_copies(CASE_COVERAGE), cases, "case_id", "inner"
    )
    coverage_matches = covering_terms(
        payouts, "claim_date", coverage_terms, ["house_id", "coverage_id"]
    )
    house_matches = covering_terms(
        catalog["claim_history"], "claim_date", cases, ["house_id"]
    )
    return (
        lookup(
            payouts,
            coverage_matches,
            ["house_id", "coverage_id", "claim_date"],
            "left_anti",
        )
        .transform(lookup, house_matches, ["house_id", "claim_date"])
        .select(
            "claim_id",
            "coverage_id",
            F.when(F.col("term_count").isNull(), "no_case")
            .otherwise("not_covered")
            .alias("reason"),
            "payment_count",
            "total_paid",
        )
    )


def uncovered_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find payouts where the house had no active case ('no_case') or the peril wasn't covered ('not_covered')."""
    return uncovered_payouts(SourceCatalog(spark, source))


def limit_erosion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each claim's running total paid and flag payments where it exceeds the claim's limit.

    The limit is the highest among the cases covering the house on the date of loss. For most claims, one
    shuffle of the payments is reused for deduplication, the window sum and the join. Hot keys (claims
    with enough payments to skew a partition) use a range-partitioned running total instead.
    """
    catalog = SourceCatalog(spark, source)
    limits = covering_terms(
        catalog["claim_history"],
        "claim_date",
        catalog["case_portal"],
        ["house_id"],
        F.col("coverage_limit"),
    )
    claims = lookup(
        catalog.claims("house_id", "claim_date"), limits, ["house_id", "claim_date"]
    )
    payments = catalog["payment"].select(
        "payment_id", "claim_id", "recorded_at", "amount_paid"
    )
    order = ["recorded_at", "payment_id"]
    hot_claim_ids = find_hot_keys(payments, "claim_id")
    is_hot_key = F.col("claim_id").isin(hot_claim_ids)

    cumulative_window = (
        Window.partitionBy("claim_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = (
        payments.filter(~is_hot_key)
        .repartition("claim_id")
        .distinct()
        .withColumn(
            "running_paid",
            coalesce_zero(F.sum("amount_paid").over(cumulative_window), MONEY_TOTAL),
        )
        .join(claims, "claim_id")
    )
    if hot_claim_ids:
        hot_key_payments = catalog.payments(
            "claim_id", "recorded_at", "amount_paid", where=is_hot_key
        )
        hot_key_totals = running_total(
            hot_key_payments, ["claim_id"], order, F.col("amount_paid"), "running_paid"
        )
        running_totals = running_totals.unionByName(
            lookup(hot_key_totals, claims.filter(is_hot_key), "claim_id", "inner")
        )
    return running_totals.select(
        "payment_id",
        "claim_id",
        F.col("running_paid").cast(MONEY_TOTAL),
        F.col("best").alias("claim_limit"),
        F.coalesce(F.col("running_paid") > F.col("best"), F.lit(False)).alias(
            "over_limit"
        ),
    )


def pending_payment_aging(
    spark: SparkSession, source: Source, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate pending payments recorded before ``as_of`` by coverage and age band."""
    catalog = SourceCatalog(spark, source)
    age_days = F.datediff(F.lit(as_of), F.to_date("recorded_at"))
    age_band = (
        F.when(age_days <= 30, "1-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 365, "91-365")
        .otherwise("over 365")
    )
    is_pending = (status_class() == "pending") & (age_days > 0)
    return (
        catalog.payments(
            "claim_id",
            "coverage_id",
            "amount_paid",
            age_band.alias("age_band"),
            where=is_pending,
        )
        .groupBy("coverage_id", "age_band")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("claim_id").alias("claim_count"),
            total("amount_paid").alias("pending_amount"),
        )
        .join(catalog["coverage_options"], "coverage_id", "left")
        .select(
            "coverage_id",
            "age_band",
            "coverage_name",
            "payment_count",
            "claim_count",
            "pending_amount",
        )
    )


def _dated_claims(catalog: SourceCatalog) -> DataFrame:
    return catalog.claims("house_id", "claim_date").filter(
        F.col("claim_date").isNotNull()
    )


def _with_state(claims: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add the ``state_name`` of the claim's house, or null if there is no matching house or address."""
    states = catalog["address"].select(
        "address_id", normalize_text("state_name").alias("state_name")
    )
    return lookup(
        claims, lookup(catalog["house_info"], states, "address_id"), "house_id"
    )


def largest_claims_by_state(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` claims by total paid for each state and year of loss."""
    catalog = SourceCatalog(spark, source)
    paid_claims = _with_state(
        _dated_claims(catalog).join(claim_totals(catalog), "claim_id"), catalog
    )
    paid_claims = paid_claims.withColumn("claim_year", F.year("claim_date"))
    ranked = top_n_per_group(
        paid_claims,
        ["state_name", "claim_year"],
        [F.desc("total_paid"), "claim_id"],
        top,
        "claim_rank",
    )
    return ranked.select(
        "state_name", "claim_year", "claim_rank", "claim_id", "total_paid"
    )


def claim_surge_days(
    spark: SparkSession,
    source: Source,
    *,
    prior_days: int = 28,
    times_usual: int = 4,
    at_least: int = 3,
) -> DataFrame:
    """Detect likely storms: days when a state's claim count is at least ``times_usual`` times its trailing daily average."""
    catalog = SourceCatalog(spark, source)
    # The window input is aggregated to one row per state and day, so skew across states isn't a concern.
    trailing_window = (
        Window.partitionBy("state_name")
        .orderBy(F.unix_date("claim_date"))
        .rangeBetween(-prior_days, -1)
    )
    is_surge = F.col("claim_count") * prior_days >= F.col("prior_count") * times_usual
    return (
        _with_state(with_total_paid(_dated_claims(catalog), catalog), catalog)
        .filter(F.col("state_name").isNotNull())
        .groupBy("state_name", "claim_date")
        .agg(F.count("*").alias("claim_count"), total("total_paid").alias("total_paid"))
        .withColumn(
            "prior_count", coalesce_zero(F.sum("claim_count").over(trailing_window))
        )
        .filter(is_surge & (F.col("claim_count") >= at_least))
        .select("state_name", "claim_date", "claim_count", "prior_count", "total_paid")
    )
