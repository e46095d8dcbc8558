"""Price optimisation that balances gross profit against customer take-up.

The source data provides each segment's cost and its take-up of each coverage at the current price.
The log-odds of take-up decrease linearly with price, dropping by the segment's ``sensitivity``
when the price doubles. Sensitivity is estimated from its customers' historical renewal offers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import DAYS_PER_YEAR, band
from hearthbook.functions.money import safe_divide
from hearthbook.models.price_response import (
    CREDIT_BAND_WIDTH,
    PRICE_RESPONSES_TABLE,
    price_responses,
)
from hearthbook.operators.joins import lookup
from hearthbook.plans.finance import allocated_premiums
from hearthbook.plans.marketing import coverage_take_up, segmented_customers
from hearthbook.plans.measures import earned_terms
from hearthbook.plans.rating import (
    BASE_RATE,
    DEFAULT_WEIGHTS,
    RiskWeights,
    priced_terms,
)
from hearthbook.rules import VALUATION_DATE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import Folder, materialise

# Candidate prices, as percentages of the current price.
PRICE_STEPS = tuple(range(50, 301, 5))


def segment_economics(
    catalog: SourceCatalog,
    terms_df: DataFrame,
    by: Sequence[str],
    as_of: date,
    credible_years: float,
) -> DataFrame:
    """Compute buyers, holders, annual ``current_price``, ``expected_cost`` and ``sensitivity`` per segment and coverage.

    ``terms_df`` holds the cases with their annual ``premium`` and their customer's ``sensitivity``.
    A small segment's losses are mostly noise, so its loss ratio is credibility-weighted with that
    of the whole coverage. The segment gets a weight of 50% at ``credible_years`` of exposure.
    """
    segments_df = segmented_customers(catalog, by, as_of).select(
        "customer_id", F.struct(*by).alias("segment")
    )
    exposure_years = F.col("exposure_days") / DAYS_PER_YEAR
    earned_df = (
        earned_terms(
            allocated_premiums(terms_df, catalog).filter(F.col("premium") > 0), as_of
        )
        .transform(lookup, segments_df, "customer_id", "inner")
        .groupBy("segment", "coverage_id")
        .agg(
            F.sum(exposure_years).alias("years"),
            F.sum(F.col("premium") * exposure_years).alias("earned"),
            (
                F.sum(F.col("sensitivity") * exposure_years) / F.sum(exposure_years)
            ).alias("sensitivity"),
        )
    )
    paid_df = (
        catalog.payments(
            "claim_id",
            "coverage_id",
            "amount_paid",
            (F.col("recorded_at") < F.lit(as_of)).alias("booked"),
        )
        .filter("booked")
        .groupBy("claim_id", "coverage_id")
        .agg(F.sum("amount_paid").alias("paid"))
        .transform(
            lookup,
            lookup(catalog.claims("customer_id"), segments_df, "customer_id", "inner"),
            "claim_id",
            "inner",
        )
        .groupBy("segment", "coverage_id")
        .agg(F.sum("paid").cast("double").alias("paid"))
    )
    join_keys = ["segment", "coverage_id"]
    metrics_df = (
        coverage_take_up(catalog, by, as_of)
        .join(earned_df, join_keys)
        .join(paid_df, join_keys, "left")
    )
    metrics_df = materialise(
        metrics_df.withColumn("paid", F.greatest("paid", F.lit(0.0)))
    )

    baseline_df = metrics_df.groupBy("coverage_id").agg(
        safe_divide(F.sum("paid"), F.sum("earned")).alias("usual_loss_ratio")
    )
    credibility = F.col("years") / (F.col("years") + credible_years)
    loss_ratio = credibility * F.col("paid") / F.col("earned") + (
        1 - credibility
    ) * F.col("usual_loss_ratio")
    price = F.col("earned") / F.col("years")
    return lookup(metrics_df, baseline_df, "coverage_id").select(
        "segment.*",
        "coverage_id",
        "buyer_count",
        "holder_count",
        price.alias("current_price"),
        (price * loss_ratio).alias("expected_cost"),
        "sensitivity",
    )


def optimise_prices(
    metrics_df: DataFrame,
    sensitivity: Column | float,
    uptake_weight: float,
    steps: Sequence[int],
) -> DataFrame:
    """Grid-search ``steps`` and add the best price, take-up and profit to the output of :func:`segment_economics`.

    The best price maximises ``profit ** (1 - uptake_weight) * take_up ** uptake_weight``.
    If every candidate is unprofitable, it minimises the loss. ``on_edge`` flags a best price on
    the boundary of the grid, where a better one may lie outside the search range.
    """
    if not 0 <= uptake_weight <= 1:
        raise ValueError("uptake_weight must lie between 0 and 1")
    log_odds = F.log(
        (F.col("holder_count") + 0.5)
        / (F.col("buyer_count") - F.col("holder_count") + 0.5)
    )

    def evaluate_price(step: Column) -> Column:
        price = F.col("current_price") * step / 100
        take_up = 1 / (1 + F.exp(sensitivity * (step / 100 - 1) - log_odds))
        profit = F.col("buyer_count") * take_up * (price - F.col("expected_cost"))
        objective = F.when(
            profit > 0, profit ** (1 - uptake_weight) * take_up**uptake_weight
        ).otherwise(profit)
        fields = {
            "merit": objective,
            "step": step,
            "price": price,
            "take_up": take_up,
            "profit": profit,
        }
        return F.struct(*(expr.alias(name) for name, expr in fields.items()))

    best_candidate = F.array_max(F.transform(F.lit(list(steps)), evaluate_price))
    return metrics_df.withColumns(
        {"today": evaluate_price(F.lit(100)), "best": best_candidate}
    ).select(
        *metrics_df.columns,
        F.col("today.take_up").alias("current_take_up"),
        F.col("today.profit").alias("current_profit"),
        *(
            F.col(f"best.{field}").alias(f"best_{field}")
            for field in ("price", "take_up", "profit")
        ),
        F.col("best.step").isin(min(steps), max(steps)).alias("on_edge"),
    )


def coverage_price_optimisation(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("highest_education", "credit_band"),
    responses: str | None = None,
    sensitivity: float = 2.0,
    uptake_weight: float = 0.5,
    steps: Sequence[int] = PRICE_STEPS,
    credible_years: float = 2000.0,
    as_of: date = VALUATION_DATE,
    rate: Decimal = BASE_RATE,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Optimise the annual price of each coverage for each customer segment that has purchased it.

    An ``uptake_weight`` of 0 maximises profit alone; 1 selects the lowest profitable price.
    ``responses`` is the output folder of ``renewal_price_response``; if omitted, they are refitted.
    ``sensitivity`` is the fallback for credit bands without a negative fitted price slope.
    """
    catalog = SourceCatalog(spark, source)
    if responses is None:
        responses_df = price_responses(catalog, as_of)
    else:
        responses_df = Folder(spark, responses).read(
            PRICE_RESPONSES_TABLE, "credit_band int, price_slope double"
        )
    slopes_df = responses_df.filter(F.col("price_slope") < 0).select(
        F.struct("credit_band").alias("band"), "price_slope"
    )
    customer_band = F.struct(
        band(F.col("credit_score"), CREDIT_BAND_WIDTH).alias("credit_band")
    )
    customers_df = lookup(
        catalog["customer_info"].withColumn("band", customer_band), slopes_df, "band"
    ).select(
        "customer_id",
        F.coalesce(-F.col("price_slope"), F.lit(sensitivity)).alias("sensitivity"),
    )
    terms_df = lookup(
        priced_terms(catalog, rate, weights), customers_df, "customer_id", "inner"
    )
    metrics_df = segment_economics(catalog, terms_df, by, as_of, credible_years)
    return optimise_prices(metrics_df, F.col("sensitivity"), uptake_weight, steps)
