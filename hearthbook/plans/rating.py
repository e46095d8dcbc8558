"""Internal rating model: risk points and premiums for each house."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import has_valid_term
from hearthbook.functions.money import coalesce_zero
from hearthbook.operators.joins import lookup
from hearthbook.operators.terms import count_before
from hearthbook.plans.measures import (
    with_claim_count,
    with_hazards,
    with_insured_value,
    with_security_count,
)
from hearthbook.rules import has_too_many_claims, is_high_crime
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder

BASE_RATE = Decimal("0.003")
NEAR_RIVER_THRESHOLD = 2.0
FAR_FROM_FIRE_STATION_THRESHOLD = 10.0


@dataclass(frozen=True)
class RiskWeights:
    """Risk points per unit of each input. The defaults are a starting point, not actuarial advice."""

    crime_rate: int = 1
    fire_rate: int = 2
    earthquake_rate: int = 1
    flood_freq: int = 1
    condition_level: int = 5
    claim_count: int = 10
    security_count: int = -5
    far_from_fire_station: int = 10
    near_river: int = 10


DEFAULT_WEIGHTS = RiskWeights()


def is_near_river() -> Column:
    """Return whether ``river_distance`` is below the threshold, or false if it is null."""
    return F.coalesce(F.col("river_distance") < NEAR_RIVER_THRESHOLD, F.lit(False))


def with_risk_inputs(houses: DataFrame, catalog: SourceCatalog) -> DataFrame:
    """Add the risk inputs that don't depend on claims: hazards, security count and two distance flags."""
    station_distance = F.nanvl("fire_station_distance", F.lit(None))
    return with_hazards(with_security_count(houses, catalog), catalog).withColumns(
        {
            "far_from_fire_station": F.coalesce(
                station_distance > FAR_FROM_FIRE_STATION_THRESHOLD, F.lit(False)
            ),
            "near_river": is_near_river(),
        }
    )


def risk_points(weights: RiskWeights) -> Column:
    """Return the weighted sum of risk inputs, floored at 0. All input columns must exist; nulls count as 0."""
    points = sum(
        coalesce_zero(F.col(name).cast("bigint")) * weight
        for name, weight in vars(weights).items()
    )
    return F.greatest(points, F.lit(0))


def quoted_premium(points: Column, rate: Decimal) -> Column:
    """Calculate the premium as ``insured_value`` times ``rate``, plus a 1% loading per risk point.

    The product is exact for rates of up to eight decimal places and is rounded once, to cents.
    Premiums with over 17 integer digits overflow to null, so a data entry error can't fail the job.
    """
    loaded_rate = (points + 100).cast("decimal(24,4)") * F.lit(Decimal(str(rate)) / 100)
    return (F.col("insured_value") * loaded_rate.cast("decimal(18,10)")).try_cast(
        "decimal(19,2)"
    )


def rated_houses(catalog: SourceCatalog, weights: RiskWeights) -> DataFrame:
    """Return every house with its ``risk_points``."""
    houses = with_claim_count(with_risk_inputs(catalog["house_info"], catalog), catalog)
    return houses.withColumn("risk_points", risk_points(weights))


def priced_houses(
    catalog: SourceCatalog, rate: Decimal, weights: RiskWeights
) -> DataFrame:
    """Return rated houses with their ``insured_value`` and current ``premium``."""
    houses = with_insured_value(rated_houses(catalog, weights), catalog)
    return houses.withColumn("premium", quoted_premium(F.col("risk_points"), rate))


def priced_terms(
    catalog: SourceCatalog, rate: Decimal, weights: RiskWeights
) -> DataFrame:
    """Return cases with a valid term and a positive annual ``premium``.

    Uses the billed premium if there is a positive one, and otherwise the house's quote. The quote
    counts only claims dated before the term starts, so later losses don't change earned premium.
    """
    cases = catalog["case_portal"].filter(has_valid_term())
    billed_premiums = (
        catalog["case_premium"]
        .filter(F.col("annual_premium") > 0)
        .dropDuplicates(["case_id"])
    )
    claims = catalog.claims("house_id", "claim_date")
    premium = F.coalesce("annual_premium", quoted_premium(risk_points(weights), rate))
    return (
        count_before(
            cases, "start_date", claims, "claim_date", ["house_id"], "claim_count"
        )
        .transform(
            lookup,
            with_insured_value(
                with_risk_inputs(catalog["house_info"], catalog), catalog
            ),
            "house_id",
        )
        .join(billed_premiums, "case_id", "left")
        .select(*cases.columns, premium.alias("premium"))
        .filter(F.col("premium") > 0)
    )


def house_risk_score(
    spark: SparkSession,
    source: Source,
    *,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    medium_from: int = 60,
    high_from: int = 100,
) -> DataFrame:
    """Score each house's damage risk and assign it a 'low', 'medium' or 'high' risk band."""
    points = F.col("risk_points")
    risk_band = (
        F.when(points < medium_from, "low")
        .when(points < high_from, "medium")
        .otherwise("high")
    )
    return rated_houses(SourceCatalog(spark, source), weights).select(
        "house_id",
        "claim_count",
        "security_count",
        "risk_points",
        risk_band.alias("risk_band"),
    )


def initial_premium_quote(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rate: Decimal = BASE_RATE,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Quote a premium for every house and write the ``quotes`` table.

    Houses rejected by an underwriting rule are still priced, with the rule name in ``refusal``.
    """
    rejection_reason = F.when(is_high_crime(), "high_crime").when(
        has_too_many_claims(), "claim_history"
    )
    quotes = priced_houses(SourceCatalog(spark, source), rate, weights).select(
        "house_id", "insured_value", "premium", rejection_reason.alias("refusal")
    )
    return prepare_job_folder(
        spark, output, "initial_premium_quote", source, rate, weights
    ).write("quotes", quotes)
