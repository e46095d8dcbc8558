"""Estimate customer price sensitivity from historical renewal offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import band
from hearthbook.models.predictions import is_lapse_outcome_known, build_term_features
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.rules import VALUATION_DATE
from hearthbook.schema import CASE_PREMIUM
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise

CREDIT_BAND_WIDTH = 50
PRICE_RESPONSES_TABLE = "price_responses"

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-6


def renewal_price_response(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Fit a logistic regression of renewal on offered price per credit band, and write ``price_responses``.

    The log-odds are ``intercept + price_slope * ln(renewal_offer / annual_premium)``. Both
    coefficients are null for a band whose renewals and lapses don't overlap in price, since no
    maximum likelihood estimate exists in that case.
    """
    folder = prepare_job_folder(spark, output, "renewal_price_response", source, as_of)
    return folder.write(
        PRICE_RESPONSES_TABLE, price_responses(SourceCatalog(spark, source), as_of)
    )


def price_responses(catalog: SourceCatalog, as_of: date) -> DataFrame:
    """Compute the output of :func:`renewal_price_response` from terms whose grace period ended before ``as_of``."""
    # Scale to whole numbers so that the division is correctly rounded and equal ratios give identical doubles.
    offer, premium = (
        (F.col(column) * 10_000).cast("double")
        for column in ("renewal_offer", "annual_premium")
    )
    premiums_df = catalog.without_copies(CASE_PREMIUM).filter(
        "renewal_offer > 0 AND annual_premium > 0"
    )
    offers_df = (
        build_term_features(catalog, as_of)
        .filter(is_lapse_outcome_known(as_of))
        .join(premiums_df, "case_id")
        .groupBy(
            F.struct(
                band(F.col("credit_score"), CREDIT_BAND_WIDTH).alias("credit_band")
            ).alias("group"),
            F.log(offer / premium).alias("x"),
        )
        .agg(
            F.count("*").alias("trials"),
            F.count_if(~F.col("lapsed")).alias("successes"),
        )
    )
    fits_df = fit_logistic_by_group(offers_df).select(
        "group.credit_band", "trials", "successes", "intercept", "slope"
    )
    return fits_df.toDF(
        "credit_band", "offer_count", "renewed_count", "intercept", "price_slope"
    )


def fit_logistic_by_group(df: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Fit a logistic regression of ``successes`` out of ``trials`` on ``x`` for each ``group``.

    Returns the maximum likelihood ``intercept`` and ``slope``. Each Newton iteration updates all
    groups in a single aggregation, so groups can be any size. A step that lowers the likelihood is
    halved, and converged groups are excluded from later iterations.
    """
    df = materialise(df)
    success_x, failure_x = (
        F.when(count > 0, F.col("x"))
        for count in (F.col("successes"), F.expr("trials - successes"))
    )
    group_stats_df = materialise(
        df.groupBy("group").agg(
            F.sum("trials").alias("trials"),
            F.sum("successes").alias("successes"),
            (
                (F.max(success_x) > F.min(failure_x))
                & (F.max(failure_x) > F.min(success_x))
            ).alias("overlaps"),
            F.avg("x").alias("centre"),
            F.stddev_pop("x").alias("scale"),
        )
    )
    # The linear predictor is a + b * (x - centre) / scale, and (da, db) is the next candidate step.
    initial_state = (
        "ln(successes / (trials - successes)) a",
        "0D b",
        "0D da",
        "0D db",
        "double('-inf') best",
    )
    active_df = group_stats_df.filter("overlaps").selectExpr(
        "group", "centre", "scale", *initial_state
    )
    converged_dfs = []
    for _ in range(max_iterations):
        updated_df = materialise(_newton_iteration(df, active_df))
        has_converged = F.greatest(F.abs("da"), F.abs("db")) < _CONVERGENCE_TOLERANCE
        converged_dfs.append(updated_df.filter(has_converged))
        if (active_df := updated_df.filter(~has_converged)).isEmpty():
            coefficients = (
                "a + da - (b + db) * centre / scale intercept",
                "(b + db) / scale slope",
            )
            return group_stats_df.join(
                union_by_name(converged_dfs).selectExpr("group", *coefficients),
                "group",
                "left",
            )
    raise ArithmeticError(f"the fit has not settled after {max_iterations} passes")


def _newton_iteration(df: DataFrame, state_df: DataFrame) -> DataFrame:
    z = F.expr("(x - centre) / scale")
    trials = F.col("trials")
    successes = F.col("successes")
    logit = F.expr("a + da") + F.expr("b + db") * z
    probability = 1 / (1 + F.exp(-logit))
    residual = successes - trials * probability
    variance = trials * probability / (1 + F.exp(logit))
    log_likelihood = successes * logit - trials * (
        F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    )
    terms = {"tried": log_likelihood, "ga": residual, "gb": residual * z}
    terms |= {"haa": variance, "hab": variance * z, "hbb": variance * z * z}
    return (
        lookup(df, state_df, "group", "inner")
        .groupBy(*state_df.columns)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .withColumn("det", F.expr("haa * hbb - hab * hab"))
        .withColumn("better", F.expr("tried >= best - 1e-12 * abs(best) AND det > 0"))
        .selectExpr(
            "group",
            "centre",
            "scale",
            "if(better, a + da, a) a",
            "if(better, b + db, b) b",
            "if(better, (hbb * ga - hab * gb) / det, da / 2) da",
            "if(better, (haa * gb - hab * ga) / det, db / 2) db",
            "if(better, tried, best) best",
        )
    )
