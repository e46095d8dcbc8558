"""Rank claims for review by anomaly score.

Each claim is measured on several signals, all oriented so that higher values are more suspicious.
A signal's surprisal is the negative log of the fraction of claims that are at least as extreme, and
the score is the sum of the surprisals, as in outlier detection by empirical distributions (Li et
al., 2022). The method needs no labels or tuning, and every score can be traced to its signals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.money import coalesce_zero, safe_divide, total
from hearthbook.operators.joins import lookup
from hearthbook.operators.ordered import number_rows
from hearthbook.operators.terms import count_in_terms, covering_terms
from hearthbook.plans.claims import uncovered_payouts
from hearthbook.plans.measures import with_total_paid
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import materialise

SIGNALS = (
    "large_payout",
    "large_for_house",
    "late_report",
    "booked_before_loss",
    "soon_after_start",
    "no_case",
    "uncovered_payout",
    "recent_claims",
)

# Log-scale bins about 5% wide bound the histogram size. Values in the same bin are treated as ties.
_BINS_PER_LOG_UNIT = 20


def claim_signals(catalog: SourceCatalog) -> DataFrame:
    """Return every claim with its ``total_paid`` and a numeric value for each of ``SIGNALS``, null if unknown."""
    claim_dates_df = catalog.claims("house_id", "claim_date")
    lookback_bounds = {
        "start_date": F.date_sub("claim_date", 365),
        "end_date": F.col("claim_date"),
    }
    claims_df = with_total_paid(
        catalog.claims("house_id", "claim_date", "recorded_at"), catalog
    ).withColumns(lookback_bounds)
    coverage_df = covering_terms(
        claim_dates_df,
        "claim_date",
        catalog["case_portal"],
        ["house_id"],
        F.col("start_date"),
    )
    uncovered_df = (
        uncovered_payouts(catalog)
        .filter(F.col("reason") == "not_covered")
        .groupBy("claim_id")
        .agg(total("total_paid").alias("uncovered"))
    )
    reporting_delay = F.datediff(F.col("recorded_at").cast("date"), "claim_date")
    signals = {
        "large_payout": F.col("total_paid"),
        "large_for_house": 10_000
        * safe_divide(F.col("total_paid"), F.col("replacement_cost")),
        "late_report": F.when(reporting_delay >= 0, reporting_delay),
        "booked_before_loss": reporting_delay < 0,
        "soon_after_start": -F.datediff("claim_date", "best"),
        "no_case": F.col("term_count").isNull(),
        "uncovered_payout": F.coalesce("uncovered", F.lit(0)),
        "recent_claims": F.col("claims_in_year"),
    }
    return (
        count_in_terms(
            claims_df.join(uncovered_df, "claim_id", "left"),
            claim_dates_df,
            ["house_id"],
            "claim_date",
            "claims_in_year",
        )
        .transform(lookup, coverage_df, ["house_id", "claim_date"])
        .transform(lookup, catalog["house_info"], "house_id")
        .select(
            "claim_id",
            "total_paid",
            *(signals[name].cast("double").alias(name) for name in SIGNALS),
        )
    )


def compute_surprisal(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Replace each signal value with its surprisal, or 0 where the value is null."""
    bins = {
        name: F.round(F.signum(name) * F.log1p(F.abs(name)) * _BINS_PER_LOG_UNIT)
        for name in signals
    }
    df = materialise(
        df.withColumns(
            {name: bin_index.cast("int") for name, bin_index in bins.items()}
        )
    )
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("step")))
    surprisal_df = materialise(
        df.unpivot([], list(signals), "signal", "step")
        .dropna()
        .groupBy("signal", "step")
        .count()
        .withColumn("surprise", F.log(F.sum("count").over(signal_window) / tail_count))
    )
    for name in signals:
        lookup_df = surprisal_df.filter(F.col("signal") == name).select(
            F.col("step").alias(name), "surprise"
        )
        df = (
            lookup(df, lookup_df, name)
            .withColumn(name, coalesce_zero("surprise", "double"))
            .drop("surprise")
        )
    return df


def unusual_claim_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all claims by descending anomaly score, based on size, timing, coverage and history.

    ``main_reason`` is the signal that contributes most to a claim's ``score``. Each signal's
    surprisal is also returned in its own column.
    """
    scored_df = compute_surprisal(claim_signals(SourceCatalog(spark, source)), SIGNALS)
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("surprise"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored_df = scored_df.withColumn(
        "score", sum(F.col(name) for name in SIGNALS)
    ).withColumn("falling", -F.col("score"))
    return number_rows(scored_df, [], ["falling", "claim_id"], "review_rank").select(
        "claim_id",
        "review_rank",
        "score",
        F.when(top_signal["surprise"] > 0, top_signal["name"]).alias("main_reason"),
        "total_paid",
        *SIGNALS,
    )
