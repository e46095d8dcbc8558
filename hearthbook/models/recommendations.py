"""Recommend additional coverages based on what similar customers hold.

Whether a customer holds a coverage is regressed on their other coverages, their attributes and
the hazards where they live. These ridge regressions share a closed-form solution (Steck, 2019) that
needs only the feature correlation matrix. Spark computes the matrix in one pass, and its size
depends on the number of coverages, not the number of customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import age
from hearthbook.functions.money import coalesce_zero, safe_divide
from hearthbook.plans.measures import covered_cases, with_hazards
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise

FEATURE_COLUMNS = (
    "age",
    "credit_score",
    "crime_rate",
    "fire_rate",
    "flood_freq",
    "earthquake_rate",
)

# L2 regularisation strength, expressed as a number of pseudo-customers with uncorrelated choices.
_SHRINKAGE_ROWS = 100


def coverage_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    count: int = 3,
    learn_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Write the ``suggestions`` table with the coverages each policyholder is most likely to add.

    Training uses only cases that start before ``learn_before``. The ``evaluation`` table reports
    recall on later purchases for both the model and a popularity baseline.
    """
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(
        spark, output, "coverage_recommendations", source, count, learn_before
    )
    coverage_ids = sorted(
        row.coverage_id
        for row in catalog["coverage_options"].select("coverage_id").collect()
    )
    policyholders = materialise(_policyholders(catalog, learn_before))
    policyholders = policyholders.withColumn(
        "profile", _build_feature_vector(policyholders, coverage_ids)
    )
    popularity, scores = _fit_scores(policyholders, len(coverage_ids))

    ranked = policyholders.withColumns(
        {
            "model": _top_unheld_coverages(coverage_ids, scores, count),
            "baseline": _top_unheld_coverages(coverage_ids, popularity, count),
        }
    )
    suggestions = ranked.select(
        "customer_id", F.posexplode("model").alias("position", "pick")
    ).select(
        "customer_id",
        (F.col("position") + 1).alias("suggestion_rank"),
        "pick.coverage_id",
        "pick.score",
    )
    purchase_count = F.sum(F.size("bought_later"))
    evaluation = ranked.where(F.size("bought_later") > 0).agg(
        F.lit("share_of_later_purchases").alias("measure"),
        coalesce_zero(purchase_count).alias("test_rows"),
        *(
            safe_divide(
                F.sum(
                    F.size(
                        F.array_intersect("bought_later", f"{recommender}.coverage_id")
                    )
                ),
                purchase_count,
            ).alias(recommender)
            for recommender in ("model", "baseline")
        ),
    )
    return folder.write_all({"suggestions": suggestions, "evaluation": evaluation})[
        "suggestions"
    ]


def _policyholders(catalog: SourceCatalog, learn_before: date) -> DataFrame:
    """Return each policyholder's features, coverages ``held`` before the cutoff and those ``bought_later``."""
    before_cutoff = F.col("start_date") < F.lit(learn_before)
    held_ids, later_ids = (
        F.collect_set(F.when(in_period, F.col("coverage_id")))
        for in_period in (before_cutoff, ~before_cutoff)
    )
    customer_coverages = (
        covered_cases(catalog)
        .groupBy("customer_id")
        .agg(
            held_ids.alias("held"),
            F.array_except(later_ids, held_ids).alias("bought_later"),
        )
        .where(F.size("held") > 0)
    )
    customers = with_hazards(catalog["customer_info"], catalog).withColumn(
        "age", age("birth_date", learn_before)
    )
    return customers.join(customer_coverages, "customer_id").select(
        "customer_id", "held", "bought_later", *FEATURE_COLUMNS
    )


def _build_feature_vector(
    policyholders: DataFrame, coverage_ids: Sequence[int]
) -> Column:
    """Build an array of multi-hot encoded coverages followed by the mean-imputed customer features."""
    means = policyholders.agg(*(F.avg(feature) for feature in FEATURE_COLUMNS)).first()
    return F.array(
        *(
            F.array_contains("held", coverage_id).cast("double")
            for coverage_id in coverage_ids
        ),
        *(
            F.coalesce(feature, F.lit(mean or 0.0))
            for feature, mean in zip(FEATURE_COLUMNS, means)
        ),
    )


def _fit_scores(policyholders: DataFrame, coverage_count: int) -> tuple[Column, Column]:
    """Fit the model and return two arrays of per-coverage scores: overall popularity and personalised."""
    vectors = policyholders.select(array_to_vector("profile").alias("profile"))
    if vectors.limit(2).count() < 2:
        return (F.array_repeat(F.lit(0.0), coverage_count),) * 2
    summary = Summarizer.metrics("count", "mean", "std").summary(F.col("profile"))
    row_count, mean, std = vectors.select(summary).first()[0]
    mean, std = mean.toArray(), np.where(std.toArray() > 0, std.toArray(), 1.0)
    correlation = np.nan_to_num(
        Correlation.corr(vectors, "profile").first()[0].toArray()
    )

    precision = np.linalg.inv(
        correlation + np.eye(len(mean)) * _SHRINKAGE_ROWS / row_count
    )
    weights = -precision / np.diag(precision)[:, None] * std[:, None] / std[None, :]
    np.fill_diagonal(weights, 0.0)
    weights, popularity = weights[:coverage_count], mean[:coverage_count]

    @F.pandas_udf("array<double>")
    def predict_scores(features: pd.Series) -> pd.Series:
        return pd.Series(
            list(((np.stack(features) - mean) @ weights.T + popularity).round(9))
        )

    return F.lit(popularity.round(12)), predict_scores("profile")


def _top_unheld_coverages(
    coverage_ids: Sequence[int], scores: Column, count: int
) -> Column:
    """Return the top ``count`` coverages not already ``held``, by descending score and then ascending id."""

    def build_candidate(coverage_id: Column, score: Column) -> Column:
        return F.struct(
            (-score).alias("order"),
            coverage_id.alias("coverage_id"),
            score.alias("score"),
        )

    candidates = F.zip_with(
        F.lit(list(coverage_ids)).cast("array<bigint>"), scores, build_candidate
    )
    eligible = F.filter(
        candidates,
        lambda candidate: ~F.array_contains("held", candidate["coverage_id"]),
    )
    return F.slice(F.sort_array(eligible), 1, count)
