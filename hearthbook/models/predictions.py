"""The five predictive modelling jobs.

Each writes ``model``, ``predictions`` and ``evaluation`` to its output folder. Pass that folder as
``model`` in a later run to score without refitting. Rows that a job excludes, such as active
terms, can be built with the ``build_*_features`` functions and scored with
``Model.load(spark, folder).score(df, name)``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import age, days_inclusive, has_valid_term
from hearthbook.functions.text import normalize_text
from hearthbook.models.regression import ModelFamily, ModelSpec, held_out, learn
from hearthbook.operators.joins import lookup, mark_matches
from hearthbook.plans.measures import case_experience, claim_totals
from hearthbook.plans.rating import with_risk_inputs
from hearthbook.rules import VALUATION_DATE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder

# First day of the test set for models that use a time-based train/test split.
TEST_START_DATE = date(2023, 1, 1)
RENEWAL_GRACE_DAYS = 30

_HAZARD_FEATURES = ("crime_rate", "fire_rate", "flood_freq", "earthquake_rate")
_BUILDING_FEATURES = (
    "log_area",
    "floors",
    "build_year",
    "renovated",
    "condition_level",
    "security_count",
)
_SITE_FEATURES = ("fire_station_distance", "far_from_fire_station", "near_river")
_PERSON_FEATURES = ("age", "credit_score")
_BACKGROUND_FEATURES = ("customer_source_id", "highest_education", "smoking")

CLAIM_FREQUENCY = ModelSpec(
    ModelFamily.RATE,
    label="claim_count",
    prediction="expected_claims",
    numbers=(*_BUILDING_FEATURES, *_SITE_FEATURES, *_HAZARD_FEATURES),
    categories=("construction_type",),
    exposure="exposure_days",
)
CLAIM_SEVERITY = ModelSpec(
    ModelFamily.AMOUNT,
    label="total_paid",
    prediction="predicted_paid",
    numbers=("log_cost", *_BUILDING_FEATURES, *_SITE_FEATURES, *_HAZARD_FEATURES),
    categories=("construction_type",),
)
REPLACEMENT_COST = ModelSpec(
    ModelFamily.AMOUNT,
    label="known_cost",
    prediction="estimated_cost",
    numbers=(*_BUILDING_FEATURES, *_HAZARD_FEATURES),
    categories=("construction_type", "state_name"),
)
RENEWAL_LAPSE = ModelSpec(
    ModelFamily.CHANCE,
    label="lapsed",
    prediction="lapse_probability",
    numbers=(
        *_PERSON_FEATURES,
        "term_days",
        "earlier_terms",
        "deductible_amount",
        "log_limit",
    ),
    categories=_BACKGROUND_FEATURES,
)
PROSPECT_CONVERSION = ModelSpec(
    ModelFamily.CHANCE,
    label="has_case",
    prediction="conversion_probability",
    numbers=_PERSON_FEATURES,
    categories=_BACKGROUND_FEATURES,
)


def build_house_features(catalog: SourceCatalog) -> DataFrame:
    """Return every house with its property and community features."""
    return with_risk_inputs(catalog["house_info"], catalog).withColumns(
        {
            "log_area": F.log("house_area"),
            "log_cost": F.log("replacement_cost"),
            "renovated": F.col("renovated_year").isNotNull(),
            "construction_type": normalize_text("construction_type"),
            "state_name": normalize_text("state_name"),
        }
    )


def build_customer_features(
    catalog: SourceCatalog, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return the model features for every customer. None of the features are personally identifying."""
    return catalog["customer_info"].select(
        "customer_id",
        age("birth_date", as_of).alias("age"),
        "credit_score",
        "customer_source_id",
        normalize_text("highest_education").alias("highest_education"),
        normalize_text("smoking").alias("smoking"),
    )


def build_term_features(
    catalog: SourceCatalog, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return features and the ``lapsed`` label for every valid term of an existing customer on a house.

    A term has lapsed unless a later case for the same customer and house starts by the end of its
    grace period. The features use only the customer, the term and earlier terms.
    """
    policy_keys = ["customer_id", "house_id"]
    cases_df = catalog["case_portal"].dropna(subset=[*policy_keys, "start_date"])
    policy_window = Window.partitionBy(*policy_keys).orderBy("start_date")
    term_starts_df = (
        cases_df.select(*policy_keys, "start_date")
        .distinct()
        .withColumn("next_start", F.lead("start_date").over(policy_window))
        .withColumn("earlier_terms", F.row_number().over(policy_window) - 1)
    )
    is_renewed = F.datediff("next_start", "end_date") <= RENEWAL_GRACE_DAYS
    return (
        lookup(
            cases_df.filter(has_valid_term()),
            term_starts_df,
            [*policy_keys, "start_date"],
            "inner",
        )
        .transform(
            lookup, build_customer_features(catalog, as_of), "customer_id", "inner"
        )
        .withColumns(
            {
                "lapsed": ~F.coalesce(is_renewed, F.lit(False)),
                "term_days": days_inclusive("start_date", "end_date"),
                "log_limit": F.log("coverage_limit"),
            }
        )
    )


def is_lapse_outcome_known(as_of: date) -> Column:
    """Return true for terms whose grace period ended before the last booked day (the day before ``as_of``)."""
    last_booked_day = as_of - timedelta(days=1)
    return F.col("end_date") < F.lit(
        last_booked_day - timedelta(days=RENEWAL_GRACE_DAYS)
    )


def claim_frequency_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    test_from: date = TEST_START_DATE,
    model: str | None = None,
) -> DataFrame:
    """Predict each term's claim count from house features alone, in proportion to its exposure days."""
    catalog = SourceCatalog(spark, source)
    examples_df = lookup(
        case_experience(catalog, as_of),
        build_house_features(catalog),
        "house_id",
        "inner",
    )
    examples_df = examples_df.withColumn(
        "is_test", F.col("start_date") >= F.lit(test_from)
    )
    folder = prepare_job_folder(
        spark, output, "claim_frequency_model", source, as_of, test_from, model
    )
    return learn(
        examples_df,
        CLAIM_FREQUENCY,
        folder,
        ["case_id", "is_test", "exposure_days", "claim_count"],
        model,
    )


def claim_severity_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    test_from: date = TEST_START_DATE,
    model: str | None = None,
) -> DataFrame:
    """Predict the typical cost of a claim from house and community features, to set an initial reserve."""
    catalog = SourceCatalog(spark, source)
    claims_df = catalog.claims("house_id", "claim_date").dropna()
    paid_claims_df = claims_df.join(
        claim_totals(catalog).filter(F.col("total_paid") > 0), "claim_id"
    )
    examples_df = lookup(
        paid_claims_df, build_house_features(catalog), "house_id", "inner"
    )
    examples_df = examples_df.withColumn(
        "is_test", F.col("claim_date") >= F.lit(test_from)
    )
    folder = prepare_job_folder(
        spark, output, "claim_severity_model", source, test_from, model
    )
    return learn(
        examples_df,
        CLAIM_SEVERITY,
        folder,
        ["claim_id", "is_test", "total_paid"],
        model,
    )


def replacement_cost_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Estimate every house's replacement cost, to impute missing values for quotes and validate known ones."""
    known_cost = F.when(F.col("replacement_cost") > 0, F.col("replacement_cost"))
    examples_df = build_house_features(SourceCatalog(spark, source)).withColumns(
        {
            "known_cost": known_cost,
            "is_test": known_cost.isNotNull() & held_out("house_id"),
        }
    )
    folder = prepare_job_folder(spark, output, "replacement_cost_model", source, model)
    return learn(
        examples_df,
        REPLACEMENT_COST,
        folder,
        ["house_id", "replacement_cost", "is_test"],
        model,
    )


def renewal_lapse_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    test_from: date = TEST_START_DATE,
    model: str | None = None,
) -> DataFrame:
    """Predict lapse probability, using terms whose grace period ended before ``as_of``."""
    examples_df = build_term_features(SourceCatalog(spark, source), as_of).filter(
        is_lapse_outcome_known(as_of)
    )
    examples_df = examples_df.withColumn(
        "is_test", F.col("end_date") >= F.lit(test_from)
    )
    folder = prepare_job_folder(
        spark, output, "renewal_lapse_model", source, as_of, test_from, model
    )
    return learn(
        examples_df, RENEWAL_LAPSE, folder, ["case_id", "is_test", "lapsed"], model
    )


def prospect_conversion_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    model: str | None = None,
) -> DataFrame:
    """Score prospects by their similarity to customers who purchased coverage."""
    catalog = SourceCatalog(spark, source)
    buyers_df = catalog["case_portal"].select("customer_id").distinct()
    examples_df = mark_matches(
        build_customer_features(catalog, as_of), buyers_df, "has_case"
    )
    examples_df = examples_df.withColumn("is_test", held_out("customer_id"))
    folder = prepare_job_folder(
        spark, output, "prospect_conversion_model", source, as_of, model
    )
    return learn(
        examples_df,
        PROSPECT_CONVERSION,
        folder,
        ["customer_id", "has_case", "is_test"],
        model,
    )
