"""Test the ML jobs and approximate aggregations, evaluating predictions on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.jobs import JOBS
from hearthbook.models import predictions
from hearthbook.models.anomalies import SIGNALS, unusual_claim_scores
from hearthbook.models.clusters import customer_clusters
from hearthbook.models.price_response import (
    fit_logistic_by_group,
    renewal_price_response,
)
from hearthbook.models.pricing import (
    PRICE_STEPS,
    optimise_prices,
    coverage_price_optimisation,
)
from hearthbook.models.recommendations import coverage_recommendations
from hearthbook.models.regression import ModelFamily, Model, ModelSpec, fit, learn
from hearthbook.models.relativities import fit_relativities, rating_relativities
from hearthbook.plans.finance import approx_payout_quantiles
from hearthbook.plans.marketing import approx_customer_reach, estimate_reach
from hearthbook.plans.measures_sql import CASE_EXPERIENCE, COVERAGES, PAID_CLAIMS
from hearthbook.sources.book import SourceCatalog
from hearthbook.sources.storage import Folder
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    stored,
    write_source_tables,
)


def split(result_df):
    pdf = result_df.toArrow().to_pandas()
    assert np.isfinite(pdf.iloc[:, -1]).all() and (pdf.iloc[:, -1] > 0).all()
    return pdf[~pdf.is_test], pdf[pdf.is_test]


def area_under_roc(labels, probabilities):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_absolute_log_error(actual, predicted):
    return np.abs(np.log(actual.astype(float)) - np.log(predicted)).mean()


def mean_poisson_deviance(counts, expected):
    return (
        2
        * (
            counts * np.log(np.maximum(counts, 1) / expected) - (counts - expected)
        ).mean()
    )


def assert_evaluation_metrics(output, model_metric, baseline_metric):
    assert stored(output, "evaluation", "model", "baseline")[0] == pytest.approx(
        (model_metric, baseline_metric), rel=0.005
    )


def test_claim_frequency_beats_flat_rate_baseline(spark, medium_book, tmp_path):
    result_df = predictions.claim_frequency_model(spark, medium_book, tmp_path)
    reference_sql = f"""
        SELECT case_id, start_date >= DATE '2023-01-01' AS is_test, exposure_days::INT AS exposure_days,
               claims AS claim_count
        FROM {CASE_EXPERIENCE} JOIN house_info USING (house_id)"""
    assert_matches_sql(result_df.drop("expected_claims"), reference_sql, medium_book)
    train, test = split(result_df)
    baseline_claims = (
        test.exposure_days * train.claim_count.sum() / train.exposure_days.sum()
    )
    model_deviance = mean_poisson_deviance(test.claim_count, test.expected_claims)
    baseline_deviance = mean_poisson_deviance(test.claim_count, baseline_claims)
    assert model_deviance <= 0.98 * baseline_deviance
    assert_evaluation_metrics(tmp_path, model_deviance, baseline_deviance)


def test_claim_severity_beats_median_baseline(spark, medium_book, tmp_path):
    result_df = predictions.claim_severity_model(spark, medium_book, tmp_path)
    reference_sql = f"""
        SELECT claim_id, claim_date >= DATE '2023-01-01' AS is_test, total_paid
        FROM {PAID_CLAIMS} JOIN house_info USING (house_id) WHERE total_paid > 0 AND claim_date IS NOT NULL"""
    assert_matches_sql(result_df.drop("predicted_paid"), reference_sql, medium_book)
    train, test = split(result_df)
    model_error = mean_absolute_log_error(test.total_paid, test.predicted_paid)
    baseline_error = mean_absolute_log_error(
        test.total_paid, train.total_paid.astype(float).median()
    )
    assert model_error <= 0.97 * baseline_error
    assert_evaluation_metrics(tmp_path, model_error, baseline_error)


def test_replacement_cost_beats_median_baseline_and_saved_model_reproduces_predictions(
    spark, medium_book, tmp_path
):
    result_df = predictions.replacement_cost_model(spark, medium_book, tmp_path)
    train, test = split(result_df)
    known_costs = train.replacement_cost.dropna().astype(float)
    assert 0.15 <= len(test) / (len(test) + len(known_costs)) <= 0.25
    baseline_error = mean_absolute_log_error(
        test.replacement_cost, known_costs.median()
    )
    assert (
        mean_absolute_log_error(test.replacement_cost, test.estimated_cost)
        <= 0.7 * baseline_error
    )

    features_df = predictions.build_house_features(
        SourceCatalog(spark, medium_book)
    ).drop("replacement_cost", "log_cost")
    rescored_df = (
        Model.load(spark, tmp_path)
        .score(features_df, "cost")
        .select("house_id", "cost")
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        result_df.select("house_id", "estimated_cost")
    )


def test_lapse_model_auc_beats_random_baseline(spark, medium_book, tmp_path):
    result_df = predictions.renewal_lapse_model(spark, medium_book, tmp_path)
    reference_sql = """
        SELECT case_id, end_date >= DATE '2023-01-01' AS is_test,
               NOT EXISTS (SELECT 1 FROM case_portal n
                           WHERE n.customer_id = k.customer_id AND n.house_id = k.house_id
                             AND n.start_date > k.start_date AND n.start_date <= k.end_date + 30) AS lapsed
        FROM case_portal k JOIN customer_info USING (customer_id)
        WHERE house_id IS NOT NULL AND start_date <= end_date AND end_date <= DATE '2024-11-30'"""
    assert_matches_sql(result_df.drop("lapse_probability"), reference_sql, medium_book)
    _, test = split(result_df)
    auc = area_under_roc(test.lapsed, test.lapse_probability)
    assert auc >= 0.6
    assert_evaluation_metrics(tmp_path, auc, 0.5)


def test_conversion_model_auc_beats_random_baseline_on_holdout_and_new_dataset(
    spark, medium_book, small_book, tmp_path
):
    train, test = split(
        predictions.prospect_conversion_model(spark, medium_book, tmp_path / "first")
    )
    assert 0.15 <= len(test) / (len(test) + len(train)) <= 0.25
    assert area_under_roc(test.has_case, test.conversion_probability) >= 0.65

    scored_df = predictions.prospect_conversion_model(
        spark, small_book, tmp_path / "second", model=tmp_path / "first"
    )
    new_prospects, _ = split(scored_df)
    assert (
        area_under_roc(new_prospects.has_case, new_prospects.conversion_probability)
        >= 0.65
    )
    assert not (tmp_path / "second" / "model.parquet").exists()


def test_holdout_rows_are_excluded_from_training_and_edge_cases_are_scored(
    spark, tmp_path
):
    spec = ModelSpec(
        ModelFamily.AMOUNT, "amount", "predicted", numbers=["size"], categories=["kind"]
    )
    sizes = (0.0, 1.0, 2.0, 3.0)
    train_rows = [
        (False, math.exp(size + (kind == "oak")), size, kind)
        for size in sizes
        for kind in ("oak", None)
    ]
    edge_case_rows = [
        (True, 1e30, size, "unseen") for size in (None, math.nan, math.inf, -1e300)
    ]
    examples_df = create_df(
        spark,
        (train_rows + edge_case_rows) * 100,
        is_test="boolean",
        amount="double",
        size="double",
        kind="string",
    )
    train, test = split(
        learn(examples_df, spec, Folder(spark, tmp_path), ["is_test", "amount"])
    )
    assert mean_absolute_log_error(train.amount, train.predicted) < 0.02
    assert test.predicted.max() < math.exp(4)


@pytest.mark.parametrize("rows", [60_000, 600_000])
def test_rare_category_effect_is_preserved_as_dataset_grows(spark, rows):
    examples_df = spark.range(rows).selectExpr(
        "if(id < 600, 'oak', 'fir') AS kind", "if(id < 600, 1000, 70) AS amount"
    )
    model = fit(
        examples_df,
        ModelSpec(
            ModelFamily.AMOUNT, "amount", "predicted", numbers=[], categories=["kind"]
        ),
    )
    scored_df = model.score(examples_df.distinct(), "predicted").select(
        "kind", "predicted"
    )
    assert dict(scored_df.collect()) == pytest.approx(
        {"oak": 1000, "fir": 70}, rel=0.05
    )


@pytest.mark.parametrize(
    "labels", [[True] * 60, [False] * 30 + [True] * 30], ids=["alike", "separable"]
)
def test_probabilities_stay_within_bounds_for_degenerate_labels(spark, labels):
    examples_df = create_df(spark, enumerate(labels), size="int", bought="boolean")
    model = fit(
        examples_df,
        ModelSpec(
            ModelFamily.CHANCE, "bought", "chance", numbers=["size"], categories=[]
        ),
    )
    scored_rows = (
        model.score(examples_df, "chance").select("bought", "chance").collect()
    )
    assert all(
        0 <= probability <= 1 and (probability > 0.5) == label
        for label, probability in scored_rows
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if ".models." in job.__module__]
)
def test_model_job_returns_finite_values_for_edge_case_rows(spark, awkward_book, name):
    result_df = JOBS[name](spark, awkward_book)
    double_columns = [column for column, dtype in result_df.dtypes if dtype == "double"]
    # The price response is undefined for a credit band whose outcomes don't overlap in price.
    rows = (
        result_df.dropna(how="all", subset=double_columns)
        if name == "renewal_price_response"
        else result_df
    ).collect()
    assert rows and all(
        math.isfinite(row[column]) for row in rows for column in double_columns
    )


def test_relativities_match_marginal_totals_and_reproduce_expected_claims(
    spark, medium_book, tmp_path
):
    cells = rating_relativities(spark, medium_book, tmp_path).collect()
    relativities = {
        (factor, level): relativity
        for factor, level, relativity in stored(tmp_path, "rating_table")
    }
    factors = ("condition_level", "construction_type", "near_river")
    actual, expected = Counter(), Counter()
    for cell in cells:
        levels = [
            (factor, None if cell[factor] is None else str(cell[factor]).lower())
            for factor in factors
        ]
        assert cell.expected_claims == pytest.approx(
            cell.exposure_days * math.prod(relativities[level] for level in levels)
        )
        actual.update(dict.fromkeys(levels, cell.claim_count))
        expected.update(dict.fromkeys(levels, cell.expected_claims))
    assert all(
        expected[level] == pytest.approx(actual[level], rel=0.001, abs=0.05)
        for level in relativities
    )
    totals_sql = f"SELECT sum(exposure_days), sum(claims) FROM {CASE_EXPERIENCE} JOIN house_info USING (house_id)"
    assert connect_duckdb(medium_book).sql(totals_sql).fetchall() == [
        (
            sum(cell.exposure_days for cell in cells),
            sum(cell.claim_count for cell in cells),
        )
    ]


@pytest.mark.parametrize("estate", [1, 10_000])
def test_relativities_converge_quickly_even_with_dominant_cell(spark, estate):
    rows = [
        (kind, wet, days, days * kind_relativity * wet_relativity)
        for kind, kind_relativity, days in (
            ("oak", 3, 100),
            (None, 1, 70),
            ("steel", 0, 9),
        )
        for wet, wet_relativity in ((True, 2), (False, 1))
    ]
    rows[0] = ("oak", True, 100 * estate, 600 * estate)
    cells_df = create_df(
        spark,
        rows,
        kind="string",
        wet="boolean",
        exposure_days="bigint",
        claim_count="bigint",
    )
    for cell in fit_relativities(cells_df, ["kind", "wet"], max_passes=10).collect():
        assert cell.expected_claims == pytest.approx(
            cell.claim_count, rel=0.001, abs=0.05
        )
    with pytest.raises(ArithmeticError, match="not in balance"):
        fit_relativities(cells_df, ["kind", "wet"], max_passes=1)


def test_logistic_fit_is_exact_for_two_prices_and_null_for_separable_groups(spark):
    rows = [
        ("mild", 0.0, 10, 8),
        ("mild", 0.1, 10, 5),
        ("steep", 5.0, 10**6, 10**6 - 1),
        ("steep", 5.001, 50, 1),
    ]
    rows += [("apart", 0.0, 4, 4), ("apart", 0.1, 4, 2), ("loyal", 0.0, 3, 3)]
    coefficients_df = fit_logistic_by_group(
        create_df(
            spark, rows, group="string", x="double", trials="bigint", successes="bigint"
        )
    )
    coefficients = {
        row.group: (row.intercept, row.slope) for row in coefficients_df.collect()
    }
    steep_slope = (-math.log(49) - math.log(10**6 - 1)) / 0.001
    assert coefficients["mild"] == pytest.approx(
        (math.log(4), -10 * math.log(4)), rel=1e-9
    )
    assert coefficients["steep"] == pytest.approx(
        (math.log(10**6 - 1) - 5 * steep_slope, steep_slope), rel=1e-7
    )
    assert coefficients["apart"] == coefficients["loyal"] == (None, None)


def test_price_response_fit_has_zero_log_likelihood_gradient(
    spark, medium_book, tmp_path
):
    offers = (
        connect_duckdb(medium_book)
        .sql(
            """SELECT (floor(credit_score / 50) * 50)::INT, ln(renewal_offer / annual_premium),
                  EXISTS (FROM case_portal n WHERE n.customer_id = k.customer_id AND n.house_id = k.house_id
                          AND n.start_date > k.start_date AND n.start_date <= k.end_date + 30)
           FROM case_portal k JOIN customer_info USING (customer_id)
           JOIN (SELECT DISTINCT * FROM case_premium WHERE annual_premium > 0 AND renewal_offer > 0) USING (case_id)
           WHERE house_id IS NOT NULL AND start_date <= end_date AND end_date <= DATE '2024-11-30'"""
        )
        .fetchall()
    )
    bands = collect_sorted_rows(renewal_price_response(spark, medium_book, tmp_path))
    assert bands == stored(tmp_path, "price_responses") and {
        row[0] for row in bands
    } == {row[0] for row in offers}
    for band, count, renewed_count, intercept, slope in bands:
        x, renewed = (
            np.array([row[column] for row in offers if row[0] == band])
            for column in (1, 2)
        )
        assert (count, renewed_count) == (len(x), renewed.sum())
        pairwise_diffs = x[renewed, None] - x[~renewed]
        assert (slope is not None) == (
            (pairwise_diffs > 0).any() and (pairwise_diffs < 0).any()
        )
        if slope is not None:
            residuals = renewed - 1 / (1 + np.exp(-intercept - slope * x))
            assert (residuals.sum(), residuals @ x) == pytest.approx((0, 0), abs=1e-7)


def test_clusters_are_compact_converged_and_deterministic(spark, medium_book, tmp_path):
    assignments = np.array(
        collect_sorted_rows(customer_clusters(spark, medium_book, tmp_path))
    )
    features = assignments[:, 1:3]
    cluster_ids = assignments[:, 3]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert stored(tmp_path, "clusters", "cluster_id", "customer_count") == sorted(
        Counter(cluster_ids).items()
    )

    repartitioned_source = {
        "customer_info": SourceCatalog(spark, medium_book)["customer_info"].repartition(
            5
        )
    }
    assert (
        np.array(collect_sorted_rows(customer_clusters(spark, repartitioned_source)))
        == assignments
    ).all()


def test_four_distinct_points_use_all_four_clusters(spark, tmp_path):
    scores = [700] * 50 + [701, 702, 100_000]
    birth_date = date(1980, 1, 1)
    customers = [
        {"customer_id": n, "birth_date": birth_date, "credit_score": score}
        for n, score in enumerate(scores)
    ]
    assignments_df = customer_clusters(
        spark, write_source_tables(tmp_path, customer_info=customers)
    )
    assert dict(
        collect_sorted_rows(assignments_df.select("credit_score", "cluster_id"))
    ) == {700: 0, 701: 1, 702: 2, 100_000: 3}


def test_recommendation_recall_matches_or_beats_popularity_baseline(
    spark, large_book, tmp_path
):
    connection = connect_duckdb(large_book)
    train_baskets, test_pairs = defaultdict(set), set()
    for customer, coverage, is_train in connection.sql(
        f"""SELECT customer_id, coverage_id, min(start_date) < DATE '2024-01-01'
            FROM customer_info JOIN case_portal USING (customer_id) JOIN case_coverage USING (case_id)
            JOIN {COVERAGES} USING (coverage_id) WHERE start_date IS NOT NULL GROUP BY ALL"""
    ).fetchall():
        if is_train:
            train_baskets[customer].add(coverage)
        else:
            test_pairs.add((customer, coverage))
    test_pairs = {pair for pair in test_pairs if pair[0] in train_baskets}
    holder_counts = Counter(
        coverage for basket in train_baskets.values() for coverage in basket
    )
    candidates = [
        coverage for coverage, _ in connection.sql(f"FROM {COVERAGES}").fetchall()
    ]
    candidates.sort(key=lambda coverage: (-holder_counts[coverage], coverage))
    baseline_pairs = {
        (customer, candidate)
        for customer in train_baskets
        for candidate in [c for c in candidates if c not in train_baskets[customer]][:3]
    }

    rows = collect_sorted_rows(coverage_recommendations(spark, large_book, tmp_path))
    recommended_pairs = {(customer, coverage) for customer, _, coverage, _ in rows}
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert Counter(customer for customer, _ in recommended_pairs) == Counter(
        customer for customer, _ in baseline_pairs
    )
    assert not any(
        coverage in train_baskets[customer] for customer, coverage in recommended_pairs
    )
    assert len(recommended_pairs & test_pairs) >= len(baseline_pairs & test_pairs)
    assert_evaluation_metrics(
        tmp_path,
        len(recommended_pairs & test_pairs) / len(test_pairs),
        len(baseline_pairs & test_pairs) / len(test_pairs),
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    loss_date = date(2024, 6, 1)
    houses = range(1, 201)
    source = write_source_tables(
        tmp_path,
        house_info=[{"house_id": house} for house in houses],
        case_portal=[
            (
                house,
                house,
                house,
                loss_date if house == 1 else date(2024, 1, 1),
                date(2024, 12, 31),
            )
            for house in houses
            if house != 2
        ],
        case_coverage=[(house, 1) for house in houses],
        claim_history=[
            (
                house,
                house,
                house,
                loss_date,
                datetime(2024, 6, 2) + timedelta({3: 300, 6: -40}.get(house, 0)),
            )
            for house in houses
        ],
        payment=[
            (
                house,
                house,
                2 if house == 4 else 1,
                Decimal(90_000 if house == 5 else 100),
                None,
                datetime(2024, 7, 1),
            )
            for house in houses
        ],
    )
    ranked_claims = sorted(
        unusual_claim_scores(spark, source).collect(), key=lambda row: row.review_rank
    )
    assert [row.review_rank for row in ranked_claims] == list(houses)
    assert {row.claim_id: row.main_reason for row in ranked_claims[:7]} == {
        1: "soon_after_start",
        2: "no_case",
        3: "late_report",
        4: "uncovered_payout",
        5: "large_payout",
        6: "booked_before_loss",
        7: None,
    }
    assert (
        ranked_claims[0].score
        == pytest.approx(math.log(200))
        == sum(ranked_claims[0][signal] for signal in SIGNALS)
    )


def test_segment_prices_and_costs_match_hand_calculated_values(spark, tmp_path):
    four_year_term = (date(2020, 1, 1), date(2023, 12, 31))
    source = write_source_tables(
        tmp_path,
        code_list=[(1, "coverage", "Roof")],
        customer_info=[
            {"customer_id": 1, "smoking": "y"},
            {"customer_id": 2},
            {"customer_id": 3},
        ],
        house_info=[{"house_id": 1, "replacement_cost": Decimal(100_000)}],
        case_portal=[
            (customer, customer, 1, *four_year_term) for customer in (1, 2, 3)
        ],
        case_coverage=[(1, 1), (2, 1)],
        claim_history=[(1, None, 1, None, datetime(2021, 1, 1))],
        payment=[(1, 1, 1, Decimal(1600), None, datetime(2021, 1, 1))] * 2,
    )
    prices_df = coverage_price_optimisation(
        spark, source, by=["smoking"], credible_years=4
    )
    metrics_df = prices_df.select(
        "smoking",
        "buyer_count",
        "holder_count",
        "current_price",
        F.round("expected_cost"),
    )
    assert collect_sorted_rows(metrics_df) == [
        (None, 2, 1, 300.0, 100.0),
        ("y", 1, 1, 300.0, 300.0),
    ]


def test_optimal_price_decreases_as_uptake_weight_increases(spark):
    cells_df = create_df(
        spark,
        [(999, 499, 100.0, 80.0), (999, 499, 100.0, 900.0)],
        buyer_count="bigint",
        holder_count="bigint",
        current_price="double",
        expected_cost="double",
    )
    prices_by_weight = {
        weight: dict(
            optimise_prices(cells_df, 2.0, weight, PRICE_STEPS)
            .select("expected_cost", "best_price")
            .collect()
        )
        for weight in (0, 0.5, 1)
    }
    max_profit_price = max(
        PRICE_STEPS,
        key=lambda price: (price - 80) / (1 + math.exp(2 * (price / 100 - 1))),
    )
    assert (
        max_profit_price
        == prices_by_weight[0][80]
        > prices_by_weight[0.5][80]
        > prices_by_weight[1][80]
        == 85
    )
    assert {prices[900] for prices in prices_by_weight.values()} == {300}
    boundary_flags_df = optimise_prices(cells_df, 2.0, 0.5, PRICE_STEPS).select(
        "expected_cost", "on_edge"
    )
    assert dict(boundary_flags_df.collect()) == {80: False, 900: True}


def test_reach_estimates_from_stored_sketches_are_within_tolerance(
    spark, large_book, tmp_path
):
    pairs_sql = """
        FROM case_portal JOIN case_coverage USING (case_id)
        WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND coverage_id IS NOT NULL"""
    connection = connect_duckdb(large_book)
    exact_counts = connection.sql(
        f"SELECT coverage_id, year(start_date), count(DISTINCT customer_id) {pairs_sql} GROUP BY CUBE (1, 2)"
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            approx_customer_reach(spark, large_book, tmp_path)
        )
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts.fetchall()}, rel=0.05, abs=2
    )

    predicate = "coverage_id IN (7, 8) AND start_year > 2020"
    sketches_df = spark.read.parquet(str(tmp_path / "reach_sketches.parquet")).where(
        predicate
    )
    [(exact_union_count,)] = connection.sql(
        f"SELECT count(DISTINCT customer_id) FROM (SELECT *, year(start_date) AS start_year {pairs_sql}) WHERE {predicate}"
    ).fetchall()
    assert collect_sorted_rows(estimate_reach(sketches_df))[0] == (
        None,
        None,
        pytest.approx(exact_union_count, rel=0.05),
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(5)
    amounts_by_coverage = {
        1: sorted(
            Decimal(round(rng.lognormvariate(12, 2)) + 1).scaleb(-4)
            for _ in range(60_000)
        ),
        None: [
            Decimal("0.0001"),
            Decimal("123456789012345.6789"),
            Decimal("999999999999999.9999"),
        ],
    }
    coverage_amount_pairs = [
        (coverage, amount)
        for coverage, group in amounts_by_coverage.items()
        for amount in (*group, Decimal(0), None)
    ]
    payments = [
        (payment_id, 1, *pair, None, datetime(2024, 1, 1))
        for payment_id, pair in enumerate(coverage_amount_pairs)
    ]
    rows = collect_sorted_rows(
        approx_payout_quantiles(
            spark, write_source_tables(tmp_path, payment=payments + payments[:20_000])
        )
    )
    assert [row[:3] for row in rows] == [(None, 2024, 3), (1, 2024, 60_000)]
    for coverage, _, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts_by_coverage[coverage], estimate) + 1
            max_rank = bisect_right(amounts_by_coverage[coverage], estimate)
            rank_tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
