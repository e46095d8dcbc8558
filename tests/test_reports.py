"""Test reports, views, parameters and the CLI on a dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from hearthbook.cli import parse_job_options, main
from hearthbook.plans.computed import customer_computed_columns
from hearthbook.plans.exposure import exposure_concentration
from hearthbook.plans.marketing import coverage_popularity, frequent_coverage_bundles
from hearthbook.plans.policies import renewal_notices
from hearthbook.plans.rating import RiskWeights, house_risk_score, initial_premium_quote
from hearthbook.plans.reports import customer_source_report, replacement_cost_pivot
from hearthbook.schema import PAYMENT
from hearthbook.session import session_settings
from tests.support import (
    create_df,
    collect_sorted_rows,
    stored,
    write_source_tables,
    write_rows,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    def make_house(house_id, year, level, cost, **extra_fields):
        return {
            "house_id": house_id,
            "build_year": year,
            "condition_level": level,
            "replacement_cost": cost,
            **extra_fields,
        }

    return write_source_tables(
        tmp_path_factory.mktemp("by_hand"),
        code_list=[
            (1, "coverage", "Roof"),
            (2, "coverage", "Shed"),
            (8, "source", "Radio"),
            (9, "source", "Flyer"),
        ],
        community_environment=[("01", 20, 900, 1, 3, 4)],
        address=[{"address_id": 1, "city": " Oakton", "zipcode": "01 "}],
        house_info=[
            make_house(
                1,
                1990,
                2,
                Decimal(100_000),
                address_id=1,
                river_distance=1.0,
                security_systems=["gate", "gate "],
            ),
            make_house(2, 1990, 2, Decimal("100000.01")),
            make_house(3, 2001, 6, Decimal(5)),
        ],
        internal_possession=[(1, "lamp", Decimal(500))] * 2,
        customer_info=[
            {
                "customer_id": 1,
                "customer_source_id": 8,
                "address_id": 1,
                "birth_date": date(2000, 1, 1),
            },
            {"customer_id": 2, "customer_source_id": 8, "address_id": 1},
            {"customer_id": 3, "customer_source_id": 9},
            {"customer_id": 4},
        ],
        case_portal=[
            (1, 1, 1, date(2020, 1, 1), date(2020, 12, 31), 0, 300),
            (2, 2, 2, date(2020, 7, 1), date(2021, 6, 30), 0, 100),
        ],
        case_coverage=[(1, 1), (1, 2), (2, 1)],
        claim_history=[(1, 1, 1, date(2020, 2, 2), datetime(2020, 2, 3))],
    )


def test_source_share_denominator_includes_customers_without_source(spark, source):
    expected = [("Radio", 2, 50.0), ("Flyer", 1, 25.0)]
    assert customer_source_report(spark, source).collect() == expected
    assert spark.sql("SELECT * FROM customer_source_report").collect() == expected
    assert customer_source_report(spark, source, top=1).collect() == expected[:1]


def test_cost_pivot_keeps_year_with_no_matching_condition_level(spark, source):
    assert collect_sorted_rows(replacement_cost_pivot(spark, source)) == [
        (1990, "", "100000.01", "", "", ""),
        (2001, "", "", "", "", ""),
    ]


def test_emails_come_from_supplied_directory_and_conflicts_are_reported(spark, source):
    # The email addresses are synthetic test data.
    email_rows = [
        (1, "x" * 41),
        (1, "x" * 41),
        (2, "b@example.test"),
        (2, None),
        (3, None),
        (9, "c"),
        (9, "d"),
    ]
    directory_df = create_df(spark, email_rows, entity_id="int", email_address="string")
    assert collect_sorted_rows(
        customer_computed_columns(
            spark, source, directory=directory_df, as_of=date(2010, 6, 1)
        )
    ) == [
        (1, "x" * 40, False, 10),
        (2, None, True, None),
        (3, "", False, None),
        (4, "", False, None),
    ]
    assert collect_sorted_rows(spark.table("email_conflicts")) == [
        (2, None),
        (2, "b@example.test"),
    ]


def test_risk_score_uses_configured_weights_and_bands(spark, source):
    assert collect_sorted_rows(house_risk_score(spark, source))[0] == (
        1,
        1,
        1,
        20 + 6 + 1 + 4 + 10 + 10 - 5 + 10,
        "low",
    )
    reweighted_df = house_risk_score(
        spark, source, weights=RiskWeights(near_river=14), medium_from=10, high_from=60
    )
    assert collect_sorted_rows(reweighted_df.select("risk_points", "risk_band")) == [
        (10, "medium"),
        (30, "medium"),
        (60, "high"),
    ]


def test_quotes_use_configured_rate_and_are_written(spark, source, tmp_path):
    initial_premium_quote(spark, source, tmp_path, rate=Decimal("0.00125"))
    assert stored(tmp_path, "quotes")[0] == (1, 100_500, Decimal("195.98"), None)


def test_exposure_and_renewal_notices_use_as_of_date(spark, source, tmp_path):
    assert collect_sorted_rows(
        exposure_concentration(spark, source, as_of=date(2020, 12, 31))
    ) == [
        (None, 1, 1, 100, 0.25, 2),
        ("01", 1, 1, 300, 0.75, 1),
    ]
    assert renewal_notices(spark, source, as_of=date(2020, 11, 1)).isEmpty()
    renewal_notices(spark, source, tmp_path, as_of=date(2020, 11, 2))
    assert stored(tmp_path, "notices") == [(1, 1, date(2020, 12, 31), None, "")]


def test_coverage_popularity_uses_grouping_columns_and_rank_limit(spark, source):
    assert collect_sorted_rows(
        coverage_popularity(spark, source, by=["city"], ranks=1)
    ) == [("oakton", 1, "Roof", 2, 1)]
    with pytest.raises(ValueError, match="cannot group"):
        coverage_popularity(spark, source, by=["ssn"])


def test_bundle_at_exactly_min_support_is_included(spark, tmp_path):
    coverage_rows = (
        [(case_id, 1) for case_id in range(100)]
        + [(case_id, 10) for case_id in range(7)]
        + [(case_id, 2) for case_id in range(6)]
    )
    source = write_source_tables(
        tmp_path,
        code_list=[(code, "coverage", None) for code in (1, 2, 10)],
        case_portal=[(case_id,) for case_id in range(100)],
        case_coverage=coverage_rows,
    )
    assert collect_sorted_rows(
        frequent_coverage_bundles(spark, source, min_support=0.07)
    ) == [("1,10", 2, 7, 0.07, 1.0)]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_list_shows_jobs_with_descriptions(self, capsys):
        main(["list"])
        listing = capsys.readouterr().out
        assert (
            "Rank the acquisition channels" in listing
            and "payment_gate (stream)" in listing
        )

    def test_options_are_parsed_to_types_of_their_defaults(self):
        assert parse_job_options(
            coverage_popularity, ["by=city,sex", "ranks=1", "as_of=2020-02-03"]
        ) == {
            "by": ("city", "sex"),
            "ranks": 1,
            "as_of": date(2020, 2, 3),
        }
        assert parse_job_options(
            initial_premium_quote, ["rate=0.004", 'weights={"near_river": 0}']
        ) == {
            "rate": Decimal("0.004"),
            "weights": RiskWeights(near_river=0),
        }

    def test_run_executes_job_and_saves_result(self, source, tmp_path):
        main(
            [
                "run",
                "customer_source_report",
                source,
                "--set",
                "top=1",
                "--save",
                str(tmp_path / "top.parquet"),
            ]
        )
        assert stored(tmp_path, "top") == [("Radio", 2, 50.0)]

    def test_sql_can_query_tables_views_and_lookups(self, spark, source, tmp_path):
        query = """
            SELECT customer_age(customer_id) AS age, zip_crime_rate('01 ') AS crime, internal_possession_value
            FROM case_portal JOIN houses USING (house_id) WHERE claim_count(house_id) > 0"""
        # A lookup with a constant key is planned as a single-row cross join, which Spark allows by default.
        with session_settings(spark, {"spark.sql.crossJoin.enabled": "true"}):
            main(
                [
                    "sql",
                    source,
                    query,
                    "--as-of",
                    "2010-06-01",
                    "--save",
                    str(tmp_path / "answer.parquet"),
                ]
            )
        assert stored(tmp_path, "answer") == [(10, 20, 500)]

    def test_stream_processes_landing_folder(self, tmp_path, capsys):
        payments = [(1, 1, 1, Decimal(42), "Pending", datetime(2020, 1, 1))]
        write_rows(tmp_path / "payment" / "1.parquet", PAYMENT, payments)
        main(
            [
                "stream",
                "daily_payouts",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        assert "42.0000" in capsys.readouterr().out

    @pytest.mark.parametrize(
        "mistake",
        [["--set", "tops=1"], ["--set", "top=many"], ["--output", "anywhere"]],
    )
    def test_invalid_arguments_exit_with_usage_error(self, source, mistake):
        with pytest.raises(SystemExit, match="2"):
            main(["run", "customer_source_report", source, *mistake])
