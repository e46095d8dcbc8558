"""Test jobs on a small dataset against expected rows calculated by hand from the job definitions.

Houses 1 and 2 share an address that was entered twice, and have five claims and one claim
respectively. House 3 has six claims. All addresses are fictitious.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from hearthbook.maintenance.deletes import unused_address_purge
from hearthbook.maintenance.inserts import address_insert, case_enrolment
from hearthbook.maintenance.updates import case_endorsement, house_reassessment
from hearthbook.plans import violations
from hearthbook.plans.claims import claim_case_match, limit_erosion
from hearthbook.plans.finance import (
    coverage_profitability,
    payout_development,
    yearly_loss_ratio,
)
from hearthbook.plans.investigations import pooled_claim_history
from tests.support import (
    assert_same_rows,
    make_feed_entry,
    collect_sorted_rows,
    write_source_tables,
)


def claim(claim_id, house_id, customer_id=None, year=None):
    return (
        claim_id,
        house_id,
        customer_id,
        year and date(year, 7, 1),
        datetime(2024, 8, 1),
    )


def payment(payment_id, claim_id, coverage_id, amount, status, year):
    return (
        payment_id,
        claim_id,
        coverage_id,
        amount and Decimal(amount),
        status,
        datetime(year, 9, 1),
    )


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("by_hand"),
        code_list=[
            (1, "coverage", "Roof"),
            (2, "coverage", "Shed"),
            (3, "coverage", "Pool"),
        ],
        community_environment=[("01", None), ("64", 64), ("65", 65)],
        address=[
            (1, "7 Elm Row", None, None, None, "01"),
            (2, " 7 elm  Raw", "", None, None, "01 "),
        ],
        house_info=[
            {"house_id": 1, "address_id": 1, "replacement_cost": Decimal("100002.3")},
            {
                "house_id": 2,
                "address_id": 2,
                "security_systems": [None, "gate", "gate ", None],
            },
            {"house_id": 3},
        ],
        internal_possession=[(None, "lamp", None)],
        customer_info=[{"customer_id": 1}, {"customer_id": 2}],
        case_portal=[
            (1, 1, 1, date(2015, 1, 1), date(2015, 12, 31), 0, 120),
            (2, 2, 1, date(2015, 7, 1), date(2015, 7, 8), 0, 100),
            (3, 2, 2, date(2016, 1, 1), date(2016, 7, 1), 0, 50),
            (4, 2, 3, date(2016, 7, 2), date(2016, 7, 1), 0, 50),
        ],
        case_premium=[(2, Decimal("730.5"), Decimal("0.04"), None)] * 2
        + [(4, None, Decimal(9), None)],
        case_coverage=[(1, 1), (1, 1), (1, 2), (2, 1), (3, 2)],
        claim_history=[
            *[claim(1, 1, 1, 2015)] * 2,
            claim(2, 1, None, 2015),
            *(claim(claim_id, 1, 1, 2024) for claim_id in (3, 4, 5)),
            claim(6, 2, 2, 2016),
            *(claim(claim_id, 3) for claim_id in range(7, 13)),
        ],
        payment=[
            *[payment(2, 1, 1, 120, " completed", 2015)] * 2,
            payment(1, 1, 1, 60, "Pending", 2016),
            payment(3, 1, 1, None, "Completed", 2016),
            payment(4, 1, 2, -90, "Completed", 2017),
            payment(5, 3, 2, 200, "Held", 2024),
            payment(6, 99, 3, 7, "Completed", 2024),
        ],
        entry_feed=[
            make_feed_entry(
                1, 1, "address", "insert", {"zipcode": "64 ", "city": " Oakton "}
            ),
            make_feed_entry(2, 2, "address", "insert", {"zipcode": "01"}),
            make_feed_entry(3, 2, "address", "insert", {"zipcode": "65"}),
            make_feed_entry(4, 3, "address", "insert", {"zipcode": "1"}),
            make_feed_entry(
                5, 4, "address", "insert", {"zipcode": "65", "city": "x" * 41}
            ),
            make_feed_entry(
                6, 5, "case_portal", "insert", {"coverage_limit": "007"}, house_id=1
            ),
            make_feed_entry(7, 6, "case_portal", "insert", house_id=3),
            make_feed_entry(8, 6, "case_portal", "insert", house_id=2),
            make_feed_entry(
                9,
                7,
                "case_portal",
                "insert",
                {"end_date": "2025-02-30"},
                house_id=3,
                customer_id=9,
            ),
            make_feed_entry(
                10, 8, "community_environment", "upsert", {"zipcode": "64 "}
            ),
            make_feed_entry(
                11, 8, "community_environment", "upsert", {"zipcode": "66"}
            ),
            make_feed_entry(12, 9, "case_coverage", "insert", case_id=2, coverage_id=1),
        ],
        followup_feed=[
            make_feed_entry(
                1,
                1,
                "case_portal",
                "update",
                {"end_date": "2015-07-07"},
                case_id=2,
                house_id=3,
            ),
            make_feed_entry(
                2, 1, "case_portal", "update", {"end_date": "2016-08-01"}, case_id=4
            ),
            make_feed_entry(
                3,
                2,
                "house_info",
                "update",
                {"condition_level": "2", "replacement_cost": "1000"},
                house_id=1,
            ),
            make_feed_entry(
                4, 3, "house_info", "update", {"replacement_cost": "5"}, house_id=1
            ),
            make_feed_entry(
                5, 3, "house_info", "update", {"floors": "two"}, house_id=2
            ),
        ],
    )


def test_profitability_splits_quotes_and_truncates_to_cents(spark, book):
    # House 1 has 50 risk points: 100,002.3 x 0.003 x 1.5 = 450.01, half of which truncates to 225.00.
    assert_same_rows(
        collect_sorted_rows(coverage_profitability(spark, book)),
        [
            (1, 0.5, Decimal("675.01"), 120, 60, 555.01 / 675.01),
            (2, 0.5, 225, -90, 0, 1.4),
            (3, 0.0, 0, 7, 0, None),
        ],
    )


def test_development_triangle_is_projected_from_prior_year_factors(spark, book):
    # Cumulative payouts for 2015 are 120, 180 and 90, so the development factors are 1.5 and 0.5.
    triangle = {
        row[:2]: row[2:] for row in collect_sorted_rows(payout_development(spark, book))
    }
    assert [triangle[2015, lag] for lag in (0, 1, 2, 9)] == [
        (120, 120),
        (180, 180),
        (90, 90),
        (90, 90),
    ]
    assert [triangle[2024, lag] for lag in (0, 1, 2, 9)] == [
        (200, 200),
        (None, 300),
        (None, 150),
        (None, 150),
    ]
    assert (
        len(triangle) == 100
        and triangle[2020, 4] == (0, 0)
        and triangle[2020, 5] == (None, 0)
    )


def test_limit_erosion_flags_only_payouts_strictly_above_max_limit(spark, book):
    assert collect_sorted_rows(limit_erosion(spark, book)) == [
        (1, 1, 180, 120, True),
        (2, 1, 120, 120, False),
        (3, 1, 180, 120, True),
        (4, 1, 90, 120, False),
        (5, 3, 200, None, False),
    ]


def test_claim_case_match_prefers_same_customer_then_latest_start_date(spark, book):
    matches = collect_sorted_rows(claim_case_match(spark, book))
    assert matches[:3] == [
        (1, 1, 2, "same_customer"),
        (2, 2, 2, "other_customer"),
        (3, None, 0, "none"),
    ]
    assert matches[5] == (6, 3, 1, "same_customer") and len(matches) == 12


def test_enrolment_accepts_five_claims_and_rejects_batch_at_six(spark, book):
    result_df = case_enrolment(spark, book).select(
        "entry_id", "fault", "accepted", "case_id", "coverage_limit"
    )
    assert collect_sorted_rows(result_df) == [
        (6, None, True, 5, 7),
        (7, "claim_history", False, None, None),
        (8, None, False, None, None),
        (9, "domain", False, None, None),
    ]


def test_address_insert_accepts_crime_rate_64_and_rejects_batch_at_65(spark, book):
    assert collect_sorted_rows(
        address_insert(spark, book).select(
            "entry_id", "fault", "address_id", "city", "zipcode"
        )
    ) == [
        (1, None, 3, " Oakton", "64"),
        (2, None, None, None, None),
        (3, "high_crime", None, None, None),
        (4, "reference", None, None, None),
        (5, "domain", None, None, None),
    ]


def test_claims_are_pooled_across_near_duplicate_addresses(spark, book):
    assert collect_sorted_rows(pooled_claim_history(spark, book)) == [
        (1, 5, 1, 2, 6),
        (2, 1, 1, 2, 6),
    ]


def test_later_claims_do_not_affect_2015_earned_premium(spark, book):
    # Case 1 was not billed, so it uses the claim-free quote of 300.01; case 2 earns 2 per day for 8 days.
    metrics_by_year = {
        year: metrics
        for year, *metrics in collect_sorted_rows(yearly_loss_ratio(spark, book))
    }
    earned_premium = 300.01 * 365 / 365.25 + 16
    assert metrics_by_year[2015] == [
        pytest.approx(earned_premium),
        90,
        pytest.approx(90 / earned_premium),
        0,
    ]
    assert metrics_by_year[2024] == [0, 0, None, 200]


def test_endorsement_rounds_half_cent_away_from_zero(spark, book):
    changes_df = case_endorsement(spark, book).select(
        "case_id", "updates_applied", "premium_change"
    )
    assert collect_sorted_rows(changes_df) == [
        (1, 0, None),
        (2, 1, Decimal("-0.01")),
        (3, 0, None),
        (4, 1, None),
    ]


def test_reassessment_requotes_house_after_applying_valid_batches(spark, book):
    quotes_df = house_reassessment(spark, book).select(
        "house_id", "updates_applied", "premium_before", "premium_after"
    )
    assert collect_sorted_rows(quotes_df) == [
        (1, 1, Decimal("450.01"), Decimal("4.80")),
        (2, 0, None, None),
        (3, 0, None, None),
    ]


def test_checks_report_null_duplicate_and_existing_keys_and_invalid_values(spark, book):
    assert collect_sorted_rows(violations.null_keys(spark, book)) == [
        ("internal_possession", "/lamp", "null_key", 1),
        ("security_system", "2/", "null_key", 2),
    ]
    assert collect_sorted_rows(violations.duplicate_ids(spark, book)) == [
        ("claim_history", "1", "repeated_key", 2),
        ("community_environment", "64", "stored_key", 1),
        ("payment", "2", "repeated_key", 2),
    ]
    assert collect_sorted_rows(violations.duplicate_composite_keys(spark, book)) == [
        ("case_coverage", "1/1", "repeated_key", 2),
        ("case_coverage", "2/1", "stored_key", 1),
        ("security_system", "2/gate", "repeated_key", 2),
    ]
    invalid_df = violations.invalid_values(spark, book).select(
        "entry_id", "field_name", "rule"
    )
    assert collect_sorted_rows(invalid_df) == [
        (5, "city", "too_long"),
        (9, "end_date", "domain"),
    ]


def test_purge_deletes_only_unreferenced_addresses(spark, tmp_path_factory):
    source = write_source_tables(
        tmp_path_factory.mktemp("addresses"),
        address=[{"address_id": address_id} for address_id in range(1, 6)],
        house_info=[
            {"house_id": 1, "address_id": 1},
            {"house_id": 2},
            {"house_id": 3, "address_id": 9},
        ],
        customer_info=[{"customer_id": 1, "address_id": 2}],
        entry_feed=[make_feed_entry(1, 1, "house_info", "insert", address_id=3)],
    )
    output = tmp_path_factory.mktemp("purge")
    assert sorted(unused_address_purge(spark, source, output).collect()) == [(4,), (5,)]
    assert sorted(
        row.address_id
        for row in spark.read.parquet(f"{output}/address.parquet").collect()
    ) == [1, 2, 3]
    assert unused_address_purge(spark, [str(output), source]).isEmpty()
