"""Test the output of the load, insert, update and delete jobs, including reruns after an interruption."""

from datetime import datetime
from decimal import Decimal

import pytest

from hearthbook.cli import main
from hearthbook.maintenance.deletes import restricted_delete
from hearthbook.maintenance.inserts import link_insert, payment_insert
from hearthbook.maintenance.load import database_build
from hearthbook.maintenance.updates import community_rate_upsert, payment_update
from hearthbook.plans.rating import house_risk_score
from tests.support import (
    make_feed_entry,
    collect_sorted_rows,
    stopped_before,
    stored,
    write_source_tables,
    written_plans,
)

BOOKED_AT = datetime(2024, 1, 1)
PAYMENTS = [
    (4, 1, None, Decimal(10), "Pending", BOOKED_AT),
    (7, 1, None, Decimal(20), "Pending", BOOKED_AT),
]
CLAIMS = [
    (1, 1, None, None, BOOKED_AT),
    (2, 1, None, None, BOOKED_AT),
    (3, 1, None, None, BOOKED_AT),
]


def test_insert_appends_whole_batches_exactly_once_after_interruption(spark, tmp_path):
    feed = [
        make_feed_entry(11, 1, "payment", "insert", {"amount_paid": "5"}, claim_id=1),
        make_feed_entry(12, 2, "payment", "insert", {"amount_paid": "6"}),
        make_feed_entry(13, 2, "payment", "insert", {"amount_paid": "0.00"}),
        make_feed_entry(10, 3, "payment", "insert", {"amount_paid": "-7"}),
    ]
    source = write_source_tables(
        tmp_path / "in", payment=PAYMENTS, claim_history=CLAIMS, entry_feed=feed * 2
    )
    output = tmp_path / "out"
    with stopped_before("refused_entries.parquet"):
        payment_insert(spark, source, output)
    assert payment_insert(spark, source, output).count() == 4

    assert stored(output, "payment", "payment_id", "amount_paid", "recorded_at") == [
        (4, 10, BOOKED_AT),
        (7, 20, BOOKED_AT),
        (8, -7, datetime(2025, 1, 1, 0, 3)),
        (9, 5, datetime(2025, 1, 1, 0, 1)),
    ]
    assert stored(output, "refused_entries", "entry_id", "field_values", "fault") == [
        (12, ["6"], None),
        (13, ["0.00"], "zero_amount"),
    ]


def test_batch_is_atomic_across_both_link_tables(spark, tmp_path):
    source = write_source_tables(
        tmp_path / "in",
        code_list=[(1, "coverage", "Roof"), (2, "coverage", "Shed")],
        house_info=[{"house_id": 1, "security_systems": ["alarm "]}],
        case_portal=[{"case_id": 1}],
        entry_feed=[
            make_feed_entry(
                1, 1, "security_system", "insert", {"system_type": "alarm"}, house_id=1
            ),
            make_feed_entry(2, 1, "case_coverage", "insert", case_id=1, coverage_id=1),
            make_feed_entry(
                3, 2, "security_system", "insert", {"system_type": "gate"}, house_id=1
            ),
            make_feed_entry(4, 2, "case_coverage", "insert", case_id=1, coverage_id=2),
        ],
    )
    link_insert(spark, source, tmp_path / "out")
    assert stored(tmp_path / "out", "security_system") == [(1, "alarm "), (1, "gate")]
    assert stored(tmp_path / "out", "case_coverage") == [(1, 2)]


def test_update_writes_new_version_and_records_reasons_for_unapplied_entries(
    spark, tmp_path
):
    feed = [
        make_feed_entry(
            1,
            1,
            "payment",
            "update",
            {"amount_paid": "11", "payment_status": "Held"},
            payment_id=4,
        ),
        make_feed_entry(2, 1, "payment", "update", {"amount_paid": "0"}, payment_id=99),
        make_feed_entry(
            3, 2, "payment", "update", {"payment_status": None}, payment_id=4
        ),
        make_feed_entry(4, 3, "payment", "update", {"amount_paid": "21"}, payment_id=7),
        make_feed_entry(5, 3, "payment", "update", {"amount_paid": "0"}, payment_id=4),
    ]
    source = write_source_tables(tmp_path / "in", payment=PAYMENTS, entry_feed=feed)
    output = tmp_path / "out"
    with stopped_before("payment.parquet"):
        payment_update(spark, source, output)
    payment_update(spark, source, output)

    assert stored(source, "payment") == PAYMENTS
    assert stored(output, "payment", "payment_id", "amount_paid", "payment_status") == [
        (4, 11, None),
        (7, 20, "Pending"),
    ]
    assert stored(output, "unapplied_entries", "entry_id", "reason") == [
        (2, "missing_row"),
        (4, "rolled_back"),
        (5, "zero_amount"),
    ]


def test_invalid_upsert_is_rejected_without_rolling_back_batch(spark, tmp_path):
    source = write_source_tables(
        tmp_path / "in",
        community_environment=[("01", 64, 500)],
        address=[{"address_id": 1, "zipcode": "01 "}],
        entry_feed=[
            make_feed_entry(
                1,
                1,
                "community_environment",
                "upsert",
                {"zipcode": "01", "crime_rate": "65"},
            ),
            make_feed_entry(
                2, 1, "community_environment", "upsert", {"crime_rate": "3"}
            ),
        ],
    )
    result_df = community_rate_upsert(spark, source, tmp_path / "out")
    assert collect_sorted_rows(
        result_df.select("crime_rate", "population", "outcome", "newly_barred")
    ) == [(65, None, "replaced", 1)]
    assert stored(tmp_path / "out", "unapplied_entries", "entry_id", "reason") == [
        (2, "null_key")
    ]


def test_blocked_delete_rolls_back_batch_and_reports_referencing_table(spark, tmp_path):
    feed = [
        make_feed_entry(1, 1, "claim_history", "delete", claim_id=1),
        make_feed_entry(2, 1, "claim_history", "delete", claim_id=2),
        make_feed_entry(3, 2, "claim_history", "delete", claim_id=3),
        make_feed_entry(4, 2, "claim_history", "delete", claim_id=99),
    ]
    source = write_source_tables(
        tmp_path / "in", payment=PAYMENTS, claim_history=CLAIMS * 2, entry_feed=feed
    )
    restricted_delete(spark, source, tmp_path / "out")
    assert stored(tmp_path / "out", "claim_history", "claim_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert stored(
        tmp_path / "out", "delete_verdicts", "entry_id", "outcome", "blocked_by"
    ) == [
        (1, "blocked", ["payment"]),
        (2, "rolled_back", None),
        (3, "deleted", None),
        (4, "missing", None),
    ]


def test_resumed_build_reports_same_counts_for_null_keys_duplicates_and_empty_tables(
    spark, tmp_path
):
    source = write_source_tables(
        tmp_path / "in",
        house_info=[{"house_id": 1}],
        case_coverage=[(None, None)] * 3,
        claim_history=[
            *CLAIMS * 2,
            (3, None, None, None, BOOKED_AT),
            (None, 1, None, None, BOOKED_AT),
        ],
        payment=[
            *PAYMENTS,
            (8, 3, None, Decimal(1), None, BOOKED_AT),
            (9, 1, None, Decimal(0), None, None),
        ],
    )
    with stopped_before("claim_history_rejected.parquet"):
        database_build(spark, source, tmp_path / "resumed")
    for output in ("resumed", "whole"):
        summary = collect_sorted_rows(database_build(spark, source, tmp_path / output))
        assert len(summary) == 10
        assert [row for row in summary if row[1:] != (0, 0, 0, 0)] == [
            ("case_coverage", 3, 2, 1, 0),
            ("claim_history", 8, 3, 3, 2),
            ("house_info", 1, 0, 0, 1),
            ("payment", 4, 0, 2, 2),
        ]


def test_build_scans_loaded_parent_tables_once_and_only_rejected_rows_for_summary(
    spark, small_book, tmp_path
):
    with written_plans(spark) as plans:
        database_build(spark, small_book, tmp_path)
    *load_plans, summary_plan = plans
    table_names = ("address", "house_info", "customer_info", "payment")
    assert [
        sum(f"{tmp_path}/{name}.parquet" in plan for plan in load_plans)
        for name in table_names
    ] == [1, 1, 1, 0]
    assert (
        summary_plan.count("FileScan") == 1 and "/payment.parquet" not in summary_plan
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


@pytest.mark.parametrize("job", [payment_insert, payment_update, restricted_delete])
def test_job_raises_when_output_is_source_directory(spark, tmp_path, job):
    source = write_source_tables(tmp_path, payment=PAYMENTS)
    with pytest.raises(FileExistsError):
        job(spark, source, source)


def test_cli_runs_build_insert_and_reports_end_to_end(spark, tmp_path):
    raw_dir = write_source_tables(
        tmp_path / "raw",
        customer_info=[{"customer_id": 1}],
        # This email address is fictitious.
        email_directory=[(1, "one@example.test")],
        claim_history=[(1, None, 1, None, BOOKED_AT), (2, 77, 1, None, BOOKED_AT)],
        payment=PAYMENTS * 2,
        entry_feed=[
            make_feed_entry(
                claim_id,
                claim_id,
                "payment",
                "insert",
                {"amount_paid": "5"},
                claim_id=claim_id,
            )
            for claim_id in (1, 2)
        ],
    )
    build_dir, insert_dir, report_dir = (
        str(tmp_path / step) for step in ("built", "booked", "report")
    )
    main(["run", "database_build", raw_dir, "--output", build_dir])
    main(["run", "payment_insert", build_dir, raw_dir, "--output", insert_dir])
    main(["run", "customer_statements", insert_dir, build_dir, "--output", report_dir])
    main(
        [
            "run",
            "claim_payment_summary",
            insert_dir,
            build_dir,
            "--save",
            str(tmp_path / "ledger.parquet"),
        ]
    )

    assert stored(insert_dir, "refused_entries", "claim_id", "fault") == [
        (2, "reference")
    ]
    assert stored(report_dir, "statements") == [(1, "one@example.test", 1, 3, 35, 1, 5)]
    assert stored(tmp_path, "ledger", "claim_id", "payment_count") == [(1, 3)]
