"""Tests for streaming jobs with late data, cross-batch duplicates, restarts and mid-batch failures."""

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hearthbook.schema import CLAIM, CUSTOMER, ENTRY_FEED, PAYMENT
from hearthbook.sources.storage import Folder
from hearthbook.streaming.claims import (
    claim_bursts,
    claim_first_payment,
    claim_limit_alerts,
    daily_payouts,
    get_unmatched_payments,
)
from hearthbook.streaming.customers import (
    credit_upsert,
    get_skipped_updates,
    source_report,
)
from hearthbook.streaming.gates import (
    get_accepted_payments,
    enrolment_gate,
    payment_gate,
    get_rejected_payments,
)
from hearthbook.streaming.live_table import LiveTable
from hearthbook.streaming.runner import read_stream, start
from tests.support import (
    make_feed_entry,
    create_df,
    collect_sorted_rows,
    stopped_before,
    stored,
    write_source_tables,
    write_rows,
    written_plans,
)


def day(offset):
    return datetime(2018, 10, 20) + timedelta(days=offset)


def claim(claim_id, house_id, day_offset):
    return claim_id, house_id, None, None, day(day_offset)


def payment(payment_id, claim_id, amount, day_offset, status="Completed"):
    return payment_id, claim_id, None, Decimal(amount), status, day(day_offset)


class LandingZone:
    """Per-table input directories used to simulate file arrivals."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()

    def deliver(self, table, rows):
        """Write rows to a new Parquet file and return the stream that a restarted job would read."""
        write_rows(
            self.folder / table.name / f"{next(self.numbers)}.parquet", table, rows
        )
        return read_stream(self.spark, self.folder / table.name, table)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_live_table_reads_are_consistent_across_compaction(spark, output):
    def make_df(*pairs):
        return create_df(spark, pairs, key="int", value="string")

    table = LiveTable(
        Folder(spark, output), "table", "key int, value string", ["key"], fan_in=2
    )
    assert table.read().isEmpty()
    table.write(0, make_df((1, "a"), (2, "a"), (None, "a")))
    table.write(
        1, make_df((1, "b"), (None, "b")), replacing=make_df((1, "a"), (2, "a"))
    )
    table.write(2, make_df((3, "c")))
    table.write(2, make_df((3, "written again")))
    table.write(3, make_df())
    table.write(4, make_df((2, "d")), replacing=make_df((3, "c")))
    table.write(5, make_df())

    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"changes_-1_to_3.parquet", "changes_4_to_5.parquet"}
    assert collect_sorted_rows(table.read(before=2)) == [(None, "b"), (1, "b")]
    assert collect_sorted_rows(table.read(before=4)) == [
        (None, "b"),
        (1, "b"),
        (3, "c"),
    ]
    assert collect_sorted_rows(table.read(among=make_df((2, ""), (3, "")))) == [
        (2, "d")
    ]


def test_batch_files_are_retained_until_next_batch_is_processed(spark, landing, output):
    for claim_id in range(3):
        landing.deliver(CLAIM, [claim(claim_id, 1, 0)])
    files, exists_by_batch = [], []

    def record_batch_files(batch_df, batch_id):
        files.append(Path(urlparse(batch_df.inputFiles()[0]).path))
        exists_by_batch.append([file.exists() for file in files])

    claims = read_stream(
        spark, landing.folder / CLAIM.name, CLAIM, files_per_increment=1
    )
    start(
        claims, Folder(spark, output), record_batch_files, every=None
    ).awaitTermination()
    assert exists_by_batch == [[True], [True, True], [False, True, True]]


def test_late_invalid_entry_rolls_back_accepted_statement(
    spark, landing, output, empty_book
):
    def make_payment_entry(entry_id, batch_id, amount):
        return make_feed_entry(
            entry_id, batch_id, "payment", "insert", {"amount_paid": amount}
        )

    feed = landing.deliver(
        ENTRY_FEED, [make_payment_entry(1, 1, "5"), make_payment_entry(2, 2, "6")]
    )
    assert collect_sorted_rows(payment_gate(feed, empty_book, output).finish()) == [
        (1, 1, 0, True, 5),
        (2, 1, 0, True, 6),
    ]
    landing.deliver(
        ENTRY_FEED,
        [
            make_payment_entry(1, 1, "5"),
            make_payment_entry(3, 2, "0"),
            make_payment_entry(4, 1, "-1"),
        ],
    )
    with stopped_before("rejects/changes_1.parquet"):
        payment_gate(feed, empty_book, output).finish()
    landing.deliver(
        ENTRY_FEED, [make_payment_entry(3, 2, "0"), make_payment_entry(5, 2, "7")]
    )

    assert collect_sorted_rows(payment_gate(feed, empty_book, output).finish()) == [
        (1, 2, 0, True, 4),
        (2, 3, 1, False, 0),
    ]
    folder = Folder(spark, output)
    assert collect_sorted_rows(
        get_accepted_payments(folder).read().select("entry_id", "amount_paid")
    ) == [(1, 5), (4, -1)]
    assert collect_sorted_rows(
        get_rejected_payments(folder).read().select("entry_id", "reason")
    ) == [
        (2, "rolled_back"),
        (3, "zero_amount"),
        (5, "rolled_back"),
    ]


def test_late_claim_updates_only_subsequent_applications(landing, output, tmp_path):
    source = write_source_tables(
        tmp_path / "in",
        claim_history=[claim(claim_id, 1, 0) for claim_id in range(5)] * 2,
    )
    house_by_entry = {1: 1, 3: 1, 4: None}
    applications = [
        make_feed_entry(entry_id, entry_id, "case_portal", "insert", house_id=house_id)
        for entry_id, house_id in house_by_entry.items()
    ]
    feed = landing.deliver(ENTRY_FEED, applications)
    assert enrolment_gate(feed, source, output).finish().where("admitted").count() == 3
    landing.deliver(
        ENTRY_FEED, [make_feed_entry(2, 2, "claim_history", "insert", house_id=1)] * 2
    )
    assert collect_sorted_rows(enrolment_gate(feed, source, output).finish()) == [
        (1, 1, 5, 0, True),
        (3, 1, 5, 1, False),
        (4, None, 0, 0, True),
    ]


def test_alert_fires_on_sixth_claim_and_updates_on_late_claims(landing, output):
    claims = landing.deliver(CLAIM, [claim(i, 1, i) for i in range(1, 6)] * 2)
    assert claim_limit_alerts(claims, output).finish().isEmpty()
    landing.deliver(CLAIM, [claim(1, 1, 1), claim(6, 1, 6), claim(7, 1, 7)])
    with stopped_before("alerts/changes_1.parquet"):
        claim_limit_alerts(claims, output).finish()
    assert collect_sorted_rows(claim_limit_alerts(claims, output).finish()) == [
        (1, 6, day(6), 7)
    ]
    landing.deliver(CLAIM, [claim(8, 1, -100)])
    assert collect_sorted_rows(claim_limit_alerts(claims, output).finish()) == [
        (1, 5, day(5), 8)
    ]


def test_late_claim_merges_two_bursts(landing, output):
    claims = landing.deliver(
        CLAIM,
        [
            claim(1, 1, 0),
            claim(2, 1, 1),
            claim(3, 1, 31),
            claim(4, 1, 31),
            claim(5, 2, 0),
        ],
    )
    assert collect_sorted_rows(claim_bursts(claims, output).finish()) == [
        (1, day(0), day(1), 2),
        (1, day(31), day(31), 2),
    ]
    landing.deliver(CLAIM, [claim(6, 1, 2), claim(7, 1, -29), claim(5, 2, 0)])
    assert collect_sorted_rows(claim_bursts(claims, output).finish()) == [
        (1, day(-29), day(31), 6)
    ]


def count_state_updates(job):
    """Return the number of state rows updated by applyInPandasWithState in the last micro-batch."""
    operators = job.query.lastProgress.stateOperators
    return next(
        op.numRowsUpdated
        for op in operators
        if op.operatorName == "applyInPandasWithState"
    )


def test_bursts_bucket_state_and_rewrite_only_affected_houses(landing, output):
    house_ids = [i * 10**14 + 1 for i in range(-5000, 5000)]
    claims = landing.deliver(
        CLAIM,
        [
            claim(house_id + offset, house_id, offset)
            for house_id in house_ids
            for offset in (0, 1, 50)
        ],
    )
    job = claim_bursts(claims, output)
    assert collect_sorted_rows(job.finish()) == [
        (house_id, day(0), day(1), 2) for house_id in house_ids
    ]
    assert count_state_updates(job) < len(house_ids) / 2
    landing.deliver(CLAIM, [claim(99, house_ids[0], 25)])
    unchanged_bursts = [(house_id, day(0), day(1), 2) for house_id in house_ids[1:]]
    assert collect_sorted_rows(claim_bursts(claims, output).finish()) == [
        (house_ids[0], day(0), day(50), 4),
        *unchanged_bursts,
    ]
    assert stored(output / "bursts", "changes_1", "house_id") == [(house_ids[0],)]


def test_alerts_bucket_state_but_count_claims_per_house(landing, output):
    claim_counts = {house_id: 1 + house_id % 7 for house_id in range(10_000)}
    claim_rows = [
        claim(10 * house_id + offset, house_id, offset)
        for house_id, count in claim_counts.items()
        for offset in range(count)
    ]
    job = claim_limit_alerts(landing.deliver(CLAIM, claim_rows[::-1]), output)
    assert collect_sorted_rows(job.finish()) == [
        (house_id, 10 * house_id + 5, day(5), count)
        for house_id, count in claim_counts.items()
        if count > 5
    ]
    assert count_state_updates(job) < len(claim_counts) / 2


def test_unmatched_payment_is_buffered_until_claim_arrives(spark, landing, output):
    claims = landing.deliver(CLAIM, [claim(1, 1, 0), claim(3, 1, 90)])
    payments = landing.deliver(
        PAYMENT, [payment(1, 2, 10, 30), payment(2, 2, 20, 31), payment(3, 1, 1, 5)]
    )
    claim_first_payment(claims, payments, output).finish()
    unmatched_payments = get_unmatched_payments(Folder(spark, output))
    assert collect_sorted_rows(unmatched_payments.read().select("payment_id")) == [
        (1,),
        (2,),
    ]
    landing.deliver(CLAIM, [claim(2, 1, 0), claim(1, 1, 0)])
    landing.deliver(
        PAYMENT,
        [
            payment(1, 2, 10, 30),
            payment(4, 1, 2, 0),
            payment(5, 1, -4, 1),
            payment(6, 1, 8, -1),
        ],
    )
    with stopped_before("matches/changes_1.parquet"):
        claim_first_payment(claims, payments, output).finish()
    assert collect_sorted_rows(
        claim_first_payment(claims, payments, output).finish()
    ) == [
        (1, 2, 3, day(0)),
        (2, 1, 10, day(30)),
        (3, 0, 0, None),
    ]
    assert unmatched_payments.read().isEmpty()


def test_batch_scans_each_table_once_and_rewrites_only_changed_claims(
    spark, landing, output
):
    claims = landing.deliver(CLAIM, [claim(1, 1, 0), claim(2, 1, 0)])
    payments = landing.deliver(PAYMENT, [payment(1, 3, 10, 1)])
    claim_first_payment(claims, payments, output).finish()
    landing.deliver(CLAIM, [claim(3, 1, 0)])
    landing.deliver(PAYMENT, [payment(2, 1, 5, 2), payment(3, 2, 7, 31)])
    with written_plans(spark) as plans:
        claim_first_payment(claims, payments, output).finish()
    assert [
        "".join(plans).count(f"/{table}/changes_0.parquet")
        for table in ("matches", "waiting")
    ] == [1, 1]
    assert stored(output / "matches", "changes_1", "claim_id", "timely_amount") == [
        (1, 5),
        (3, 10),
    ]


def test_timely_payouts_accumulate_with_nulls_duplicates_and_empty_batches(
    spark, landing, output
):
    max_amount = Decimal("999999999999999.9999")
    undated_claim = (2, 1, None, None, None)
    undated_payment = (7, 1, None, Decimal(1), None, None)
    batches = [
        (
            [claim(1, 1, 0), claim(None, 1, 0)] * 2,
            [payment(1, 1, max_amount, 9), payment(2, 2, 3, 0), payment(3, 9, 4, 0)],
        ),
        ([], []),
        (
            [undated_claim],
            [
                payment(1, 1, max_amount, 9),
                payment(4, 1, max_amount, 3),
                payment(5, 1, 1, 4),
                undated_payment,
            ],
        ),
        (
            [claim(None, 1, 0)],
            [payment(6, None, 5, 0), payment(8, 2, 6, 0), payment(9, 1, 1, 30)] * 2,
        ),
    ]
    for claim_rows, payment_rows in batches:
        result_df = claim_first_payment(
            landing.deliver(CLAIM, claim_rows),
            landing.deliver(PAYMENT, payment_rows),
            output,
        ).finish()
    assert collect_sorted_rows(result_df) == [
        (None, 0, 0, None),
        (1, 4, 2 * max_amount + 2, day(3)),
        (2, 0, 0, None),
    ]
    assert collect_sorted_rows(
        get_unmatched_payments(Folder(spark, output)).read()
    ) == [(9, 3, 4, day(0))]


def test_daily_totals_can_be_read_while_the_job_runs(landing, output):
    payments = landing.deliver(PAYMENT, [payment(1, 1, 10, 0), payment(2, 1, 7, 400)])
    job = daily_payouts(payments, output, every="1 second")
    try:
        job.query.processAllAvailable()
        landing.deliver(
            PAYMENT, [payment(1, 1, 10, 0), payment(3, 1, 5, 0, " PENDING")]
        )
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [
            (day(0).date(), None, 2, 10, 5),
            (day(400).date(), None, 1, 7, 0),
        ]
        assert (
            "rocksdbSstFileSize"
            in job.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        job.query.stop()


def test_stale_credit_score_does_not_overwrite_newer_score(
    spark, landing, output, tmp_path
):
    def make_credit_update(entry_id, customer_id, credit_score, credit_date):
        fields = {"credit_score": credit_score, "credit_date": credit_date}
        return make_feed_entry(
            entry_id,
            entry_id,
            "customer_info",
            "update",
            fields,
            customer_id=customer_id,
        )

    initial_date = date(2024, 6, 1)
    customers = [
        {"customer_id": customer_id, "credit_score": 600, "credit_date": initial_date}
        for customer_id in (1, 2)
    ]
    source = write_source_tables(tmp_path / "in", customer_info=customers)
    feed = landing.deliver(
        ENTRY_FEED,
        [
            make_credit_update(1, 1, "610", "2024-06-01"),
            make_credit_update(2, 1, "high", "2024-09-01"),
        ],
    )
    credit_upsert(feed, source, output).finish()
    landing.deliver(
        ENTRY_FEED,
        [
            make_credit_update(customer_id + 2, customer_id, "500", "2024-05-31")
            for customer_id in (1, 2, 3)
        ],
    )

    assert collect_sorted_rows(credit_upsert(feed, source, output).finish()) == [
        (1, 610, initial_date, 1),
        (2, 600, initial_date, None),
    ]
    skipped_df = get_skipped_updates(Folder(spark, output)).read()
    assert collect_sorted_rows(skipped_df.select("entry_id", "fault")) == [
        (2, "domain"),
        (5, "missing_row"),
    ]


def test_source_report_is_published_after_each_batch(spark, landing, output, tmp_path):
    source = write_source_tables(
        tmp_path / "in", code_list=[(1, "source", "Flyer"), (2, "source", "Flyer ")]
    )
    for source_by_customer, expected in (
        ({1: 1, 2: None}, ("Flyer", 1, 50.0)),
        ({3: 2, 4: 2, 5: 99}, ("Flyer", 3, 60.0)),
    ):
        new_customers = [
            {"customer_id": customer_id, "customer_source_id": source_id}
            for customer_id, source_id in source_by_customer.items()
        ]
        source_report(
            landing.deliver(CUSTOMER, new_customers), source, output
        ).query.awaitTermination()
        assert collect_sorted_rows(spark.table("live_customer_source_report")) == [
            expected
        ]
