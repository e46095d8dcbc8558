"""Test that replaying the feed is equivalent to running its statements sequentially."""

from datetime import datetime

from hearthbook.maintenance import ledger, replay
from hearthbook.maintenance.replay import FAULTS, TARGETS, entry_feed_replay
from hearthbook.schema import ENTRY_FEED, PAYMENT
from hearthbook.session import session_settings
from hearthbook.sources.book import SourceCatalog
from hearthbook.sources.storage import materialise
from tests.sequential_replay import SequentialReplay
from tests.support import (
    assert_same_rows,
    make_feed_entry,
    create_df,
    collect_sorted_rows,
    count_shuffled_rows,
    stored,
    write_source_tables,
)


def test_replay_log_and_tables_match_sequential_run(spark, awkward_book, tmp_path):
    expected = SequentialReplay(awkward_book)
    assert {fault for fault, _ in expected.log.values()} >= set(FAULTS) - {
        "unsupported",
        "repeated_key",
    }

    log_df = entry_feed_replay(spark, awkward_book, tmp_path).select(
        "entry_id", "fault", "outcome"
    )
    assert_same_rows(
        collect_sorted_rows(log_df),
        [(entry_id, *result) for entry_id, result in expected.log.items()],
    )
    for table in (*TARGETS["insert"], *TARGETS["upsert"]):
        assert_same_rows(
            stored(tmp_path, table.name),
            [tuple(row.values()) for row in expected.rows[table]],
        )


def test_each_statement_sees_effects_of_earlier_statements(spark, tmp_path):
    def make_community(crime_rate):
        return {"zipcode": "01", "crime_rate": crime_rate}

    scenario = [
        ("community_environment", "upsert", make_community("65"), {}, None),
        ("address", "insert", {"zipcode": "01"}, {}, "high_crime"),
        ("house_info", "insert", {}, {"address_id": 1}, "reference"),
        ("claim_history", "insert", {}, {"house_id": 2}, "reference"),
        ("payment", "insert", {}, {"claim_id": 6}, "reference"),
        ("community_environment", "upsert", make_community("64"), {}, None),
        ("address", "insert", {"zipcode": "01"}, {}, None),
        ("address", "update", {"city": "Oakton"}, {"address_id": 2}, None),
        ("claim_history", "insert", {}, {"house_id": 1}, None),
        ("case_portal", "insert", {}, {"house_id": 1}, "claim_history"),
        ("claim_history", "delete", {}, {"claim_id": 7}, None),
        ("case_portal", "insert", {}, {"house_id": 1, "customer_id": 1}, None),
        ("customer_info", "delete", {}, {"customer_id": 1}, "in_use"),
        ("case_portal", "delete", {}, {"case_id": 2}, None),
        ("customer_info", "delete", {}, {"customer_id": 1}, None),
        ("customer_info", "update", {}, {"customer_id": 1}, "missing_row"),
        ("code_list", "delete", {}, {}, "unsupported"),
    ]
    feed = [
        make_feed_entry(step, step, target, operation, fields, **ids)
        for step, (target, operation, fields, ids, _) in enumerate(scenario)
    ]
    duplicate_inserts = [
        make_feed_entry(
            step, 99, "security_system", "insert", {"system_type": "gate"}, house_id=1
        )
        for step in (98, 99)
    ]
    source = write_source_tables(
        tmp_path / "in",
        house_info=[{"house_id": 1}],
        customer_info=[{"customer_id": 1}],
        claim_history=[
            (claim_id, 1, None, None, datetime(2024, 1, 1)) for claim_id in range(1, 6)
        ],
        entry_feed=duplicate_inserts + feed[::-1],
    )
    log_df = entry_feed_replay(spark, source, tmp_path / "out")

    faults = [
        fault for _, fault in collect_sorted_rows(log_df.select("entry_id", "fault"))
    ]
    assert faults == [*(step[-1] for step in scenario), "repeated_key", "repeated_key"]
    assert stored(tmp_path / "out", "address", "address_id", "city", "zipcode") == [
        (2, "Oakton", "01")
    ]
    assert stored(tmp_path / "out", "customer_info") == []


def test_multi_table_batches_roll_back_atomically_and_later_passes_skip_other_entries(
    spark, tmp_path, monkeypatch
):
    # Each batch inserts a house and a security system for the previous batch's house, so the first rejection cascades.
    chained_entries = [make_feed_entry(0, 1, "payment", "insert", {"amount_paid": "0"})]
    for step in range(1, 6):
        chained_entries.append(make_feed_entry(10 * step, step, "house_info", "insert"))
        chained_entries.append(
            make_feed_entry(
                10 * step + 1,
                step,
                "security_system",
                "insert",
                {"system_type": "gate"},
                house_id=step,
            )
        )
    chained_entries.append(
        make_feed_entry(
            52,
            5,
            "community_environment",
            "upsert",
            {"zipcode": "01", "crime_rate": "90"},
        )
    )
    valid_after_rollback = make_feed_entry(
        60, 6, "address", "insert", {"zipcode": "01"}
    )
    orphaning_batch = [
        make_feed_entry(70, 7, "claim_history", "insert", customer_id=1),
        make_feed_entry(71, 7, "customer_info", "delete", customer_id=1),
    ]
    independent_entries = [
        make_feed_entry(step, step, "case_portal", "insert", house_id=1)
        for step in range(100, 3100)
    ]
    source = write_source_tables(
        tmp_path,
        community_environment=[("01", 10)],
        house_info=[{"house_id": 1}],
        customer_info=[{"customer_id": 1}],
        entry_feed=[
            *chained_entries,
            valid_after_rollback,
            *orphaning_batch,
            *independent_entries,
        ],
    )
    materialised_dfs = []
    monkeypatch.setattr(
        replay,
        "materialise",
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    outcomes = dict(
        entry_feed_replay(spark, source).select("entry_id", "outcome").collect()
    )

    expected = dict.fromkeys([0, 21, 31, 41, 51, 71], "refused") | dict.fromkeys(
        [60, *range(100, 3100)], "applied"
    )
    assert outcomes == expected | dict.fromkeys(
        [10, 11, 20, 30, 40, 50, 52, 70], "rolled_back"
    )
    rows_per_pass = [df.count() for df in materialised_dfs if "revised" in df.columns]
    assert (
        len(rows_per_pass) >= 5
        and rows_per_pass[0] == len(outcomes)
        and max(rows_per_pass[2:]) < len(chained_entries)
    )


def test_opening_balances_shuffle_only_requested_rows(spark, empty_book):
    catalog = SourceCatalog(
        spark, [{"payment": spark.range(50_000).toDF("payment_id")}, empty_book]
    )
    requested_df = spark.range(0, 60_000, 20).selectExpr(
        "concat('rows/payment/', id) tally"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        balances_df = ledger.opening_balances(catalog, requested_df)
        assert count_shuffled_rows(balances_df) < 10_000
    assert_same_rows(
        collect_sorted_rows(balances_df),
        [(f"rows/payment/{payment_id}", 1) for payment_id in range(0, 50_000, 20)],
    )


def test_build_final_table_shuffles_full_rows_only_for_duplicates_and_updates(spark):
    payments_df = spark.range(20_000).union(spark.range(10)).toDF("payment_id")
    update = make_feed_entry(
        1, 1, "payment", "update", {"amount_paid": "5"}, payment_id=7
    )
    applied_df = create_df(spark, [update], **ENTRY_FEED.columns).selectExpr(
        "*", "batch_id turn"
    )
    final_df = replay._build_final_table(
        PAYMENT, applied_df, SourceCatalog(spark, {"payment": payments_df})
    )
    assert count_shuffled_rows(final_df) < 100
    amounts = [(row.payment_id, row.amount_paid) for row in final_df.collect()]
    assert sorted(amounts) == [
        (payment_id, 5 if payment_id == 7 else None) for payment_id in range(20_000)
    ]
