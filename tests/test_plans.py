"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from hearthbook.maintenance.load import validate_extract, database_build
from hearthbook.operators import constraints
from hearthbook.operators.joins import build_key_range_filter, lookup
from hearthbook.operators.similarity import find_near_duplicates
from hearthbook.plans.claims import largest_claims_by_state, limit_erosion
from hearthbook.plans.computed import house_claim_count, register_lookups
from hearthbook.plans.policies import policyholder_profile
from hearthbook.plans.policies_sql import POLICYHOLDER_PROFILE
from hearthbook.plans.reports import customer_source_report
from hearthbook.plans.summaries import paid_by_coverage
from hearthbook.schema import CASE_COVERAGE, CLAIM, EXTRACT_TABLES, PAYMENT
from hearthbook.session import session_settings
from hearthbook.sources.book import SourceCatalog, create_empty_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    count_shuffled_rows,
)

# These settings make Spark plan 100,000 rows as it would a very large table.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def hot_claims(spark):
    house_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    return spark.range(120_000, numPartitions=8).select(
        F.xxhash64("id").alias("claim_id"), house_id.alias("house_id")
    )


def test_lookup_uses_skew_join_where_plain_join_does_not(spark, plan_of, hot_claims):
    counts_df = hot_claims.groupBy("house_id").count()
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        joined_dfs = hot_claims.join(counts_df, "house_id", "left"), lookup(
            hot_claims, counts_df, "house_id"
        )
        plain_join_df, lookup_df = (
            df.agg(F.max("claim_id"), F.sum("count")) for df in joined_dfs
        )
        assert plain_join_df.collect() == lookup_df.collect()
    assert "skew=true" not in plan_of(plain_join_df)
    assert "skew=true" in plan_of(lookup_df)


def test_sql_lookup_is_planned_as_skew_join(spark, plan_of, hot_claims):
    tables = {table.name: create_empty_df(spark, table) for table in EXTRACT_TABLES}
    register_lookups(SourceCatalog(spark, {**tables, "claim_history": hot_claims}))
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        counts_df = spark.sql(
            "SELECT claim_id, claim_count(house_id) AS claims FROM {rows}",
            rows=hot_claims,
        )
        max_df = counts_df.agg(F.max("claims"), F.max("claim_id"))
        assert max_df.collect()[0][0] == 40_001
    assert "skew=true" in plan_of(max_df)


def test_scans_prune_unused_columns(spark, plan_of, small_book):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>", plan_of(house_claim_count(spark, small_book))
        )
    )
    assert schemas == {"house_id:bigint", "claim_id:bigint,house_id:bigint"}


def test_customer_source_report_reuses_exchange(spark, plan_of, small_book):
    report_df = customer_source_report(spark, small_book)
    report_df.collect()
    assert "ReusedExchange" in plan_of(report_df)


def test_top_n_limits_are_applied_before_shuffle(spark, plan_of, small_book):
    assert "TakeOrderedAndProject(limit=1000" in plan_of(
        customer_source_report(spark, small_book)
    )
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(largest_claims_by_state(spark, small_book)),
    )


def test_limit_erosion_slices_skewed_claim_and_shuffles_other_payments_once(
    spark, plan_of, awkward_book
):
    plan = plan_of(limit_erosion(spark, awkward_book))
    windows = re.findall(r"Window \[sum\(running_paid.*", plan)
    assert windows and all("_slice" in window for window in windows)
    window_subplan = plan.partition("Window [sum(amount_paid")[2].partition("FileScan")[
        0
    ]
    assert window_subplan.count("Exchange") == 1 and re.search(
        r"NOT \(claim_id#\d+L = 1\)", window_subplan
    )


def test_validate_extract_shuffles_full_payment_rows_once_to_deduplicate(
    spark, plan_of, small_book
):
    catalog = SourceCatalog(spark, small_book)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        validated_df = validate_extract(catalog["payment"], PAYMENT, catalog)
        validated_df.collect()
    plan = plan_of(validated_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(payment_id#\d+L, claim_id", plan))
        == 1
    )


def test_pairs_of_identical_texts_are_spread_across_partitions(spark):
    duplicates_df = spark.range(3000).withColumns(
        {"block": F.lit(1), "text": F.lit("7 elm row")}
    )
    with session_settings(
        spark,
        {
            **LARGE_SCALE_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        },
    ):
        pairs_df = find_near_duplicates(duplicates_df, "id", ["block"], "text")
        partition_sizes = [
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_key_range_filter_has_tight_bounds_and_is_pushed_down(
    spark, plan_of, small_book
):
    keys_df = (
        spark.range(100, 110).union(spark.range(-(2**63), 1 - 2**63)).toDF("claim_id")
    )
    assert (
        spark.range(-5, 500)
        .toDF("claim_id")
        .filter(build_key_range_filter(keys_df, "claim_id"))
        .count()
        == 10
    )
    claims_df = SourceCatalog(spark, small_book)["claim_history"].filter(
        build_key_range_filter(keys_df, "claim_id")
    )
    assert (
        "And(GreaterThanOrEqual(claim_id,100),LessThanOrEqual(claim_id,109))"
        in plan_of(claims_df)
    )


def test_reading_built_database_skips_deduplication(
    spark, plan_of, awkward_book, tmp_path
):
    database_build(spark, awkward_book, tmp_path)
    assert plan_of(paid_by_coverage(spark, awkward_book)).count("Exchange") == 2
    assert plan_of(paid_by_coverage(spark, tmp_path)).count("Exchange") == 1
    assert_matches_sql(
        policyholder_profile(spark, tmp_path), POLICYHOLDER_PROFILE, tmp_path
    )


def test_foreign_key_check_avoids_shuffle_when_parent_exceeds_broadcast_threshold(
    spark,
):
    catalog = SourceCatalog(
        spark, {"claim_history": spark.range(50_000).toDF("claim_id")}
    )
    payments_df = spark.range(30_000).selectExpr(
        "id payment_id", "nullif(2 * id, 0) claim_id"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        validated_df = constraints.check_foreign_keys(
            payments_df, PAYMENT, catalog, [CLAIM]
        )
        assert count_shuffled_rows(validated_df) == 0
    assert sorted(
        row.payment_id for row in validated_df.collect() if row.fault
    ) == list(range(25_000, 30_000))


def test_validate_extract_shuffles_full_rows_only_for_duplicate_keys(spark, empty_book):
    extra_rows = [
        (1, "Completed"),
        (2, "Pending"),
        (None, "Pending"),
        (None, "Pending"),
    ]
    payments_df = spark.range(20_000).selectExpr(
        "id payment_id", "'Completed' payment_status"
    )
    payments_df = payments_df.union(
        create_df(spark, extra_rows, payment_id="bigint", payment_status="string")
    )
    catalog = SourceCatalog(spark, [{"payment": payments_df}, empty_book])
    validated_df = validate_extract(catalog["payment"], PAYMENT, catalog).select(
        "payment_id", "copies", "fault"
    )
    assert count_shuffled_rows(validated_df) < 100
    expected_duplicates = [
        (None, 2, "null_key"),
        (1, 2, None),
        (2, 1, "repeated_key"),
        (2, 1, "repeated_key"),
    ]
    assert_same_rows(
        collect_sorted_rows(validated_df),
        [
            *expected_duplicates,
            *((payment_id, 1, None) for payment_id in (0, *range(3, 20_000))),
        ],
    )


def test_key_checks_scale_partition_count_with_key_count(spark, plan_of, monkeypatch):
    num_partitions = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 100)
    existing_df = (
        spark.range(100 * (num_partitions - 1))
        .union(spark.range(1))
        .selectExpr("id case_id", "id % 3 coverage_id")
    )
    incoming_df = create_df(
        spark,
        [(4, 1), (4, 1), (4, 2), (4, None)],
        case_id="bigint",
        coverage_id="bigint",
    )
    duplicates_df = constraints.find_duplicate_keys(existing_df, CASE_COVERAGE)
    validated_df = constraints.check_key_not_exists(
        incoming_df, CASE_COVERAGE, SourceCatalog(spark, {"case_coverage": existing_df})
    )
    assert collect_sorted_rows(duplicates_df) == [(0, 0, 2)]
    assert collect_sorted_rows(validated_df) == [
        (4, None, None),
        (4, 1, "stored_key"),
        (4, 1, "stored_key"),
        (4, 2, None),
    ]
    assert all(
        f", {num_partitions}), REPARTITION_BY_NUM" in plan_of(df)
        for df in (duplicates_df, validated_df)
    )
