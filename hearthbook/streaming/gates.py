"""Streaming jobs that validate statements from the entry feed against the business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import to_micros
from hearthbook.functions.money import MONEY_TOTAL, coalesce_zero, total
from hearthbook.maintenance.inserts import validate_new_rows
from hearthbook.operators.constraints import FAULT
from hearthbook.operators.feed import filter_entries, parse_entries
from hearthbook.operators.joins import (
    build_key_range_filter,
    lookup,
    mark_matches,
    prefilter_by_keys,
    union_by_name,
)
from hearthbook.operators.ordered import running_total
from hearthbook.plans.measures import claim_counts
from hearthbook.rules import MAX_CLAIM_COUNT
from hearthbook.schema import CASE, CLAIM, MONEY, PAYMENT
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import Folder, prepare_job_folder, materialise
from hearthbook.streaming.live_table import INITIAL_BATCH_ID, LiveTable
from hearthbook.streaming.runner import RunningJob, first_arrivals, start

_PAYMENT_ENTRY_SCHEMA = (
    "batch_id bigint, entry_id bigint, entered_at timestamp_ntz, claim_id bigint, coverage_id bigint, "
    f"amount_paid {MONEY}, payment_status string, field_names array<string>, field_values array<string>"
)


def get_accepted_payments(folder: Folder) -> LiveTable:
    """Return the table of accepted entries that ``payment_gate`` writes under ``folder``."""
    return LiveTable(
        folder,
        "payments",
        _PAYMENT_ENTRY_SCHEMA,
        key=["entry_id"],
        looked_up_by="batch_id",
    )


def get_rejected_payments(folder: Folder) -> LiveTable:
    """Return the table of rejected entries, each with a ``reason``, that ``payment_gate`` writes under ``folder``."""
    return LiveTable(folder, "rejects", f"{_PAYMENT_ENTRY_SCHEMA}, reason string")


def payment_gate(
    feed: DataFrame,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> RunningJob:
    """Validate the payment statements in a streaming ``feed`` and route them to the payments or rejects table.

    Statements are atomic: if an invalid entry arrives after other entries of its statement were
    accepted, those are also moved to the rejects table, with the reason 'rolled_back'. The result
    has one row per statement.
    """
    spark = feed.sparkSession
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, "payment_gate", source, live=True)
    entries_df = first_arrivals(filter_entries(feed, PAYMENT, "insert"), ["entry_id"])
    payments_table = get_accepted_payments(folder)
    rejects_table = get_rejected_payments(folder)
    statements_table = LiveTable(
        folder,
        "statements",
        f"batch_id bigint, entry_count bigint, bad_count bigint, amount_paid {MONEY_TOTAL}",
        key=["batch_id"],
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        claims_df = prefilter_by_keys(
            catalog[CLAIM.name].filter(build_key_range_filter(batch_df, "claim_id")),
            batch_df.select("claim_id"),
        )
        parent_catalog = SourceCatalog(spark, [{CLAIM.name: claims_df}, source])
        validated_df = materialise(
            validate_new_rows(parse_entries(batch_df, PAYMENT), PAYMENT, parent_catalog)
        )
        entry_counts_df = validated_df.withColumns(
            {"entry_count": F.lit(1), "bad_count": F.col(FAULT).isNotNull().cast("int")}
        )
        previous_totals_df = materialise(
            statements_table.read(before=micro_batch_id, among=batch_df)
        )
        totals_df = (
            union_by_name([previous_totals_df, entry_counts_df])
            .groupBy("batch_id")
            .agg(
                F.sum("entry_count").alias("entry_count"),
                F.sum("bad_count").alias("bad_count"),
                total("amount_paid").alias("amount_paid"),
            )
        )
        rejected_ids_df = (
            statements_table.write(micro_batch_id, totals_df)
            .filter(F.col("bad_count") > 0)
            .select("batch_id")
        )
        flagged_df = mark_matches(validated_df, rejected_ids_df, "refused")
        newly_rejected_df = previous_totals_df.filter(F.col("bad_count") == 0).join(
            rejected_ids_df, "batch_id"
        )
        rolled_back_df = payments_table.read(
            before=micro_batch_id, among=newly_rejected_df
        )
        payments_table.write(
            micro_batch_id,
            flagged_df.filter(~F.col("refused")),
            replacing=rolled_back_df,
        )
        rejected_df = union_by_name([flagged_df.filter("refused"), rolled_back_df])
        rejects_table.write(
            micro_batch_id,
            rejected_df.withColumn("reason", F.coalesce(FAULT, F.lit("rolled_back"))),
        )

    def read_result() -> DataFrame:
        is_accepted = F.col("bad_count") == 0
        booked_amount = coalesce_zero(
            F.when(is_accepted, F.col("amount_paid")), MONEY_TOTAL
        )
        return statements_table.read().select(
            "batch_id",
            "entry_count",
            "bad_count",
            is_accepted.alias("accepted"),
            booked_amount.alias("booked_amount"),
        )

    return RunningJob(start(entries_df, folder, process_batch, every), read_result)


def enrolment_gate(
    feed: DataFrame,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> RunningJob:
    """Validate the case applications in a streaming ``feed`` against the claim limit.

    A house's claim count covers the claims stored when the job first starts, plus those the feed
    reports before the application. A late-arriving claim updates the decisions on later applications.
    The count as of each application is derived by subtracting later claims from persisted per-house
    totals, so a micro-batch scans the event history only as far back as its own earliest event.
    """
    spark = feed.sparkSession
    folder = prepare_job_folder(spark, output, "enrolment_gate", source, live=True)
    is_claim = (F.col("target_table") == CLAIM.name).cast("int")
    events_df = (
        feed.filter(
            (F.col("change_kind") == "insert")
            & F.col("target_table").isin(CASE.name, CLAIM.name)
        )
        .select(
            to_micros("entered_at").alias("entered"),
            "entry_id",
            "house_id",
            is_claim.alias("claims"),
        )
        .transform(first_arrivals, ["entry_id"])
    )
    events_table = LiveTable(folder, "events", events_df.schema, looked_up_by="entered")
    houses_table = LiveTable(
        folder,
        "houses",
        "house_id bigint, stored bigint, reported bigint",
        key=["house_id"],
    )
    initial_counts_df = claim_counts(SourceCatalog(spark, source)).selectExpr(
        "house_id", "claim_count stored", "0 reported"
    )
    houses_table.write(INITIAL_BATCH_ID, initial_counts_df)
    decisions_table = LiveTable(
        folder,
        "verdicts",
        "entry_id bigint, house_id bigint, stored_claims bigint, reported_claims bigint, admitted boolean",
        key=["entry_id"],
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        events_table.write(micro_batch_id, batch_df)
        house_events_df = batch_df.dropna(subset="house_id")
        previous_totals_df = houses_table.read(
            before=micro_batch_id, among=house_events_df
        )
        counts_df = union_by_name(
            [
                previous_totals_df,
                house_events_df.withColumnRenamed("claims", "reported"),
            ]
        )
        sum_exprs = (
            F.sum(col_name).alias(col_name) for col_name in ("stored", "reported")
        )
        totals_df = houses_table.write(
            micro_batch_id, counts_df.groupBy("house_id").agg(*sum_exprs)
        )

        affected_houses_df = house_events_df.groupBy("house_id").agg(
            F.min("entered").alias("changed_from")
        )
        min_event_time = house_events_df.agg(F.min("entered")).first()[0]
        descending_sort_cols = {
            "ago": -F.col("entered"),
            "falling_id": F.bitwise_not("entry_id"),
        }
        recomputed_df = (
            lookup(
                events_table.read(before=micro_batch_id + 1).filter(
                    F.col("entered") >= min_event_time
                ),
                affected_houses_df,
                "house_id",
                "inner",
            )
            .filter(F.col("entered") >= F.col("changed_from"))
            .withColumns(descending_sort_cols)
            .transform(
                running_total,
                ["house_id"],
                list(descending_sort_cols),
                F.col("claims"),
                "later",
            )
            .transform(lookup, totals_df, "house_id")
        )
        applications_df = (
            union_by_name([recomputed_df, batch_df.filter(F.col("house_id").isNull())])
            .filter(F.col("claims") == 0)
            .withColumns(
                {
                    "stored_claims": coalesce_zero("stored"),
                    "reported_claims": coalesce_zero(F.expr("reported - later")),
                }
            )
            .withColumn(
                "admitted",
                F.col("stored_claims") + F.col("reported_claims") <= MAX_CLAIM_COUNT,
            )
        )
        decisions_table.write(micro_batch_id, applications_df)

    return RunningJob(
        start(events_df, folder, process_batch, every), decisions_table.read
    )
