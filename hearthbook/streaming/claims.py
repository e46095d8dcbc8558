"""Streaming jobs that monitor claims and payments. Results are independent of arrival order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import MICROS_PER_DAY, from_micros, to_micros
from hearthbook.functions.money import (
    MONEY_TOTAL,
    coalesce_zero,
    status_class,
    total,
    total_with_status,
)
from hearthbook.operators.joins import lookup, union_by_name
from hearthbook.rules import MAX_CLAIM_COUNT, has_too_many_claims
from hearthbook.schema import MONEY
from hearthbook.sources.storage import Folder, prepare_job_folder, materialise
from hearthbook.streaming.live_table import LiveTable
from hearthbook.streaming.runner import RunningJob, first_arrivals, start
from hearthbook.streaming.summaries import compute_running_summaries


def _deduplicate_house_claims(claims: DataFrame) -> DataFrame:
    house_claims = claims.filter(F.col("house_id").isNotNull())
    claim_events = house_claims.select(
        "house_id", to_micros("recorded_at").alias("booked"), "claim_id"
    )
    return first_arrivals(claim_events, ["claim_id"]).withColumn(
        "claim_count", F.lit(1).cast("bigint")
    )


def claim_limit_alerts(
    claims: DataFrame, output: str | None = None, *, every: str | None = None
) -> RunningJob:
    """Maintain one alert per house over the claim limit, identifying the claim that exceeded it.

    The state for each house is only its claim count and its six earliest claims, which is enough
    to correct the alert when an earlier claim arrives late.
    """
    folder = prepare_job_folder(claims.sparkSession, output, "claim_limit_alerts")
    alerts_table = LiveTable(
        folder,
        "alerts",
        "house_id bigint, sixth_claim_id bigint, barred_at timestamp_ntz, claim_count bigint",
        key=["house_id"],
    )

    def keep_earliest_claims(rows: np.ndarray) -> np.ndarray:
        """Keep each house's earliest claims, storing its total claim count in its first row."""
        rows = rows[np.lexsort(rows.T[::-1])]
        _, group_starts, group_ids = np.unique(
            rows[:, 0], return_index=True, return_inverse=True
        )
        counts = np.add.reduceat(rows[:, -1], group_starts)
        rows[:, -1] = 0
        rows[group_starts, -1] = counts
        return rows[np.arange(len(rows)) - group_starts[group_ids] <= MAX_CLAIM_COUNT]

    first_excess_claim = F.get("summary", MAX_CLAIM_COUNT)
    house_summaries = compute_running_summaries(
        _deduplicate_house_claims(claims), keep_earliest_claims
    ).select(
        "house_id",
        first_excess_claim["claim_id"].alias("sixth_claim_id"),
        from_micros(first_excess_claim["booked"]).alias("barred_at"),
        F.get("summary", 0)["claim_count"].alias("claim_count"),
    )
    query = start(
        house_summaries.filter(has_too_many_claims()),
        folder,
        lambda batch_df, batch_id: alerts_table.write(batch_id, batch_df),
        every,
    )
    return RunningJob(query, alerts_table.read)


def claim_bursts(
    claims: DataFrame,
    output: str | None = None,
    *,
    gap_days: int = 30,
    every: str | None = None,
) -> RunningJob:
    """Sessionise each house's claims into bursts of two or more, with gaps shorter than ``gap_days``.

    Each burst is stored as its start time, end time and claim count, so state is bounded by one burst
    per house every ``gap_days``. A house's row is upserted when a claim changes its bursts.
    """
    folder = prepare_job_folder(claims.sparkSession, output, "claim_bursts", gap_days)
    gap_micros = gap_days * MICROS_PER_DAY

    def merge_bursts(rows: np.ndarray) -> np.ndarray:
        house_ids, starts, ends, counts = rows[np.lexsort(rows.T[::-1])].T
        # With starts and ends sorted independently, a burst begins where a start is at least the gap after the previous end.
        ends = ends[np.lexsort((ends, house_ids))]
        burst_offsets = np.flatnonzero(
            np.append(
                True,
                (house_ids[1:] != house_ids[:-1])
                | (starts[1:] - ends[:-1] >= gap_micros),
            )
        )
        aggregates = np.maximum.reduceat(ends, burst_offsets), np.add.reduceat(
            counts, burst_offsets
        )
        return np.column_stack(
            [house_ids[burst_offsets], starts[burst_offsets], *aggregates]
        )

    intervals = _deduplicate_house_claims(claims).selectExpr(
        "house_id", "booked first_at", "booked last_at", "claim_count"
    )
    house_summaries = compute_running_summaries(intervals, merge_bursts)
    bursts_table = LiveTable(folder, "bursts", house_summaries.schema, key=["house_id"])

    def read_bursts() -> DataFrame:
        timestamp_columns = {
            name: from_micros(F.col(name)) for name in ("first_at", "last_at")
        }
        return (
            bursts_table.read()
            .select("house_id", F.inline("summary"))
            .filter("claim_count > 1")
            .withColumns(timestamp_columns)
        )

    houses_with_bursts = house_summaries.filter(F.array_max("summary.claim_count") > 1)
    return RunningJob(
        start(
            houses_with_bursts,
            folder,
            lambda batch_df, batch_id: bursts_table.write(batch_id, batch_df),
            every,
        ),
        read_bursts,
    )


def get_unmatched_payments(folder: Folder) -> LiveTable:
    """Return the table in ``folder`` that buffers payouts whose claim hasn't arrived yet."""
    schema = f"claim_id bigint, payment_id bigint, amount_paid {MONEY}, recorded_at timestamp_ntz"
    return LiveTable(folder, "waiting", schema, key=["claim_id", "payment_id"])


def claim_first_payment(
    claims: DataFrame,
    payments: DataFrame,
    output: str | None = None,
    *,
    within_days: int = 30,
    every: str | None = None,
) -> RunningJob:
    """Maintain per-claim aggregates of the payouts recorded within ``within_days`` after the claim.

    Spark's built-in stream-stream join would skew all payments for a mass loss into one partition,
    and needs a watermark to emit claims with no payments. Instead, each payment is added to its
    claim's totals on arrival, or buffered in the ``waiting`` table until the claim arrives.
    """
    folder = prepare_job_folder(
        claims.sparkSession, output, "claim_first_payment", within_days
    )
    payouts = payments.filter(
        (F.col("amount_paid") > 0) & F.col("claim_id").isNotNull()
    )
    payouts = payouts.select("claim_id", "payment_id", "amount_paid", "recorded_at")
    filed_claims = claims.select("claim_id", F.col("recorded_at").alias("filed_at"))
    events = first_arrivals(
        union_by_name([filed_claims, payouts]), ["claim_id", "payment_id"]
    )
    unmatched_table = get_unmatched_payments(folder)
    matches_table = LiveTable(
        folder,
        "matches",
        f"claim_id bigint, timely_count bigint, timely_amount {MONEY_TOTAL}, "
        "first_payment_at timestamp_ntz, filed_at timestamp_ntz",
        key=["claim_id"],
    )
    deadline = F.col("filed_at") + F.make_dt_interval(F.lit(within_days))
    is_claim = F.col("payment_id").isNull()
    is_timely = F.col("recorded_at").between(F.col("filed_at"), deadline)
    is_unmatched = F.col("has_claim").isNull()
    was_buffered = F.col("waited")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The lookups scan their keys several times, so pass them one row per claim instead of the whole micro-batch.
        claim_keys = batch_df.groupBy("claim_id").agg(
            F.max("filed_at").alias("filed_at"), F.bool_or(is_claim).alias("new")
        )
        # Write new claims ahead of the rest so that filtering for either group can skip the other's Parquet pages.
        claim_keys = materialise(
            union_by_name([claim_keys.filter("new"), claim_keys.filter("NOT new")])
        )
        new_claims = claim_keys.filter("new").select(*filed_claims.columns)
        affected_claims = union_by_name(
            [
                matches_table.read(before=batch_id, among=claim_keys.filter("NOT new")),
                new_claims,
            ]
        )
        buffered_payouts = unmatched_table.read(
            before=batch_id, among=new_claims
        ).withColumn("waited", F.lit(True))
        joined_payouts = materialise(
            union_by_name(
                [batch_df.filter(~is_claim).select(*payouts.columns), buffered_payouts]
            )
            .transform(
                lookup, affected_claims.withColumn("has_claim", F.lit(True)), "claim_id"
            )
            .filter(is_unmatched | was_buffered | is_timely)
        )
        unmatched_table.write(
            batch_id,
            joined_payouts.filter(is_unmatched | was_buffered),
            live=is_unmatched,
        )
        # Each payout row carries its claim's previous totals, which are null for a new claim.
        totals = (
            union_by_name([new_claims, joined_payouts.filter(is_timely)])
            .groupBy(*filed_claims.columns)
            .agg(
                (coalesce_zero(F.max("timely_count")) + F.count("payment_id")).alias(
                    "timely_count"
                ),
                (
                    coalesce_zero(F.max("timely_amount"), MONEY_TOTAL)
                    + total("amount_paid")
                ).alias("timely_amount"),
                F.min(F.least("first_payment_at", "recorded_at")).alias(
                    "first_payment_at"
                ),
            )
        )
        matches_table.write(batch_id, totals)

    return RunningJob(
        start(events, folder, process_batch, every),
        lambda: matches_table.read().drop("filed_at"),
    )


def daily_payouts(
    payments: DataFrame, output: str | None = None, *, every: str | None = None
) -> RunningJob:
    """Maintain the payment count and the completed and pending totals per day and coverage."""
    folder = prepare_job_folder(payments.sparkSession, output, "daily_payouts")
    pay_date = F.col("recorded_at").cast("date").alias("pay_date")
    daily_totals = (
        payments.select(
            "payment_id", pay_date, "coverage_id", "amount_paid", status_class()
        )
        .transform(first_arrivals, ["payment_id"])
        .groupBy("pay_date", "coverage_id")
        .agg(
            F.count("*").alias("payment_count"),
            total_with_status("completed").alias("completed_amount"),
            total_with_status("pending").alias("pending_amount"),
        )
    )
    totals_table = LiveTable(
        folder, "daily_payouts", daily_totals.schema, key=["pay_date", "coverage_id"]
    )
    query = start(
        daily_totals,
        folder,
        lambda batch_df, batch_id: totals_table.write(batch_id, batch_df),
        every,
        "update",
    )
    return RunningJob(query, totals_table.read)
