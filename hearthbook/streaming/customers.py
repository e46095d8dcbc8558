"""Streaming jobs that update credit scores and the channel report as customer data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.constraints import FAULT, flag_violation
from hearthbook.operators.feed import (
    ENTRY_ORDER,
    filter_credit_score_updates,
    filter_entries,
    parse_entries,
)
from hearthbook.operators.joins import mark_matches
from hearthbook.plans.reports import channel_shares
from hearthbook.schema import CUSTOMER, ENTRY_FEED
from hearthbook.sources.book import SourceCatalog, Source, register_temp_view
from hearthbook.sources.storage import Folder, prepare_job_folder
from hearthbook.streaming.live_table import INITIAL_BATCH_ID, LiveTable
from hearthbook.streaming.runner import RunningJob, first_arrivals, start


def get_skipped_updates(folder: Folder) -> LiveTable:
    """Return the credit upsert's quarantine table in ``folder``, with rejected entries and their violations."""
    return LiveTable(folder, "quarantine", f"{ENTRY_FEED.ddl}, {FAULT} string")


def credit_upsert(
    feed: DataFrame,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> RunningJob:
    """Upsert the latest credit score for each existing customer from a streaming ``feed``.

    Scores are ordered by ``credit_date`` rather than arrival time, so a stale score never
    overwrites a newer one. ``entry_id`` is null until an update replaces the initial score.
    """
    spark = feed.sparkSession
    folder = prepare_job_folder(spark, output, "credit_upsert", source, live=True)
    updates = first_arrivals(filter_entries(feed, CUSTOMER, "update"), ["entry_id"])
    quarantine_table = get_skipped_updates(folder)
    scores_table = LiveTable(
        folder,
        "credit_scores",
        "customer_id bigint, credit_score int, credit_date date, entry_id bigint, entered_at timestamp_ntz",
        key=["customer_id"],
    )
    initial_scores = SourceCatalog(spark, source)[CUSTOMER.name].withColumns(
        dict.fromkeys(ENTRY_ORDER, F.lit(None))
    )
    scores_table.write(INITIAL_BATCH_ID, initial_scores)
    # Nulls sort first, so an update takes precedence over an initial score with the same credit date.
    recency_key = F.struct("credit_date", *ENTRY_ORDER, "credit_score")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_scores = scores_table.read(before=batch_id, among=batch_df)
        parsed_updates = parse_entries(batch_df, CUSTOMER)
        flagged_updates = flag_violation(
            mark_matches(parsed_updates, current_scores.select("customer_id"), "found"),
            ~F.col("found"),
            "missing_row",
        )
        quarantine_table.write(
            batch_id, flagged_updates.filter(F.col(FAULT).isNotNull())
        )
        latest_updates = (
            filter_credit_score_updates(parsed_updates)
            .groupBy("customer_id")
            .agg(F.max(recency_key).alias("offered"))
        )
        newer_scores = current_scores.join(latest_updates, "customer_id").filter(
            F.col("offered") > recency_key
        )
        scores_table.write(batch_id, newer_scores.select("customer_id", "offered.*"))

    return RunningJob(
        start(updates, folder, process_batch, every),
        lambda: scores_table.read().drop("entered_at"),
    )


def source_report(
    customers: DataFrame,
    source: Source,
    output: str | None = None,
    *,
    every: str | None = None,
) -> RunningJob:
    """Keep the report of customers per channel current, as the view ``live_customer_source_report``.

    The state is one count per listed channel and one for all other customers. As in the stored
    table, every customer is expected once.
    """
    spark = customers.sparkSession
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, "source_report", source, live=True)
    known_channels = catalog["customer_source"].select(
        F.col("customer_source_id").alias("listed_id")
    )
    channel_counts = (
        customers.join(
            known_channels, F.col("customer_source_id") == F.col("listed_id"), "left"
        )
        .groupBy(F.col("listed_id").alias("customer_source_id"))
        .agg(F.count("*").alias("customer_count"))
    )
    counts_table = LiveTable(
        folder, "channel_counts", channel_counts.schema, key=["customer_source_id"]
    )

    def refresh_report_view() -> DataFrame:
        return register_temp_view(
            channel_shares(counts_table.read(), catalog), "live_customer_source_report"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(batch_id, batch_df)
        refresh_report_view()

    return RunningJob(
        start(channel_counts, folder, process_batch, every, "update"),
        refresh_report_view,
    )
