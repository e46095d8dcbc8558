"""Month-end pipeline: build the database, insert new payments and generate customer statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import MONEY_TOTAL, coalesce_zero
from hearthbook.maintenance.inserts import payment_insert
from hearthbook.maintenance.load import database_build
from hearthbook.operators.joins import union_by_name
from hearthbook.plans.computed import (
    DirectorySource,
    resolve_email_directory,
    with_email,
)
from hearthbook.schema import ACCEPTED_ENTRIES, PAYMENT
from hearthbook.sources.book import SourceCatalog, Source, create_empty_df
from hearthbook.sources.storage import prepare_job_folder

_METRIC_TYPES = {
    "payment_count": "bigint",
    "total_paid": MONEY_TOTAL,
    "new_payment_count": "bigint",
    "new_paid": MONEY_TOTAL,
}


def payout_statements(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    directory: DirectorySource = None,
) -> DataFrame:
    """Build the database, insert the feed's payments and generate a statement for each customer.

    The three jobs write to ``database``, ``booking`` and ``report`` in the output folder, and each
    reads the upstream jobs' output. The feed and the e-mail directory come from ``source``.
    """
    folder = prepare_job_folder(spark, output, "payout_statements", source)
    database_path, booking_path, report_path = (
        f"{folder.path}/{step}" for step in ("database", "booking", "report")
    )
    database_build(spark, source, database_path, directory=directory)
    payment_insert(spark, [database_path, source], booking_path)
    return customer_statements(spark, [booking_path, database_path], report_path)


def customer_statements(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    directory: DirectorySource = None,
) -> DataFrame:
    """Write the table ``statements``: each customer's e-mail address, claim count and payment totals.

    If the source begins with the output of ``payment_insert``, the payments that it inserted are also
    reported separately, as ``new_payment_count`` and ``new_paid``.
    """
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(
        spark,
        output,
        "customer_statements",
        source,
        directory and resolve_email_directory(catalog, directory),
    )
    accepted_entries = (
        catalog[ACCEPTED_ENTRIES.name]
        if ACCEPTED_ENTRIES.name in catalog
        else create_empty_df(spark, ACCEPTED_ENTRIES)
    )
    payment_dfs = [
        catalog.payments("claim_id", "amount_paid").selectExpr(
            "claim_id", "1 payment_count", "amount_paid total_paid"
        ),
        accepted_entries.filter(F.col("target_table") == PAYMENT.name).selectExpr(
            "claim_id", "1 new_payment_count", "amount_paid new_paid"
        ),
    ]
    sum_exprs = [F.sum(metric).alias(metric) for metric in _METRIC_TYPES]
    customer_totals = (
        catalog.claims("customer_id")
        .join(
            union_by_name(payment_dfs).groupBy("claim_id").agg(*sum_exprs),
            "claim_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("claim_count"), *sum_exprs)
    )
    metric_cols = (
        coalesce_zero(metric, dtype).alias(metric)
        for metric, dtype in {"claim_count": "bigint", **_METRIC_TYPES}.items()
    )
    customers = with_email(
        catalog["customer_info"], resolve_email_directory(catalog, directory)
    )
    statements = customers.join(customer_totals, "customer_id", "left").select(
        "customer_id", "email_address", *metric_cols
    )
    return folder.write("statements", statements)
