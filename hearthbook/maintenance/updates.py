"""Validated updates and upserts.

Each job writes the merged table to its output folder as a new version and leaves the input
unchanged. Rejected entries are written to ``unapplied_entries`` with their raw values and a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import days_inclusive, has_valid_term
from hearthbook.functions.fields import entry_field_names
from hearthbook.functions.money import equal_share, coalesce_zero
from hearthbook.operators.constraints import (
    FAULT,
    mark_accepted_batches,
    check_business_rule,
    check_foreign_keys,
    check_not_null,
    stored_keys,
)
from hearthbook.operators.feed import ENTRY_ORDER, filter_entries, parse_entries
from hearthbook.operators.joins import mark_matches, union_by_name
from hearthbook.plans.rating import (
    BASE_RATE,
    DEFAULT_WEIGHTS,
    RiskWeights,
    priced_houses,
)
from hearthbook.rules import is_high_crime
from hearthbook.schema import (
    ADDRESS,
    CASE,
    CASE_PREMIUM,
    COMMUNITY,
    CUSTOMER,
    ENTRY_FEED,
    FOLLOWUP_FEED,
    HOUSE,
    PAYMENT,
    Table,
)
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise


def merge_fields(
    target_df: DataFrame,
    updates_df: DataFrame,
    table: Table,
    order_by: Sequence[str] = ENTRY_ORDER,
) -> DataFrame:
    """Apply parsed partial updates, taking each field from the latest update that sets it.

    An explicit null overwrites the existing value. ``updates_applied`` counts the updates per row.
    Updates are aggregated to one row per ID, so a row may be updated any number of times.
    """
    latest_values = (
        F.max(
            F.when(
                F.array_contains(entry_field_names(table), field),
                F.struct(*order_by, field),
            )
        ).alias(f"_{field}")
        for field in table.fields
    )
    changes_df = updates_df.groupBy(table.id_column).agg(
        F.count("*").alias("updates_applied"), *latest_values
    )
    merged_columns = {
        field: F.when(F.col(f"_{field}").isNull(), F.col(field)).otherwise(
            F.col(f"_{field}")[field]
        )
        for field in table.fields
    }
    return (
        target_df.join(changes_df, table.id_column, "left")
        .withColumns(merged_columns)
        .select(
            *table.columns, coalesce_zero("updates_applied").alias("updates_applied")
        )
    )


def upsert_rows(
    target_df: DataFrame,
    upserts_df: DataFrame,
    table: Table,
    order_by: Sequence[str] = ENTRY_ORDER,
) -> DataFrame:
    """Upsert the latest parsed entry for each key into ``target_df``.

    ``outcome`` records whether a row was 'inserted', 'replaced' or 'kept'.
    """
    value_columns = [column for column in table.columns if column not in table.key]
    versions_df = union_by_name(
        [
            target_df.withColumn("fresh", F.lit(False)),
            upserts_df.withColumn("fresh", F.lit(True)),
        ]
    )
    outcome = (
        F.when(F.bool_and("fresh"), "inserted")
        .when(F.bool_or("fresh"), "replaced")
        .otherwise("kept")
    )
    return (
        versions_df.groupBy(*table.key)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct("fresh", *order_by)).alias(
                "last"
            ),
            outcome.alias("outcome"),
        )
        .select(*table.key, "last.*", "outcome")
    )


def validate_updates(
    entries_df: DataFrame, table: Table, catalog: SourceCatalog
) -> DataFrame:
    """Validate parsed updates and add a rejection ``reason``, which is null for accepted entries.

    An entry whose target row doesn't exist is skipped ('missing_row'). Any other violation rolls
    back its whole batch. Only the fields that an entry sets are validated. The claim limit isn't
    rechecked for cases, because a case can't move to another house.
    """
    updatable_parents = [
        parent for parent in table.parents if parent.id_column in table.fields
    ]
    entries_df = check_foreign_keys(entries_df, table, catalog, updatable_parents)
    if table is not CASE:
        entries_df = check_business_rule(entries_df, table, catalog)
    entries_df = materialise(
        mark_matches(entries_df, stored_keys(catalog, table), "found")
    )
    validated_df = mark_accepted_batches(
        entries_df, spoiled=F.col("found") & F.col(FAULT).isNotNull()
    )
    reason = F.when(~F.col("found"), "missing_row").when(
        ~F.col("accepted"), F.coalesce(FAULT, F.lit("rolled_back"))
    )
    return validated_df.withColumn("reason", reason)


def update_table(
    spark: SparkSession,
    source: Source,
    output: str | None,
    table: Table,
    feed: Table = ENTRY_FEED,
) -> DataFrame:
    """Apply the feed's updates to ``table`` and return the full merged table."""
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, f"{table.name}_update", source)
    validated_df = validate_updates(
        parse_entries(
            filter_entries(catalog[feed.name], table, "update").distinct(), table
        ),
        table,
        catalog,
    )
    is_accepted = F.col("reason").isNull()
    results = {
        table.name: merge_fields(
            catalog.without_copies(table), validated_df.filter(is_accepted), table
        ),
        "unapplied_entries": validated_df.filter(~is_accepted).select(
            *feed.columns, "reason"
        ),
    }
    return folder.write_all(results)[table.name]


def payment_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update payment amounts and statuses, rejecting any batch that sets an amount to zero."""
    return update_table(spark, source, output, PAYMENT)


def address_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update addresses, rejecting any batch that sets an unknown or high-crime zip code."""
    return update_table(spark, source, output, ADDRESS)


def customer_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge partial updates into customer records field by field."""
    return update_table(spark, source, output, CUSTOMER)


def case_endorsement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge cancellations, extensions and new limits into the cases, with the premium to collect or refund.

    ``premium_change`` is the charged premium prorated for the days added to or removed from the term.
    """
    catalog = SourceCatalog(spark, source)
    merged_df = update_table(spark, source, output, CASE, FOLLOWUP_FEED)
    term_days = F.when(has_valid_term(), days_inclusive("start_date", "end_date"))
    # Truncated to three decimals, the result still rounds to the same cent as the exact quotient.
    premium_change = equal_share(
        F.col("charged_premium") * (term_days - F.col("stored_days")),
        F.col("stored_days"),
        decimals=3,
    )
    return (
        merged_df.join(
            catalog[CASE.name].select("case_id", term_days.alias("stored_days")),
            "case_id",
        )
        .join(catalog[CASE_PREMIUM.name].dropDuplicates(["case_id"]), "case_id", "left")
        .select(
            *merged_df.columns,
            premium_change.cast("decimal(38,2)").alias("premium_change"),
        )
    )


def house_reassessment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rate: Decimal = BASE_RATE,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Merge inspection results into the houses, and return each house's quote before and after."""
    merged_df = update_table(spark, source, output, HOUSE, FOLLOWUP_FEED)
    result_df = merged_df.select("house_id", *HOUSE.fields, "updates_applied")
    for column, quote_source in (
        ("premium_before", source),
        ("premium_after", [{HOUSE.name: merged_df}, source]),
    ):
        quotes_df = priced_houses(SourceCatalog(spark, quote_source), rate, weights)
        result_df = result_df.join(
            quotes_df.select("house_id", F.col("premium").alias(column)), "house_id"
        )
    return result_df


def community_rate_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert hazard rates by zip code, and count the addresses that newly violate the crime rule.

    An invalid entry is rejected without rolling back its batch. No addresses are deleted: the crime
    rule is only enforced on writes to the address table.
    """
    catalog = SourceCatalog(spark, source)
    folder = prepare_job_folder(spark, output, "community_rate_upsert", source)
    target_df = catalog[COMMUNITY.name]
    entries_df = parse_entries(
        filter_entries(catalog["entry_feed"], COMMUNITY, "upsert").distinct(), COMMUNITY
    )
    entries_df = check_not_null(entries_df, COMMUNITY)
    is_valid = F.col(FAULT).isNull()
    results = {
        COMMUNITY.name: upsert_rows(target_df, entries_df.filter(is_valid), COMMUNITY),
        "unapplied_entries": entries_df.filter(~is_valid).select(
            *ENTRY_FEED.columns, F.col(FAULT).alias("reason")
        ),
    }
    merged_df = folder.write_all(results)[COMMUNITY.name]

    address_counts_df = (
        catalog["address"].groupBy(F.rtrim("zipcode").alias("zipcode")).count()
    )
    newly_barred = F.when(
        is_high_crime() & ~is_high_crime("former_rate"), F.col("count")
    )
    return (
        merged_df.join(
            target_df.select("zipcode", F.col("crime_rate").alias("former_rate")),
            "zipcode",
            "left",
        )
        .join(address_counts_df, "zipcode", "left")
        .select(*merged_df.columns, coalesce_zero(newly_barred).alias("newly_barred"))
    )
