"""Record-level listing queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import (
    age,
    reference_time,
    days_inclusive,
    hours_between,
    whole_units,
)
from hearthbook.functions.money import format_money, coalesce_zero
from hearthbook.functions.text import truncate_to_limit
from hearthbook.operators.constraints import FAULT
from hearthbook.operators.feed import filter_entries, parse_entries
from hearthbook.operators.joins import lookup, lookup_value
from hearthbook.plans.computed import (
    DirectorySource,
    customer_computed_columns,
    resolve_email_directory,
    house_possession_value,
    with_email,
)
from hearthbook.plans.measures import channels
from hearthbook.rules import HIGH_CRIME_THRESHOLD, VALUATION_DATE, is_zero_payment
from hearthbook.schema import HOUSE, MONEY, PAYMENT, POSSESSION, SECURITY_SYSTEM
from hearthbook.sources.book import SourceCatalog, Source


def stored_rows(
    spark: SparkSession, source: Source, *, table: str = PAYMENT.name
) -> DataFrame:
    """Return a table's raw rows, read with its declared schema."""
    return SourceCatalog(spark, source)[table]


def installed_systems(spark: SparkSession, source: Source) -> DataFrame:
    """Return the houses' security systems as a separate table with its declared schema."""
    return SourceCatalog(spark, source)[SECURITY_SYSTEM.name]


def directory_rows(
    spark: SparkSession, source: Source, *, directory: DirectorySource = None
) -> DataFrame:
    """Return the external email directory, which may be stored in another database."""
    return resolve_email_directory(SourceCatalog(spark, source), directory)


def truncated_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each directory email address to the length limit and flag those that were shortened."""
    truncated_email = truncate_to_limit("email_address")
    return SourceCatalog(spark, source)["email_directory"].select(
        "entity_id",
        truncated_email.alias("shown_address"),
        (truncated_email != F.col("email_address")).alias("was_cut"),
    )


def contact_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's full name and phone number, with columns aliased for a call list."""
    return SourceCatalog(spark, source)["customer_info"].select(
        F.col("customer_id").alias("customer_number"),
        F.concat_ws(" ", "first_name", "middle_name", "last_name").alias("full_name"),
        F.col("phone").alias("telephone"),
    )


def customer_emails(
    spark: SparkSession, source: Source, *, directory: DirectorySource = None
) -> DataFrame:
    """Return each customer's email address: '' if missing, null if directory entries conflict."""
    catalog = SourceCatalog(spark, source)
    return with_email(
        catalog["customer_info"], resolve_email_directory(catalog, directory)
    ).select("customer_id", "email_address")


def customer_ages(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | datetime | None = VALUATION_DATE,
) -> DataFrame:
    """Return each customer's birth date and age."""
    customers = SourceCatalog(spark, source)["customer_info"]
    return customers.select(
        "customer_id", "birth_date", age("birth_date", as_of).alias("age")
    )


def credit_score_ages(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | datetime | None = VALUATION_DATE,
) -> DataFrame:
    """Return each credit score's age in days at ``as_of``, or at the current time if it is None."""
    as_of_ts = reference_time(as_of)
    return SourceCatalog(spark, source)["customer_info"].select(
        "customer_id",
        as_of_ts.alias("as_of"),
        F.datediff(as_of_ts.cast("date"), "credit_date").alias("days_old"),
    )


def customer_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's acquisition channel, excluding customers with no matching channel."""
    catalog = SourceCatalog(spark, source)
    customers_with_channel = lookup(
        catalog["customer_info"], channels(catalog), "customer_source_id", "inner"
    )
    return customers_with_channel.select(
        "customer_id", "customer_source_id", "source_name"
    )


def mailing_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return addresses for printing, with null text fields replaced by empty strings."""
    return SourceCatalog(spark, source)["address"].fillna("")


def address_crime_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crime rate at each address; null if its zip code or the rate is unknown."""
    catalog = SourceCatalog(spark, source)
    addresses = catalog["address"].select(
        "address_id", F.rtrim("zipcode").alias("zipcode")
    )
    return lookup(addresses, catalog["community_environment"], "zipcode").select(
        "address_id", "zipcode", "crime_rate"
    )


def address_safety(
    spark: SparkSession, source: Source, *, limit: int = HIGH_CRIME_THRESHOLD
) -> DataFrame:
    """Flag whether each address has a crime rate below ``limit``; null if the rate is unknown."""
    is_below_limit = F.col("crime_rate") < limit
    return address_crime_rates(spark, source).select(
        "address_id",
        is_below_limit.alias("below_limit"),
        F.coalesce(is_below_limit, F.lit(True)).alias("admissible"),
    )


def renovation_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each house's renovation year as a string, or 'never' if it is null."""
    renovated_year = F.col("renovated_year")
    status = F.when(renovated_year.isNull(), "never").otherwise(
        renovated_year.cast("string")
    )
    return SourceCatalog(spark, source)["house_info"].select(
        "house_id", status.alias("renovated")
    )


def valued_houses(spark: SparkSession, source: Source) -> DataFrame:
    """Query the ``houses`` SQL view, excluding the ``security_systems`` array column."""
    house_possession_value(spark, source)
    return spark.sql("SELECT * EXCEPT (security_systems) FROM houses")


def valuables(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated possessions, with ``item_value`` defaulting to 0 for unappraised items."""
    possessions = SourceCatalog(spark, source).without_copies(POSSESSION)
    return possessions.withColumn("item_value", coalesce_zero("item_value", MONEY))


def case_parties(
    spark: SparkSession, source: Source, *, directory: DirectorySource = None
) -> DataFrame:
    """Return each case with its customer's email address and age and its house's possession value."""
    return (
        SourceCatalog(spark, source)["case_portal"]
        .transform(
            lookup,
            customer_computed_columns(spark, source, directory=directory),
            "customer_id",
        )
        .transform(lookup, house_possession_value(spark, source), "house_id")
        .select("case_id", "email_address", "age", "internal_possession_value")
    )


def term_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each case's term length in days and whole weeks; reversed dates can make it negative."""
    term_days = days_inclusive("start_date", "end_date")
    cases = SourceCatalog(spark, source)["case_portal"]
    return cases.select(
        "case_id",
        term_days.alias("term_days"),
        whole_units(term_days, 7).alias("term_weeks"),
    )


def reporting_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each claim's reporting delay in hours, from the start of ``claim_date`` to ``recorded_at``."""
    delay_hours = hours_between("claim_date", F.col("recorded_at"))
    return SourceCatalog(spark, source).claims(delay_hours.alias("delay_hours"))


def payments_with_status(
    spark: SparkSession, source: Source, *, status: str = "Pending"
) -> DataFrame:
    """Return the distinct payments whose status exactly matches ``status``."""
    return (
        SourceCatalog(spark, source)["payment"]
        .filter(F.col("payment_status") == status)
        .distinct()
    )


def payment_advices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment with its amount formatted for printing."""
    payments = SourceCatalog(spark, source).payments("amount_paid")
    return payments.select(
        "payment_id", format_money("amount_paid").alias("amount_text")
    )


def payment_coverages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment with its coverage name; null if no coverage matches."""
    catalog = SourceCatalog(spark, source)
    payments = lookup_value(
        catalog.payments("coverage_id"),
        catalog["coverage_options"],
        "coverage_id",
        "coverage_name",
    )
    return payments.select("payment_id", "coverage_id", "coverage_name")


def zero_payments_being_updated(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored zero-amount payments that have an update in the change feed."""
    catalog = SourceCatalog(spark, source)
    zero_payments = catalog["payment"].filter(is_zero_payment()).distinct()
    updated_ids = (
        filter_entries(catalog["entry_feed"], PAYMENT, "update")
        .select("payment_id")
        .distinct()
    )
    return zero_payments.join(updated_ids, "payment_id", "left_semi")


def proposed_houses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change feed's well-formed house inserts, with strings parsed to their declared types."""
    entries = filter_entries(
        SourceCatalog(spark, source)["entry_feed"], HOUSE, "insert"
    ).distinct()
    well_formed = parse_entries(entries, HOUSE).filter(F.col(FAULT).isNull())
    return well_formed.select("entry_id", *HOUSE.fields)
