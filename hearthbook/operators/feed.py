"""Filter and parse the entry feed, which holds the raw, unvalidated rows of write statements.

``batch_id`` identifies an entry's statement. Foreign keys and row ids are stored in typed columns,
and all other values as strings in ``field_names`` and ``field_values``. These functions work on
both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.fields import entry_field_text, is_malformed, try_parse_as
from hearthbook.operators.constraints import FAULT, any_of
from hearthbook.schema import Table

# Later entries override earlier ones in this order.
ENTRY_ORDER = ("entered_at", "entry_id")


def is_change(table: Table, change_kind: str) -> Column:
    """Return a predicate that matches entries of type ``change_kind`` targeting ``table``."""
    return (F.col("target_table") == table.name) & (F.col("change_kind") == change_kind)


def filter_entries(feed: DataFrame, table: Table, change_kind: str) -> DataFrame:
    """Return the entries of type ``change_kind`` targeting ``table``, including duplicates."""
    return feed.filter(is_change(table, change_kind))


def parse_entries(entries: DataFrame, table: Table) -> DataFrame:
    """Add a typed column for each field of ``table``, null if the entry omits the field.

    ``fault`` is 'shape' if field names and values don't match up, and 'domain' if a value fails to parse.
    """
    raw_columns = {
        f"_{field}": entry_field_text(table, field) for field in table.fields
    }
    parsed_columns = {
        field: try_parse_as(F.col(f"_{field}"), data_type)
        for field, data_type in table.fields.items()
    }
    has_parse_error = any_of(
        F.col(f"_{field}").isNotNull() & F.col(field).isNull() for field in table.fields
    )
    return (
        entries.withColumns(raw_columns)
        .withColumns(parsed_columns)
        .withColumn(
            FAULT, F.when(is_malformed(table), "shape").when(has_parse_error, "domain")
        )
        .drop(*raw_columns)
    )


def filter_credit_score_updates(customer_updates: DataFrame) -> DataFrame:
    """Return the valid parsed updates that have both a credit score and a credit date."""
    valid_updates = customer_updates.filter(F.col(FAULT).isNull())
    return valid_updates.select(
        "customer_id", "credit_date", "credit_score", *ENTRY_ORDER
    ).dropna()
