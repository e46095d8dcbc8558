"""Parse typed values from feed entries, which arrive as parallel arrays of field names and strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.rules import MAX_TEXT_LENGTH
from hearthbook.schema import ID, TIMESTAMP, MONEY, TEXT, Table

# Accepted format for each type. Spark's casts alone would also accept '1e3' or '2024'.
_INTEGER = r"-?[0-9]+"
_NUMBER = r"-?[0-9]{1,14}(\.[0-9]{1,4})?"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    ID: _INTEGER,
    "date": _DAY,
    TIMESTAMP: _DAY + r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?",
    "double": _NUMBER,
    MONEY: _NUMBER,
}


def try_parse_as(text: Column, kind: str) -> Column:
    """Trim trailing spaces and parse ``text`` as type ``kind``, returning null if it is invalid or too long."""
    text = F.rtrim(text)
    if kind == TEXT:
        return F.when(F.length(text) <= MAX_TEXT_LENGTH, text)
    return F.when(text.rlike(rf"\A{_TYPE_PATTERNS[kind]}\z"), text.try_cast(kind))


def entry_field_names(table: Table) -> Column:
    """Return an entry's field names, defaulting to all table fields in order for positional entries."""
    return F.coalesce("field_names", _declared_names(table))


def entry_field_text(table: Table, field: str) -> Column:
    """Return an entry's raw string value for ``field``, or null if the field is absent."""
    return F.get(
        "field_values",
        (F.array_position(entry_field_names(table), field) - 1).cast("int"),
    )


def is_malformed(table: Table) -> Column:
    """Check whether an entry has mismatched name and value counts, or duplicate or unknown field names."""
    names = entry_field_names(table)
    value_count = F.coalesce(F.array_size("field_values"), F.lit(0))
    field_count = F.array_size(F.array_intersect(names, _declared_names(table)))
    return (F.array_size(names) != value_count) | (field_count != value_count)


def _declared_names(table: Table) -> Column:
    quoted_names = ", ".join(f"'{name}'" for name in table.fields)
    return F.expr(f"CAST(array({quoted_names}) AS array<string>)")
