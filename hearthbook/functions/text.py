"""Column expressions for text normalisation and length checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.rules import MAX_TEXT_LENGTH


def normalize_text(text: str | Column) -> Column:
    """Trim and lowercase free text for use as a grouping key."""
    return F.lower(F.trim(text))


def normalize_and_collapse_spaces(text: str | Column) -> Column:
    """Apply :func:`normalize_text` and collapse consecutive spaces into one."""
    return F.regexp_replace(normalize_text(text), " {2,}", " ")


def stored_length(text: str | Column) -> Column:
    """Return the length excluding trailing spaces, which don't count toward the text limit."""
    return F.length(F.rtrim(text))


def is_too_long(text: str | Column) -> Column:
    """Check whether the text exceeds the maximum length that a table accepts."""
    return stored_length(text) > MAX_TEXT_LENGTH


def truncate_to_limit(text: str | Column) -> Column:
    """Truncate text from an external system to ``MAX_TEXT_LENGTH`` characters."""
    return F.substring(text, 1, MAX_TEXT_LENGTH)


def extract_identifier_digits(identifier: str | Column) -> Column:
    """Extract the digits of a phone or personal number, or null for a placeholder such as 'n/a' or '000'."""
    digits = F.regexp_replace(identifier, "[^0-9]+", "")
    return F.when(digits.rlike("[1-9]"), digits)
