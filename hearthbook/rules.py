"""Insurance business rules shared by loaders, audits, quotes and streaming jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum stored string length, crime rate (in percent) at or above which an address is rejected,
# and maximum number of claims a house can have while remaining eligible for a new case.
MAX_TEXT_LENGTH = 40
HIGH_CRIME_THRESHOLD = 65
MAX_CLAIM_COUNT = 5

# Default reporting period and portfolio valuation date. Job parameters can override them.
FIRST_YEAR = 2015
LAST_YEAR = 2024
VALUATION_DATE = date(LAST_YEAR + 1, 1, 1)


def is_high_crime(crime_rate_col: str = "crime_rate") -> Column:
    """Return true if the crime rate makes a zip code's addresses ineligible, and false for a null rate."""
    return F.coalesce(F.col(crime_rate_col) >= HIGH_CRIME_THRESHOLD, F.lit(False))


def has_too_many_claims(claim_count_col: str = "claim_count") -> Column:
    """Return true if the claim count makes a house ineligible for a new case."""
    return F.coalesce(F.col(claim_count_col) > MAX_CLAIM_COUNT, F.lit(False))


def is_zero_payment() -> Column:
    """Return true if the payment amount is exactly zero. Null and negative amounts are allowed."""
    return F.col("amount_paid").eqNullSafe(0)
