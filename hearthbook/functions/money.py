"""Exact decimal arithmetic for money, and ratios that return null on division by zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.text import normalize_text
from hearthbook.schema import MONEY

MONEY_TOTAL = "decimal(38,4)"
STATUS_CLASSES = ("completed", "pending", "other")


def coalesce_zero(value: str | Column, kind: str = "bigint") -> Column:
    """Replace null with 0 and cast to type ``kind``."""
    return F.coalesce(value, F.lit(0)).cast(kind)


def total(amount: str | Column) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount), MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def equal_share(amount: Column, num_shares: Column, decimals: int) -> Column:
    """Return ``amount / num_shares`` truncated toward zero to ``decimals`` places.

    The remainder is subtracted first, so the division is exact and nothing is rounded.
    """
    divisor = F.nullif(num_shares, F.lit(0)).cast("decimal(19,0)")
    step = divisor * F.lit(Decimal(1).scaleb(-decimals))
    return (amount - amount % step) / divisor


def mean_money(amount: str | Column) -> Column:
    """Aggregate function: return the mean truncated to four decimals, to avoid double rounding to cents."""
    return equal_share(F.sum(amount), F.count(amount), decimals=4).cast(MONEY)


def format_money(amount: str | Column) -> Column:
    """Format an amount with exactly two decimals and no separators, rounding half away from zero."""
    return F.round(amount, 2).cast("string")


def status_class() -> Column:
    """Classify the payment status as 'completed', 'pending' or 'other', ignoring case and padding."""
    status = normalize_text("payment_status")
    return (
        F.when(status.isin("completed", "pending"), status)
        .otherwise("other")
        .alias("status")
    )


def total_with_status(status: str) -> Column:
    """Aggregate function: return the total amount paid for the given :func:`status_class`."""
    return total(F.when(F.col("status") == status, F.col("amount_paid")))
