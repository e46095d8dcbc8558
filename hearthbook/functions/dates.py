"""Column expressions for ages, bands and policy terms. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age and exposure are measured in years of 365.25 days.
HOURS_PER_YEAR = 8766
DAYS_PER_YEAR = HOURS_PER_YEAR / 24
MICROS_PER_DAY = 86_400_000_000


def reference_time(as_of: date | datetime | None) -> Column:
    """Return ``as_of`` as a ``timestamp_ntz`` column, or the local time at query execution if None."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of.isoformat()).cast("timestamp_ntz")


def hours_between(start_date: str | Column, moment: Column) -> Column:
    """Return the whole hours elapsed from 00:00 on ``start_date`` to ``moment``."""
    return F.datediff(moment.cast("date"), start_date).cast("bigint") * 24 + F.hour(
        moment
    )


def to_micros(moment: str | Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01 00:00."""
    minutes = (
        F.unix_date(F.to_date(moment)).cast("bigint") * 24 + F.hour(moment)
    ) * 60 + F.minute(moment)
    return ((minutes * 60 + F.extract(F.lit("SECOND"), moment)) * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp; the inverse of :func:`to_micros`."""
    return (
        reference_time(date(1970, 1, 1)) + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def whole_units(duration: Column, unit: int) -> Column:
    """Divide ``duration`` by ``unit``, truncating toward zero."""
    return F.call_function("div", duration, F.lit(unit)).cast("int")


def age(birth_date: str | Column, as_of: date | datetime | None) -> Column:
    """Return the age in whole 365.25-day years, which can differ from calendar age around a birthday."""
    return whole_units(hours_between(birth_date, reference_time(as_of)), HOURS_PER_YEAR)


def band(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def has_valid_term() -> Column:
    """Check that a case has both dates and that ``start_date`` is on or before ``end_date``."""
    return F.col("start_date") <= F.col("end_date")


def in_force(as_of: date) -> Column:
    """Check whether ``as_of`` falls within a case's term, inclusive of both ends."""
    return (F.col("start_date") <= F.lit(as_of)) & (F.col("end_date") >= F.lit(as_of))


def days_inclusive(start_date: str | Column, end_date: str | Column) -> Column:
    """Return the number of days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1
