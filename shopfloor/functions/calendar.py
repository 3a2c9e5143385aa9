"""Calendar parts of a production date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.schemas import MONTH_NAMES


def as_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A date column; text is parsed with ``fmt`` (ISO by default)."""
    return F.to_date(c, fmt)


def year_month(d: Column) -> Column:
    """'yyyy-MM' with a zero-padded month; NULL for a NULL date."""
    return F.date_format(d, "yyyy-MM")


def month_name(d: Column, names=MONTH_NAMES) -> Column:
    """Full month name from a list of twelve, January first; NULL for a NULL date."""
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d)))


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("long")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday; NULL for a NULL date."""
    return day_of_week(d).isin(0, 6)


def date_spine(lo: Column, hi: Column) -> Column:
    """One value per day from lo to hi, both included; no rows for NULL bounds."""
    return F.explode(F.sequence(lo, hi))


def week_start(c: Column) -> Column:
    """The Monday of a date's week."""
    return F.trunc(c, "week")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds between two clock times without a time zone; no daylight saving."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")
