"""Calendar arithmetic on (year, month) pairs, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_index(year: Column, month: Column) -> Column:
    """A running month number: consecutive calendar months differ by exactly one (64-bit, no overflow)."""
    return year.cast("long") * 12 + (month.cast("long") - 1)


def index_year(idx: Column) -> Column:
    return F.floor(idx / 12).cast("int")


def index_month(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(12)) + 1).cast("int")


def _valid(year: Column, month: Column) -> Column:
    # Calendar fields a timestamp can hold; anything else yields NULL instead of an error.
    return month.between(1, 12) & year.between(1, 9998)


def next_month_start_utc(year: Column, month: Column) -> Column:
    """First instant (UTC) of the month after (year, month); NULL for a month outside 1-12."""
    ok = _valid(year, month)
    nxt = month_index(year, month) + 1
    return F.when(
        ok,
        F.make_timestamp(index_year(nxt), index_month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end precedes start)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("int")
