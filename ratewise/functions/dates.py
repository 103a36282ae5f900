"""Calendar arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A Monday, used as day 0 of the weekday count.
_MONDAY = "1970-01-05"


def _weekdays_through(d: Column) -> Column:
    """Monday-to-Friday days from the reference Monday through ``d`` (may be negative)."""
    t = F.datediff(d, F.lit(_MONDAY).cast("date")) + 1
    return F.floor(t / 7) * 5 + F.least(F.pmod(t, F.lit(7)), F.lit(5))


def weekdays_between(lo: Column, hi: Column) -> Column:
    """Weekdays in ``[lo, hi]``, 0 when ``lo > hi``; closed form, no calendar explode."""
    n = _weekdays_through(hi) - _weekdays_through(F.date_sub(lo, 1))
    return F.when(lo > hi, F.lit(0)).otherwise(n).cast("long")
