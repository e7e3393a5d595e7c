"""Percentages and display text for counts.

Every percentage is rounded the same way: the ratio times 100, times 10,
rounded to a whole number with ties to even, divided by 10 (double
arithmetic). A label therefore always agrees with its number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent(num: Column | str, den: Column | str) -> Column:
    """num / den * 100 to one decimal, ties to even; null when den is 0 or null."""
    ratio = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return F.rint(ratio * 100 * 10) / 10


def percent_text(pct: Column | str) -> Column:
    """'60.0%' for 60.0; null stays null."""
    p = _c(pct)
    return F.when(p.isNotNull(), F.format_string("%.1f%%", p))


def share_label(count: Column | str, total: Column | str, grouped: bool = False) -> Column:
    """'41.7% (50)': share of ``total`` and the count; 'n/a' when total is 0 or null.

    ``grouped`` writes the count with comma thousands separators, as on the
    county row ('98.9% (10,062)').
    """
    cnt = _c(count)
    tot = _c(total)
    shown = thousands(cnt) if grouped else cnt.cast("long").cast("string")
    text = F.concat(F.format_string("%.1f", percent(cnt, tot)), F.lit("% ("), shown, F.lit(")"))
    return F.when(tot.isNull() | (tot == 0), F.lit("n/a")).otherwise(text)


def thousands(col: Column | str) -> Column:
    """'5,829,881' for 5829881; null stays null."""
    return F.format_number(_c(col).cast("long"), 0)


def display_value(col: Column | str) -> Column:
    """A count as plain digits, or 'n/a' when missing."""
    return F.coalesce(_c(col).cast("long").cast("string"), F.lit("n/a"))


def parse_count(col: Column | str) -> Column:
    """Read a comma-grouped count ('5,829,881') back to a long; bad text gives null."""
    return F.translate(_c(col), ",", "").try_cast("long")
