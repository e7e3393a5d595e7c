"""Choropleth turnout classes.

Class edges are upper-inclusive: (1, 10] is class 1 and 20.0 is class 2,
although the legend labels read '10-19%'. Turnout of 1% or less, or none,
shows as No Data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map classes: (class, colour, legend label, lower bound exclusive, upper bound inclusive).
TURNOUT_CLASSES: list[tuple[int, str, str, float | None, float | None]] = [
    (0, "#C4CACF", "No Data", None, 1.0),
    (1, "#fcffdd", "< 10%", 1.0, 10.0),
    (2, "#e6f9d5", "10-19%", 10.0, 20.0),
    (3, "#c6edc8", "20-29%", 20.0, 30.0),
    (4, "#9adcbb", "30-39%", 30.0, 40.0),
    (5, "#59c8b2", "40-49%", 40.0, 50.0),
    (6, "#00b1ae", "50-59%", 50.0, 60.0),
    (7, "#0095af", "60-69%", 60.0, 70.0),
    (8, "#0073ad", "70-79%", 70.0, 80.0),
    (9, "#00468b", "80-89%", 80.0, 90.0),
    (10, "#26185f", "> 90%", 90.0, None),
]


def turnout_class(pct: Column | str) -> Column:
    """Class 0-10 of a turnout percentage; null or at most 1 is class 0."""
    p = F.col(pct) if isinstance(pct, str) else pct
    expr = F.when(p.isNull(), F.lit(0))
    for cls, _colour, _label, _lower, upper in TURNOUT_CLASSES:
        if upper is not None:
            expr = expr.when(p <= upper, F.lit(cls))
    return expr.otherwise(F.lit(TURNOUT_CLASSES[-1][0])).cast("long")


def class_colour(cls: Column | str) -> Column:
    """Colour of a class number."""
    c = F.col(cls) if isinstance(cls, str) else cls
    expr = None
    for number, colour, _label, _lower, _upper in TURNOUT_CLASSES:
        expr = (F.when(c == number, F.lit(colour)) if expr is None
                else expr.when(c == number, F.lit(colour)))
    return expr
