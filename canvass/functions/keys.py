"""Precinct key cleanup."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(col: Column | str) -> Column:
    """Remove every '.' and '-' from a precinct key; nothing else changes.

    Case and spaces are kept, so '0012A ' and '0012A' stay different keys.
    Boundary keys are never passed through this: they are compared as stored.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c.cast("string"), ".-", "")
