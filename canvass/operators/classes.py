"""Choropleth classes per published polygon and the legend per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import TURNOUT_CLASSES, class_colour, turnout_class


def turnout_classes(attached: DataFrame) -> DataFrame:
    """Class and colour of every polygon by its turnout."""
    cls = turnout_class("pctvote")
    return attached.select("delivery_id", "shape_id", cls.alias("class"),
                           class_colour(cls).alias("colour"))


def class_legend(classes: DataFrame) -> DataFrame:
    """One row per delivery and class, with the number of polygons in it (0 when none).

    One aggregate counts all classes of a delivery side by side.
    """
    counted = classes.groupBy("delivery_id").agg(*[
        F.count_if(F.col("class") == c).alias(f"n{c}") for c, *_ in TURNOUT_CLASSES])
    rows = F.array(*[F.struct(
        F.lit(c).cast("long").alias("class"), F.lit(colour).alias("colour"),
        F.lit(label).alias("label"), F.lit(lower).cast("double").alias("lower_bound"),
        F.lit(upper).cast("double").alias("upper_bound"), F.col(f"n{c}").alias("n_precincts"))
        for c, colour, label, lower, upper in TURNOUT_CLASSES])
    return counted.select("delivery_id", F.inline(rows))
