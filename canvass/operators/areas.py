"""Precincts as neighbours: polygons that share border segments, and areas of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.components import connected_components


def border_segments(shapes: DataFrame) -> DataFrame:
    """``shape_id``, ``county`` and ``segment``, each pair of consecutive vertices of a polygon once.

    A segment is the same in either direction. Repeated vertices make none.
    """
    rings = shapes.where("geometry IS NOT NULL").select("shape_id", "county", F.explode(F.flatten("geometry.coordinates")).alias("ring"))
    vertex = lambda k: F.transform(F.element_at("ring", k), lambda v: v + F.lit(0.0))  # -0.0 equals 0.0
    pairs = rings.where(F.size("ring") > 1).select("shape_id", "county", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1), lambda k: F.array_sort(F.array(vertex(k), vertex(k + 1))))).alias("segment"))
    return pairs.where(F.col("segment")[0] != F.col("segment")[1]).distinct()


def connected_areas(shapes: DataFrame, classes: DataFrame) -> DataFrame:
    """``shape_id`` and ``area_id``, the lowest shape_id reached over neighbours of the same class.

    ``shapes``: shape_id, county, geometry. ``classes``: shape_id and class of
    the polygons to group. Neighbours share a border segment; each is linked to the
    lowest polygon along that segment, so no pairs are listed.
    """
    along = Window.partitionBy("county", "segment", "class")
    links = (border_segments(shapes).join(classes.select("shape_id", "class"), "shape_id")
             .select(F.col("shape_id").alias("a"), F.min("shape_id").over(along).alias("b")).where("a <> b"))
    found = connected_components(links)
    return (classes.select("shape_id").join(found, classes["shape_id"] == found["node"], "left")
            .select("shape_id", F.coalesce("component", "shape_id").alias("area_id")))
