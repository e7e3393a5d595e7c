"""Geometry and map jobs: bounds, simplification, rounding, classes, spatial join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import classes as C
from canvass.operators import geometry as G
from canvass.operators.borders import simplify_borders
from canvass.plans.context import SiteRun

SHAPE_COLUMNS = ["shape_id", "county", "precinct", "geometry"]


def feature_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box of every precinct polygon."""
    return G.feature_bounds(SiteRun(spark, base).precinct_shapes)


def simplify_boundaries(spark: SparkSession, base: str, tolerance: float = 5e-7) -> DataFrame:
    """Precinct polygons with vertices within the tolerance dropped."""
    return G.simplify_features(SiteRun(spark, base).precinct_shapes.select(*SHAPE_COLUMNS),
                               tolerance)


def round_boundaries(spark: SparkSession, base: str, places: int = 6) -> DataFrame:
    """Single-ring polygons with coordinates rounded to ``places`` decimals."""
    return G.round_features(SiteRun(spark, base).precinct_shapes.select(*SHAPE_COLUMNS), places)


def reduce_boundaries(spark: SparkSession, base: str, places: int = 6,
                      tolerance: float = 5e-7) -> DataFrame:
    """Simplified, then rounded, precinct polygons."""
    return G.reduce_features(SiteRun(spark, base).precinct_shapes.select(*SHAPE_COLUMNS),
                             places, tolerance)


def simplify_shared_borders(spark: SparkSession, base: str, tolerance: float = 5e-7) -> DataFrame:
    """Precinct polygons simplified so that neighbours keep the same vertices along their border."""
    return simplify_borders(SiteRun(spark, base).precinct_shapes.select(*SHAPE_COLUMNS), tolerance)


def turnout_classes(spark: SparkSession, base: str) -> DataFrame:
    """Choropleth class and colour of every published polygon."""
    return C.turnout_classes(SiteRun(spark, base).attached)


def class_legend(spark: SparkSession, base: str) -> DataFrame:
    """The legend per delivery with polygon counts per class."""
    return C.class_legend(C.turnout_classes(SiteRun(spark, base).attached))


def locate_vote_centers(spark: SparkSession, base: str) -> DataFrame:
    """The precinct polygon containing each vote-center point."""
    run = SiteRun(spark, base)
    return G.locate_points(run.vote_centers, run.precinct_shapes)


def site_precinct_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Each consolidated vote center beside the turnout of the precinct it stands in."""
    run = SiteRun(spark, base)
    located = G.locate_points(run.vote_centers, run.precinct_shapes).select(
        "location_id", "shape_id", "precinct")
    figures = run.attached.select("delivery_id", "shape_id",
                                  F.col("total_votes").alias("precinct_total_votes"), "pctvote")
    return (run.consolidated.select("delivery_id", "address", "location_id",
                                    F.col("votes").alias("site_votes"))
            .join(located, "location_id", "left")
            .join(figures, ["delivery_id", "shape_id"], "left")
            .select("delivery_id", "address", "location_id", "shape_id", "precinct",
                    "site_votes", "precinct_total_votes", "pctvote"))
