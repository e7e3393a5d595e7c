"""County outlines: precinct polygons merged by cancelling the borders between them.

A border segment of two precincts vanishes; those of one precinct only stay and
are linked, end to start, into rings. Rings are put in order by repeated joins that
double the steps taken at once, so no outline has to fit into one task before its
final ring is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import materialize

#: Height in degrees of the bands of latitude in which rings are compared.
BAND = 0.002


def signed_area(ring: Column) -> Column:
    """Twice a closed ring's area, above zero if it runs counter-clockwise."""
    x, y = (lambda v: v[0] - ring[0][0]), (lambda v: v[1] - ring[0][1])
    return F.aggregate(F.sequence(F.lit(1), F.size(ring) - 1), F.lit(0.0), lambda total, k: total + (
        x(ring[k - 1]) * y(ring[k]) - x(ring[k]) * y(ring[k - 1])))


def outer_edges(shapes: DataFrame) -> DataFrame:
    """``county``, ``u``, ``v``: directed segments that belong to one precinct only, its inside on the left."""
    rings = shapes.where("geometry IS NOT NULL").select("shape_id", "county", F.explode("geometry.coordinates").alias("part")).select(
        "shape_id", "county", F.posexplode("part").alias("k", "ring")).where(F.size("ring") > 3)
    turned = (signed_area(F.col("ring")) > 0) != (F.col("k") == 0)
    edges = rings.withColumn("ring", F.when(turned, F.reverse("ring")).otherwise(F.col("ring"))).select(
        "shape_id", "county", F.explode(F.transform(F.sequence(F.lit(1), F.size("ring") - 1), lambda k: F.struct(
            F.col("ring")[k - 1].alias("u"), F.col("ring")[k].alias("v")))).alias("e")).where("e.u <> e.v")
    segment = F.array_sort(F.array("e.u", "e.v"))
    return (edges.groupBy("county", segment.alias("segment"))
            .agg(F.min("shape_id").alias("a"), F.max("shape_id").alias("b"), F.collect_set("e").alias("e"))
            .where("a = b").select("county", F.inline("e")))


def linked_rings(edges: DataFrame) -> DataFrame:
    """``county`` and ``ring``, closed rings made of all ``edges`` (county, u, v)."""
    leaving, coming = Window.partitionBy("county", "u").orderBy("v"), Window.partitionBy("county", "v").orderBy("u")
    edges = materialize(edges.select("*", F.row_number().over(leaving).alias("out"), F.row_number().over(coming).alias("into"),
                                     F.monotonically_increasing_id().alias("id")), "outer-edges")
    following = edges.select("county", F.col("u").alias("v"), F.col("out").alias("into"), F.col("id").alias("next"))
    steps = materialize(edges.join(following, ["county", "v", "into"], "left").select("id", "next"), "outer-steps")

    # the lowest edge of each ring is its first
    state = steps.withColumn("first", F.least("id", "next"))
    while True:
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("first").alias("far"))
        state = materialize(state.join(ahead, "next", "left").select(
            "id", F.col("then").alias("next"), F.least("first", "far").alias("first"),
            F.coalesce(F.col("far") < F.col("first"), F.lit(False)).alias("moved")), "ring-starts")
        if state.where("moved").isEmpty():
            break
        state = state.drop("moved")
    firsts = state.select("id", "first")

    # cut before the first edge, then count the edges up to the cut
    state = steps.join(firsts, "id").select("id", "first", F.when(F.col("next") != F.col("first"), F.col("next")).alias("next"),
                                            F.lit(1).cast("long").alias("left"))
    while True:
        state = materialize(state, "ring-places")
        if state.where("next IS NOT NULL").isEmpty():
            break
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("left").alias("more"))
        state = state.join(ahead, "next", "left").select("id", "first", F.col("then").alias("next"),
                                                         (F.col("left") + F.coalesce("more", F.lit(0))).alias("left"))
    placed = F.array_sort(F.collect_list(F.struct((-F.col("left")).alias("place"), "u")))
    vertices = edges.join(state.select("id", "first", "left"), "id").groupBy("county", "first").agg(placed.alias("p")).select(
        "county", F.col("p.u").alias("ring"))
    return vertices.select("county", F.concat("ring", F.slice("ring", 1, 1)).alias("ring"))


def surrounding_shells(holes: DataFrame, shells: DataFrame) -> DataFrame:
    """``hole_id`` and ``id`` of each shell of the county (id, ring) that a corner of the hole (hole_id, hole) lies in.

    A corner lies inside if a line from it to the east crosses the shell an odd
    number of times. Corners only meet sides of their own band of latitude, so no
    hole is compared with whole shells, and a county is spread over many tasks.
    """
    band = lambda y: F.floor(y / BAND)
    corners = holes.select("county", "hole_id", F.posexplode("hole").alias("corner", "p")).select(
        "county", "hole_id", "corner", F.col("p")[0].alias("x"), F.col("p")[1].alias("y"), band(F.col("p")[1]).alias("band"))
    a, b = F.col("side.a"), F.col("side.b")
    sides = shells.select("county", "id", F.explode(F.transform(F.sequence(F.lit(1), F.size("ring") - 1), lambda k: F.struct(
        F.col("ring")[k - 1].alias("a"), F.col("ring")[k].alias("b")))).alias("side")).where(a[1] != b[1]).select(
        "county", "id", a[0].alias("ax"), a[1].alias("ay"), b[0].alias("bx"), b[1].alias("by"),
        F.explode(F.sequence(band(F.least(a[1], b[1])), band(F.greatest(a[1], b[1])))).alias("band"))
    crossed = "(ay > y) != (by > y) AND x < (bx - ax) * (y - ay) / (by - ay) + ax"
    return (corners.join(sides.hint("merge"), ["county", "band"]).where(crossed).groupBy("hole_id", "corner", "id").agg(F.count("*").alias("n"))
            .where("n % 2 = 1").select("hole_id", "id").distinct())


def merged_outlines(shapes: DataFrame) -> DataFrame:
    """``county`` and ``geometry``, the area that the county's polygons cover together.

    Holes go to the smallest shell around them. Where polygons overlap, rings are
    closed as well as the remaining segments allow.
    """
    rings = materialize(linked_rings(outer_edges(shapes)).withColumn("area", signed_area(F.col("ring")))
                        .withColumn("id", F.monotonically_increasing_id()), "outlines")
    shells, holes = rings.where("area > 0"), rings.where("area <= 0").select("county", F.col("id").alias("hole_id"), F.col("ring").alias("hole"))
    owned = (surrounding_shells(holes, shells).join(holes.drop("county"), "hole_id").join(shells.select("id", "area"), "id")
             .groupBy("hole_id").agg(F.min_by("id", "area").alias("id"), F.first("hole").alias("hole"))
             .groupBy("id").agg(F.collect_list("hole").alias("holes")))
    parts = shells.join(owned, "id", "left").select("county", F.concat(F.array("ring"), F.coalesce(
        "holes", F.array().cast("array<array<array<double>>>"))).alias("part"))
    return parts.groupBy("county").agg(F.collect_list("part").alias("coordinates")).select("county", F.struct(
        F.when(F.size("coordinates") == 1, "Polygon").otherwise("MultiPolygon").alias("type"), "coordinates").alias("geometry"))
