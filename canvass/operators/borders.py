"""Simplify precinct polygons without tearing them apart.

Vertices where borders meet stay. Each border between two of them is simplified
in a direction that depends on the border alone, so the polygons on both sides
drop the same vertices without being compared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.areas import border_segments
from canvass.operators.geometry import _to_lists, douglas_peucker, is_valid_polygon, spread
from canvass.session import materialize, ship_with_closures

ship_with_closures(__name__)


def simplify_ring(ring: list, fixed: set, tolerance: float) -> list:
    """A closed ring simplified between the vertices in ``fixed``; without any, as one border
    from its vertex of least longitude, then latitude, back to it."""
    ring = ring[:-1]
    start = next((k for k, v in enumerate(ring) if tuple(v) in fixed), ring.index(min(ring)))
    ring = ring[start:] + ring[:start + 1]
    cuts = [0, *[k for k in range(1, len(ring) - 1) if tuple(ring[k]) in fixed], len(ring) - 1]
    out = ring[:1]
    for a, b in zip(cuts, cuts[1:]):
        border = ring[a:b + 1]
        turn = -1 if border[::-1] < border else 1
        border = border[::turn]
        out += [border[i] for i in douglas_peucker(border, tolerance)][::turn][1:]
    return out


def simplify_borders(shapes: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    """``shapes`` (shape_id, county, geometry, ...) with every shared border simplified once for all.

    A vertex on exactly two segments of its county's polygons may go. Where a
    polygon would lose a ring or become invalid, its borders keep all vertices,
    on both sides: its neighbours are simplified again with those. Null geometry stays null.
    """
    if tolerance == 0:
        return shapes

    @F.pandas_udf("geometry struct<type: string, coordinates: array<array<array<array<double>>>>>, failed boolean")
    def simplify(geometry: pd.DataFrame, fixed: pd.Series) -> pd.DataFrame:
        rows = []
        for kind, coords, stay in zip(geometry["type"], geometry["coordinates"], fixed):
            coords, stay = _to_lists(coords), {tuple(v) for v in stay}
            free = any(tuple(v) not in stay for part in coords for ring in part for v in ring)
            new = [[simplify_ring(ring, stay, tolerance) for ring in part] for part in coords] if free else coords
            failed = free and (any(len(ring) < 4 for part in new for ring in part) or not is_valid_polygon(new))
            rows.append(({"type": kind, "coordinates": coords if failed else new}, failed))
        return pd.DataFrame(rows, columns=["geometry", "failed"])

    segments = border_segments(shapes)
    corners = materialize(segments.select("shape_id", "county", F.explode("segment").alias("vertex")).distinct(), "border-vertices")
    meeting = (segments.select("county", "segment").distinct().select("county", F.explode("segment").alias("vertex"))
               .groupBy("county", "vertex").count().where("count <> 2").select("county", "vertex"))
    fixed = materialize(meeting, "fixed-vertices")
    drawn = shapes.where("geometry IS NOT NULL").select("shape_id", "geometry")
    while True:
        stay = corners.join(fixed, ["county", "vertex"]).groupBy("shape_id").agg(F.collect_list("vertex").alias("stay"))
        stay = drawn.join(stay, "shape_id", "left").withColumn("stay", F.coalesce("stay", F.array().cast("array<array<double>>")))
        found = materialize(spread(stay, "shape_id").select("shape_id", simplify("geometry", "stay").alias("s")).select("shape_id", "s.*"), "borders")
        failed = found.where("failed").select("shape_id")
        if failed.isEmpty():
            break
        kept = corners.join(failed, "shape_id", "left_semi").select("county", "vertex")
        fixed = materialize(fixed.unionByName(kept).distinct(), "fixed-vertices")
    simplified = found.select("shape_id", F.col("geometry").alias("_new"))
    return shapes.join(simplified, "shape_id", "left").withColumn("geometry", F.col("_new")).select(*shapes.columns)

