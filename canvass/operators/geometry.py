"""Geometry jobs over feature tables.

Geometry is a struct<type, coordinates> with coordinates laid out as
[part][ring][vertex][lon, lat] in WGS 84 degrees; ring 0 of a part is the
exterior and the others are holes. A point has one part, ring and vertex.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.session import ship_with_closures

ship_with_closures(__name__)

GEOMETRY_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
])


# ---- bounds ---------------------------------------------------------------

def bounds_columns(geometry: Column) -> list[Column]:
    """min_lon, min_lat, max_lon, max_lat over every vertex of every ring."""
    vertices = F.flatten(F.flatten(geometry["coordinates"]))
    lons = F.transform(vertices, lambda v: v[0])
    lats = F.transform(vertices, lambda v: v[1])
    return [F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
            F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat")]


def feature_bounds(shapes: DataFrame) -> DataFrame:
    """Bounding box of every feature; null for null geometry."""
    return shapes.select("shape_id", *bounds_columns(F.col("geometry")))


# ---- rounding -------------------------------------------------------------

def round_half_even(x: Column, places: int) -> Column:
    """The double nearest to x's exact binary value rounded to ``places`` decimals.

    ``format_number`` rounds the exact value half-to-even; the grouping
    commas are removed before reading the text back.
    """
    return F.regexp_replace(F.format_number(x, places), ",", "").cast("double")


def is_single_ring(geometry: Column) -> Column:
    """A Polygon with exactly one ring (no holes)."""
    coords = geometry["coordinates"]
    return ((geometry["type"] == "Polygon") & (F.size(coords) == 1)
            & (F.size(coords[0]) == 1))


def round_geometry(geometry: Column, places: int = 6) -> Column:
    """Round every coordinate of a single-ring polygon; other shapes unchanged."""
    if places == 0:
        return geometry
    rounded = F.transform(geometry["coordinates"], lambda part: F.transform(
        part, lambda ring: F.transform(
            ring, lambda v: F.transform(v, lambda x: round_half_even(x, places)))))
    return F.when(geometry.isNotNull() & is_single_ring(geometry),
                  F.struct(geometry["type"].alias("type"), rounded.alias("coordinates"))
                  ).otherwise(geometry)


def round_features(shapes: DataFrame, places: int = 6) -> DataFrame:
    return shapes.withColumn("geometry", round_geometry(F.col("geometry"), places))


# ---- simplification (Douglas-Peucker) --------------------------------------

def douglas_peucker(ring: list, tolerance: float) -> list[int]:
    """Indices kept: between two kept vertices, keep the farthest one when it is
    more than ``tolerance`` from the segment joining them."""
    n = len(ring)
    keep = [False] * n
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        ax, ay = ring[i]
        dx, dy = ring[j][0] - ax, ring[j][1] - ay
        den = dx * dx + dy * dy
        best, k = -1.0, -1
        for m in range(i + 1, j):
            px, py = ring[m][0] - ax, ring[m][1] - ay
            t = 0.0 if den == 0.0 else min(max((px * dx + py * dy) / den, 0.0), 1.0)
            d = math.hypot(px - t * dx, py - t * dy)
            if d > best:
                best, k = d, m
        if best > tolerance:
            keep[k] = True
            stack += [(i, k), (k, j)]
    return [i for i, kept in enumerate(keep) if kept]


CROSSING = "crossing"


def _meeting(a, b, c, d):
    """Where segments ab and cd meet: None, the one point they touch in, or CROSSING."""
    def side(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    def on(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    sides = side(a, b, c), side(a, b, d), side(c, d, a), side(c, d, b)
    if (sides[0] < 0 < sides[1] or sides[1] < 0 < sides[0]) and (sides[2] < 0 < sides[3] or sides[3] < 0 < sides[2]):
        return CROSSING
    points = {tuple(r) for s, (p, q, r) in zip(sides, ((a, b, c), (a, b, d), (c, d, a), (c, d, b))) if s == 0 and on(p, q, r)}
    return None if not points else points.pop() if len(points) == 1 else CROSSING


def _inside(point, ring) -> bool:
    x, y = point
    found = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            found = not found
    return found


def is_valid_polygon(parts: list) -> bool:
    """Whether [part][ring][vertex] coordinates make a valid polygon.

    Rings are closed, have an area and do not meet themselves; holes lie inside
    their shell. Rings of one part may touch in points that leave its inside in
    one piece, and rings of other parts in any points; none cross or overlap.
    Segments are compared in order of their longitude, near ones only.
    """
    rings = [(number, ring) for number, part in enumerate(parts) for ring in part]
    segments = []
    for r, (number, ring) in enumerate(rings):
        ring = [v for k, v in enumerate(ring) if k == 0 or v != ring[k - 1]]  # repeated vertices are one
        rings[r] = number, ring
        x, y = ring[0]
        area = sum((a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y) for a, b in zip(ring, ring[1:]))
        if len(ring) < 4 or ring[0] != ring[-1] or area == 0.0:
            return False
        segments += [(min(a[0], b[0]), max(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1]), r, k, a, b)
                     for k, (a, b) in enumerate(zip(ring, ring[1:]))]
    touches, open_ = set(), []
    for s in sorted(segments):
        open_ = [t for t in open_ if t[1] >= s[0]]
        for t in open_:
            if t[3] < s[2] or t[2] > s[3]:
                continue
            met = _meeting(s[6], s[7], t[6], t[7])
            if met is None:
                continue
            if met == CROSSING:
                return False
            if s[4] == t[4]:
                if abs(s[5] - t[5]) not in (1, len(rings[s[4]][1]) - 2):  # not neighbours
                    return False
            elif rings[s[4]][0] == rings[t[4]][0]:
                touches |= {(s[4], met), (t[4], met)}
        open_.append(s)
    # rings and the points they touch in form a graph; a circle in it would cut the inside in two
    group = {}

    def top(x):
        while x in group:
            x = group[x]
        return x

    for r, point in touches:
        one, two = top(r), top((rings[r][0], point))
        if one == two:
            return False
        group[one] = two
    first = 0
    for part in parts:
        for r, hole in enumerate(part[1:], first + 1):
            free = next((v for v in hole if (r, tuple(v)) not in touches), None)
            if free is None or not _inside(free, part[0]):
                return False
        first += len(part)
    return True


def simplify_coordinates(coords: list, tolerance: float) -> list:
    """Simplify each ring; the original is returned when a ring would fall below
    four vertices or the result is not a valid polygon."""
    kept = [[[ring[i] for i in douglas_peucker(ring, tolerance)] for ring in part] for part in coords]
    if kept == coords or any(len(ring) < 4 for part in kept for ring in part) or not is_valid_polygon(kept):
        return coords
    return kept


def _to_lists(coords):
    return [[[list(v) for v in ring] for ring in part] for part in coords]


def simplify_geometry(geometry: Column, tolerance: float = 5e-7) -> Column:
    """Douglas-Peucker per ring, one geometry at a time, in Arrow batches."""
    if tolerance == 0:
        return geometry

    @F.pandas_udf(GEOMETRY_TYPE)
    def simplify(geom: pd.DataFrame) -> pd.DataFrame:
        types, coords = [], []
        for kind, c in zip(geom["type"], geom["coordinates"]):
            types.append(kind)
            if c is None or kind not in ("Polygon", "MultiPolygon"):
                coords.append(None if c is None else _to_lists(c))
            else:
                coords.append(simplify_coordinates(_to_lists(c), tolerance))
        return pd.DataFrame({"type": types, "coordinates": coords})

    return F.when(geometry.isNotNull(), simplify(geometry))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over the cluster's cores when the input has fewer
    partitions (e.g. one large file), ahead of CPU-heavy per-row Python."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2, key)
    return df


def simplify_features(shapes: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    if tolerance == 0:
        return shapes
    return spread(shapes, "shape_id").withColumn(
        "geometry", simplify_geometry(F.col("geometry"), tolerance))


def reduce_features(shapes: DataFrame, places: int = 6, tolerance: float = 5e-7) -> DataFrame:
    """Simplify every geometry, then round single-ring polygons."""
    return round_features(simplify_features(shapes, tolerance), places)


# ---- point in polygon ------------------------------------------------------

def _ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd rule with half-open edges, so a shared edge counts for one side."""
    def crosses(i):
        a, b = ring[i - 1], ring[i]
        ax, ay, bx, by = a[0], a[1], b[0], b[1]
        return (((ay > y) != (by > y))
                & (x < (bx - ax) * (y - ay) / (by - ay) + ax))

    hits = F.filter(F.sequence(F.lit(1), F.size(ring) - 1), crosses)
    return (F.size(hits) % 2) == 1


def contains_point(geometry: Column, x: Column, y: Column) -> Column:
    """Inside some part's exterior and inside none of that part's holes."""
    def in_part(part):
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        return _ring_contains(part[0], x, y) & ~F.exists(
            holes, lambda h: _ring_contains(h, x, y))

    return F.exists(geometry["coordinates"], in_part)


def locate_points(points: DataFrame, shapes: DataFrame, cell_size: float = 0.02) -> DataFrame:
    """Find the shape of the same county containing each point (a bulk spatial join).

    Each shape's bounding box is exploded into grid cells and points are
    equi-joined on (county, cell), so candidate pairs never form a cross
    product. Geometry joins the few candidates by shape_id afterwards. A
    point on a border shared by several shapes takes the lowest shape_id.

    ``points``: location_id, county, geometry (Point). ``shapes``:
    shape_id, county, precinct, geometry. Returns location_id, county,
    shape_id, precinct for every point with a geometry.
    """
    pts = (points.where(F.col("geometry").isNotNull())
           .select("location_id", "county",
                   F.col("geometry.coordinates")[0][0][0][0].alias("x"),
                   F.col("geometry.coordinates")[0][0][0][1].alias("y")))
    pts = pts.withColumn("cx", F.floor(F.col("x") / cell_size)).withColumn(
        "cy", F.floor(F.col("y") / cell_size))
    boxes = (shapes.where(F.col("geometry").isNotNull())
             .select("shape_id", "county", *bounds_columns(F.col("geometry"))))
    cells = (boxes
             .withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_lon") / cell_size),
                                                     F.floor(F.col("max_lon") / cell_size))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_lat") / cell_size),
                                                     F.floor(F.col("max_lat") / cell_size)))))
    candidates = (pts.join(cells, ["county", "cx", "cy"])
                  .where(F.col("x").between(F.col("min_lon"), F.col("max_lon"))
                         & F.col("y").between(F.col("min_lat"), F.col("max_lat")))
                  .select("location_id", "shape_id", "x", "y"))
    shape_geo = shapes.select("shape_id", "precinct", "geometry")
    inside = (candidates.join(shape_geo, "shape_id")
              .where(contains_point(F.col("geometry"), F.col("x"), F.col("y")))
              .groupBy("location_id")
              .agg(F.min_by(F.struct("shape_id", "precinct"), F.col("shape_id")).alias("s")))
    return (pts.select("location_id", "county").join(inside, "location_id", "left")
            .select("location_id", "county", "s.shape_id", "s.precinct"))
