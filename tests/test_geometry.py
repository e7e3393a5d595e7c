"""Geometry jobs: SQL checks, laws of simplification and rounding, brute-force
point in polygon."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.operators import geometry as G
from canvass.operators.borders import simplify_borders
from canvass.plans import geometry_jobs as jobs
from canvass.plans.sql import load
from tests.conftest import assert_same_rows, duck_views, scale_dir

GEOM = "struct<type:string,coordinates:array<array<array<array<double>>>>>"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["feature_bounds", "turnout_classes", "class_legend"])
def test_matches_sql(spark, scale, name):
    base = scale_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, base), duck_views(base).sql(load(name)).df())


def _floats(v):
    return [_floats(x) for x in v] if isinstance(v, list) else float(v)


def shapes_df(spark, rows):
    rows = [(i, c, p, None if g is None else (g[0], _floats(g[1]))) for i, c, p, g in rows]
    return spark.createDataFrame(rows, f"shape_id long, county string, precinct string, geometry {GEOM}")


def test_simplify_worked_examples(spark):
    near = [[[[0, 0], [0.5, 1e-7], [1, 0], [1, 1], [0, 1], [0, 0]]]]
    far = [[[[0, 0], [0.5, 1e-3], [1, 0], [1, 1], [0, 1], [0, 0]]]]
    df = shapes_df(spark, [(1, "C", "1", ("Polygon", near)), (2, "C", "2", ("Polygon", far)),
                           (3, "C", "3", None)])
    got = {r.shape_id: r.geometry for r in G.simplify_features(df, 5e-7).collect()}
    assert [list(v) for v in got[1].coordinates[0][0]] == [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    assert len(got[2].coordinates[0][0]) == 6
    assert got[3] is None
    assert G.simplify_features(df, 0).collect() == df.collect()


def test_simplify_keeps_original_when_ring_collapses(spark):
    thin = [[[[0, 0], [1, 1e-8], [2, 0], [1, -1e-8], [0, 0]]]]
    df = shapes_df(spark, [(1, "C", "1", ("Polygon", thin))])
    out = G.simplify_features(df, 1e-3).collect()[0].geometry
    assert [list(v) for v in out.coordinates[0][0]] == _floats(thin[0][0])


SQUARE = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]


@pytest.mark.parametrize("parts, valid", [
    ([[SQUARE]], True),
    ([[SQUARE, [[0, 5], [3, 4], [3, 6], [0, 5]]]], True),  # a hole that touches its shell in one point
    ([[SQUARE, [[0, 5], [5, 0], [6, 6], [0, 5]]]], False),  # two points: the inside falls in two
    ([[SQUARE, [[0, 5], [5, 4], [5, 6], [0, 5]], [[5, 5], [10, 5], [8, 7], [5, 5]]]], False),  # cut by two holes
    ([[SQUARE, [[2, 2], [4, 2], [4, 4], [2, 2]], [[4, 4], [6, 4], [6, 6], [4, 4]]]], True),  # holes that touch
    ([[SQUARE, [[11, 5], [12, 4], [12, 6], [11, 5]]]], False),  # outside
    ([[SQUARE, [[8, 5], [12, 4], [12, 6], [8, 5]]]], False),  # crossing
    ([[[[0, 0], [10, 10], [10, 0], [0, 10], [0, 0]]]], False),  # bow tie
    ([[[[0, 0], [10, 0], [10, 10], [10, 15], [10, 10], [0, 10], [0, 0]]]], False),  # spike
    ([[[[0, 0], [5, 0], [5, 0], [10, 0], [10, 10], [0, 0]]]], True),  # repeated vertex
    ([[[[0, 0], [5, 5], [10, 10], [0, 0]]]], False),  # no area
    ([[SQUARE], [[[10, 10], [20, 10], [20, 20], [10, 10]]]], True),  # parts that touch
    ([[SQUARE], [[[10, 2], [20, 2], [10, 8], [10, 2]]]], False)])  # parts that share a border
def test_valid_polygons(parts, valid):
    assert G.is_valid_polygon(_floats(parts)) == valid


def test_a_touching_hole_does_not_stop_simplification():
    shell = [[0, 0], [4, 1e-9], [10, 0], [10, 10], [0, 10], [0, 5], [0, 0]]
    hole = [[0, 5], [3, 4], [3, 6], [0, 5]]
    assert [4, 1e-9] not in G.simplify_coordinates(_floats([[shell, hole]]), 5e-7)[0][0]


def test_long_rings_take_seconds():
    n = 100_000
    ring = [[math.cos(2 * math.pi * k / n), math.sin(2 * math.pi * k / n) * (1 + 1e-3 * (k % 2))] for k in range(n)]
    start = time.perf_counter()
    kept = G.simplify_coordinates([[ring + ring[:1]]], 1e-6)
    assert len(kept[0][0]) > n / 2 and time.perf_counter() - start < 60


def _seg_dist(p, a, b):
    p, a, b = map(np.asarray, (p, a, b))
    ab = b - a
    den = ab @ ab
    t = 0.0 if den == 0 else min(1.0, max(0.0, (p - a) @ ab / den))
    return float(np.hypot(*(p - (a + t * ab))))


def _check_laws(before, after, tol):
    assert after.type == before.type
    assert len(after.coordinates) == len(before.coordinates)
    for pin, pout in zip(before.coordinates, after.coordinates):
        assert len(pin) == len(pout)
        for rin, rout in zip(pin, pout):
            rin = [tuple(v) for v in rin]
            rout = [tuple(v) for v in rout]
            assert rout[0] == rin[0] and rout[-1] == rout[0] and len(rout) >= 4
            it = iter(rin)
            assert all(v in it for v in rout), "not a subsequence"
            for v in set(rin) - set(rout):
                assert min(_seg_dist(v, rout[i], rout[i + 1]) for i in range(len(rout) - 1)) <= tol


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_simplify_laws_on_tables(spark, scale):
    before = {r.shape_id: r.geometry for r in
              jobs.round_boundaries(spark, scale_dir(scale), places=0).collect()}
    after = jobs.simplify_boundaries(spark, scale_dir(scale)).collect()
    assert len(after) == len(before)
    dropped = 0
    for r in after:
        b = before[r.shape_id]
        if b is None:
            assert r.geometry is None
            continue
        _check_laws(b, r.geometry, 5e-7)
        dropped += sum(len(x) for p in b.coordinates for x in p) - sum(
            len(x) for p in r.geometry.coordinates for x in p)
    assert dropped > 0


def _vertices(g):
    return {tuple(v) for part in g.coordinates for ring in part for v in ring}


@pytest.mark.parametrize("scale, tolerance", [("sf0.001", 5e-7), ("odd", 2e-3)])
def test_shared_borders_stay_shared(spark, scale, tolerance):
    """A vertex stays in all polygons that have it or in none; dropped ones lie near the new border."""
    before = {r.shape_id: r for r in jobs.round_boundaries(spark, scale_dir(scale), places=0).collect()}
    after = {r.shape_id: r for r in jobs.simplify_shared_borders(spark, scale_dir(scale), tolerance).collect()}
    assert before.keys() == after.keys()
    kept, gone = set(), set()
    for k, r in before.items():
        if r.geometry is None:
            assert after[k].geometry is None
            continue
        new = after[k].geometry
        assert new.type == r.geometry.type and [len(p) for p in new.coordinates] == [len(p) for p in r.geometry.coordinates]
        for old_part, part in zip(r.geometry.coordinates, new.coordinates):
            for old, ring in zip(old_part, part):
                assert ring[0] == ring[-1] and len(ring) >= 4 and {tuple(v) for v in ring} <= {tuple(v) for v in old}
                for v in {tuple(v) for v in old} - {tuple(v) for v in ring}:
                    assert min(_seg_dist(v, a, b) for a, b in zip(ring, ring[1:])) <= tolerance * (1 + 1e-9)
        kept |= {(r.county, v) for v in _vertices(new)}
        gone |= {(r.county, v) for v in _vertices(r.geometry) - _vertices(new)}
    assert gone and not kept & gone


def test_a_polygon_that_would_collapse_keeps_its_borders_on_both_sides(spark):
    thin = [[0, 0], [5, 1e-3], [10, 0], [5, -1e-3], [0, 0]]
    above = [[0, 0], [5, 1e-3], [10, 0], [10, 10], [5, 10], [0, 10], [0, 0]]
    df = shapes_df(spark, [(1, "C", "1", ("Polygon", [[thin]])), (2, "C", "2", ("Polygon", [[above]]))])
    found = {r.shape_id: _vertices(r.geometry) for r in simplify_borders(df, 0.01).collect()}
    assert found[1] == {tuple(v) for v in thin} and (5, 1e-3) in found[2] and (5, 10) not in found[2]


def test_round_matches_python_round(spark):
    base = scale_dir("sf0.001")
    raw = {r.shape_id: r.geometry for r in jobs.round_boundaries(spark, base, places=0).collect()}
    for r in jobs.round_boundaries(spark, base, places=6).collect():
        g = raw[r.shape_id]
        if g is None:
            assert r.geometry is None
        elif g.type == "Polygon" and len(g.coordinates) == 1 and len(g.coordinates[0]) == 1:
            want = [[[[round(x, 6) for x in v] for v in ring] for ring in part]
                    for part in g.coordinates]
            assert [[[list(v) for v in ring] for ring in part] for part in r.geometry.coordinates] == want
        else:
            assert r.geometry == g


def test_round_worked_example(spark):
    df = shapes_df(spark, [(1, "C", "1", ("Polygon", [[[[-118.12345678, 34.98765432], [0, 0],
                                                         [1, 0], [-118.12345678, 34.98765432]]]]))])
    v = G.round_features(df, 6).collect()[0].geometry.coordinates[0][0][0]
    assert list(v) == [-118.123457, 34.987654]


def test_reduce_is_round_of_simplify(spark):
    base = scale_dir("sf0.001")
    simplified = G.round_features(jobs.simplify_boundaries(spark, base), 6)
    assert sorted(jobs.reduce_boundaries(spark, base).collect()) == sorted(simplified.collect())


def _pip(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _contains(geom, x, y):
    return any(_pip(x, y, part[0]) and not any(_pip(x, y, h) for h in part[1:])
               for part in geom.coordinates)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_locate_matches_brute_force(spark, scale):
    base = scale_dir(scale)
    shapes = spark.read.parquet(f"{base}/precinct_shapes.parquet").collect()
    points = spark.read.parquet(f"{base}/vote_centers.parquet").collect()
    got = {r.location_id: r.shape_id for r in jobs.locate_vote_centers(spark, base).collect()}
    want = {}
    for p in points:
        if p.geometry is None:
            continue
        x, y = p.geometry.coordinates[0][0][0]
        hits = [s.shape_id for s in shapes if s.county == p.county and s.geometry is not None
                and _contains(s.geometry, x, y)]
        want[p.location_id] = min(hits) if hits else None
    assert got == want
    assert any(v is not None for v in want.values())


def test_locate_holes_and_shared_edges(spark):
    holed = ("Polygon", [[[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
                          [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]]])
    enclave = ("Polygon", [[[[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]])
    right = ("Polygon", [[[[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]]])
    shapes = shapes_df(spark, [(1, "C", "A", holed), (2, "C", "B", enclave),
                               (3, "C", "R", right), (4, "D", "X", enclave)])
    pts = spark.createDataFrame(
        [(10, "C", ("Point", [[[[2.0, 2.0]]]])), (11, "C", ("Point", [[[[0.5, 0.5]]]])),
         (12, "C", ("Point", [[[[4.0, 2.0]]]])), (13, "C", ("Point", [[[[9.0, 9.0]]]])),
         (14, "C", None)],
        f"location_id long, county string, geometry {GEOM}")
    got = {r.location_id: r.shape_id for r in G.locate_points(pts, shapes, cell_size=1.0).collect()}
    assert got[10] == 2 and got[11] == 1 and got[12] in (1, 3) and got[13] is None
    assert 14 not in got
