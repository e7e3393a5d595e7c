"""Places, areas and days against brute force and plain graph searches."""

import math
import random
from collections import Counter, defaultdict

import pytest

from canvass.operators import areas, nearest
from canvass.operators import sites as sites_of
from canvass.operators.outlines import merged_outlines, surrounding_shells
from canvass.plans import geometry_jobs, history_jobs, map_jobs, precinct_jobs, site_jobs
from tests.conftest import duck_views, scale_dir


def _km(a, b):
    (x1, y1), (x2, y2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_sites_equal_brute_force(spark):
    """Also across the date line, near a pole, on equal places and with the only site far away."""
    draw = random.Random(4)
    spots = {"near": lambda: (draw.gauss(-120, 0.3), draw.gauss(37, 0.3)), "line": lambda: (draw.choice([-1, 1]) * (180 - draw.random()), draw.gauss(0, 1)),
             "polar": lambda: (draw.uniform(-180, 180), draw.uniform(80, 90)), "wide": lambda: (draw.uniform(-180, 180), draw.uniform(-90, 90))}
    sites = [(k, c, *spots[c]()) for k, c in enumerate(list(spots) * 12)] + [(100, "alone", 170.0, -60.0)]
    sites += [(200 + k, c, x, y) for k, (_, c, x, y) in enumerate(sites[:6])]  # equally near: the lower id wins
    places = [(k, c, *spots[c]()) for k, c in enumerate(list(spots) * 40)] + [(900, "alone", -10.0, 60.0), (901, "no site", 1.0, 1.0), (902, "near", None, None)]
    places += [(903, "near", sites[0][2], sites[0][3])]
    found = nearest.nearest_sites(spark.createDataFrame(places, "id long, county string, x double, y double"),
                                  spark.createDataFrame(sites, "location_id long, county string, x double, y double")).collect()
    want = {p: min((_km((x, y), s[2:]), s[0]) for s in sites if s[1] == c) for p, c, x, y in places if c != "no site" and x is not None}
    assert {r["id"]: r["location_id"] for r in found} == {p: s for p, (_, s) in want.items()}
    assert all(abs(r["distance_km"] - want[r["id"]][0]) < 1e-6 for r in found)


def _segments(geometry):
    rings = [ring for part in geometry["coordinates"] for ring in part]
    return {frozenset(map(tuple, pair)) for ring in rings for pair in zip(ring, ring[1:]) if pair[0] != pair[1]}


def test_turnout_areas_equal_a_graph_search(spark):
    base = scale_dir("sf0.001")
    found = {r["shape_id"]: r for r in map_jobs.turnout_areas(spark, base).collect()}
    shapes = {r["shape_id"]: r for r in spark.read.parquet(f"{base}/precinct_shapes.parquet").collect()}
    current = {r["current_delivery_id"] for r in history_jobs.publish_snapshot(spark, base).collect()}
    rows = {r["shape_id"]: r for r in geometry_jobs.turnout_classes(spark, base).collect() if r["delivery_id"] in current}
    figures = {r["shape_id"]: r for r in precinct_jobs.attach_boundaries(spark, base).collect() if r["delivery_id"] in current}
    assert set(found) == set(rows)
    along = defaultdict(set)
    for k in rows:
        for s in _segments(shapes[k]["geometry"]) if shapes[k]["geometry"] else ():
            along[shapes[k]["county"], s, rows[k]["class"]].add(k)
    near = defaultdict(set)
    for group in along.values():
        for k in group:
            near[k] |= group
    left = set(rows)
    while left:
        area, todo = set(), [min(left)]
        while todo:
            k = todo.pop()
            if k not in area:
                area.add(k)
                todo += near[k]
        left -= area
        total = lambda c: sum(figures[k][c] or 0 for k in area)
        for k in area:
            assert tuple(found[k])[2:] == (rows[k]["class"], min(area), len(area), total("active_voters"), total("total_votes"))
    assert max(r["area_precincts"] for r in found.values()) > 1


def test_touching_at_a_point_is_not_a_border(spark):
    square = lambda x, y: [[[[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]]]
    rows = [(1, "A", ("Polygon", square(0.0, 0.0))), (2, "A", ("Polygon", square(1.0, 1.0))), (3, "A", ("Polygon", square(2.0, 1.0))),
            (4, "A", None), (5, "B", ("Polygon", square(0.0, 0.0)))]
    shapes = spark.createDataFrame(rows, "shape_id long, county string, geometry struct<type: string, coordinates: array<array<array<array<double>>>>>")
    classes = spark.createDataFrame([(k, 7) for k in range(1, 6)], "shape_id long, class long")
    found = {r["shape_id"]: r["area_id"] for r in areas.connected_areas(shapes, classes).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}


def _check_outline(geometry, shapes):
    """The outline's segments are those of one precinct only; holes lie with a shell; the area adds up."""
    count = Counter(s for shape in shapes for s in _segments(shape))
    rings = [ring for part in geometry["coordinates"] for ring in part]
    own = [frozenset(map(tuple, pair)) for ring in rings for pair in zip(ring, ring[1:])]
    assert sorted(map(sorted, own)) == sorted(sorted(s) for s, n in count.items() if n == 1)
    area = lambda g: sum((1 if k == 0 else -1) * abs(sum((a[0] - r[0][0]) * (b[1] - r[0][1]) - (b[0] - r[0][0]) * (a[1] - r[0][1])
                                                         for a, b in zip(r, r[1:]))) for part in g["coordinates"] for k, r in enumerate(part))
    assert all(r[0] == r[-1] for r in rings) and area(geometry) == pytest.approx(sum(map(area, shapes)))
    assert geometry["type"] == ("Polygon" if len(geometry["coordinates"]) == 1 else "MultiPolygon")


def test_outlines_of_a_made_up_county(spark):
    """A block with a hole that no precinct fills, one that a precinct fills, and an island."""
    def square(x, y, turned):
        ring = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
        return ("Polygon", [[ring[::-1] if turned else ring]])
    cells = [(float(x), float(y)) for x in range(5) for y in range(4) if (x, y) not in ((1, 1), (3, 2))] + [(9.0, 9.0)]
    rows = [(k, "A", square(x, y, k % 2)) for k, (x, y) in enumerate(cells)] + [(99, "A", None), (100, "B", None)]
    shapes = spark.createDataFrame(rows, "shape_id long, county string, geometry struct<type: string, coordinates: array<array<array<array<double>>>>>")
    found = merged_outlines(shapes).collect()
    assert [r["county"] for r in found] == ["A"] and sorted(map(len, found[0]["geometry"]["coordinates"])) == [1, 3]
    _check_outline(found[0]["geometry"], [r["geometry"] for r in shapes.where("shape_id < 99").collect()])


def test_holes_find_the_shells_around_them(spark):
    """Made-up rings: a shell, an island in its hole, and a hole in that island; a ring of another county lies around all."""
    def square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]
    shells = spark.createDataFrame([(1, "A", square(0.0, 9.0)), (2, "A", square(3.0, 6.0)), (3, "B", square(-1.0, 10.0))],
                                   "id long, county string, ring array<array<double>>")
    holes = spark.createDataFrame([(10, "A", square(2.0, 7.0)), (11, "A", square(4.0, 5.0)), (12, "A", square(20.0, 21.0))],
                                  "hole_id long, county string, hole array<array<double>>")
    assert {tuple(r) for r in surrounding_shells(holes, shells).collect()} == {(10, 1), (11, 1), (11, 2)}


def test_county_layer(spark):
    base = scale_dir("odd")
    shapes = defaultdict(list)
    for r in spark.read.parquet(f"{base}/precinct_shapes.parquet").collect():
        shapes[r["county"]] += [r["geometry"]] if r["geometry"] else []
    current = {r["county"]: r["current_delivery_id"] for r in history_jobs.publish_snapshot(spark, base).collect()}
    found = map_jobs.statewide_county_layer(spark, base).collect()
    assert {r["county"]: (r["n_shapes"], r["current_delivery_id"]) for r in found} == {c: (len(g), current.get(c)) for c, g in shapes.items()}
    for r in found:
        if shapes[r["county"]]:
            _check_outline(r["geometry"], shapes[r["county"]])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggested_names_equal_all_comparisons(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("AB\u00d1 ") for _ in range(draw.randint(0, 12)))
    sites = [(draw.choice("XY"), word()) for _ in range(60)] + [("X", None)]
    names = [(draw.choice("XYZ"), word()) for _ in range(80)] + [("X", "Q" * 9)]
    found = sites_of.suggest_names(spark.createDataFrame(names, "county string, name string"), spark.createDataFrame(sites, "county string, name string"))
    want = set()
    for county, name in set(names):
        known = {s: _edits(name, s) for c, s in sites if c == county and s is not None}
        want |= {(county, name, s, d) for s, d in known.items() if d == min(known.values())} or {(county, name, None, None)}
    got = [tuple(r) for r in found.select("county", "name", "suggestion", "distance").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_suggestions_cover_all_unmatched_names(spark):
    base = scale_dir("odd")
    found = map_jobs.suggest_site_names(spark, base).collect()
    county = {r["delivery_id"]: r["county"] for r in spark.read.parquet(f"{base}/deliveries.parquet").collect()}
    want = defaultdict(list)
    for r in site_jobs.unmatched_site_votes(spark, base).where("reason = 'no_site'").collect():
        want[county[r["delivery_id"]], r["name"]].append(r["votes"])
    assert {(r["county"], r["name"]): (r["n_deliveries"], r["max_votes"]) for r in found} == {k: (len(v), max(v)) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["odd"])
def test_places_and_days_add_up(spark, scale):
    base = scale_dir(scale)
    nearest_rows = map_jobs.nearest_vote_center(spark, base).collect()
    shapes = spark.read.parquet(f"{base}/precinct_shapes.parquet").count()
    assert len(nearest_rows) == len({r["shape_id"] for r in nearest_rows}) == shapes
    catchments = map_jobs.vote_center_catchments(spark, base).collect()
    current = {r["county"]: r["current_delivery_id"] for r in history_jobs.publish_snapshot(spark, base).collect()}
    address = dict(duck_views(base).sql("SELECT location_id, address FROM vote_centers WHERE address IS NOT NULL").fetchall())
    living = [r for r in nearest_rows if r["location_id"] in address and r["county"] in current]
    assert sum(r["precincts"] for r in catchments) == len(living)
    assert sum(r["active_voters"] for r in catchments) == sum(r["active_voters"] or 0 for r in living)

    days = map_jobs.county_daily_ballots(spark, base).collect()
    lines = duck_views(base).sql("SELECT DISTINCT delivery_id, line_no, vote_date, votes FROM center_ballots WHERE vote_date IS NOT NULL").fetchall()
    votes = defaultdict(int)
    for delivery, _, day, n in lines:
        votes[delivery, day] += n or 0
    assert {(current[r["county"]], r["vote_date"]): r["votes"] for r in days} == {k: n for k, n in votes.items() if k[0] in current.values()}
    for r in days:
        assert r["cumulative_votes"] == sum(n for (d, day), n in votes.items() if d == current[r["county"]] and day <= r["vote_date"])

    daily = {(r["delivery_id"], r["name"], r["vote_date"]): r["votes"] for r in site_jobs.site_daily_totals(spark, base).collect()}
    history = sorted((r["county"], r["seq"], r["ref"]) for r in history_jobs.append_history(spark, base).collect() if r["source"] == "delivery")
    want = set()
    for (county, _, before), (other, _, after) in zip(history, history[1:]):
        if county == other:
            for name, day in {k[1:] for k in daily if k[0] in (before, after)}:
                old, new = daily.get((before, name, day)), daily.get((after, name, day))
                if old != new:
                    want.add((after, name, day, county, before, "added" if old is None else "removed" if new is None else "changed", old, new))
    assert {tuple(r) for r in map_jobs.site_day_revisions(spark, base).collect()} == want
