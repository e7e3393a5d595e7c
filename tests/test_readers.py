"""Readers on small files and rows made up for the test."""

import io
import tempfile
import zipfile
from pathlib import Path

from canvass.functions import parse_wallclock
from canvass.operators import approx
from canvass.sources import shapefiles, workbooks


def test_allocation_columns_follow_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="canvass-csv-")
    Path(folder, "Ashby.csv").write_text("vote_center_sos_id,size,bmd_allocated,epollbook_allocated\n1,SMALL,5,2\n")
    Path(folder, "Brill.csv").write_text("epollbook_allocated,bmd_allocated,size,vote_center_sos_id\n3,7,,2\n")
    rows = workbooks.read_allocation_csv(spark, folder).collect()
    assert {(r.vote_center_sos_id, r.county, r["size"], r.bmd_allocated, r.epollbook_allocated) for r in rows} == {
        (1, "Ashby", "SMALL", 5, 2), (2, "Brill", None, 7, 3)}


def square(low, high, shell=True):
    ring = [[low, low], [low, high], [high, high], [high, low], [low, low]]  # clockwise, as shells are stored
    return ring if shell else ring[::-1]


def test_a_hole_belongs_to_the_smallest_shell_around_it():
    rings = [square(0, 10), square(1, 9, False), square(2, 8), square(3, 7, False)]
    parts = shapefiles.assemble_polygon(rings)["coordinates"]
    assert [[min(p[0] for p in ring) for ring in part] for part in parts] == [[0, 1], [2, 3]]


def test_extract_times_are_strict(spark):
    good, bad = "2026-11-04 10:20:59.999", ["2026-11-04 10:20:60.000", "2026-11-04 10:20:59.999\n", "27:56.4", None]
    rows = spark.createDataFrame([(t,) for t in [good, *bad]], "t string").select("t", parse_wallclock("t").alias("at")).collect()
    assert [r.t for r in rows if r["at"] is not None] == [good]


def test_counties_without_precinct_keys_count_zero(spark):
    ballots = spark.createDataFrame([(1, "0012.A"), (1, "0012A"), (2, None)], "delivery_id long, precinct string")
    manifest = spark.createDataFrame([(1, "Ashby"), (2, "Brill"), (3, "Cole")], "delivery_id long, county string")
    assert {r.county: r.precincts_est for r in approx.precinct_count(ballots, manifest).collect()} == {"Ashby": 1, "Brill": 0}
