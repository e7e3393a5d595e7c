"""Refresh jobs: status tables against SQL, idempotent publishing, GeoJSON round trip."""

import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from canvass.plans import refresh
from canvass.plans.sql import load
from tests.conftest import  scale_dir


def test_boundaries_are_reduced_anew_for_other_shapes_or_parameters(spark):
    out = refresh.Layout(tempfile.mkdtemp(prefix="canvass-reduced-"))
    shapes = spark.read.parquet(scale_dir("sf0.001") + "/precinct_shapes.parquet").where("geometry IS NOT NULL")

    def reduced(rows, *reduction):
        run = refresh.SiteRun(spark, "", overrides={"precinct_shapes": rows})
        return refresh.reduced_boundaries(run, out, *reduction)

    first = reduced(shapes)
    assert reduced(shapes).inputFiles() == first.inputFiles()
    assert reduced(shapes, (2, 1e-3)).inputFiles() != first.inputFiles()
    fewer = shapes.where("shape_id % 2 = 0")
    assert reduced(fewer).count() == fewer.count() < first.count()
    assert reduced(shapes, None).exceptAll(shapes.select("shape_id", "county", "precinct", "geometry")).isEmpty()


def test_documents_parse_whole_with_the_county_last(spark):
    root = tempfile.mkdtemp(prefix="canvass-geo-")
    status = refresh.refresh_backfill_to(spark, scale_dir("sf0.001"), root).where("status = 'published'").collect()
    for folder, name, rows in [("precinct_documents", "precinct", "precinct_rows"), ("site_documents", "Address", "site_rows")]:
        found = {r.delivery_id: json.loads(r.value) for r in spark.read.text(f"{root}/{folder}", wholetext=True).collect()}
        assert {d: len(doc["features"]) for d, doc in found.items()} == {r.delivery_id: r[rows] for r in status}
        for r in status:
            features = found[r.delivery_id]["features"]
            names = [f["properties"][name] for f in features]
            if name == "precinct":
                assert names[-1] == r.county and features[-1]["geometry"] is None and r.county not in names[:-1]
            else:
                assert names == sorted(names)
    with open(glob.glob(f"{root}/site_documents/version=*/delivery_id={status[0].delivery_id}/*.txt")[0], encoding="utf-8") as text:
        assert json.load(text)["type"] == "FeatureCollection"


def test_current_layer_holds_one_version_per_county(spark):
    root = tempfile.mkdtemp(prefix="canvass-current-")
    refresh.refresh_backfill_to(spark, scale_dir("sf0.001"), root)
    layer = refresh.current_layer(spark, root, "precinct_layer")
    per_county = layer.groupBy("county").agg(F.countDistinct("delivery_id").alias("n")).collect()
    assert per_county and all(r.n == 1 for r in per_county)
    current = {r.current_delivery_id for r in refresh.published_table(spark, root, "current").collect()}
    assert {r.delivery_id for r in layer.select("delivery_id").distinct().collect()} <= current


def test_what_several_published_tables_share_is_computed_once(spark):
    base = scale_dir("sf0.001")
    run = refresh.SiteRun(spark, base)
    refresh.publish(run, tempfile.mkdtemp(prefix="canvass-shared-"), run.precinct_shapes)
    for rows in (run.turnout, run.shares, run.published, run.site_layer):
        assert rows.inputFiles() and not [f for f in rows.inputFiles() if "-sums-" in f or f.startswith(f"file://{base}")]
