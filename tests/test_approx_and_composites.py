"""Approximate views within their stated error, and site-in-precinct figures
against a brute-force composition of their parts."""

import math

import pandas as pd
import pytest

from canvass.plans import geometry_jobs, precinct_jobs, site_jobs
from tests.conftest import duck_views, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_turnout_quantiles_within_rank_error(spark, scale):
    base = scale_dir(scale)
    turnout = precinct_jobs.precinct_turnout(spark, base).select("delivery_id", "pctvote").toPandas()
    got = precinct_jobs.approx_turnout_quantiles(spark, base).toPandas().set_index("delivery_id")
    assert set(got.index) == set(turnout["delivery_id"])
    for delivery, group in turnout.groupby("delivery_id"):
        values = sorted(group["pctvote"])
        n = len(values)
        assert got.loc[delivery, "n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            allowed = {values[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got.loc[delivery, col] in allowed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_precinct_count_within_two_percent(spark, scale):
    base = scale_dir(scale)
    exact = duck_views(base).sql("""
        SELECT d.county, count(DISTINCT replace(replace(b.precinct, '.', ''), '-', '')) AS n
        FROM ballot_counts b JOIN deliveries d ON d.delivery_id = b.delivery_id
        WHERE b.precinct IS NOT NULL GROUP BY d.county""").df().set_index("county")["n"]
    got = precinct_jobs.approx_precinct_count(spark, base).toPandas().set_index("county")
    assert set(got.index) == set(exact.index)
    for county, n in exact.items():
        assert abs(got.loc[county, "precincts_est"] - n) <= 0.02 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_site_precinct_turnout_composes_its_parts(spark, scale):
    base = scale_dir(scale)
    sites = site_jobs.consolidate_sites(spark, base).select(
        "delivery_id", "address", "location_id", "votes").toPandas()
    located = geometry_jobs.locate_vote_centers(spark, base).select(
        "location_id", "shape_id", "precinct").toPandas()
    figures = precinct_jobs.attach_boundaries(spark, base).select(
        "delivery_id", "shape_id", "total_votes", "pctvote").toPandas()
    want = (sites.merge(located, on="location_id", how="left")
            .merge(figures, on=["delivery_id", "shape_id"], how="left"))
    got = geometry_jobs.site_precinct_turnout(spark, base).toPandas()
    assert len(got) == len(sites)
    key = ["delivery_id", "address"]
    merged = got.merge(want, on=key, suffixes=("", "_w"))
    assert len(merged) == len(got)
    for a, b in [("site_votes", "votes"), ("shape_id", "shape_id_w"),
                 ("precinct_total_votes", "total_votes"), ("pctvote", "pctvote_w")]:
        left, right = merged[a], merged[b]
        same = (left.isna() & right.isna()) | (left == right)
        assert same.all(), a
