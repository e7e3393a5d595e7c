"""Delivery-manifest and history jobs against independent SQL run by DuckDB."""

import pytest

from canvass.plans import history_jobs as jobs
from canvass.plans.sql import load
from tests.conftest import assert_same_rows, duck_views, scale_dir

QUERIES = [
    "list_deliveries", "latest_delivery", "delivery_time_labels", "bad_delivery_names",
    "late_deliveries", "incomplete_deliveries", "append_history", "snapshot_deltas",
    "regression_alerts", "last_history_rows", "county_method_trend", "publish_snapshot",
    "statewide_totals", "precinct_deltas", "precinct_regressions", "precinct_current_upsert",
    "precinct_method_trend",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, scale, name):
    base = scale_dir(scale)
    got = getattr(jobs, name)(spark, base)
    want = duck_views(base).sql(load(name)).df()
    assert_same_rows(got, want)
