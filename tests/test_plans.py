"""Physical plan shapes: single scans, no joins in the pivot, Python only where needed."""

import re

from canvass.operators import ballots as B
from canvass.plans import geometry_jobs, precinct_jobs, site_jobs
from canvass.tables import Tables
from tests.conftest import scale_dir

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_sums_scan_once_without_joins(spark):
    t = Tables(spark, scale_dir("sf0.001"))
    plan = plan_of(B.ballot_line_sums(t.ballot_counts))
    assert len(re.findall(r"ballot_counts\.parquet", plan)) == 1
    assert "Join" not in plan
    assert "voter_county" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_pivot_scans_once_and_has_no_join(spark):
    plan = plan_of(precinct_jobs.pivot_ballots(spark, scale_dir("sf0.001")))
    assert "Join" not in plan
    assert len(re.findall(r"ballot_counts\.parquet", plan)) == 1


def test_reports_stay_in_the_jvm(spark):
    base = scale_dir("sf0.001")
    for df in [precinct_jobs.precinct_report(spark, base), site_jobs.site_report(spark, base),
               geometry_jobs.locate_vote_centers(spark, base)]:
        assert not re.search(PYTHON_NODES, plan_of(df))
    assert re.search(PYTHON_NODES, plan_of(geometry_jobs.simplify_boundaries(spark, base)))


def test_report_reads_no_raw_member_table(spark):
    plan = plan_of(precinct_jobs.precinct_report(spark, scale_dir("sf0.001")))
    assert "ballot_counts.parquet" not in plan
    assert "voter_registrations.parquet" not in plan


def test_history_reads_each_raw_member_table_once(spark):
    from canvass.plans import history_jobs

    plan = plan_of(history_jobs.append_history(spark, scale_dir("sf0.001")))
    assert "ballot_counts.parquet" not in plan
    assert len(re.findall(r"center_ballots\.parquet", plan)) <= 1
