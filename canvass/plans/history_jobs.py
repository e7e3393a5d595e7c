"""Delivery manifest, county history, deltas, alerts and published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import deliveries as D
from canvass.operators import history as H
from canvass.operators import precinct_history as PH
from canvass.plans.context import Run
from canvass.session import new_work_dir
from canvass.tables import MEMBER_TABLES


def list_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The delivered zip archives; fails when the inbox holds none."""
    return Run(spark, base).listed


def latest_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Per county, the newest archive by modification time."""
    return D.latest_delivery(Run(spark, base).listed)


def delivery_time_labels(spark: SparkSession, base: str) -> DataFrame:
    """Extract time from each archive name, the update label and file stamp."""
    return D.delivery_time_labels(Run(spark, base).listed)


def bad_delivery_names(spark: SparkSession, base: str) -> DataFrame:
    """Archives whose name gives no extract time."""
    return D.bad_delivery_names(Run(spark, base).listed)


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Archives that arrived after a newer extract of the same county."""
    return D.late_deliveries(Run(spark, base).listed)


def incomplete_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Archives lacking one or more member files."""
    run = Run(spark, base)
    raw = {name: getattr(run, name) for name in MEMBER_TABLES}  # only the ids are read
    return D.incomplete_deliveries(run.listed, raw)


def append_history(spark: SparkSession, base: str) -> DataFrame:
    """Imported summary lines followed by one row per published delivery."""
    return Run(spark, base).history


def snapshot_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Change since the previous history row, for every row."""
    return Run(spark, base).deltas


def regression_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts when cumulative county figures move the wrong way."""
    return H.regression_alerts(Run(spark, base).deltas)


def last_history_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each county's last two history rows."""
    return H.last_history_rows(Run(spark, base).history)


def county_method_trend(spark: SparkSession, base: str) -> DataFrame:
    """County turnout and method shares per published snapshot."""
    run = Run(spark, base)
    return H.county_method_trend(run.history, run.totals)


def publish_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each county's current published version and its number of versions."""
    return Run(spark, base).current


def statewide_totals(spark: SparkSession, base: str) -> DataFrame:
    """Current totals per county and overall."""
    run = Run(spark, base)
    return H.statewide_totals(run.current, run.totals)


def precinct_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Per precinct, change since the precinct's previous published snapshot."""
    run = Run(spark, base)
    return PH.precinct_deltas(run.reconciled, run.snapshot_order)


def precinct_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Precincts whose cumulative vote total fell since their previous snapshot."""
    return (precinct_deltas(spark, base).where(F.col("delta_total") < 0)
            .select("delivery_id", "precinct", "county", "prev_delivery_id", "delta_total"))


def precinct_method_trend(spark: SparkSession, base: str) -> DataFrame:
    """Voting-method shares per precinct and snapshot, and their shifts between snapshots."""
    run = Run(spark, base)
    return PH.method_trend(run.reconciled, run.snapshot_order)


def precinct_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge every published delivery into a stored table of each precinct's latest figures."""
    run = Run(spark, base)
    return PH.merge_current(PH.upsert_rows(run.reconciled, run.published),
                            new_work_dir(spark, "current-precincts"))
