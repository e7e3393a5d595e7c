"""The county history: imported summary lines plus one row per published snapshot,
and the deltas and alerts computed over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import parse_wallclock, percent

HISTORY_COLUMNS = ["county", "seq", "source", "ref", "active_voters", "total_votes", "cvr",
                   "extract_ts_raw", "extract_ts"]

# Alerts on consecutive history rows: (alert, condition on the deltas).
ALERTS = [
    ("cvr_exceeds_votes", lambda: F.col("delta_cvr") > F.col("delta_total")),
    ("registered_decreased", lambda: F.col("delta_active") < 0),
    ("votes_decreased", lambda: F.col("delta_total") < 0),
    ("cvr_decreased", lambda: F.col("delta_cvr") < 0),
]


def delivery_history_rows(published: DataFrame, totals: DataFrame,
                          extract: DataFrame) -> DataFrame:
    """One history row per published delivery, with its ordering keys.

    ``published`` carries delivery_id, county, snapshot_time and
    modification_time; ``totals`` is county_totals; ``extract`` is extract_time.
    """
    return (published.select("delivery_id", "county", "snapshot_time", "modification_time")
            .join(totals.select("delivery_id", "active_voters", "total_votes", "cvr"),
                  "delivery_id", "left")
            .join(extract.select("delivery_id", "extract_ts_raw"), "delivery_id", "left")
            .select("county", F.lit("delivery").alias("source"),
                    F.col("delivery_id").alias("ref"), "active_voters", "total_votes", "cvr",
                    "extract_ts_raw",
                    F.lit(1).alias("_kind"), F.col("snapshot_time").alias("_t1"),
                    F.col("modification_time").alias("_t2")))


def imported_history_rows(history_lines: DataFrame) -> DataFrame:
    """The earlier county summary file, one row per line, repeats kept."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    return history_lines.select(
        F.col("area").alias("county"), F.lit("import").alias("source"),
        F.col("line_no").alias("ref"), "active_voters", "total_votes", "cvr", "extract_ts_raw",
        F.lit(0).alias("_kind"), null_ts.alias("_t1"), null_ts.alias("_t2"))


def append_history(history_lines: DataFrame, delivery_rows: DataFrame) -> DataFrame:
    """Imported lines first (by line number), then deliveries in snapshot order.

    seq numbers a county's rows from 1. A county's history is a few dozen
    rows, so one window partition per county is small.
    """
    rows = imported_history_rows(history_lines).unionByName(delivery_rows)
    order = Window.partitionBy("county").orderBy("_kind", "_t1", "_t2", "ref")
    return rows.select(
        "county", F.row_number().over(order).cast("long").alias("seq"), "source", "ref",
        "active_voters", "total_votes", "cvr", "extract_ts_raw",
        parse_wallclock("extract_ts_raw").alias("extract_ts"))


def snapshot_deltas(history: DataFrame) -> DataFrame:
    """Change since the row with seq one lower in the same county; null for the first."""
    prev = Window.partitionBy("county").orderBy("seq")

    def delta(c: str) -> F.Column:
        return F.col(c) - F.lag(c).over(prev)

    return history.select("county", "seq", "ref",
                          delta("active_voters").alias("delta_active"),
                          delta("total_votes").alias("delta_total"),
                          delta("cvr").alias("delta_cvr"))


def regression_alerts(deltas: DataFrame) -> DataFrame:
    """One row per alert that holds; a comparison with a null delta raises nothing."""
    raised = F.array_compact(F.array(*[
        F.when(cond(), F.lit(name)) for name, cond in ALERTS]))
    return (deltas.select("county", "seq", "ref", F.explode(raised).alias("alert")))


def refresh_figures(history: DataFrame, precinct_rejects: DataFrame, site_rejects: DataFrame,
                    allocation_rejects: DataFrame) -> DataFrame:
    """What to review after a refresh, one row per published delivery.

    Counts of dropped precincts by reason, of site names and equipment rows
    without a site (the latter per county), changes since the county's
    previous history row, and the names of the alerts these raise.
    """
    reasons = {"no_registration": "unregistered", "overvoted": "overvoted", "no_polygon": "unmapped"}
    precincts = precinct_rejects.groupBy("delivery_id").agg(*[
        F.count_if(F.col("reason") == reason).alias(name) for name, reason in reasons.items()])
    sites = site_rejects.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("unmatched_sites"))
    equipment = allocation_rejects.groupBy("county").agg(
        F.count(F.lit(1)).alias("unmatched_allocations"))
    counts = [*reasons, "unmatched_sites", "unmatched_allocations"]
    raised = F.array_compact(F.array(*[F.when(cond(), F.lit(name)) for name, cond in ALERTS]))
    snapshots = history.where(F.col("source") == "delivery").select("county", "seq")
    return (snapshot_deltas(history).join(snapshots, ["county", "seq"], "left_semi")
            .withColumnRenamed("ref", "delivery_id")
            .join(precincts, "delivery_id", "left").join(sites, "delivery_id", "left")
            .join(equipment, "county", "left")
            .select("delivery_id", "county", "seq",
                    *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                    "delta_active", "delta_total", "delta_cvr",
                    F.array_sort(raised).alias("alerts")))


def last_history_rows(history: DataFrame, n: int = 2) -> DataFrame:
    """Each county's last ``n`` rows; rank 1 is the latest."""
    latest = Window.partitionBy("county").orderBy(F.col("seq").desc())
    return (history.withColumn("rank", F.row_number().over(latest).cast("long"))
            .where(F.col("rank") <= n)
            .select("county", "rank", "seq", "source", "ref", "active_voters", "total_votes",
                    "cvr"))


def county_method_trend(history: DataFrame, totals: DataFrame) -> DataFrame:
    """County turnout and method shares as numbers for every published snapshot."""
    snaps = (history.where(F.col("source") == "delivery")
             .select(F.col("ref").alias("delivery_id"), "county", "seq"))
    return (snaps.join(totals.drop("county"), "delivery_id", "left")
            .select("delivery_id", "county", "seq",
                    percent("total_votes", "active_voters").alias("turnout"),
                    percent("mail", "total_votes").alias("mail_share"),
                    percent("drop_box", "total_votes").alias("drop_box_share"),
                    percent("in_person", "total_votes").alias("in_person_share"),
                    percent("vote_center_drop_off", "total_votes")
                    .alias("vote_center_drop_off_share")))


def current_versions(published: DataFrame) -> DataFrame:
    """Per county, the published delivery with the greatest modification time, then path."""
    best = F.max_by(F.struct("delivery_id", "run_stamp"), F.struct("modification_time", "path"))
    return (published.groupBy("county")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("versions"))
            .select("county", F.col("b.delivery_id").alias("current_delivery_id"),
                    "versions", F.col("b.run_stamp").alias("run_stamp")))


def statewide_totals(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Current county totals plus an 'all' row summing them (one rollup pass)."""
    rows = current.select("county", F.col("current_delivery_id").alias("delivery_id")).join(
        totals.drop("county"), "delivery_id", "left")
    rolled = (rows.rollup("county")
              .agg(F.grouping("county").alias("g"),
                   F.count(F.lit(1)).alias("n_counties"),
                   F.sum("active_voters").alias("active_voters"),
                   F.sum("total_votes").alias("total_votes"),
                   F.sum("cvr").alias("cvr")))
    return rolled.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.lit("county")).alias("level"),
        F.when(F.col("g") == 0, F.col("county")).alias("county"),
        "n_counties", "active_voters", "total_votes", "cvr",
        percent("total_votes", "active_voters").alias("turnout"))
