"""Refresh: publish the newest archive of each county, every archive, or the zip files themselves.

Steps, in order, for the deliveries of one run:
  1. validate archive names and report bad ones (they fall back to the
     modification time), report incomplete archives and key collisions;
  2. run the strict conservation checks of the site layer;
  3. write reject audits, then both layers, as tables and as one GeoJSON
     document for each delivery;
  4. write each delivery's history row and renew history, alerts, review
     figures, current version and update label of the counties touched;
  5. make all of it visible at once (see ``canvass.sinks.versions``).
A rerun, a replay or corrected input replaces what readers see of the same
deliveries as a whole, so any order of runs ends in the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions import updated_label
from canvass.operators import deliveries as D
from canvass.operators import geometry as G
from canvass.operators import history as H
from canvass.operators import precincts as P
from canvass.operators import sites as S
from canvass.plans.context import MAX_BROADCAST_DELIVERIES, SiteRun
from canvass.session import materialize, new_work_dir
from canvass.sinks import geojson, store
from canvass.sinks.versions import NewVersion, Versions
from canvass.sources import archives, extracts
from canvass.tables import MEMBER_TABLES, read_table


class Layout:
    """Folder layout of one output root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


#: Decimals and tolerance (degrees) to which published boundaries are reduced.
REDUCTION = (6, 5e-7)
#: Up to this many counties are named in the filter of a scan.
NAMED_COUNTIES = 1000
STATUS_COLUMNS = ["delivery_id", "county", "path", "status", "precinct_rows", "site_rows"]


def reduced_boundaries(run: SiteRun, out: Layout,
                       reduction: tuple[int, float] | None = REDUCTION) -> DataFrame:
    """The boundaries to publish; with ``reduction`` None, as they are.

    A reduced table is built once for each set of shapes and parameters, and
    reused by every refresh: its folder is named by both.
    """
    spark = run.spark
    shapes = run.precinct_shapes.select("shape_id", "county", "precinct", "geometry")
    if reduction is None:
        return shapes
    places, tolerance = reduction
    content = shapes.agg(F.count(F.lit(1)),
                         F.sum(F.xxhash64(*shapes.columns).cast("decimal(38,0)"))).first()
    path = f"{out.reduced_boundaries}/{places}_{tolerance}_{content[0]}_{content[1]}"
    existing = store.read_or_none(spark, path)
    if existing is not None:
        return existing
    store.write_whole(G.reduce_features(shapes, places, tolerance), path)
    return spark.read.parquet(path)


def of_counties(rows: DataFrame, listing: DataFrame, column: str = "county") -> DataFrame:
    """Rows of the listing's counties; few names are pushed down to the scan."""
    named = [r[0] for r in listing.select("county").distinct().limit(NAMED_COUNTIES + 1).collect()]
    if len(named) <= NAMED_COUNTIES:
        return rows.where(F.col(column).isin(named))
    return rows.join(listing.select(F.col("county").alias(column)).distinct(), column, "left_semi")


def run_for(spark: SparkSession, base: str, listing: DataFrame,
            static: dict[str, DataFrame] | None = None) -> SiteRun:
    """A run over the deliveries of ``listing`` alone.

    Member rows of other deliveries are left out at the scan, before any
    aggregate, so the cost follows what is published and not what is stored.
    """
    listing = materialize(listing, "listing")
    ids = listing.select("delivery_id").distinct()
    if listing.count() <= MAX_BROADCAST_DELIVERIES:
        ids = F.broadcast(ids)
    members = {name: read_table(spark, base, name).join(ids, "delivery_id", "left_semi")
               for name in MEMBER_TABLES}
    return SiteRun(spark, base, overrides={**(static or {}), **members, "deliveries": listing})


def publish(run: SiteRun, out_root: str, boundaries: DataFrame, strict: bool = True,
            extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish all deliveries of ``run`` as one version; returns a status row for each.

    ``boundaries``: geometry to publish by shape_id. ``extra``: further tables
    with a delivery_id to store beside the others. Deliveries that are not
    complete, or whose keys collide, get a status and audits, and leave the
    layers and the history if they were in them before.
    """
    new = NewVersion(run.spark, out_root)
    covered = materialize(run.listed.select("delivery_id", "county"), "covered")
    # what several of the tables below derive from is computed once, each from the ones before it
    run.collisions = new.write("audit_key_collisions", run.collisions)
    status = materialize(run.status, "status")
    ids = status.where(F.col("status") == "published").select("delivery_id")
    for shared in ("published", "totals", "reconciled", "details", "equipped", "consolidated"):
        setattr(run, shared, materialize(getattr(run, shared), shared))

    def published(rows: DataFrame) -> DataFrame:
        return rows.join(ids, "delivery_id", "left_semi")

    # 1. validation reports
    new.write("audit_bad_names", D.bad_delivery_names(run.listed))
    new.write("audit_incomplete", D.incomplete_deliveries(run.listed, run.members))
    for table, rows in (extra or {}).items():
        new.write(table, rows)

    # 2. strict checks before anything is published
    if strict:
        S.enforce(S.check_votes_conserved(run.equipped, run.consolidated, ids), "vote conservation").count()
        S.enforce(S.check_rows_conserved(run.equipped, run.consolidated, ids), "row conservation").count()

    # 3. audits and layers
    rejects = new.write("audit_precinct_rejects", published(P.precinct_rejects(run.reconciled, run.unmapped)))
    unmatched = new.write("audit_unmatched_site_votes", published(S.unmatched_site_votes(run.details)))
    precincts = new.write("precinct_layer", published(run.precinct_layer))
    sites = new.write("site_layer", published(run.site_layer))
    geojson.write_precinct_layer(precincts, boundaries, new.path("precinct_documents"), documents=ids)
    geojson.write_site_layer(sites, run.vote_centers, new.path("site_documents"), documents=ids)

    # 4. history rows, and what follows from them for the counties touched
    rows = (H.delivery_history_rows(published(run.published), run.totals, run.extract)
            .join(run.published.select(F.col("delivery_id").alias("ref"), "path", "run_stamp"), "ref")
            .withColumn("delivery_id", F.col("ref")))
    rows = new.write("history_rows", rows)
    allocations = new.write("audit_unmatched_allocations", of_counties(
        S.unmatched_allocations(run.center_allocations, run.vote_centers), covered))
    renew_counties(run, new, covered, rows, rejects, unmatched, allocations)

    # 5. one status row for each archive; then all becomes visible
    zero = F.lit(0).cast("long")
    counts = [layer.groupBy("delivery_id").agg(F.count(F.lit(1)).alias(name))
              for layer, name in ((precincts, "precinct_rows"), (sites, "site_rows"))]
    result = (status.join(counts[0], "delivery_id", "left").join(counts[1], "delivery_id", "left")
              .withColumns({name: F.coalesce(name, zero) for name in ("precinct_rows", "site_rows")})
              .select(*STATUS_COLUMNS))
    result = new.write("refresh_status", result)
    new.commit(covered)
    return result


def renew_counties(run: SiteRun, new: NewVersion, covered: DataFrame, rows: DataFrame, rejects: DataFrame,
                   unmatched: DataFrame, allocations: DataFrame) -> None:
    """History, alerts, review figures and current version of the counties that a version touches.

    All derive from the stored rows of each delivery, so a late or corrected
    archive lands at its place in snapshot order and what follows it is renewed.
    """
    every = materialize(new.with_earlier("history_rows", rows, covered), "history-rows")
    lines = of_counties(run.county_history, covered, "area")
    history = new.write("history", H.append_history(lines, every.drop("delivery_id", "path", "run_stamp")))
    new.write("alerts", H.regression_alerts(H.snapshot_deltas(history)))
    new.write("figures", H.refresh_figures(
        history, new.with_earlier("audit_precinct_rejects", rejects, covered),
        new.with_earlier("audit_unmatched_site_votes", unmatched, covered), allocations))
    snapshots = every.select("county", "delivery_id", "path", "run_stamp", F.col("_t1").alias("snapshot_time"),
                             F.col("_t2").alias("modification_time"))
    labels = snapshots.select(F.col("delivery_id").alias("current_delivery_id"), updated_label("snapshot_time").alias("updated_label"))
    new.write("current", H.current_versions(snapshots).join(labels, "current_delivery_id"))
    store.export_history_csv(history, new.path("history_csv"))


def published_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """What readers see of a published table: whole versions only, the newest of each delivery or county."""
    by_county = ("history", "alerts", "figures", "current", "audit_unmatched_allocations")
    return Versions(spark, out_root).read(table, "county" if table in by_county else "delivery_id")


def published_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per delivery that readers find in the precinct layer: its rows, rejects and alerts."""
    seen = Versions(spark, out_root)
    layer = seen.read("precinct_layer").groupBy("delivery_id", "county").agg(
        F.max(F.when(F.col("level") == "county", F.col("total_votes"))).alias("total_votes"), F.count("*").alias("precinct_rows"))
    out = layer
    counted = {"site_rows": "site_layer", "reject_rows": "audit_precinct_rejects", "unmatched_sites": "audit_unmatched_site_votes"}
    for name, table in counted.items():
        out = out.join(seen.read(table).groupBy("delivery_id").agg(F.count("*").alias(name)), "delivery_id", "left")
    return out.join(seen.read("figures", "county").select("delivery_id", "alerts"), "delivery_id", "left").select(
        "delivery_id", "county", "total_votes", "precinct_rows", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counted], "alerts")


def refresh_backfill_to(spark: SparkSession, base: str, out_root: str, strict: bool = True,
                        reduction: tuple[int, float] | None = REDUCTION,
                        overrides: dict[str, DataFrame] | None = None) -> DataFrame:
    """Process every delivered archive into ``out_root``; one status row per archive.

    ``overrides``: tables to use in place of those below ``base``, such as corrected ones.
    """
    run = SiteRun(spark, base, overrides)
    return publish(run, out_root, reduced_boundaries(run, Layout(out_root), reduction), strict)


def refresh_latest_to(spark: SparkSession, base: str, out_root: str, strict: bool = True,
                      reduction: tuple[int, float] | None = REDUCTION) -> DataFrame:
    """Publish each county's newest archive into ``out_root``; one row per county."""
    listed = SiteRun(spark, base).listed
    latest = D.latest_delivery(listed).select("delivery_id")
    run = run_for(spark, base, listed.join(latest, "delivery_id", "left_semi"))
    status = publish(run, out_root, reduced_boundaries(run, Layout(out_root), reduction), strict)
    labels = D.timed_deliveries(run.listed).select(
        "delivery_id", updated_label("snapshot_time").alias("updated_label"))
    return status.join(labels, "delivery_id").select(
        "county", "delivery_id", "path", "status", "updated_label", "precinct_rows", "site_rows")


# ---- straight from delivered zip files ---------------------------------------------

ARCHIVE_STATUS = ["delivery_id", "county", "path", "missing_members", "rows_read", "status", "precinct_rows", "site_rows"]


def publish_archives(spark: SparkSession, files: DataFrame, listing: DataFrame, base: str, out_root: str,
                     boundaries: DataFrame, strict: bool = True) -> DataFrame:
    """Unpack zip files once and publish what they hold; one status row for each.

    ``files``: relative_path and content. ``listing``: delivery_id, county,
    path, modification_time and length of these files. ``base`` holds the
    static tables. Values that do not read as their type are counted in
    ``audit_cast_failures``.
    """
    listing = materialize(listing, "listing")
    members = materialize(archives.tag_deliveries(archives.unpack_files(files), listing), "members")
    run = SiteRun(spark, base, overrides={**extracts.read_extracts(members), "deliveries": listing})
    outcomes = archives.archive_outcomes(members, listing).drop("county", "path")
    status = publish(run, out_root, boundaries, strict, {
        "archive_outcomes": outcomes, "audit_cast_failures": extracts.cast_failures(members, "delivery_id")})
    return status.join(outcomes, "delivery_id").select(*ARCHIVE_STATUS)


def refresh_from_archives(spark: SparkSession, inbox: str, base: str, out_root: str, listing: DataFrame | None = None,
                          strict: bool = True, reduction: tuple[int, float] | None = REDUCTION) -> DataFrame:
    """Publish every zip archive below ``inbox`` into ``out_root``.

    ``base`` holds the static tables (boundaries, vote centers, allocations,
    earlier history). ``listing`` gives the archives' delivery_id, county and
    times; without one, the county is the archive's top folder and the id is
    derived from its path. Returns one row per archive: its missing members,
    lines read, status and published rows.
    """
    found = archives.list_archives(spark, inbox)
    run = SiteRun(spark, base)
    if listing is None:
        listing = archives.listing_from_paths(found, run.precinct_shapes.select("county"))
    listing = D.archives(listing).join(found.select("path"), "path", "left_semi")
    files = archives.archive_files(spark, inbox)
    return publish_archives(spark, files, listing, base, out_root, reduced_boundaries(run, Layout(out_root), reduction), strict)


# ---- jobs over one folder ------------------------------------------------------------

def refresh_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Backfill into a fresh folder under the session's shared working folder."""
    return refresh_backfill_to(spark, base, new_work_dir(spark, "backfill"))


def refresh_figures(spark: SparkSession, base: str) -> DataFrame:
    """Rejects, changes and alerts to review, per published delivery."""
    run = SiteRun(spark, base)
    return H.refresh_figures(run.history, P.precinct_rejects(run.reconciled, run.unmapped),
                             S.unmatched_site_votes(run.details),
                             S.unmatched_allocations(run.center_allocations, run.vote_centers))


def refresh_latest(spark: SparkSession, base: str) -> DataFrame:
    """Routine refresh into a fresh folder under the session's shared working folder."""
    return refresh_latest_to(spark, base, new_work_dir(spark, "refresh"))


def write_feature_layers(spark: SparkSession, base: str) -> DataFrame:
    """Write the precinct layer as GeoJSON and read the features back."""
    run = SiteRun(spark, base)
    out = Layout(new_work_dir(spark, "layers"))
    shapes = run.precinct_shapes.select("shape_id", "geometry")
    geojson.write_precinct_layer(run.precinct_layer, shapes, out.precinct_geojson)
    geojson.write_site_layer(run.site_layer, run.vote_centers, out.site_geojson)
    return geojson.read_precinct_layer(spark, out.precinct_geojson)


def publish_map_documents(spark: SparkSession, base: str) -> DataFrame:
    """Publish every delivery, then check its two map documents by reading them back."""
    root = new_work_dir(spark, "documents")
    status = refresh_backfill_to(spark, base, root)
    return geojson.document_summary(spark, root, status.where("status = 'published'").select("delivery_id", "county"))


def current_layer(spark: SparkSession, out_root: str, layer: str = "precinct_layer") -> DataFrame:
    """Rows of each county's current published version of a layer."""
    seen = Versions(spark, out_root)
    current = seen.read("current", "county").select(F.col("current_delivery_id").alias("delivery_id"))
    return seen.read(layer).join(current, "delivery_id", "left_semi")
