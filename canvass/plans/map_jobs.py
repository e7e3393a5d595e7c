"""Jobs over places and days at each county's current snapshot: distances to vote
centers, areas of like turnout, daily ballots and silent revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions import percent
from canvass.operators import areas as A
from canvass.operators import classes as C
from canvass.operators import geometry as G
from canvass.operators import sites as S
from canvass.operators.nearest import nearest_sites
from canvass.operators.outlines import merged_outlines
from canvass.plans.context import SiteRun
from canvass.session import materialize, new_work_dir
from canvass.sinks import geojson


def _current(run: SiteRun) -> DataFrame:
    return run.current.select(F.col("current_delivery_id").alias("delivery_id"))


def _nearest(run: SiteRun) -> DataFrame:
    """Every precinct polygon with its nearest vote center and current figures."""
    shapes = run.precinct_shapes
    centre = lambda axis: ((F.col(f"min_{axis}") + F.col(f"max_{axis}")) / 2)
    places = shapes.select(F.col("shape_id").alias("id"), "county", *G.bounds_columns(F.col("geometry"))).select(
        "id", "county", centre("lon").alias("x"), centre("lat").alias("y"))
    point = F.col("geometry.coordinates")[0][0][0]
    sites = run.vote_centers.where("geometry IS NOT NULL").select("location_id", "county", point[0].alias("x"), point[1].alias("y"))
    figures = run.attached.join(_current(run), "delivery_id", "left_semi").select("shape_id", "active_voters", "pctvote")
    return (shapes.select("shape_id", "county", "precinct")
            .join(nearest_sites(places, sites).withColumnRenamed("id", "shape_id"), "shape_id", "left")
            .join(figures, "shape_id", "left")
            .select("shape_id", "county", "precinct", "location_id", "distance_km", "active_voters", "pctvote"))


def nearest_vote_center(spark: SparkSession, base: str) -> DataFrame:
    """For every precinct, the nearest vote center of its county, beside voters and turnout."""
    return _nearest(SiteRun(spark, base))


def vote_center_catchments(spark: SparkSession, base: str) -> DataFrame:
    """For each vote center, the registered voters who live nearest to it, beside its ballots and equipment."""
    run = SiteRun(spark, base)
    address = run.vote_centers.where("address IS NOT NULL").select("location_id", "address")
    living = (_nearest(run).join(address, "location_id").groupBy("county", "address")
              .agg(F.count("*").alias("precincts"), F.sum("active_voters").alias("active_voters"), F.max("distance_km").alias("farthest_km")))
    zero = F.lit(0).cast("long")
    sites = (run.consolidated.join(run.current.select(F.col("current_delivery_id").alias("delivery_id"), "county"), "delivery_id")
             .join(living, ["county", "address"], "left")
             .withColumns({c: F.coalesce(c, zero) for c in ("precincts", "active_voters")}))
    return sites.select("county", "address", "location_id", "precincts", "active_voters", "farthest_km", "votes", "bmd_allocated",
                        F.try_divide(F.col("active_voters").cast("double"), F.col("bmd_allocated").cast("double")).alias("voters_per_bmd"),
                        "allocation_complete")


def turnout_areas(spark: SparkSession, base: str) -> DataFrame:
    """Connected areas of neighbouring precincts with the same turnout class, with their sums."""
    run = SiteRun(spark, base)
    rows = run.attached.join(_current(run), "delivery_id", "left_semi")
    classes = C.turnout_classes(rows).select("shape_id", "class").join(
        rows.select("shape_id", "county", "active_voters", "total_votes"), "shape_id")
    areas = A.connected_areas(run.precinct_shapes, classes)
    found = classes.join(areas, "shape_id")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(f"area_{c}")
    sums = found.groupBy("area_id").agg(F.count("*").alias("area_precincts"), total("active_voters"), total("total_votes"))
    return found.join(sums, "area_id").select("shape_id", "county", "class", "area_id", "area_precincts",
                                              "area_active_voters", "area_total_votes")


def county_layer(run: SiteRun) -> DataFrame:
    """Each county's outline with the turnout and method labels of its current snapshot."""
    shapes = run.precinct_shapes
    labels = ["pct_votes_cast", "pct_mail", "pct_drop_box", "pct_poll", "pct_vote_center_drop_off"]
    figures = (run.current.select("county", "current_delivery_id")
               .join(run.shares.select(F.col("delivery_id").alias("current_delivery_id"), *labels), "current_delivery_id", "left")
               .join(run.totals.select(F.col("delivery_id").alias("current_delivery_id"), percent("total_votes", "active_voters").alias("pctvote")),
                     "current_delivery_id", "left"))
    return (shapes.groupBy("county").agg(F.count("geometry").alias("n_shapes"))
            .join(merged_outlines(shapes), "county", "left").join(figures, "county", "left")
            .select("county", "geometry", "n_shapes", "current_delivery_id", "pctvote", *labels))


def statewide_county_layer(spark: SparkSession, base: str) -> DataFrame:
    """The county layer, also published as GeoJSON features in the shared working folder."""
    layer = materialize(county_layer(SiteRun(spark, base)), "county-layer")
    properties = F.struct(*[c for c in layer.columns if c != "geometry"])
    layer.select(geojson.feature_text(properties)).write.text(new_work_dir(spark, "county-geojson"))
    return layer


def suggest_site_names(spark: SparkSession, base: str) -> DataFrame:
    """For each vote-center name without a site, the county's most similar site names."""
    run = SiteRun(spark, base)
    names = materialize(S.unmatched_site_votes(run.details).where("reason = 'no_site'").join(run.manifest, "delivery_id")
                        .groupBy("county", "name").agg(F.count_distinct("delivery_id").alias("n_deliveries"), F.max("votes").alias("max_votes")),
                        "unmatched-names")
    return S.suggest_names(names, run.vote_centers).join(names, ["county", "name"]).select(
        "county", "name", "suggestion", "distance", "n_deliveries", "max_votes")


def county_daily_ballots(spark: SparkSession, base: str) -> DataFrame:
    """Ballots per county and day, at vote centers and counted centrally, with the running total."""
    run = SiteRun(spark, base)
    county = run.current.select(F.col("current_delivery_id").alias("delivery_id"), "county")
    at_center = F.col("vote_location_name").isNotNull() & F.col("vote_location_address").isNotNull()
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("votes"))), F.lit(0).cast("long"))
    daily = (run.site_votes.where("vote_date IS NOT NULL").join(county, "delivery_id")
             .groupBy("delivery_id", "county", "vote_date")
             .agg(total(at_center).alias("center_votes"), total(~at_center).alias("central_votes"))
             .withColumn("votes", F.col("center_votes") + F.col("central_votes")))
    so_far = F.sum("votes").over(Window.partitionBy("county").orderBy("vote_date"))
    return (daily.withColumn("cumulative_votes", so_far).join(run.totals.select("delivery_id", "active_voters"), "delivery_id", "left")
            .select("county", "vote_date", "center_votes", "central_votes", "votes", "cumulative_votes",
                    percent("cumulative_votes", "active_voters").alias("cumulative_pct")))


def site_day_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Single days of a vote center that a delivery adds, changes or drops against the one before."""
    run = SiteRun(spark, base)
    order = Window.partitionBy("county").orderBy("seq")
    steps = run.snapshot_order.select("delivery_id", "county", F.lag("delivery_id").over(order).alias("prev_delivery_id"),
                                      F.lead("delivery_id").over(order).alias("next_delivery_id"))
    daily = S.site_daily_totals(run.site_votes).select("delivery_id", "name", "vote_date", "votes").join(steps, "delivery_id")
    # each row counts for its own delivery, and as the earlier figure for the next one: no join of the two
    after = daily.where("prev_delivery_id IS NOT NULL").select("delivery_id", "county", "prev_delivery_id", "name", "vote_date",
                                                               F.lit(None).cast("long").alias("before"), F.col("votes").alias("after"))
    before = daily.where("next_delivery_id IS NOT NULL").select(
        F.col("next_delivery_id").alias("delivery_id"), "county", F.col("delivery_id").alias("prev_delivery_id"), "name", "vote_date",
        F.col("votes").alias("before"), F.lit(None).cast("long").alias("after"))
    both = after.unionByName(before).groupBy("delivery_id", "county", "prev_delivery_id", "name", "vote_date").agg(
        F.max("before").alias("votes_before"), F.max("after").alias("votes_after"))
    change = (F.when(F.col("votes_before").isNull(), "added").when(F.col("votes_after").isNull(), "removed")
              .when(F.col("votes_before") != F.col("votes_after"), "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "delivery_id", "name", "vote_date", "county", "prev_delivery_id", "change", "votes_before", "votes_after")
