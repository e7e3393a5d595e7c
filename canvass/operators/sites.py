"""Vote-center layer: vote totals matched to located sites by cleaned name,
equipment attached by location id, co-located sites consolidated by address.

Names are cleaned after the per-site aggregation and totals are summed again
on the cleaned name, so two spellings of one site never double its row. A
cleaned name carried by two or more sites of a county is ambiguous and
attaches to none, so no vote is ever counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import apply_name_rules, display_value, site_type, title_case
from canvass.tables import distinct_lines


def _zero():
    return F.lit(0).cast("long")


def site_line_sums(center_ballots: DataFrame) -> DataFrame:
    """Votes per (delivery, raw name, raw address), null ones included, each line once.

    All results per site derive from these sums, so raw lines are read once.
    """
    lines = distinct_lines(center_ballots.select("delivery_id", "line_no", "vote_location_name",
                                                 "vote_location_address", "votes"))
    return (lines.groupBy("delivery_id", F.col("vote_location_name").alias("name"),
                          F.col("vote_location_address").alias("address"))
            .agg(F.sum("votes").alias("votes")))


def site_totals(site_sums: DataFrame) -> DataFrame:
    """Votes per (delivery, raw name, raw address) over days, counties and methods.

    Rows without a name or address belong to no site and are left out.
    """
    return (site_sums.where(F.col("name").isNotNull() & F.col("address").isNotNull())
            .withColumn("votes", F.coalesce("votes", _zero())))


def clean_site_names(center_ballots: DataFrame) -> DataFrame:
    """Each distinct vote-file name and its cleaned form."""
    return (center_ballots.where(F.col("vote_location_name").isNotNull())
            .select(F.col("vote_location_name").alias("raw_name")).distinct()
            .withColumn("clean_name", apply_name_rules("raw_name")))


def clean_totals(totals: DataFrame) -> DataFrame:
    """site_totals summed again by (delivery, cleaned name), with the raw spellings."""
    return (totals.withColumn("clean", apply_name_rules("name"))
            .groupBy("delivery_id", F.col("clean").alias("name"))
            .agg(F.sum("votes").alias("votes"),
                 F.array_sort(F.collect_set(F.col("name"))).alias("raw_names")))


def named_sites(vote_centers: DataFrame) -> DataFrame:
    """Sites with the number of sites of their county that share their name."""
    w = Window.partitionBy("county", "name")
    return vote_centers.select("location_id", "county", "name", "address", "hours",
                               F.count(F.lit(1)).over(w).alias("n_named"))


def sites_by_delivery(named: DataFrame, deliveries: DataFrame, broadcast: bool = True) -> DataFrame:
    """Every site of each delivery's county.

    ``deliveries`` (delivery_id, county) is a subset of the delivery listing,
    broadcast when the listing was counted small.
    """
    small = deliveries.select("delivery_id", "county")
    return named.join(F.broadcast(small) if broadcast else small, "county")


def match_details(site_rows: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Site rows with their votes, plus rows for names that attach to no single site.

    Columns: delivery_id, location_id, name, address, votes, hours, reason,
    raw_names. ``reason`` is null on site rows, 'no_site' or 'ambiguous'
    on unmatched names.
    """
    unique_sites = site_rows.where(F.col("n_named") == 1)
    votes = cleaned.select("delivery_id", "name", F.col("votes").alias("v"))
    sites = (site_rows.alias("s")
             .join(votes.alias("c"),
                   (F.col("s.delivery_id") == F.col("c.delivery_id"))
                   & (F.col("s.name") == F.col("c.name")) & (F.col("s.n_named") == 1),
                   "left")
             .select(F.col("s.delivery_id").alias("delivery_id"), "s.location_id",
                     F.col("s.name").alias("name"), "s.address",
                     F.coalesce(F.col("c.v"), _zero()).alias("votes"), "s.hours",
                     F.lit(None).cast("string").alias("reason"),
                     F.lit(None).cast("array<string>").alias("raw_names")))
    ambiguous = (site_rows.where(F.col("n_named") > 1)
                 .select("delivery_id", "name", F.lit(True).alias("is_ambiguous")).distinct())
    names = (cleaned.join(unique_sites.select("delivery_id", "name"),
                          ["delivery_id", "name"], "left_anti")
             .join(ambiguous, ["delivery_id", "name"], "left")
             .select("delivery_id", F.lit(None).cast("long").alias("location_id"), "name",
                     F.lit(None).cast("string").alias("address"), "votes",
                     F.lit(None).cast("string").alias("hours"),
                     F.when(F.col("is_ambiguous"), F.lit("ambiguous"))
                     .otherwise(F.lit("no_site")).alias("reason"),
                     "raw_names"))
    return sites.unionByName(names)


def match_sites(details: DataFrame) -> DataFrame:
    return details.select("delivery_id", "location_id", "name", "address", "votes")


def unmatched_site_votes(details: DataFrame) -> DataFrame:
    """Cleaned names whose votes attach to no located site, with the reason."""
    return (details.where(F.col("location_id").isNull())
            .select("delivery_id", "name", "reason", "votes", "raw_names"))


#: Length of the pieces by which similar names find each other.
PIECE = 3


def suggest_names(unmatched: DataFrame, sites: DataFrame) -> DataFrame:
    """The most similar site names of the county for each unmatched name, all ties kept.

    ``unmatched``: county, name. ``sites``: county, name. Similarity is the
    least number of characters put in, left out or replaced. An edit changes at
    most one of a name's separate pieces, so names with fewer edits than pieces share one: the
    closest name is found among those that do. Only where even the best of
    them has as many edits as there are pieces, or there is none, all names of
    the county are compared. Returns county, name, suggestion and distance, both null
    where the county has no site names.
    """
    names = unmatched.select("county", "name").distinct()
    known = sites.where(F.col("name").isNotNull()).select("county", F.col("name").alias("suggestion")).distinct()
    pieces = F.floor(F.length("name") / PIECE)

    def cut(col: str, step: int):
        starts = F.sequence(F.lit(1), F.length(col) - PIECE + 1, F.lit(step))
        return F.explode(F.array_distinct(F.transform(starts, lambda k: F.substring(F.col(col), k, F.lit(PIECE)))))

    def closest(pairs: DataFrame) -> DataFrame:
        best = F.min("distance").over(Window.partitionBy("county", "name"))
        return (pairs.withColumn("distance", F.levenshtein("name", "suggestion").cast("long"))
                .withColumn("best", best).where("distance <=> best").drop("best"))

    long_enough = lambda df, col: df.where(F.length(col) >= PIECE)
    shared = (long_enough(names, "name").select("county", "name", cut("name", PIECE).alias("piece"))
              .join(long_enough(known, "suggestion").select("county", "suggestion", cut("suggestion", 1).alias("piece")), ["county", "piece"])
              .select("county", "name", "suggestion").distinct())
    found = closest(shared).where(F.col("distance") < pieces)
    rest = names.join(found.select("county", "name").distinct(), ["county", "name"], "left_anti").join(known, "county", "left")
    return found.unionByName(closest(rest))


def unique_allocations(allocations: DataFrame) -> DataFrame:
    """Allocation rows whose id is carried by exactly one row."""
    return (allocations.where(F.col("vote_center_sos_id").isNotNull())
            .groupBy(F.col("vote_center_sos_id").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.any_value("size").alias("size"),
                 F.any_value("bmd_allocated").alias("bmd_allocated"),
                 F.any_value("epollbook_allocated").alias("epollbook_allocated"))
            .where(F.col("_n") == 1).drop("_n"))


def attach_allocations(details: DataFrame, allocations: DataFrame) -> DataFrame:
    """Size and equipment per matched site; null when no row or several rows carry its id."""
    return details.join(unique_allocations(allocations), "location_id", "left")


def unmatched_allocations(allocations: DataFrame, vote_centers: DataFrame) -> DataFrame:
    """Allocation rows that give equipment to no site, each with one reason."""
    known = vote_centers.select(F.col("location_id").alias("vote_center_sos_id")).distinct() \
        .withColumn("_known", F.lit(True))
    repeats = (allocations.where(F.col("vote_center_sos_id").isNotNull())
               .groupBy("vote_center_sos_id").agg(F.count(F.lit(1)).alias("_n")))
    reason = (F.when(F.col("vote_center_sos_id").isNull(), F.lit("null_id"))
              .when(F.col("_known").isNull(), F.lit("no_site"))
              .when(F.col("_n") >= 2, F.lit("repeated_id")))
    return (allocations.join(known, "vote_center_sos_id", "left")
            .join(repeats, "vote_center_sos_id", "left")
            .select("vote_center_sos_id", "county", "size", "bmd_allocated",
                    "epollbook_allocated", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def consolidate_sites(attached: DataFrame) -> DataFrame:
    """One row per (delivery, address): co-located sites merged.

    Sums treat nulls as nothing and are never null; other fields come from
    the site with the lowest location id. The aggregate is partial on the
    map side, so an address shared by many sites does not skew the shuffle.
    """
    first = F.min_by(F.struct("location_id", "name", "size", "hours"), F.col("location_id"))
    complete = F.col("bmd_allocated").isNotNull() & F.col("epollbook_allocated").isNotNull()
    return (attached.where(F.col("address").isNotNull())
            .groupBy("delivery_id", "address")
            .agg(F.coalesce(F.sum("votes"), _zero()).alias("votes"),
                 F.coalesce(F.sum("bmd_allocated"), _zero()).alias("bmd_allocated"),
                 F.coalesce(F.sum("epollbook_allocated"), _zero()).alias("epollbook_allocated"),
                 F.bool_and(complete).alias("allocation_complete"),
                 first.alias("f"),
                 F.count(F.lit(1)).alias("n_sites"))
            .select("delivery_id", "address", "f.location_id", "f.name", "f.hours", "f.size",
                    "votes", "bmd_allocated", "epollbook_allocated", "allocation_complete",
                    "n_sites"))


def site_labels(consolidated: DataFrame) -> DataFrame:
    """Vote-center type from the hours, and title-cased name and size."""
    return consolidated.select("delivery_id", "address",
                               site_type("hours").alias("vote_center_type"),
                               title_case("name").alias("name_title"),
                               title_case("size").alias("size_title"))


def marker_styles(consolidated: DataFrame) -> DataFrame:
    """Marker size (square root of votes) and symbol (early or late) per site."""
    kind = site_type("hours")
    return consolidated.select(
        "delivery_id", "address", F.sqrt(F.col("votes").cast("double")).alias("marker_size"),
        F.when(kind == "Eleven-Day", F.lit("early"))
        .when(kind == "Five-Day", F.lit("late")).alias("symbol"))


def site_descriptions(consolidated: DataFrame) -> DataFrame:
    """Six-line plain-text description of each consolidated site."""
    def shown(c):
        return F.coalesce(c, F.lit("n/a"))

    lines = [
        F.concat(shown(site_type("hours")), F.lit(" Vote Center: "), shown(title_case("name"))),
        F.concat(F.lit("Number of In-person Votes Cast: "), display_value("votes")),
        F.concat(F.lit("Vote Center Location: "), shown(F.col("address"))),
        F.concat(F.lit("Vote Center Size: "), shown(title_case("size"))),
        F.concat(F.lit("Number of E-Poll Books Available: "), display_value("epollbook_allocated")),
        F.concat(F.lit("Number of Ballot Marking Devices Available: "),
                 display_value("bmd_allocated")),
    ]
    return consolidated.select("delivery_id", "address",
                               F.concat_ws("\n", *lines).alias("description"))


def site_daily_totals(site_votes: DataFrame) -> DataFrame:
    """Daily votes per cleaned name, split into in-person and dropped-off mail."""
    return (site_votes
            .where(F.col("vote_location_name").isNotNull() & F.col("vote_date").isNotNull())
            .groupBy("delivery_id", apply_name_rules("vote_location_name").alias("name"),
                     "vote_date")
            .agg(F.coalesce(F.sum("votes"), _zero()).alias("votes"),
                 F.coalesce(F.sum(F.when(F.col("return_method").isNull(), F.col("votes"))),
                            _zero()).alias("in_person"),
                 F.coalesce(F.sum(F.when(F.col("return_method") == "Vote Center Drop Off",
                                         F.col("votes"))), _zero()).alias("dropped_off")))


def site_daily_cumulative(daily: DataFrame) -> DataFrame:
    """Running totals of ``site_daily_totals`` over the days of each site, per delivery."""
    so_far = Window.partitionBy("delivery_id", "name").orderBy("vote_date")
    return daily.select("delivery_id", "name", "vote_date", "votes", *[
        F.sum(c).over(so_far).alias(f"cumulative_{c}")
        for c in ("votes", "in_person", "dropped_off")])


def site_equipment_load(consolidated: DataFrame) -> DataFrame:
    """Ballots per device at each site; null when the site has no such device."""
    return consolidated.select(
        "delivery_id", "address", "votes",
        F.try_divide(F.col("votes").cast("double"), F.col("bmd_allocated").cast("double"))
        .alias("votes_per_bmd"),
        F.try_divide(F.col("votes").cast("double"), F.col("epollbook_allocated").cast("double"))
        .alias("votes_per_epollbook"),
        "allocation_complete")


def check_votes_conserved(attached: DataFrame, consolidated: DataFrame,
                          deliveries: DataFrame) -> DataFrame:
    """Matched votes before and after consolidation, per delivery with site votes."""
    before = (attached.where(F.col("address").isNotNull()).groupBy("delivery_id")
              .agg(F.sum("votes").alias("votes_before")))
    after = consolidated.groupBy("delivery_id").agg(F.sum("votes").alias("votes_after"))
    out = (deliveries.join(before, "delivery_id", "left").join(after, "delivery_id", "left")
           .select("delivery_id", F.coalesce("votes_before", _zero()).alias("votes_before"),
                   F.coalesce("votes_after", _zero()).alias("votes_after")))
    return out.withColumn("ok", F.col("votes_before") == F.col("votes_after"))


def check_rows_conserved(attached: DataFrame, consolidated: DataFrame,
                         deliveries: DataFrame) -> DataFrame:
    """Consolidation removed exactly the surplus rows of shared addresses."""
    before = (attached.where(F.col("address").isNotNull()).groupBy("delivery_id")
              .agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_distinct("address").alias("addresses")))
    after = consolidated.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_after"))
    out = (deliveries.join(before, "delivery_id", "left").join(after, "delivery_id", "left")
           .select("delivery_id", F.coalesce("rows_before", _zero()).alias("rows_before"),
                   F.coalesce("addresses", _zero()).alias("addresses"),
                   F.coalesce("rows_after", _zero()).alias("rows_after")))
    return out.select("delivery_id", "rows_before", "addresses",
                      (F.col("rows_before") - F.col("addresses")).alias("surplus"),
                      "rows_after", (F.col("rows_after") == F.col("addresses")).alias("ok"))


def enforce(check: DataFrame, what: str) -> DataFrame:
    """Strict mode: the check rows, failing with the delivery id when one is not ok."""
    guard = F.when(~F.col("ok"), F.raise_error(F.concat(
        F.lit(f"{what} failed for delivery "), F.col("delivery_id").cast("string")))
    ).otherwise(F.lit(True))
    return check.where(guard)


def site_layer(consolidated: DataFrame) -> DataFrame:
    """The published vote-center rows."""
    return consolidated.select(
        "delivery_id", "address", "location_id", title_case("name").alias("name"), "votes",
        site_type("hours").alias("vote_center_type"), title_case("size").alias("size"),
        "bmd_allocated", "epollbook_allocated", "allocation_complete")
