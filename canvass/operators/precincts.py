"""Precinct reconciliation, turnout, labels, boundaries and reject audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import normalize_key, percent, percent_text, share_label, thousands
from canvass.operators.ballots import CATEGORY_COLUMNS, VOTE_COLUMNS

# Label columns of the precinct layer and the count each one shows:
# (label column, numerator column); turnout divides by active voters, the
# method shares by total votes.
SHARE_LABELS: list[tuple[str, str]] = [
    ("pct_mail", "mail"),
    ("pct_drop_box", "drop_box"),
    ("pct_poll", "in_person"),
    ("pct_vote_center_drop_off", "vote_center_drop_off"),
]
LABEL_COLUMNS = ["pct_votes_cast"] + [name for name, _ in SHARE_LABELS]


def reconcile_registration(pivot: DataFrame, registration_sums: DataFrame,
                           rejected: DataFrame) -> DataFrame:
    """Full outer match of registrations and vote totals on the normalised key.

    ``registration_sums`` is ``registration_line_sums``. ``rejected`` holds
    delivery ids with key collisions; they give no rows, so every remaining
    key has one registration line and one pivot row, and the join is
    one-to-one.
    """
    zero = F.lit(0).cast("long")
    reg = (registration_sums.where(F.col("precinct").isNotNull())
           .select("delivery_id", normalize_key("precinct").alias("precinct"),
                   F.coalesce(F.col("active_voters"), zero).alias("reg_active"),
                   F.lit(True).alias("has_reg"))
           .join(rejected, "delivery_id", "left_anti"))
    votes = (pivot.join(rejected, "delivery_id", "left_anti")
             .withColumn("has_votes", F.lit(True)))
    joined = reg.join(votes, ["delivery_id", "precinct"], "full")
    status = (F.when(F.col("has_reg") & F.col("has_votes"), F.lit("matched"))
              .when(F.col("has_votes"), F.lit("votes_only"))
              .otherwise(F.lit("registration_only")))
    return joined.select(
        "delivery_id", "precinct", status.alias("match_status"),
        F.coalesce(F.col("reg_active"), zero).alias("active_voters"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in VOTE_COLUMNS])


def with_pctvote(reconciled: DataFrame) -> DataFrame:
    """Add pctvote: total votes over active voters, rounded; null at 0 voters."""
    return reconciled.withColumn("pctvote", percent("total_votes", "active_voters"))


def precinct_turnout(reconciled: DataFrame) -> DataFrame:
    """Plausible precincts only: rounded turnout at most 100 (100.04 stays)."""
    return with_pctvote(reconciled).where(F.col("pctvote") <= 100)


def turnout_labels(turnout: DataFrame) -> DataFrame:
    """Display labels: turnout '60.0%' and method shares '41.7% (50)', 'n/a' without votes."""
    return turnout.select(
        "delivery_id", "precinct",
        percent_text("pctvote").alias("pct_votes_cast"),
        *[share_label(num, "total_votes").alias(name) for name, num in SHARE_LABELS])


def labelled_turnout(turnout: DataFrame) -> DataFrame:
    """precinct_turnout rows with their five labels, in one projection."""
    return turnout.select(
        "*", percent_text("pctvote").alias("pct_votes_cast"),
        *[share_label(num, "total_votes").alias(name) for name, num in SHARE_LABELS])


def unregistered_precincts(reconciled: DataFrame) -> DataFrame:
    """Precincts with votes but no registration row in the delivery."""
    return (reconciled.where(F.col("match_status") == "votes_only")
            .select("delivery_id", "precinct", "total_votes"))


def zero_registration_precincts(reconciled: DataFrame) -> DataFrame:
    """Registered precincts with zero (or missing) active voters: turnout undefined."""
    return (reconciled.where(F.col("match_status").isin("matched", "registration_only")
                             & (F.col("active_voters") == 0))
            .select("delivery_id", "precinct", "total_votes"))


def overvoted_precincts(reconciled: DataFrame) -> DataFrame:
    """Precincts with voters whose rounded turnout exceeds 100."""
    return (with_pctvote(reconciled)
            .where((F.col("active_voters") > 0) & (F.col("pctvote") > 100))
            .select("delivery_id", "precinct", "active_voters", "total_votes", "pctvote"))


def checked_shapes(shapes: DataFrame) -> DataFrame:
    """Shape keys (shape_id, county, precinct), failing if a county repeats a precinct.

    The guard sits in a filter, so it runs whenever the rows are used and
    cannot be pruned away. Geometry is not carried.
    """
    w = Window.partitionBy("county", "precinct")
    counted = shapes.select("shape_id", "county", "precinct",
                            F.count(F.lit(1)).over(w).alias("_n"))
    dup = F.col("precinct").isNotNull() & (F.col("_n") > 1)
    guard = F.when(dup, F.raise_error(F.concat(
        F.lit("precinct repeated in the boundaries of county "),
        F.coalesce(F.col("county"), F.lit("?")), F.lit(": "), F.col("precinct")))
    ).otherwise(F.lit(True))
    return counted.where(guard).drop("_n")


def delivery_shapes(shapes: DataFrame, deliveries: DataFrame,
                    broadcast: bool = True) -> DataFrame:
    """Every shape of each delivery's county: (delivery_id, county, shape_id, precinct).

    ``deliveries`` is a per-delivery table (id and county), a subset of the
    delivery listing. When the listing was counted small it is broadcast to
    the shapes, so the largest county is never shuffled into one task.
    """
    small = deliveries.select("delivery_id", "county")
    return (checked_shapes(shapes)
            .join(F.broadcast(small) if broadcast else small, "county")
            .select("delivery_id", "county", "shape_id", "precinct"))


def unmapped_precincts(turnout: DataFrame, shapes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Plausible precincts with no polygon in their delivery's county (exact key)."""
    keyed = turnout.join(manifest.select("delivery_id", "county"), "delivery_id", "left")
    shape_keys = shapes.select("county", "precinct").distinct()
    return (keyed.join(shape_keys, ["county", "precinct"], "left_anti")
            .select("delivery_id", "precinct", "active_voters", "total_votes", "pctvote"))


def attach_boundaries(turnout: DataFrame, per_delivery_shapes: DataFrame) -> DataFrame:
    """Every polygon of the delivery's county with its figures and labels, or nulls.

    Precincts without a polygon drop out (they are the unmapped audit);
    polygons of dropped precincts keep null figures, never zeros.
    """
    figures = labelled_turnout(turnout).select(
        "delivery_id", "precinct", "active_voters", "total_votes", "cvr", "pctvote",
        *LABEL_COLUMNS)
    return (per_delivery_shapes.join(figures, ["delivery_id", "precinct"], "left")
            .select("delivery_id", "county", "shape_id", "precinct", "active_voters",
                    "total_votes", "cvr", "pctvote", *LABEL_COLUMNS))


def county_shares(totals: DataFrame) -> DataFrame:
    """County-row labels: turnout, four method shares with grouped counts, grouped counts."""
    pct = percent("total_votes", "active_voters")
    turnout = F.when(F.col("total_votes").isNotNull(), percent_text(pct))
    return totals.select(
        "delivery_id", "county",
        F.coalesce(turnout, F.lit("n/a")).alias("pct_votes_cast"),
        *[share_label(num, "total_votes", grouped=True).alias(name) for name, num in SHARE_LABELS],
        thousands("active_voters").alias("active_voters_label"),
        thousands("total_votes").alias("total_votes_label"),
        thousands("cvr").alias("cvr_label"))


def with_county_context(attached: DataFrame, totals: DataFrame) -> DataFrame:
    """Mapped precincts beside their county's figures for the same delivery."""
    county = totals.select(
        "delivery_id",
        F.col("active_voters").alias("county_active_voters"),
        F.col("total_votes").alias("county_total_votes"),
        F.col("cvr").alias("county_cvr"),
        percent("total_votes", "active_voters").alias("county_pctvote"))
    return (attached.where(F.col("pctvote").isNotNull())
            .join(county, "delivery_id", "left")
            .select("delivery_id", "shape_id", "precinct", "active_voters", "total_votes", "cvr",
                    "pctvote", "county_active_voters", "county_total_votes", "county_cvr",
                    "county_pctvote"))


def precinct_rejects(reconciled: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Every precinct that is not published, with one reason.

    The reasons partition the unpublished precincts: unregistered
    (votes_only), zero_registration, overvoted, and, for the plausible rest,
    unmapped.
    """
    scored = with_pctvote(reconciled)
    reason = (F.when(F.col("match_status") == "votes_only", F.lit("unregistered"))
              .when(F.col("active_voters") == 0, F.lit("zero_registration"))
              .when(F.col("pctvote") > 100, F.lit("overvoted")))
    dropped = (scored.select("delivery_id", "precinct", reason.alias("reason"),
                             "active_voters", "total_votes")
               .where(F.col("reason").isNotNull()))
    return dropped.unionByName(unmapped.select(
        "delivery_id", "precinct", F.lit("unmapped").alias("reason"),
        "active_voters", "total_votes"))


def precinct_layer(attached: DataFrame, totals: DataFrame, shares: DataFrame,
                   both_members: DataFrame) -> DataFrame:
    """Published precinct rows plus one county row per delivery.

    ``both_members`` lists the delivery ids that have ballot and registration
    rows. County figures come from unfiltered inputs.
    """
    precincts = (attached.join(both_members, "delivery_id", "left_semi")
                 .select("delivery_id", "county", F.lit("precinct").alias("level"), "precinct",
                         "shape_id", "active_voters", "total_votes", "cvr", "pctvote",
                         *LABEL_COLUMNS))
    county = (totals.join(both_members, "delivery_id", "left_semi")
              .join(shares.drop("county"), "delivery_id")
              .select("delivery_id", "county", F.lit("county").alias("level"),
                      F.col("county").alias("precinct"), F.lit(None).cast("long").alias("shape_id"),
                      "active_voters", "total_votes", "cvr",
                      F.lit(None).cast("double").alias("pctvote"), *LABEL_COLUMNS))
    return precincts.unionByName(county)


__all__ = [
    "CATEGORY_COLUMNS", "LABEL_COLUMNS", "reconcile_registration", "precinct_turnout",
    "turnout_labels", "unregistered_precincts", "zero_registration_precincts",
    "overvoted_precincts", "unmapped_precincts", "attach_boundaries", "county_shares",
    "with_county_context", "precinct_rejects", "precinct_layer", "delivery_shapes",
]
