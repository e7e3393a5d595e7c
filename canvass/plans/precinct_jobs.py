"""Precinct jobs: pivot, reconciliation, turnout, labels, audits and the layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import ballots as B
from canvass.operators import precincts as P
from canvass.plans.context import Run
from canvass.tables import Tables


def pivot_ballots(spark: SparkSession, base: str) -> DataFrame:
    """Votes by category and in total per delivery and normalised precinct."""
    return Run(spark, base, share=False).pivot


def key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Precinct keys that collide after normalisation within one delivery."""
    tables = Tables(spark, base)
    return B.key_collisions(
        B.ballot_line_sums(B.repeated_key_lines(tables.ballot_counts, by_line=False)),
        B.registration_line_sums(B.repeated_key_lines(tables.voter_registrations, by_line=True)))


def reconcile_registration(spark: SparkSession, base: str) -> DataFrame:
    """Registrations matched to vote totals, unmatched precincts of both sides kept."""
    return Run(spark, base).reconciled


def precinct_turnout(spark: SparkSession, base: str) -> DataFrame:
    """Turnout of plausible precincts (rounded turnout at most 100)."""
    return Run(spark, base).turnout


def turnout_labels(spark: SparkSession, base: str) -> DataFrame:
    """Turnout and method-share labels of every kept precinct."""
    return P.turnout_labels(Run(spark, base).turnout)


def unregistered_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Reject audit: precincts with votes but no registration row."""
    return P.unregistered_precincts(Run(spark, base).reconciled)


def overvoted_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Reject audit: precincts whose rounded turnout exceeds 100."""
    return P.overvoted_precincts(Run(spark, base).reconciled)


def zero_registration_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Reject audit: registered precincts with no active voters."""
    return P.zero_registration_precincts(Run(spark, base).reconciled)


def unmapped_precincts(spark: SparkSession, base: str) -> DataFrame:
    """Reject audit: plausible precincts with no polygon in their county."""
    return Run(spark, base).unmapped


def precinct_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every unpublished precinct with one reason."""
    run = Run(spark, base)
    return P.precinct_rejects(run.reconciled, run.unmapped)


def attach_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Every polygon of each delivery's county with its figures and labels, or nulls."""
    return Run(spark, base).attached


def county_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-delivery county totals from the unfiltered inputs."""
    return Run(spark, base, share=False).totals


def county_shares(spark: SparkSession, base: str) -> DataFrame:
    """County-row labels per delivery."""
    return Run(spark, base, share=False).shares


def extract_time(spark: SparkSession, base: str) -> DataFrame:
    """Extract time of each delivery, raw and parsed."""
    return Run(spark, base, share=False).extract


def with_county_context(spark: SparkSession, base: str) -> DataFrame:
    """Mapped precinct figures beside the county's figures."""
    run = Run(spark, base)
    return P.with_county_context(run.attached, run.totals)


def precinct_report(spark: SparkSession, base: str) -> DataFrame:
    """The published precinct layer: polygons with figures plus one county row."""
    return Run(spark, base).precinct_layer


def duplicate_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct lines and surplus repeats per member table and delivery."""
    from canvass.operators.ballots import duplicate_profile as profile
    run = Run(spark, base)
    return profile({"ballot_counts": run.ballot_counts,
                    "voter_registrations": run.voter_registrations,
                    "center_ballots": run.center_ballots})


def approx_turnout_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of precinct turnout per delivery."""
    from canvass.operators.approx import turnout_quantiles
    return turnout_quantiles(Run(spark, base).turnout)


def approx_precinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct precincts reporting votes per county."""
    from canvass.operators.approx import precinct_count
    run = Run(spark, base)
    return precinct_count(run.ballot_counts, run.manifest)




def county_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery and reject reason: how many precincts and votes are not published."""
    run = Run(spark, base)
    rejects = P.precinct_rejects(run.reconciled, run.unmapped)
    return (rejects.groupBy("delivery_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_precincts"),
                 F.sum("total_votes").alias("total_votes"),
                 F.sum("active_voters").alias("active_voters")))
