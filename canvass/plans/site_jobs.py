"""Vote-center jobs: totals, name cleaning, matching, equipment, consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import sites as S
from canvass.plans.context import SiteRun


def site_totals(spark: SparkSession, base: str) -> DataFrame:
    """Votes per raw vote-center name and address in each delivery."""
    return SiteRun(spark, base, share=False).totals_by_site


def clean_site_names(spark: SparkSession, base: str) -> DataFrame:
    """Each vote-file name and its cleaned form."""
    return S.clean_site_names(SiteRun(spark, base).center_ballots)


def match_sites(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned vote totals matched to each county's located sites by name."""
    return S.match_sites(SiteRun(spark, base).details)


def attach_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Matched sites with size and equipment from the allocation workbook."""
    return SiteRun(spark, base).equipped.select(
        "delivery_id", "location_id", "name", "address", "votes", "size", "bmd_allocated",
        "epollbook_allocated")


def consolidate_sites(spark: SparkSession, base: str) -> DataFrame:
    """One row per address with co-located sites merged."""
    return SiteRun(spark, base).consolidated


def site_labels(spark: SparkSession, base: str) -> DataFrame:
    """Vote-center type and title-cased name and size."""
    return S.site_labels(SiteRun(spark, base).consolidated)


def marker_styles(spark: SparkSession, base: str) -> DataFrame:
    """Marker size and symbol per consolidated site."""
    return S.marker_styles(SiteRun(spark, base).consolidated)


def site_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text description per consolidated site."""
    return S.site_descriptions(SiteRun(spark, base).consolidated)


def site_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily in-person and dropped-off votes per cleaned site name."""
    return S.site_daily_totals(SiteRun(spark, base).site_votes)


def site_daily_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each vote center's votes across the voting period."""
    return S.site_daily_cumulative(site_daily_totals(spark, base))


def site_equipment_load(spark: SparkSession, base: str) -> DataFrame:
    """Ballots per ballot-marking device and per e-poll book."""
    return S.site_equipment_load(SiteRun(spark, base).consolidated)


def unmatched_site_votes(spark: SparkSession, base: str) -> DataFrame:
    """Reject audit: cleaned names whose votes attach to no single site."""
    return S.unmatched_site_votes(SiteRun(spark, base).details)


def unmatched_allocations(spark: SparkSession, base: str) -> DataFrame:
    """Reject audit: allocation rows that attach to no site."""
    run = SiteRun(spark, base)
    return S.unmatched_allocations(run.center_allocations, run.vote_centers)


def check_votes_conserved(spark: SparkSession, base: str) -> DataFrame:
    """Matched votes before and after consolidation per delivery."""
    run = SiteRun(spark, base)
    return S.check_votes_conserved(run.equipped, run.consolidated, run.site_deliveries)


def check_rows_conserved(spark: SparkSession, base: str) -> DataFrame:
    """Rows removed by consolidation equal the surplus of shared addresses."""
    run = SiteRun(spark, base)
    return S.check_rows_conserved(run.equipped, run.consolidated, run.site_deliveries)


def site_report(spark: SparkSession, base: str) -> DataFrame:
    """The published vote-center layer per delivery."""
    return SiteRun(spark, base).site_layer
