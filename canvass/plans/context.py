"""Shared, lazily built intermediate tables of one run over one input folder.

Every property is a lazy DataFrame; building one runs nothing. Jobs that use
several of them share identical sub-plans, which Spark reuses (exchange
reuse) within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import ballots as B
from canvass.operators import deliveries as D
from canvass.operators import history as H
from canvass.operators import precincts as P
from canvass.operators import sites as S
from canvass.session import materialize
from canvass.tables import Tables


# Largest delivery listing that joins broadcast; a listing has one row per
# delivered file, a few hundred per election.
MAX_BROADCAST_DELIVERIES = 200_000


class Run(Tables):
    """Derived tables of the precinct, delivery and history reports.

    With ``share`` (the default) the per-precinct line sums are written once
    as a table and every branch of the job reads it, so the raw member rows
    are scanned once however many results derive from them. A job with a
    single branch over the sums passes ``share=False`` and stays one lazy
    plan.
    """

    def __init__(self, spark: SparkSession, base: str,
                 overrides: dict[str, DataFrame] | None = None, share: bool = True):
        super().__init__(spark, base, overrides)
        self.share = share

    # ---- members -------------------------------------------------------
    @cached_property
    def members(self) -> dict[str, DataFrame]:
        """Rows of each member table, for presence checks by delivery id."""
        return {"ballot_counts": self.ballot_sums,
                "voter_registrations": self.registration_sums,
                "center_ballots": self.site_sums}

    @cached_property
    def manifest_is_small(self) -> bool:
        """True when the listing is small enough to broadcast (counted from footers)."""
        return self.deliveries.count() <= MAX_BROADCAST_DELIVERIES

    @cached_property
    def manifest(self) -> DataFrame:
        """delivery_id -> county for every listed file, broadcast when counted small."""
        m = self.deliveries.select("delivery_id", "county")
        return F.broadcast(m) if self.manifest_is_small else m

    # ---- precincts -----------------------------------------------------
    @cached_property
    def ballot_sums(self) -> DataFrame:
        """Per (delivery, raw precinct) ballot sums: one pass over the raw lines,
        computed once and shared by the pivot, collisions, totals and presence."""
        sums = B.ballot_line_sums(self.ballot_counts)
        return materialize(sums, "ballot-sums") if self.share else sums

    @cached_property
    def registration_sums(self) -> DataFrame:
        """Per (delivery, raw precinct) registration sums, computed once."""
        sums = B.registration_line_sums(self.voter_registrations)
        return materialize(sums, "registration-sums") if self.share else sums

    @cached_property
    def site_sums(self) -> DataFrame:
        """Per (delivery, raw site name, raw address) vote sums, computed once."""
        sums = S.site_line_sums(self.center_ballots)
        return materialize(sums, "site-sums") if self.share else sums

    @cached_property
    def pivot(self) -> DataFrame:
        return B.pivot_ballots(self.ballot_sums)

    @cached_property
    def collisions(self) -> DataFrame:
        return B.key_collisions(self.ballot_sums, self.registration_sums)

    @cached_property
    def rejected(self) -> DataFrame:
        """Delivery ids with key collisions (at most one row per delivery)."""
        ids = self.collisions.select("delivery_id").distinct()
        return F.broadcast(ids) if self.manifest_is_small else ids

    @cached_property
    def reconciled(self) -> DataFrame:
        return P.reconcile_registration(self.pivot, self.registration_sums, self.rejected)

    @cached_property
    def turnout(self) -> DataFrame:
        return P.precinct_turnout(self.reconciled)

    @cached_property
    def totals(self) -> DataFrame:
        return B.county_totals(self.ballot_sums, self.registration_sums, self.manifest)

    @cached_property
    def shares(self) -> DataFrame:
        return P.county_shares(self.totals)

    @cached_property
    def active_deliveries(self) -> DataFrame:
        """Deliveries with ballot or registration rows and no key collision, with county."""
        ids = (self.ballot_sums.select("delivery_id")
               .union(self.registration_sums.select("delivery_id")).distinct())
        return (ids.join(self.rejected, "delivery_id", "left_anti")
                .join(self.manifest, "delivery_id"))

    @cached_property
    def both_members(self) -> DataFrame:
        """Delivery ids with both ballot and registration rows and no key collision."""
        b = self.ballot_sums.select("delivery_id").distinct()
        r = self.registration_sums.select("delivery_id").distinct()
        return b.join(r, "delivery_id").join(self.rejected, "delivery_id", "left_anti")

    @cached_property
    def shapes_per_delivery(self) -> DataFrame:
        return P.delivery_shapes(self.precinct_shapes, self.active_deliveries,
                                 broadcast=self.manifest_is_small)

    @cached_property
    def attached(self) -> DataFrame:
        return P.attach_boundaries(self.turnout, self.shapes_per_delivery)

    @cached_property
    def unmapped(self) -> DataFrame:
        return P.unmapped_precincts(self.turnout, self.precinct_shapes, self.manifest)

    @cached_property
    def precinct_layer(self) -> DataFrame:
        return P.precinct_layer(self.attached, self.totals, self.shares, self.both_members)

    # ---- deliveries ----------------------------------------------------
    @cached_property
    def listed(self) -> DataFrame:
        return D.list_deliveries(self.deliveries)

    @cached_property
    def published(self) -> DataFrame:
        return D.published_deliveries(self.listed, self.members, self.rejected)

    @cached_property
    def status(self) -> DataFrame:
        return D.delivery_status(self.listed, self.members, self.rejected)

    @cached_property
    def extract(self) -> DataFrame:
        return B.extract_time(self.ballot_sums if self.share else B.stamp_first_lines(self.ballot_counts))

    # ---- history -------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        rows = H.delivery_history_rows(self.published, self.totals, self.extract)
        return H.append_history(self.county_history, rows)

    @cached_property
    def deltas(self) -> DataFrame:
        return H.snapshot_deltas(self.history)

    @cached_property
    def current(self) -> DataFrame:
        return H.current_versions(self.published)

    @cached_property
    def snapshot_order(self) -> DataFrame:
        """(delivery_id, county, seq) of every published delivery."""
        return (self.history.where(F.col("source") == "delivery")
                .select(F.col("ref").alias("delivery_id"), "county", "seq"))


class SiteRun(Run):
    """Derived tables of the vote-center reports."""

    @cached_property
    def site_deliveries(self) -> DataFrame:
        """Delivery ids with vote-center rows."""
        return self.site_sums.select("delivery_id").distinct()

    @cached_property
    def totals_by_site(self) -> DataFrame:
        return S.site_totals(self.site_sums)

    @cached_property
    def cleaned(self) -> DataFrame:
        return S.clean_totals(self.totals_by_site)

    @cached_property
    def site_rows(self) -> DataFrame:
        with_county = self.site_deliveries.join(self.manifest, "delivery_id")
        return S.sites_by_delivery(S.named_sites(self.vote_centers), with_county,
                                   broadcast=self.manifest_is_small)

    @cached_property
    def details(self) -> DataFrame:
        return S.match_details(self.site_rows, self.cleaned)

    @cached_property
    def equipped(self) -> DataFrame:
        return S.attach_allocations(self.details, self.center_allocations)

    @cached_property
    def consolidated(self) -> DataFrame:
        return S.consolidate_sites(self.equipped)

    @cached_property
    def site_layer(self) -> DataFrame:
        return S.site_layer(self.consolidated)
