"""Access to the delivered tables and the one shared cleanup every job applies.

Every member table carries ``delivery_id`` and ``line_no``; rows equal in both
are copies of one CSV line (replayed chunks), so each line counts once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

MEMBER_TABLES = ("ballot_counts", "voter_registrations", "center_ballots")
STATIC_TABLES = ("precinct_shapes", "vote_centers", "center_allocations", "county_history")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def distinct_lines(df: DataFrame, placed_by: str = "line_no") -> DataFrame:
    """Keep one row per (delivery_id, line_no).

    Raw rows are hash-partitioned on the delivery and ``placed_by``, so no
    delivery or county lands in one task, and copies are dropped within each
    partition. Copies are equal in every column; placed by the column that a
    later aggregate groups by, the rows need no second shuffle. Copies are
    rare, so a map-side pre-aggregation over every row would cost more than
    it saves.
    """
    return df.repartition("delivery_id", placed_by).dropDuplicates(
        list(dict.fromkeys(["delivery_id", placed_by, "line_no"])))


class Tables:
    """Lazily opened inputs below one folder; column pruning is left to Catalyst."""

    def __init__(self, spark: SparkSession, base: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.overrides = dict(overrides or {})

    def _read(self, name: str) -> DataFrame:
        """The table ``name``: an override when given (a stream's listing so far,
        static tables read once per run), else its Parquet file."""
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.base, name)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("deliveries")

    @cached_property
    def ballot_counts(self) -> DataFrame:
        return self._read("ballot_counts")

    @cached_property
    def voter_registrations(self) -> DataFrame:
        return self._read("voter_registrations")

    @cached_property
    def center_ballots(self) -> DataFrame:
        return self._read("center_ballots")

    @cached_property
    def precinct_shapes(self) -> DataFrame:
        return self._read("precinct_shapes")

    @cached_property
    def vote_centers(self) -> DataFrame:
        return self._read("vote_centers")

    @cached_property
    def center_allocations(self) -> DataFrame:
        return self._read("center_allocations")

    @cached_property
    def county_history(self) -> DataFrame:
        return self._read("county_history")

    @cached_property
    def ballots(self) -> DataFrame:
        """ballot_counts with each line once."""
        return distinct_lines(self.ballot_counts)

    @cached_property
    def registrations(self) -> DataFrame:
        """voter_registrations with each line once."""
        return distinct_lines(self.voter_registrations)

    @cached_property
    def site_votes(self) -> DataFrame:
        """center_ballots with each line once."""
        return distinct_lines(self.center_ballots)
