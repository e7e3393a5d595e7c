"""Ballot-count aggregates: precinct pivot, key collisions, county totals.

Raw member rows are reduced once to per-(delivery, raw precinct) line
sums, each line counted once; the pivot, key collisions and county totals
all derive from those sums. Counts are cumulative per delivery, so
deliveries are never added together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import normalize_key, parse_wallclock
from canvass.session import materialize
from canvass.tables import distinct_lines

# Vote categories of the precinct pivot: (output column, tested column, exact value).
# They overlap (a row can count under a return method and a voting type), and
# other categories (FAX, Early, ...) count only in the total.
CATEGORIES: list[tuple[str, str, str]] = [
    ("mail", "return_method", "Mail"),
    ("drop_box", "return_method", "Drop Box"),
    ("vote_center_drop_off", "return_method", "Vote Center Drop Off"),
    ("in_person", "voting_type", "In Person Live Ballot"),
    ("cvr", "voting_type", "CVR"),
]
CATEGORY_COLUMNS = [name for name, _, _ in CATEGORIES]
VOTE_COLUMNS = CATEGORY_COLUMNS + ["total_votes"]


def _category_sums(zero_fill: bool = True) -> list:
    def z(c):
        return F.coalesce(c, F.lit(0).cast("long")) if zero_fill else c

    sums = [z(F.sum(F.when(F.col(col) == value, F.col("votes")))).alias(name)
            for name, col, value in CATEGORIES]
    return sums + [z(F.sum("votes")).alias("total_votes")]


def ballot_line_sums(ballot_counts: DataFrame) -> DataFrame:
    """Per (delivery_id, raw precinct): category sums, total and line count.

    Each line counts once. One shuffle by delivery and precinct serves both
    the removal of copies and the sums. Null precincts form their own group,
    which county totals keep. Every precinct-level result
    of a delivery is derived from this much smaller table.
    """
    lines = distinct_lines(ballot_counts.select("delivery_id", "precinct", "line_no",
                                                "voting_type", "return_method", "votes",
                                                "extract_ts_raw"), placed_by="precinct")
    return (lines.groupBy("delivery_id", "precinct")
            .agg(*_category_sums(zero_fill=False), F.count(F.lit(1)).alias("n_lines"),
                 F.min("line_no").alias("first_line"),
                 F.min_by("extract_ts_raw", "line_no").alias("first_extract_ts_raw")))


def registration_line_sums(voter_registrations: DataFrame) -> DataFrame:
    """Per (delivery_id, raw precinct): active voters (null when no line has a
    count) and line count, each line once."""
    lines = distinct_lines(voter_registrations.select("delivery_id", "precinct", "line_no",
                                                      "active_voters"), placed_by="precinct")
    return (lines.groupBy("delivery_id", "precinct")
            .agg(F.sum("active_voters").alias("active_voters"),
                 F.count(F.lit(1)).alias("n_lines")))


def pivot_ballots(ballot_sums: DataFrame) -> DataFrame:
    """Long to wide: one row per (delivery_id, normalised precinct).

    ``ballot_sums`` is ``ballot_line_sums``; spellings that normalise to one
    key are summed. Rows with a null precinct are left out; sums with no
    value are 0.
    """
    zero = F.lit(0).cast("long")
    return (ballot_sums.where(F.col("precinct").isNotNull())
            .groupBy("delivery_id", normalize_key("precinct").alias("precinct"))
            .agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in VOTE_COLUMNS]))


def repeated_key_lines(lines: DataFrame, by_line: bool) -> DataFrame:
    """Lines whose normalised precinct key stands in their delivery in two spellings
    or, ``by_line``, on two lines.

    Such keys are rare. They are found from the spellings of each delivery, so
    only their lines are left to be compared and counted one by one.
    """
    line = F.coalesce("line_no", F.lit(-(1 << 63)))
    spellings = (lines.where(F.col("precinct").isNotNull()).groupBy("delivery_id", "precinct")
                 .agg(F.min(line).alias("first"), F.max(line).alias("last")))
    several = F.col("n") > 1
    keys = (spellings.groupBy(F.col("delivery_id").alias("of"), normalize_key("precinct").alias("key"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
            .where(several | (F.col("first") < F.col("last")) if by_line else several))
    return lines.join(materialize(keys.select("of", "key"), "repeated-keys"),
                      F.col("delivery_id").eqNullSafe(F.col("of")) & (normalize_key("precinct") == F.col("key")), "left_semi")


def key_collisions(ballot_sums: DataFrame, registration_sums: DataFrame) -> DataFrame:
    """Normalised precinct keys that collide within one delivery.

    Ballots collide when two or more distinct raw spellings normalise to one
    key; registrations when two or more lines carry one key. Both inputs are
    per-spelling line sums, so the raw-key lists are built from distinct
    spellings only.
    """
    def collect(df: DataFrame, source: str, min_spellings: int, min_rows: int) -> DataFrame:
        return (df.where(F.col("precinct").isNotNull())
                .groupBy("delivery_id", normalize_key("precinct").alias("key"))
                .agg(F.count(F.lit(1)).alias("n_spellings"),
                     F.sum("n_lines").alias("n_rows"),
                     F.array_sort(F.collect_list("precinct")).alias("raw_keys"))
                .where((F.col("n_spellings") >= min_spellings) & (F.col("n_rows") >= min_rows))
                .select("delivery_id", F.lit(source).alias("source"),
                        F.col("key").alias("precinct"), "raw_keys", "n_rows"))

    return (collect(ballot_sums, "ballot_counts", 2, 0)
            .unionByName(collect(registration_sums, "voter_registrations", 1, 2)))


def county_totals(ballot_sums: DataFrame, registration_sums: DataFrame,
                  deliveries: DataFrame) -> DataFrame:
    """Per-delivery county totals over every line, unfiltered.

    Null, unmatched, colliding and rejected precincts all count. A sum is 0
    when its member has lines but no value, and null when the member has no
    lines for the delivery.
    """
    zero = F.lit(0).cast("long")
    votes = (ballot_sums.groupBy("delivery_id")
             .agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in VOTE_COLUMNS]))
    voters = (registration_sums.groupBy("delivery_id")
              .agg(F.coalesce(F.sum("active_voters"), zero).alias("active_voters")))
    manifest = deliveries.select("delivery_id", "county")
    return (votes.join(voters, "delivery_id", "full")
            .join(manifest, "delivery_id", "left")
            .select("delivery_id", "county", "active_voters", "total_votes", *CATEGORY_COLUMNS))


def stamp_first_lines(ballot_counts: DataFrame) -> DataFrame:
    """The first line of each stamp of a delivery: few rows, as most deliveries have one stamp."""
    return (ballot_counts.groupBy("delivery_id", F.col("extract_ts_raw").alias("first_extract_ts_raw"))
            .agg(F.min("line_no").alias("first_line")))


def extract_time(first_lines: DataFrame) -> DataFrame:
    """Extract time of each delivery from its first ballot line, raw and parsed.

    ``first_lines`` holds the first line of each stamp or, as ``ballot_line_sums``
    does, of each precinct, with its stamp.
    """
    return (first_lines.groupBy("delivery_id")
            .agg(F.min_by("first_extract_ts_raw", "first_line").alias("extract_ts_raw"))
            .withColumn("extract_ts", parse_wallclock("extract_ts_raw")))


def duplicate_profile(members: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct lines and surplus repeated rows per member table and delivery.

    ``members`` maps a table name to its raw (not de-duplicated) rows.
    """
    out = None
    for source, df in members.items():
        prof = (df.groupBy("delivery_id")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct("line_no").alias("n_distinct"))
                .select(F.lit(source).alias("source"), "delivery_id", "n_rows", "n_distinct",
                        (F.col("n_rows") - F.col("n_distinct")).alias("surplus")))
        out = prof if out is None else out.unionByName(prof)
    return out
