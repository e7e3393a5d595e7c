"""The delivery manifest: archives in the inbox, their times, and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import archive_time, file_name, run_stamp, updated_label

MEMBER_NAMES = ("ballot_counts", "center_ballots", "voter_registrations")


def epoch_micros(col: str):
    """Microseconds since 1970 of a wall-clock timestamp, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {col})")


class NoArchivesError(RuntimeError):
    """The inbox listing holds no archive."""


def archives(manifest: DataFrame) -> DataFrame:
    """Rows of the listing that are zip archives ('.zip', case-sensitive)."""
    return (manifest.where(F.col("path").endswith(".zip"))
            .select("delivery_id", "county", "path", "modification_time", "length"))


def list_deliveries(manifest: DataFrame) -> DataFrame:
    """The archives of the listing; fails when there are none."""
    out = archives(manifest)
    if out.isEmpty():
        raise NoArchivesError("the inbox listing holds no .zip archive")
    return out


def latest_delivery(listed: DataFrame) -> DataFrame:
    """Per county, the archive with the greatest modification time, then path."""
    best = F.max_by(F.struct("delivery_id", "path", "modification_time"),
                    F.struct("modification_time", "path"))
    return (listed.groupBy("county").agg(best.alias("b"))
            .select("county", "b.delivery_id", "b.path", "b.modification_time"))


def delivery_time_labels(listed: DataFrame) -> DataFrame:
    """Extract time read from each archive name, the page label and the file stamp.

    snapshot_time is the archive time, or the modification time when the
    name is invalid; the label and stamp are null for invalid names.
    """
    named = listed.withColumn("file_name", file_name("path"))
    timed = named.withColumn("archive_time", archive_time("file_name"))
    return timed.select(
        "delivery_id", "county", "file_name", "archive_time",
        updated_label("archive_time").alias("updated_label"),
        run_stamp("archive_time").alias("run_stamp"),
        F.coalesce("archive_time", "modification_time").alias("snapshot_time"))


def timed_deliveries(listed: DataFrame) -> DataFrame:
    """Archives with their snapshot_time (name time, else modification time)."""
    labels = delivery_time_labels(listed).select("delivery_id", "archive_time", "run_stamp",
                                                 "snapshot_time")
    return listed.join(labels, "delivery_id")


def bad_delivery_names(listed: DataFrame) -> DataFrame:
    """Archives whose name gives no extract time; they fall back to modification time."""
    return (timed_deliveries(listed).where(F.col("archive_time").isNull())
            .select("delivery_id", "county", "path", file_name("path").alias("file_name"),
                    F.col("modification_time").alias("fallback_time")))


def late_deliveries(listed: DataFrame) -> DataFrame:
    """Archives that arrived after a newer extract of the same county.

    A window over each county's archives in arrival order collects the
    snapshot times of strictly earlier arrivals; the archive is late when
    some of them are newer than its own. A county's archive count is small
    and does not grow with the precinct data.
    """
    timed = timed_deliveries(listed).where(F.col("snapshot_time").isNotNull())
    arrival = epoch_micros("modification_time")
    earlier = (Window.partitionBy("county").orderBy(arrival)
               .rangeBetween(Window.unboundedPreceding, -1))
    counted = timed.withColumn(
        "n_newer",
        F.size(F.filter(F.collect_list("snapshot_time").over(earlier),
                        lambda t: t > F.col("snapshot_time"))).cast("long"))
    return (counted.where(F.col("n_newer") > 0)
            .select("delivery_id", "county", "path", "snapshot_time", "modification_time",
                    "n_newer"))


def member_presence(members: dict[str, DataFrame]) -> DataFrame:
    """One row per delivery id seen in any member, with a flag per member table."""
    out = None
    for name in MEMBER_NAMES:
        ids = members[name].select("delivery_id").distinct().withColumn(f"has_{name}", F.lit(True))
        out = ids if out is None else out.join(ids, "delivery_id", "full")
    return out


def incomplete_deliveries(listed: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Archives lacking one or more member files; ``missing`` names them, sorted."""
    present = member_presence(members)
    joined = listed.join(present, "delivery_id", "left")
    missing = F.array_compact(F.array(*[
        F.when(F.col(f"has_{name}").isNull(), F.lit(name)) for name in sorted(MEMBER_NAMES)]))
    return (joined.select("delivery_id", "county", "path", missing.alias("missing"))
            .where(F.size("missing") > 0))


def published_deliveries(listed: DataFrame, members: dict[str, DataFrame],
                         rejected: DataFrame) -> DataFrame:
    """Archives that a refresh publishes: all three members present, no key collision.

    Returns the listing columns plus snapshot_time and run_stamp.
    """
    present = member_presence(members)
    complete = present.where(F.col("has_ballot_counts") & F.col("has_center_ballots")
                             & F.col("has_voter_registrations")).select("delivery_id")
    return (timed_deliveries(listed)
            .join(complete, "delivery_id", "left_semi")
            .join(rejected, "delivery_id", "left_anti"))


def delivery_status(listed: DataFrame, members: dict[str, DataFrame],
                    rejected: DataFrame) -> DataFrame:
    """Per archive: 'incomplete', else 'key_collision', else 'published'."""
    present = member_presence(members)
    complete = (F.col("has_ballot_counts") & F.col("has_center_ballots")
                & F.col("has_voter_registrations"))
    flagged = rejected.withColumn("collides", F.lit(True))
    status = (F.when(~F.coalesce(complete, F.lit(False)), F.lit("incomplete"))
              .when(F.col("collides"), F.lit("key_collision"))
              .otherwise(F.lit("published")))
    return (listed.join(present, "delivery_id", "left")
            .join(flagged, "delivery_id", "left")
            .select("delivery_id", "county", "path", "modification_time", status.alias("status")))
