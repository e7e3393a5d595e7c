"""Precinct figures across a county's published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import percent
from canvass.session import materialize
from canvass.sinks import store

CURRENT_COLUMNS = ["county", "precinct", "delivery_id", "match_status", "active_voters",
                   "total_votes", "pctvote"]


def precinct_deltas(reconciled: DataFrame, snapshot_order: DataFrame) -> DataFrame:
    """Change in votes and voters since the precinct's previous published snapshot.

    ``snapshot_order`` holds (delivery_id, county, seq) of the published
    deliveries. The window partitions by (county, precinct), so each
    partition holds one precinct's few snapshots.
    """
    rows = reconciled.join(snapshot_order, "delivery_id")
    prev = Window.partitionBy("county", "precinct").orderBy("seq")
    return rows.select(
        "delivery_id", "county", "precinct",
        F.lag("delivery_id").over(prev).alias("prev_delivery_id"),
        (F.col("total_votes") - F.lag("total_votes").over(prev)).alias("delta_total"),
        (F.col("active_voters") - F.lag("active_voters").over(prev)).alias("delta_active"))


def method_trend(reconciled: DataFrame, snapshot_order: DataFrame) -> DataFrame:
    """Voting-method shares per precinct and published snapshot, with the shift of the
    mail and in-person shares, in points, since the precinct's previous snapshot."""
    rows = reconciled.join(snapshot_order, "delivery_id").select(
        "delivery_id", "precinct", "county", "seq", "total_votes",
        *[percent(c, "total_votes").alias(f"{c}_share")
          for c in ("mail", "drop_box", "in_person", "vote_center_drop_off")])
    prev = Window.partitionBy("county", "precinct").orderBy("seq")
    return rows.select("*", *[
        (F.rint((F.col(f"{c}_share") - F.lag(f"{c}_share").over(prev)) * 10) / 10).alias(f"{c}_shift")
        for c in ("mail", "in_person")])


def upsert_rows(reconciled: DataFrame, published: DataFrame) -> DataFrame:
    """Reconciled rows of published deliveries keyed for the current-state table.

    ``snapshot`` places a row in time by facts of its own delivery, which stay
    the same whatever arrives later.
    """
    order = published.select("delivery_id", "county", F.struct(
        "snapshot_time", "modification_time", "delivery_id").alias("snapshot"))
    return (reconciled.join(order, "delivery_id")
            .select("county", "precinct", "delivery_id", "match_status", "active_voters",
                    "total_votes", percent("total_votes", "active_voters").alias("pctvote"),
                    "snapshot"))


def current_state(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge updates into the current table: per (county, precinct), the later snapshot wins.

    Merging in any order, in any grouping, or replaying a delivery gives the
    same table. The aggregate is partial, so a precinct with many updates is
    merged map-side.
    """
    rows = updates if current is None else current.unionByName(updates)
    kept = CURRENT_COLUMNS[2:]
    latest = F.max_by(F.struct(*kept, "snapshot"), F.col("snapshot"))
    return (rows.groupBy("county", "precinct").agg(latest.alias("r"))
            .select("county", "precinct", *[f"r.{c}" for c in kept], "r.snapshot"))


def merge_current(updates: DataFrame, path: str) -> DataFrame:
    """Merge updates into the stored current table at ``path`` and return that table.

    Only the partitions of counties that have updates are read and replaced.
    """
    spark = updates.sparkSession
    updates = materialize(updates, "current-updates")
    stored = store.read_or_none(spark, path)
    if stored is not None:
        stored = stored.join(updates.select("county").distinct(), "county", "left_semi")
    merged = materialize(current_state(stored, updates), "current-merged")
    store.write_by(merged.withColumn("county_part", store.county_part()), path, "county_part")
    return store.read_keyed(spark, path, merged.schema).select(*CURRENT_COLUMNS)
