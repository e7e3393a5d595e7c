"""Approximate distribution views that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import normalize_key


def turnout_quantiles(turnout: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of pctvote per delivery (rank error ~1/accuracy)."""
    q = F.percentile_approx("pctvote", [0.1, 0.5, 0.9], accuracy)
    return (turnout.groupBy("delivery_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("delivery_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def precinct_count(ballot_counts: DataFrame, manifest: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised precincts per county.

    ``manifest`` (delivery_id, county) is the small delivery listing; the
    sketch is built with partial aggregation, so only per-task sketch states,
    not ballot rows, are shuffled by county. A county whose ballots name no
    precinct counts 0.
    """
    keyed = (ballot_counts.join(manifest, "delivery_id")
             .select("county", normalize_key("precinct").alias("precinct")))
    return (keyed.groupBy("county")
            .agg(F.approx_count_distinct("precinct", rsd).cast("double").alias("precincts_est")))
