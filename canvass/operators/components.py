"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b`` (long). Nodes without a link to
    another node are left out, as are links with a null end.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them, until the graph is a set of stars. Rounds grow with
    the logarithm of the graph's size; each is written to the shared folder.
    All tables grow with the graph, so none is broadcast: that would pass it
    through the driver.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        wide = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least.hint("merge"), "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = materialize(near.select("e.*").where("a <> b").distinct(), "links")
