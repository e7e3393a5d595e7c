"""The nearest site of the same county for many places, over growing grid cells.

Places look for sites in their own and the eight surrounding cells. A site found
there is final if it is nearer than any site outside those cells can be; all
other places go on with cells of four times the width. So each round handles only
places without a near site, and no county is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.session import materialize

EARTH_KM = 6371.0
#: Cells around the globe in each round; the last round looks at whole counties.
COLUMNS = (4096, 1024, 256, 64, 16, 4, 1)


def distance_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Great-circle distance of two places in degrees; precise also for a few metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(y1, y2) + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * half(x1, x2)
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_KM)


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """``id``, ``location_id`` and ``distance_km`` of each place whose county has a site.

    ``places``: id, county, x, y. ``sites``: location_id, county, x, y (degrees).
    Among equally near sites the lowest location_id wins.
    """
    open_ = materialize(places.where("x IS NOT NULL AND y IS NOT NULL")
                        .join(sites.select("county").distinct(), "county", "left_semi"), "places")
    found = None
    for n in COLUMNS:
        size = 360 / n
        column, row = (lambda c: F.pmod(F.floor(F.col(c) / size), F.lit(n))), lambda c: F.floor(F.col(c) / size)
        around = F.array(*[F.lit(k).cast("long") for k in ((-1, 0, 1) if n > 1 else (0,))])
        cells = (open_.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around if n > 1 else F.array(F.lit(0).cast("long"))))
                 .select("id", "county", "x", "y", F.pmod(column("x") + F.col("dx"), F.lit(n)).alias("cx"),
                         (row("y") + F.col("dy") if n > 1 else F.lit(0).cast("long")).alias("cy")))
        filed = sites.select("location_id", "county", F.col("x").alias("sx"), F.col("y").alias("sy"), column("x").alias("cx"),
                             (row("y") if n > 1 else F.lit(0).cast("long")).alias("cy"))
        # no site outside the cells can be nearer than the closest point one cell's width away
        reach = (F.asin(F.cos(F.radians("y")) * F.sin(F.radians(F.lit(float(size))))) * EARTH_KM if n > 1 else F.lit(float("inf")))
        best = cells.join(filed, ["county", "cx", "cy"]).groupBy("id").agg(
            F.min(F.struct(distance_km(F.col("x"), F.col("y"), F.col("sx"), F.col("sy")).alias("km"), "location_id")).alias("b"),
            F.first(reach).alias("reach"))
        done = materialize(best.where("b.km < reach").select("id", "b.location_id", F.col("b.km").alias("distance_km")), "nearest")
        found = done if found is None else found.unionByName(done)
        open_ = materialize(open_.join(done, "id", "left_anti"), "places")
        if open_.isEmpty():
            break
    return found
