"""Vote-center sites from per-county GeoJSON FeatureCollection files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Site-file property names and the columns they become.
SITE_PROPERTIES = [
    ("Vote Location Id", "location_id", T.LongType()),
    ("County Id", "county_id", T.StringType()),
    ("Name", "name", T.StringType()),
    ("Address", "address", T.StringType()),
    ("Hours Of Operation", "hours", T.StringType()),
]

FEATURE_FILE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType(
            [T.StructField(src, kind) for src, _, kind in SITE_PROPERTIES])),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])


def geometry_from_geojson(kind, text):
    """GeoJSON coordinates text to the [part][ring][vertex][lon, lat] layout."""
    point = F.from_json(text, "array<double>")
    polygon = F.from_json(text, "array<array<array<double>>>")
    multi = F.from_json(text, "array<array<array<array<double>>>>")
    coords = (F.when(kind == "Point", F.array(F.array(F.array(point))))
              .when(kind == "Polygon", F.array(polygon))
              .when(kind == "MultiPolygon", multi))
    return F.when(kind.isNotNull(), F.struct(kind.alias("type"), coords.alias("coordinates")))


def read_site_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feature of every '<county>.geojson' file below ``folder``.

    Coordinates are read as raw JSON text and parsed per geometry type, so
    points and polygons share one reader.
    """
    files = (spark.read.schema(FEATURE_FILE).option("multiLine", "true")
             .option("recursiveFileLookup", "true").json(folder)
             .select(F.url_decode(F.regexp_extract(F.col("_metadata.file_name"),
                                                   r"^(.*)\.geojson$", 1)).alias("county"),
                     F.explode("features").alias("f")))
    props = [F.col(f"f.properties.`{src}`").alias(name) for src, name, _ in SITE_PROPERTIES]
    return files.select(
        props[0], "county", *props[1:],
        geometry_from_geojson(F.col("f.geometry.type"), F.col("f.geometry.coordinates"))
        .alias("geometry"))
