"""Precinct boundaries from shapefile sets (.shp geometry, .dbf attributes).

Each set is decoded by one task. Polygon records list rings; a clockwise
ring starts a shell and a counter-clockwise ring is a hole of the shell that
contains it. Output follows GeoJSON: exterior rings counter-clockwise,
holes clockwise, 'Polygon' for one shell and 'MultiPolygon' for several.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.operators.geometry import GEOMETRY_TYPE
from canvass.session import ship_with_closures
from canvass.sources.files import binary_files

ship_with_closures(__name__)

BOUNDARY_ROWS = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("precinct", T.StringType()),
    T.StructField("geometry", GEOMETRY_TYPE),
])

NULL_SHAPE, POLYGON = 0, 5

# Decoded records per output frame, so that a county of any size takes little memory.
CHUNK_ROWS = 1000


class ShapefileError(ValueError):
    """A record the boundary reader does not accept."""


def _signed_area(ring: list[list[float]]) -> float:
    return 0.5 * sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]))


def _inside(pt, ring) -> bool:
    x, y = pt
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def assemble_polygon(rings: list[list[list[float]]]) -> dict:
    """Group shapefile rings into GeoJSON parts (shell first, then its holes)."""
    shells, holes = [], []
    for ring in rings:
        (shells if _signed_area(ring) < 0 else holes).append(ring)
    if not shells:
        shells, holes = holes, []
    parts = [[list(reversed(shell))] for shell in shells]
    for hole in holes:
        around = [i for i, s in enumerate(shells) if _inside(hole[0], s)]
        owner = min(around, key=lambda i: abs(_signed_area(shells[i])), default=0)
        parts[owner].append(list(reversed(hole)))
    return {"type": "Polygon" if len(parts) == 1 else "MultiPolygon", "coordinates": parts}


def shp_records(data: bytes) -> list[tuple[int, int]]:
    """Begin and end of every record's content in a .shp file."""
    out, pos = [], 100
    while pos + 8 <= len(data):
        _, words = struct.unpack(">ii", data[pos:pos + 8])
        out.append((pos + 8, pos + 8 + 2 * words))
        pos = out[-1][1]
    return out


def read_shp(data: bytes, name: str) -> Iterator[dict | None]:
    """Geometry of every record of a .shp file, one at a time in record order."""
    for number, (begin, end) in enumerate(shp_records(data), start=1):
        body = data[begin:end]
        kind = struct.unpack("<i", body[:4])[0]
        if kind == NULL_SHAPE:
            yield None
            continue
        if kind != POLYGON:
            raise ShapefileError(f"{name}: record {number} has shape type {kind}, "
                                 "only polygons are accepted")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        flat = struct.unpack(f"<{2 * n_points}d", body[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
        points = [[flat[2 * i], flat[2 * i + 1]] for i in range(n_points)]
        bounds = starts[1:] + [n_points]
        yield assemble_polygon([points[a:b] for a, b in zip(starts, bounds)])


def read_dbf(data: bytes, encoding: str = "utf-8") -> list[dict | None]:
    """Attribute rows of a dBase III table, None for deleted ones; blank text is null."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        desc = data[pos:pos + 32]
        fname = desc[:11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((fname, chr(desc[11]), desc[16]))
        pos += 32
    rows = []
    for i in range(n_records):
        rec = data[header_len + i * record_len: header_len + (i + 1) * record_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        offset, row = 1, {}
        for fname, ftype, length in fields:
            text = rec[offset:offset + length].decode(encoding).rstrip(" ")
            offset += length
            row[fname] = None if text.strip() == "" else (
                text if ftype == "C" else float(text) if ftype in "NF" else text)
        rows.append(row)
    return rows


def _decode_set(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    folder, stem = key
    files = {ext: content for pdf in batches for ext, content in zip(pdf["ext"], pdf["content"])}
    if "shp" not in files or "dbf" not in files:
        raise ShapefileError(f"{folder}/{stem}: a shapefile set needs .shp and .dbf")
    encoding = files["cpg"].decode("ascii").strip() if "cpg" in files else "utf-8"
    attrs = read_dbf(files["dbf"], "utf-8" if encoding.upper().replace("-", "") == "UTF8" else encoding)
    n_shapes = len(shp_records(files["shp"]))
    if n_shapes != len(attrs):
        raise ShapefileError(f"{folder}/{stem}: {n_shapes} shapes but {len(attrs)} attribute rows")
    county = folder.rsplit("/", 1)[-1]
    rows = ((county, a.get("PRECINCT"), g) for a, g in zip(attrs, read_shp(files["shp"], f"{folder}/{stem}.shp"))
            if a is not None)  # deleted records go as a whole
    while part := list(islice(rows, CHUNK_ROWS)):
        yield pd.DataFrame(part, columns=BOUNDARY_ROWS.names)


def ingest_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shapefile record below ``folder``: county (the set's folder
    name), precinct (the PRECINCT field) and geometry."""
    files = binary_files(spark, folder, "*.{shp,dbf,cpg}").select(
        F.regexp_extract("relative_path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("relative_path", r"([^/]*)\.[^./]*$", 1).alias("stem"),
        F.lower(F.regexp_extract("relative_path", r"\.([^./]*)$", 1)).alias("ext"),
        "content")
    return files.groupBy("folder", "stem").applyInPandas(_decode_set, BOUNDARY_ROWS)


def ingest_boundaries_once(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Decode the shapefiles into a Parquet feature table once, then read it."""
    ingest_boundaries(spark, folder).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
