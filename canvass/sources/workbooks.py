"""Equipment allocations from per-county workbooks (first sheet) or CSV files."""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.session import ship_with_closures
from canvass.sources.files import binary_files

ship_with_closures(__name__)

# Workbook headers (matched ignoring case) and the columns they become.
ALLOCATION_HEADERS = [
    ("vote_center_sos_id", "vote_center_sos_id"),
    ("size", "size"),
    ("bmd_allocated", "bmd_allocated"),
    ("epollbook_allocated", "epollbook_allocated"),
]

ALLOCATION_ROWS = T.StructType([
    T.StructField("vote_center_sos_id", T.LongType()),
    T.StructField("county", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("bmd_allocated", T.LongType()),
    T.StructField("epollbook_allocated", T.LongType()),
])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


class WorkbookError(ValueError):
    """A workbook the allocation reader cannot use."""


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(data: bytes) -> list[list]:
    """Cell values of the first sheet, row by row (text or float; empty cells None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                      if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(book.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, object] = {}
        for cell in row.findall("m:c", _NS):
            kind, v = cell.get("t"), cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(cell.find("m:is", _NS))
            elif kind == "str" and v is not None:
                value = v.text
            elif v is not None and v.text is not None:
                value = float(v.text)
            else:
                value = None
            values[_column_index(cell.get("r"))] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _as_long(v):
    if v is None or v == "":
        return None
    try:
        return int(float(v))
    except ValueError:
        return None


def _allocation_rows(rows: list[list], county: str, name: str) -> pd.DataFrame:
    """Allocation rows of one table whose first row is its header, columns in any order."""
    if not rows:
        return pd.DataFrame([], columns=ALLOCATION_ROWS.fieldNames())
    header = [str(h).strip().lower() if h is not None else "" for h in rows[0]]
    try:
        pos = {col: header.index(src) for src, col in ALLOCATION_HEADERS}
    except ValueError as err:
        raise WorkbookError(f"{name}: missing allocation header ({err})") from None
    out = []
    for r in rows[1:]:
        cell = (lambda c: r[pos[c]] if pos[c] < len(r) else None)
        size = cell("size")
        out.append((_as_long(cell("vote_center_sos_id")), county, None if size is None else str(size),
                    _as_long(cell("bmd_allocated")), _as_long(cell("epollbook_allocated"))))
    return pd.DataFrame(out, columns=ALLOCATION_ROWS.fieldNames())


def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rel, content in zip(batch["relative_path"], batch["content"]):
            county = re.sub(r"\.xlsx$", "", rel.rsplit("/", 1)[-1], flags=re.I)
            yield _allocation_rows(first_sheet_rows(content), county, rel)


def ingest_allocation_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first sheet of every '<county>.xlsx' below ``folder``."""
    files = binary_files(spark, folder, "*.xlsx").select("relative_path", "content")
    return files.mapInPandas(_decode_workbooks, ALLOCATION_ROWS)


def _decode_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rel, content in zip(batch["relative_path"], batch["content"]):
            rows = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig")))
            county = unquote(re.sub(r"\.csv$", "", rel.rsplit("/", 1)[-1], flags=re.I))
            yield _allocation_rows([[v or None for v in r] for r in rows if r], county, rel)


def read_allocation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The same table from '<county>.csv' files; each file's own header names its columns."""
    files = binary_files(spark, folder, "*.csv").select("relative_path", "content")
    return files.mapInPandas(_decode_csv, ALLOCATION_ROWS)
