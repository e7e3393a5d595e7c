"""Delete runs of lines that an earlier document, or an earlier part of the same one, already has.

A run counts from a number of lines or a number of words on, so one long line
is enough. Every run that counts is made up of windows of at most ``run``
lines that count themselves. Each window names its smallest line hash as a
fingerprint, so equal windows name the same line. Fingerprints are joined by
hash over the corpus. Only around those that occur more than once are the
windows looked at that they stand for. Windows that occur earlier mark their
lines, and overlapping ones make up the longer runs. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.session import materialize


#: Scripts that set no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
#: A word, or a letter of such a script. ASCII is taken first, as looking up a letter's script is slow.
WORD = rf"[!-~]++(?:[^\s{UNSPACED}]++)?|[^\s{UNSPACED}]++|[{UNSPACED}]"


def is_blank(line: Column) -> Column:
    """Whether a line holds nothing but ASCII white space, such as the rest of a CR LF line end."""
    return F.btrim(line, F.lit(" \t\r\x0b\f")) == ""


def windows_of(run: int) -> list[range]:
    """The windows of up to ``run`` lines that hold line ``run`` - 1."""
    return [range(start, start + size) for size in range(1, run + 1) for start in range(run - size, run)]


def stands_for(window: range, run: int, words: int, h: Callable[[int], Column], n: Callable[[int], Column]) -> Column:
    """Whether line ``run`` - 1 is the fingerprint of a window: it has the smallest hash (the first of
    equals), and the window counts and is not made up of shorter ones that do. ``h``, ``n``: hash and words of a line."""
    own, total = run - 1, lambda lines: sum((n(k) for k in lines), F.lit(0))
    found = F.lit(True) if len(window) == run else total(window) >= words
    if len(window) > 1:
        found &= F.least(total(window[1:]), total(window[:-1])) < words
    for k in window:
        if k != own:
            found &= h(own) < h(k) if k < own else h(own) <= h(k)
    return F.coalesce(found, F.lit(False))


def fingerprint_lines(docs: DataFrame, run: int, words: int) -> DataFrame:
    """The fingerprints of each text: ``doc_id``, ``at`` (number among the lines that are not blank),
    and ``h0``, ``h1``, ..., ``i0``, ``i1``, ... and ``n0``, ``n1``, ...: hashes, line numbers and words of the
    ``run`` - 1 lines before, of the line itself, and of the ``run`` - 1 lines after it; null beyond the text."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(
        F.when(~is_blank(x), F.xxhash64(x)).alias("h"), i.alias("i"), F.regexp_count(x, F.lit(WORD)).alias("n"))), lambda s: s["h"].isNotNull())
    edge = F.array_repeat(F.struct(*[F.lit(None).cast(kind).alias(x) for x, kind in (("h", "long"), ("i", "int"), ("n", "int"))]), run - 1)
    read = docs.where("text IS NOT NULL").select("doc_id", lines.alias("lines"))
    padded = F.concat(edge, "lines", edge)
    beside = F.arrays_zip(*[F.slice(padded, k + 1, F.size("lines")).alias(f"c{k}") for k in range(2 * run - 1)])

    def named(z: Column) -> Column:
        return reduce(or_, [stands_for(w, run, words, lambda k: z[f"c{k}"]["h"], lambda k: z[f"c{k}"]["n"]) for w in windows_of(run)])

    placed = F.filter(F.transform(beside, lambda z, i: F.struct(i.alias("at"), *[z[f"c{k}"].alias(f"c{k}") for k in range(2 * run - 1)])), named)
    return read.select("doc_id", F.explode(placed).alias("p")).select(
        "doc_id", "p.at", *[F.col(f"p.c{k}.{x}").alias(f"{x}{k}") for k in range(2 * run - 1) for x in "hin"])


def repeated_lines(docs: DataFrame, run: int, words: int) -> DataFrame:
    """``doc_id`` and ``gone``: for each line up to the last repeated one, whether it lies in a window that occurs earlier."""
    seeds = materialize(fingerprint_lines(docs, run, words), "line-fingerprints")
    own = f"h{run - 1}"
    again = seeds.groupBy(own).agg(F.count("*").alias("n")).where("n > 1").select(own)
    windows = [F.when(stands_for(w, run, words, lambda k: F.col(f"h{k}"), lambda k: F.col(f"n{k}")), F.struct(
        F.struct("doc_id", (F.col("at") - (run - 1) + w[0]).alias("start")).alias("place"),
        F.xxhash64(*[f"h{j}" for j in w]).alias("a"), F.xxhash64(F.lit(1), *[f"h{j}" for j in w]).alias("b"),
        F.array(*[f"i{j}" for j in w]).alias("lines"))) for w in windows_of(run)]
    extended = materialize(seeds.join(again, own).select(F.explode(F.array_compact(F.array(*windows))).alias("w")).select("w.*"), "line-windows")
    earliest = extended.groupBy("a", "b").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest")
    later = extended.join(earliest, ["a", "b"]).where("place > earliest")
    covered = later.select("place.doc_id", F.explode("lines").alias("line")).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    steps = F.arrays_zip(F.col("lines").alias("line"), F.concat(F.array(F.lit(-1)), F.slice("lines", 1, F.size("lines") - 1)).alias("before"))
    gone = F.flatten(F.transform(steps, lambda s: F.concat(F.array_repeat(F.lit(False), s["line"] - s["before"] - 1), F.array(F.lit(True)))))
    return covered.select("doc_id", gone.alias("gone"), F.size("lines").alias("n_removed"))


def dedup_lines(docs: DataFrame, run: int = 3, words: int = 8) -> DataFrame:
    """Every document with repeated runs deleted from ``text``, its other columns, ``n_lines`` and ``n_removed``.

    A line goes if it lies in consecutive lines, at least ``run`` of them or
    with at least ``words`` words, that also occur earlier: in a document of a
    smaller id, or further up in the same one. Runs are judged on the input.
    Blank lines do not count and stay. The first copy of everything stays, and
    so do repeats that are shorter in both measures.

    Null texts stay null, with no lines. Rows without an id are returned as
    they are. Rows that share an id are taken for one another's copies: each
    is cleaned by what is found for the id. Columns of ``docs`` with the new
    names are replaced.
    """
    new = ("gone", "n_lines", "n_removed")
    columns = [c for c in docs.columns if c not in new]
    own = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_lines(own.where("doc_id IS NOT NULL"), run, words)
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.coalesce(F.get("gone", i), F.lit(False))), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text")
    return docs.select(*columns).join(found, "doc_id", "left").select(
        *[text if c == "text" else c for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.filter(lines, lambda x: ~is_blank(x)))).alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"))
