"""Mix sources to target weights: which documents a training mix takes, and how often.

Every document gets a fixed random place, a hash of its id. A source's share of
the mix is a number of whole passes over it and a part of one more. That part is
all documents placed below a threshold. The threshold is found from histograms:
words are summed by source and hash bucket, and the sums show in which bucket
the budget ends. Only that bucket is looked at again, in finer buckets, down to
single documents. Nothing is sorted by document, thresholds are nested (a larger
budget takes all that a smaller one takes), and reruns agree.

The document at the threshold seldom fits exactly. The walk then goes on behind
it with the documents that still fit, and at the end of the source with further
copies of those, until the rest of the budget is negligible. Where none fits, one
that is too large goes in if that comes nearer. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import materialize

#: A document's place has this many bits; histograms look at 16 more of them each time, then at all.
PLACE_BITS = 60
HISTOGRAM_BITS = (16, 32, PLACE_BITS)


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A text that differs for each source, null included, so that all of them join."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def source_targets(sizes: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's words in the mix, by ``weight`` and ``source_size``.

    All targets together are ``share`` times all words. A target stops at
    ``max_repeats`` times its source; what is over goes to the others by weight,
    until none is above. Only sums over the sources reach the driver.
    """
    most = F.col("source_size") * F.lit(max_repeats)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, stopped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= most if stopped >= 0 else F.lit(False)
        now, used, weights = sizes.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if now == stopped or not weights:
            return sizes.withColumn("target", F.when(full if weights else F.lit(True), most.cast("double"))
                                    .otherwise(F.col("weight") * F.lit(level)))
        level, stopped = (share * total - (used or 0)) / weights, now


def walk(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """How far each source's documents fit its budget, in order of place.

    ``placed``: key, place, size. ``budgets``: key, start, budget. Documents
    before ``start``, or larger than the budget, are passed over. Returns key,
    ``stop`` (the first place that does not fit, null when all do) and ``used``.
    """
    fitting = placed.join(budgets, "key").where("size > 0 AND size <= budget AND place >= start").select("key", "place", "size", "budget")
    found = None
    for bits in HISTOGRAM_BITS:
        bucket = F.shiftright("place", PLACE_BITS - bits)
        if found is not None:  # only the bucket in which the budget ends
            fitting = (placed.join(budgets, "key").where("size > 0 AND size <= budget AND place >= start")
                       .join(found.where("bucket IS NOT NULL").select("key", F.col("bucket").alias("within"), "used"), "key")
                       .where(F.shiftright("place", PLACE_BITS - before) == F.col("within"))
                       .select("key", "place", "size", (F.col("budget") - F.col("used")).alias("budget"), "used"))
        base = F.lit(0).cast("long") if found is None else F.first("used")
        sums = fitting.groupBy("key", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("budget").alias("budget"), base.alias("base"))
        so_far = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        over = F.col("so_far") > F.col("budget")
        ended = sums.withColumn("so_far", so_far).groupBy("key").agg(
            F.min(F.when(over, F.col("bucket"))).alias("bucket"),
            (F.first("base") + F.coalesce(F.max(F.when(~over, F.col("so_far"))), F.lit(0))).alias("used"))
        if found is not None:
            ended = ended.unionByName(found.where("bucket IS NULL"))
        found, before = materialize(ended, "mix-histogram"), bits
    return found.select("key", F.col("bucket").alias("stop"), "used")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 2,
                tolerance: float = 1e-3, rounds: int = 12) -> DataFrame:
    """Choose how often each document goes into a mix of ``share`` times all words.

    ``docs``: ``doc_id``, ``text``, ``source``; other columns are ignored.
    ``weights``: ``source`` and ``weight`` (above zero), one row for each
    source, null included; documents of other sources take no part and are not
    returned. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words of its source in the mix) and ``copies``, up to ``max_repeats``.

    Documents go in whole. A source misses its target by less than
    ``tolerance`` of it, or no further document would bring it nearer; walks
    end after ``rounds``, when next to nothing is missing. Null and empty texts
    have size 0 and are returned, never taken. Repeated rows of one id are taken
    or left together; rows without an id are placed by their text.
    """
    placed = docs.select(
        "doc_id", F.col("source"), source_key(F.col("source")).alias("key"), count_words(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(""), "text")).otherwise(F.xxhash64("doc_id")),
                             64 - PLACE_BITS).alias("place"))
    placed = materialize(placed, "mix-sizes")
    sizes = placed.groupBy("key").agg(F.sum("size").alias("source_size")).join(
        weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight")), "key")
    targets = materialize(source_targets(materialize(sizes, "mix-sources"), share, max_repeats), "mix-targets")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = targets.select("key", "source_size", "target", passes.alias("passes"),
                          F.round(F.col("target") - passes * F.col("source_size")).cast("long").alias("budget"),
                          F.lit(0).cast("long").alias("start"), F.lit(1).alias("turn"), F.array().cast("array<struct<start:long,stop:long,most:long>>").alias("parts"))
    missing = (F.col("budget") > F.col("target") * tolerance) & (F.col("budget") > 0)
    for _ in range(rounds):
        ahead = plan.where(missing & (F.col("passes") + F.col("turn") <= max_repeats))
        if ahead.isEmpty():
            break
        ended = walk(placed, ahead.select("key", "start", "budget")).withColumnRenamed("stop", "end")
        walked = F.col("used").isNotNull()
        part = F.struct("start", F.coalesce("end", F.lit(1 << PLACE_BITS)).alias("stop"), F.col("budget").alias("most"))
        plan = materialize(plan.join(ended, "key", "left").select(
            "key", "source_size", "target", "passes", (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
            F.coalesce(F.col("end") + 1, F.lit(0)).alias("start"), (F.col("turn") + F.col("end").isNull().cast("int")).alias("turn"),
            F.when(walked, F.array_append("parts", part)).otherwise(F.col("parts")).alias("parts")), "mix-plan")
    taken = F.size(F.filter("parts", lambda p: (F.col("place") >= p["start"]) & (F.col("place") < p["stop"]) & (F.col("size") <= p["most"])))
    if not plan.where(missing).isEmpty():
        over = (placed.join(plan.where(missing), "key").where((F.col("size") > 0) & (F.col("passes") + taken < max_repeats) & (F.col("size") < 2 * F.col("budget")))
                .groupBy("key", "place", "budget").agg(F.sum("size").alias("words"), F.max("size").alias("most"))
                .where("words < 2 * budget").groupBy("key").agg(F.min(F.struct("words", "place", "most")).alias("o")))
        part = F.struct(F.col("o.place").alias("start"), (F.col("o.place") + 1).alias("stop"), F.col("o.most").alias("most"))
        plan = plan.join(over, "key", "left").withColumn("parts", F.when(F.col("o").isNotNull(), F.array_append("parts", part)).otherwise(F.col("parts")))
    copies = F.when(F.col("size") > 0, F.col("passes") + taken).otherwise(F.lit(0).cast("long"))
    return placed.join(plan, "key").select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
