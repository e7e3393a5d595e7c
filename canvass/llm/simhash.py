"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit
segments. One changed bit moves one count by one, so the Manhattan
distance of two embeddings is a lower bound of their distance in bits. Each
fingerprint is entered in the grid cells within distance one of its own: two
fingerprints within two bits share a cell. Inside shared cells the match is
made exact: two fingerprints are within two bits if and only if changing at
most one bit in each can make them equal. So they are grouped by those
changed values, and no pair is ever listed, however large a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.components import connected_components
from canvass.session import materialize, ship_with_closures

ship_with_closures(__name__)


def simhash(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer."""
    import xxhash

    words = text.encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    digest, size = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins, ends[size - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text; null or empty texts have zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or "", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """The set bits of each 2-bit segment, in the same two bits of a long."""
    def count(half: Column) -> Column:
        return half.bitwiseAND(F.lit(0x55555555)) + F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))

    low, high = fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32)
    return count(low).bitwiseOR(F.shiftleft(count(high), 32))


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links between nodes whose fingerprints differ by one or two bits.

    ``distinct`` has ``node`` and ``fingerprint``, each fingerprint once.
    Returns ``a``, ``b``: each node of a group that one change of a bit makes
    equal is linked to the group's smallest node. Every pair within two bits
    is connected through such a group, and every group only holds such pairs.
    Joins are merge joins: a broadcast would hold all groups in the driver.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    # a few small files hold all fingerprints: deal them out before each makes its rows
    distinct = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    # the cell of a changed value is the embedding moved by one step: 65 cells at most
    entered = distinct.withColumn("cell", F.explode(F.array_distinct(F.transform(
        flips, lambda f: segment_counts(F.col("fingerprint").bitwiseXOR(f))))))
    shared = entered.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    near = entered.join(shared.hint("merge"), "cell")
    changed = near.select("node", "cell", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value"))
    changed = changed.where(segment_counts(F.col("value")) == F.col("cell")).select("node", "value")
    groups = changed.groupBy("value").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    return changed.join(groups.hint("merge"), "value").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at two or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over links, for every row. Texts without words share
    the fingerprint zero and are linked like any others. Repeated rows keep a
    row each; a row without an id takes its group's smallest id, null if
    there is none. Other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = connected_components(link_fingerprints(distinct.where("node IS NOT NULL")))
    groups = distinct.join(found.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
