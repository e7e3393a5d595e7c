"""Token ids of a corpus in word-aligned binary files, written and read by Spark.

Simple-8b coding: each 64-bit word has a selector in its top four bits that
says how many ids share the other sixty, from one to sixty. An id of more than
sixty bits follows an escape word whole, within the same block of words.

A corpus is a folder of shards in ascending document order. A shard is a
Parquet file whose rows are groups of whole documents, so Spark's commit
protocol covers lost executors and any store that Spark reads will do. Each
group has ``doc_ids``, ``lengths`` (ids per document), ``words`` (the coded
ids), ``block_starts`` (ids before each block of 512 words, so that a reader
can begin at any block), ``shard`` and ``first`` (ids before it in its shard).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.bpe import BpeEncoder, tokenizer_json
from canvass.session import ship_with_closures

ship_with_closures(__name__)

#: Ids per word and bits per id, by selector. Selector 14: the next word is one id. Selector 15: no id.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = len(LAYOUTS)
FILLER = ESCAPE + 1
BLOCK_WORDS = 512
#: A reader decodes about this many ids at a time.
PIECE_IDS = 1 << 20

GROUPS = ("shard int, first long, doc_ids array<long>, lengths array<int>, words binary, block_starts array<int>")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for the ids, and the number of ids before each block of words."""
    n = len(ids)
    padded = np.zeros(n + 60, np.uint64)
    padded[:n] = ids
    limits = np.array([1 << bits for _, bits in LAYOUTS], np.uint64)
    if n and padded.max() < 1 << 16:  # one look into a small table instead of a search
        need = np.searchsorted(limits, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)[padded.astype(np.uint16)]
    else:
        need = np.searchsorted(limits, padded, "right").astype(np.uint8)
    count = np.ones(n, np.uint8)
    widest, width = need, 1  # the widest id of each window of ``width`` ids
    for k in range(len(LAYOUTS) - 1, -1, -1):
        size = LAYOUTS[k][0]
        if size > width:
            widest, width = np.maximum(widest[:width - size], widest[size - width:]), size
        count[widest[:n] <= k] = size
    steps, starts, at = count.tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    taken = count[starts]
    words = np.zeros(len(starts), np.uint64)
    for k, (size, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(taken == size)
        if len(own):
            word = np.full(len(own), k << 60, np.uint64)
            for j in range(size):
                word |= padded[starts[own] + j] << np.uint64(j * bits)
            words[own] = word
    large = np.flatnonzero(need[starts] == ESCAPE)
    if len(large):
        words[large] = ESCAPE << 60
        fillers, more = [], 0  # an escape that would end its block moves to the next one
        for k, place in enumerate(large.tolist()):
            if (place + k + more) % BLOCK_WORDS == BLOCK_WORDS - 1:
                fillers.append(place)
                more += 1
        fillers = np.array(fillers, np.int64)
        at = np.concatenate([large + 1, fillers])  # in this order, as a filler can follow the pair before
        words = np.insert(words, at, np.concatenate([padded[starts[large]], np.full(more, FILLER << 60, np.uint64)]))
        starts = np.insert(starts, at, starts[np.concatenate([large, fillers])])
    return words, starts[::BLOCK_WORDS].astype(np.int32)


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of the words, all words of one layout at a time."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if ESCAPE in kind:  # a raw id may look like an escape itself
        k = 0
        while (found := np.flatnonzero(kind[k:] == ESCAPE)).size:
            k += int(found[0]) + 2
            raw[k - 1], kind[k - 1] = True, -1
    sizes = np.array([size for size, _ in LAYOUTS] + [0, 0, 1])[kind]
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for k, (size, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(kind == k)
        for j in range(size if len(own) else 0):
            out[ends[own] - size + j] = (words[own] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    out[ends[raw] - 1] = words[raw]
    return out[:n]


def unpack_range(words: np.ndarray, block_starts: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The ids from ``begin`` up to ``end``; only the blocks that hold them are decoded."""
    if begin == end:
        return np.zeros(0, np.uint64)
    first, last = np.searchsorted(block_starts, begin, "right") - 1, np.searchsorted(block_starts, end)
    skipped = int(block_starts[first])
    return unpack(words[first * BLOCK_WORDS:last * BLOCK_WORDS], end - skipped)[begin - skipped:]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None,
                      end_id: int | None = None, group_docs: int = 256) -> None:
    """Encode every whole text and write the ids below ``path``, in ascending ``doc_id`` order.

    ``end_id`` is appended to each document if given. Null texts count as
    empty. Rows without an id come first; rows that share an id all stay, in
    the order of their texts. Other columns are ignored.
    """
    definition = tokenizer_json(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = BpeEncoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([] if end_id is None else [end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, group_docs):
                part = batch.slice(at, group_docs)
                ids = [x for t in part["text"].to_pylist() for x in (encoder.ids(t or ""), end)]
                lengths = [len(a) + len(b) for a, b in zip(ids[::2], ids[1::2])]
                words, starts = pack(np.concatenate(ids))
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first": first, "doc_ids": part["doc_id"].to_pylist(), "lengths": lengths,
                    "words": words.astype("<u8").tobytes(), "block_starts": starts.tolist()}], schema=layout)
                first += sum(lengths)

    layout = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("block_starts", pa.list_(pa.int32()))])
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, GROUPS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    groups = spark.read.schema(GROUPS).parquet(path)
    # one row for each shard, hence no more than there were write tasks
    totals = groups.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)).alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                g = {name: batch[name][row].as_py() for name in batch.schema.names}
                words, starts, lengths = np.frombuffer(g["words"], "<u8"), np.array(g["block_starts"], np.int64), np.array(g["lengths"], np.int64)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                cuts = [*np.flatnonzero(np.diff(begins // PIECE_IDS, prepend=-1)).tolist(), len(ends)]
                for a, b in zip(cuts, cuts[1:]):
                    ids, skipped = unpack_range(words, starts, int(begins[a]), int(ends[b - 1])).astype("<u4").tobytes(), int(begins[a])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(g["doc_ids"][a:b], pa.int64()), pa.array(begins[a:b] + g["first"] + g["before"]), pa.array(lengths[a:b]),
                         pa.array([ids[4 * (x - skipped):4 * (y - skipped)] for x, y in zip(begins[a:b], ends[a:b])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return (groups.join(before, "shard").select("first", "before", "doc_ids", "lengths", "words", "block_starts")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
