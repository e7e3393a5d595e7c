"""Score documents by the cross-entropy difference of two n-gram models.

A target and a background model share one vocabulary, order and smoothing. The
background counts every document, the target those marked as target. A
document's score is its mean loss per word under the target model less that
under the background model: the lower, the more it reads like the target.

The probability of word w after v is (n(vw) + a) / (n(v) + a V), with the number
V of distinct words and a small constant a. So a bigram is scored where all of
its first word's bigrams meet: each bigram of the corpus is shuffled once, and
only sums per document go on. Words and bigrams that make up a large share of a
sample would fill single tasks. They are counted in fixed arrays and scored
where the text is read; the bigrams of frequent words are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from canvass.session import materialize, ship_with_closures

ship_with_closures(__name__)

#: Bits of the table that tells most other documents from marked ones.
SLOTS = 1 << 24
#: Documents that are read together, and documents in the sample of frequent words.
SLICE, SAMPLE = 1024, 8192
#: Stands for a missing id within tasks.
NO_ID = -(1 << 63)
#: A bigram's hash travels in this many bytes; only those of one task are compared.
HASH_BYTES = 6


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; a hash of the word before each word (0 before a first one), and one of both together."""
    words = [words_of(t.as_py()) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    known = {w: xxh64_intdigest(w) for w in set(chain.from_iterable(words))}
    word = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.uint64, sizes.sum())
    first = np.concatenate([np.zeros(1, np.uint64), word])[:-1]
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    pair = first * np.uint64(0x9E3779B97F4A7C15) + word
    pair = (pair ^ (pair >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return sizes, first, pair ^ (pair >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE``."""
    return (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE))


def places(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def frequent_places(keys: tuple[np.ndarray, np.ndarray], first: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of first words and bigrams in their tables. Only bigrams of frequent words are looked up."""
    hot, at = places(keys[0], first), np.full(len(pair), -1)
    own = np.flatnonzero(hot >= 0)
    at[own] = places(keys[1], pair[own])
    return hot, at


def packed(values: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    """One binary for the values from each start on, with the first ``width`` bytes of each value."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize)[:, :width])
    ends = np.append(starts, len(values)).astype(np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(raw)])


def unpacked(column: pa.Array, width: int, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of such binaries, and how many each has."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)
    wide = np.zeros((len(raw), np.dtype(dtype).itemsize), np.uint8)
    wide[:, :width] = raw
    return wide.view(dtype).ravel(), pc.binary_length(column).to_numpy() // width


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose id is not in ``ids``, and those whose id is.

    A table of ``SLOTS`` bits, whatever the number of ids, spares the join most
    of the other texts.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    bits = ids.select(slot.alias("s")).groupBy(F.shiftright("s", 5).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(s % 32 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(SLOTS >> 5, np.uint32)
    table[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    table = docs.sparkSession.sparkContext.broadcast(table)

    def where(likely: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch["slot"].to_numpy()
                yield batch.select(["doc_id", "text"]).filter(pa.array((table.value[slots >> 5] >> (slots & 31) & 1) == likely))

        return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(keep, "doc_id long, text string")

    marked = materialize(where(True).join(ids.withColumn("found", F.lit(True)), "doc_id", "left"), "marked-texts")
    return where(False).unionByName(marked.where("found IS NULL").drop("found")), marked.where("found").drop("found")


def frequent_keys(docs: DataFrame, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words (as first words) and of bigrams that are at least one in ``frequent`` in a part of a sample."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, first, pair = bigrams(part["text"])
            for is_pair, keys in ((False, first), (True, pair)):
                keys, n = np.unique(keys, return_counts=True)
                keys = keys[n >= max(2, len(first) / frequent)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_pair)), pa.array(keys.view(np.int64))], ["is_pair", "key"])

    sample = docs.select("text").sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1).repartition(SAMPLE // SLICE)
    found = sample.mapInArrow(find, "is_pair boolean, key long").distinct().toArrow()
    is_pair, keys = found["is_pair"].to_numpy(), found["key"].to_numpy().view(np.uint64)
    return np.sort(keys[~is_pair]), np.sort(keys[is_pair])


def count_words(docs: DataFrame) -> tuple[int, int]:
    """The number of distinct words, estimated to one percent, and of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = [words_of(t.as_py()) for t in part["text"]]
            distinct = pa.array(set(chain.from_iterable(words)), pa.binary())
            n = np.zeros(len(distinct), np.int64)
            n[:1] = sum(map(len, words))
            yield pa.RecordBatch.from_arrays([distinct, pa.array(n)], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word binary, n long")
    return tuple(found.agg(F.approx_count_distinct("word", 0.01), F.coalesce(F.sum("n"), F.lit(0))).first())


def score_documents(docs: DataFrame, target_ids: DataFrame, smoothing: float = 0.01, frequent: int = 1 << 16,
                    task_words: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` (per word) and ``score``, their difference.

    ``target_ids`` has the ``doc_id`` of target documents. All words and
    bigrams count. ``smoothing`` is added to the count of every bigram; the
    number of distinct words is estimated to one percent. ``frequent`` and
    ``task_words`` (bigrams that meet in one task) share out the work and change
    no score.

    Documents without words have null losses and score. Rows that share an id
    are scored as one document, and so are all rows without one. Without target
    documents, the target model gives every word the same share. Other columns
    are ignored.
    """
    send = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    others, target = split_by_id(docs, target_ids.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct())
    keys = send(frequent_keys(docs, frequent))
    n_firsts, n_keys = len(keys.value[0]), sum(map(len, keys.value))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_keys + 1, np.int64)
        for part in slices(batches):
            hot, at = frequent_places(keys.value, *bigrams(part["text"])[1:])
            for slot in (hot, np.where(at < 0, -1, at + n_firsts)):
                found += np.bincount(slot + 1, minlength=n_keys + 1)
        slot = np.flatnonzero(found[1:])
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(found[1:][slot])], ["slot", "n"])

    def frequent_counts(texts: DataFrame) -> np.ndarray:
        rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(n_keys)
        out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
        return out

    of_target = frequent_counts(target)
    counts = send(np.array([frequent_counts(others) + of_target, of_target]))
    n_distinct, n_words = count_words(docs)
    spread, tasks = smoothing * max(n_distinct, 1), n_words // task_words + 1

    def losses(pair: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.log(first + spread) - np.log(pair + smoothing)

    def file(is_target: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """A row for each task with the bigrams that it counts; and one with the words and losses of each document so far."""
            for k, part in enumerate(slices(batches)):
                sizes, first, pair = bigrams(part["text"])
                doc, owner = part["doc_id"].fill_null(NO_ID).to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
                hot, at = frequent_places(keys.value, first, pair)
                own, rest = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
                known = losses(counts.value[:, n_firsts + at[own]], counts.value[:, hot[own]])
                sums = [sizes, *[np.bincount(owner[own], x, len(sizes)) for x in known]]
                none, no_number = pa.array([b""]), pa.array([[]], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array([k % tasks]), pa.array([is_target]), none, none, none, none, pa.array([doc], pa.list_(pa.int64())),
                                                  *[pa.array([x.astype(float)], pa.list_(pa.float64())) for x in sums]], names)
                # by task and first word, so that each first word is written once
                task = np.where(hot >= 0, pair, first)[rest] % np.uint64(tasks)
                order = np.argsort(task << np.uint64(40) | first[rest] >> np.uint64(24))
                task, rest = task[order].astype(np.int64), rest[order]
                cut = np.flatnonzero(np.diff(task, prepend=-1))
                run = np.flatnonzero((np.diff(task, prepend=-1) != 0) | np.append(True, first[rest][1:] != first[rest][:-1])[:len(rest)])
                docs_of, mine = np.unique(task * SLICE + owner[rest], return_inverse=True)
                begins = np.searchsorted(docs_of, task[cut] * SLICE)
                mine = mine - np.repeat(begins, np.diff(np.append(cut, len(rest))))
                runs = np.searchsorted(run, cut)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(task[cut]), pa.array(np.full(len(cut), is_target)), packed(first[rest][run], runs, 8),
                     packed(np.diff(np.append(run, len(rest))).astype("<u4"), runs, 4), packed(pair[rest], cut, HASH_BYTES), packed(mine.astype("<u2"), cut, 2),
                     pa.ListArray.from_arrays(pa.array(np.append(begins, len(docs_of)), pa.int32()), pa.array(doc[docs_of % SLICE])),
                     *[pa.array([[]] * len(cut), no_number.type)] * 3], names)
        return run

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the bigrams of one task, then add up their losses for each document."""
        out, parts = ["doc_id", "n", "background", "target"], []
        for batch in batches:
            whole = pc.greater(pc.list_value_length(batch["n"]), 0)
            done, batch = batch.filter(whole), batch.filter(pc.invert(whole))
            yield pa.RecordBatch.from_arrays([done["doc"].flatten(), *[done[x].flatten() for x in out[1:]]], out)
            pair, n = unpacked(batch["pair"], HASH_BYTES, "<u8")
            ends = np.cumsum(pc.list_value_length(batch["doc"]).to_numpy())
            owner = unpacked(batch["owner"], 2, "<u2")[0] + np.repeat(np.append(0, ends)[:-1], n)
            parts.append((np.repeat(unpacked(batch["first"], 8, "<u8")[0], unpacked(batch["times"], 4, "<u4")[0]), pair,
                          batch["doc"].flatten().to_numpy()[owner], np.repeat(batch["is_target"].to_numpy(zero_copy_only=False), n)))
        if not parts:
            return
        first, pair, doc, is_target = map(np.concatenate, zip(*parts))
        both = []
        for key in (pair, first):
            _, at = np.unique(key, return_inverse=True)
            both.append(np.array([np.bincount(at)[at], np.bincount(at[is_target], minlength=len(at))[at]]) if len(at) else np.zeros((2, 0)))
        hot = places(keys.value[0], first)
        n_first = np.where(hot >= 0, counts.value[:, np.maximum(hot, 0)], both[1]) if n_firsts else both[1]
        ids, at = np.unique(doc, return_inverse=True)
        sums = [pa.array(np.bincount(at, x, len(ids)), pa.float64()) for x in losses(both[0], n_first)]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.zeros(len(ids))), *sums], out)

    names = ["task", "is_target", "first", "times", "pair", "owner", "doc", "n", "background", "target"]
    schema = ("task long, is_target boolean, first binary, times binary, pair binary, owner binary, doc array<long>, "
              "n array<double>, background array<double>, target array<double>")
    filed = others.mapInArrow(file(False), schema).unionByName(target.mapInArrow(file(True), schema))
    sums = filed.repartitionById(tasks, F.col("task").cast("int")).mapInArrow(score, "doc_id long, n double, background double, target double")
    sums = sums.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n", F.col("background").cast("float"), F.col("target").cast("float"))
    mean = lambda name: (F.sum(name) / F.nullif(F.sum("n"), F.lit(0.0))).alias(f"{name}_loss")
    return (sums.groupBy("doc_id").agg(F.sum("n").cast("long").alias("n_words"), mean("target"), mean("background"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
