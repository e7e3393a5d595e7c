"""Delete long word sequences that occur earlier in the corpus.

Recompression rewrites a text round by round: runs of one symbol get one name,
then pairs of neighbouring symbols do, where the left one belongs to one half
of the alphabet and the right one to the other. Names are hashes of what they
stand for, so all tasks give the same names without a common dictionary, and
equal passages get equal symbols inside. For each symbol the words that its
making depended on are kept; if they lie within a window of words, every copy
of the window holds the symbol too.

So each window is filed under the smallest symbol that it must share with its
copies. Neighbouring windows mostly share one and travel as one row. Rows of a
symbol meet in document order, and a window is verified as a repeat if its
hash was there before.

Symbols of phrases that occur in many different surroundings would gather a
large share of all windows in one task. They are found in a sample beforehand
and not used: their windows go by another symbol, or by all their words. Copies
meet either way, so the sample has no influence on the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import ship_with_closures

ship_with_closures(__name__)

#: Bytes of a window's hash.
HASH_BYTES = 8
#: A row's key has this many bits for the first word, then 6 for a number of windows; the rest is of the symbol.
START_BITS = 32
#: A passage to remove is one number: its first word, then its length in this many bits.
LENGTH_BITS = 8


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def recompress(words: np.ndarray, edge: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, and the first and last word (exclusive) that each depends on.

    ``words``: hashes, with places where ``edge`` is true between documents;
    those are never named with others. The first and last place are edges.
    """
    symbol, low, edge = words, np.arange(len(words)), edge
    high = low + 1
    for step in range(1, rounds + 1):
        # runs: their ends show only beside their neighbours
        first = np.flatnonzero(np.concatenate([[True], (symbol[1:] != symbol[:-1]) | edge[1:] | edge[:-1]]))
        last = np.append(first[1:], len(symbol)) - 1
        length = (last - first + 1).astype(np.uint64)
        named = np.where(length > 1, mix(symbol[first] * np.uint64(31) + length), symbol[first])
        low, high = low[np.maximum(first - 1, 0)], high[np.minimum(last + 1, len(symbol) - 1)]
        symbol, edge = named, edge[first]
        # pairs: a left symbol before a right one; others have looked at one neighbour in vain
        left = (mix(symbol + np.uint64(step)) & np.uint64(1)).astype(bool)
        pair = np.append(left[:-1] & ~left[1:] & ~edge[:-1] & ~edge[1:], False)
        second = np.append(False, pair[:-1])
        after, before = np.append(np.arange(1, len(symbol)), len(symbol) - 1), np.maximum(np.arange(len(symbol)) - 1, 0)
        named = np.where(pair, mix(symbol * np.uint64(0x9E3779B97F4A7C15) + mix(symbol[after])), symbol)
        low, high = np.where(pair | left, low, low[before]), np.where(pair | left, high[after], high)
        keep = ~second
        symbol, low, high, edge = named[keep], low[keep], high[keep], edge[keep]
    return symbol[~edge], low[~edge], high[~edge]


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of the ``window`` words from each place on."""
    power, size, total, done = words, 1, None, 0
    while True:
        if window & size:
            part = power[done:]
            total = part if total is None else total[:len(part)] * np.uint64(0xD6E8FEB86659FD93) + mix(part[:len(total)])
            done += size
        if done == window:
            return mix(total)
        power = mix(power[:-size] * np.uint64(0xA0761D6478BD642F) + power[size:])
        size *= 2


def hash_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in one array, its places that lie between texts, and where each text begins (and the next would)."""
    from xxhash import xxh64_intdigest

    begins = np.cumsum([1] + [len(t) + 1 for t in texts])  # an edge before each text and after the last
    words, edge = np.zeros(begins[-1], np.uint64), np.ones(begins[-1], bool)
    for t, b in zip(texts, begins):
        words[b:b + len(t)], edge[b:b + len(t)] = np.fromiter(map(xxh64_intdigest, t), np.uint64, len(t)), False
    return words, edge, begins


def filed_windows(texts: list[list[bytes]], window: int, rounds: int, unused: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows under one symbol: number of the text, first word, symbol, windows; and all their hashes.

    No window is filed under one of the ``unused`` symbols.
    """
    words, edge, begins = hash_words(texts)
    starts = np.concatenate([np.zeros(0, int), *[np.arange(b, b + len(t) - window + 1) for b, t in zip(begins, texts) if len(t) >= window]])
    if not len(starts):
        return (np.zeros(0, int),) * 5
    symbol, low, high = recompress(words, edge, rounds)
    fits = (high - low <= window) & ~np.isin(symbol, unused)
    symbol, low, high = symbol[fits], low[fits], high[fits]
    # a symbol serves the windows that hold all it depends on; the smallest is written last
    order = np.argsort(symbol)[::-1]
    count = window - (high - low)[order] + 1
    flat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(high[order] - window, count)
    owner = np.full(len(words), -1)
    inside = flat >= 0
    owner[flat[inside]] = np.repeat(order, count)[inside]
    own = owner[starts]
    # a window that holds no such symbol is filed under the sum of its words
    total = np.cumsum(np.append(np.uint64(0), mix(words)))
    key = mix(total[starts + window] - total[starts])
    if len(symbol):
        key = np.where(own >= 0, symbol[own], key)
    cut = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (own[1:] < 0) | (starts[1:] != starts[:-1] + 1)]))
    text = np.searchsorted(begins, starts[cut], "right") - 1
    return text, starts[cut] - begins[text], key[cut], np.diff(np.append(cut, len(starts))), window_hashes(words, window)[starts]


def split_words(texts: pa.Array) -> list[list[bytes]]:
    """The words of each text."""
    return [(t.as_py() or "").encode().split() for t in texts]


def stretch_names(key: np.ndarray, count: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One hash for each stretch of windows and its symbol."""
    return key ^ mix(np.add.reduceat(mix(hashes), np.cumsum(count) - count)) if len(count) else key.astype(np.uint64)


def join_settled(text: np.ndarray, start: np.ndarray, count: np.ndarray, settled: np.ndarray, window: int) -> np.ndarray:
    """Where rows begin if settled stretches that follow each other share one, up to 63 windows."""
    follows = settled[1:] & settled[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + count[:-1])
    first = np.flatnonzero(np.append(True, ~follows)[:len(count)])
    offset = start - np.repeat(start[first], np.diff(np.append(first, len(count))))
    part = offset // (64 - window)  # the last stretch of a part may reach beyond it
    return np.flatnonzero(np.append(True, ~follows | (part[1:] != part[:-1]))[:len(count)])


def symbol_surroundings(texts: list[list[bytes]], window: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol under which windows can be filed, and a hash of the first and the last window around it."""
    words, edge, begins = hash_words([t for t in texts if len(t) >= window])
    symbol, low, high = recompress(words, edge, rounds)
    passed = np.cumsum(edge)
    fits = (high - low <= window) & ~edge[low] & (passed[low] == passed[high - 1])  # within one text
    symbol, low, high = symbol[fits], low[fits], high[fits]
    if not len(symbol):
        return symbol, symbol
    text = np.searchsorted(begins, low, "right") - 1
    hashes = window_hashes(words, window)
    first, last = np.maximum(high - window, begins[text]), np.minimum(low, begins[text + 1] - 1 - window)
    return symbol, mix(hashes[first]) + hashes[last]


def frequent_symbols(docs: DataFrame, window: int, rounds: int, sample_docs: int = 5000, surroundings: int = 16,
                     most: int = 10_000) -> np.ndarray:
    """Symbols with at least so many different surroundings in about ``sample_docs`` documents; at most ``most``."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = symbol_surroundings(split_words(batch["text"].slice(at, 512)), window, rounds)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["symbol", "around"])

    one_in = max(1, docs.count() // sample_docs)
    found = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text").mapInArrow(file, "symbol long, around long")
             .distinct().groupBy("symbol").count().where(F.col("count") >= surroundings)
             .orderBy(F.desc("count"), "symbol").limit(most).collect())
    return np.array([r["symbol"] for r in found], np.int64).view(np.uint64)


def repeated_passages(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """Passages made of windows that occur earlier: ``doc_id`` and ``passage``, its first word and its length."""
    unused = frequent_symbols(docs, window, rounds)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512).sort_by("doc_id")
                text, start, key, count, hashes = filed_windows(split_words(part["text"]), window, rounds, unused)
                # a stretch that an earlier one of the batch equals is settled here: it needs no
                # comparison, and its symbol is scattered, so that frequent ones stay small
                settled = np.ones(len(count), bool)
                settled[np.unique(stretch_names(key, count, hashes), return_index=True)[1]] = False
                hashes = hashes[np.repeat(~settled, count)]
                first = join_settled(text, start, count, settled, window)
                if len(first):
                    count = np.add.reduceat(count, first)
                text, start, key, settled = text[first], start[first], key[first].astype(np.uint64), settled[first]
                ends = np.concatenate([[0], np.cumsum(np.where(settled, 0, count))]).astype(np.int32) * HASH_BYTES
                windows = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(hashes.astype("<u8"))])
                key = np.where(settled, mix(key + np.arange(len(key), dtype=np.uint64)), key).view(np.int64)
                key = (key >> START_BITS + 6 << 6 | np.where(settled, count, 0)) << START_BITS | start
                yield pa.RecordBatch.from_arrays([pa.array(key), part["doc_id"].take(pa.array(text)), windows], ["key", "doc_id", "windows"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)  # the symbol that the batch before ended with, and its windows so far
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch["key"].to_numpy()
            symbol, settled, start = key >> START_BITS + 6, key >> START_BITS & 63, key & (1 << START_BITS) - 1
            ends = np.frombuffer(batch["windows"].buffers()[1], np.int32)[batch["windows"].offset:][:batch.num_rows + 1]
            hashes = np.frombuffer(batch["windows"].buffers()[2], np.uint8)[ends[0]:ends[-1]].view("<u8")
            count = np.diff(ends) // HASH_BYTES
            group = np.concatenate([[0], np.cumsum(symbol[1:] != symbol[:-1])])
            if symbol[0] != last:
                known = known[:0]
            row = np.repeat(np.arange(len(count)), count)
            mine, under = np.concatenate([known, hashes]), np.concatenate([np.zeros(len(known), int), group[row]])
            order = np.lexsort((mine, under))  # equal ones stay in document order
            later = np.zeros(len(mine), bool)
            later[order[1:]] = (mine[order[1:]] == mine[order[:-1]]) & (under[order[1:]] == under[order[:-1]])
            later = later[len(known):]
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            # windows of one row overlap, so that those found cover one passage
            hit, at, n = np.unique(row[later], return_index=True, return_counts=True)
            length = np.where(settled > 0, settled + window - 1, 0)
            length[hit] = place[later][at + n - 1] - place[later][at] + window
            start[hit] += place[later][at]
            open_ = hashes[group[row] == group[-1]]
            known = np.unique(np.concatenate([known, open_]) if group[-1] == 0 else open_)
            last, found = symbol[-1], np.flatnonzero(length)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(found)), pa.array((start << LENGTH_BITS | length)[found])], ["doc_id", "passage"])

    symbol = F.shiftright("key", START_BITS + 6)
    return (docs.mapInArrow(file, "key long, doc_id long, windows binary").repartition(symbol)
            .sortWithinPartitions(symbol, "doc_id", "key").mapInArrow(verify, "doc_id long, passage long"))


def dedup_substrings(docs: DataFrame, window: int = 20, rounds: int = 2) -> DataFrame:
    """Every document without the words of repeated windows: ``doc_id``, ``n_words``, ``n_removed``, ``kept``.

    A window is ``window`` (at most 63) consecutive words, parted by ASCII
    white space. Words go if a window that covers them also starts earlier: in
    a document of a smaller id, or further up in the same one. Windows are
    judged on the input. ``kept`` has the other words, joined by one space.

    Null and empty texts have no words. A row without an id is returned whole
    and takes no part. Rows that share an id are taken for one another's
    copies: what is found for one is removed from all. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # bare rows are smaller to shuffle than the lists made of them
    found = (repeated_passages(docs.where("doc_id IS NOT NULL"), window, rounds).repartition("doc_id")
             .groupBy("doc_id").agg(F.collect_list("passage").alias("passages")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, n_words, n_removed, kept = batch.slice(at, 512), [], [], []
                for text, passages in zip(part["text"], part["passages"]):
                    words = (text.as_py() or "").encode().split()
                    n = len(words)
                    if passages.is_valid:
                        passages = np.array(passages.values)
                        begin = passages >> LENGTH_BITS
                        end = begin + (passages & (1 << LENGTH_BITS) - 1)
                        change = np.bincount(np.minimum(begin, n), minlength=n + 1) - np.bincount(np.minimum(end, n), minlength=n + 1)
                        words = [w for w, gone in zip(words, (np.cumsum(change) > 0).tolist()) if not gone]
                    n_words.append(n)
                    n_removed.append(n - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                                 ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(found, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
