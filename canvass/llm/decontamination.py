"""Find benchmark items in documents, also where a few words were changed.

The CGK embedding walks over a sequence of words: at each step it writes down
the current word, and a random bit of that word and step says whether to move
on. Two sequences at a small edit distance give, with good probability, walks
that agree in most places, so the edit distance becomes a Hamming distance.
Sampling a few places of the walk gives a key that near sequences share. Every
window of a document that could hold an item is walked several times with
other random bits, and its keys are looked up among those of the items.
Matches are verified by their exact edit distance in words.

Document windows start at every fourth word; the items' keys are made for each
of the four shifts, so no place is missed. They are made from several places of
an item on, so that an edit near its beginning spoils few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import ship_with_closures

ship_with_closures(__name__)

STRIDE = 4
SAMPLES = 4
#: Places of an item, evenly spread, from which walks start.
ANCHORS = 8
#: Shorter items are too likely to stand in any text.
MIN_WORDS = 5
#: Keys mix the sampled words by this odd number, modulo 2**64.
MIX = 6364136223846793005


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def steps_for(n_words: int) -> int:
    """Steps of the walk for an item: three quarters of the largest power of two within it, or as many as there are samples.
    Items of like length share their windows. From each shift, a walk stays within an unchanged item."""
    return 3 << (n_words.bit_length() - 3) if n_words > 2 * STRIDE else SAMPLES


def stride_for(steps: int) -> int:
    """Words from one document window to the next; the shortest items have no room for shifts."""
    return 1 if steps == SAMPLES else STRIDE


def walk_starts(n_words: int) -> np.ndarray:
    """The words of an item at which its walks start: every shift at each of its anchors."""
    anchors = np.unique(np.arange(ANCHORS) * n_words // ANCHORS // STRIDE * STRIDE)
    places = (anchors[:, None] + np.arange(STRIDE)).ravel()
    return places[places < n_words]


def random_bits(n_words: int, steps: int, seed: int) -> np.ndarray:
    """For each step and word number (0: any word that no item has), whether the walk moves on."""
    return np.random.default_rng([seed, steps]).integers(0, 2, (steps, n_words + 1), np.int8)


def sampled_steps(steps: int, seed: int) -> list[int]:
    return sorted(np.random.default_rng([seed, steps, 1]).choice(steps, SAMPLES, replace=False).tolist())


def walk(ids: np.ndarray, starts: np.ndarray, steps: int, seed: int, bits: np.ndarray,
         wanted: list[np.ndarray] | None = None, seen: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the windows at ``starts``, and which of them are left.

    ``wanted``: after each sampled step, the sorted keys that some item has;
    windows with other keys are given up. Windows that meet a word of no item
    where a sample is taken, or leave the text, are given up too. ``seen``
    gets the keys after each sampled step.
    """
    at, key, left = starts.copy(), np.zeros(len(starts), np.int64), np.arange(len(starts))
    samples, taken = sampled_steps(steps, seed), 0
    for step in range(samples[-1] + 1):
        word = ids[at]
        if step == samples[taken]:
            key = key * MIX + word
            taken += 1
            ok = word > 0
            if wanted is not None:
                table = wanted[taken - 1]
                ok[ok] = table[np.minimum(np.searchsorted(table, key[ok]), len(table) - 1)] == key[ok]
            at, key, left, word = at[ok], key[ok], left[ok], word[ok]
            if seen is not None:
                seen.append(np.unique(key))
        at = at + bits[step, np.maximum(word, 0)]
    return key, left


def best_match(item: list[int], region: list[int]) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``region``, and where the first such part ends.

    One column of the distance table at a time, as bits of two integers.
    """
    m, places = len(item), {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, (m, 0)
    for j, w in enumerate(region):
        eq = places.get(w, 0)
        x = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(x | up) & full, up & x
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        y = eq | down
        up, down = minus | ~(y | plus) & full, plus & y
        if score < best[0]:
            best = score, j + 1
    return best


class ItemIndex:
    """The keys of a block of benchmark items, and all that is needed to look documents up in it."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, repeats: int):
        texts = [(item_id, words_of(text)) for item_id, text in items]
        texts = [(item_id, w) for item_id, w in texts if len(w) >= MIN_WORDS]
        self.numbers = {w: k for k, w in enumerate(dict.fromkeys(w for _, ws in texts for w in ws), 1)}
        self.items = [(item_id, [self.numbers[w] for w in ws]) for item_id, ws in texts]
        self.similarity, self.repeats = similarity, repeats
        self.tables: dict[tuple[int, int], tuple[list[np.ndarray], np.ndarray]] = {}
        for steps in sorted({steps_for(len(w)) for _, w in self.items}):
            own = [k for k, (_, w) in enumerate(self.items) if steps_for(len(w)) == steps]
            ids = np.concatenate([np.concatenate([self.items[k][1], np.full(steps, -1)]) for k in own])
            begins = np.cumsum([0] + [len(self.items[k][1]) + steps for k in own[:-1]])
            places = [walk_starts(len(self.items[k][1])) for k in own]
            item, place = np.repeat(own, [len(p) for p in places]), np.concatenate(places)
            starts = np.repeat(begins, [len(p) for p in places]) + place
            for seed in range(repeats):
                bits = random_bits(len(self.numbers), steps, seed)
                wanted: list[np.ndarray] = []
                key, left = walk(ids, starts, steps, seed, bits, seen=wanted)
                order = np.argsort(key, kind="stable")
                if len(key):
                    self.tables[steps, seed] = [*wanted[:-1], key[order]], np.stack([item, place], axis=1)[left[order]]

    def bits(self) -> dict:
        return {(steps, seed): random_bits(len(self.numbers), steps, seed) for steps, seed in self.tables}

    def find(self, texts: list[str | None], bits: dict) -> list[tuple[int, int, int, int, int]]:
        """Matches in a few texts: number of the text, item id, first word, end, edit distance; each item's best in a text."""
        longest = max((steps for steps, _ in self.tables), default=1)
        found = [np.fromiter(map(self.numbers.get, words_of(t), repeat(0)), np.int32) for t in texts]
        gap = np.full(longest, -1, np.int32)
        ids = np.concatenate([x for own in found for x in (own, gap)] or [gap])
        begins = np.cumsum([0] + [len(own) + longest for own in found])
        starts_of = {stride: np.concatenate([np.arange(b, b + len(own), stride) for b, own in zip(begins, found)] or [np.zeros(0, int)])
                     for stride in {stride_for(steps) for steps, _ in self.tables}}
        hits = set()
        for (steps, seed), (wanted, variants) in self.tables.items():
            starts = starts_of[stride_for(steps)]
            key, left = walk(ids, starts, steps, seed, bits[steps, seed], wanted)
            low, high = np.searchsorted(wanted[-1], key), np.searchsorted(wanted[-1], key, "right")
            # an item that lacks its first words can seem to start before its text: the text is that of the window
            texts_of = np.searchsorted(begins, starts[left], "right") - 1
            for text, at, a, b in zip(texts_of.tolist(), starts[left].tolist(), low.tolist(), high.tolist()):
                hits.update((k, text, at - place) for k, place in variants[a:b].tolist())
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for k, text, at in sorted(hits):
            item = self.items[k][1]
            allowed = int((1 - self.similarity) * len(item) + 1e-9)
            low = max(at - allowed, int(begins[text]))
            region = ids[low:min(at + len(item) + allowed, int(begins[text]) + len(found[text]))].tolist()
            if len(item) - sum(map(set(region).__contains__, item)) > allowed:
                continue  # each word of the item that is missing costs an edit
            distance, end = best_match(item, region)
            if distance <= allowed and (distance,) < best.get((text, k), (allowed + 1,)):
                start = end - best_match(item[::-1], region[:end][::-1])[1]
                best[text, k] = distance, low + start - int(begins[text]), low + end - int(begins[text])
        return [(text, self.items[k][0], start, end, distance) for (text, k), (distance, start, end) in best.items()]


def repeats_for(recall: float, edit_share: float, most: int = 64) -> int:
    """Walks needed so that items with this share of words changed are found with at least ``recall``.

    Measured on random sequences of several lengths, up to one at which more
    words make no difference."""
    needed = 1
    for n in (5, 8, 10, 15, 16, 20, 32, 64):
        steps, pairs = steps_for(n), []
        for k in range(400):
            rng = np.random.default_rng([7, n, k])
            a = rng.integers(1, 4000, n).tolist()
            edited = set(rng.choice(n, int(edit_share * n + 1e-9), replace=False).tolist())
            b = [y for i, x in enumerate(a) for y in (([], [x, int(rng.integers(1, 4000))], [int(rng.integers(1, 4000))])[rng.integers(3)] if i in edited else [x])]
            pairs.append((np.array(a + [-1] * steps), np.array(b + [-1] * steps), np.arange(k % stride_for(steps), len(b), stride_for(steps))))
        for seed in range(most):
            bits = random_bits(4000, steps, seed)
            pairs = [(a, b, at) for a, b, at in pairs if not np.isin(walk(a, walk_starts(n), steps, seed, bits)[0], walk(b, at, steps, seed, bits)[0]).any()]
            if len(pairs) <= (1 - recall) * 400:
                break
        needed = max(needed, seed + 1)
    return needed


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.95,
                         block_items: int = 20_000) -> DataFrame:
    """Benchmark items that stand in documents: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``, ``similarity``.

    A match is a passage whose edit distance to the item, in words, is at most
    a fifth of the item's length (``similarity`` 0.8). ``start`` and ``end``
    count words; each item's best match in a document is given, verbatim
    copies always. Of items with as many words changed as a match may have,
    ``recall`` are found at least.

    Items go to the tasks in blocks of ``block_items``, one pass over the
    documents for each. Null or empty texts match nothing, nor do items of
    fewer than five words. Repeated rows give repeated matches; other columns
    are ignored. Without items the result is empty.
    """
    schema = "doc_id long, item_id long, start long, end long, edits long, similarity double"
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    repeats, result = repeats_for(recall, 1 - similarity), None
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(ItemIndex([(r["item_id"], r["text"]) for r in own], similarity, repeats)))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            look = cloudpickle.loads(index.value)
            bits = look.bits()
            sizes = dict(zip([i for i, _ in look.items], [len(w) for _, w in look.items]))
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    found, ids = look.find(part["text"].to_pylist(), bits), part["doc_id"].to_pylist()
                    yield pa.RecordBatch.from_pylist([
                        {"doc_id": ids[text], "item_id": item, "start": start, "end": end, "edits": edits, "similarity": 1 - edits / sizes[item]}
                        for text, item, start, end, edits in found], schema=arrow)

        arrow = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64())])
        found = docs.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    return result
