"""Group spelling variants: words that differ by one letter put in, left out or replaced.

A word's letters, without their order, are a binary vector: the first a, the
second a, the first b, and so on. One letter put in or left out changes one bit,
one replaced changes two. The alphabet is split into two parts more than bits
may change, and a word has one signature for each choice of two parts fewer than
all, or all but the changed ones: words within the distance agree on at least one
such choice. Half of the word around the change also stays as it is, so that half is
joined to the signature and common letter sets do not gather in one place. Words
that share a signature are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import materialize, ship_with_closures

ship_with_closures(__name__)

#: Letters that make up words: A to Z and the accented letters of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Different words that one task counts before it passes the counts on.
HELD_WORDS = 300_000


def count_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n`` over all whole texts; only A to Z are lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(letters).findall, Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                seen.update(find((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> Iterator[tuple[str, str]]:
    """(side, signature) pairs: two near words share a signature on opposite or equal sides.

    Words of one length meet as 'same'; otherwise the longer meets the shorter.
    """
    size = len(word)
    for side, length, changed in (("same", size, 2), ("long", size, 1), ("short", size + 1, 1)):
        parts = [""] * (changed + 2)
        for letter in sorted(word):
            parts[ord(letter) % len(parts)] += letter
        half = length // 2
        for kept in combinations(range(len(parts)), len(parts) - changed):
            letters = ",".join(parts[k] for k in kept)
            yield side, f"{changed}{length}{kept}<{word[:half]},{letters}"
            yield side, f"{changed}{length}{kept}>{word[size - (length - half):]},{letters}"


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words, once: ``word``, ``other``, ``other_n``. ``words``: word, n."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [(k, side, xxh64_intdigest(text) - (1 << 63)) for k, word in enumerate(part["word"].to_pylist())
                        for side, text in signatures(word)]
                at, sides, keys = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([part["word"].take(pa.array(at)), part["n"].take(pa.array(at)), pa.array(sides), pa.array(keys, pa.int64())],
                                                 ["word", "n", "side", "key"])

    dealt = words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    signed = materialize(dealt.mapInArrow(sign, "word string, n long, side string, key long"), "word-signatures")
    one = signed.where("side <> 'short'").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"), "side")
    two = signed.where("side <> 'long'").select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = (one.join(two, "key").where("side = 'long' OR a < b").where(F.levenshtein("a", "b", 1) == 1)
             .select("a", "a_n", "b", "b_n").distinct())
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it. ``forms``: word, form, without cycles.

    Each round doubles the steps that are taken at once.
    """
    found = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = materialize(found.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def group_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Words of the texts, each with the more frequent word that it is likely a variant of.

    ``docs`` has ``text``; other columns are ignored, and null or empty texts hold no words. Words
    have at least ``min_length`` letters and ``min_count`` occurrences over all
    texts, repeated rows included. Two words are near if one letter put in,
    left out or replaced turns one into the other.

    Returns ``word``, ``form`` (the near word of most occurrences, ties to the
    smaller in code-point order, if it has at least ``ratio`` times the word's; else null),
    ``root`` (the last word reached by following forms; the word itself if it
    has none), ``n``, ``n_near`` (near words) and ``form_n``.
    """
    words = materialize(count_words(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * F.lit(ratio)
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
