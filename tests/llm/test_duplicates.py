"""Repeated lines, repeated passages and near copies, each against a plain search over all earlier rows."""

import random
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from canvass.llm import line_dedup, simhash, substring_dedup
from canvass.operators.components import connected_components


def test_repeated_lines(spark):
    draw = random.Random(3)
    rows = [(d, "\n".join(draw.choice("abcdefgh ") * draw.randint(0, 2) for _ in range(draw.randint(0, 14)))) for d in range(250)]
    odd = [(None, "a\nb\nc"), (900, None), (901, ""), (902, "z\n" * 3000)]
    docs = spark.createDataFrame([(*r, "kept", 5) for r in rows + odd], "doc_id long, text string, gone string, extra int")
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs.repartition(3), 3).collect()}
    assert len(found) == len(rows) + 4 and found[None]["text"] == "a\nb\nc" and found[900]["text"] is None and found[901]["text"] == ""
    seen = set()
    for d, text in sorted(rows) + [odd[3]]:
        lines = text.split("\n")
        own, gone = [i for i, x in enumerate(lines) if x.strip(" ")], set()
        for k in range(len(own) - 2):
            window = tuple(lines[i] for i in own[k:k + 3])
            if window in seen:
                gone |= set(own[k:k + 3])
            seen.add(window)
        assert found[d]["text"] == "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert (found[d]["n_lines"], found[d]["n_removed"], found[d]["extra"]) == (len(own), len(gone), 5)


def test_blank_lines_stay_whatever_white_space_they_hold(spark):
    text = "one\r\n\r\n\r\n\t\r\ntwo\r\n \x0b\r\n\r\n\r\nthree"
    found = line_dedup.dedup_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0]
    assert (found["text"], found["n_lines"], found["n_removed"]) == (text, 3, 0)


def test_repeated_long_lines(spark):
    """One or two lines are enough if they have the words, also in documents of fewer than three lines."""
    draw = random.Random(5)
    pool = [" ".join(draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 4, 5, 8, 12]))) for _ in range(60)] + ["", "\u6f22" * 8]
    rows = [(d, "\n".join(draw.choice(pool) for _ in range(draw.randint(1, 7)))) for d in range(150)]
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    seen, sizes = set(), set()
    for d, text in rows:
        lines, gone = text.split("\n"), set()
        own = [i for i, x in enumerate(lines) if x]
        for k in range(len(own)):
            for end in range(k + 1, len(own) + 1):
                part = tuple(lines[i] for i in own[k:end])
                if len(part) >= 3 or sum(8 if "\u6f22" in x else len(x.split()) for x in part) >= 8:
                    if part in seen:
                        gone |= set(own[k:end])
                        sizes.add(len(part))
                    seen.add(part)
        assert found[d]["text"] == "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert found[d]["n_removed"] == len(gone)
    assert {1, 2} <= sizes


@pytest.mark.parametrize("seed, window, words", [(1, 20, 30), (2, 20, 2), (3, 5, 6), (4, 7, 3), (5, 20, 1000)])
def test_repeated_passages(spark, seed, window, words):
    draw = random.Random(seed)
    pool = [" ".join(draw.choice([str(draw.randint(0, words)), "the"]) for _ in range(draw.randint(5, 60))) for _ in range(40)]
    text = lambda: "  ".join(draw.choice(pool) if draw.random() < 0.6 else " ".join(str(draw.randint(0, words)) for _ in range(draw.randint(0, 40)))
                             for _ in range(draw.randint(0, 5)))
    rows = [(i, text()) for i in range(150)] + [(1000, None), (1001, ""), (1002, "a " * 300), (1003, "\ta\n" * 90), (1004, "x" + " a" * 30)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in substring_dedup.dedup_substrings(docs, window).collect()}
    seen = set()
    for d, text in rows:
        own = (text or "").split()
        gone = [False] * len(own)
        for p in range(len(own) - window + 1):
            w = tuple(own[p:p + window])
            if w in seen:
                gone[p:p + window] = [True] * window
            seen.add(w)
        assert found[d] == (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))


def test_phrases_in_many_surroundings_do_not_gather_windows(spark):
    """Windows around a common phrase are filed elsewhere, and copies among them are still found."""
    draw = random.Random(6)
    phrase = "all of these words stand in every text"
    other = lambda: " ".join(str(draw.randint(0, 10**9)) for _ in range(19))
    texts = [f"{other()} {phrase} {other()}" for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string").repartition(4)
    unused = substring_dedup.frequent_symbols(docs, 20, 2)
    most = lambda unused: max(Counter(substring_dedup.filed_windows([t.encode().split() for t in texts], 20, 2, unused)[2].tolist()).values())
    assert 0 < len(unused) < 20 and most(unused) < 16 < most(unused[:0])
    found = {r["doc_id"]: r["n_removed"] for r in substring_dedup.dedup_substrings(docs).collect()}
    assert found == {i: 46 * (i >= 400) for i in range(450)}


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    draw = random.Random(9)
    base = [[draw.choice("One two Three four FIVE six é".split()) + str(draw.randint(0, 40)) for _ in range(draw.randint(1, 150))] for _ in range(40)]
    rows = [(i, " ".join(w if draw.random() > 0.01 else "new" for w in draw.choice(base))) for i in range(300)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "one two")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int").repartition(4)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    assert all(found[i]["fingerprint"] % (1 << 64) == p for i, p in prints.items())
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed, group[i] = changed or least < group[i], min(least, group[i])
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert len(set(group.values())) < 200


def test_links_at_every_bit(spark):
    """Chains of one and two changed bits are followed; three bits are not a link."""
    start = 0x0123456789ABCDEF
    prints = [start, start ^ 3, start ^ 3 ^ 1 << 63 ^ 1 << 62, start ^ 7 << 40, ~start % (1 << 64)]
    distinct = spark.createDataFrame([(k, p - (p >> 63 << 64)) for k, p in enumerate(prints)], "node long, fingerprint long")
    links = {tuple(sorted(r)) for r in simhash.link_fingerprints(distinct).collect()}
    assert links == {(0, 1), (1, 2)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5), (None, 3), (9, 8), (8, 9), (9, 8)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}, 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.dedup_lines(none).count() == substring_dedup.dedup_substrings(none).count() == simhash.near_duplicates(none).count() == 0


def test_unrelated_fingerprints_share_no_cells(spark):
    """The grid is fine enough that only near fingerprints meet, however many there are."""
    from pyspark.sql import functions as F
    draw = random.Random(8)
    values = list({draw.getrandbits(64) - (1 << 63) for _ in range(20_000)} | {0, -1, -(1 << 63), (1 << 63) - 1})
    rows = spark.createDataFrame([(v,) for v in values], "f long").select("f", simhash.segment_counts(F.col("f")).alias("cell")).collect()
    counts = lambda v: sum(((v >> k & 1) + (v >> k + 1 & 1)) << k for k in range(0, 64, 2))
    assert all(r["cell"] % (1 << 64) == counts(r["f"] % (1 << 64)) for r in rows)
    assert len({r["cell"] for r in rows}) > 0.999 * len(rows)


def test_words_are_counted_once_for_each_line(spark):
    texts = {"a b": 2, "caf\u00e9 na\u00efve!": 2, "x\u6f22\u5b57y z": 5, "\u0434\u0430 ok\u00a0ok": 2, "\x01a \t\x7f": 2, "\u0e01a": 2}
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    found = line_dedup.fingerprint_lines(docs, 1, 8)
    assert {r["doc_id"]: r["n0"] for r in found.collect()} == dict(enumerate(texts.values()))
    filters = [x for x in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Filter" in x]
    assert filters and not any("split" in x for x in filters)


def test_near_copies_pass_nothing_whole_through_the_driver(spark):
    docs = spark.createDataFrame([(i, f"made up text {i // 2}") for i in range(8)], "doc_id long, text string")
    distinct = spark.createDataFrame([(1, 5), (2, 7)], "node long, fingerprint long")
    for found in (simhash.near_duplicates(docs), simhash.link_fingerprints(distinct), corpus_pipeline.drop_near_copies(spark, docs, "")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
