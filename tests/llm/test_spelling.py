"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from canvass.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _expected(texts, min_length, min_count, ratio):
    n = Counter()
    for t in texts:
        n.update("".join(c.lower() if c < "\x80" else c for c in w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    form, near = {}, {}
    for w in n:
        others = [v for v in n if _near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        near[w], form[w] = len(others), best if best and n[best] >= ratio * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], near[w], n[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("seed, letters", [(1, "ab"), (2, "abcdefgh"), (3, "aéÉzñ")])
def test_equals_all_pairs(spark, seed, letters):
    draw = random.Random(seed)
    base = ["".join(draw.choice(letters) for _ in range(draw.randint(3, 9))) for _ in range(60)]
    def typed(w):  # misspellings made up for the test
        k = draw.randrange(len(w))
        return draw.choice([w, w, w, w[:k] + w[k + 1:], w[:k] + draw.choice(letters) + w[k:], w[:k] + draw.choice(letters) + w[k + 1:], w.upper()])
    texts = [" ".join(typed(base[int(draw.random() ** 3 * 60)]) for _ in range(draw.randint(0, 60))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = spelling.group_variants(docs.repartition(3)).collect()
    want = _expected(texts, 5, 3, 2.0)
    key = lambda r: r[0]
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert any(r[1] for r in want)


def test_chains_ties_and_long_words(spark):
    words = {"aaaaaa": 3, "aaaaab": 6, "aaaabb": 12, "aaabbb": 24, "aaaaac": 6, "x" * 30_000: 3, "x" * 29_999 + "y": 9, "lonely": 4}
    docs = spark.createDataFrame([(f"{w}.",) for w, n in words.items() for _ in range(n)], "text string")
    found = {r["word"]: r for r in spelling.group_variants(docs).collect()}
    assert (found["aaaaaa"]["form"], found["aaaaaa"]["root"], found["aaaaaa"]["n_near"]) == ("aaaaab", "aaabbb", 2)
    assert found["x" * 30_000]["form"] == "x" * 29_999 + "y"
    assert tuple(found["lonely"]) == ("lonely", None, "lonely", 4, 0, None)
    assert spelling.group_variants(docs.limit(0)).count() == 0
