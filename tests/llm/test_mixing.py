"""Source mixes: targets worked out by hand or by plain code, and documents that meet them."""

import random
import re

import pytest
from pyspark.sql import functions as F

from canvass.llm import mixing

DOCS = "doc_id long, text string, source string, weight string"


def _mix(spark, rows, weights, **how):
    docs = spark.createDataFrame([(*r, "clashing name") for r in rows], DOCS)
    return mixing.mix_sources(docs.repartition(3), spark.createDataFrame(weights, "source string, weight int"), **how).collect()


def _targets(sizes, weights, share, most):
    """Share out by weight again and again, each time among those below their limit."""
    found, full = {}, {s for s in sizes if not sizes[s]}
    while len(full) < len(sizes):
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = {s: left * weights[s] / sum(weights[t] for t in sizes if t not in full) for s in sizes if s not in full}
        over = {s for s in free if free[s] > most * sizes[s]}
        if not over:
            found = free
            break
        full |= over
    return {s: found.get(s, float(most * sizes[s])) for s in sizes}


@pytest.mark.parametrize("seed, share", [(1, 1.5), (2, 0.4), (3, 2.0)])
def test_sources_meet_their_targets(spark, seed, share):
    draw = random.Random(seed)
    names = ["a", "b", "c", "null", "", None]
    counts = [1500, 40, 200, 300, 5, 60]  # one source holds most documents
    rows = [(None, " ".join("w" * draw.choice([0, 1, 5, 20, 100])), s) for s, n in zip(names, counts) for _ in range(n)]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    weights = dict(zip(names, [5, 2, 1, 5, 2, 1]))
    found = _mix(spark, rows, list(weights.items()), share=share)
    assert sorted(r["doc_id"] for r in found) == list(range(len(rows)))
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in names}
    targets = _targets(sizes, weights, share, 2)
    assert sum(targets.values()) == pytest.approx(share * sum(sizes.values()))
    for s in names:
        own = [r for r in found if r["source"] == s]
        assert {r["source_size"] for r in own} == {sizes[s]} and own[0]["target"] == pytest.approx(targets[s])
        taken = sum(r["size"] * r["copies"] for r in own)
        gap, spare = targets[s] - taken, [r["size"] for r in own if r["size"] and r["copies"] < 2]
        assert abs(gap) <= max(1, targets[s] * 1e-3) or all(abs(gap - size) >= abs(gap) - 1 for size in spare)
        assert all(r["copies"] in (0, 1, 2) for r in own)
    assert sorted(map(str, _mix(spark, rows[::-1], list(weights.items()), share=share))) == sorted(map(str, found))


def test_larger_budgets_take_all_that_smaller_ones_take(spark):
    rows = [(k, "one two three", "a") for k in range(400)]
    small, large = ({r["doc_id"] for r in _mix(spark, rows, [("a", 1)], share=s) if r["copies"]} for s in (0.2, 0.6))
    assert 78 <= len(small) <= 80 and 238 <= len(large) <= 240 and small < large


def test_odd_documents(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", "a"), (4, "w " * 50_000, "b"), (None, "x y", "a"), (None, "x y", "a"),
            (None, "x z", "a"), (5, "p q", "a"), (5, "p q", "a"), (6, "not weighed", "other"), (7, None, None)]
    found = _mix(spark, rows, [("a", 1), ("b", 1), (None, 3)], share=1.0)
    assert len(found) == len(rows) - 1 and all(r["copies"] == 0 for r in found if not r["size"])
    same = {}
    for r in found:
        same.setdefault((r["doc_id"], r["size"]), set()).add(r["copies"])
    assert len(same[5, 2]) == 1
    assert _mix(spark, [], [("a", 1)]) == [] and _mix(spark, rows, []) == []


def test_words_are_counted_between_white_space(spark):
    texts = ["a b", " a b\tc\x0bd ", "\r\n", "é ü x", None, "a" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.count_words(F.col("text")).alias("n")).collect()
    assert [r["n"] for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows]
