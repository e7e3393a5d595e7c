"""Operators that learn or search approximately: held-out accuracy, recall and exact parts by hand."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from canvass.llm import decontamination, language_id, lm_scoring, url_filter, vector_search

#: Made up: syllables that give each invented language its look.
SYLLABLES = {"aa": "ka to mi ra su".split(), "bb": "schen tz ung ber ö".split(), "cc": "eau oi ç é que".split()}


def invented(draw, language, n):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(n))


def test_language_on_held_out_documents(spark):
    draw = random.Random(1)
    rows = [(i, invented(draw, lang := draw.choice([*SYLLABLES]), draw.randint(3, 80)), lang) for i in range(900)]
    odd = [(2000, None, "aa"), (2001, " 12 !", "bb"), (2002, "", None), (2003, invented(draw, "bb", 60_000), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs, per_language=150)
    judged = language_id.predict_language(docs.withColumnRenamed("lang", "score"), model).join(docs, "doc_id")
    found = {r["doc_id"]: r for r in judged.withColumn("out", language_id.held_out(judged["doc_id"])).collect()}
    out = [r for i, r in found.items() if r["out"] and i < 2000]
    assert 100 < len(out) < 260 and np.mean([r["lang_pred"] == r["lang"] for r in out]) > 0.97
    assert np.mean([r["rejected"] for r in out]) < 0.05 and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] for i in (2000, 2001, 2002)) and found[2003]["lang_pred"] == "bb"


def test_held_out_labels_change_nothing(spark):
    from pyspark.sql import functions as F
    draw = random.Random(2)
    rows = [(i, invented(draw, lang := draw.choice([*SYLLABLES]), 20), lang) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    other = docs.withColumn("lang", F.when(~language_id.held_out(F.col("doc_id")), F.col("lang")).when(F.col("doc_id") % 2 == 0, "zz"))
    one, two = (language_id.fit_language_model(d, per_language=60) for d in (docs, other))
    assert one.languages == two.languages and (one.scores == two.scores).all()


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[3:] for r in language_id.predict_language(docs, language_id.fit_language_model(docs)).collect()] == [("und", 0.0, True)]


def test_subwords_do_not_depend_on_pieces():
    text = invented(random.Random(4), "cc", 500)
    whole, parts = (np.sort(np.concatenate(list(language_id.subwords(text, 1 << 12, piece)))) for piece in (10_000, 37))
    assert (whole == parts).all()


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_url_rules_and_trees(spark):
    cases = {"http://a.EXAMPLE.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "https://example.net/en": ("example.net", "/en", "net/", "block"),
             "x://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
             "http://net#/": ("net", "", None, None), "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
             "http://É.org?q=://z": ("É.org", "", None, None), "example.net/en/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None)}
    many = [f"http://s{i}.{'net' if i % 2 else 'org'}/{'fr' if i % 2 == 0 else 'x'}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate([*cases, *many, many[0]])], "page_id long, url string, host int")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(found) == len(cases) + 301 and {r["verdict"] for r in found.values()} == {"allow", "block"}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert verdict in (None, found[i]["verdict"])


def test_urls_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judge_urls(pages, RULES).collect()] == ["allow"]
    assert [r["verdict"] for r in url_filter.judge_urls(pages, {}).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_entropy(spark):
    df = spark.createDataFrame([("aabb",), ("",), ("a.b.",)], "t string")
    assert [r[0] for r in df.select(url_filter.entropy(df["t"])).collect()] == pytest.approx([1, 0, 1.5])


def test_recall_of_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(30, 16))[draw.integers(0, 30, 2500)] + 0.3 * draw.normal(size=(2500, 16))).astype(np.float32)
    x[100:160] = x[100]  # a group of equal vectors
    bad = [(9000, None), (9001, [0.0] * 16), (9002, [math.nan] * 16), (9003, [1.0, None]), (9004, [math.inf] * 16), (9005, [1.0, 2.0])]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)] + [(i, v, 0.0) for i, v in bad] + [(7, x[7].tolist(), 0.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    found: dict = {}
    for r in vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), shard_rows=700).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 2500, 50))
    hits = 0
    for q, got in found.items():
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        best = sorted((d[i], i) for i in range(len(x)) if i != q)[:10]
        hits += len({i for _, i in best} & {i for i, _ in got})
        assert len(got) == 10 and got == sorted(got, key=lambda p: (p[1], p[0])) and all(s == pytest.approx(d[i], abs=1e-12) for i, s in got)
    assert hits / (10 * len(found)) > 0.95
    assert [i for i, _ in found[100]] == list(range(101, 111))


def test_queries_are_not_broadcast_for_every_shard(spark):
    draw = np.random.default_rng(5).normal(size=(600, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw)], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 10 = 0")
    found = vector_search.nearest_neighbours(vectors, asked, k=3, shard_rows=100)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    parted = vector_search.nearest_neighbours(vectors, asked, k=3, shard_rows=100, query_block=25, shard_groups=2)
    assert sorted(map(tuple, parted.collect())) == sorted(map(tuple, found.collect())) and found.count() == 180


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [4.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.nearest_neighbours(vectors, vectors.where("vec_id <> 1"), k=5).orderBy("query_id", "rank").collect()] == [
        (0, 1, 1, 1.0), (0, 2, 2, 3.0), (2, 1, 1, 2.0), (2, 2, 0, 3.0)]
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_edit_distance_to_a_part():
    draw = random.Random(2)
    for _ in range(1500):
        item, region = ([draw.randint(1, 5) for _ in range(draw.randint(low, 70))] for low in (1, 0))
        row = [0] * (len(region) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(region, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.best_match(item, region)[0] == min(row)


def test_benchmark_items_in_documents(spark):
    draw = random.Random(6)
    word = lambda: draw.choice(["the", "of"]) if draw.random() < 0.3 else f"w{draw.randint(0, 3000)}"
    items = [(i, " ".join(word() for _ in range(draw.randint(5, 60)))) for i in range(60)]
    docs, planted = [], {}
    for d in range(600):
        text = [word() for _ in range(draw.randint(0, 200))]
        if d % 3 == 0:
            i, item = draw.choice(items)
            words = item.upper().split()
            if d % 2:  # one word in twenty is changed, dropped or followed by another
                words = [y for w in words for y in (draw.choice([["new"], [], [w, "new"]]) if draw.random() < 0.05 else [w])]
            at = draw.randint(0, len(text))
            text[at:at], planted[d, i] = words, (d % 2, at, at + len(words))
        docs.append((d, " \n".join(text)))
    docs += [(1000, None), (1001, "")]
    benchmark = spark.createDataFrame(items + [(90, None), (91, "too short"), (92, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_items(
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int"), benchmark, block_items=40).collect()}
    assert set(found) <= set(planted) and min(r["similarity"] for r in found.values()) >= 0.8
    for key, (changed, start, end) in planted.items():
        if not changed:
            assert (found[key]["start"], found[key]["end"], found[key]["edits"]) == (start, end, 0)
    edited = [key for key, p in planted.items() if p[0]]
    assert np.mean([key in found for key in edited]) >= 0.9
    assert decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_items_with_many_edits(spark):
    """Of items with a tenth to a fifth of their words changed, most are found, whatever their length."""
    draw = random.Random(11)
    word = lambda: f"w{draw.randint(0, 3000)}"
    items, docs = [], []
    for i in range(600):
        words = [word() for _ in range(draw.choice([10, 16, 32, 33, 60]))]
        changed = set(draw.sample(range(len(words)), int(len(words) * draw.choice([0.1, 0.15, 0.2]) + 1e-9)))
        edited = [y for k, w in enumerate(words) for y in (draw.choice([["new"], [], [w, "new"]]) if k in changed else [w])]
        items.append((i, " ".join(words)))
        docs.append((i, " ".join([word() for _ in range(draw.randint(0, 50))] + edited + [word() for _ in range(20)])))
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id").count() >= 0.95 * len(items)


def test_items_without_their_first_words():
    """A text that begins within an item is not taken for the text before it."""
    draw = random.Random(12)
    items = [(i, " ".join(f"w{draw.randint(0, 3000)}" for _ in range(32))) for i in range(60)]
    index = decontamination.ItemIndex(items, 0.8, 1)
    texts = [" ".join(text.split()[1 + i % 3:]) for i, text in items]
    assert {(i, i, 0, 31 - i % 3, 1 + i % 3) for i, _ in items} <= set(index.find(texts, index.bits()))


@pytest.mark.parametrize("frequent, task_words", [(1, 1 << 20), (5, 4000), (1000, 2000)])
def test_losses_by_hand(spark, frequent, task_words):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choice("A b c d e f g h".split()[: 3 if i % 4 == 0 else 8]) for _ in range(draw.randint(0, 30)))) for i in range(60)]
    rows += [(100, None), (101, "b a"), (102, "a rare b"), (104, "other"), (105, "a b " * 20_000), (None, "b c"), (None, "d")]
    smoothing = 0.1
    docs = spark.createDataFrame([(*r, 1) for r in rows + [(7, "a twin")]], "doc_id long, text string, n int").repartition(3)
    target = docs.where("doc_id % 4 = 0")
    found = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, target.union(target), smoothing, frequent, task_words).collect()}
    pairs: dict = {}  # rows that share an id, or have none, are one document
    for i, text in rows + [(7, "a twin")]:
        words = (text or "").lower().split()
        pairs.setdefault(i, []).extend(zip(["^", *words], words))
    n_distinct = len({w for ps in pairs.values() for _, w in ps})

    def counted(ids):
        own = Counter(p for i in ids for p in pairs[i])
        before = Counter()
        for (a, _), n in own.items():
            before[a] += n
        return lambda ps: sum(-math.log((own[p] + smoothing) / (before[p[0]] + smoothing * n_distinct)) for p in ps) / len(ps)

    of_target, of_all = counted([i for i in pairs if i is not None and i % 4 == 0]), counted(pairs)
    assert set(found) == set(pairs)
    for i, ps in pairs.items():
        r = found[i]
        assert r["n_words"] == len(ps)
        if ps:
            assert r["target_loss"] == pytest.approx(of_target(ps), rel=1e-5)
            assert r["background_loss"] == pytest.approx(of_all(ps), rel=1e-5)
            assert r["score"] == pytest.approx(r["target_loss"] - r["background_loss"])
        else:
            assert r["score"] is None
    assert lm_scoring.score_documents(docs.limit(0), target).count() == 0


def test_scores_where_every_bigram_is_frequent(spark):
    docs = spark.createDataFrame([(i, "to be " * 20) for i in range(40)], "doc_id long, text string")
    found = lm_scoring.score_documents(docs, docs.where("doc_id < 4").select("doc_id")).collect()
    assert len(found) == 40 and {r["n_words"] for r in found} == {40}
    before, smoothing = {"^": 1, "to": 20, "be": 19}, 0.01  # per document; each word has one follower only
    for name, n_docs in (("background_loss", 40), ("target_loss", 4)):
        loss = sum(n * math.log((n_docs * n + 2 * smoothing) / (n_docs * n + smoothing)) for n in before.values()) / 40
        assert all(r[name] == pytest.approx(loss, rel=1e-3) for r in found)
