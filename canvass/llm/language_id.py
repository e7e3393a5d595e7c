"""Language of a text from averaged embeddings of its hashed subwords.

Every run of one to four characters of a word, with marks at the word's ends,
falls into one of ``buckets`` rows of an embedding table. A text is the mean
of its rows, and a linear softmax over that mean gives the languages. Both
tables are trained by stochastic gradient descent in numpy. On documents set
aside from training, a temperature is fitted to the scores and the score below
which a prediction is rejected is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.session import ship_with_closures

ship_with_closures(__name__)

#: The answer for texts without letters.
UNKNOWN = "und"


#: Characters that part words: controls, digits, ASCII and Latin-1 signs.
MARK = np.ones(1 << 16, bool)
MARK[[*range(97, 123), *range(192, 1 << 16)]] = False


def subwords(text: str, buckets: int, piece: int = 100_000) -> Iterator[np.ndarray]:
    """The buckets of a text's subwords, repeats included, for one piece of it after another.

    ``buckets`` is a power of two. A subword may begin or end with a mark, and holds none inside.
    """
    text = " " + text.lower() + " "
    for at in range(0, len(text), piece):  # pieces overlap, so that no subword is lost or counted twice
        past = min(at, 3)
        c = np.frombuffer(text[at - past:at + piece].encode("utf-32-le", "surrogatepass"), np.uint32)
        mark = MARK[np.minimum(c, np.uint32(0xFFFF))]
        c = np.where(mark, np.uint32(32), c)
        h, whole, found = c * np.uint32(0x9E3779B1), ~mark, []
        for n in range(1, 5):
            if n > 1:
                h = h[:-1] * np.uint32(0x85EBCA6B) + c[n - 1:] * np.uint32(0xC2B2AE35)
                whole = np.ones(len(h), bool) if n == 2 else whole[:-1] & ~mark[n - 2:-1]
            new = max(0, past - n + 1)
            found.append(h[new:][whole[new:]])
        h = np.concatenate(found)
        yield ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(12)) & np.uint32(buckets - 1)


@dataclass
class LanguageModel:
    """``scores``: of each bucket for each language, the product of both trained tables."""

    languages: list[str]
    scores: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability and whether the prediction is rejected."""
        if not self.languages or next(filter(str.isalpha, text or ""), None) is None:
            return UNKNOWN, 0.0, True
        total, n = np.zeros(len(self.languages)), 0
        for found in subwords(text, len(self.scores)):
            total += self.scores.take(found, axis=0).sum(axis=0, dtype=float)
            n += len(found)
        p = softmax((total / n)[None] / self.temperature)[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.threshold)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], buckets: int, width: int = 16, epochs: int = 4,
          rate: float = 1.0, lost: float = 0.001) -> LanguageModel:
    """Fit a model to (language, buckets, counts). Every tenth example is set aside for calibration.

    ``lost``: the share of right predictions on those that rejection may cost.
    """
    languages = sorted({x[0] for x in examples})
    rng = np.random.default_rng(7)
    examples = [examples[k] for k in rng.permutation(len(examples))]
    aside, rest = examples[::10], [x for k, x in enumerate(examples) if k % 10] or examples
    table, out = rng.normal(0, 0.1, (buckets, width)), np.zeros((width, len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(rest)):
            language, found, times = rest[k]
            share = (times / times.sum())[:, None]
            mean = (share * table[found]).sum(axis=0)
            error = softmax((mean @ out)[None])[0]
            error[languages.index(language)] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            table[found] -= step * len(found) * share * back / np.sqrt(len(found))
    scores = table @ out
    raw = np.array([times @ scores[found] / times.sum() for _, found, times in aside]).reshape(-1, len(languages))
    truth = np.array([languages.index(x[0]) for x in aside], int)
    loss = {t: -np.log(softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 1000, 60)} if len(aside) else {1.0: 0}
    temperature = min(loss, key=loss.get)
    p = softmax(raw / temperature)
    right = np.sort(p.max(axis=1)[p.argmax(axis=1) == truth])
    threshold = min(0.5, right[int(lost * len(right))]) if len(right) else 0.0
    return LanguageModel(languages, scores, float(temperature), float(threshold))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging models: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_language_model(docs: DataFrame, per_language: int = 1000, buckets: int = 1 << 16) -> LanguageModel:
    """Train on about ``per_language`` labelled documents of each language, drawn by a hash of the id.

    Only rows that are not held out and have a language and a text count. The
    sample's bound keeps the driver's share small; predictions cover all rows.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    labelled = known.where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((buckets, 0)), 1.0, 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate(list(subwords(t.as_py(), buckets))), return_counts=True) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([a.astype("<u4").tobytes() for a, _ in found], pa.binary()),
                 pa.array([b.astype("<u4").tobytes() for _, b in found], pa.binary())], ["lang", "found", "times"])

    rows = drawn.select("lang", "text").mapInArrow(features, "lang string, found binary, times binary").collect()
    examples = sorted((r["lang"], bytes(r["found"]), bytes(r["times"])) for r in rows)
    return train([(lang, np.frombuffer(a, "<u4").astype(np.int64), np.frombuffer(b, "<u4").astype(float))
                  for lang, a, b in examples], buckets) if examples else LanguageModel([], np.zeros((buckets, 0)), 1.0, 0.0)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``rejected`` beside the columns of ``docs``, from ``text`` alone.

    Null texts and texts without letters give ``und``, score 0, rejected; so
    does every text if the model has seen no language. Columns of ``docs``
    with the new names are replaced.
    """
    scores = docs.sparkSession.sparkContext.broadcast(model.scores.astype(np.float32))  # buckets x languages
    rest = (model.languages, model.temperature, model.threshold)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        own = LanguageModel(rest[0], scores.value, *rest[1:])
        return pd.DataFrame([own.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*kept, judge("text").alias("_judged")).select(*kept, "_judged.*")
