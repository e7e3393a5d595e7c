"""From raw documents to token ids: language, repeated lines, near copies, benchmark passages, encoding.

Every stage takes the documents that the one before kept and returns a
DataFrame. ``run`` writes each result to the shared folder and reads it back,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import chunked_bpe, decontamination, language_id, line_dedup, simhash
from canvass.session import materialize
from canvass.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or a score below the calibrated threshold."""
    model = language_id.fit_language_model(docs)
    return language_id.predict_language(docs, model).where("NOT rejected").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier, and documents of which nothing is left then."""
    cleaned = line_dedup.dedup_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each near-duplicate group. Documents without an id stay."""
    copies = simhash.near_duplicates(docs, shingle_words=3).where("doc_id > component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, verbatim or nearly so."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return chunked_bpe.decode_documents(chunked_bpe.encode_documents(docs))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_documents),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
