"""The operators applied to the tables of one folder, each over all rows and whole texts.

Jobs take ``(spark, base)`` and read ``{base}/{table}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm import (chunked_bpe, decontamination, language_id, line_dedup, lm_scoring, mixing, simhash, substring_dedup,
                         token_files, url_filter, vector_search, whitening)
from canvass.session import new_work_dir
from canvass.tables import read_table

#: Which pages may be crawled: host and path to verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: The id that ends each document in token files.
END_OF_DOCUMENT = 2
#: Weights of the sources in a training mix, in order of their names and repeating.
SOURCE_WEIGHTS = [5, 2, 1]


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edit distance."""
    return decontamination.find_benchmark_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without runs of three lines or eight words, or more, that occur earlier."""
    return line_dedup.dedup_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint (as hexadecimal digits) and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle_words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Number and checksum of every document's token ids, and checksum of the text decoded from them."""
    encoded = chunked_bpe.encode_documents(read_table(spark, base, "documents"))
    return chunked_bpe.decode_documents(encoded).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to token files in the shared folder and report what the files hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), path, end_id=END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of each hundredth one."""
    vectors = read_table(spark, base, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    docs = read_table(spark, base, "documents")
    model = language_id.fit_language_model(docs)
    return (language_id.predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"))


def deduplicated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without sequences of twenty words that occur earlier."""
    found = substring_dedup.dedup_substrings(read_table(spark, base, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the whole corpus."""
    good = read_table(spark, base, "labels").where("quality = 1")
    return lm_scoring.score_documents(read_table(spark, base, "documents"), good)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document.

    Ranking the names needs one row for each source in one task.
    """
    docs = read_table(spark, base, "documents")
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (rank - 1) % len(SOURCE_WEIGHTS) + 1)
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mixing.mix_sources(docs, weights, share=1.5, max_repeats=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 16 leading whitened components of every vector, one row each.

    ``deviation`` is null where it is too large for a long.
    """
    found = whitening.whiten(read_table(spark, base, "embeddings"), components=16, scale=64, offset=1_000_000)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "part")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
