"""The pipeline and every query of the package over the small tables."""

import pytest

import corpus_pipeline
from canvass.llm import queries
from canvass.session import materialize
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_their_promises(spark, scale):
    docs = spark.read.parquet(scale_dir(scale) + "/documents.parquet")
    kept = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize(stage(spark, docs, scale_dir(scale)))
        assert docs.columns == columns
        now = {r["doc_id"] for r in docs.collect()}
        assert now <= kept and len(now) > 0.5 * len(kept), name
        kept = now
    last = corpus_pipeline.STAGES[-1][1](spark, docs, scale_dir(scale))
    assert {r["doc_id"]: r["text"] for r in last.collect()} == {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [
    queries.benchmark_matches, queries.deduplicated_lines, queries.url_verdicts, queries.near_duplicate_groups, queries.bpe_round_trip,
    queries.token_file_contents, queries.nearest_vectors, queries.document_languages, queries.deduplicated_passages, queries.quality_scores])
def test_queries_cover_their_tables(spark, scale, job):
    found = job(spark, scale_dir(scale))
    if found.columns[0] in ("doc_id", "page_id") and job is not queries.benchmark_matches:
        table = "pages" if found.columns[0] == "page_id" else "documents"
        ids = spark.read.parquet(f"{scale_dir(scale)}/{table}.parquet").select(found.columns[0])
        assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in ids.collect())
    else:
        assert found.count() > 0
