"""Token ids against the tokenizers library, chunk joins, decoding, and token files."""

import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import chunked_bpe, token_files
from canvass.llm.bpe import BpeEncoder, tokenizer_json

#: Made up: words, white space of many kinds, contractions and pieces of a special token.
PARTS = [*"ab 's\n\t  'rell é漢字 1٣!\x1c\xa0", "<|endoftext|>", "<|endof", "text|>", "the quick ", "   "]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return ["", *("".join(draw.choices(PARTS, k=draw.randint(0, 250))) for _ in range(800)), "x" * 50_000, "so on and on " * 9_000]


@pytest.fixture(scope="module")
def expected(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_json())
    ids = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    return ids, [library.decode(x, skip_special_tokens=False) for x in ids]


@pytest.mark.parametrize("mean_chunk", [8, 64, 1024])
def test_chunked_ids_equal_those_of_the_whole_text(texts, expected, mean_chunk):
    encoder = chunked_bpe.ChunkEncoder(tokenizer_json(), mean_chunk)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected[0]


def test_shared_chunks_are_encoded_once():
    encoder = chunked_bpe.ChunkEncoder(tokenizer_json(), 64)
    calls, plain = [], encoder.encoder.ids
    encoder.encoder.ids = lambda text: calls.append(len(text)) or plain(text)
    draw = random.Random(1)
    passage = " ".join(draw.choice(["alpha", "beta", "gamma", "delta"]) + str(draw.randint(0, 99)) for _ in range(2000))
    encoder.encode([passage])
    once = sum(calls)
    encoder.encode(["Another start. " + passage, passage + " Another end."])
    assert sum(calls) < 2.5 * once  # joins are encoded again, chunks are not


def test_documents_round_trip(spark, texts, expected):
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(-1, None, None), (3, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    found = chunked_bpe.decode_documents(chunked_bpe.encode_documents(docs)).collect()
    assert len(found) == len(rows)
    for r in found:
        ids, text = (expected[0][r["doc_id"]], expected[1][r["doc_id"]]) if r["doc_id"] >= 0 else ([], "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["text"] == text and r["n_tokens"] == len(ids)


def test_packing_is_exact_at_every_width():
    draw = np.random.default_rng(2)
    for case in range(120):
        bits = draw.integers(1, 65 if case % 2 else 17, draw.integers(0, 3000))
        ids = np.array([int(draw.integers(1, 1 << 63)) * 2 + 1 >> 64 - int(b) for b in bits], np.uint64)
        words, starts = token_files.pack(ids)
        assert (token_files.unpack(words, len(ids)) == ids).all()
        for k, first in enumerate(starts.tolist()):
            rest = token_files.unpack(words[k * token_files.BLOCK_WORDS:], len(ids) - first)
            assert (rest == ids[first:]).all()
        for _ in range(5):
            begin, end = sorted(draw.integers(0, len(ids) + 1, 2).tolist())
            assert (token_files.unpack_range(words, starts, begin, end) == ids[begin:end]).all()


def test_blocks_of_long_ids():
    """Pairs of words that would lie across the end of a block, wherever they begin."""
    for short in range(4):
        ids = np.array([1 << 59] * short + [(1 << 64) - 1 - k for k in range(1500)], np.uint64)
        words, starts = token_files.pack(ids)
        for k, first in enumerate(starts.tolist()):
            assert (token_files.unpack(words[k * token_files.BLOCK_WORDS:], len(ids) - first) == ids[first:]).all()
        assert all((token_files.unpack_range(words, starts, k, k + 1) == ids[k:k + 1]).all() for k in range(len(ids)))


def test_files_hold_documents_in_order(spark, texts, monkeypatch):
    monkeypatch.setattr(token_files, "PIECE_IDS", 1000)
    encoder = BpeEncoder(tokenizer_json())
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)] + [(5000, None)]
    path = tempfile.mkdtemp(prefix="token-files-") + "/corpus"
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x")).repartition(4)
    token_files.write_token_files(docs, path, end_id=2, group_docs=50)
    found, start = token_files.read_token_files(spark, path).orderBy("start").collect(), 0
    assert [r["doc_id"] for r in found] == sorted(i for i, _ in rows)
    text_of = dict(rows)
    for r in found:
        ids = [*encoder.ids(text_of[r["doc_id"]] or "").tolist(), 2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(r["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="token-files-") + "/none"
    token_files.write_token_files(none, path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert chunked_bpe.encode_documents(none).count() == 0
