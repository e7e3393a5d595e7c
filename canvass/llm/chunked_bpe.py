"""BPE encoding and decoding of whole documents with content-defined chunk reuse.

A rolling hash over the bytes cuts every text into chunks, so that a passage
gives the same chunks wherever it stands. A task encodes each distinct chunk
once. Ids on both sides of a cut may differ from those of the whole text, so
each join is encoded again, over a stretch that grows until its ends fall on
token limits of the chunks on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.bpe import BpeEncoder, token_table, tokenizer_json
from canvass.session import ship_with_closures

ship_with_closures(__name__)

#: A place where every encoding has a token limit: between these two bytes.
AFTER = re.compile(rb"[^ \t-\r][ \t-\r]")
BEFORE = re.compile(rb"[ \t-\r][^ \t-\r]")
#: White space outside ASCII's usual kinds (or what some Unicode versions call
#: so), beside which that is not certain. Texts that hold any stay in one chunk.
ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")

#: Rows handled and passed on at a time, which bounds what long texts take up.
ROWS = 64


def cut_points(data: bytes, mean_chunk: int) -> list[int]:
    """Offsets of content-defined cuts: starts of characters where the hash of
    the 16 bytes before has its low bits zero. ``mean_chunk``: a power of two."""
    b = np.frombuffer(data, np.uint8)
    if len(b) <= 32:
        return []
    h = (b.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    for width, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F), (8, 0x165667B1)):
        h = h[width:] + h[:-width] * np.uint32(factor)
    h ^= h >> np.uint32(15)
    at = np.flatnonzero((h[:-1] & np.uint32(mean_chunk - 1)) == 0) + 16
    return at[(b[at] & 0xC0) != 0x80].tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; keeps ids of up to ``max_kept`` chunk bytes."""

    def __init__(self, definition: str, mean_chunk: int, max_kept: int = 8_000_000):
        self.encoder = BpeEncoder(definition)
        self.size_of = np.array([len(t) for t in token_table(definition)], np.uint32)
        self.mean_chunk, self.max_kept = mean_chunk, max_kept
        self.kept: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        self.kept_bytes = 0

    def _chunk_ids(self, chunks: set[bytes]) -> dict[bytes, tuple[np.ndarray, np.ndarray]]:
        """Ids of each chunk and the byte offset at which each of its tokens ends."""
        found = {c: self.kept[c] for c in chunks if c in self.kept}
        new = [c for c in chunks if c not in found]
        for c in new:
            ids = self.encoder.ids(c.decode())
            found[c] = ids, np.cumsum(self.size_of[ids], dtype=np.uint32)
        if self.kept_bytes > self.max_kept:
            self.kept, self.kept_bytes = {}, 0
        self.kept.update((c, found[c]) for c in new)
        self.kept_bytes += sum(map(len, new))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, equal to those of the text encoded in one go."""
        datas = [t.encode() for t in texts]
        cuts = [[] if not t.isascii() and ODD_SPACE.search(t) else cut_points(d, self.mean_chunk)
                for t, d in zip(texts, datas)]
        chunks = [[d[a:b] for a, b in zip([0, *c], [*c, len(d)])] for d, c in zip(datas, cuts)]
        ids = self._chunk_ids({c for own in chunks for c in own})
        plans = [self._joins(d, c, own, ids) for d, c, own in zip(datas, cuts, chunks)]
        return [b"".join((self.encoder.ids(part.decode()) if isinstance(part, bytes) else part).tobytes() for part in plan)
                for plan in plans]

    @staticmethod
    def _joins(data: bytes, cuts: list[int], chunks: list[bytes], ids: dict) -> list:
        """The text as a sequence of kept ids (arrays) and stretches to encode again (bytes)."""
        plan, done, starts = [], 0, [0, *cuts]

        def kept(k: int, a: int, b: int) -> None:
            """Ids of chunk ``k`` between two of its token limits."""
            own, ends = ids[chunks[k]]
            first = np.searchsorted(ends, a - starts[k], "right") if a > starts[k] else 0
            plan.append(own[first:np.searchsorted(ends, b - starts[k], "right")])

        def limit(k: int, at: int) -> bool:
            """Whether a token of chunk ``k`` ends at this offset of the text."""
            ends = ids[chunks[k]][1]
            n = np.searchsorted(ends, at - starts[k])
            return n < len(ends) and ends[n] == at - starts[k]

        for k, cut in enumerate(cuts):
            if cut < done:
                continue
            low, back = max(done, starts[k]), data[max(done, starts[k]):cut][::-1]
            left = next((cut - m.start() - 1 for m in BEFORE.finditer(back) if limit(k, cut - m.start() - 1)), low)
            right, j = len(data), k + 1
            for m in AFTER.finditer(data, cut):
                while j + 1 < len(starts) and starts[j + 1] <= m.start() + 1:
                    j += 1
                if m.start() + 1 > starts[j] and limit(j, m.start() + 1):
                    right = m.start() + 1
                    break
            if left > done:
                kept(k, done, left)
            plan.append(data[left:right])
            done = right
        if done < len(data):
            kept(len(chunks) - 1, done, len(data))
        return plan


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, mean_chunk: int = 1024) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` (packed, see ``bpe``), ``n_tokens``.

    One row per input row, repeated rows included. A null or empty text has no
    ids. Strings of special tokens in a text become those tokens. Other
    columns are ignored.
    """
    definition = tokenizer_json(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(definition, mean_chunk)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                    ["doc_id", "ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Turn ``ids`` back into text: ``doc_id``, ``ids``, ``n_tokens``, ``text``.

    Special tokens are written out. Bytes that are not UTF-8 become U+FFFD;
    null ids give an empty text.
    """
    definition = tokenizer_json(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [b"".join(map(table.__getitem__, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace")
                         for x in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return (encoded.select("doc_id", "ids", "n_tokens")
            .mapInArrow(run, "doc_id long, ids binary, n_tokens long, text string"))
