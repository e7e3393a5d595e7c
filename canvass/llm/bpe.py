"""Byte-level BPE inside tasks, with the exact ids that the tokenizer's JSON definition gives.

Ids travel as little-endian unsigned 32-bit integers packed in ``binary``
values, four bytes each.
"""

from __future__ import annotations

import json
import os

import numpy as np

from canvass.session import ship_with_closures

ship_with_closures(__name__)

#: How byte-level BPE of this kind splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(tokenizer_path: str | None = None) -> str:
    """The tokenizer's definition, read once by the caller and sent along with the tasks.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def vocabulary(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the plain tokens by their bytes, and of the special ones by their text."""
    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"] if t["special"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}, special


def token_table(definition: str) -> list[bytes]:
    """The bytes that each id stands for, by id."""
    ranks, special = vocabulary(definition)
    table = [b""] * (1 + max([*ranks.values(), *special.values()]))
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        table[i] = token
    return table


class BpeEncoder:
    """Encodes texts by the vocabulary of a byte-level BPE definition.

    Ids in such a vocabulary follow the order of the merges, so ``tiktoken``
    can run it, at several times the speed of the library that wrote it.
    """

    def __init__(self, definition: str):
        import tiktoken

        ranks, special = vocabulary(definition)
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text; strings of special tokens in it become those tokens."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
