"""Token ids of whole texts from the ids of their repeated parts.

Byte-level tokenizers split a text by a fixed pattern and encode each match by itself.  A
space between two characters that aren't white space always begins a new match, so a text
can be cut there and each distinct part encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text: contractions, letters, numbers, other signs, space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Distinct parts remembered per worker, and the longest of them in characters.
REMEMBERED, LONGEST = 300_000, 48
#: Runs of white space from this length on overflow the stack of the faster encoder's pattern.
LONG_SPACE = 50_000

_SPACES = re.compile(r"\s\s")
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
_CUT = re.compile(r"(?<!\s)(?= \S)")


class _Ids(dict):
    """Ids by part; ``lead`` stands before each part but isn't kept in the key."""

    def __init__(self, encode: Callable[[str], Sequence[int]], lead: str):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, part: str) -> Sequence[int]:
        ids = self.encode(self.lead + part)
        if len(part) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


class TextEncoder:
    """Encode texts with ``encode``, which gives the ids of one part."""

    def __init__(self, encode: Callable[[str], Sequence[int]]):
        self.whole, self.spaced = _Ids(encode, ""), _Ids(encode, " ")

    def __call__(self, text: str) -> np.ndarray:
        if _SPACES.search(text):
            parts = map(self.whole.__getitem__, _CUT.split(text))
        else:
            first, *rest = text.split(" ")
            parts = chain((self.whole[first],), map(self.spaced.__getitem__, rest))
        return np.fromiter(chain.from_iterable(parts), np.int32)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def tokenizer_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """An encoder from the JSON text of a byte-level BPE tokenizer, without special tokens.

    Their strings in a text are ordinary text.  The ids must follow the order of the merges, so
    that they serve as ranks; a tokenizer of another kind raises an error.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    settings = json.loads(tokenizer)
    model, before = settings["model"], settings["pre_tokenizer"] or {}
    special = {token["content"] for token in settings["added_tokens"]}
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    merged = [vocabulary["".join(pair)] for pair in pairs]
    if (before.get("type"), before.get("add_prefix_space"), settings["normalizer"]) != (
            "ByteLevel", False, None) or merged != sorted(merged):
        raise ValueError("not a plain byte-level tokenizer with ids in the order of its merges")
    byte = byte_characters()
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}
    encoding = Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def whole() -> Tokenizer:
        model = Tokenizer.from_str(tokenizer)
        model.encode_special_tokens = True
        return model

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return np.array(whole().encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(encoding.encode_ordinary(text), np.int32)

    return encode


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text; null counts as empty."""
    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer_encoder(tokenizer)
        for texts in batches:
            yield pa.array([len(encoder(t.as_py() or "")) for t in texts], pa.int64())

    return counted(text)


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrow lists from numpy rows, without Python objects for their values."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
