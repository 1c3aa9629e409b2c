"""Words of an Arrow batch of texts, found and hashed with whole-array numpy steps.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so words are found
in the bytes of the batch without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
#: Texts are handled in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_BYTE_CODE = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), SLICE_BYTES)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds give independent values."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of ``codes[start:end]`` for every pair of bounds."""
    power, inverse = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[:len(codes)], out=total[1:])
    return (total[end] - total[start]) * inverse[start]


@dataclass
class Words:
    """Words of the texts ``data[at[i]:at[i + 1]]``, which have the words from ``first[i]`` on."""

    data: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def byte_codes(self) -> np.ndarray:
        """A random number for each byte, to hash runs of bytes with."""
        return _BYTE_CODE[self.data]

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_hashes(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each word on, for words followed by enough others."""
        start = np.arange(max(0, len(self.hash) - n + 1))
        return mix(run_hashes(self.hash, start, start + n), n + 1000 * seed)

    def text_hashes(self) -> np.ndarray:
        """Hash of all words of each text."""
        return mix(run_hashes(self.hash, self.first[:-1], self.first[1:]), -1)

    def has_window(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each one of ``window_hashes(n)`` lie in one text."""
        start = np.arange(max(0, len(self.hash) - n + 1))
        return start + n <= self.first[1:][self.text_of[:len(start)]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def find_words(data: np.ndarray, at: np.ndarray, in_word: np.ndarray = _IS_WORD) -> Words:
    """Words of the texts ``data[at[i]:at[i + 1]]``; ``in_word`` tells which bytes they have."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = in_word[data]
    begins = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    bound = at[(at > 0) & (at < len(data))]
    begins[bound] = word[1 + bound]
    ends[bound - 1] = word[bound]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, at, start, end, np.searchsorted(start, at),
                 mix(run_hashes(_BYTE_CODE[data], start, end)))


def slices(at: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text has a range of its own."""
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield low, high
        low = high


def word_slices(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Words of the texts in slices of bounded size, each with its range of texts."""
    data, at = text_bytes(texts)
    for low, high in slices(at):
        yield low, high, find_words(data[at[low]:at[high]], at[low:high + 1] - at[low])
